"""The analytics report on a stored gold table, without going back to bronze."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.columns import exact_sum
from orderlake.operators import fraud, rollups
from orderlake.plans.lake import load_topic
from orderlake.session import run_dir, use_utc
from orderlake.sources import sinks
from orderlake.sources.catalog import ensure_database
from orderlake.sources.tables import Tables


def report_on_gold(gold: DataFrame, alerts_path: str, k: int = 10) -> DataFrame:
    """Five results in one table of section, name, day and value, from gold rows.

    - ``fraud``: flagged customers per hour (``name``) and day; the alert table at ``alerts_path`` is overwritten
    - ``segment``: gold rows per customer segment
    - ``city``, ``country``: the ``k`` cities with the highest USD revenue, the ``k`` countries with the most gold rows
    - ``payment``: USD revenue per payment method and day

    An order's total counts once for each of its items, as gold has it.
    """
    spark = gold.sparkSession
    rows = gold.withColumn("w", F.lit(1))
    alerts = fraud.velocity(rows.filter("orderDateTime is not null"))
    fraud.publish_alerts(alerts, alerts_path)
    per_city = rows.groupBy("city").agg(exact_sum("totalAmountUSD").alias("value"))
    per_country = rows.groupBy("country").agg(F.count(F.lit(1)).alias("value"))
    sections = {
        "fraud": fraud.suspects_by_hour(sinks.read(spark, alerts_path, alerts.schema)).select(
            F.col("window_hour").alias("name"), F.to_date("window_day").alias("day"), F.col("number_of_customers").alias("value")),
        "segment": rollups.segment_totals(rollups.customer_segments(rows, "w")).select(
            F.col("segment").alias("name"), F.col("count").alias("value")),
        "city": rollups.top_k(per_city, k, [F.desc("value"), F.asc("city")]).withColumnRenamed("city", "name"),
        "country": rollups.top_k(per_country, k, [F.desc("value"), F.asc_nulls_first("country")]).withColumnRenamed("country", "name"),
        "payment": rows.groupBy(F.col("paymentMethod").alias("name"), F.to_date("orderDateTime").alias("day")).agg(
            exact_sum("totalAmountUSD").alias("value")),
    }
    parts = [df.select(F.lit(section).alias("section"), "name", (F.col("day") if "day" in df.columns else F.lit(None)).cast("date").alias("day"),
                       F.col("value").cast("double").alias("value")) for section, df in sections.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def report_stored_gold(spark: SparkSession, folder: str, gold: str | None = None, alerts_path: str | None = None) -> DataFrame:
    """:func:`report_on_gold` of the table named ``gold``; without a name, of the folder's topic records, stored first."""
    use_utc(spark)
    if gold is None:
        database = ensure_database(spark, f"report_{uuid.uuid4().hex[:12]}")
        load_topic(Tables(spark, folder), database)
        gold = f"{database}.gold"
    return report_on_gold(spark.table(gold), alerts_path or f"{run_dir(spark, 'report')}/fraud_alerts")
