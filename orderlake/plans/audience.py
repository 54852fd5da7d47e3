"""How many customers order in any period, from one stored summary a day.

A summary is a theta sketch: a fixed number of hashes that stands for a set of customers.  Sketches of
several days merge without counting a customer twice, and they tell how many customers two periods
share.  So no question about a period reads the orders again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.columns import order_time
from orderlake.operators.orders import order_field
from orderlake.session import run_dir, shared_dir, use_utc
from orderlake.sources import sinks
from orderlake.sources.tables import Tables

LOG_SIZE = 15  # 2 ** 15 hashes: a standard error of 0.6 %, in up to 256 KB a day
SUMMARIES = "customers binary, order_date date"


def refresh(bronze: DataFrame, path: str) -> None:
    """Take the customers of ``bronze`` into the summaries at ``path``, one for each order date.

    ``bronze`` may hold new rows or all of them; rows seen before change nothing.  Rows without a valid order time
    are left out.  A date whose customers are all null has an empty summary.
    """
    spark = bronze.sparkSession
    use_utc(spark)
    shared_dir(spark)
    rows = bronze.select(F.to_date(order_time(order_field(bronze, "orderDate"))).alias("order_date"),
                         F.concat(F.lit("id "), order_field(bronze, "customerId")).alias("customer"))  # sketches skip empty text
    new = rows.filter("order_date is not null").groupBy("order_date").agg(
        F.theta_sketch_agg("customer", LOG_SIZE).alias("customers"))
    stored = sinks.read_if_exists(spark, path, SUMMARIES)
    touched = stored.join(new.select("order_date"), "order_date", "left_semi")
    merged = new.unionByName(touched).groupBy("order_date").agg(F.theta_union_agg("customers", LOG_SIZE).alias("customers"))
    # Kept apart from the table, which is about to be rewritten.
    sinks.overwrite_partitions(merged.select("customers", "order_date").checkpoint(), path, ("order_date",))


def summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries: order_date and customers (a sketch)."""
    return sinks.read(spark, path, SUMMARIES)


def _during(first: date, last: date) -> Column:
    """Summary of all dates from ``first`` to ``last``."""
    return F.theta_union_agg(F.when(F.col("order_date").between(F.lit(first), F.lit(last)), F.col("customers")), LOG_SIZE)


def active_between(stored: DataFrame, first: date, last: date) -> float:
    """About how many customers ordered from ``first`` to ``last``."""
    return float(stored.agg(F.theta_sketch_estimate(_during(first, last))).first()[0] or 0)


def shared_between(stored: DataFrame, one: tuple[date, date], other: tuple[date, date]) -> float:
    """About how many customers ordered in both periods."""
    both = F.theta_intersection(_during(*one), _during(*other))
    return float(stored.agg(F.theta_sketch_estimate(both)).first()[0] or 0)


def active_until(stored: DataFrame, periods: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """For each stored date, about how many customers ordered in the ``periods`` (numbers of days) up to it."""
    on = F.explode(F.sequence("order_date", F.date_add("order_date", max(periods) - 1))).alias("on")
    age = F.datediff("on", "order_date")
    found = stored.select("order_date", "customers", on).groupBy("on").agg(*(
        F.theta_sketch_estimate(F.theta_union_agg(F.when(age < days, F.col("customers")), LOG_SIZE)).cast("double").alias(
            f"customers_{days}d") for days in periods))
    return found.withColumnRenamed("on", "order_date").join(stored.select("order_date"), "order_date", "left_semi")


def active_customers(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Customers active on each order date and in the 7 and 28 days up to it."""
    path = path or f"{run_dir(spark, 'active_customers')}/days"
    refresh(Tables(spark, folder).bronze_orders, path)
    return active_until(summaries(spark, path))
