"""The order lake as named tables: from topic records to gold and alerts, and purging bronze.

Tables are written and read through the session's catalog in the format that
``orderlake.table.format`` names.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.columns import n_items
from orderlake.operators import enrich, fraud, refine, wire
from orderlake.plans.stages import StagePaths, consumed_batches, run_stage
from orderlake.session import run_dir, shared_dir, use_utc
from orderlake.sources import sinks
from orderlake.sources.catalog import ensure_database
from orderlake.sources.tables import Tables

RECORD_KEY = ("topic", "partition", "offset")
LINE_KEY = (*RECORD_KEY, "item_pos")
GOLD_RESULT = (*LINE_KEY, "orderId", "customerId", "orderDateTime", "paymentMethod", "totalAmountUSD",
               "productId", "quantity", "item_name", "city", "postal_code", "country")
DROPS_PER_STATEMENT = 500


def _append(rows: DataFrame, table: str, partition_by: tuple[str, ...] = ()) -> None:
    sinks.writer(rows, "append").partitionBy(*partition_by).saveAsTable(table)


def _add_records(t: Tables, bronze: str, rejects: str) -> None:
    """Decode the records that neither table has; those that can't be decoded go to ``rejects``."""
    spark = t.spark
    records = t.order_records.dropDuplicates(RECORD_KEY)
    since = t.order_records.agg(F.min("timestamp")).first()[0]
    for table in (bronze, rejects):
        if spark.catalog.tableExists(table):  # a stored record has its own timestamp, so older rows needn't be read
            stored = spark.table(table).filter(F.col("timestamp") >= F.lit(since)).select(*RECORD_KEY)
            records = records.join(stored, list(RECORD_KEY), "left_anti")
    decoded = wire.decode(records, wire.Registry(t.schema_registry)).checkpoint()
    _append(decoded.filter("reason is null").select(
        F.lit(str(uuid.uuid4())).alias("batch_id"), *wire.TRANSPORT, F.col("key").cast("string").alias("key"),
        "parsedValue"), bronze)
    _append(decoded.filter("reason is not null").select(*wire.TRANSPORT, "reason", "value_length"), rejects)


def _add_lines(source: DataFrame, lines: F.Column, refined: Callable[[DataFrame], DataFrame], table: str) -> None:
    """Append what ``refined`` makes of the batches that ``table`` doesn't hold completely.

    ``lines`` is the number of rows that a source row gives.
    """
    spark = source.sparkSession
    batches = source.groupBy("batch_id").agg(F.sum(lines).alias("lines"))
    stored = spark.table(table) if spark.catalog.tableExists(table) else None
    if stored is not None:
        have = stored.groupBy("batch_id").count()
        batches = batches.join(have, "batch_id", "left").filter("lines > coalesce(count, 0)")
    batches = sinks.stored(batches.select("batch_id"), "batches")
    rows = refined(source.join(batches, "batch_id", "left_semi"))
    if stored is not None:  # an earlier run may have stopped halfway through a batch
        part = stored.join(batches, "batch_id", "left_semi").select(*LINE_KEY)
        rows = rows.join(part, list(LINE_KEY), "left_anti")
    _append(sinks.cluster_by_date(rows, "orderDate"), table, ("orderDate",))


def load_topic(t: Tables, database: str) -> None:
    """Take topic records through ``bronze``, ``silver`` and ``gold`` and publish ``alerts``.

    Each layer is built from the stored one before and gets only the rows that
    it lacks.  So a rerun adds nothing, and a run that stopped at any point is
    completed by the next one.
    """
    spark = t.spark
    shared_dir(spark)
    bronze, rejects, silver, gold, alerts = (
        f"{database}.{name}" for name in ("bronze", "rejects", "silver", "gold", "alerts"))
    _add_records(t, bronze, rejects)
    _add_lines(spark.table(bronze), n_items("parsedValue.items"),
               lambda rows: refine.silver_rows(rows, t.products, t.coin_rates, RECORD_KEY), silver)
    _add_lines(spark.table(silver), F.lit(1),
               lambda rows: refine.gold_rows(
                   rows, sinks.stored(enrich.resolve_addresses(rows, t.place_lookup), "addresses"), RECORD_KEY), gold)
    timed = spark.table(gold).filter("orderDateTime is not null").withColumn("w", F.lit(1))
    sinks.writer(fraud.velocity(timed), "overwrite").saveAsTable(alerts)


def topic_to_gold(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Load the folder's topic records into the tables of ``database``; return all of gold.

    Without a name, a new database is made.
    """
    use_utc(spark)
    database = ensure_database(spark, database or f"orders_{uuid.uuid4().hex[:12]}")
    load_topic(Tables(spark, folder), database)
    return spark.table(f"{database}.gold").select(*GOLD_RESULT)


def purge_consumed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Refine bronze into silver and delete the batches that silver holds.

    The folder's table stays as it is: the job copies it to a table of its own,
    with a partition per batch, and deletes there.  A batch leaves once it is
    completely refined and has a row in silver.  Batches without items stay, as
    do those that arrive meanwhile.  Returns each batch with its number of
    rows and whether it was deleted.
    """
    use_utc(spark)
    t, base = Tables(spark, folder), run_dir(spark, "purge")
    bronze = f"{ensure_database(spark, f'purge_{uuid.uuid4().hex[:12]}')}.bronze"
    _append(t.bronze_orders.hint("rebalance", "batch_id"), bronze, ("batch_id",))
    before = spark.table(bronze).groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_rows"))
    paths = StagePaths(f"{base}/silver", f"{base}/_consumed_silver")
    silver = run_stage(spark, 1, spark.table(bronze), paths, products=t.products, rates=t.coin_rates).table
    held = silver.select("batch_id").distinct().join(consumed_batches(spark, paths, 1), "batch_id", "left_semi")
    result = before.join(held.withColumn("held", F.lit(True)), "batch_id", "left").select(
        "batch_id", "n_rows", F.col("held").isNotNull().alias("purged")).checkpoint()
    for some in batched(result.filter("purged").select("batch_id").toLocalIterator(), DROPS_PER_STATEMENT):
        names = ", ".join(f"PARTITION (batch_id = :b{i})" for i in range(len(some)))
        spark.sql(f"ALTER TABLE {bronze} DROP IF EXISTS {names}", {f"b{i}": r.batch_id for i, r in enumerate(some)})
    return result
