"""Streaming jobs over the bronze table and the order topic.

Each ``start_*`` function takes a streaming DataFrame, result and checkpoint
locations and a trigger, and returns the running query.  None uses a
watermark: late rows always count and state never expires, so the state of
the per-key jobs grows with the number of keys (use the RocksDB state store,
see :func:`orderlake.streaming.io.use_rocksdb_state`).
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.columns import exact_sum, n_items, order_time
from orderlake.operators import enrich, fraud, orders, refine, wire
from orderlake.sources import sinks
from orderlake.streaming import io

HIGH_VALUE_AMOUNT = 4000


def _writer(df: DataFrame, name: str, checkpoint: str, trigger: dict | None, mode: str):
    w = df.writeStream.queryName(name).option("checkpointLocation", checkpoint).outputMode(mode)
    return w.trigger(**trigger) if trigger else w


# ---------------------------------------------------------------------------
# the three live counters


def high_value_count(bronze: DataFrame, threshold: float = HIGH_VALUE_AMOUNT) -> DataFrame:
    """Running count of bronze rows whose unconverted total exceeds ``threshold``."""
    return bronze.filter(F.col("parsedValue.totalAmount") > threshold).groupBy().agg(
        F.count(F.lit(1)).alias("highValueOrderCount"))


def items_per_customer(bronze: DataFrame) -> DataFrame:
    """Running number of item entries per customer (null is one group)."""
    rows = bronze.select(F.col("parsedValue.customerId").alias("customerId"),
                         n_items("parsedValue.items").alias("n")).filter(F.col("n") > 0)
    return rows.groupBy("customerId").agg(F.sum("n").cast("bigint").alias("itemCount"))


def null_customers(bronze: DataFrame) -> DataFrame:
    """Running count of bronze rows without a customer id (empty strings do not count)."""
    return bronze.filter(F.col("parsedValue.customerId").isNull()).groupBy().agg(
        F.count(F.lit(1)).alias("emptyCustomerIdCount"))


def await_all(queries) -> None:
    """Wait until every query has stopped, raising the first failure."""
    pending = list(queries)
    while pending:
        for q in list(pending):
            if not q.isActive:
                pending.remove(q)
                if q.exception() is not None:
                    raise q.exception()
        if pending:
            pending[0].awaitTermination(1)


COUNTERS = {
    "high_value_orders": high_value_count,
    "items_per_customer": items_per_customer,
    "empty_customer_ids": null_customers,
}


def start_counter(bronze: DataFrame, name: str, result: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """A complete-mode counter whose result table is rewritten each trigger."""
    agg = COUNTERS[name](bronze)
    return _writer(agg, name, checkpoint, trigger, "complete").foreachBatch(
        io.overwrite_each_trigger(result)).start()


def start_live_counters(bronze: DataFrame, base: str, trigger: dict | None = None) -> dict[str, StreamingQuery]:
    """Start the three counters on one source, each with its own checkpoint and table."""
    return {name: start_counter(bronze, name, f"{base}/{name}", f"{base}/_checkpoints/{name}", trigger)
            for name in COUNTERS}


# ---------------------------------------------------------------------------
# deduplication and per-key counts


DEDUP_COLUMNS = ("orderId", "customerId", "orderDate", "totalAmount", "paymentMethod",
                 "batch_id", "partition", "offset")


def _first_per_key(key: str):
    """Arrow-batch function keeping the first row of each ``key`` value in a batch."""

    def run(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if table.num_rows < 2:
                yield batch
                continue
            indexed = table.append_column("_row", pa.array(range(table.num_rows), pa.int64()))
            firsts = indexed.group_by([key], use_threads=False).aggregate([("_row", "min")])
            keep = pc.sort_indices(firsts.column("_row_min"))
            rows = pc.take(firsts.column("_row_min"), keep)
            for out in table.take(rows).to_batches():
                yield out

    return run


def dedup_orders(bronze: DataFrame, within: str | None = None, local_first: bool = False) -> DataFrame:
    """Each order id once; later copies (replayed batches, producer retries) are dropped.

    By default every seen id is kept in state, so a copy arriving at any time
    is dropped.  ``within`` (for example ``"3 days"``) bounds the state with a
    watermark on the record timestamp instead: copies later than that are no
    longer recognised.  ``local_first`` drops repeats inside each input batch
    before the shuffle into the state store, so an order repeated very many
    times reaches its state task only once per input batch.
    """
    rows = bronze.select(*orders.order_columns(bronze, "orderId", "customerId", "orderDate",
                                               "totalAmount", "paymentMethod"),
                         "batch_id", "partition", "offset", "timestamp")
    if local_first:
        rows = rows.mapInArrow(_first_per_key("orderId"), rows.schema)
    if within is None:
        return rows.dropDuplicates(["orderId"]).drop("timestamp")
    return rows.withWatermark("timestamp", within).dropDuplicatesWithinWatermark(["orderId"]).drop("timestamp")


def start_dedup(bronze: DataFrame, result: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append-only output through the file sink, whose commit log makes each
    micro-batch visible exactly once; seen order ids live in the checkpoint."""
    rows = dedup_orders(bronze)
    return (_writer(rows, "dedup_orders", checkpoint, trigger, "append")
            .format(sinks.stream_format(rows)).option("path", result).start())


def orders_per_customer(bronze: DataFrame, rates: DataFrame) -> DataFrame:
    """Running distinct orders and USD revenue per customer (null one group)."""
    o = bronze.select(*orders.order_columns(bronze, "orderId", "customerId", "paymentMethod", "totalAmount"))
    o = enrich.with_usd(o.dropDuplicates(["orderId"]), rates, keep_currency=False)
    return o.groupBy("customerId").agg(F.count(F.lit(1)).alias("orderCount"),
                                       exact_sum("totalAmountUSD").alias("revenue_usd"))


def orders_per_category(bronze: DataFrame, products: DataFrame) -> DataFrame:
    """Running distinct orders per product category (null one group)."""
    lines = bronze.select(F.col("parsedValue.orderId").alias("orderId"),
                          F.explode("parsedValue.items.productId").alias("productId"))
    cats = enrich.with_products(lines, products, columns=("category",)).select("orderId", "category")
    return cats.dropDuplicates(["orderId", "category"]).groupBy("category").agg(
        F.count(F.lit(1)).alias("orderCount"))


def hourly_revenue(bronze: DataFrame, rates: DataFrame) -> DataFrame:
    """Running bronze rows and USD revenue per tumbling UTC hour of order time."""
    rows = bronze.select(order_time("parsedValue.orderDate").alias("t"),
                         *orders.order_columns(bronze, "paymentMethod", "totalAmount"))
    rows = enrich.with_usd(rows.filter(F.col("t").isNotNull()), rates, keep_currency=False)
    g = rows.groupBy(F.window("t", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_orders"), exact_sum("totalAmountUSD").alias("revenue_usd"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "n_orders", "revenue_usd")


def start_updates(agg: DataFrame, name: str, result: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Update mode: each trigger's changed rows go to an update log (see ``latest_rows``)."""
    return _writer(agg, name, checkpoint, trigger, "update").foreachBatch(io.upsert_log(result)).start()


def velocity_groups(bronze: DataFrame) -> DataFrame:
    """Running gold rows per (customer, UTC hour), the state behind the velocity rule."""
    rows = fraud.velocity_rows(bronze, "line")
    g = rows.groupBy("customerId", F.window("orderDateTime", "1 hour").alias("window")).agg(
        F.sum("w").cast("bigint").alias("count"))
    return g.select("customerId", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "count")


def start_fraud_velocity(bronze: DataFrame, alerts: str, checkpoint: str, trigger: dict | None = None,
                         limit: int = fraud.MAX_ROWS_PER_HOUR) -> StreamingQuery:
    """Keep the alert table current: each trigger records groups newly above the limit.

    Counts only grow, so a flagged group stays flagged; the update log holds
    its latest count.
    """
    write = io.upsert_log(alerts)

    def flagged(batch: DataFrame, epoch_id: int) -> None:
        write(batch.filter(F.col("count") > limit), epoch_id)

    return _writer(velocity_groups(bronze), "fraud_velocity", checkpoint, trigger, "update").foreachBatch(
        flagged).start()


# ---------------------------------------------------------------------------
# refinement and ingest


STREAM_SILVER_COLUMNS = ("batch_id", "orderId", "orderDateTime", "customerId", "orderDate", "item_pos",
                         "productId", "quantity", "item_name", "item_unit_price", "paymentMethod",
                         "usd_rate", "totalAmountUSD")


def start_bronze_to_silver(bronze: DataFrame, products: DataFrame, rates: DataFrame, result: str,
                           checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Refine bronze into silver as rows arrive; the file sink appends each
    micro-batch once, partitioned by ``orderDate``."""
    silver = refine.silver_rows(bronze, products, rates).select(*STREAM_SILVER_COLUMNS)
    return (_writer(silver, "bronze_to_silver", checkpoint, trigger, "append")
            .format(sinks.stream_format(silver)).partitionBy("orderDate").option("path", result).start())


def batch_id_for(ingest_id: str, epoch_id: int, sid) -> F.Column:
    """Deterministic lineage id per (ingest, micro-batch, writer schema), as UUID text."""
    h = F.sha2(F.concat_ws("|", F.lit(ingest_id), F.lit(str(epoch_id)), sid.cast("string")), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def start_ingest(records: DataFrame, registry: wire.Registry, bronze_path: str, checkpoint: str,
                 ingest_id: str, rejects_path: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Decode topic records into the bronze table, one lineage batch per
    micro-batch and writer schema.

    The bronze table is partitioned by ``batch_id``, which is derived from the
    micro-batch id.  A replayed micro-batch adds only the partitions that are
    missing, so streams that follow the table don't meet its rows again.
    Undecodable records go to ``rejects_path`` (or fail the batch when no
    rejects table is given).  Ingests with an id of their own can share both tables.
    """

    def ingest(batch: DataFrame, epoch_id: int) -> None:
        decoded = wire.decode(batch, registry, keep=("key",)).persist()
        try:
            bad = decoded.filter(F.col("reason").isNotNull())
            if rejects_path is None:
                first = bad.select("topic", "partition", "offset", "reason").limit(1).collect()
                if first:
                    raise ValueError(f"undecodable record {tuple(first[0])}")
            else:
                sinks.overwrite_partitions(
                    bad.select("topic", "partition", "offset", "reason", "value_length",
                               F.lit(ingest_id).alias("_ingest"), F.lit(epoch_id).cast("bigint").alias("_epoch")),
                    rejects_path, ("_ingest", "_epoch"))
            good = decoded.filter(F.col("reason").isNull())
            out = good.select(batch_id_for(ingest_id, epoch_id, F.col("schema_id")).alias("batch_id"),
                              "topic", "partition", "offset", "timestamp", "timestampType",
                              F.col("key").cast("string").alias("key"), "parsedValue")
            sinks.add_partitions(out, bronze_path, "batch_id", ingest_id, epoch_id)
        finally:
            decoded.unpersist()

    return _writer(records, f"ingest_{ingest_id}", checkpoint, trigger, "append").foreachBatch(ingest).start()
