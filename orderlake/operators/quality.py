"""Data-quality rules over bronze orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import n_items, order_time
from orderlake.schemas import ORDER_STATUSES, PAYMENT_METHODS, PAYMENT_STATUSES

QUALITY_RULES = (
    "null_customer", "blank_customer", "unknown_customer", "bad_order_time", "empty_items",
    "unknown_product_line", "bad_quantity_line", "bad_amount", "unknown_payment_method",
    "duplicate_order_id",
)


def not_in_domain(c: Column, domain) -> Column:
    """True when the text is null or not one of ``domain`` (exact match)."""
    return ~F.coalesce(c.isin(*domain), F.lit(False))


def bad_amount(amount: Column) -> Column:
    """A total that is zero, negative or NaN."""
    # Spark orders NaN above every number, so it is tested on its own.
    return (amount <= 0) | F.isnan(amount)


def bad_quantity_lines(items: Column) -> Column:
    """Number of item entries with quantity <= 0 (no explode needed)."""
    return F.coalesce(F.size(F.filter(items, lambda x: x["quantity"] <= 0)), F.lit(0))


def blank(c: Column) -> Column:
    """Non-null text that is empty after trimming spaces."""
    return c.isNotNull() & (F.trim(c) == "")


class DataQualityAlert(RuntimeError):
    """Raised when a quality rule fails and the caller asked to stop."""


def row_flags(bronze: DataFrame) -> DataFrame:
    """Per bronze row: the order fields the rules need, and per-row flags."""
    pv = "parsedValue"
    return bronze.select(
        "batch_id", "topic", "partition", "offset",
        F.col(f"{pv}.orderId").alias("orderId"),
        F.col(f"{pv}.customerId").alias("customerId"),
        order_time(f"{pv}.orderDate").isNull().alias("bad_order_time"),
        (n_items(f"{pv}.items") == 0).alias("empty_items"),
        F.col(f"{pv}.items").alias("items"),
        bad_amount(F.col(f"{pv}.totalAmount")).alias("bad_amount"),
        not_in_domain(F.col(f"{pv}.paymentMethod"), PAYMENT_METHODS).alias("unknown_payment_method"),
        not_in_domain(F.col(f"{pv}.paymentStatus"), PAYMENT_STATUSES).alias("unknown_payment_status"),
        not_in_domain(F.col(f"{pv}.orderStatus"), ORDER_STATUSES).alias("unknown_order_status"),
    )


def unmatched_lines(bronze: DataFrame, products: DataFrame) -> DataFrame:
    """(productId, orderId, n) for item entries whose productId matches no product.

    Entries are counted per (product, order) before the anti-join, so the
    join sees distinct pairs only.
    """
    lines = bronze.select(F.col("parsedValue.orderId").alias("orderId"),
                          F.explode("parsedValue.items").alias("it"))
    pairs = lines.groupBy(F.col("it.productId").alias("productId"), "orderId").agg(
        F.count(F.lit(1)).alias("n"))
    p = products.select("item_id")
    return pairs.join(p, pairs["productId"] == p["item_id"], "left_anti")


def quality_counts(bronze: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per rule with ``n`` (rows, item entries or order ids it counts)."""
    flags = row_flags(bronze)
    per_row = flags.agg(
        F.count_if(F.col("customerId").isNull()).alias("null_customer"),
        F.count_if(blank(F.col("customerId"))).alias("blank_customer"),
        F.count_if("bad_order_time").alias("bad_order_time"),
        F.count_if("empty_items").alias("empty_items"),
        F.coalesce(F.sum(bad_quantity_lines(F.col("items"))), F.lit(0)).cast("bigint").alias("bad_quantity_line"),
        F.count_if("bad_amount").alias("bad_amount"),
        F.count_if("unknown_payment_method").alias("unknown_payment_method"),
    )
    # Unknown customers: count rows per id first, then look the ids up.
    per_customer = flags.filter(F.col("customerId").isNotNull() & ~blank(F.col("customerId"))).groupBy(
        "customerId").agg(F.count(F.lit(1)).alias("n"))
    known = customers.select(F.col("customer_id").alias("customerId"))
    unknown_customer = per_customer.join(known, "customerId", "left_anti").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("unknown_customer"))
    unknown_product = unmatched_lines(bronze, products).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("unknown_product_line"))
    duplicates = flags.groupBy("orderId").agg(F.count(F.lit(1)).alias("n")).agg(
        F.count_if(F.col("n") > 1).alias("duplicate_order_id"))
    def stacked(df: DataFrame) -> DataFrame:
        rules = df.columns
        pairs = F.explode(F.array(*[
            F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("n")) for r in rules]))
        return df.select(pairs.alias("r")).select("r.rule", "r.n")

    parts = [stacked(d) for d in (per_row, unknown_customer, unknown_product, duplicates)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("failed", F.col("n") > 0)


def validation(bronze: DataFrame, products: DataFrame) -> DataFrame:
    """Bronze rows with ``valid`` and the ascending list of failed rules.

    All rules but one are per-row expressions.  The product rule needs the
    catalogue: item entries with an unknown product are reduced to distinct
    row keys, which a left join brings back to the rows (adaptive execution
    broadcasts that side when it turns out small).
    """
    key = ["batch_id", "topic", "partition", "offset"]
    lines = bronze.select(*key, F.explode("parsedValue.items.productId").alias("productId"))
    p = products.select("item_id")
    bad_keys = lines.join(p, lines["productId"] == p["item_id"], "left_anti").select(*key).distinct()
    rows = bronze.join(bad_keys.withColumn("_unknown_product", F.lit(True)), key, "left")
    pv = "parsedValue"
    customer = F.col(f"{pv}.customerId")
    checks = {
        "bad_amount": bad_amount(F.col(f"{pv}.totalAmount")),
        "bad_order_time": order_time(f"{pv}.orderDate").isNull(),
        "bad_quantity": bad_quantity_lines(F.col(f"{pv}.items")) > 0,
        "blank_customer": customer.isNull() | (F.trim(customer) == ""),
        "empty_items": n_items(f"{pv}.items") == 0,
        "unknown_order_status": not_in_domain(F.col(f"{pv}.orderStatus"), ORDER_STATUSES),
        "unknown_payment_method": not_in_domain(F.col(f"{pv}.paymentMethod"), PAYMENT_METHODS),
        "unknown_payment_status": not_in_domain(F.col(f"{pv}.paymentStatus"), PAYMENT_STATUSES),
        "unknown_product": F.coalesce(F.col("_unknown_product"), F.lit(False)),
    }
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in sorted(checks.items())]))
    return rows.select(*bronze.columns, (F.size(reasons) == 0).alias("valid"),
                       F.array_sort(reasons).alias("reasons"))
