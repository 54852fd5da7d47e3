"""Physical plans: broadcast dimensions, pruned scans, top-k, partial aggregation, no row-at-a-time Python."""

import pytest

from orderlake.plans import analytics, fraud, quality


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_top_cities_plan(spark, sf001):
    df = analytics.top_cities(spark, sf001)
    p = plan(df)
    assert "BroadcastHashJoin" in p
    assert "TakeOrderedAndProject" in p or "TopK" in p or "limit" in p.lower()
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    scan = [line for line in p.splitlines() if "ReadSchema" in line and "bronze_orders" in line]
    assert scan and "message" not in scan[0] and "customerId" not in scan[0]


def test_velocity_aggregates_map_side(spark, sf001):
    p = plan(fraud.fraud_velocity_orders(spark, sf001))
    assert p.count("HashAggregate") >= 2 or "partial" in p.lower()
    assert "BatchEvalPython" not in p


def test_no_python_in_quality_plans(spark, sf001):
    for df in (quality.validated(spark, sf001), quality.late_orders(spark, sf001),
               quality.duplicate_orders(spark, sf001)):
        p = plan(df)
        assert "BatchEvalPython" not in p and "PythonUDF" not in optimized(df)


def test_key_check_sees_new_files_and_large_tables(spark, tmp_path):
    from orderlake.operators import enrich

    path = str(tmp_path / "products")
    made_up = ["concat('P', id) AS item_id", "'name' AS item_name", "1.0D AS item_unit_price"]
    spark.range(50_000).selectExpr(*made_up).write.parquet(path)
    lines = spark.createDataFrame([("P7", 1)], "productId string, quantity int")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")  # too large to broadcast
    try:
        joined = enrich.with_products(lines, spark.read.parquet(path))
        assert joined.count() == 1 and "SortMergeJoin" in plan(joined)
        spark.range(7, 8).selectExpr(*made_up).write.mode("append").parquet(path)
        with pytest.raises(ValueError, match="repeats"):
            enrich.with_products(lines, spark.read.parquet(path))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_repeated_dimension_key_is_refused(spark):
    from orderlake.operators import enrich

    # made-up rates with one coin listed twice
    rates = spark.createDataFrame([("BITCOIN", 1.0), ("BITCOIN", 2.0)], "crypto_currency string, usd_rate double")
    orders = spark.createDataFrame([("BITCOIN", 3.0)], "paymentMethod string, totalAmount double")
    with pytest.raises(ValueError, match="repeats"):
        enrich.with_usd(orders, rates)
