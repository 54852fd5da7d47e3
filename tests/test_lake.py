"""Named tables from topic to gold, in a format that isn't the default, and the purge of bronze."""

import pytest
from pyspark.sql import functions as F

from orderlake.operators import enrich
from orderlake.sources import sinks


@pytest.fixture()
def orc(spark):
    spark.conf.set(sinks.FORMAT_KEY, "orc")
    yield
    spark.conf.unset(sinks.FORMAT_KEY)


def sizes(spark, db):
    return {n: spark.table(f"{db}.{n}").count() for n in ("bronze", "rejects", "silver", "gold", "alerts")}


def test_rows_of_one_address_are_dealt_out(spark):
    """Made-up rows that all go to one address, joined with a table that isn't broadcast."""
    rows = spark.range(4000).withColumn("shippingAddress", F.lit("1 Main St"))
    places = spark.createDataFrame([("1 Main St", "Alpha", "1", "Xland")], "shippingAddress string, city string, postal_code string, country string")
    found = enrich.with_location(rows, places.hint("merge")).withColumn("task", F.spark_partition_id())
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = [r["count"] for r in found.filter("city = 'Alpha'").groupBy("task").count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert sum(sizes) == 4000 and len(sizes) > 1
