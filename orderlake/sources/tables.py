"""Reading the order tables of one folder.

A folder holds one Parquet table per name (``<folder>/<name>.parquet``):
``order_records`` (raw topic records), ``bronze_orders`` (decoded history),
and the dimensions ``schema_registry``, ``products``, ``coin_rates``,
``coin_rate_history`` (rates over time), ``customers`` and ``place_lookup``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.session import use_utc

TABLE_NAMES = ("order_records", "bronze_orders", "schema_registry", "products", "coin_rates",
               "coin_rate_history", "customers", "place_lookup")


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of ``folder`` (the session works in UTC)."""
    use_utc(spark)
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        use_utc(spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
