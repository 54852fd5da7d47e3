"""The daily sales table: parts add up to the whole, reruns, and a stop between its two writes."""

import pytest
from pyspark.sql import functions as F

from orderlake.plans import daily_sales
from orderlake.sources import sinks
from orderlake.sources.tables import Tables


def days(spark, base):
    return sorted(tuple(r) for r in sinks.read(spark, f"{base}/days", daily_sales.DAYS).collect())


def test_refresh_equals_a_table_built_at_once(spark, sf0001, tmp_path, monkeypatch):
    t = Tables(spark, sf0001)
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    daily_sales.refresh(t.bronze_orders, t.coin_rates, whole)
    early = F.col("timestamp") < "2026-05-01"
    daily_sales.refresh(t.bronze_orders.filter(early), t.coin_rates, parts)

    def stop(*args):
        raise RuntimeError("simulated crash before the days are written")

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(daily_sales.sinks, "overwrite_partitions", stop)
        daily_sales.refresh(t.bronze_orders.filter(~early), t.coin_rates, parts)
    assert days(spark, parts) != days(spark, whole)
    assert not daily_sales.refresh(t.bronze_orders.filter(~early), t.coin_rates, parts).isEmpty()
    assert days(spark, parts) == days(spark, whole)
    assert daily_sales.refresh(t.bronze_orders, t.coin_rates, parts).isEmpty()
    assert days(spark, parts) == days(spark, whole)
