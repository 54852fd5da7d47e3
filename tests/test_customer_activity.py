"""Bursts, resubmitted orders, daily customer summaries and lapsed customers, on made-up orders."""

import datetime as dt
import os
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderlake.operators import resubmissions
from orderlake.plans import audience
from orderlake.schemas import BRONZE
from orderlake.sources.tables import Tables

ONCE = {"availableNow": True}
TIMED = "orderId string, customerId string, order_time timestamp, items array<struct<productId: string, quantity: int>>"
APPLE, PEAR = ("P001", 1), ("P002", 1)


def at(text):
    return dt.datetime.fromisoformat(f"2024-05-{text}+00:00")


def timed(spark, rows):
    return spark.createDataFrame([(i, c, at(t), items) for i, c, t, items in rows], TIMED)


def bronze(spark, rows):
    """Bronze rows from (order id, customer, time)."""
    value = lambda i, c, t: (i, t.strftime("%Y-%m-%d %H:%M:%S"), c, "", 1.0, [APPLE], "CASH", "PAID", "PLACED", None)
    return spark.createDataFrame([("b", "t", 0, k, t, 0, None, value(i, c, t)) for k, (i, c, t) in enumerate(rows)], BRONZE)


def test_summaries_answer_any_period(spark, sf001, tmp_path):
    path, b = str(tmp_path / "days"), Tables(spark, sf001).bronze_orders
    early = F.col("timestamp") < "2026-04-10"
    for part in (b.filter(early), b.filter(~early), b.filter(early)):
        audience.refresh(part, path)
    stored = audience.summaries(spark, path)
    rows = b.select(F.col("parsedValue.customerId").alias("c"), F.expr("try_to_date(left(parsedValue.orderDate, 10))").alias("d"))
    customers = lambda first, last: {r.c for r in rows.filter(F.col("d").between(first, last) & F.col("c").isNotNull()).distinct().collect()}
    march, april = (date(2026, 3, 1), date(2026, 3, 31)), (date(2026, 4, 1), date(2026, 4, 30))
    assert audience.active_between(stored, *march) == pytest.approx(len(customers(*march)), rel=0.05)
    assert audience.shared_between(stored, march, april) == pytest.approx(len(customers(*march) & customers(*april)), rel=0.05)
    assert audience.active_between(stored, date(2020, 1, 1), date(2020, 1, 2)) == 0
    by_date = {r.order_date: r for r in audience.active_until(stored).collect()}
    assert len(by_date) == stored.count()
    for day in (date(2026, 3, 1), date(2026, 3, 20), date(2026, 5, 10)):
        for n in (1, 7, 28):
            exact = len(customers(day - dt.timedelta(days=n - 1), day))
            assert by_date[day][f"customers_{n}d"] == pytest.approx(exact, rel=0.05)


def test_summaries_of_few_customers(spark, tmp_path):
    rows = [("a", "", at("01 10:00:00")), ("b", None, at("02 10:00:00")), ("c", "x", at("03 10:00:00")), ("d", "", at("03 11:00:00"))]
    audience.refresh(bronze(spark, rows), str(tmp_path / "days"))
    found = audience.active_until(audience.summaries(spark, str(tmp_path / "days")), (1, 2)).orderBy("order_date").collect()
    assert [(r.customers_1d, r.customers_2d) for r in found] == [(1, 1), (0, 1), (2, 2)]
