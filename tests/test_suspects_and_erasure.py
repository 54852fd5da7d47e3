"""Customers to check for fraud, and erasing customers from all layers."""

import glob

import pyarrow.dataset as ds
import pytest

from orderlake.plans import suspects


def test_suspects(spark):
    """Orders and customers made up for the test."""
    def order(customer, minute, usd=10.0, address="1 Alpha St", hour="10"):
        return customer, f"2024-05-01 {hour}:{minute:02d}:00", address, usd

    rows = [order("often", m) for m in range(6)] + [order("often", 6, 5000.0, "2 Beta Rd"), order("often", 0, hour="11")]
    rows += [order("calm", m) for m in range(6)] + [order("calm", 0, 4000.0, " 1  ALPHA st", "11")]
    rows += [("untimed", "N/A", "1 Alpha St", 1.0)] * 9 + [order(None, 1, 9000.0), order("unknown", 1, 4000.5, "9 Nowhere Ln")]
    rows += [order("away", 1, 7.0, ""), order("away", 2, 8.0, None)]
    customers = spark.createDataFrame([(c, "1 Alpha St") for c in ("often", "calm", "untimed", "away")], "customer_id string, address string")
    orders = spark.createDataFrame(rows, "customerId string, orderDate string, shippingAddress string, usd double")
    found = {r[0]: tuple(r)[1:] for r in suspects.suspects(orders, customers).collect()}
    assert found == {"often": (7, 1, 1, 7, 5060.0), "unknown": (0, 1, 0, 1, 4000.5), "away": (0, 0, 1, 1, 7.0)}


def test_suspects_are_overwritten(spark, sf0001, tmp_path):
    first = suspects.suspect_customers(spark, sf0001, f"{tmp_path}/suspects").count()
    assert first and suspects.suspect_customers(spark, sf0001, f"{tmp_path}/suspects").count() == first
