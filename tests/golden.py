"""Six hand-made orders and their dimensions, written as a table folder.

The orders, customers and places are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from pyspark.sql import types as T

UTC = dt.timezone.utc

# (orderId, orderDate, customerId, shippingAddress, totalAmount, items, paymentMethod, version)
ORDERS = [
    ("A", "2024-05-01 10:00:00", "1", "1 Alpha St", 50.0, [("P001", 2), ("P002", 2)], "CASH", 1),
    ("B", "2024-05-01 10:30:00", "1", "1 Alpha St", 4000.0, [("P099", 8)], "PAYPAL", 2),
    ("C", "2024-05-01 10:59:59", "1", "2 Beta Rd", 0.5,
     [("P001", 1), ("P002", 1), ("P003", 1), ("P999", 1)], "BITCOIN", 2),
    ("D", "2024-05-01 11:00:00", "1", "1 Alpha St", 4040.0, [("P100", 8)], "CASH", 2),
    ("E", "2024-05-02 09:00:00", "2", "9 Nowhere Ln", 10.0, [], "CASH", 2),
    ("F", "2024-05-02 09:05:00", None, "9 Nowhere Ln", 20.0, [("P003", 1)], "VENMO", 3),
]


def bronze_rows():
    rows = []
    for offset, (oid, when, cust, addr, total, items, method, version) in enumerate(ORDERS):
        placed = dt.datetime.strptime(when, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)
        arrived = placed + (dt.timedelta(hours=2) if oid == "F" else dt.timedelta(seconds=30))
        value = (oid, when, cust, addr, total, [tuple(i) for i in items], method, "PAID", "PLACED",
                 None if version == 1 else f"note {oid}")
        rows.append((f"batch-v{version}", "shop.orders.v1", 0, offset, arrived, 0, f"key-{oid}", value))
    return rows


__all__ = ["ORDERS"]
