"""Address matching against brute force, schema resolution case by case, and the report on a stored gold table."""

import json
import re

import pytest
from orderlake.operators import addresses
from orderlake.plans import fraud, report
from orderlake.sources import sinks
from orderlake.sources.tables import Tables


def plain(text):
    words = re.split(r"([ ,])", re.sub(r"\s+", " ", text.lower()).strip(" "))
    return "".join(addresses.WORDS.get(w, w) for w in words)


def one_edit(a, b):
    """Whether one character parts two texts, and it isn't a digit."""
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    changed = b[i:i + 1] if len(a) < len(b) else a[i:i + 1] + b[i:i + 1]
    return a != b and a[i + (len(a) == len(b)):] == b[i + 1:] and not set(changed) & set("0123456789")


def brute_force(shipped, homes):
    known = [(plain(h), h) for h in homes]
    out = {}
    for s in shipped:
        same, near = ([h for p, h in known if test(plain(s), p)] for test in (str.__eq__, one_edit))
        found = same or near
        out[s] = ("same" if same else "near" if near else "none", min(found, key=str.encode) if found else None)
    return out


def test_addresses_of_all_kinds(spark):
    long = "5 Long Lane, " + "behind the old mill " * 5
    homes = ["12 Maple St", "12  maple street", "7 Élan Ave, Apt 3", "1 A", "", long[:100], long[:101], "9 Oak Road", "9 Oat Road"]
    shipped = ["12 Maple Street", "12 Mapel St", "12 Maple Stret", "13 Maple St", "112 Maple St", "12 Maple S", "7 elan avenue, apt 3",
               "7 ÉLAN AVE,  APT 3", "7 Éland Ave, Apt 3", "1", "1 B", "", " ", "x", "st", long[:99], long[:100] + "x", long[1:101],
               long[:50] + "#" + long[51:101], "9 Oa Road", "9 Oaks Rd", "Maple 12 St"]
    found = addresses.match_homes(spark.createDataFrame([(s,) for s in [*shipped, None, "x"]], "shippingAddress string"),
                                  spark.createDataFrame([(h,) for h in [*homes, None]], "address string"))
    want = brute_force(shipped, homes)
    assert {r.shippingAddress: (r.match, r.home_address) for r in found.collect()} == want
    assert {m for m, _ in want.values()} == {"same", "near", "none"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_addresses_equal_brute_force(spark, data_dir, scale):
    t = Tables(spark, f"{data_dir}/{scale}")
    shipped = [r[0] for r in t.bronze_orders.select("parsedValue.shippingAddress").distinct().collect() if r[0] is not None]
    homes = [r[0] for r in t.customers.select("address").collect() if r[0] is not None]
    found = {r.shippingAddress: (r.match, r.home_address) for r in fraud.match_addresses(spark, f"{data_dir}/{scale}").collect()}
    assert found == brute_force(shipped, homes)


def record(*fields, name="R"):
    return {"type": "record", "name": name, "fields": [dict(zip(("name", "type", "default"), f)) for f in fields]}
