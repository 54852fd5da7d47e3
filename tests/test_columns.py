"""Column functions: order time, schema id, place parts, exact sums."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlake.functions import columns as C


def test_order_time_shapes(spark):
    # made-up order time texts, valid and invalid
    texts = ["2026-03-01 00:08:53", "2026-04-31 10:15:00", "2026-3-01 00:08:53", "N/A", "",
             "31/03/2026 08:00", "2026-03-01 00:08:53 ", "2024-02-29 23:59:59", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(C.order_time("t").cast("string")).collect()]
    assert got == ["2026-03-01 00:08:53", None, None, None, None, None, None, "2024-02-29 23:59:59", None]


def test_schema_id_and_body(spark):
    rows = [(bytes.fromhex("00" "0000006b" "0102"),), (bytes.fromhex("01ffffffff"),), (b"\x00\x00",), (None,)]
    df = spark.createDataFrame(rows, "value binary")
    got = df.select(C.schema_id("value"), C.schema_id_text("value"), C.frame_body("value"), C.magic_byte("value"))
    out = [tuple(r) for r in got.collect()]
    assert out[0] == (107, "107", bytearray(b"\x01\x02"), 0)
    assert out[1] == (4294967295, "4294967295", bytearray(b""), 1)
    assert out[2][:3] == (None, None, None) and out[3] == (None, None, None, None)


def test_place_parts(spark):
    # made-up geocoder answers
    names = ["4125, Copperbridge Ct, Harbourside, Amberhaven, 48598, Norvania", "Brookford, 45550", "Solo", None]
    df = spark.createDataFrame([(n,) for n in names], "d string")
    loc = C.location("d")
    got = [tuple(r) for r in df.select(loc["city"], loc["postal_code"], loc["country"]).collect()]
    assert got == [("Amberhaven", "48598", "Norvania"), ("Brookford", "45550", None), ("Solo", None, None),
                   ("Unknown", "Unknown", "Unknown")]


def test_normalized_address(spark):
    df = spark.createDataFrame([("  12  Harbor\tGate  RD ",)], "a string")
    assert df.select(C.normalized_address("a")).first()[0] == "12 harbor gate rd"


values = st.lists(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False), min_size=1, max_size=60)


@settings(max_examples=25, deadline=None)
@given(values, st.integers(1, 7))
def test_exact_sum_ignores_row_order(spark, xs, parts):
    df = spark.createDataFrame([(x, i % 3 + 1) for i, x in enumerate(xs)], "x double, w int")
    a = df.agg(C.exact_sum("x"), C.exact_sum("x", "w")).first()
    b = df.repartition(parts).orderBy(F.rand(parts)).agg(C.exact_sum("x"), C.exact_sum("x", "w")).first()
    assert tuple(a) == tuple(b)
    assert math.isclose(a[0], math.fsum(xs), rel_tol=1e-9, abs_tol=1e-4 * len(xs))
    assert math.isclose(a[1], math.fsum(x * (i % 3 + 1) for i, x in enumerate(xs)), rel_tol=1e-9,
                        abs_tol=1e-4 * len(xs) * 3)


def test_exact_sum_carries_nan_and_huge(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),)], "x double")
    assert math.isnan(df.agg(C.exact_sum("x")).first()[0])
    df = spark.createDataFrame([(1.0,), (1e40,)], "x double")
    assert df.agg(C.exact_sum("x")).first()[0] == 1e40
