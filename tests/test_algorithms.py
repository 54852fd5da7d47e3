"""Connected components and exact quantiles against brute force; approximate jobs within bounds."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.operators import graph, quantiles, rollups
from orderlake.plans import analytics
from orderlake.sources.tables import Tables


def union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in list(parent)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_connected_components(spark, seed):
    rng = random.Random(seed)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]  # a long chain
    edges += [("hub", f"h{i}") for i in range(30)]  # a star around one hot node
    got = {r.node: r.component for r in
           graph.connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == union_find(edges)


def test_exact_quantiles_with_narrowing(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.normal(100, 30, 4000), np.full(500, 42.0), rng.exponential(900, 500)])
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(4)
    ordered = np.sort(values)
    for rank in (0, 1, 1999, 2500, 4999):
        assert quantiles.value_at_rank(df, "x", rank, local_rows=50) == ordered[rank]
    for q in (0.25, 0.5, 0.75):
        got = quantiles.interpolated_quantile(df, "x", q)
        assert math.isclose(got, float(np.quantile(values, q)), rel_tol=1e-12)


def test_segment_limits_are_strict(spark):
    rows = spark.createDataFrame([(str(n), n) for n in (899, 900, 901, 3500, 3501)], "customerId string, w int")
    labels = {r.customerId: r.segment for r in rollups.customer_segments(rows, "w").collect()}
    assert labels == {"899": "Normal", "900": "Normal", "901": "Regular", "3500": "Regular", "3501": "VIP"}


def test_top_k_breaks_ties_by_key(spark):
    # c08..c11 tie for ranks 9 to 12; the key decides who makes the cut.
    rows = spark.createDataFrame([(f"c{i:02d}", 1.0 if i >= 8 else 100.0 - i) for i in reversed(range(12))],
                                 "city string, revenue_usd double")
    top = rollups.top_k(rows, 10, [F.desc("revenue_usd"), F.asc("city")]).collect()
    assert [r.city for r in top][-2:] == ["c08", "c09"] and [r["rank"] for r in top] == list(range(1, 11))


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r.order_date: r.approx_customers for r in analytics.approx_distinct_customers_daily(spark, sf001).collect()}
    b = Tables(spark, sf001).bronze_orders
    from orderlake.functions.columns import order_time
    exact = (b.select(F.to_date(order_time("parsedValue.orderDate")).alias("d"), "parsedValue.customerId")
             .filter("d IS NOT NULL").groupBy("d").agg(F.count_distinct("customerId").alias("n")).collect())
    assert set(got) == {r.d for r in exact}
    for r in exact:
        assert abs(got[r.d] - r.n) <= 0.05 * r.n


def test_approx_quantiles_rank_bound(spark, sf001):
    got = {r.paymentMethod: r for r in analytics.approx_amount_quantiles(spark, sf001).collect()}
    t = Tables(spark, sf001)
    from orderlake.operators import enrich
    rows = enrich.with_usd(t.bronze_orders.select("parsedValue.paymentMethod", "parsedValue.totalAmount"),
                           t.coin_rates).select("paymentMethod", "totalAmountUSD").collect()
    by_method = {}
    for r in rows:
        by_method.setdefault(r.paymentMethod, []).append(r.totalAmountUSD)
    for method, vals in by_method.items():
        vals.sort()
        n = len(vals)
        assert got[method].n_orders == n
        for q, v in ((0.5, got[method].p50), (0.95, got[method].p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_rings_match_union_find(spark, data_dir, name):
    import os

    from orderlake.plans import fraud, sql
    from tests.oracle import duck

    folder = os.path.join(data_dir, name)
    con = duck(folder)
    norm = "trim(regexp_replace(lower({0}), '\\s+', ' ', 'g'))"
    customers = con.execute(f"SELECT customer_id, {norm.format('address')} FROM customers").fetchall()
    deliveries = con.execute(f"""
        WITH {sql.FIRST_COPIES}
        SELECT f.parsedValue.customerId, c.customer_id FROM first_copies f
        JOIN customers c ON {norm.format('f.parsedValue.shippingAddress')} = {norm.format('c.address')}
        WHERE f.parsedValue.customerId IN (SELECT customer_id FROM customers)
          AND f.parsedValue.customerId <> c.customer_id
        GROUP BY 1, 2 HAVING count(*) >= 3""").fetchall()
    by_home = {}
    for cid, home in customers:
        by_home.setdefault(home, []).append(cid)
    edges = [(cid, cid) for cid, _ in customers]
    edges += [(ids[0], other) for ids in by_home.values() for other in ids[1:]]
    edges += deliveries
    comp = union_find(edges)
    members = {}
    for node, root in comp.items():
        members.setdefault(root, []).append(node)
    want = {n: (min(ms, key=lambda s: s.encode()), len(ms))
            for ms in members.values() if len(ms) >= 2 for n in ms}
    got = {r.customer_id: (r.ring_id, r.ring_size) for r in fraud.shared_address_rings(spark, folder).collect()}
    assert got == want


def test_quantile_among_repeated_values(spark):
    from orderlake.operators.quantiles import value_at_rank

    values = [1.0] * 5 + [2.0] * 1000 + [3.0] * 7
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for rank in (0, 4, 5, 500, 1004, 1005, 1011):
        assert value_at_rank(df, "v", rank, local_rows=50) == values[rank]
