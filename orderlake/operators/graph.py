"""Connected components of an undirected edge list, as iterated DataFrame joins.

Min-label propagation with the large-star / small-star steps: every round
links each node to the smallest label among its neighbours, and the edge set
shrinks towards stars around component minima.  The number of rounds grows
with the logarithm of the component diameter, not with the data.  Each
round's edges are checkpointed into the shared folder, so lineage stays
short and a lost executor recomputes one round at most.

No group is ever collected: a node with very many neighbours only produces
one (neighbour, min label) row per neighbour in each step.  The labels are
written before the edges are joined to them, which lets adaptive execution
split the edges of such a node over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import shared_dir

MAX_ROUNDS = 64


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("m")).checkpoint()
    out = both.join(low, "src").filter(F.col("dst") > F.col("src"))
    return out.select(F.col("dst").alias("src"), F.col("m").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    low = oriented.groupBy("src").agg(F.min("dst").alias("m")).checkpoint()
    j = oriented.join(low, "src")
    to_min = j.select(F.col("dst").alias("src"), F.col("m").alias("dst")).filter(F.col("src") != F.col("dst"))
    self_min = low.select("src", F.col("m").alias("dst"))
    return to_min.unionByName(self_min).distinct()


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(node, component) for every node that appears in ``edges`` (src, dst).

    The component id is the smallest node of the component in the column's
    ordering.  Self-loops are allowed and keep a lone node in the output.
    """
    shared_dir(edges.sparkSession)
    e = edges.select("src", "dst").filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
    nodes = e.select(F.col("src").alias("node")).unionByName(e.select(F.col("dst").alias("node"))).distinct()
    e = e.filter(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    e = e.checkpoint(eager=True)
    previous = None
    for _ in range(max_rounds):
        e = _small_star(_large_star(e)).checkpoint(eager=True)
        fingerprint = e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if fingerprint == previous:
            break
        previous = fingerprint
    else:
        raise RuntimeError("connected components did not converge")
    labels = e.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return nodes.join(labels, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
