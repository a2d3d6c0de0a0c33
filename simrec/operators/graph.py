"""Connected components of an edge list, by alternating large-star and small-star.

Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
Each round is a grouped aggregation and a join over the current edge set;
the edge set shrinks towards stars centred on each component's smallest
node, and the loop stops when a round leaves it unchanged.  The edges of a
round and each node's smallest neighbour are written to the shared checkpoint
folder, so the lineage stays short, a lost executor only repeats the current
step, and adaptive execution can split the join of a node that holds a large
share of the edges (it cannot split a join with an unfinished aggregate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    ends = F.array(F.struct(F.col("u"), F.col("v")), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))
    return edges.select(F.inline(ends))


def _smallest_neighbour(both: DataFrame) -> DataFrame:
    return materialize(both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m")))


def _large_star(edges: DataFrame) -> DataFrame:
    # for each node u: m = min(u, neighbours); link every larger neighbour to m
    both = _both_ways(edges)
    out = both.where(F.col("v") > F.col("u")).join(_smallest_neighbour(both), "u")
    return _canonical(out.select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    # edges point from the larger to the smaller end; link u and its smaller neighbours to the smallest of them
    m = _smallest_neighbour(edges)
    linked = edges.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _canonical(linked.unionByName(m.select("u", F.col("m").alias("v"))))


def _canonical(edges: DataFrame) -> DataFrame:
    return (
        edges.where(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )


def _digest(edges: DataFrame) -> tuple:
    """Row count and two order-free checksums: equal for equal edge sets."""
    return tuple(
        edges.agg(
            F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64(F.lit(1), "v", "u"))
        ).first()
    )


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, component) where component is the smallest node id of its component.

    ``edges`` has columns (u, v).  Nodes without edges do not appear.
    """
    current = materialize(_canonical(edges.select("u", "v")))
    before = _digest(current)
    for _ in range(max_rounds):
        current = materialize(_small_star(materialize(_large_star(current))))
        after = _digest(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError("connected components did not converge")
    # stars: every edge links a node (u) to its component minimum (v)
    members = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    centres = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return members.unionByName(centres)
