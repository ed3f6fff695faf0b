"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradestar.session import materialize

# Edges in one partition; small graphs then cost few files in every round.
PARTITION_EDGES = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``; a component is its smallest node.

    Every round links each node's neighbours to the smallest of them, first the larger
    neighbours and then the smaller ones, so the longest path shrinks by a constant factor
    and hubs become stars around their smallest node.  Rounds go on until no edge changes.
    """
    links = materialize(edges.where("a is not null and b is not null and a != b")
                        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct())
    seen = None
    while (state := _fingerprint(links)) != seen:
        seen = state
        links = links.coalesce(1 + state[0] // PARTITION_EDGES)
        both = links.unionAll(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        links = _link_to_lowest(both, both.groupBy("node").agg(F.min("low").alias("least")), larger=True)
        links = links.coalesce(1 + 2 * state[0] // PARTITION_EDGES)
        links = materialize(_link_to_lowest(links, links.groupBy("node").agg(F.min("low").alias("least")), larger=False))
    members = links.select("node", F.col("low").alias("component"))
    return members.unionAll(members.select(F.col("component").alias("node"), "component").distinct())


def _link_to_lowest(links: DataFrame, lowest: DataFrame, larger: bool) -> DataFrame:
    lowest = lowest.select("node", F.least("node", "least").alias("least"))
    joined = links.join(lowest, "node")
    if larger:
        linked = joined.where(F.col("low") > F.col("node")).select(F.col("low").alias("node"), F.col("least").alias("low"))
    else:
        linked = joined.select(F.explode(F.array("node", "low")).alias("node"), F.col("least").alias("low"))
    return linked.where(F.col("node") != F.col("low")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    hashed = F.xxhash64("node", "low")
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(hashed), F.sum(F.shiftright(hashed, 20))).first())
