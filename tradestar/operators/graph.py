"""Weighted PageRank as iterated DataFrame joins and aggregations.

Ranks live in a small table (one row per node); each iteration joins it to the edge
table, sums the contributions per target, and adds the teleport and dangling-node
mass.  Lineage is cut with a reliable checkpoint every few iterations, and iteration
stops when the L1 change falls below the tolerance.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradestar.session import materialize


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight", damping: float = 0.85,
             tol: float = 1e-10, check_every: int = 10) -> DataFrame:
    """Stationary PageRank of a weighted directed graph: ``(node, rank)`` with ranks summing to 1.

    Each node passes its rank along out-edges in proportion to weight; nodes without
    out-edges spread theirs uniformly; teleport is uniform over all nodes.
    """
    e = edges.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(F.sum(weight).cast("double").alias("w"))
    out_w = e.groupBy("src").agg(F.sum("w").alias("wsum"))
    e = materialize(e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("wsum")).alias("p")))
    nodes = materialize(e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct())
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    ranks = nodes.withColumn("rank", F.lit(1.0 / n))
    everyone = Window.partitionBy()  # over the node table, one row per node
    for i in count(1):
        # one pass over (rank x out-edges): edge shares, a zero row per node, and dangling mass
        x = ranks.join(e, ranks["node"] == e["src"], "left")
        parts = F.array(
            F.struct(F.col("node").alias("k"), F.lit(0.0).alias("c"),
                     F.when(F.col("dst").isNull(), F.col("rank")).otherwise(F.lit(0.0)).alias("d")),
            F.struct(F.coalesce(F.col("dst"), F.col("node")).alias("k"),
                     F.when(F.col("dst").isNotNull(), F.col("rank") * F.col("p")).otherwise(F.lit(0.0)).alias("c"),
                     F.lit(0.0).alias("d")))
        sums = (x.select(F.explode(parts).alias("t")).select("t.*")
                .groupBy(F.col("k").alias("node")).agg(F.sum("c").alias("c"), F.sum("d").alias("d")))
        new = sums.select("node", ((1 - damping) / n + damping * (F.col("c") + F.sum("d").over(everyone) / n))
                          .alias("rank"))
        if i % check_every == 0:
            new = materialize(new)
            delta = (new.join(ranks.withColumnRenamed("rank", "old"), "node")
                     .agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0])
            ranks = new
            if delta is not None and delta < tol:
                break
        else:
            ranks = new
    return ranks
