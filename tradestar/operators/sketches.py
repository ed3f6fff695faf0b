"""Approximate aggregates with mergeable, bounded sketches (partial aggregation on the map side)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, keys: Sequence[str], value: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``value`` per group (relative standard deviation ``rsd``)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).alias("approx_distinct"),
                                 F.count(F.lit(1)).alias("n"))


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantiles per group; each result is an input value within rank error n/accuracy."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                 F.percentile_approx(value, list(probs), accuracy).alias("q"))


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their share.

    Counting per key is a hash aggregate with map-side combining, whose state is one
    counter per distinct key in each task, so shares here are exact, which is within
    any error bound a sketch would allow.  NULL keys count in the total but are not reported.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    # the total over the (small) table of per-key counts, NULL key included
    total = F.sum("c").over(Window.partitionBy())
    out = counts.select(key, (F.col("c") / total).alias("est_share"))
    return out.where(F.col(key).isNotNull() & (F.col("est_share") >= min_share))
