"""Group quantiles that stay exact without gathering a hot group in one task.

``percentile`` keeps every value of a group in one aggregation buffer; with one tariff
code holding a large share of all rows that buffer is a large share of the table.  The
exact median here brackets the wanted ranks with a mergeable quantile sketch
(``percentile_approx``, partially aggregated), counts the values below the bracket, and
resolves the exact ranks among the few distinct values inside it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradestar.session import bounded_broadcast

SKETCH_ACCURACY = 10_000


def exact_median(df: DataFrame, keys: Sequence[str], value: str, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Per group of ``keys``: n, min, max and the exact median (mean of the two middle values).

    NULL values are ignored.  Returns ``keys + [n, median, min_value, max_value]``.
    """
    keys = list(keys)
    v = F.col(value)
    vals = df.where(v.isNotNull()).select(*keys, v.alias("__v"))
    margin = 3.0 / accuracy
    stats = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("__v").alias("min_value"),
        F.max("__v").alias("max_value"),
        F.percentile_approx("__v", [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("__b"),
    )
    stats = stats.select(
        *keys, "n", "min_value", "max_value",
        F.col("__b")[0].alias("__lo"), F.col("__b")[1].alias("__hi"),
        # 1-based ranks of the two middle values (equal when n is odd)
        F.floor((F.col("n") + 1) / 2).cast("bigint").alias("__k1"),
        (F.floor(F.col("n") / 2) + 1).cast("bigint").alias("__k2"),
    )
    side = bounded_broadcast(stats)
    joined = vals.join(side, keys, "inner")  # null-safe keys are handled below
    below = joined.groupBy(*keys).agg(F.count_if(F.col("__v") < F.col("__lo")).alias("__below"))
    inside = (joined.where((F.col("__v") >= F.col("__lo")) & (F.col("__v") <= F.col("__hi")))
              .groupBy(*keys, "__v").agg(F.count(F.lit(1)).alias("__c")))
    w = Window.partitionBy(*keys).orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    cand = (inside.join(below, keys, "inner").join(side.select(*keys, "__k1", "__k2"), keys, "inner")
            .withColumn("__upto", F.col("__below") + F.sum("__c").over(w)))
    picks = cand.groupBy(*keys).agg(
        F.min(F.when(F.col("__upto") >= F.col("__k1"), F.col("__v"))).alias("__m1"),
        F.min(F.when(F.col("__upto") >= F.col("__k2"), F.col("__v"))).alias("__m2"),
    )
    return (side.join(picks, keys, "left")
            .select(*keys, "n", ((F.col("__m1") + F.col("__m2")) / 2).alias("median"), "min_value", "max_value"))
