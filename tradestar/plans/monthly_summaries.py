"""Estimates over any twelve months from small summaries stored per month.

Loading a month stores, for each month its rows declare, the number of items and two mergeable
sketches: one of the distinct brands, one of the item values.  A window of months is answered by
merging its summaries, so no item is read again, and a new month never touches earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestar.plans import star

# 2^14 registers: a standard error of 0.8% on distinct brands, 16 kB at most for each summary.
BRAND_SKETCH_BITS = 14
# Ranks of item values are off by about 0.25% of the items, well within 1%.
VALUE_SKETCH_SIZE = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_summaries(raw: DataFrame) -> DataFrame:
    """One row for each load period and declared month (NULL if unknown): items and sketches of brands and values."""
    stg = star.staging(raw, "load_period")
    items = stg.select("load_period", star.date_id(stg).alias("date_id"), F.when(F.col("brand") != "", F.col("brand")).alias("brand"),
                       F.col("usd_fob").cast("double").alias("usd_fob"))
    return items.groupBy("load_period", "date_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.count("usd_fob").alias("n_values"),
        F.hll_sketch_agg("brand", BRAND_SKETCH_BITS).alias("brands"),
        F.kll_sketch_agg_double("usd_fob", VALUE_SKETCH_SIZE).alias("values"))


def store_months(raw: DataFrame, summary_dir: str) -> None:
    """Summarise the load periods in ``raw``; summaries of the same periods are replaced, all others stay unread."""
    (monthly_summaries(raw).hint("rebalance", "load_period").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("load_period").parquet(summary_dir))


def _merged(summaries: DataFrame, key: str) -> DataFrame:
    return summaries.groupBy(key).agg(
        F.sum("n_items").alias("n_items"), F.sum("n_values").alias("n_values"),
        F.hll_union_agg("brands").alias("brands"), F.kll_merge_agg_double("values").alias("values"))


def rolling_year_estimates(spark: SparkSession, summary_dir: str, months: int = 12) -> DataFrame:
    """Items, distinct brands and item value quantiles of the ``months`` months up to each month with rows.

    Late rows count in the month they declare.  Quantiles are NULL in a window without values.
    """
    by_month = _merged(spark.read.parquet(summary_dir).where("date_id is not null"), "date_id")
    ends = F.sequence("date_id", F.add_months("date_id", months - 1), F.expr("interval 1 month"))
    in_windows = by_month.withColumn("window_end", F.explode(ends))
    with_rows = by_month.select(F.col("date_id").alias("window_end"))
    merged = _merged(in_windows.join(with_rows, "window_end", "left_semi"), "window_end")
    quantiles = [F.when(F.col("n_values") > 0, F.kll_sketch_get_quantile_double("values", F.lit(q))).alias(name) for name, q in QUANTILES.items()]
    return merged.select(F.col("window_end").alias("date_id"), "n_items", F.hll_sketch_estimate("brands").alias("approx_brands"), *quantiles)
