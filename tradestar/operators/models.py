"""Learned models built from grouped statistics: transport mode, value forecast, unit-value anomalies.

All three fit with aggregations (counts, sums, approximate quantiles) that Spark
combines on the map side, so training never gathers a group's rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradestar.session import bounded_broadcast

MODE_FEATURES = ["customs_name", "country_origin", "country_origin_destination", "measurement_name", "chapter"]
# Back-off levels, most specific first; the last (no features) is the overall majority.
MODE_LEVELS: list[list[str]] = [
    MODE_FEATURES,
    ["customs_name", "country_origin", "country_origin_destination"],
    ["customs_name", "measurement_name", "chapter"],
    ["customs_name"],
    [],
]


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left").drop(*[f"__r_{k}" for k in keys])


def fit_mode_model(labeled: DataFrame, label: str = "label", levels: list[list[str]] = MODE_LEVELS) -> list[DataFrame]:
    """Per back-off level: the most frequent label per feature combination and its support."""
    tables = []
    for i, keys in enumerate(levels):
        counts = labeled.groupBy(*keys, label).agg(F.count(F.lit(1)).alias("c"))
        best = counts.groupBy(*keys).agg(
            F.max(F.struct("c", F.col(label).alias("m")))["m"].alias(f"mode_{i}"),
            F.sum("c").alias(f"support_{i}"))
        tables.append(best)
    return tables


def attach_levels(targets: DataFrame, model: list[DataFrame], levels: list[list[str]] = MODE_LEVELS) -> DataFrame:
    """Add each level's majority label and support for the row's feature values."""
    out = targets
    for i, (keys, table) in enumerate(zip(levels, model)):
        out = _null_safe_join(out, bounded_broadcast(table), keys) if keys else _overall(out, table, i)
    return out


def choice(start: int, min_support: int, n_levels: int = len(MODE_LEVELS)) -> Column:
    """The label of the first level from ``start`` on with enough support (the last level always answers)."""
    pick = None
    for i in range(start, n_levels):
        ok = F.col(f"support_{i}") >= (min_support if i < n_levels - 1 else 1)
        pick = F.when(ok, F.col(f"mode_{i}")) if pick is None else pick.when(ok, F.col(f"mode_{i}"))
    return pick


def apply_mode_model(targets: DataFrame, model: list[DataFrame], min_support: int = 3, start: int = 0,
                     levels: list[list[str]] = MODE_LEVELS) -> DataFrame:
    """Add ``predicted_mode``: the label of the most specific level (from ``start``) with enough support."""
    out = attach_levels(targets, model, levels)
    drop = [f"mode_{i}" for i in range(len(levels))] + [f"support_{i}" for i in range(len(levels))]
    return out.withColumn("predicted_mode", choice(start, min_support, len(levels))).drop(*drop)


OFFICE_LEVEL = 3
SUPPORTS = (1, 3, 10, 30)


def select_back_off(labeled: DataFrame, label: str = "label", margin: float = 0.005,
                    levels: list[list[str]] = MODE_LEVELS) -> tuple[int, int]:
    """Choose the first back-off level and support threshold on a validation split of ``labeled`` by its ``row_hash``.

    All candidates are scored in one aggregation over the validation rows.  A more
    specific start than the office level is kept only if it beats the office level by
    ``margin`` in accuracy, so extra features must earn their place.
    """
    fit_part, val_part = split_by_hash(labeled, ["row_hash"], 0.75, seed=11)
    joined = attach_levels(val_part, fit_mode_model(fit_part, label, levels), levels)
    cands = [(s, m) for s in range(len(levels)) for m in SUPPORTS]
    row = joined.agg(*[F.avg((choice(s, m, len(levels)) == F.col(label)).cast("double")).alias(f"a{s}_{m}")
                       for s, m in cands]).first()
    acc = {(s, m): (row[f"a{s}_{m}"] or 0.0) for s, m in cands}
    office = acc[(OFFICE_LEVEL, 1)]
    best = max(cands, key=lambda c: (acc[c] - (margin if c[0] < OFFICE_LEVEL else 0.0), c[0]))
    if acc[best] - (margin if best[0] < OFFICE_LEVEL else 0.0) < office:
        return OFFICE_LEVEL, 1
    return best


def _overall(out: DataFrame, table: DataFrame, i: int) -> DataFrame:
    """Attach the single overall-majority row without a join (its values become literals)."""
    row = table.first()
    if row is None:
        return out.withColumn(f"mode_{i}", F.lit(None).cast("string")).withColumn(f"support_{i}", F.lit(0))
    return out.withColumn(f"mode_{i}", F.lit(row[f"mode_{i}"])).withColumn(f"support_{i}", F.lit(row[f"support_{i}"]))


def split_by_hash(df: DataFrame, cols: Sequence[str], train_fraction: float, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Deterministic random split on a hash of the row (stable across reruns and task retries)."""
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(10_000))
    flag = h < int(train_fraction * 10_000)
    tagged = df.withColumn("__train", flag)
    return tagged.where("__train").drop("__train"), tagged.where(~F.col("__train")).drop("__train")


def mode_accuracy(test: DataFrame, model: list[DataFrame], label: str = "label", min_support: int = 3,
                  start: int = 0) -> DataFrame:
    """Accuracy of the back-off model and of the office-majority baseline on held-out rows."""
    pred = apply_mode_model(test, model, min_support, start)
    base = _null_safe_join(pred, bounded_broadcast(model[3]), ["customs_name"])
    base = base.withColumn("baseline", F.coalesce(F.col("mode_3"), F.lit(model_overall(model))))
    return base.agg(F.count(F.lit(1)).alias("n_test"),
                    F.avg((F.col("predicted_mode") == F.col(label)).cast("double")).alias("accuracy"),
                    F.avg((F.col("baseline") == F.col(label)).cast("double")).alias("baseline_accuracy"))


def model_overall(model: list[DataFrame]) -> str | None:
    row = model[-1].first()
    return row[f"mode_{len(model) - 1}"] if row else None


# ---------------------------------------------------------------- forecasting
def linear_trend_forecast(series: DataFrame, keys: Sequence[str], month: str, value: str, horizon: int = 3,
                          half_life: float = 12.0) -> DataFrame:
    """Weighted least-squares trend over each series' whole history (gaps count 0), projected ahead.

    A month weighs half as much as one ``half_life`` months later.  The fit uses only
    weighted sums (1, t, y, t², ty) per series, so it is one aggregation.
    """
    keys = list(keys)
    span = series.groupBy(*keys).agg(F.min(month).alias("first"), F.max(month).alias("last_own"))
    # the latest month of any series, over the small table of series spans
    grid = span.withColumn("last_all", F.max("last_own").over(Window.partitionBy()))
    grid = grid.select(*keys, "last_all", F.explode(F.sequence(
        F.col("first"), F.col("last_all"), F.expr("interval 1 month"))).alias(month))
    filled = grid.join(series.select(*keys, month, value), [*keys, month], "left").withColumn(
        "y", F.coalesce(F.col(value).cast("double"), F.lit(0.0)))
    t = F.months_between(F.col(month), F.col("last_all")).cast("double")
    w = F.pow(F.lit(2.0), F.col("t") / half_life)
    fit = filled.withColumn("t", t).withColumn("w", w).groupBy(*keys, "last_all").agg(
        F.count(F.lit(1)).alias("n_months"), F.sum("w").alias("n"), F.sum(F.expr("w * t")).alias("st"),
        F.sum(F.expr("w * y")).alias("sy"), F.sum(F.expr("w * t * t")).alias("stt"), F.sum(F.expr("w * t * y")).alias("sty"))
    den = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(F.col("n_months") > 1, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / den).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    return ahead.select(*keys, F.add_months("last_all", F.col("h")).alias("date_id"), F.col("h").alias("horizon"),
                        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("h")).alias("forecast_fob"),
                        F.col("slope").alias("trend_per_month"), F.col("n_months").alias("n_months_fit"))


# ---------------------------------------------------------------- unit-value anomalies
def robust_profile(df: DataFrame, keys: Sequence[str], value: str, enough: int = 1, accuracy: int = 1000) -> DataFrame:
    """Per group of at least ``enough`` rows: n, approximate median of ``value`` and of the distances from it."""
    keys = list(keys)
    med = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(value, 0.5, accuracy).alias("med"))
    med = bounded_broadcast(med.where(F.col("n") >= enough))
    return (df.join(med, keys).groupBy(*keys, "n", "med")
            .agg(F.percentile_approx(F.abs(F.col(value) - F.col("med")), 0.5, accuracy).alias("mad")))
