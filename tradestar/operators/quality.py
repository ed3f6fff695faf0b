"""Declared data checks: not-null, unique and accepted values, and the combined report.

Each check finds violations with one aggregation; the report runs one pass per model
for its not-null and accepted-value checks and one grouped count per unique check.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradestar.customs import DECLARED_CHECKS


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring in more than one row, with their row count."""
    return (df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1))


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values outside ``values`` (exact, case-sensitive), with their row count."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
            .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n_records")))


def not_null_counts(models: Mapping[str, DataFrame],
                    checks: Sequence[tuple[str, str, str, tuple[str, ...] | None]] = DECLARED_CHECKS) -> DataFrame:
    """One row per declared not-null check with its count of NULL rows."""
    parts = []
    for model in dict.fromkeys(m for m, _, c, _ in checks if c == "not_null"):
        cols = [col for m, col, c, _ in checks if m == model and c == "not_null"]
        counts = models[model].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(counts.select(F.lit(model).alias("model"), F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("failures")) for c in cols
        ])).alias("x")).select("model", "x.column_name", "x.failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(models: Mapping[str, DataFrame],
                   checks: Sequence[tuple[str, str, str, tuple[str, ...] | None]] = DECLARED_CHECKS) -> DataFrame:
    """Run every declared check; one row per check with its failure count (0 passes).

    not_null counts NULL rows; unique counts distinct non-NULL values occurring more
    than once; accepted_values counts distinct non-NULL offending values.  Each model is
    read once for all of its not-null and accepted-value checks (one aggregation), and
    once more per unique check (a grouped count).
    """
    parts = []
    for model in dict.fromkeys(m for m, _, _, _ in checks):
        row_checks = [(c, k, v) for m, c, k, v in checks if m == model and k in ("not_null", "accepted_values")]
        if row_checks:
            aggs = []
            for i, (column, check, values) in enumerate(row_checks):
                col = F.col(column)
                if check == "not_null":
                    aggs.append(F.count_if(col.isNull()).cast("bigint").alias(f"c{i}"))
                else:
                    bad = F.when(col.isNotNull() & ~col.isin(list(values or ())), col)
                    aggs.append(F.countDistinct(bad).cast("bigint").alias(f"c{i}"))
            one = models[model].agg(*aggs)
            parts.append(one.select(F.explode(F.array(*[
                F.struct(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                         F.lit(check).alias("check_name"), F.col(f"c{i}").alias("failures"))
                for i, (column, check, _) in enumerate(row_checks)])).alias("x")).select("x.*"))
        for m, column, check, _ in checks:
            if m == model and check == "unique":
                bad = check_unique(models[model], column)
                parts.append(bad.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
                    F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(check).alias("check_name"),
                    "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def failed_checks(report: DataFrame) -> list[tuple[str, str, str, int]]:
    """The failing rows of a (small, one row per check) report, collected for a publish decision."""
    return [(r.model, r.column_name, r.check_name, r.failures)
            for r in report.where(F.col("failures") > 0).collect()]


class QualityCheckFailed(RuntimeError):
    """Raised when a build fails a declared check and must not be published."""
