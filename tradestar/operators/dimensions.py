"""Dimension operators: distinct values, surrogate keys, best row per key and id lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradestar.session import DEFAULT_BROADCAST_ROWS, bounded_broadcast, materialize


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, NULL counted as a value (partial + final hash aggregate)."""
    return df.select(column).distinct()


def distinct_tuples(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """Distinct combinations of several columns, computed ones included."""
    return df.select(*columns).distinct()


def surrogate_key(distinct: DataFrame, value: str, id_name: str) -> DataFrame:
    """Number distinct values 1..n by ascending code point order, NULL first.

    The numbering window has no partition key, so it runs in one task; it must only
    ever see the output of :func:`distinct_values` (offices, modes, units), never
    fact-sized rows.
    """
    w = Window.orderBy(F.col(value).asc_nulls_first())
    return distinct.select(F.row_number().over(w).cast("bigint").alias(id_name), F.col(value))


def numbered_dimension(df: DataFrame, value: str, id_name: str) -> DataFrame:
    """Distinct values numbered 1..n and sorted by name (the dimension as published)."""
    return surrogate_key(distinct_values(df, value), value, id_name).orderBy(F.col(value).asc_nulls_first())


def sort_dimension(dim: DataFrame, column: str) -> DataFrame:
    """Order a dimension by name, ascending, NULL first."""
    return dim.orderBy(F.col(column).asc_nulls_first())


def completeness_key(rubro: str = "rubro", chapter: str = "desc_capitulo", heading: str = "desc_partida",
                     unclassified: str = "NT") -> Column:
    """Sort key of a row's description quality; smaller is better.

    A usable rubro (not NULL, not the unclassified code) first, then a present
    chapter, then rubro, chapter and heading ascending with NULL last.
    """
    r, c, h = F.col(rubro), F.col(chapter), F.col(heading)
    bad_rubro = (r.isNull() | (r == unclassified)).cast("int")
    return F.struct(
        bad_rubro.alias("k0"),
        c.isNull().cast("int").alias("k1"),
        r.isNull().cast("int").alias("k2"),
        r.alias("k3"),
        c.isNull().cast("int").alias("k4"),
        c.alias("k5"),
        h.isNull().cast("int").alias("k6"),
        h.alias("k7"),
    )


def best_described(df: DataFrame, key: str = "hs_code", rubro: str = "rubro", chapter: str = "desc_capitulo",
                   heading: str = "desc_partida") -> DataFrame:
    """The best-described row per key (NULL key is a group of its own).

    Implemented as a ``min`` over a struct sort key, which Spark aggregates partially
    on the map side, so a hot key never gathers its rows in one task.
    """
    best = F.min(F.struct(completeness_key(rubro, chapter, heading).alias("k"),
                          F.col(rubro).alias("r"), F.col(chapter).alias("c"), F.col(heading).alias("h")))
    return (df.groupBy(key).agg(best.alias("b"))
            .select(F.col(key), F.col("b.r").alias(rubro), F.col("b.c").alias(chapter),
                    F.col("b.h").alias(heading)))


# Rows that one piece of a counted tuple expands to at most.
PIECE_ROWS = 10_000


def rank_by_completeness(df: DataFrame, key: str = "hs_code", rubro: str = "rubro", chapter: str = "desc_capitulo",
                         heading: str = "desc_partida", chunks: int = 64, ranges: int | None = None) -> DataFrame:
    """Number the rows of each key 1, 2, ... from best to worst described.

    Rows equal in all four columns are interchangeable, so a rank is a position in the
    ordered multiset of (key, rubro, chapter, heading).  Rows are first counted per
    distinct tuple and hash chunk (partial aggregation; a hot key is spread over
    ``chunks`` groups).  The counted tuples are then range-partitioned by (key, sort key,
    chunk), so Spark's sampled boundaries split a key with many distinct descriptions
    over several tasks, and stored, so every branch below sees the same ranges.  Running
    counts are taken per (range, key), the few per-range totals give each range its
    offset within the key.  The ranks of a chunk are cut into pieces of bounded length, which
    are dealt over all tasks before ``sequence`` regenerates their rows.
    """
    spark = df.sparkSession
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(chunks))
    counted = (df.select(key, rubro, chapter, heading, salt.alias("chunk"))
               .groupBy(key, rubro, chapter, heading, "chunk").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("__k", completeness_key(rubro, chapter, heading)))
    n_ranges = ranges or max(1, spark.sparkContext.defaultParallelism)
    ordered = materialize(counted.repartitionByRange(n_ranges, F.col(key).asc_nulls_first(), F.col("__k"),
                                                     F.col("chunk")).withColumn("__pid", F.spark_partition_id()))
    local = Window.partitionBy("__pid", key).orderBy("__k", "chunk").rowsBetween(Window.unboundedPreceding, 0)
    ranged = ordered.withColumn("__upto", F.sum("n").over(local))
    totals = ordered.groupBy("__pid", key).agg(F.sum("n").alias("__t"))
    before = Window.partitionBy(key).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col("__pid").alias("__p"), F.col(key).alias("__key"),
                            F.coalesce(F.sum("__t").over(before), F.lit(0)).alias("__off"))
    offsets = bounded_broadcast(offsets)
    cond = (ranged["__pid"] == offsets["__p"]) & ranged[key].eqNullSafe(offsets["__key"])
    upto = ranged.join(offsets, cond, "left").withColumn("upto", F.col("__off") + F.col("__upto"))
    starts = F.sequence(F.col("upto") - F.col("n") + 1, F.col("upto"), F.lit(PIECE_ROWS).cast("bigint"))
    pieces = (upto.select(key, rubro, chapter, heading, "upto", F.explode(starts).alias("__from"))
              .repartition(n_ranges, F.col(key), F.col("__from")))
    last = F.least("upto", F.col("__from") + F.lit(PIECE_ROWS - 1))
    return pieces.select(key, rubro, chapter, heading,
                         F.explode(F.sequence(F.col("__from").cast("int"), last.cast("int"))).alias("row_rank"))


def filter_first_rank(ranked: DataFrame, rank: str = "row_rank") -> DataFrame:
    """Keep the rows ranked first."""
    return ranked.where(F.col(rank) == 1)


def lookup_side(lookup: DataFrame, lookup_key: str | Sequence[str], id_col: str, store: bool = True,
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """A lookup reduced to one id per non-NULL key (the smallest), ready to join.

    A duplicate key can then never multiply rows.  The side is broadcast only when its
    measured size allows; ``store`` checkpoints it first (for sides derived from big inputs).
    """
    rkeys = [lookup_key] if isinstance(lookup_key, str) else list(lookup_key)
    tmp = [f"__lk{i}" for i in range(len(rkeys))]
    side = (lookup.groupBy(*[F.col(r).alias(t) for r, t in zip(rkeys, tmp)])
            .agg(F.min(id_col).alias("__id")))
    side = side.where(F.expr(" AND ".join(f"`{t}` IS NOT NULL" for t in tmp)))
    return bounded_broadcast(side, max_broadcast_rows, store=store)


def lookup_id(left: DataFrame, lookup: DataFrame, left_key: str | Sequence[str], lookup_key: str | Sequence[str],
              id_col: str, out: str | None = None, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
              side: DataFrame | None = None, store: bool = True) -> DataFrame:
    """Left-join an id by exact equality; NULL or unknown keys keep their row with a NULL id.

    ``side`` may pass a side already prepared by :func:`lookup_side` to reuse it.
    """
    lkeys = [left_key] if isinstance(left_key, str) else list(left_key)
    out = out or id_col
    tmp = [f"__lk{i}" for i in range(len(lkeys))]
    if side is None:
        side = lookup_side(lookup, lookup_key, id_col, store, max_broadcast_rows)
    cond = None
    for lk, t in zip(lkeys, tmp):
        c = left[lk] == side[t]
        cond = c if cond is None else cond & c
    joined = left.join(side, cond, "left")
    return joined.drop(*tmp).withColumnRenamed("__id", out)
