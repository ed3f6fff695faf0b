"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the number of times the mix should read it.  Each source has a word
target, and short and long documents should keep the shares of all words that they have in the
corpus, whatever the sources they come from.  Among the rates that meet this, entropy balancing
takes those closest to reading every word once.  They have the form exp(multiplier of the source +
multiplier of the length), up to the most copies allowed.  The multipliers minimise a convex dual:
each Newton step sums gradient and Hessian over the sources, which are solved where they lie.
Rates are then rounded to whole copies so that rounding errors cancel within a source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradestar.session import bounded_broadcast, materialize

SOURCE_WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
# Lengths are classed by doubling; the last class holds all longer documents.
LENGTH_CLASSES = 16
NEWTON_STEPS = 40
# Sources come first: length shares that the targets rule out are met as closely as this weight asks.
SLACK = 1e-4
SOURCES_PER_TASK = 50_000
# Documents rounded together; a larger source is split by a hash of the document.
BLOCK_DOCUMENTS = 5_000


def text_size(text: Column) -> Column:
    """Number of words, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add each source's word ``target`` to one row per source with its ``source_size``.

    Sources in code point order, null last, take the weights in turn and share all words by
    them.  A target stops at ``max_copies`` times its source, and the rest shares the excess.
    The level per unit of weight that leaves nothing over is the largest of the levels found
    when the first 0, 1, 2, ... sources in the order of their limits are held at them.
    """
    in_turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    share = F.element_at(F.array(*map(F.lit, weights)), (in_turn % len(weights) + 1).cast("int"))
    ranked = sources.withColumn("weight", share).withColumn("most", F.col("source_size") * max_copies)
    everything = Window.partitionBy()
    limited_before = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    held = F.coalesce(F.sum("most").over(limited_before), F.lit(0))
    free_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(limited_before), F.lit(0))
    level = (F.sum("source_size").over(everything) - held) / free_weight
    return (ranked.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * F.col("level")))
            .drop("weight", "most", "level"))


def length_class(size: Column) -> Column:
    return F.least(F.floor(F.log2(F.greatest(size, F.lit(1)))), F.lit(LENGTH_CLASSES - 1)).cast("int")


def source_multipliers(words: np.ndarray, target: np.ndarray, of_length: np.ndarray, max_copies: int) -> np.ndarray:
    """The multiplier with which each source (a row of ``words`` by length) meets its target, found by bisection."""
    low, high = np.full(len(words), -60.0), np.full(len(words), 60.0)
    for _ in range(64):
        middle = (low + high) / 2
        short = (words * np.minimum(max_copies, np.exp(middle[:, None] + of_length))).sum(axis=1) < target
        low, high = np.where(short, middle, low), np.where(short, high, middle)
    return high


def dual_sums(words: np.ndarray, target: np.ndarray, of_length: np.ndarray, max_copies: int) -> np.ndarray:
    """The sources' part of the dual, of its gradient and of its Hessian, flat, at the best multiplier of each source."""
    own = source_multipliers(words, target, of_length, max_copies)
    exponent = own[:, None] + of_length
    rate = np.minimum(max_copies, np.exp(exponent))
    value = (words * (rate + max_copies * np.maximum(0, exponent - np.log(max_copies)))).sum() - (target * own).sum()
    free = words * rate * (rate < max_copies)
    share = free / np.maximum(free.sum(axis=1, keepdims=True), 1e-300)
    return np.concatenate([[value], (words * rate).sum(axis=0), (np.diag(free.sum(axis=0)) - free.T @ share).ravel()])


def length_multipliers(sources: DataFrame, max_copies: int = MAX_COPIES) -> np.ndarray:
    """Minimise the dual by Newton steps; ``sources`` has ``words`` by length and ``target``."""
    def summed(of_length: np.ndarray) -> np.ndarray:
        def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                sums = dual_sums(np.stack(rows["words"]).astype(float), rows["target"].to_numpy(), of_length, max_copies)
                yield pd.DataFrame({"sums": [sums]})

        return sum((np.array(r.sums) for r in sources.select("words", "target").mapInPandas(part, "sums array<double>").collect()), np.zeros(1))

    by_length = [F.sum(F.get("words", F.lit(c))).cast("double") for c in range(LENGTH_CLASSES)]
    total, *corpus = sources.agg(F.sum("target"), *by_length).first()
    of_length = np.zeros(LENGTH_CLASSES)
    if not total:
        return of_length
    wanted = np.array(corpus) / sum(corpus)

    def dual(at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        sums = summed(at) / total
        gradient, hessian = sums[1:LENGTH_CLASSES + 1], sums[LENGTH_CLASSES + 1:].reshape(LENGTH_CLASSES, LENGTH_CLASSES)
        return sums[0] - wanted @ at + SLACK / 2 * at @ at, gradient - wanted + SLACK * at, hessian + SLACK * np.eye(LENGTH_CLASSES)

    value, gradient, hessian = dual(of_length)
    for _ in range(NEWTON_STEPS):
        if np.abs(gradient).max() < 1e-7:
            break
        step = -np.linalg.solve(hessian, gradient)
        step /= max(1.0, np.abs(step).max() / 2)
        length = 1.0
        while length > 1e-6:
            tried = dual(of_length + length * step)
            if tried[0] <= value + 1e-4 * length * (gradient @ step) + 1e-14:
                break
            length /= 2
        else:
            break
        of_length, (value, gradient, hessian) = of_length + length * step, tried
    return of_length.round(9)


def _copies(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("size", "descending"), ("row_hash", "ascending")])
    copies, owed = [], 0.0
    for size, rate, n_rows, most in zip(*(rows[c].to_pylist() for c in ("size", "rate", "n_rows", "max_copies"))):
        owed += n_rows * size * rate
        n = min(most, max(0, round(owed / (n_rows * size)))) if size else 0
        owed -= n * n_rows * size
        copies.append(n)
    return rows.select(["doc_id", "source", "size", "text_hash", "n_rows", "source_size", "target"]).append_column("copies", pa.array(copies, pa.int64()))


def _row_key() -> list[Column]:
    """What tells documents apart; rows that agree in all of it get the same number of copies."""
    return [F.col("doc_id"), F.col("source"), text_size(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash")]


def _mixed(documents: DataFrame, weights: tuple[int, ...], max_copies: int) -> DataFrame:
    """Copies of each distinct row: doc_id, source, size, text_hash, n_rows, source_size, target, copies."""
    distinct = materialize(documents.select(*_row_key()).groupBy("doc_id", "source", "size", "text_hash").agg(F.count(F.lit(1)).alias("n_rows")))
    n_words = F.col("size") * F.col("n_rows")
    by_length = [F.sum(F.when(length_class(F.col("size")) == c, n_words).otherwise(0)) for c in range(LENGTH_CLASSES)]
    sources = distinct.groupBy("source").agg(F.sum(n_words).alias("source_size"), F.count(F.lit(1)).alias("n_distinct"), F.array(*by_length).alias("words"))
    sources = materialize(source_targets(sources, weights, max_copies))
    # few tasks in a fixed order, so that reruns add up the same numbers in the same way
    sources = materialize(sources.repartitionByRange(1 + sources.count() // SOURCES_PER_TASK, "source").sortWithinPartitions("source"))
    of_length = length_multipliers(sources, max_copies)

    @F.pandas_udf("double")
    def multiplier(words: pd.Series, target: pd.Series) -> pd.Series:
        return pd.Series(source_multipliers(np.stack(words).astype(float), target.to_numpy(), of_length, max_copies))

    balanced = bounded_broadcast(sources.select(F.col("source").alias("name"), "source_size", "target", "n_distinct", multiplier("words", "target").alias("multiplier")))
    by_class = F.element_at(F.array(*map(F.lit, of_length.tolist())), length_class(F.col("size")) + 1)
    row_hash = F.xxhash64("doc_id", "text_hash")
    rated = (distinct.join(balanced, F.col("source").eqNullSafe(F.col("name"))).withColumn("row_hash", row_hash)
             .withColumn("block", F.pmod("row_hash", F.ceil(F.col("n_distinct") / BLOCK_DOCUMENTS)))
             .withColumn("rate", F.least(F.lit(float(max_copies)), F.exp(F.col("multiplier") + by_class))).withColumn("max_copies", F.lit(max_copies)))
    return rated.groupBy("source", "block").applyInArrow(
        _copies, "doc_id long, source string, size long, text_hash long, n_rows long, source_size long, target double, copies long")


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """How often the mix takes each document: doc_id, size, source_size, target, copies.

    Reads doc_id, text and source; other columns are ignored.  Null is a source of its own.
    Documents without words are never taken.  From the longest document to the shortest,
    each takes the whole number of copies that best settles the words still owed, so a source
    ends within about half of its shortest documents of its target, and reruns agree.  Every row
    is returned; repeated rows, with or without a doc_id, count in full and get the same copies.
    """
    mixed = _mixed(documents, weights, max_copies)
    return mixed.select("doc_id", "size", "source_size", "target", "copies", F.explode(F.sequence(F.lit(1).cast("long"), "n_rows"))).drop("col")


def take_copies(documents: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """The mix itself: every taken document with all its columns, once for each copy, numbered in ``copy``.

    A column ``copy`` of the documents is replaced.  Rows are treated as by :func:`mix_sources`.
    """
    names = ["doc_id", "source", "size", "text_hash"]
    taken = _mixed(documents, weights, max_copies).where("copies > 0").select(F.struct(*names).alias("taken_key"), "copies")
    kept = [c for c in documents.columns if c != "copy"]
    keyed = documents.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("document"), F.struct(*_row_key()).alias("key"))
    same = [F.col(f"key.{c}").eqNullSafe(F.col(f"taken_key.{c}")) for c in names]
    copy = F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy")
    return keyed.join(taken, same).select("document.*", copy)
