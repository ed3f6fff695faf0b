"""Removal of long repeated byte strings with sparse suffix arrays.

Two places share a string of ``length`` bytes exactly if they share its anchor, the run of
``length // 2`` bytes with the smallest hash in it.  So suffixes are sorted only where they start at
an anchor, and only among anchors of equal bytes, which spreads the work over many small suffix
arrays.  A stack scan of the common prefixes of neighbours yields their interval tree; what stands to
the left of an interval's suffixes tells how far each repeat reaches back and when it is maximal.

Anchors that too many different passages share are split: the strings around such an anchor are
dealt into ranges by where they start, and those of one range share more bytes than the anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType

from tradestar.llm.text import SpanHashes
from tradestar.session import bounded_broadcast, materialize

LENGTH = 400
# Different passages around one anchor that are compared in one suffix array; more are split into ranges.
GROUP_PASSAGES = 1_000
RANGES = 4
# Passages in one task, of many anchors.
TASK_PASSAGES = 10_000
_PLACE = ["document", "text_hash", "at"]
_SPANS = "document long, text_hash long, span long"


def _encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def _pack(first, past):
    """A span as one number, so that lists of spans are plain arrays."""
    return first * (1 << 32) + past


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every run of ``size`` values."""
    blocks = np.pad(values, (0, -len(values) % size), constant_values=np.iinfo(values.dtype).max).reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - size + 1], ahead[size - 1 : len(values)])


def anchors(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the anchors of a byte string, the hashes of their bytes and of all bytes that a string around them can hold."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    shared, hashes = length // 2, SpanHashes(data)
    starts = np.arange(len(data) - shared + 1)
    found = hashes(starts, starts + shared)
    span = length - shared + 1
    least = np.pad(_sliding_min(found, span), span - 1)
    at = np.flatnonzero(found == ~_sliding_min(~least, span))
    low, high = np.maximum(at - (length - shared), 0), np.minimum(at + length, len(data))
    around = hashes(low, high) ^ (at - low).astype(np.uint64)
    return at, found[at].view(np.int64), around.view(np.int64)


def _document_key() -> list[Column]:
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("document"), F.xxhash64("text").alias("text_hash")]


def _find_anchors(documents: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [anchors(_encoded(text), length) for text in batch["text"]]
            counts = [len(at) for at, _, _ in found]
            if sum(counts):
                at, key, around = (np.concatenate(column) for column in zip(*found))
                yield pd.DataFrame({"document": np.repeat(batch["document"], counts), "text_hash": np.repeat(batch["text_hash"], counts),
                                    "at": at, "key": key, "around": around})

    return documents.where("text is not null").select(*_document_key(), "text").mapInPandas(
        find, "document long, text_hash long, at long, key long, around long")


def _with_repeated(rows: DataFrame, *key: str) -> DataFrame:
    """The rows whose key occurs more than once."""
    again = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*key)
    return rows.join(bounded_broadcast(again), list(key))


def _passages(documents: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """The bytes around anchors: place, lead (bytes before the anchor), passage, shared (bytes of the anchor) and key."""
    before = length - length // 2

    @F.pandas_udf(ArrayType(BinaryType()))
    def cut(texts: pd.Series, places: pd.Series) -> pd.Series:
        def passages(text: str, places: np.ndarray) -> list[bytes]:
            data = _encoded(text)
            return [data[max(at - before, 0) : at + length] for at in places]

        return pd.Series([passages(*pair) for pair in zip(texts, places)])

    wanted = places.groupBy("document", "text_hash").agg(F.sort_array(F.collect_set("at")).alias("places"))
    found = documents.select(*_document_key(), "text").join(bounded_broadcast(wanted), ["document", "text_hash"])
    # rows equal in id and text are one text here
    cuts = found.select("document", "text_hash", F.explode(F.arrays_zip("places", cut("text", "places").alias("cuts"))).alias("cut"))
    lead = F.least(F.col("cut.places"), F.lit(before)).cast("int")
    shared = F.lit(length // 2)
    return (cuts.select("document", "text_hash", F.col("cut.places").alias("at"), lead.alias("lead"), F.col("cut.cuts").alias("passage"), shared.alias("shared"))
            .withColumn("key", F.xxhash64(F.substring("passage", F.col("lead") + 1, F.col("shared")))).distinct())


def _split(passages: DataFrame, length: int) -> DataFrame:
    """Every passage cut into ranges of strings by their first byte; what all strings of a range share is its anchor."""
    starts = length - F.col("shared") + 1
    size = F.ceil(starts / RANGES).cast("int")
    # a range of strings that start from ``early`` to ``late`` bytes before the old anchor
    ranges = F.transform(F.sequence(F.lit(0), F.ceil(starts / size).cast("int") - 1),
                         lambda k: F.struct((k * size).alias("late"), F.least((k + 1) * size, starts).cast("int").alias("past")))
    cut = passages.withColumn("range", F.explode(ranges)).withColumn("early", F.col("range.past") - 1)
    first, anchor = F.greatest(F.col("lead") - F.col("early"), F.lit(0)), F.col("lead") - F.col("range.late")
    shared = length - (F.col("early") - F.col("range.late"))
    fits = (anchor >= 0) & (anchor + shared <= F.octet_length("passage"))
    # with the old anchor in the new key, a place reached from two old anchors is no repeat of itself
    key = F.xxhash64("key", "range.late", F.substring("passage", anchor + 1, shared))
    return (cut.where(fits).select("document", "text_hash", (F.col("at") - F.col("range.late")).alias("at"), (anchor - first).alias("lead"),
                                   F.substring("passage", first + 1, anchor + length - first).alias("passage"), shared.alias("shared"), key.alias("key"))
            .where(F.octet_length("passage") >= length)
            .withColumn("around", F.xxhash64("lead", "passage")))


def _common(rows: np.ndarray, sizes: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many bytes pairs of zero-padded rows have in common from their start on."""
    differ = rows[one] != rows[other]
    return np.minimum(np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1]), np.minimum(sizes[one], sizes[other]))


def _byte_rows(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(p) for p in parts])
    width = max(int(sizes.max()), 1)
    return np.frombuffer(b"".join(p.ljust(width, b"\0") for p in parts), np.uint8).reshape(-1, width), sizes


def prefix_intervals(common: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Runs of sorted suffixes with a common prefix, as (its length, first, past), inner runs before outer ones.

    ``common`` holds the common prefix of each suffix with the next one.
    """
    stack: list[tuple[int, int]] = []
    for k, value in enumerate([*common.tolist(), 0]):
        first = k
        while stack and stack[-1][0] > value:
            length, first = stack.pop()
            yield length, first, k + 1
        if value and (not stack or stack[-1][0] < value):
            stack.append((value, first))


def maximal_repeats(keys: list[int], passages: list[bytes], leads: list[int], length: int) -> tuple[np.ndarray, np.ndarray]:
    """How many bytes before and after its anchor each passage repeats in others with the same key; 0 and 0 if under ``length``."""
    after = [passage[lead:] for passage, lead in zip(passages, leads)]
    order = sorted(range(len(keys)), key=lambda k: (keys[k], after[k]))
    right, right_sizes = _byte_rows([after[k] for k in order])
    before = [passages[k][: leads[k]][::-1] for k in order]
    left, left_sizes = _byte_rows(before)
    key = np.array(keys)[order]
    rows = np.arange(len(order))
    left_rank = np.empty(len(order), np.int64)
    left_rank[sorted(range(len(order)), key=before.__getitem__)] = rows
    common = np.where(key[1:] == key[:-1], _common(right, right_sizes, rows[1:], rows[:-1]), 0)
    back, ahead = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
    for prefix, first, past in prefix_intervals(common):
        # suffixes that agree furthest to the left are neighbours in the order of what precedes them
        members = first + np.argsort(left_rank[first:past])
        same = _common(left, left_sizes, members[1:], members[:-1])
        reach = np.maximum(np.append(same, 0), np.insert(same, 0, 0))
        long = reach + prefix >= length
        members, reach = members[long], reach[long]
        back[members] = np.maximum(back[members], reach)
        ahead[members] = np.maximum(ahead[members], prefix)
    places = np.argsort(order)
    return back[places], ahead[places]


def _compare(passages: DataFrame, tasks: int, length: int) -> DataFrame:
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        back, ahead = maximal_repeats(rows["key"].tolist(), rows["passage"].tolist(), rows["lead"].tolist(), length)
        spans = rows[["document", "text_hash"]].assign(span=_pack(rows["at"] - back, rows["at"] + ahead))
        return spans[ahead > 0]

    return passages.groupBy(F.pmod("key", F.lit(tasks)).alias("task")).applyInPandas(compare, _SPANS)


def repeated_spans(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Spans of bytes covered by repeated strings of ``length`` bytes: document, text_hash and span, which may overlap."""
    before = length - length // 2
    places = _with_repeated(materialize(_find_anchors(documents, length)), "key")
    spans = []
    passages = None
    while passages is None or not passages.isEmpty():
        if passages is not None:
            places = _split(passages, length)
        places = materialize(places)
        # equal passages repeat as a whole, so one of them stands for all in what follows
        reach = F.least(F.col("at"), F.lit(before)) if passages is None else F.col("lead")
        past = F.col("at") + (length if passages is None else F.octet_length("passage") - F.col("lead"))
        spans.append(_with_repeated(places, "key", "around").select("document", "text_hash", _pack(F.col("at") - reach, past).alias("span")))
        rest = [c for c in places.columns if c not in ("key", "around")]
        different = places.groupBy("key", "around").agg(F.min(F.struct(*_PLACE, *[c for c in rest if c not in _PLACE])).alias("one")).select("key", "one.*")
        different = _with_repeated(materialize(different), "key")
        if passages is None:
            different = _passages(documents, different, length)
        different = materialize(different)
        sizes = different.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        sized = different.join(bounded_broadcast(sizes), "key")
        tasks = 1 + different.count() // TASK_PASSAGES
        spans.append(_compare(sized.where(F.col("n") <= GROUP_PASSAGES), tasks, length))
        passages = materialize(sized.where(F.col("n") > GROUP_PASSAGES).drop("n"))
    return reduce(DataFrame.unionAll, spans)


@F.pandas_udf(ArrayType(LongType()))
def _merged(spans: pd.Series) -> pd.Series:
    """Overlapping and touching spans joined, in order."""
    def merge(packed: np.ndarray) -> np.ndarray:
        packed = np.sort(packed)
        first, past = packed >> 32, np.maximum.accumulate(packed & 0xFFFFFFFF)
        new = np.append(True, first[1:] > past[:-1])
        return _pack(first[new], past[np.append(new[1:], True)])

    return spans.map(merge)


def drop_repeated_strings(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every document without the bytes that a repeated string of ``length`` bytes covers.

    A string counts as repeated if it starts at any other place too, of the same document or another
    one; all its places are removed.  Returns doc_id, n_bytes, removed (the spans of bytes, in order)
    and kept (the other bytes; a cut may fall into a character).

    Reads doc_id and text; other columns are ignored.  A null text counts as empty.  Every row is a
    document, so the texts of repeated rows repeat each other; rows without a doc_id are no exception.
    """
    spans = repeated_spans(documents, length).groupBy("document", "text_hash").agg(F.collect_list("span").alias("spans"))
    spans = spans.select("document", "text_hash", _merged("spans").alias("spans"))

    @F.pandas_udf("n_bytes long, removed array<struct<first: long, past: long>>, kept binary")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, packed in zip(texts, spans):
            data = _encoded(text)
            removed = [(int(s) >> 32, min(int(s) & 0xFFFFFFFF, len(data))) for s in (packed if packed is not None else ())]
            edges = [0, *(edge for span in removed for edge in span), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((len(data), [{"first": a, "past": b} for a, b in removed], kept))
        return pd.DataFrame(rows, columns=["n_bytes", "removed", "kept"])

    found = documents.select("doc_id", "text", *_document_key()).join(bounded_broadcast(spans), ["document", "text_hash"], "left")
    return found.select("doc_id", cut("text", "spans").alias("cut")).select("doc_id", "cut.*")
