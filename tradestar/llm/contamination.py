"""Benchmark decontamination: which words of a document lie inside passages of benchmark items.

The search follows Wu and Manber with words as symbols.  A table says for every block of
words how far the search may jump; where it may not, buckets keyed by the block and the
first word hold the few passages that can end there, and these are compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestar.llm.text import fold

WINDOW_WORDS = 10
# Items are searched in blocks of about this many words, each small enough to broadcast.
BLOCK_WORDS = 2_000_000
_HITS = "n_words long, spans array<struct<first: long, past: long>>, items array<string>"


class PassageSearch:
    """Wu-Manber tables for passages of one length."""

    def __init__(self, passages: dict[tuple[bytes, ...], set[str]]):
        self.length = len(next(iter(passages)))
        self.block = min(3, self.length)
        self.farthest = self.length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple, list[tuple[list[bytes], set[str]]]] = defaultdict(list)
        for passage, items in passages.items():
            for end in range(self.block, self.length + 1):
                part = passage[end - self.block : end]
                self.shifts[part] = min(self.length - end, self.shifts.get(part, self.farthest))
            self.buckets[passage[-self.block :], passage[0]].append((list(passage), items))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Start and items of every occurrence, from left to right."""
        length, block, shifts, farthest = self.length, self.block, self.shifts, self.farthest
        end = length
        while end <= len(words):
            tail = tuple(words[end - block : end])
            if jump := shifts.get(tail, farthest):
                end += jump
                continue
            start = end - length
            for passage, items in self.buckets.get((tail, words[start]), ()):
                if words[start:end] == passage:
                    yield start, items
            end += 1


def build_searches(items: Iterable[tuple[str, str | None]], window: int = WINDOW_WORDS) -> list[PassageSearch]:
    """Search tables for every run of ``window`` words of the items; a shorter item is one run."""
    passages: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = fold(text).split()
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            passages[length][tuple(words[start : start + length])].add(item)
    return [PassageSearch(same_length) for same_length in passages.values()]


def _item_blocks(items: DataFrame, block_words: int) -> Iterator[list[tuple[str, str]]]:
    block, size = [], 0
    for item, text in items.toLocalIterator():
        block.append((item, text))
        size += len(text or "") // 5
        if size >= block_words:
            yield block
            block, size = [], 0
    yield block


def _hits(text: Column, searches: Broadcast) -> Column:
    @F.pandas_udf(_HITS)
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = fold(text).split()
            spans: list[tuple[int, int]] = []
            items: set[str] = set()
            for one_length in searches.value:
                for start, found in one_length.find(words):
                    items |= found
                    if spans and spans[-1][0] <= start <= spans[-1][1]:
                        spans[-1] = (spans[-1][0], max(spans[-1][1], start + one_length.length))
                    else:
                        spans.append((start, start + one_length.length))
            rows.append((len(words), [{"first": a, "past": b} for a, b in spans], sorted(items - {None})))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return search(text)


def _covered(spans: Column) -> Column:
    """How many words lie in at least one span."""
    def add(state: Column, span: Column) -> Column:
        past = F.greatest(state["past"], span["past"])
        return F.struct((state["n"] + past - F.greatest(state["past"], span["first"])).alias("n"), past.alias("past"))

    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("past"))
    # a span that ends before what is covered adds past - past = 0
    return F.aggregate(F.array_sort(spans), zero, add, lambda state: state["n"])


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """One row for each document: its words, how many a benchmark passage covers, and the items met.

    ``documents`` needs doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored.  A null or empty text has no words and is clean.  An item without words is never
    found; one without an id is found but not named.  With more items than one block holds,
    each block is one pass over the documents.
    """
    spark = documents.sparkSession
    named = benchmark.select(F.col("item_id").cast("string"), "text")
    passes = []
    for block in _item_blocks(named, block_words):
        searches = spark.sparkContext.broadcast(build_searches(block, window))
        passes.append(documents.select("doc_id", F.xxhash64("text").alias("text_hash"), _hits(F.col("text"), searches).alias("hits")))
    found = passes[0].select("doc_id", "hits.*")
    if len(passes) > 1:
        every = passes[0]
        for more in passes[1:]:
            every = every.unionAll(more)
        rows = F.array_repeat(F.lit(0), (F.count(F.lit(1)) / len(passes)).cast("int"))
        found = every.groupBy("doc_id", "text_hash").agg(
            rows.alias("rows"),
            F.max("hits.n_words").alias("n_words"),
            F.flatten(F.collect_list("hits.spans")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits.items")))).alias("items"),
        ).withColumn("row", F.explode("rows"))
    return found.select("doc_id", "n_words", _covered(F.col("spans")).alias("n_hit"), "items")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents, with all their columns, in which no benchmark passage occurs."""
    for block in _item_blocks(benchmark.select(F.col("item_id").cast("string"), "text"), BLOCK_WORDS):
        searches = documents.sparkSession.sparkContext.broadcast(build_searches(block, window))
        documents = documents.where(F.size(_hits(F.col("text"), searches)["spans"]) == 0)
    return documents
