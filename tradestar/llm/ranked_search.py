"""Ranked lexical search of a whole corpus with hashed max-sketches.

A term's impact in a document grows with its share of the text.  All impacts of a document fold
into a sketch of fixed length that keeps the largest at every hashed place, so the sketches of
many documents times the weights of many queries give upper bounds of all scores at once.  Exact
scores are worked out in descending order of the bounds until none can reach the best ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradestar.llm.text import fold, word_hashes

PLACES = 2048
# Sketches that are multiplied with the queries at once.
SKETCH_ROWS = 512
# Queries are searched in blocks, each small enough to broadcast.
BLOCK_ITEMS = 500
BLOCK_WORDS = 1_000_000
_LAST_ID = (1 << 63) - 1


def term_impacts(counts: np.ndarray, length: int, documents: int, words: int) -> np.ndarray:
    """Impact of terms that occur so often in a text of ``length`` words; a whole number below 1,000,000."""
    relative = 100 - 90 + (90 * length * documents) // words
    return (1_000_000_000 * counts) // (1_000 * counts + 8 * relative)


def term_weight(documents: int, holding: int) -> int:
    """How much a term says that so many of the documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[object, np.ndarray]]]:
    """The items in blocks, each item with its id and the hashes of its distinct terms."""
    block, size = [], 0
    for item, text in items.select("item_id", "text").toLocalIterator():
        block.append((item, np.unique(word_hashes(fold(text)))))
        size += len(block[-1][1])
        if size >= BLOCK_WORDS or len(block) == BLOCK_ITEMS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _count_terms(documents: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with words, their words, and how many of them hold each of the sorted terms."""
    wanted = documents.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms = wanted.value
        totals = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for text in batch["text"]:
                found = word_hashes(fold(text))
                if len(found):
                    place = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
                    totals[np.unique(place[terms[place] == found])] += 1
                    totals[-2:] += (1, len(found))
        yield pd.DataFrame({"place": np.arange(len(totals)), "n": totals})

    totals = np.zeros(len(terms) + 2, np.int64)
    for place, n in documents.select("text").mapInPandas(count, "place int, n long").groupBy("place").agg(F.sum("n")).collect():
        totals[place] = n
    return int(totals[-2]), int(totals[-1]), totals[:-2]


class BestDocuments:
    """The highest-scoring documents of every query among those seen so far."""

    def __init__(self, queries: list[tuple[np.ndarray, np.ndarray]], top: int):
        self.queries, self.top = queries, top
        self.found: list[list[tuple[int, int]]] = [[] for _ in queries]
        self.weights = np.zeros((PLACES, len(queries)))
        for k, (terms, weights) in enumerate(queries):
            np.add.at(self.weights[:, k], (terms % PLACES).astype(np.int64), weights)

    def offer(self, ids: list[int], documents: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Compare documents, given as sorted terms and their impacts, with all queries."""
        sketches = np.zeros((len(documents), PLACES))
        for sketch, (terms, impacts) in zip(sketches, documents):
            np.maximum.at(sketch, (terms % PLACES).astype(np.int64), impacts)
        bounds = sketches @ self.weights
        for k, best in enumerate(self.found):
            near = np.flatnonzero(bounds[:, k] >= (-best[-1][0] if len(best) == self.top else 1))
            for row in near[np.argsort(-bounds[near, k])]:
                if len(best) == self.top and bounds[row, k] < -best[-1][0]:
                    break
                if score := self._score(k, *documents[row]):
                    best.append((-score, ids[row]))
                    best.sort()
                    del best[self.top :]

    def _score(self, k: int, held: np.ndarray, impacts: np.ndarray) -> int:
        terms, weights = self.queries[k]
        place = np.minimum(np.searchsorted(held, terms), len(held) - 1)
        return int((weights * impacts[place])[held[place] == terms].sum())


def _best_of_block(documents: DataFrame, block: list[tuple[object, np.ndarray]], top: int) -> DataFrame:
    terms = np.unique(np.concatenate([terms for _, terms in block]))
    if not len(terms):
        return documents.sparkSession.createDataFrame([], "item int, doc_id long, score long")
    n_documents, n_words, holding = _count_terms(documents, terms)
    weights = np.array([term_weight(n_documents, int(n)) for n in holding], np.int64)
    queries = [(own, weights[np.searchsorted(terms, own)]) for _, own in block]
    shared = documents.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = BestDocuments(shared.value, top)
        for batch in batches:
            for start in range(0, len(batch), SKETCH_ROWS):
                ids, profiles = [], []
                for doc_id, text in zip(batch["doc_id"][start : start + SKETCH_ROWS], batch["text"][start : start + SKETCH_ROWS]):
                    words = word_hashes(fold(text))
                    if len(words):
                        held, counts = np.unique(words, return_counts=True)
                        ids.append(int(doc_id))
                        profiles.append((held, term_impacts(counts, len(words), n_documents, n_words)))
                if ids:
                    best.offer(ids, profiles)
        rows = [(k, doc_id, -score) for k, found in enumerate(best.found) for score, doc_id in found]
        yield pd.DataFrame(rows, columns=["item", "doc_id", "score"])

    return (documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID)).alias("doc_id"), "text")
            .mapInPandas(search, "item int, doc_id long, score long"))


def rank_documents(documents: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` highest-scoring documents of every item: item_id, rank (from 1), doc_id, score.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII, in lower case.
    Only documents that share a term with the item are ranked; equal scores stand by ascending doc_id.

    Reads doc_id and text, and item_id and text; other columns are ignored.  Null and empty texts
    have no terms, so they are never found and find nothing.  Every row of the items is a search of
    its own and every row of the documents a document, repeated ones too.  A document without a
    doc_id comes after its equals.
    """
    spark = documents.sparkSession
    item_type = items.schema["item_id"].dataType.simpleString()
    ranked = spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    in_order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    for block in _item_blocks(items):
        names = spark.createDataFrame([(k, item) for k, (item, _) in enumerate(block)], f"item int, item_id {item_type}")
        best = _best_of_block(documents, block, top).withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= top)
        found = best.join(F.broadcast(names), "item").select("item_id", "rank", F.nullif("doc_id", F.lit(_LAST_ID)).alias("doc_id"), "score")
        ranked = ranked.unionAll(found)
    return ranked
