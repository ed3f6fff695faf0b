"""How document filters interact: what each one removes in every order they can stand in.

Documents are counted by which filters they fail, one table of 2x2x2x2x2 cells for each part of
the corpus.  Contracting that tensor with one selector for each filter (passes, fails or either)
answers every question about an order of filters without another look at the documents.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tradestar.session import materialize

MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
MARKS = b"#$%&*|"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))

FILTERS = "ABCDE"
_PASSES, _FAILS, _EITHER = (1, 0), (0, 1), (1, 1)
_AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


@F.pandas_udf(IntegerType())
def text_failures(texts: pd.Series) -> pd.Series:
    """Which text filters fail, as a binary number: too short, too repetitive, too many capitals, marks."""
    def failures(text: str | None) -> int:
        data = (text or "").encode("utf-8", "replace")
        words = data.split()
        capitals = len(data) - len(data.translate(None, _CAPITALS))
        fails = (len(words) < MIN_WORDS, 100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
                 100 * capitals > MAX_CAPITALS_PERCENT * len(text or ""), len(data.translate(None, MARKS)) < len(data))
        return sum(fail << place for place, fail in enumerate(reversed(fails)))

    return texts.map(failures, na_action=None)


def count_failures(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part and by the filters they fail: part, cell (filter A is the highest of five bits), n, good, toxic."""
    text = F.coalesce("text", F.lit(""))
    found = materialize(documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_failures("text").alias("failures"),
                                         F.unhex(F.sha2(text, 256)).alias("content")))
    originals = (found.where("doc_id is not null").groupBy("content").agg(F.min("doc_id").alias("doc_id"))
                 .withColumn("original", F.lit(True)))
    judged = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    copy = F.col("doc_id").isNotNull() & F.col("original").isNull()
    return (found.join(originals, ["doc_id", "content"], "left").join(judged, "doc_id", "left")
            .groupBy("part", (F.col("failures") * 2 + copy.cast("int")).alias("cell"))
            .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))


def contract(cells: np.ndarray, selectors: list[list[tuple[int, int]]]) -> np.ndarray:
    """The documents that each row of selectors (one for each filter) picks from the 2x2x2x2x2 cells of each count."""
    picks = np.array(selectors, np.int64)
    return np.einsum("xabcde,ka,kb,kc,kd,ke->kx", cells, *picks.transpose(1, 0, 2), optimize=True)


def _part_audit(counts: pd.DataFrame) -> pd.DataFrame:
    cells = np.zeros((3, 2 ** len(FILTERS)), np.int64)
    cells[:, counts["cell"]] = counts[["n", "good", "toxic"]].to_numpy().T
    cells = cells.reshape(3, *[2] * len(FILTERS))
    steps = [("".join(order), k) for order in permutations(FILTERS) for k in range(len(FILTERS))]

    def removed_by(step: str, others: tuple[int, int], earlier: str = "") -> list[tuple[int, int]]:
        return [_FAILS if f == step else _PASSES if f in earlier else others for f in FILTERS]

    def each(select) -> np.ndarray:
        return contract(cells, [select(order, k) for order, k in steps])

    kept = each(lambda order, k: [_PASSES if f in order[: k + 1] else _EITHER for f in FILTERS])
    removed = each(lambda order, k: removed_by(order[k], _EITHER, order[:k]))
    failing = each(lambda order, k: removed_by(order[k], _EITHER))
    alone = each(lambda order, k: removed_by(order[k], _PASSES))
    audit = pd.DataFrame(steps, columns=["filter_order", "step"])
    letter = [order[k] for order, k in steps]
    audit.insert(0, "part", counts["part"].iloc[0])
    audit["step"] += 1
    audit["kept"], audit["removed"], audit["redundant"], audit["unique_fails"] = kept[:, 0], removed[:, 0], failing[:, 0] - removed[:, 0], alone[:, 0]
    audit["good_lost"], audit["toxic_lost"] = removed[:, 1], removed[:, 2]
    audit["shapley"] = audit.groupby(letter)["removed"].transform("sum")
    return audit


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter keeps and removes, for every part of the corpus, order of the filters and step.

    A document fails A with under 100 words, B if fewer than 80 % of its words are distinct, C if
    over 10 % of its characters are capitals A-Z, D if it holds one of ``#$%&*|``, and E if a
    smaller doc_id has the same text.  Words lie between ASCII white space.  A part is a value of
    ``lang``; null counts as the empty string.

    Reads doc_id, text and lang, and doc_id, quality and toxic of the labels; other columns are
    ignored.  A null text counts as empty.  Rows without a doc_id never fail E, and rows that share
    the smallest doc_id of a text all pass it.  If a doc_id has several labels, a 1 wins.  An empty
    table has no parts and no rows.
    """
    return count_failures(documents, labels).groupBy("part").applyInPandas(_part_audit, _AUDIT)
