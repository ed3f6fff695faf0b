"""Record linkage of brand spellings: which names a typing error apart belong to one maker.

Short names of different makers are often one letter apart, long ones hardly ever, and errors are
rarer than the name they were meant to be.  How much each of these signs says is learned from the
pairs themselves: expectation maximisation splits them into matches and chance neighbours, without
labels, so the weights fit a corpus of any size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestar.operators.components import connected_components
from tradestar.operators.entity import brand_key
from tradestar.session import bounded_broadcast, materialize

SIGNS = ("difference", "length", "rarer", "ratio")
LONGEST = 12
EM_STEPS = 200


def spelling_pairs(names: DataFrame) -> DataFrame:
    """Pairs of names (``key``, ``n`` uses) that share a form with at most one letter left out, with the signs of a match.

    A form belongs to few names whatever the size of the table: those with one more letter in one place.
    """
    cut = F.transform(F.sequence(F.lit(1), F.length("key")), lambda k: F.concat(F.substring("key", F.lit(1), k - 1), F.substring("key", k + 1, F.length("key"))))
    forms = materialize(names.select("key", "n", F.explode(F.array_distinct(F.concat(F.array("key"), cut))).alias("form")).where("form != ''"))
    other = forms.select("form", F.col("key").alias("other"), F.col("n").alias("n_other"))
    pairs = forms.join(other, "form").where(F.col("key") < F.col("other")).drop("form").distinct()
    rarer, more = F.least("n", "n_other"), F.greatest("n", "n_other")
    difference = F.when(F.length("key") != F.length("other"), 0).when(F.levenshtein("key", "other") == 1, 1).otherwise(2)

    def scale(value: Column) -> Column:
        return F.floor(F.log2(value)).cast("int")

    return pairs.select("key", "other", difference.alias("difference"), F.least(F.greatest(F.length("key"), F.length("other")), F.lit(LONGEST)).alias("length"),
                        scale(rarer).alias("rarer"), scale(more / rarer).alias("ratio"))


def match_probabilities(signs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The probability of a match for each combination of signs, given how many pairs have it."""
    # at first, only long names count as matches
    match = np.clip((signs[:, SIGNS.index("length")] - 4) / (LONGEST - 4), 0.02, 0.98)
    for _ in range(EM_STEPS):
        share = np.average(match, weights=counts)
        odds = np.full(len(signs), np.log(share / (1 - share)))
        for sign in signs.T:
            values, place = np.unique(sign, return_inverse=True)
            # one more pair for each value keeps rare values from deciding alone
            yes, no = (np.bincount(place, counts * p) + 1 for p in (match, 1 - match))
            odds += np.log((yes / yes.sum()) / (no / no.sum()))[place]
        match = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return match


def link_spellings(spellings: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``entity``, the same for all spellings of one maker, to brand texts with their uses (``brand``, ``n``).

    Spellings that differ only in case, accents, spaces, punctuation or legal form share a folded name.
    Null and blank texts are left out; a text without letters and digits stands for itself.
    """
    key = F.when(brand_key() == "", F.trim("brand")).otherwise(brand_key())
    folded = materialize(spellings.where("trim(brand) != ''").withColumn("key", key))
    pairs = materialize(spelling_pairs(folded.groupBy("key").agg(F.sum("n").alias("n"))))
    patterns = pairs.groupBy(*SIGNS).count().toPandas()
    linked = folded.withColumn("entity", F.col("key"))
    if len(patterns):
        patterns["match"] = match_probabilities(patterns[list(SIGNS)].to_numpy(), patterns["count"].to_numpy())
        likely = spellings.sparkSession.createDataFrame(patterns[patterns["match"] >= threshold][list(SIGNS)], "difference int, length int, rarer int, ratio int")
        matches = pairs.join(F.broadcast(likely), list(SIGNS), "left_semi").select(F.col("key").alias("a"), F.col("other").alias("b"))
        groups = connected_components(matches).withColumnRenamed("node", "key")
        linked = folded.join(bounded_broadcast(groups), "key", "left").withColumn("entity", F.coalesce("component", "key")).drop("component")
    return linked.drop("key")


def pair_quality(linked: DataFrame, reviews: DataFrame) -> tuple[float, float]:
    """Precision and recall over all pairs of reviewed spellings: same entity against same maker."""
    known = linked.join(reviews.where("maker is not null").select(F.col("marca").alias("brand"), "maker").distinct(), "brand")

    def pairs(*by: str) -> int:
        return known.groupBy(*by).count().agg(F.sum(F.col("count") * (F.col("count") - 1) / 2)).first()[0] or 0

    both = pairs("entity", "maker")
    return both / max(pairs("entity"), 1), both / max(pairs("maker"), 1)
