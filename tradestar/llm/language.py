"""Language identification in two steps: the family first, then the language within it.

Texts are counted into hashed runs of three letters.  Linear support vector machines, one for
each pair of families and one for each pair of languages in a family, vote on both levels, so
closely related languages are told apart by models that have seen nothing else.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestar.llm.text import bound_text_batches

UNDETERMINED = "und"
FEATURES = 4096
# Training texts for each language, taken by a hash of their id.
TEXTS_PER_LANGUAGE = 600
# Language families by ISO 639-1 code; a code not listed is a family of its own.
FAMILIES = {
    "Germanic": "af da de en fy is lb nl nn no nb sv yi",
    "Romance": "ca es fr gl it la oc pt ro",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Baltic": "lt lv",
    "Uralic": "et fi hu se",
    "Celtic": "br cy ga gd",
    "Indo-Aryan": "bn gu hi mr ne pa si ur",
    "Iranian": "fa ku ps tg",
    "Turkic": "az kk ky tk tr tt ug uz",
    "Semitic": "am ar he mt",
    "Dravidian": "kn ml ta te",
    "Malayo-Polynesian": "id jv mg ms su tl",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
_LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def letter_runs(text: str | None) -> np.ndarray | None:
    """Shares of hashed three-byte runs within words, scaled to length 1; None without a letter."""
    if not text or not any(map(str.isalpha, text)):
        return None
    words = b" ".join((" " + text.lower() + " ").encode("utf-8", "replace").translate(_LETTERS).split())
    data = np.frombuffer(b"  " + words + b"  ", np.uint8).astype(np.uint32)
    codes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(20)
    counts = np.sqrt(np.bincount(codes, minlength=FEATURES)).astype(np.float32)
    return counts / np.linalg.norm(counts)


def train_separator(features: np.ndarray, sides: np.ndarray, penalty: float = 1e-3, steps: int = 200) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, for sides -1 and 1."""
    share = np.where(sides > 0, 0.5 / max(1, (sides > 0).sum()), 0.5 / max(1, (sides < 0).sum())).astype(np.float32)
    weights = ahead = np.zeros(features.shape[1], np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - sides * (features @ ahead))
        gradient = penalty * ahead - 2 * features.T @ (share * sides * slack)
        following = ahead - gradient / (2 + penalty)
        ahead = following + step / (step + 3) * (following - weights)
        weights = following
    return weights


@dataclass
class Vote:
    """Separators between every two of some names."""

    names: list[str]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    weights: np.ndarray | None = None

    @classmethod
    def train(cls, features: np.ndarray, labels: np.ndarray) -> Vote:
        names = sorted(set(labels))
        pairs, weights = list(combinations(range(len(names)), 2)), []
        for a, b in pairs:
            chosen = (labels == names[a]) | (labels == names[b])
            weights.append(train_separator(features[chosen], np.where(labels[chosen] == names[a], 1, -1).astype(np.float32)))
        return cls(names, pairs, np.array(weights) if weights else None)

    def pick(self, features: np.ndarray) -> tuple[str, float]:
        """The name with the most votes, then the widest margins, and how sure its narrowest vote is."""
        if self.weights is None:
            return self.names[0], 1.0
        margins = self.weights @ features
        votes = np.zeros((len(self.names), 2))
        narrowest = np.full(len(self.names), np.inf)
        for (a, b), margin in zip(self.pairs, margins):
            votes[a if margin >= 0 else b, 0] += 1
            votes[a, 1] += margin
            votes[b, 1] -= margin
            narrowest[a] = min(narrowest[a], margin)
            narrowest[b] = min(narrowest[b], -margin)
        best = max(range(len(self.names)), key=lambda k: (*votes[k], -k))
        return self.names[best], float(1 / (1 + np.exp(-4 * narrowest[best])))


@dataclass
class LanguageModel:
    families: Vote
    languages: dict[str, Vote]

    def predict(self, text: str | None) -> tuple[str, float]:
        features = letter_runs(text)
        if features is None or not self.languages:
            return UNDETERMINED, 0.0
        family, sure = self.families.pick(features)
        language, surer = self.languages[family].pick(features)
        return language, sure * surer


def train_language_model(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from doc_id, text and lang; rows without a lang or without letters teach nothing.

    At most about ``texts_per_language`` texts of each language are used.
    """
    bound_text_batches(labelled.sparkSession)
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel(Vote([]), {})
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, texts_per_language / n)])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([None if (x := letter_runs(t)) is None else x.tobytes() for t in texts], dtype=object)

    rows = labelled.where(drawn).select("doc_id", "lang", features("text").alias("x")).where("x is not null").collect()
    if not rows:
        return LanguageModel(Vote([]), {})
    rows.sort(key=lambda row: (row["lang"], str(row["doc_id"]), row["x"]))
    x = np.array([np.frombuffer(row["x"], np.float32) for row in rows])
    languages = np.array([row["lang"] for row in rows], dtype=object)
    families = np.array([_FAMILY_OF.get(lang.lower()[:2], lang) for lang in languages], dtype=object)
    within = {family: Vote.train(x[families == family], languages[families == family]) for family in set(families)}
    return LanguageModel(Vote.train(x, families), within)


def identify_language(text: Column, model: LanguageModel) -> Column:
    """``lang_pred`` and ``score`` (0 to 1) of a text; ``und`` and 0 for null or without letters."""
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(text) for text in texts], columns=["lang_pred", "score"])

    return predict(text)
