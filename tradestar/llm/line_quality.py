"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  The field scores a line by its own features and those of the lines
around it, and scores each step from one line to the next.  Forward and backward sums give each
line's probability of being good, and their mean, weighted by line length, is the document's
quality.  Lines learn from the label of their document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents used for training, taken by a hash of their id.
TRAINING_DOCUMENTS = 4000
# For training, longer documents are cut into chains of this many lines.
CHAIN_LINES = 40
_PUNCTUATION = b".,;:?'\"()-"
_OF_BYTE = np.full(256, 4, np.uint8)  # 4: symbols
for _kind, _bytes in enumerate((bytes(range(65, 91)), bytes(range(97, 123)) + bytes(range(128, 256)), b"0123456789", b" \t\r\n\f\v", b"", _PUNCTUATION, b"!")):
    _OF_BYTE[list(_bytes)] = _kind
LINE_FEATURES = 11


def line_features(text: str | None) -> np.ndarray:
    """One row for each line: length in bytes and ten shares and counts; an empty text is one empty line."""
    lines = (text or "").split("\n")
    data = np.frombuffer("\n".join(lines).encode("utf-8", "replace"), np.uint8)
    line_of = np.cumsum(data == 10)
    kinds = np.bincount(line_of * 7 + _OF_BYTE[data], minlength=7 * len(lines)).reshape(-1, 7).astype(np.float32) if len(data) else np.zeros((1, 7), np.float32)
    words = [line.split() for line in lines]
    counts = np.array([(len(w), len(set(w)), line[:1].isupper(), line.rstrip().endswith(".")) for w, line in zip(words, lines)], np.float32)
    length = kinds.sum(axis=1)
    visible = np.maximum(length - kinds[:, 3], 1)
    n = np.maximum(counts[:, 0], 1)
    return np.column_stack([length + 1, kinds[:, [0, 2, 4, 5, 6]] / visible[:, None], np.log1p(counts[:, 0]), counts[:, 1] / n,
                            np.minimum(visible / n, 30) / 10, counts[:, 2:]]).astype(np.float32)


@dataclass
class LineField:
    """Weights of the field, for features scaled by their mean and spread in training."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    steps: np.ndarray

    def quality(self, documents: list[np.ndarray]) -> np.ndarray:
        """Length-weighted mean probability that the lines of each document are good."""
        lengths = np.array([len(lines) for lines in documents])
        rows = np.concatenate(documents)
        starts = np.cumsum(lengths) - lengths
        good = _marginals(_in_context((rows - self.mean) / self.spread, starts) @ self.weights, starts, lengths, self.steps)[0]
        return np.clip(np.add.reduceat(good * rows[:, 0], starts) / np.add.reduceat(rows[:, 0], starts), 0, 1)


def _in_context(rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Features of each line, the line before and the line after, with marks for the first and last."""
    first = np.zeros(len(rows), bool)
    first[starts] = True
    last = np.roll(first, -1)
    before, after = np.roll(rows, 1, axis=0), np.roll(rows, -1, axis=0)
    before[first] = 0
    after[last] = 0
    return np.column_stack([rows, before, after, first, last, np.ones(len(rows))]).astype(np.float32)


def _marginals(scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of good for each line, and expected counts of the four steps, over all chains at once."""
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    own = np.column_stack([np.zeros(len(scores)), scores])
    forward, backward = own.copy(), np.zeros_like(own)
    running = [np.searchsorted(-lengths, -t, side="left") for t in range(lengths[0] + 1)]  # chains longer than t lines
    for t in range(1, lengths[0]):
        at = starts[: running[t]] + t
        forward[at] += np.logaddexp(forward[at - 1, :1] + steps[0], forward[at - 1, 1:] + steps[1])
    for t in range(lengths[0] - 2, -1, -1):
        at = starts[: running[t + 1]] + t
        ahead = own[at + 1] + backward[at + 1]
        backward[at] = np.logaddexp(ahead[:, :1] + steps[:, 0], ahead[:, 1:] + steps[:, 1])
    total = forward + backward
    good = 1 / (1 + np.exp(np.clip(total[:, 0] - total[:, 1], -50, 50)))
    inner = np.ones(len(scores), bool)
    inner[starts] = False
    at = np.flatnonzero(inner)
    pairs = forward[at - 1, :, None] + steps + (own[at] + backward[at])[:, None, :] - np.logaddexp(total[at, 0], total[at, 1])[:, None, None]
    return good, np.exp(pairs).sum(axis=0)


def fit_field(documents: list[np.ndarray], labels: np.ndarray, rounds: int = 250, penalty: float = 0.5) -> LineField:
    """Maximum likelihood by accelerated gradient ascent; every line carries its document's label."""
    chains = [(lines[k : k + CHAIN_LINES], label) for lines, label in zip(documents, labels) for k in range(0, len(lines), CHAIN_LINES)]
    rows = np.concatenate([lines for lines, _ in chains])
    lengths = np.array([len(lines) for lines, _ in chains])
    starts = np.cumsum(lengths) - lengths
    truth = np.repeat([float(label) for _, label in chains], lengths)
    mean, spread = rows.mean(axis=0), rows.std(axis=0) + 1e-3
    context = _in_context((rows - mean) / spread, starts)
    inner = np.ones(len(rows), bool)
    inner[starts] = False
    seen_steps = np.zeros((2, 2))
    np.add.at(seen_steps, (truth[np.flatnonzero(inner) - 1].astype(int), truth[inner].astype(int)), 1)
    parameters = velocity = squares = np.zeros(context.shape[1] + 4)
    for k in range(1, rounds + 1):
        weights, steps = parameters[:-4], parameters[-4:].reshape(2, 2)
        good, expected = _marginals(context @ weights, starts, lengths, steps)
        gradient = np.concatenate([context.T @ (truth - good), (seen_steps - expected).ravel()]) - penalty * parameters
        velocity, squares = 0.9 * velocity + 0.1 * gradient, 0.99 * squares + 0.01 * gradient**2
        parameters = parameters + 0.05 * (velocity / (1 - 0.9**k)) / (np.sqrt(squares / (1 - 0.99**k)) + 1e-8)
    return LineField(mean, spread, parameters[:-4], parameters[-4:].reshape(2, 2))


def train_quality_field(documents: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> LineField | None:
    """Fit the field to documents (doc_id, text) whose quality (0 or 1) is in ``labels``; None if none is.

    At most about ``training_documents`` labelled documents are used.
    """
    labels = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    n = labels.count()
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * training_documents / max(n, 1))

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([line_features(text).tobytes() for text in texts], dtype=object)

    rows = (documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
            .select("doc_id", "quality", features("text").alias("lines")).collect())
    rows.sort(key=lambda row: (row["doc_id"], row["quality"], row["lines"]))
    if not rows:
        return None
    return fit_field([np.frombuffer(row["lines"], np.float32).reshape(-1, LINE_FEATURES) for row in rows], np.array([row["quality"] for row in rows]))


def text_quality(text: Column, field: LineField | None) -> Column:
    """Quality of a text from 0 to 1; null and empty texts are scored as one empty line, 0.5 without a field."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if field is None or not len(texts):
            return pd.Series(np.full(len(texts), 0.5))
        return pd.Series(field.quality([line_features(text) for text in texts]))

    return score(text)
