"""Words and hashes of texts, as the corpus operators share them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import SparkSession

# Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
# Texts are passed to Python in batches of this size; by default a batch of 10,000 long texts may take gigabytes.
BATCH_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers can be inverted modulo 2**64
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def bound_text_batches(spark: SparkSession) -> None:
    """Lower the session's limit on the bytes of an Arrow batch, unless it is lower already."""
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(spark.conf.get(limit).rstrip("bB")) > BATCH_BYTES:
        spark.conf.set(limit, str(BATCH_BYTES))


def fold(text: str | None) -> bytes:
    """The text in UTF-8 with its words in lower case and spaces between them; nothing for None."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < size:
        size = max(size, 2 * len(_powers), 1 << 16)
        for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.multiply.accumulate(steps)
    return _powers[:size], _inverses[:size]


def word_hashes(folded: bytes) -> np.ndarray:
    """One 64-bit hash for each word of a folded text, in order.

    A word's hash is the difference of two prefix sums of a polynomial over the bytes,
    shifted back to the word's start, so no word is handled on its own.
    """
    data = np.frombuffer(folded, np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = data != 32
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def shingle_hashes(text: str | None, size: int = 5) -> np.ndarray:
    """One 64-bit hash for each run of ``size`` words; a shorter text with words is one run."""
    words = word_hashes(fold(text))
    size = min(size, len(words))
    if not size:
        return words
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = mix(total + words[k : len(words) - size + 1 + k] + np.uint64(k + 1))
    return total


class SpanHashes:
    """64-bit hashes of any spans of one byte string, each in constant time."""

    def __init__(self, data: bytes):
        values = np.frombuffer(data, np.uint8)
        powers, self._inverses = _power_tables(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverses[starts] + (ends - starts).astype(np.uint64))
