"""Removal of repeated strings against a count of all windows, on texts made up for these tests."""

import random
from collections import Counter

import pytest

from tradestar.llm import repeated_strings


def prose(seed, n):
    letters = random.Random(seed)
    return "".join(letters.choice("abcdé fgh\0\n") for _ in range(n))


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    places = Counter(d[k : k + length] for d in data for k in range(len(d) - length + 1))
    for d in data:
        removed = bytearray(len(d))
        for k in range(len(d) - length + 1):
            if places[d[k : k + length]] > 1:
                removed[k : k + length] = b"\1" * length
        runs = [r for r in bytes(removed).split(b"\0") if r]
        yield len(d), sum(map(len, runs)), len(runs), bytes(b for b, gone in zip(d, removed) if not gone)


def corpus():
    passage, other = prose(1, 90), prose(2, 60)
    texts = [None, "", "a", prose(3, 39), prose(4, 400), prose(4, 400), "a" * 130, "ab" * 50, "xyz " * 40]
    texts += [prose(10 + k, 3 + 5 * k) + passage[k % 9 :] + prose(40 + k, 30) for k in range(30)]
    texts += [passage[:60] + other + passage[30:], other, prose(5, 50) + other[:41] + prose(5, 50), other[20:] + "\0", other[20:] + "\0\0"]
    copy = prose(6, 300)
    texts += [copy[:k] + "#" + copy[k + 1 :] for k in range(0, 300, 11)]
    return texts


@pytest.mark.parametrize("group", [1000, 4])
def test_removal_equals_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(repeated_strings, "GROUP_PASSAGES", group)
    texts = corpus()
    documents = spark.createDataFrame([(k, t, "x", k) for k, t in enumerate(texts)], "doc_id long, text string, key string, at int")
    found = {r.doc_id: r for r in repeated_strings.drop_repeated_strings(documents, 40).collect()}
    for k, expected in enumerate(brute_force(texts, 40)):
        row = found[k]
        assert (row.n_bytes, sum(s.past - s.first for s in row.removed), len(row.removed), bytes(row.kept)) == expected, k


def test_repeated_rows_and_rows_without_id_repeat_each_other(spark):
    text, other = prose(7, 50), prose(8, 50)
    documents = spark.createDataFrame([(1, text), (1, text), (None, other), (None, other), (2, prose(9, 50))], "doc_id long, text string")
    kept = sorted((r.doc_id or 0, len(r.kept)) for r in repeated_strings.drop_repeated_strings(documents, 40).collect())
    assert kept == [(0, 0), (0, 0), (1, 0), (1, 0), (2, len(prose(9, 50).encode()))]


def test_no_documents(spark):
    assert repeated_strings.drop_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
