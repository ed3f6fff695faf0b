"""Ranked search and the filter audit against plain Python, on small rows made up for these tests."""

import math
import re
from collections import Counter, defaultdict
from itertools import permutations

from tradestar.llm import filter_audit, ranked_search

DOCUMENTS = "doc_id long, text string, lang string, score string, n string"
LABELS = "doc_id long, quality int, toxic int, text string"


def prose(seed, n):
    return " ".join(f"w{(seed * 7919 + k * k * 31 + k * seed) % 97}" for k in range(n))


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def rank(documents, items, top=10):
    bags = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in documents if terms(text)]
    total = sum(b.total() for _, b in bags)
    holding = Counter(t for _, b in bags for t in b)
    for item, text in items:
        scored = []
        for doc_id, bag in bags:
            m = 10 + 90 * bag.total() * len(bags) // total
            score = sum(math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * holding[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in set(terms(text)) & set(bag))
            if score:
                scored.append((-score, doc_id is None, doc_id))
        yield from ((item, k, doc_id, -score) for k, (score, _, doc_id) in enumerate(sorted(scored)[:top], 1))


def test_search_equals_brute_force(spark, monkeypatch):
    texts = [None, "", "?!", "É one", "one ONE", *(prose(k % 23, 3 + 7 * k % 90) for k in range(60)), prose(3, 40), prose(3, 40), prose(5, 4000)]
    documents = [(k, t, "en", "x", "y") for k, t in enumerate(texts)] + [(None, prose(3, 40), None, None, None), (7, texts[7], None, None, None)]
    items = [("a", prose(3, 12)), ("b", "One é nowhere"), ("c", None), ("d", "..."), (None, prose(8, 30)), ("a", prose(4, 5)), ("e", "absent")]
    expected = Counter(rank(documents, items))
    for block_items in (ranked_search.BLOCK_ITEMS, 2):
        monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", block_items)
        found = ranked_search.rank_documents(spark.createDataFrame(documents, DOCUMENTS), spark.createDataFrame(items, "item_id string, text string"))
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert Counter(map(tuple, found.collect())) == expected


def test_search_of_empty_tables(spark):
    documents, items = spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert ranked_search.rank_documents(documents, items).count() == 0
    assert ranked_search.rank_documents(spark.createDataFrame([(1, "one", "", "", "")], DOCUMENTS), items.where("false")).count() == 0


def audit(documents, labels):
    first = {}
    for doc_id, text, *_ in documents:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    parts = defaultdict(list)
    for doc_id, text, lang, *_ in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": doc_id is not None and first[text] < doc_id}
        judged = [(q, t) for i, q, t, _ in labels if i == doc_id and i is not None]
        parts[lang or ""].append(({f for f in fails if fails[f]}, any(q == 1 for q, _ in judged), any(t == 1 for _, t in judged)))
    for part, rows in parts.items():
        removals = Counter()
        for order in permutations("ABCDE"):
            for fails, _, _ in rows:
                removals[next((f for f in order if f in fails), None)] += 1
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                removed = [r for r in left if f in r[0]]
                left = [r for r in left if f not in r[0]]
                failing = sum(f in r[0] for r in rows)
                yield (part, "".join(order), step, len(left), len(removed), failing - len(removed), sum(r[0] == {f} for r in rows),
                       sum(r[1] for r in removed), sum(r[2] for r in removed), removals[f])


def test_audit_equals_brute_force(spark):
    long = " ".join(f"word{k}" for k in range(120))
    texts = [None, "", long, long, long + " $", long.upper(), "Short", "a b " * 80, "a b c " * 120, long, "# " * 200, "É" * 50, "short\x0b\x0cx"]
    documents = [(k, t, ["en", "fr", None, ""][k % 4], "x", "y") for k, t in enumerate(texts)]
    documents += [(None, long, "en", None, None), (2, long, "en", None, None), (30, "", "odd", None, None)]
    labels = [(2, 1, 0, ""), (3, 1, 1, ""), (5, 0, 1, ""), (7, None, 1, ""), (7, 1, None, ""), (None, 1, 1, ""), (99, 1, 1, "")]
    found = filter_audit.audit_filters(spark.createDataFrame(documents, DOCUMENTS), spark.createDataFrame(labels, LABELS))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == 600 * 4
    assert sorted(rows) == sorted(audit(documents, labels))


def test_audit_of_no_documents(spark):
    assert filter_audit.audit_filters(spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], LABELS)).count() == 0
