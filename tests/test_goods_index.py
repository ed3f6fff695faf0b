"""Goods search against a plain ranking in Python, on made-up descriptions."""

import math
import re
import tempfile
from collections import Counter
from decimal import Decimal

from tradestar.operators import goods_index

ITEMS = [("BOMBA DE ACERO", 10), ("bomba de acero", 5), ("BOMBA DE ACERO", None), ("MOTOR PARA BOMBA, BOMBA Y BOMBA", 7), ("CAÑO DE COBRE", 1),
         ("CANO DE COBRE", 1), ("ACERO", None), ("...", 2), ("", 2), (None, 3), ("TUBO 2\" DE ACERO", 4)] + [(f"TUBO DE PVC {i}", i) for i in range(30)]


def plain_ranking(phrase):
    words = {text: re.findall(r"[^\W_]+", text.upper()) for text, _ in ITEMS if text is not None}
    mean = sum(map(len, words.values())) / len(words)
    ranked = []
    for text, own in words.items():
        score = 0.0
        for word in set(re.findall(r"[^\W_]+", phrase.upper())):
            n, f = sum(word in w for w in words.values()), own.count(word)
            if f:
                score += math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(own) / mean))
        if score:
            values = [v for t, v in ITEMS if t == text and v is not None]
            ranked.append((-round(score, 9), text, Counter(t for t, _ in ITEMS)[text], Decimal(sum(values)) if values else None))
    return [(i + 1, text, -score, n, usd) for i, (score, text, n, usd) in enumerate(sorted(ranked)[:10])]


def test_search_equals_plain_ranking(spark):
    index = tempfile.mkdtemp()
    items = [(text, value if value is None else Decimal(value)) for text, value in ITEMS]
    goods_index.build_index(spark.createDataFrame(items, "merchandise string, usd_fob decimal(24,6)"), index)
    for phrase in ("bomba de acero para motor", "Acero BOMBA bomba", "caño", "de", "tubo 7", "nothing", "!"):
        found = [(r.position, r.merchandise, round(r.score, 9), r.n_items, r.usd_fob) for r in goods_index.search(spark, index, phrase).collect()]
        assert found == plain_ranking(phrase), phrase
