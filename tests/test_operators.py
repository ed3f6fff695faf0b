"""Operators against brute-force versions on small rows the tests build (skewed and odd rows included)."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tradestar.operators.dimensions import best_described, rank_by_completeness
from tradestar.operators.graph import pagerank
from tradestar.operators.quantiles import exact_median
from tradestar.operators.sketches import approx_quantiles, heavy_hitters


def test_exact_median_matches_numpy(spark):
    rnd = random.Random(3)
    rows = [("hot", float(rnd.randint(0, 400))) for _ in range(20000)]
    rows += [("even", 1.0), ("even", 2.0), ("even", 10.0), ("even", 20.0), ("one", 5.0)]
    rows += [("ties", 7.0)] * 999 + [("ties", 8.0)]
    rows += [("hot", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: (r.n, r.median, r.min_value, r.max_value) for r in exact_median(df, ["k"], "v").collect()}
    for k in ("hot", "even", "one", "ties"):
        vals = [v for kk, v in rows if kk == k and v is not None]
        assert got[k] == (len(vals), float(np.median(vals)), min(vals), max(vals))


def test_rank_by_completeness_is_a_numbering_of_each_code(spark):
    rows = [("A", "NT", "C1", "P1"), ("A", "AGRO", None, "P2"), ("A", "AGRO", None, "P2"), ("A", None, "C", None),
            (None, "X", "Y", "Z"), (None, None, None, None)] + [("H", "R", "C", "P")] * 300 + [("H", None, None, "P")]
    df = spark.createDataFrame(rows, "hs_code string, rubro string, desc_capitulo string, desc_partida string")
    got = sorted((tuple(r) for r in rank_by_completeness(df, chunks=4).collect()), key=repr)
    w = Window.partitionBy("hs_code").orderBy(
        (F.col("rubro").isNull() | (F.col("rubro") == "NT")).cast("int"), F.col("desc_capitulo").isNull().cast("int"),
        F.col("rubro").asc_nulls_last(), F.col("desc_capitulo").asc_nulls_last(), F.col("desc_partida").asc_nulls_last())
    want = sorted((tuple(r) for r in df.withColumn("row_rank", F.row_number().over(w)).collect()), key=repr)
    assert got == want
    best = {r.hs_code: (r.rubro, r.desc_capitulo, r.desc_partida) for r in best_described(df).collect()}
    assert best == {"A": ("AGRO", None, "P2"), None: ("X", "Y", "Z"), "H": ("R", "C", "P")}


def test_pagerank_matches_power_iteration(spark):
    edges = [(1, 2, 3.0), (2, 3, 1.0), (3, 1, 1.0), (3, 2, 2.0), (1, 4, 1.0), (5, 1, 0.5)]  # 4 has no out-edges
    df = spark.createDataFrame(edges, "src long, dst long, weight double")
    got = {r.node: r.rank for r in pagerank(df).collect()}
    nodes = sorted(got)
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    W = np.zeros((n, n))
    for a, b, w in edges:
        W[idx[a], idx[b]] += w
    P = np.array([W[i] / W[i].sum() if W[i].sum() else np.full(n, 1.0 / n) for i in range(n)])
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = 0.15 / n + 0.85 * (r @ P)
    assert sum(got.values()) == pytest.approx(1.0)
    for v in nodes:
        assert got[v] == pytest.approx(r[idx[v]], abs=1e-9)


def test_sketches_within_their_bounds(spark):
    rnd = random.Random(5)
    rows = [("c%d" % min(int(rnd.expovariate(0.05)), 300), rnd.random()) for _ in range(30000)] + [(None, 0.5)]
    df = spark.createDataFrame(rows, "k string, v double")
    hh = {r.k: r.est_share for r in heavy_hitters(df, "k", 0.01).collect()}
    counts = {}
    for k, _ in rows:
        counts[k] = counts.get(k, 0) + 1
    true = {k: c / len(rows) for k, c in counts.items() if k is not None}
    assert {k for k, s in true.items() if s >= 0.01} <= set(hh)
    assert all(true[k] >= 0.005 and abs(hh[k] - true[k]) <= 0.0025 for k in hh)
    q = approx_quantiles(df.where("k is not null"), ["k"], "v", [0.5, 0.9, 0.99]).collect()
    for r in q:
        vals = sorted(v for k, v in rows if k == r.k)
        n = len(vals)
        for p, got in zip([0.5, 0.9, 0.99], r.q):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(rk - p * n) for rk in ranks) <= 0.01 * n + 1


def test_rows_of_a_hot_code_are_ranked_in_several_tasks(spark):
    rows = spark.range(30_000).selectExpr("'1' hs_code", "'a' rubro", "'b' desc_capitulo", "'c' desc_partida")
    parts = rank_by_completeness(rows).groupBy(F.spark_partition_id().alias("part")).agg(F.count("*").alias("n")).collect()
    assert sum(r.n for r in parts) == 30_000 and max(r.n for r in parts) < 30_000
