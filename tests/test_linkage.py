"""Linked brand spellings against the makers a clerk traced them to."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tradestar.operators import linkage
from tradestar.sources.tables import read_table


def test_reviewed_spellings(spark):
    reviews = read_table(spark, data_dir("sf0.1"), "brand_reviews")
    linked = linkage.link_spellings(reviews.groupBy(F.col("marca").alias("brand")).agg(F.count(F.lit(1)).alias("n")))
    precision, recall = linkage.pair_quality(linked, reviews)
    print("precision", precision, "recall", recall)
    assert precision > 0.95 and recall > 0.96


def test_odd_texts(spark):
    rows = [(None, 1), (" ", 2), ("--", 3), ("Ábc S.A.", 4), ("abc", 5), ("X", 1)]
    found = {r.brand: r.entity for r in linkage.link_spellings(spark.createDataFrame(rows, "brand string, n long")).collect()}
    assert found == {"--": "--", "Ábc S.A.": "ABC", "abc": "ABC", "X": "X"}
