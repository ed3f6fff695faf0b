"""Goods search by relevance: an inverted index of descriptions, stored once and ranked by BM25.

``build_index`` reads the items once.  It stores the distinct texts with their totals, one posting
for each word of a text, and two numbers about the whole collection.  Postings are sorted by word,
so a search reads only the row groups that may hold its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# How soon repeats of a word stop counting, and how much long texts are held back.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


def words(text: Column) -> Column:
    """Maximal runs of letters and digits, upper-cased; accents stay."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0), lambda word: F.upper(word))


def build_index(items: DataFrame, index_dir: str) -> None:
    """Store what searches need of items with a ``merchandise`` text and its ``usd_fob``; items without a text are left out."""
    spark = items.sparkSession
    totals = items.where("merchandise is not null").groupBy("merchandise").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum("usd_fob").cast("decimal(34,6)").alias("usd_fob"))
    (totals.withColumn("text_id", F.monotonically_increasing_id()).withColumn("n_words", F.size(words(F.col("merchandise"))))
     .write.mode("overwrite").parquet(f"{index_dir}/texts"))
    texts = spark.read.parquet(f"{index_dir}/texts")
    postings = (texts.select("text_id", "n_words", F.explode(words(F.col("merchandise"))).alias("word"))
                .groupBy("word", "text_id", "n_words").agg(F.count(F.lit(1)).alias("n_in_text")))
    # a very frequent word spreads over several ranges
    (postings.repartitionByRange("word", "text_id").sortWithinPartitions("word", "text_id")
     .write.mode("overwrite").parquet(f"{index_dir}/postings"))
    (texts.agg(F.count(F.lit(1)).alias("n_texts"), F.avg("n_words").alias("mean_words"))
     .write.mode("overwrite").parquet(f"{index_dir}/collection"))


def search(spark: SparkSession, index_dir: str, phrase: str, limit: int = 10) -> DataFrame:
    """The ``limit`` texts that match a phrase best, from the stored index alone.

    Each distinct word of the phrase adds to a text's score, rare words more than common ones.
    Scores equal to nine decimals are ordered by text.
    """
    wanted = spark.range(1).select(F.array_distinct(words(F.lit(phrase))).alias("words")).first().words
    found = spark.read.parquet(f"{index_dir}/postings").where(F.col("word").isin(wanted))
    # one row for each word of the phrase
    frequency = found.groupBy("word").agg(F.count(F.lit(1)).alias("n_with_word"))
    collection = spark.read.parquet(f"{index_dir}/collection").first()
    rarity = F.log(1 + (collection.n_texts - F.col("n_with_word") + 0.5) / (F.col("n_with_word") + 0.5))
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("n_words") / F.lit(collection.mean_words)
    weight = rarity * (SATURATION + 1) * F.col("n_in_text") / (F.col("n_in_text") + SATURATION * length)
    scores = (found.join(F.broadcast(frequency), "word")
              .groupBy("text_id").agg(F.sum(weight).alias("score")).withColumn("rounded", F.round("score", 9)))
    # the lowest score that can still be listed, so that texts are only looked up for those
    lowest = scores.orderBy(F.desc("rounded")).limit(limit).agg(F.min("rounded").alias("lowest")).first().lowest
    texts = spark.read.parquet(f"{index_dir}/texts").drop("n_words")
    best = (scores.where(F.col("rounded") >= F.lit(lowest)).join(texts, "text_id")
            .orderBy(F.desc("rounded"), "merchandise").limit(limit))
    listed = best.agg(F.sort_array(F.collect_list(F.struct((-F.col("rounded")).alias("order"), "merchandise", "score", "n_items", "usd_fob"))).alias("texts"))
    return listed.select(F.posexplode("texts").alias("place", "text")).select(
        (F.col("place") + 1).cast("int").alias("position"), "text.merchandise", "text.score", "text.n_items", "text.usd_fob")
