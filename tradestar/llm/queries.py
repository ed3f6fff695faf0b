"""The corpus operators applied to whole tables of one folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestar.llm import (contamination, disclosure, filter_audit, language, line_chunks, line_quality, main_text, mixing, near_copies,
                           order_sketch, ranked_search, repeated_strings)
from tradestar.sources.tables import read_table


def _remainder(parts: int) -> Column:
    """Which of so many parts a document falls into, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and which items were met."""
    found = contamination.find_contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, against its source's target."""
    mix = mixing.mix_sources(read_table(spark, base_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def repeated_line_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the runs of lines that stand in an earlier place."""
    return line_chunks.drop_repeated_lines(read_table(spark, base_dir, "documents")).select("doc_id", "text", "lines_removed")


def near_copy_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies each document belongs to."""
    return near_copies.near_copy_groups(read_table(spark, base_dir, "documents"))


def document_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the two thirds that are not held out."""
    documents = read_table(spark, base_dir, "documents")
    held_out = _remainder(3) == 1
    model = language.train_language_model(documents.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), language.identify_language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    text = main_text.main_text(F.col("html"))
    return (read_table(spark, base_dir, "pages").select("page_id", "url", text.alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = disclosure.find_personal_data(read_table(spark, base_dir, "documents"))
    names = F.array(*map(F.lit, disclosure.KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == disclosure.KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["first"], s["past"])), ",")

    base = F.filter("spans", lambda s: s["kind"] < disclosure.KINDS.index("term"))
    return found.select("doc_id", *map(count, disclosure.KINDS[:4]), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy that ends like the next document."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = order_sketch.with_next_document(order_sketch.add_fingerprint(documents, "text", "print"), ["text", "print"])
    changed = paired.select("doc_id", F.length("text").cast("long").alias("n_chars"), "print", "next_print",
                            order_sketch.edited(F.col("text"), F.col("next_text")).alias("edited"))
    both = order_sketch.add_fingerprint(changed, "edited", "edited_print")
    own, other, following = F.col("print"), F.col("edited_print"), F.col("next_print")
    return both.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), order_sketch.fingerprint_text(own).alias("fingerprint"),
        order_sketch.fingerprint_text(other).alias("edited_fingerprint"), order_sketch.likeness(own, other).alias("near_edited"),
        order_sketch.likeness(own, following).alias("near_next"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from the four fifths that are not held out."""
    documents, held_out = read_table(spark, base_dir, "documents"), _remainder(5) == 0
    field = line_quality.train_quality_field(documents, read_table(spark, base_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), line_quality.text_quality(F.col("text"), field).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.rank_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five common filters remove from each language, in every order they can stand in."""
    return filter_audit.audit_filters(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def repeated_string_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere in strings of 400 bytes, and a digest of the rest."""
    rest = repeated_strings.drop_repeated_strings(read_table(spark, base_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["past"] - span["first"])
    return rest.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
