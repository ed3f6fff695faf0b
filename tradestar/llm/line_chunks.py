"""Line deduplication with content-defined chunks of lines.

A rolling hash over the last two line hashes decides where a chunk of lines ends, the more
likely the longer the line, so texts that share a passage cut it alike wherever it stands.
Chunks whose hash occurs again are compared byte for byte and extended line by line, by the
lines' hashes, as far as the text around them equals that around the first place.  Unbroken runs
of repeated lines are removed from every place but the first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradestar.session import bounded_broadcast

# A line of this many words is a chunk of its own; a shorter one ends a chunk in proportion.
CHUNK_WORDS = 12
# Repeated runs with fewer words stay: they are short notices, headings and closing lines.
MIN_RUN_WORDS = 30
# Places of one chunk that are compared with its original in one group.
PLACES_PER_PART = 1_000


def _document_key(documents: DataFrame) -> list[Column]:
    return [F.coalesce("doc_id", F.lit(-1)).cast("long").alias("document"), F.xxhash64("text").alias("text_hash")]


def line_chunks(documents: DataFrame, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """The chunks of every text: document, text_hash, first and past line, words, text.

    ``before`` (backwards) and ``after`` are the hashes and words of the lines around a chunk, as
    far as texts that share the chunk can agree without sharing the next one.
    """
    def ends_chunk(line: Column) -> Column:
        rolling = F.xxhash64(F.get("marks", line - 2)["hash"], F.get("marks", line - 1)["hash"])
        before_long_line = F.coalesce(F.get("marks", line)["words"] >= chunk_words, F.lit(True))
        return before_long_line | (F.pmod(rolling, F.lit(chunk_words)) < F.get("marks", line - 1)["words"])

    def mark(line: Column) -> Column:
        return F.struct(F.xxhash64(line).alias("hash"), F.regexp_count(line, F.lit(r"\S+")).alias("words"))

    def chunk(past: Column, k: Column) -> Column:
        first = F.coalesce(F.get("ends", k - 1), F.lit(0))
        length = past - first
        words = F.aggregate(F.slice("marks", first + 1, length), F.lit(0), lambda n, m: n + m["words"])
        text = F.array_join(F.slice("lines", first + 1, length), "\n")
        # where a chunk begins depends on the two lines before, so texts can agree one line beyond it
        earliest = F.greatest(F.coalesce(F.get("ends", k - 2), F.lit(0)) - 1, F.lit(0))
        before = F.reverse(F.slice("marks", earliest + 1, first - earliest))
        after = F.slice("marks", past + 1, F.coalesce(F.get("ends", k + 1), past) - past)
        return F.struct(first.alias("first"), past.alias("past"), words.alias("words"), text.alias("text"), before.alias("before"), after.alias("after"))

    return (documents.where("text != ''").select(*_document_key(documents), F.split("text", "\n").alias("lines"))
            .withColumn("marks", F.transform("lines", mark))
            .withColumn("ends", F.filter(F.sequence(F.lit(1), F.size("lines")), ends_chunk))
            .select("document", "text_hash", F.explode(F.transform("ends", chunk)).alias("chunk"))
            .select("document", "text_hash", "chunk.*"))


def _shared(mine: Column, other: Column) -> Column:
    """How many lines two lists have in common from their start on, and the words in them."""
    def add(state: Column, line: Column) -> Column:
        same = state["same"] & line["same"]
        return F.struct(same.alias("same"), (state["lines"] + same.cast("int")).alias("lines"), (state["words"] + F.when(same, line["words"]).otherwise(0)).alias("words"))

    lines = F.zip_with(mine, other, lambda a, b: F.struct(a["hash"].eqNullSafe(b["hash"]).alias("same"), F.coalesce(a["words"], F.lit(0)).alias("words")))
    return F.aggregate(lines, F.struct(F.lit(True).alias("same"), F.lit(0).alias("lines"), F.lit(0).alias("words")), add)


def repeated_runs(documents: DataFrame, min_run_words: int = MIN_RUN_WORDS, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """Runs of lines that occur earlier: document, text_hash, first and past line, and at most how many words."""
    place = F.struct("document", "text_hash", "first", "past", "before", "after")
    chunks = line_chunks(documents, chunk_words).withColumn("chunk_hash", F.xxhash64("text"))
    again = (chunks.groupBy("chunk_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
             .select("chunk_hash", F.ceil(F.col("n") / PLACES_PER_PART).alias("parts")))
    # the places of a frequent chunk are split into parts, and each part gets its own row of the original
    suspects = (chunks.join(bounded_broadcast(again), "chunk_hash")
                .withColumn("part", F.pmod(F.xxhash64("document", "text_hash"), F.col("parts"))))
    originals = (suspects.groupBy("chunk_hash", "text").agg(F.min(place).alias("original"), F.max("parts").alias("parts"))
                 .select("chunk_hash", "text", "original", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")))
    repeats = (suspects.join(originals, ["chunk_hash", "text", "part"])
               .where(F.struct("document", "text_hash", "first") != F.struct("original.document", "original.text_hash", "original.first"))
               .withColumn("up", _shared(F.col("before"), F.col("original.before"))).withColumn("down", _shared(F.col("after"), F.col("original.after"))))
    # within one text, a run does not reach back into the lines it repeats
    same_text = (F.col("document") == F.col("original.document")) & (F.col("text_hash") == F.col("original.text_hash"))
    first = F.greatest(F.col("first") - F.col("up.lines"), F.when(same_text, F.col("original.past")).otherwise(0))
    repeats = repeats.select("document", "text_hash", first.alias("first"), (F.col("past") + F.col("down.lines")).alias("past"),
                             (F.col("words") + F.col("up.words") + F.col("down.words")).alias("words"))
    in_order = Window.partitionBy("document", "text_hash").orderBy("first", "past")
    reached = F.max("past").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = repeats.withColumn("starts", F.coalesce(F.col("first") > reached, F.lit(True)).cast("int"))
    return (starts.withColumn("run", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).groupBy("document", "text_hash", "run")
            .agg(F.min("first").alias("first"), F.max("past").alias("past"), F.sum("words").alias("words"))
            .where(F.col("words") >= min_run_words).drop("run"))


def drop_repeated_lines(documents: DataFrame, min_run_words: int = MIN_RUN_WORDS, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """The documents with every repeated run of lines removed from ``text``, and ``lines_removed``.

    Reads doc_id and text and keeps all columns.  The earliest place of a passage, by doc_id
    and then by line, keeps it.  A text of which nothing is left becomes empty; null and empty
    texts stay as they are.  Rows equal in doc_id and text count as one document and keep or
    lose the same lines.  A column ``lines_removed`` of the documents is replaced.
    """
    documents = documents.drop("lines_removed")
    runs = (repeated_runs(documents, min_run_words, chunk_words).groupBy("document", "text_hash")
            .agg(F.array_sort(F.collect_list(F.struct("first", "past"))).alias("runs")))
    key = _document_key(documents)
    rest = F.concat("runs", F.array(F.struct(F.size("lines").alias("first"), F.size("lines").alias("past"))))

    def kept_before(run: Column, k: Column) -> Column:
        start = F.coalesce(F.get("runs", k - 1)["past"], F.lit(0))
        return F.slice("lines", start + 1, run["first"] - start)

    def long_enough(run: Column) -> Column:
        return F.regexp_count(F.array_join(F.slice("lines", run["first"] + 1, run["past"] - run["first"]), "\n"), F.lit(r"\S+")) >= min_run_words

    columns = [c for c in documents.columns if c != "text"]
    packed = documents.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), "text", *key) if columns else documents
    joined = packed.join(runs, ["document", "text_hash"], "left").withColumn("lines", F.when(F.col("runs").isNotNull(), F.split("text", "\n")))
    joined = joined.withColumn("runs", F.filter("runs", long_enough))
    text = F.when(F.col("runs").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(F.transform(rest, kept_before)), "\n"))
    removed = F.coalesce(F.aggregate("runs", F.lit(0), lambda n, r: n + r["past"] - r["first"]), F.lit(0))
    return joined.select(*[F.col("row")[c].alias(c) if c != "text" else text.alias(c) for c in documents.columns], removed.alias("lines_removed"))
