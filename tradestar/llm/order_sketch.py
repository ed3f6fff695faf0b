"""Document fingerprints that notice moved text: Order MinHash over words.

A text is its overlapping runs of words, each numbered by how often it occurred before, so that
repeats count.  A hash deals the runs into places; each place keeps its smallest few, puts them
back into the order of the text and hashes them together.  Edits and moves change few places,
and the share of equal places estimates how alike two texts are in order and content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradestar.session import bounded_broadcast

PLACES = 64
RUN_WORDS = 2
KEPT_RUNS = 2
# Longer words are read in pieces, so that text without spaces is more than one word.
PIECE = r"[^\s]{1,12}"
_POSITION_BITS = 24
_POSITION = (1 << _POSITION_BITS) - 1
# Neighbouring documents are brought together in blocks of this many consecutive ids.
BLOCK_IDS = 2048


def _packed(hashed: Column, position: Column) -> Column:
    """Hash in the high bits, position in the low ones: sorts by hash, then place in the text."""
    return hashed.bitwiseAND(F.lit(~_POSITION)).bitwiseOR(position.cast("long").bitwiseAND(F.lit(_POSITION)))


def add_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of column ``text`` as column ``name``: an array with one entry for each place in use.

    An entry holds the place in its high bits and the hash of the place's runs in the others.
    Null, empty and blank texts have no entries.
    """
    def run(word: Column, k: Column) -> Column:
        return _packed(F.xxhash64(word, *[F.get("_words", k + ahead) for ahead in range(1, RUN_WORDS)]), k)

    def starts_of(values: str, key: Column | None = None, shift: int = _POSITION_BITS) -> Column:
        def is_start(k: Column) -> Column:
            return (k == 0) | (F.shiftright(F.get(values, k), shift) != F.shiftright(F.get(values, k - 1), shift))

        return F.when(F.size(values) > 0, F.filter(F.sequence(F.lit(0), F.size(values) - 1), is_start)).otherwise(F.array().cast("array<int>"))

    def numbered(start: Column, k: Column) -> Column:
        same = F.slice("_runs", start + 1, F.coalesce(F.get("_first", k + 1), F.size("_runs")) - start)
        return F.transform(same, lambda packed, copy: _packed(F.xxhash64(F.shiftright(packed, _POSITION_BITS), copy), packed))

    place_shift = 64 - PLACES.bit_length() + 1

    def entry(start: Column, k: Column) -> Column:
        past = F.coalesce(F.get("_place", k + 1), F.size("_dealt"))
        smallest = F.slice("_dealt", start + 1, F.least(past - start, F.lit(KEPT_RUNS)))
        # position first, so that sorting restores the order of the text
        in_order = F.sort_array(F.transform(smallest, lambda packed: F.shiftleft(packed, 64 - _POSITION_BITS).bitwiseOR(F.shiftrightunsigned(packed, _POSITION_BITS))))
        hashed = F.xxhash64(F.transform(in_order, lambda packed: packed.bitwiseAND(F.lit((1 << (64 - _POSITION_BITS)) - 1))))
        place = F.shiftrightunsigned(F.get("_dealt", start), place_shift)
        return F.shiftleft(place, 16).bitwiseOR(hashed.bitwiseAND(F.lit(0xFFFF))).cast("int")

    steps = {
        "_words": F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(0)),
        "_runs": F.sort_array(F.transform("_words", run)),
        "_first": starts_of("_runs"),
        "_dealt": F.sort_array(F.flatten(F.transform("_first", numbered))),
        "_place": starts_of("_dealt", shift=place_shift),
        name: F.transform("_place", entry),
    }
    for column, value in steps.items():
        rows = rows.withColumn(column, value)
    return rows.drop("_words", "_runs", "_first", "_dealt", "_place")


def likeness(left: Column, right: Column) -> Column:
    """Share of places in use by either fingerprint at which both agree; 1 for two texts without words."""
    places = F.size(F.array_distinct(F.transform(F.concat(left, right), lambda entry: F.shiftright(entry, 16))))
    return F.when(places == 0, 1.0).otherwise(F.size(F.array_intersect(left, right)) / places)


def fingerprint_text(fingerprint: Column) -> Column:
    """The entries in hexadecimal, six digits each."""
    return F.array_join(F.transform(fingerprint, lambda entry: F.lpad(F.lower(F.hex(entry)), 6, "0")), "")


def with_next_document(documents: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the next document by descending doc_id; after the last comes the first.

    Documents meet their neighbours in blocks of consecutive ids, which bounds what one task
    holds.  The first document of the next block is added to each block to close the gap.
    """
    rows = documents.select("doc_id", *columns, F.floor(F.col("doc_id") / BLOCK_IDS).alias("block"), F.lit(False).alias("borrowed"))
    blocks = documents.groupBy(F.floor(F.col("doc_id") / BLOCK_IDS).alias("block")).agg(F.max("doc_id").alias("first_id"))
    by_block, everything = Window.orderBy(F.col("block").desc_nulls_last()), Window.partitionBy()
    following = blocks.select("block", F.coalesce(F.lead("first_id").over(by_block), F.max("first_id").over(everything)).alias("doc_id"))
    borrowed = documents.select("doc_id", *columns).join(bounded_broadcast(following), "doc_id").select("doc_id", *columns, "block", F.lit(True).alias("borrowed"))
    inside = Window.partitionBy("block").orderBy("borrowed", F.col("doc_id").desc_nulls_last())
    return (rows.unionByName(borrowed).select("*", *[F.lead(c).over(inside).alias(f"next_{c}") for c in columns])
            .where(~F.col("borrowed")).drop("block", "borrowed"))


def edited(text: Column, following: Column) -> Column:
    """The text with its last third replaced by as many first characters of another, or all of it."""
    third = F.floor(F.length(text) / 3).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - third), F.substring(following, F.lit(1), third))
