"""Brand entity resolution: group spellings that name the same maker.

Spellings are folded to a key: upper case, accents removed, a trailing legal-form
suffix removed, everything but letters and digits dropped.  Keys that differ by one
typing error share a one-deletion variant.  Each variant knows its most frequent key,
so a rare spelling finds the name it was meant to be without comparing pairs of keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradestar.session import materialize

# Accented capitals folded to their base letters (Latin-1 and Latin Extended-A subset).
ACCENTED = "ÁÀÂÄÃÅĀĂĄÉÈÊËĒĔĖĘĚÍÌÎÏĨĪĬĮÓÒÔÖÕØŌŎŐÚÙÛÜŨŪŬŮŰŲÝŸÇĆĈĊČÑŃŅŇ"
UNACCENTED = "AAAAAAAAAEEEEEEEEEIIIIIIIIOOOOOOOOOUUUUUUUUUUYYCCCCCNNNN"
# Legal-form suffixes removed from the end of a brand (after accents are folded).
LEGAL_SUFFIX = r"[\s,.\-]*\b(S\.?\s?A\.?\s?C\.?\s?I\.?|S\.?\s?R\.?\s?L\.?|S\.?\s?A\.?|LTDA\.?|INC\.?|CORP\.?|CO\.?|LLC|GMBH|CIA\.?)\s*$"
# Names of fewer letters are often one letter apart without being the same.
MIN_TYPO_LENGTH = 5
# A spelling is a typing error of another only if that one is so many times as frequent.
TYPO_RATIO = 2


def brand_key(c: str = "brand") -> F.Column:
    """Folded key of a brand spelling."""
    s = F.translate(F.upper(F.col(c)), ACCENTED, UNACCENTED)
    s = F.regexp_replace(s, LEGAL_SUFFIX, "")
    return F.regexp_replace(s, r"[^\p{L}\p{N}]", "")


def _variants(key: str) -> F.Column:
    return F.expr(f"transform(sequence(1, length({key})), i -> concat(substring({key}, 1, i - 1), "
                  f"substring({key}, i + 1)))")


def resolve_brands(stg: DataFrame) -> DataFrame:
    """One row per distinct brand spelling: its entity id, the entity's most used spelling and its rows.

    A key joins another at one typing error if that one is ``TYPO_RATIO`` times as frequent and
    joins none itself, so similar names never chain into one maker.
    """
    spellings = (stg.where(F.col("brand").isNotNull() & (F.trim(F.col("brand")) != ""))
                 .groupBy("brand").agg(F.count(F.lit(1)).alias("n_items"), F.sum("usd_fob").alias("usd_fob"))
                 .withColumn("key", brand_key()))
    spellings = materialize(spellings.withColumn("key", F.when(F.col("key") == "", F.trim("brand")).otherwise(F.col("key"))))
    keys = spellings.groupBy("key").agg(F.sum("n_items").alias("n"))
    # a key and its one-deletion variants; two keys at one typing error share at least one
    forms = F.when(F.length("key") >= MIN_TYPO_LENGTH, F.concat(F.array("key"), _variants("key"))).otherwise(F.array())
    variants = materialize(keys.select("key", "n", F.explode(F.array_distinct(forms)).alias("variant")))
    leaders = variants.groupBy("variant").agg(F.max(F.struct("n", "key")).alias("leader"))
    joins = (variants.join(leaders, "variant").where(F.col("leader.n") >= TYPO_RATIO * F.col("n"))
             .groupBy("key").agg(F.max("leader")["key"].alias("joined")))
    chained = joins.select(F.col("key").alias("joined"))
    joins = materialize(joins.join(chained, "joined", "left_anti"))
    with_comp = spellings.join(joins, "key", "left").withColumn("entity_id", F.coalesce("joined", "key")).drop("joined")
    best = with_comp.groupBy("entity_id").agg(
        F.max(F.struct("n_items", F.col("brand").alias("b")))["b"].alias("entity_name"),
        F.count(F.lit(1)).alias("n_spellings"), F.sum("n_items").alias("entity_items"))
    return with_comp.join(best, "entity_id").select("brand", "key", "entity_id", "entity_name", "n_spellings",
                                                    "n_items", "entity_items", "usd_fob")
