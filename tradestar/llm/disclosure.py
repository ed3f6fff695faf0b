"""Personal data, and the words that give it away.

Identifiers with a fixed form (e-mail and IP addresses, card and phone numbers) are found by
pattern.  Words of the same documents can reveal an identifier too: how much a word tells about
it is their pointwise mutual information over the corpus, as a share of the information the
identifier itself holds.  Words above a threshold are marked wherever they stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from tradestar.session import bounded_broadcast, materialize

KINDS = ("email", "ip", "card", "phone", "term")
# A word is disclosing if it tells this share of what there is to know about an identifier ...
DISCLOSURE = 0.9
# ... and stands with it in this many different texts.
MIN_SURROUNDINGS = 3

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W\d_]{3,}")
_SPANS = ArrayType(StructType().add("kind", "integer").add("first", "integer").add("past", "integer"))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    past, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > past and (text[start - 1].isalnum() and text[start - 1].isascii() or text[start - 1] in "._%+-"):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            past = domain.end()
            yield start, past
        at = text.find("@", max(at + 1, past))


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def find_identifiers(text: str | None) -> list[tuple[int, int, int]]:
    """(first, kind, past) of all identifiers by position, then kind; positions are code points."""
    if not text:
        return []
    found = [(first, 0, past) for first, past in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(part) < 4 and int(part or 0) < 256 for part in (p.lstrip("0") for p in m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def _other_words(text: str) -> Iterator[tuple[str, int, int]]:
    """Words outside all identifiers, in lower case, with their places."""
    done, identifiers = 0, [(first, past) for first, _, past in find_identifiers(text)]
    for m in _WORD.finditer(text):
        while done < len(identifiers) and identifiers[done][1] <= m.start():
            done += 1
        if not any(first < m.end() and m.start() < past for first, past in identifiers[done : done + len(KINDS)]):
            yield m[0].lower(), m.start(), m.end()


@F.pandas_udf(ArrayType(StringType()))
def _terms_outside(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: sorted({word for word, _, _ in _other_words(text or "")}), na_action=None)


@F.pandas_udf(_SPANS)
def _places(texts: pd.Series, terms: pd.Series) -> pd.Series:
    def places(text: str, telling: set[str]) -> list[dict]:
        return [{"kind": KINDS.index("term"), "first": a, "past": b} for word, a, b in _other_words(text) if word in telling]

    return pd.Series([places(text, set(telling)) for text, telling in zip(texts, terms)], dtype=object)


def find_personal_data(documents: DataFrame, disclosure: float = DISCLOSURE, min_surroundings: int = MIN_SURROUNDINGS) -> DataFrame:
    """One row for each document: doc_id and ``spans``, an array of (first, kind, past) in order.

    Reads doc_id and text; other columns are ignored.  ``kind`` is a position in KINDS and the
    positions are code points.  Null and empty texts have no spans.  A disclosing word is marked
    at every place outside an identifier, in documents without the identifier too.
    """
    @F.pandas_udf(StructType().add("spans", _SPANS).add("identifiers", ArrayType(StringType())))
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            identifiers = find_identifiers(text)
            rows.append(([{"kind": kind, "first": first, "past": past} for first, kind, past in identifiers],
                         sorted({text[first:past].lower() for first, _, past in identifiers})))
        return pd.DataFrame(rows, columns=["spans", "identifiers"])

    documents = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_hash"))
    found = materialize(documents.select("doc_id", "row_hash", F.xxhash64("text").alias("text_hash"), find("text").alias("found"))
                        .select("doc_id", "row_hash", "text_hash", "found.*"))
    telling = disclosing_terms(documents, found, disclosure, min_surroundings)
    concerned = (_spoken(documents).join(bounded_broadcast(telling), "term").groupBy("row_hash").agg(F.collect_set("term").alias("telling")))
    marked = materialize(documents.select("row_hash", "text").join(bounded_broadcast(concerned), "row_hash")
                         .select("row_hash", _places("text", "telling").alias("terms"))).dropDuplicates(["row_hash"])
    spans = F.concat("spans", F.coalesce("terms", F.array().cast(_SPANS)))
    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(s["first"].alias("first"), s["kind"].alias("kind"), s["past"].alias("past"))))
    return found.join(marked, "row_hash", "left").select("doc_id", in_order.alias("spans"))


def _spoken(documents: DataFrame) -> DataFrame:
    """The different words of each document: row_hash, term."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}"), F.lit(0)))
    return documents.select("row_hash", F.explode(words).alias("term"))


def disclosing_terms(documents: DataFrame, found: DataFrame, disclosure: float, min_surroundings: int) -> DataFrame:
    """The terms that give an identifier away.

    With N documents, of which n hold the identifier, t the term and b both, the term tells
    log(N b / (n t)) of the log(N / n) that the identifier holds.  As b is at most n, no term in
    more than N (n / N) ** disclosure documents tells enough, and such terms are left out first.
    Identifiers that stand in the same documents are counted as one.
    """
    n_documents = found.count()
    named = found.select("row_hash", "text_hash", F.explode("identifiers").alias("identifier"))
    holders = F.struct(F.sum(F.shiftright("row_hash", 24)), F.bit_xor("row_hash")).alias("holders")
    holding = (named.groupBy("identifier").agg(holders, F.count(F.lit(1)).alias("n_identifier"), F.count_distinct("text_hash").alias("n_texts"))
               .where((F.col("n_texts") >= min_surroundings) & (F.col("n_identifier") < n_documents)))
    most = F.lit(float(n_documents)) * F.pow(F.col("n_identifier") / F.lit(float(max(n_documents, 1))), F.lit(disclosure)) + 1e-6
    held = materialize(named.join(bounded_broadcast(holding), "identifier")
                       .select("row_hash", "text_hash", F.xxhash64("holders").alias("holders"), "n_identifier", most.alias("most")).distinct())
    highest = held.agg(F.max("most")).first()[0] or 0.0
    used = (_spoken(documents).groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
            .where((F.col("n_term") >= min_surroundings) & (F.col("n_term") <= highest)))
    terms = (documents.join(bounded_broadcast(held.select("row_hash").distinct()), "row_hash")
             .select("row_hash", F.explode(_terms_outside("text")).alias("term")).join(bounded_broadcast(used), "term"))
    both = (terms.join(held, "row_hash").where(F.col("n_term") <= F.col("most")).groupBy("holders", "n_identifier", "term", "n_term")
            .agg(F.count(F.lit(1)).alias("n_both"), F.count_distinct("text_hash").alias("n_texts")))
    told = F.log(n_documents * F.col("n_both") / (F.col("n_identifier") * F.col("n_term")))
    enough = told >= disclosure * F.log(n_documents / F.col("n_identifier")) - 1e-9
    return both.where((F.col("n_texts") >= min_surroundings) & enough).select("term").distinct()


def sanitise(text: Column, spans: Column) -> Column:
    """The text with its identifiers generalised to their kind, as in [email], and disclosing words removed."""
    @F.pandas_udf(StringType())
    def rewrite(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def one(text: str | None, marks: list[dict] | None) -> str | None:
            if text is None or marks is None:
                return text
            parts, done = [], 0
            for first, same in groupby(marks, key=lambda m: m["first"]):
                mark = max(same, key=lambda m: m["past"])
                if mark["past"] <= done:
                    continue
                kind = KINDS[mark["kind"]]
                parts += [text[done:max(done, first)], "" if kind == "term" else f"[{kind}]"]
                done = mark["past"]
            return "".join(parts) + text[done:]

        return pd.Series([one(t, s) for t, s in zip(texts, spans)], dtype=object)

    return rewrite(text, spans)
