"""Extracts with renamed headers: columns recognised by what they hold.

A header that names no raw column is compared with the raw columns its file lacks.  A value speaks
for the columns that hold it in the raw table.  A value seen in none of them speaks, with less
weight, for columns whose values look alike (eight digits, two words).  A header is taken for a
column only if that column fits clearly better than all others and no other header fits it;
everything else stays in doubt and is reported, never guessed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestar.customs import HEADER_ALIASES, OPTIONAL_COLUMNS, RAW_SOURCE_COLUMNS, RAW_SOURCE_FIELDS
from tradestar.session import bounded_broadcast, materialize
from tradestar.sources import extracts

TEXT_COLUMNS = [name for name, kind in RAW_SOURCE_FIELDS if kind.simpleString() == "string"]
# A column needs this fit (1: it holds every value), this many values, and twice the fit of any other column.
MIN_FIT = 0.4
MIN_VALUES = 10
LOOKS_WEIGHT = 0.5


def _comparable(value: Column) -> Column:
    return F.upper(F.trim(value))


def _looks(value: Column) -> Column:
    """A value with every word as A and every digit as 9."""
    return F.regexp_replace(F.regexp_replace(value, r"\p{L}+", "A"), r"\p{Nd}", "9")


def unknown_headers(lines: DataFrame) -> DataFrame:
    """One row for each header that names no column, with the text columns its file lacks: file_name, position, header, missing."""
    known = F.array(*map(F.lit, [*RAW_SOURCE_COLUMNS, *HEADER_ALIASES, *OPTIONAL_COLUMNS]))
    heads = extracts.extract_headers(lines)
    missing = F.filter(F.array(*map(F.lit, TEXT_COLUMNS)), lambda column: ~F.array_contains("names", column))
    headers = heads.select("file_name", missing.alias("missing"), F.posexplode(F.arrays_zip("headers", "names")).alias("place", "of"))
    return headers.where((F.size("missing") > 0) & ~F.array_contains(known, F.col("of.names"))).select(
        "file_name", (F.col("place") + 1).alias("position"), F.col("of.headers").alias("header"), "missing")


def column_fits(lines: DataFrame, headers: DataFrame, raw: DataFrame) -> DataFrame:
    """How well each header's values fit each column its file lacks: file_name, position, n_values, column_name, fit."""
    columns = [r.column_name for r in headers.select(F.explode("missing").alias("column_name")).distinct().collect()]
    if not columns:
        return headers.select("file_name", "position", F.lit(0).cast("long").alias("n_values"), F.explode("missing").alias("column_name"), F.lit(0.0).alias("fit"))
    side = bounded_broadcast(headers.select("file_name", "position", "missing"), store=False)
    records = extracts.normalize_null_tokens(extracts.scan_csv_tolerant(lines.join(F.broadcast(headers.select("file_name").distinct()), "file_name", "left_semi")))
    values = (records.join(side, "file_name").select("file_name", "position", "missing", _comparable(F.get("fields", F.col("position") - 1)).alias("value"))
              .where("value is not null").groupBy("file_name", "position", "missing", "value").agg(F.count(F.lit(1)).alias("n")))
    held = (raw.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), _comparable(F.col(c)).alias("value")) for c in columns])).alias("of"))
            .select("of.*").where("value is not null").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    held = materialize(held)
    holders = held.groupBy("value").agg(F.collect_set("column_name").alias("holders"))
    looks = held.groupBy("column_name", _looks(F.col("value")).alias("looks")).agg(F.sum("n").alias("n"))
    sizes = held.groupBy("column_name").agg(F.sum("n").alias("size"))
    alike = (looks.join(F.broadcast(sizes), "column_name").groupBy("looks")
             .agg(F.map_from_entries(F.collect_list(F.struct("column_name", F.col("n") / F.col("size")))).alias("alike")))
    judged = (values.join(holders, "value", "left").withColumn("looks", F.when(F.col("holders").isNull(), _looks(F.col("value"))))
              .join(alike, "looks", "left").withColumn("column_name", F.explode("missing")))
    speaks = (F.when(F.col("holders").isNotNull(), F.array_contains("holders", F.col("column_name")).cast("double"))
              .otherwise(LOOKS_WEIGHT * F.coalesce(F.try_element_at("alike", F.col("column_name")), F.lit(0.0))))
    return judged.groupBy("file_name", "position", "column_name").agg(
        F.sum("n").alias("n_values"), (F.sum(speaks * F.col("n")) / F.sum("n")).alias("fit"))


def recognise_headers(lines: DataFrame, raw: DataFrame) -> DataFrame:
    """What each unknown header was taken for: file_name, position, header, n_values, fitting, column_name.

    ``fitting`` lists the columns that fit, best first: several, or none, leave the header in doubt,
    and ``column_name`` is NULL.  Columns of numbers and free texts hardly repeat their values and
    stay in doubt too, as do headers with fewer than ten values.
    """
    headers = materialize(unknown_headers(lines))
    fits = column_fits(lines, headers, raw).groupBy("file_name", "position").agg(
        F.max("n_values").alias("n_values"), F.sort_array(F.collect_list(F.struct("fit", "column_name")), asc=False).alias("fits"))
    best, second = F.get("fits", F.lit(0)), F.coalesce(F.get("fits", F.lit(1))["fit"], F.lit(0.0))
    clear = (F.col("n_values") >= MIN_VALUES) & (best["fit"] >= MIN_FIT) & (second <= best["fit"] / 2)
    found = (headers.join(fits, ["file_name", "position"], "left").withColumn("n_values", F.coalesce("n_values", F.lit(0)))
             .withColumn("fitting", F.coalesce(F.transform(F.filter("fits", lambda f: f["fit"] >= MIN_FIT), lambda f: f["column_name"]), F.array().cast("array<string>")))
             .withColumn("taken", F.when(clear, best["column_name"])))
    rivals = found.where("taken is not null").groupBy("file_name", "taken").agg(F.count(F.lit(1)).alias("n_headers"))
    return found.join(rivals, ["file_name", "taken"], "left").select(
        "file_name", "position", "header", "n_values", "fitting", F.when(F.col("n_headers") == 1, F.col("taken")).alias("column_name"))


def with_recognised_headers(lines: DataFrame, recognised: DataFrame) -> DataFrame:
    """The lines with each recognised header replaced by its column's name; all else stays."""
    names = (recognised.where("column_name is not null").groupBy("file_name")
             .agg(F.map_from_entries(F.collect_list(F.struct("position", "column_name"))).alias("names")))
    header = F.array_join(F.transform(F.split("line", ",", -1), lambda text, i: F.coalesce(F.try_element_at("names", i + 1), text)), ",")
    joined = lines.join(bounded_broadcast(names, store=False), "file_name", "left")
    return joined.withColumn("line", F.when((F.col("line_no") == 1) & F.col("names").isNotNull(), header).otherwise(F.col("line"))).select(*lines.columns)
