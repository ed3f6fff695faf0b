"""Landed monthly extracts: from physical lines to typed raw rows.

An extract arrives as lines ``(file_name, landed_at, line_no, line)``.  Line 1 is the
header.  Records are comma-separated with double-quote quoting, and a quoted field may
hold a line break, so one record may span lines.  Whether a line starts inside quotes
depends on all lines before it in the file; that state is worked out block-wise
(:func:`classify_lines`), so a big file is parsed by many tasks.  Only marks of the lines are
shuffled for it, not their texts (:func:`irregular_lines`), and only the lines of records that
actually span lines are grouped and re-joined; single-line records never leave their partition.

Fields are split by one JVM regular expression, missing-value tokens become NULL,
header names are cleaned and bound by name, integers and amounts are parsed strictly,
and a file with more than the budget of bad records loads nothing.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradestar.customs import (
    AMOUNT_COLUMNS,
    BAD_RECORD_BUDGET,
    EXTRACT_NAME_PATTERN,
    HEADER_ALIASES,
    INTEGER_COLUMNS,
    OPTIONAL_COLUMNS,
    RAW_SOURCE_COLUMNS,
    RAW_SOURCE_FIELDS,
)
from tradestar.functions.cleaning import (
    clean_header,
    month_name_to_number,
    month_start_date,
    null_tokens_in_array,
    parse_decimal_comma,
    parse_integer,
)
from tradestar.session import bounded_broadcast, materialize

# Lines per block of the running quote-parity scan; a block is one window partition, small enough
# to stay in the window's row buffer and to spread a single file over all tasks.
DEFAULT_BLOCK = 1 << 12
# One CSV field after a separator.  A quote opens a field only at its start; "" inside is a quote.
FIELD_PATTERN = r',("(?:[^"]++|"")*+(?:"[^,]*|\z)|[^,]*)'
# The two parts of a quoted field: what the quotes hold, and what follows them.
QUOTED_PATTERN = r'^"((?:[^"]++|"")*+)(?:"([^,]*))?$'
# A line, entered outside quotes, whose last field opens a quote and does not close it.
OPEN_LINE_PATTERN = r'^(?:(?:"(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+),)*+"(?:[^"]++|"")*+$'
BOM = "﻿"


def file_period(file_name: str | Column = "file_name") -> Column:
    """First day of the month named in an extract file name (``_YYYY_MES_``)."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    year = F.regexp_extract(c, EXTRACT_NAME_PATTERN, 1)
    month = F.regexp_extract(c, EXTRACT_NAME_PATTERN, 2)
    return month_start_date(F.when(year != "", year.cast("bigint")), month_name_to_number(month))


def split_fields(text: str | Column) -> Column:
    """The unquoted field texts of one CSV record, in order."""
    t = F.col(text) if isinstance(text, str) else text
    raw = F.regexp_extract_all(F.concat(F.lit(","), t), F.lit(FIELD_PATTERN), 1)

    def content(field: Column) -> Column:
        inside = F.replace(F.regexp_extract(field, QUOTED_PATTERN, 1), F.lit('""'), F.lit('"'))
        return F.concat(inside, F.regexp_extract(field, QUOTED_PATTERN, 2))

    return F.transform(raw, lambda f: F.when(f.startswith('"'), content(f)).otherwise(f))


# ---------------------------------------------------------------- files
def read_extract_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The physical lines of extract files, numbered from 1: file_name, landed_at, line_no, line.

    Large files are read by several tasks.  Each task numbers the lines of its block as it
    reads them, and the line counts of the blocks before it give the place in the file.
    Lines end in LF or CRLF; file names must differ, whatever their folders.
    """
    lines = materialize(spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("read_at"),
        F.regexp_replace("value", r"\r\z", "").alias("line")))
    blocks = lines.groupBy("file_name", "block").agg(F.min("read_at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1
    blocks = bounded_broadcast(blocks.select("file_name", "block", shift.alias("shift")))
    return lines.join(blocks, ["file_name", "block"]).select(
        "file_name", "landed_at", (F.col("read_at") + F.col("shift")).alias("line_no"), "line")


# ---------------------------------------------------------------- headers
def extract_headers(lines: DataFrame) -> DataFrame:
    """One row per file: raw header texts, cleaned names and field count."""
    head = lines.where(F.col("line_no") == 1).select("file_name", "line")
    texts = F.split(F.col("line"), ",", -1)
    bare = F.split(F.regexp_replace(F.col("line"), f"^{BOM}", ""), ",", -1)
    return head.select(
        "file_name",
        texts.alias("headers"),
        F.transform(bare, lambda h: clean_header(h)).alias("names"),
        F.size(texts).alias("h"),
    )


def normalize_headers(lines: DataFrame) -> DataFrame:
    """One row per file and header position: the header text and its cleaned column name."""
    heads = extract_headers(lines)
    pairs = F.arrays_zip(F.col("headers").alias("header"), F.col("names").alias("column_name"))
    return heads.select("file_name", F.posexplode(pairs).alias("pos", "x")).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("position"), "x.header", "x.column_name")


def drop_optional_columns(lines: DataFrame, optional: tuple[str, ...] = OPTIONAL_COLUMNS) -> DataFrame:
    """Each file's cleaned column names without the optional columns."""
    drop = F.array(*[F.lit(o) for o in optional])
    return extract_headers(lines).select(
        "file_name", F.filter("names", lambda n: ~F.array_contains(drop, n)).alias("columns"))


def header_drift(lines: DataFrame, optional: tuple[str, ...] = OPTIONAL_COLUMNS) -> DataFrame:
    """Per file: raw columns missing, extra names, duplicated names and whether order differs."""
    raw_cols = F.array(*[F.lit(c) for c in RAW_SOURCE_COLUMNS])
    opt = F.array(*[F.lit(o) for o in optional])
    heads = extract_headers(lines)
    present = F.filter("names", lambda n: F.array_contains(raw_cols, n))
    firsts = F.array_distinct(present)
    in_order = F.array_sort(F.transform(firsts, lambda n: F.array_position(raw_cols, n)))
    dup_names = F.filter(F.array_distinct("names"), lambda n: F.size(F.filter("names", lambda m: m == n)) > 1)
    return heads.select(
        "file_name",
        F.filter(raw_cols, lambda c: ~F.array_contains(F.col("names"), c)).alias("missing"),
        F.array_distinct(F.filter("names", lambda n: ~F.array_contains(raw_cols, n) & ~F.array_contains(opt, n)))
        .alias("extra"),
        F.array_sort(dup_names).alias("duplicated"),
        (F.transform(firsts, lambda n: F.array_position(raw_cols, n)) != in_order).alias("reordered"),
    )


# ---------------------------------------------------------------- records
def _states_after(df: DataFrame, partition: list[str], order: str) -> DataFrame:
    """Quote state after each row, for either state before the partition: ``after0`` and ``after1``.

    ``from0`` and ``from1`` say whether a row ends inside quotes when entered outside and
    inside them.  A row keeps the state, flips it or fixes it, so the state is the last
    fixed one, flipped once for every flip since.
    """
    run = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumn("flips", F.sum((F.col("from0") & ~F.col("from1")).cast("int")).over(run))
    fixed = F.when(F.col("from0") == F.col("from1"), F.struct(order, (F.col("from0").cast("int") + F.col("flips")).alias("base")))
    df = df.withColumn("fixed", F.max(fixed).over(run))
    for before in (0, 1):
        state = F.coalesce(F.col("fixed.base"), F.lit(before)) + F.col("flips")
        df = df.withColumn(f"after{before}", state % 2 == 1)
    return df.drop("flips", "fixed", "from0", "from1")


def classify_lines(lines: DataFrame, block_lines: int = DEFAULT_BLOCK) -> DataFrame:
    """Every physical line with its quote state and the line its record starts on.

    Adds ``in_quote`` (starts inside a quoted field), ``open_end`` (ends inside one),
    ``is_blank`` (empty and outside quotes), ``is_start`` (a data record starts here) and
    ``rec`` (the start line of the record the line belongs to).

    Windows over each (file, block) work out the quote state and the last possible record
    start for both states in which the block may be entered.  A small per-block table then
    carries the state and the last start across blocks, and is joined back; the lines are
    shuffled once.
    """
    return _with_states(_marked(lines), block_lines)


def _marked(lines: DataFrame) -> DataFrame:
    """The lines and whether they end inside quotes when entered outside (``from0``) and inside them (``from1``)."""
    text = F.when((F.col("line_no") == 1) & F.col("line").startswith(BOM), F.expr("substring(line, 2)")) \
        .otherwise(F.col("line"))
    df = lines.select("file_name", "line_no", text.alias("line"))
    df = df.withColumn("from0", F.col("line").rlike(OPEN_LINE_PATTERN))
    return df.withColumn("from1", F.concat(F.lit('"'), F.col("line")).rlike(OPEN_LINE_PATTERN))


def _with_states(df: DataFrame, block_lines: int) -> DataFrame:
    df = df.withColumn("blk", F.floor((F.col("line_no") - 1) / F.lit(block_lines)).cast("long"))
    df = _states_after(df, ["file_name", "blk"], "line_no")
    in_order = Window.partitionBy("file_name", "blk").orderBy("line_no")
    run = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = (df.withColumn("in0", F.lag("after0", 1, False).over(in_order))
          .withColumn("in1", F.lag("after1", 1, True).over(in_order)))
    data = (F.col("line") != "") & (F.col("line_no") > 1)
    df = df.withColumns({f"s{k}": F.max(F.when(~F.col(f"in{k}") & data, F.col("line_no"))).over(run) for k in (0, 1)})
    # the block table reads the windowed lines with the same columns as the line branch
    # (``line`` included), so both branches share one shuffle of the lines
    blocks = df.groupBy("file_name", "blk").agg(F.max_by("after0", "line_no").alias("from0"),
                                                F.max_by("after1", "line_no").alias("from1"), F.max("s0").alias("b0"),
                                                F.max("s1").alias("b1"), F.max(F.length("line")).alias("w"))
    by_block = Window.partitionBy("file_name").orderBy("blk")
    before = by_block.rowsBetween(Window.unboundedPreceding, -1)
    blocks = _states_after(blocks, ["file_name"], "blk")
    blocks = blocks.withColumn("carry", F.lag("after0", 1, False).over(by_block).cast("int"))
    blocks = blocks.withColumn("blast", F.when(F.col("carry") == 0, F.col("b0")).otherwise(F.col("b1")))
    blocks = blocks.select(F.col("file_name").alias("__f"), F.col("blk").alias("__b"), "carry",
                           F.max("blast").over(before).alias("prev_start"))
    df = df.join(blocks, (df["file_name"] == blocks["__f"]) & (df["blk"] == blocks["__b"]), "left") \
        .drop("__f", "__b")
    carry = F.coalesce(F.col("carry"), F.lit(0))
    df = (df.withColumn("in_quote", F.when(carry == 0, F.col("in0")).otherwise(F.col("in1")))
          .withColumn("open_end", F.when(carry == 0, F.col("after0")).otherwise(F.col("after1"))))
    df = df.withColumn("is_blank", ~F.col("in_quote") & (F.col("line") == ""))
    df = df.withColumn("is_start", ~F.col("in_quote") & data)
    rec = F.coalesce(F.when(carry == 0, F.col("s0")).otherwise(F.col("s1")), F.col("prev_start"))
    return df.withColumn("rec", rec).drop("s0", "s1", "carry", "prev_start", "in0", "in1", "after0", "after1")


def irregular_lines(lines: DataFrame, block_lines: int = DEFAULT_BLOCK) -> DataFrame:
    """The few lines that are no record of their own: blank ones and those that start or end inside quotes.

    Returns file_name, line_no, in_quote, is_blank and rec as :func:`classify_lines` does.

    Most lines end outside quotes however they are entered, so nothing before them matters for
    what follows.  Only the others and the line after each are put in order, without their texts.
    """
    marks = ["line_no", "line", "from0", "from1"]
    marked = _marked(lines).where("from0 or from1").withColumn("line", F.substring("line", 1, 1))
    after = F.struct((F.col("line_no") + 1).alias("line_no"), F.lit("-").alias("line"), F.lit(False).alias("from0"), F.lit(False).alias("from1"))
    both = marked.select("file_name", F.explode(F.array(F.struct(*marks), after)).alias("mark")).select("file_name", "mark.*")
    # a line that is marked itself counts as such, not as the one after another; a blank one is always marked
    both = both.groupBy("file_name", "line_no").agg(F.min("line").alias("line"), F.max("from0").alias("from0"), F.max("from1").alias("from1"))
    found = _with_states(materialize(both), block_lines).where(F.col("in_quote") | F.col("open_end") | F.col("is_blank"))
    return bounded_broadcast(found.select("file_name", "line_no", "in_quote", "is_blank", "rec"))


def extract_records(lines: DataFrame, block_lines: int = DEFAULT_BLOCK, irregular: DataFrame | None = None) -> DataFrame:
    """One row per data record: ``(file_name, line_no, text)``; line_no is where it starts."""
    irregular = irregular if irregular is not None else irregular_lines(lines, block_lines)
    lines = lines.select("file_name", "line_no", "line").where("line_no > 1")
    single = lines.join(irregular, ["file_name", "line_no"], "left_anti").withColumnRenamed("line", "text")
    multi = lines.join(irregular.where(~F.col("is_blank") & F.col("rec").isNotNull()), ["file_name", "line_no"])
    joined = (multi.groupBy("file_name", F.col("rec").alias("line_no"))
              .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts"))
              .select("file_name", "line_no", F.array_join(F.col("parts.line"), "\n").alias("text")))
    return single.unionByName(joined)


def _parsed(lines: DataFrame, block_lines: int, irregular: DataFrame | None = None) -> DataFrame:
    """Records joined to their file's header, with field counts and the position of each raw column (0 if missing)."""
    positions = F.array(*[_position(F.col("names"), name) for name in RAW_SOURCE_COLUMNS])
    heads = bounded_broadcast(extract_headers(lines).select("file_name", "names", "h", positions.alias("positions")), store=False)
    recs = extract_records(lines, block_lines, irregular).withColumn("fields", split_fields("text"))
    return recs.join(heads, "file_name").withColumn("n", F.size("fields"))


def scan_csv_tolerant(lines: DataFrame, block_lines: int = DEFAULT_BLOCK) -> DataFrame:
    """Records with at most as many fields as the header, padded with NULL to its length."""
    p = _parsed(lines, block_lines).where(F.col("n") <= F.col("h"))
    pad = F.array_repeat(F.lit(None).cast("string"), (F.col("h") - F.col("n")).cast("int"))
    return p.select("file_name", "line_no", F.concat("fields", pad).alias("fields"))


def normalize_null_tokens(records: DataFrame) -> DataFrame:
    """Fields equal to a missing-value token become NULL."""
    return records.withColumn("fields", null_tokens_in_array("fields"))


def _position(names: Column, column: str) -> Column:
    keys = [column] + [src for src, dst in HEADER_ALIASES.items() if dst == column]
    pos = None
    for k in keys:
        p = F.array_position(names, k).cast("int")
        pos = p if pos is None else F.when((pos == 0) | ((p > 0) & (p < pos)), p).otherwise(pos)
    return pos


def bound_records(lines: DataFrame, block_lines: int = DEFAULT_BLOCK,
                  irregular: DataFrame | None = None) -> DataFrame:
    """Kept records with null tokens applied and each raw column's text bound by header name.

    Adds one text column per raw column (``t_<name>``), the typed values, ``bad`` (a
    non-NULL integer or amount field failed to parse) and the record's field count.
    """
    p = _parsed(lines, block_lines, irregular)
    # a header names its columns once for all its records, so a record only picks its fields by position
    texts = F.transform("positions", lambda at: F.when(at > 0, F.try_element_at("fields", at)))
    p = p.withColumn("dropped", F.col("n") > F.col("h")).withColumn("texts", null_tokens_in_array(texts))
    p = p.select("file_name", "line_no", "n", "h", "dropped",
                 *[F.col("texts")[k].alias(f"t_{name}") for k, name in enumerate(RAW_SOURCE_COLUMNS)])
    typed = []
    for name, _ in RAW_SOURCE_FIELDS:
        t = F.col(f"t_{name}")
        if name in INTEGER_COLUMNS:
            t = parse_integer(t)
        elif name in AMOUNT_COLUMNS:
            t = parse_decimal_comma(t)
        typed.append(t.alias(name))
    numbers = [*INTEGER_COLUMNS, *AMOUNT_COLUMNS]
    bad = reduce(or_, [F.col(f"t_{name}").isNotNull() & F.col(name).isNull() for name in numbers])
    return p.select("*", *typed).withColumn("bad", ~F.col("dropped") & bad)


def parse_amounts(lines: DataFrame, block_lines: int = DEFAULT_BLOCK) -> DataFrame:
    """One row per kept record and amount column present with a non-NULL text."""
    heads = bounded_broadcast(extract_headers(lines).select("file_name", "names"))
    b = bound_records(lines, block_lines).where(~F.col("dropped")).join(heads, "file_name")
    parts = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"t_{c}").alias("text"),
                 (_position(F.col("names"), c) > 0).alias("present"))
        for c in AMOUNT_COLUMNS])
    x = b.select("file_name", "line_no", F.explode(parts).alias("x")).select("file_name", "line_no", "x.*")
    x = x.where(F.col("present") & F.col("text").isNotNull())
    v = parse_decimal_comma("text")
    return x.select("file_name", "line_no", "column_name", "text", v.alias("value"), v.isNotNull().alias("ok"))


def file_report(lines: DataFrame, block_lines: int = DEFAULT_BLOCK, budget: int = BAD_RECORD_BUDGET,
                irregular: DataFrame | None = None, bound: DataFrame | None = None) -> DataFrame:
    """Per file: every line accounted for, and whether the file passes the bad-record budget."""
    irregular = irregular if irregular is not None else irregular_lines(lines, block_lines)
    per_line = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))
    blank = irregular.where("is_blank").groupBy("file_name").agg(F.count(F.lit(1)).alias("n_blank"))
    b = bound if bound is not None else bound_records(lines, block_lines, irregular)
    per_rec = b.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if("dropped").alias("n_dropped_long"),
        F.count_if(F.col("n") < F.col("h")).alias("n_padded_short"),
        F.count_if("bad").alias("n_bad"))
    out = per_line.join(blank, "file_name", "left").join(per_rec, "file_name", "left").na.fill(
        0, ["n_blank", "n_records", "n_dropped_long", "n_padded_short", "n_bad"])
    # a file loads when it is within the budget and its name places it in a period
    passes = (F.col("n_bad") <= budget) & file_period("file_name").isNotNull()
    return out.select(
        "file_name", "n_lines", "n_blank", "n_records", "n_dropped_long", "n_padded_short", "n_bad",
        F.when(passes, F.col("n_records") - F.col("n_dropped_long") - F.col("n_bad")).otherwise(0)
        .cast("bigint").alias("n_loaded"),
        passes.alias("loaded"))


def load_error_budget(lines: DataFrame, block_lines: int = DEFAULT_BLOCK,
                      budget: int = BAD_RECORD_BUDGET) -> DataFrame:
    """Per file: good and bad kept records and whether the file passes the budget."""
    r = file_report(lines, block_lines, budget)
    return r.select("file_name", (F.col("n_records") - F.col("n_dropped_long") - F.col("n_bad")).alias("n_good"),
                    "n_bad", (F.col("n_bad") <= budget).alias("passes"))


def loaded_rows(lines: DataFrame, block_lines: int = DEFAULT_BLOCK, budget: int = BAD_RECORD_BUDGET,
                with_source: bool = False, bound: DataFrame | None = None) -> DataFrame:
    """Typed raw rows of every file that passes the budget, with load_period from the file name."""
    b = bound if bound is not None else bound_records(lines, block_lines)
    # counted first and with the period as a total, else Spark would filter every record by the period in its file's name
    files = materialize(b.groupBy("file_name").agg(F.count_if("bad").alias("n_bad"))).groupBy("file_name").agg(
        F.max("n_bad").alias("n_bad"), F.max(file_period("file_name")).alias("load_period"))
    budget_ok = files.where((F.col("n_bad") <= budget) & F.col("load_period").isNotNull()).select("file_name", "load_period")
    kept = b.where(~F.col("dropped") & ~F.col("bad")).join(bounded_broadcast(budget_ok), "file_name")
    cols = RAW_SOURCE_COLUMNS + ["load_period"] + (["file_name"] if with_source else [])
    return kept.select(*cols)


def landing_lag(lines: DataFrame, late_days: float = 31.0) -> DataFrame:
    """Per file: its period, landing time, days after the period's month ended, and line count."""
    per_file = lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"),
                                              F.count(F.lit(1)).alias("n_lines"))
    period = file_period("file_name")
    # seconds since the epoch of the landing instant and of UTC midnight starting the next month,
    # so the lag does not depend on the session time zone
    landed = F.unix_micros(F.col("landed_at").cast("timestamp")) / F.lit(1_000_000.0)
    month_end = F.unix_date(F.add_months(period, 1)).cast("double") * F.lit(86_400.0)
    lag = (landed - month_end) / F.lit(86_400.0)
    return per_file.select("file_name", period.alias("period"), "landed_at", lag.alias("lag_days"),
                           (lag > late_days).alias("late"), "n_lines")


def files_of_period(lines: DataFrame, period: str) -> DataFrame:
    """Lines of the files whose name holds the period ``YYYY-MM`` as ``_YYYY_MES_``."""
    from tradestar.customs import MONTH_NAMES

    year, month = period[:4], int(period[5:7])
    return lines.where(F.col("file_name").contains(f"_{year}_{MONTH_NAMES[month - 1]}_"))


class ParsedExtracts:
    """Landed lines parsed once and kept (memory, spilling to disk) while a load uses them.

    A lost executor's blocks are recomputed from the lines, so this is a cache, not a
    lineage cut.  Use as a context manager so the cache is released after the load.
    """

    def __init__(self, lines: DataFrame, block_lines: int = DEFAULT_BLOCK):
        from pyspark import StorageLevel

        self.lines = lines
        self.irregular = irregular_lines(lines, block_lines)
        bound = bound_records(lines, block_lines, self.irregular)
        # the typed values are kept, not the texts they were read from
        self.bound = bound.drop(*[f"t_{name}" for name in RAW_SOURCE_COLUMNS]).persist(StorageLevel.MEMORY_AND_DISK)

    def report(self, budget: int = BAD_RECORD_BUDGET) -> DataFrame:
        return file_report(self.lines, budget=budget, irregular=self.irregular, bound=self.bound)

    def rows(self, budget: int = BAD_RECORD_BUDGET, with_source: bool = False) -> DataFrame:
        return loaded_rows(self.lines, budget=budget, with_source=with_source, bound=self.bound)

    def __enter__(self) -> "ParsedExtracts":
        return self

    def __exit__(self, *exc) -> None:
        self.bound.unpersist()
