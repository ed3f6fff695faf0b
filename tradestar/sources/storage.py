"""Sinks and stored tables: the raw table, the CSV archive, views and model tables.

The raw table is Parquet partitioned by ``load_period``.  Replacing periods uses
dynamic partition overwrite, so a rerun of the same load leaves one copy and never
touches other periods; appending adds files without deduplication.

A streamed extract is appended to the same table under a load id, and its rows count once the
commit record under ``_commits`` names that load as the extract's latest.  Rows of a load that
was interrupted or taken back stay unseen.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tradestar.customs import RAW_SCHEMA, RAW_SOURCE_COLUMNS, RAW_SOURCE_SCHEMA
from tradestar.session import bounded_broadcast

# CSV options shared by the archive writer and reader: '"' quotes and escapes, values are
# never trimmed, and records may hold quoted line breaks.
ARCHIVE_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def raw_columns_in_order(df: DataFrame) -> DataFrame:
    return df.select(*RAW_SOURCE_COLUMNS, "load_period")


def by_period(rows: DataFrame) -> DataFrame:
    """Rows gathered by load period before a write, so a period gets few files; large periods keep several tasks."""
    return raw_columns_in_order(rows).hint("rebalance", "load_period")


def replace_periods(rows: DataFrame, raw_dir: str, gathered: bool = False) -> None:
    """Write rows into the raw table, replacing exactly the periods they carry.

    Rows that are ``gathered`` come from files of one period each and are written without a shuffle.
    """
    rows = raw_columns_in_order(rows) if gathered else by_period(rows)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_period").parquet(raw_dir))


def empty_periods(spark: SparkSession, raw_dir: str, archive_dir: str | None, periods: Sequence[dt.date]) -> None:
    """Overwrite stored periods, and their archives if there are any, with no rows."""
    nothing = spark.createDataFrame([], RAW_SOURCE_SCHEMA)
    for period in periods:
        nothing.write.mode("overwrite").parquet(f"{raw_dir}/load_period={period}")
        if archive_dir:
            nothing.write.mode("overwrite").options(**ARCHIVE_CSV_OPTIONS).csv(f"{archive_dir}/load_period={period}")


def sink_raw_append(rows: DataFrame, raw_dir: str) -> None:
    """Append rows to the raw table without deduplication."""
    by_period(rows).write.mode("append").partitionBy("load_period").parquet(raw_dir)


def append_load(rows: DataFrame, raw_dir: str, load_id: str) -> None:
    """Append the rows of extracts, named in ``extract_file``, to the raw table; they are unseen until committed."""
    (rows.select(*RAW_SOURCE_COLUMNS, "extract_file", F.lit(load_id).alias("load_id"), "load_period")
     .hint("rebalance", "load_period").write.mode("append").partitionBy("load_period").parquet(raw_dir))


def commit_load(extracts: DataFrame, raw_dir: str, load_id: str) -> None:
    """Make a load the latest of its extracts (``extract_file``, ``loaded``); one not loaded has no rows from now on."""
    committed_at = dt.datetime.now(dt.timezone.utc).isoformat()
    (extracts.select("extract_file", F.when(F.col("loaded"), F.lit(load_id)).alias("load_id"), F.lit(committed_at).alias("committed_at"))
     .coalesce(1).write.mode("append").parquet(f"{raw_dir}/_commits"))


def read_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw table in its stored column order (load_period first): batch rows and those of committed streamed loads."""
    schema = StructType([*RAW_SCHEMA.fields, StructField("extract_file", StringType()), StructField("load_id", StringType())])
    rows = spark.read.schema(schema).option("basePath", raw_dir).parquet(raw_dir)
    try:
        commits = spark.read.schema("extract_file string, load_id string, committed_at string").parquet(f"{raw_dir}/_commits")
    except AnalysisException as error:
        if not missing_path(error):
            raise
        return rows.select("load_period", *RAW_SOURCE_COLUMNS)
    latest = commits.groupBy("extract_file").agg(F.max_by("load_id", "committed_at").alias("load_id")).where("load_id is not null")
    side = bounded_broadcast(latest.withColumn("committed", F.lit(True)), store=False)
    return (rows.join(side, ["extract_file", "load_id"], "left").where("load_id is null or committed")
            .select("load_period", *RAW_SOURCE_COLUMNS))


def write_archive(rows: DataFrame, archive_dir: str) -> None:
    """Write cleaned rows as CSV with a header, one folder per period, replacing earlier archives of those periods.

    Amounts come out with a decimal point; empty strings are written like NULL.  The files are
    compressed with gzip, as they are kept for long and read rarely; Spark reads them like plain ones.
    """
    (by_period(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**ARCHIVE_CSV_OPTIONS).option("emptyValue", "").option("nullValue", "").option("compression", "gzip")
     .partitionBy("load_period").csv(archive_dir))


def read_archive(spark: SparkSession, archive_dir: str, periods: Sequence[str] | None = None) -> DataFrame:
    """Read archived periods back with the raw table's declared types."""
    reader = spark.read.schema(RAW_SCHEMA).options(**ARCHIVE_CSV_OPTIONS).option("multiLine", "true") \
        .option("basePath", archive_dir)
    paths = [f"{archive_dir}/load_period={p}" for p in periods] if periods else [archive_dir]
    return reader.csv(paths)


def load_csv_autodetect(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Load archived CSV with column types detected from the data (comma, UTF-8, one header row)."""
    return (spark.read.options(**ARCHIVE_CSV_OPTIONS).option("multiLine", "true").option("inferSchema", "true")
            .csv(paths if isinstance(paths, str) else list(paths)))


def missing_path(error: AnalysisException) -> bool:
    """Whether reading failed only because nothing is stored at the path yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored Parquet table stands at the path."""
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a named view other models can read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize_table(df: DataFrame, path: str) -> DataFrame:
    """Store a model as a Parquet table, rebuilt in full, and return the stored rows."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def period_literal(period: str) -> F.Column:
    """A ``YYYY-MM`` or ``YYYY-MM-DD`` period as the date of its first day."""
    return F.lit(period[:7] + "-01").cast("date")
