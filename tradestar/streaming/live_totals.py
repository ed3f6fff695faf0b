"""Trade totals that stay current while extracts land, on one raw table shared with the batch loads.

The lines of an extract may arrive in any order and over any number of batches.  Every batch
stores its lines, and each extract it touches is loaded again from all its lines so far: the new
rows are appended to the raw table and take the place of the extract's earlier ones by a commit
record (see :mod:`tradestar.sources.storage`).  Then the totals of the months of load concerned are
worked out again from their rows alone.  A batch run twice after a stop leaves the same table.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestar.plans import reports, star
from tradestar.session import materialize
from tradestar.sources import extracts as ex
from tradestar.sources.storage import append_load, commit_load, exists, read_raw
from tradestar.streaming.landing import LINES_SCHEMA

log = logging.getLogger(__name__)
_DYNAMIC = {"partitionOverwriteMode": "dynamic"}


def refresh_totals(raw: DataFrame, regimes: DataFrame, countries: DataFrame, totals_dir: str, periods: list | None = None) -> None:
    """Store the totals of months of load, those in ``periods`` or all, in place of their earlier ones."""
    spark = raw.sparkSession
    if periods is not None:
        raw = raw.where(F.col("load_period").isin(periods))
    rows = star.trade_rows(star.staging(raw, "load_period"), countries)
    totals = reports.trade_summary(rows, regimes, countries, "load_period")
    # a month without rows is stored as one empty total, which replaces what it had
    empty = spark.createDataFrame([(period, 0) for period in periods or []], "load_period date, n_items long")
    (totals.unionByName(empty, allowMissingColumns=True).repartition("load_period")
     .write.mode("overwrite").options(**_DYNAMIC).partitionBy("load_period").parquet(totals_dir))


def live_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """The trade summary over the whole raw table, added up from the stored totals of its months."""
    stored = spark.read.parquet(totals_dir).where("n_items > 0")
    return stored.groupBy("date_id", "operation", "continent").agg(
        F.sum("n_items").alias("n_items"), *[F.sum(c).cast("decimal(34,6)").alias(c) for c in ("usd_fob", "usd_totals")])


def load_arrivals(batch: DataFrame, batch_id: int, raw_dir: str, state_dir: str, regimes: DataFrame, countries: DataFrame) -> None:
    """Load the extracts of one batch of lines from all their lines so far, and bring the totals up to date.

    An extract whose header line has not arrived waits for it.  One over the bad-record budget gets
    no rows, is reported in ``file_report`` and holds up no other.
    """
    spark = batch.sparkSession
    lines = batch.select("landed_at", "line_no", "line", F.col("file_name").alias("extract_file"), F.lit(batch_id).alias("arrival"))
    lines.write.mode("overwrite").options(**_DYNAMIC).partitionBy("extract_file", "arrival").parquet(f"{state_dir}/lines")
    names = [r.file_name for r in batch.select("file_name").distinct().collect()]
    if not names:
        return
    schema = "landed_at timestamp, line_no long, line string, extract_file string, arrival long"
    so_far = spark.read.schema(schema).parquet(f"{state_dir}/lines").where(F.col("extract_file").isin(names))
    started = so_far.where("line_no = 1").select("extract_file").distinct()
    so_far = so_far.join(started, "extract_file", "left_semi").withColumnRenamed("extract_file", "file_name").drop("arrival")
    load_id = f"{batch_id}-{uuid.uuid4().hex}"
    with ex.ParsedExtracts(so_far) as parsed:
        report = materialize(parsed.report().withColumn("load_period", ex.file_period("file_name")).withColumnRenamed("file_name", "extract_file"))
        append_load(parsed.rows(with_source=True).withColumnRenamed("file_name", "extract_file"), raw_dir, load_id)
    report.write.mode("overwrite").options(**_DYNAMIC).partitionBy("extract_file").parquet(f"{state_dir}/file_report")
    commit_load(report, raw_dir, load_id)
    status = report.select("extract_file", "loaded", "load_period").collect()
    for r in status:
        if not r.loaded:
            log.warning("extract %s exceeds the bad-record budget and has no rows in the raw table", r.extract_file)
    periods = sorted({r.load_period for r in status if r.load_period is not None})
    if periods:
        refresh_totals(read_raw(spark, raw_dir), regimes, countries, f"{state_dir}/totals", periods)


def run_live_totals(spark: SparkSession, landing_dir: str, raw_dir: str, state_dir: str, regimes: DataFrame, countries: DataFrame,
                    max_files_per_trigger: int = 100) -> DataFrame:
    """Take in everything that has landed since the last run and return the totals.

    ``landing_dir`` holds Parquet files of lines (file_name, landed_at, line_no, line).  The first
    run also works out the totals of the months that the raw table holds already; if a batch load
    changes months later, call :func:`refresh_totals` for them.
    """
    if not exists(spark, f"{state_dir}/totals"):
        refresh_totals(read_raw(spark, raw_dir), regimes, countries, f"{state_dir}/totals")
    stream = spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)
    query = (stream.writeStream.option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True)
             .foreachBatch(lambda batch, batch_id: load_arrivals(batch, batch_id, raw_dir, state_dir, regimes, countries)).start())
    query.awaitTermination()
    return live_totals(spark, f"{state_dir}/totals")
