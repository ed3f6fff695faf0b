"""Load flows: a month of landed extracts, a backfill of many months, the star build and checked publishing.

Every flow writes to folders it is given.  Loads replace whole periods (dynamic
partition overwrite), so reruns are idempotent.  The star is written to a fresh build
folder, checked there, and only then made current, so a failing build never replaces
the last good one.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestar.customs import BAD_RECORD_BUDGET, MONTH_NAMES, RAW_SOURCE_COLUMNS
from tradestar.operators.quality import QualityCheckFailed, failed_checks, quality_report
from tradestar.plans import star
from tradestar.session import bounded_broadcast, materialize
from tradestar.sources import extracts as ex
from tradestar.sources.fetch import fetch_extracts
from tradestar.sources.recognition import recognise_headers, with_recognised_headers
from tradestar.sources.storage import (
    empty_periods,
    materialize_view,
    missing_path,
    period_literal,
    read_archive,
    read_raw,
    replace_periods,
    write_archive,
)

log = logging.getLogger(__name__)


def month_list(first: str, last: str) -> list[str]:
    """Months ``YYYY-MM`` from first to last inclusive."""
    y, m = int(first[:4]), int(first[5:7])
    ly, lm = int(last[:4]), int(last[5:7])
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def period_manifest(spark: SparkSession, first: str, last: str,
                    source_template: str = "{year}/{MONTH}/{year}_{MONTH}.csv",
                    archive_template: str = "raw/import-export_{year}_{MONTH}.csv") -> DataFrame:
    """One row per month between two periods: its date, source path and archive name.

    Built with ``sequence`` over months, so the table is generated by Spark, not looped.
    """
    months = F.explode(F.sequence(period_literal(first), period_literal(last), F.expr("interval 1 month")))
    base = spark.range(1).select(months.alias("load_period"))
    year = F.date_format("load_period", "yyyy")
    month = F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.month("load_period"))

    def fill(template: str) -> F.Column:
        parts = []
        rest = template
        while rest:
            i = min([p for p in (rest.find("{year}"), rest.find("{MONTH}")) if p >= 0], default=-1)
            if i < 0:
                parts.append(F.lit(rest))
                break
            if i:
                parts.append(F.lit(rest[:i]))
            if rest.startswith("{year}", i):
                parts.append(year)
                rest = rest[i + 6:]
            else:
                parts.append(month)
                rest = rest[i + 7:]
        return F.concat(*parts)

    return base.select("load_period", fill(source_template).alias("url"), fill(archive_template).alias("archive_path"))


@dataclass
class LoadResult:
    rows: DataFrame
    report: DataFrame


def load_extract_lines(lines: DataFrame, raw_dir: str, archive_dir: str, report_dir: str) -> LoadResult:
    """Load landed lines into the raw table, replacing the periods of the files they hold.

    Writes the per-file line report (dropped, rejected, loaded) first, then the rows of
    files within the bad-record budget into the raw table, then the CSV archive of each
    loaded period read back from the raw table.  A period none of whose files passes the
    budget is left without rows.  Returns the loaded rows as stored.
    """
    spark = lines.sparkSession
    with ex.ParsedExtracts(lines) as parsed:
        report = parsed.report().withColumn("period", ex.file_period("file_name"))
        (report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period")
         .parquet(report_dir))
        replace_periods(parsed.rows(), raw_dir)
    stored_report = spark.read.parquet(report_dir)
    names = lines.select("file_name").distinct()
    report = stored_report.join(names, "file_name", "left_semi")
    status = report.select("period", "file_name", "loaded", "n_loaded").collect()
    periods = sorted({r.period for r in status if r.period is not None})
    for r in status:
        if not r.loaded:
            log.warning("extract %s exceeds the bad-record budget and was not loaded", r.file_name)
    stored = read_raw(spark, raw_dir)
    refused = sorted(set(periods) - {r.period for r in status if r.n_loaded})
    stale = stored.where(F.col("load_period").isin(refused)).select("load_period").distinct().collect() if refused else []
    if stale:
        empty_periods(spark, raw_dir, archive_dir, [r.load_period for r in stale])
        stored = read_raw(spark, raw_dir)
    if periods:
        loaded = stored.where(F.col("load_period").isin(periods))
        write_archive(loaded, archive_dir)
    else:
        loaded = stored.where(F.lit(False))
    return LoadResult(loaded, report)


def monthly_extract_ingest(lines: DataFrame, period: str, raw_dir: str, archive_dir: str,
                           report_dir: str) -> LoadResult:
    """Load one month (``YYYY-MM``) of landed extracts, replacing that period."""
    month = ex.files_of_period(lines, period)
    res = load_extract_lines(month, raw_dir, archive_dir, report_dir)
    p = period_literal(period)
    return LoadResult(res.rows.where(F.col("load_period") == p), res.report.where(F.col("period") == p))


def backfill_periods(lines: DataFrame, first: str, last: str, raw_dir: str, archive_dir: str,
                     report_dir: str) -> LoadResult:
    """Load every landed month from first to last in one run, replacing each loaded period."""
    # the names are stored first, so that the period is read from each once and not from every line
    names = materialize(lines.select("file_name").distinct())
    wanted = names.where(ex.file_period("file_name").between(period_literal(first), period_literal(last)))
    chosen = lines.join(bounded_broadcast(wanted), "file_name", "left_semi")
    res = load_extract_lines(chosen, raw_dir, archive_dir, report_dir)
    lo, hi = period_literal(first), period_literal(last)
    return LoadResult(res.rows.where(F.col("load_period").between(lo, hi)),
                      res.report.where(F.col("period").between(lo, hi)))


def apply_reissued_extracts(lines: DataFrame, raw_dir: str, report_dir: str) -> DataFrame:
    """Replace months of the raw table by corrected extracts, and report what each correction changed.

    A month is replaced as a whole when each of its files is within the bad-record budget;
    otherwise it stays as it was.  The line report of every file goes to ``report_dir``.
    Returns one row for each re-issued month: its rows before, the good rows of its new
    files, how many rows both have (every copy paired once), both FOB values, and whether
    the month was replaced.
    """
    spark = lines.sparkSession
    with ex.ParsedExtracts(lines) as parsed:
        files = materialize(parsed.report().withColumn("period", ex.file_period("file_name")))
        corrected = materialize(parsed.rows(budget=(1 << 63) - 1))
    (files.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period").parquet(report_dir))
    months = (files.where("period is not null").groupBy(F.col("period").alias("load_period"))
              .agg((F.max("n_bad") <= BAD_RECORD_BUDGET).alias("applied")))
    periods = [r.load_period for r in months.collect()]
    old = read_raw(spark, raw_dir).where(F.col("load_period").isin(periods))
    columns = ["load_period", *RAW_SOURCE_COLUMNS]
    both = old.select(*columns, F.lit(True).alias("was")).unionAll(corrected.select(*columns, F.lit(False).alias("was")))
    equal = both.groupBy(*columns).agg(
        F.count_if("was").alias("n_old"), F.count_if(~F.col("was")).alias("n_new"),
        F.sum(F.when(F.col("was"), F.col("fob_dolar"))).alias("old"), F.sum(F.when(~F.col("was"), F.col("fob_dolar"))).alias("new"))
    changes = equal.groupBy("load_period").agg(
        F.sum("n_old").alias("n_old"), F.sum("n_new").alias("n_new"), F.sum(F.least("n_old", "n_new")).alias("n_same"),
        F.sum("old").cast("decimal(34,6)").alias("usd_fob_old"), F.sum("new").cast("decimal(34,6)").alias("usd_fob_new"))
    # stored before the table changes, as it tells the state before
    report = materialize(months.join(changes, "load_period", "left").na.fill(0, ["n_old", "n_new", "n_same"]).select(
        "load_period", "n_old", "n_new", "n_same", "usd_fob_old", "usd_fob_new", "applied"))
    accepted = {r.load_period: r.n_new for r in report.where("applied").collect()}
    replace_periods(corrected.where(F.col("load_period").isin(list(accepted))), raw_dir)
    empty_periods(spark, raw_dir, None, [period for period, n_new in accepted.items() if not n_new])
    return report


def load_renamed_extracts(lines: DataFrame, known: DataFrame, raw_dir: str, archive_dir: str, report_dir: str) -> tuple[LoadResult, DataFrame]:
    """Load extracts whose headers may have been renamed; ``known`` rows show what each raw column usually holds.

    Returns the load and, for each unknown header, the column it was taken for or the reason for
    doubt.  A column in doubt stays NULL in the months loaded.
    """
    recognised = materialize(recognise_headers(lines, known))
    (recognised.withColumn("period", ex.file_period("file_name")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("period").parquet(f"{report_dir}/_renamed_headers"))
    for r in recognised.where("column_name is null").select("file_name", "header", "fitting").collect():
        log.warning("extract %s: header %r fits %s and fills no column", r.file_name, r.header, r.fitting or "no column")
    return load_extract_lines(with_recognised_headers(lines, recognised), raw_dir, archive_dir, report_dir), recognised


# ---------------------------------------------------------------- star build and publishing
MODEL_NAMES = ["dim_customs", "dim_transports", "dim_measurements", "dim_dates", "dim_hs_code", "fact_trade"]


def build_star(raw: DataFrame, countries: DataFrame, build_dir: str) -> dict[str, DataFrame]:
    """Build staging, the five dimensions and the fact from one raw snapshot and store them.

    ``raw`` is read once; every model below is planned from that same DataFrame, whose
    file listing is fixed when it was read, so all tables come from one snapshot.  The
    dimensions are stored first and the fact is built from the stored dimensions, so its
    ids are exactly those of the published dimensions.  No published view changes here.
    """
    spark = raw.sparkSession
    stg = star.staging(raw)
    dims = star.build_dimensions(stg)
    stored = {}
    for name, df in (("dim_customs", dims.customs), ("dim_transports", dims.transports),
                     ("dim_measurements", dims.measurements), ("dim_dates", dims.dates),
                     ("dim_hs_code", dims.hs_code)):
        df.write.mode("overwrite").parquet(f"{build_dir}/{name}")
        stored[name] = spark.read.parquet(f"{build_dir}/{name}")
    sdims = star.Dimensions(stored["dim_customs"], stored["dim_transports"], stored["dim_measurements"],
                            stored["dim_dates"], stored["dim_hs_code"])
    star.fact_trade(stg, sdims, countries).write.mode("overwrite").parquet(f"{build_dir}/fact_trade")
    stored["fact_trade"] = spark.read.parquet(f"{build_dir}/fact_trade")
    return stored


def restore_from_archive(spark: SparkSession, archive_dir: str, countries: DataFrame, raw_dir: str, build_dir: str) -> dict[str, DataFrame]:
    """Rebuild the raw table and the star from the monthly CSV archive alone, as after a loss of the warehouse.

    Each archived month replaces that month in ``raw_dir``, so restoring twice gives the same rows.
    The archive may stand in any store that Spark reads.  Texts that were empty come back as NULL.
    """
    replace_periods(read_archive(spark, archive_dir), raw_dir, gathered=True)
    return build_star(read_raw(spark, raw_dir), countries, build_dir)


def current_build(spark: SparkSession, warehouse_dir: str) -> str | None:
    """The folder of the published star, or None before the first publish."""
    try:
        rows = spark.read.json(f"{warehouse_dir}/_current").orderBy(F.col("published_at").desc()).limit(1).collect()
    except AnalysisException as error:
        if missing_path(error):
            return None
        raise
    return rows[0].build_dir if rows else None


def open_star(spark: SparkSession, warehouse_dir: str) -> dict[str, DataFrame]:
    """The tables of the published star by name, found from storage alone, so any session can open them."""
    build_dir = current_build(spark, warehouse_dir)
    if build_dir is None:
        raise ValueError(f"no star has been published in {warehouse_dir}")
    return {name: spark.read.parquet(f"{build_dir}/{name}") for name in MODEL_NAMES}


def publish(spark: SparkSession, warehouse_dir: str, build_dir: str, raw: DataFrame) -> None:
    """Make a stored build current: append a pointer record and point the views at it.

    ``raw`` is the snapshot the build was made from; the staging view cleans it when read.
    """
    now = dt.datetime.now(dt.timezone.utc).isoformat()
    spark.createDataFrame([(build_dir, now)], "build_dir string, published_at string") \
        .coalesce(1).write.mode("append").json(f"{warehouse_dir}/_current")
    for name in MODEL_NAMES:
        materialize_view(spark.read.parquet(f"{build_dir}/{name}"), name)
    materialize_view(star.staging(raw), "staging")


def checked_publish(raw: DataFrame, countries: DataFrame, warehouse_dir: str,
                    raise_on_failure: bool = True) -> tuple[DataFrame, bool]:
    """Build the star into a new folder, run all declared checks there, publish only if all pass.

    Returns the 19-row check report (read back from storage) and whether the build was
    published.  A failing build leaves the previous star current and, by default,
    raises :class:`QualityCheckFailed` after the report is stored.
    """
    spark = raw.sparkSession
    build_dir = f"{warehouse_dir}/builds/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    models = build_star(raw, countries, build_dir)
    quality_report(models).write.mode("overwrite").parquet(f"{build_dir}/_check_report")
    report = spark.read.parquet(f"{build_dir}/_check_report")
    failures = failed_checks(report)
    if failures:
        log.error("star build %s failed %d checks and was not published: %s", build_dir, len(failures), failures)
        if raise_on_failure:
            raise QualityCheckFailed(f"{len(failures)} checks failed: {failures}")
        return report, False
    publish(spark, warehouse_dir, build_dir, raw)
    return report, True


def monthly_flow(lines: DataFrame, period: str, base_raw: DataFrame, countries: DataFrame, work_dir: str,
                 raise_on_failure: bool = True) -> tuple[DataFrame, bool]:
    """The whole monthly run: load and archive the month, rebuild, check and publish the star.

    ``base_raw`` is the raw table before the load; the month's stored rows replace any
    rows it has for that period.
    """
    res = monthly_extract_ingest(lines, period, f"{work_dir}/raw", f"{work_dir}/archive", f"{work_dir}/reports")
    p = period_literal(period)
    raw = base_raw.where(F.col("load_period") != p).unionByName(res.rows.select(*base_raw.columns))
    return checked_publish(raw, countries, f"{work_dir}/warehouse", raise_on_failure)


def publisher_to_star(manifest: DataFrame, countries: DataFrame, raw_dir: str, work_dir: str) -> dict[str, DataFrame]:
    """Fetch the files a manifest lists, load them into the raw table and rebuild the star from all of it.

    The months of the fetched files are replaced in ``raw_dir``; other months stay.  Extracts,
    archives, line reports and the star go to ``work_dir``, a folder on a mount all executors share.
    """
    spark = manifest.sparkSession
    fetched = fetch_extracts(manifest, f"{work_dir}/landed").select("path").collect()
    if fetched:
        lines = ex.read_extract_files(spark, [f"file://{r.path}" for r in fetched])
        load_extract_lines(lines, raw_dir, f"file://{work_dir}/archive", f"file://{work_dir}/reports")
    return build_star(read_raw(spark, raw_dir), countries, f"file://{work_dir}/star")
