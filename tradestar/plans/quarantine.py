"""Publishing a clean star from dirty declarations: rows that break a declared check are set aside, whole and named."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestar.customs import DECLARED_CHECKS
from tradestar.plans import star
from tradestar.plans.ingest import checked_publish

# Checks of ids that the build itself numbers; no row can break them.
NUMBERED_IDS = ("customs_id", "measurement_id")


@dataclass
class QuarantinedPublish:
    """What a publish did: the check report, whether the star was published, and where the rows set aside are."""
    report: DataFrame
    published: bool
    quarantine: DataFrame
    set_aside: DataFrame


def broken_checks() -> Column:
    """Names (``model.column.check``) of the declared checks that a staging row with its ``date_id`` breaks."""
    names = []
    for model, column, check, accepted in DECLARED_CHECKS:
        if check == "unique" or column in NUMBERED_IDS:
            continue
        value = F.col(column)
        broken = value.isNull() if check == "not_null" else value.isNotNull() & ~value.isin(list(accepted))
        names.append(F.when(broken, F.lit(f"{model}.{column}.{check}")))
    return F.array_compact(F.array(*names))


def with_broken_checks(raw: DataFrame) -> DataFrame:
    """Raw rows as they are, with the checks each one breaks in ``broken_checks``."""
    stg = star.staging(raw.withColumn("raw_row", F.struct("*")), "raw_row")
    return stg.withColumn("date_id", star.date_id(stg)).select("raw_row.*", broken_checks().alias("broken_checks"))


def publish_with_quarantine(raw: DataFrame, countries: DataFrame, warehouse_dir: str) -> QuarantinedPublish:
    """Build the star from the sound rows, run all declared checks and publish it if they pass.

    The other rows are stored first, under a folder of their own for each run, with the names of
    the checks they break; ``set_aside`` gives their number and FOB value for each month of load.
    If a check still fails, the star published last stays current.
    """
    spark = raw.sparkSession
    checked = with_broken_checks(raw)
    folder = f"{warehouse_dir}/quarantine/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    checked.where(F.size("broken_checks") > 0).write.parquet(f"{folder}/rows")
    quarantine = spark.read.parquet(f"{folder}/rows")
    (quarantine.groupBy("load_period").agg(F.count(F.lit(1)).alias("n_rows"), F.sum("fob_dolar").cast("decimal(34,6)").alias("usd_fob"))
     .write.parquet(f"{folder}/months"))
    sound = checked.where(F.size("broken_checks") == 0).drop("broken_checks")
    report, published = checked_publish(sound, countries, warehouse_dir, raise_on_failure=False)
    return QuarantinedPublish(report, published, quarantine, spark.read.parquet(f"{folder}/months"))
