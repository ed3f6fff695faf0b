"""Bringing a stored star up to date by rebuilding only the months that changed.

The fact is stored in one partition for each month of load.  Corrected rows change their own month,
and a name that is new or gone can shift the ids of a dimension, which changes the months that hold
the shifted names.  Only those months are rebuilt, and of these only the ones whose rows differ from
the stored ones are written, so the star always equals a full build.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestar.customs import FACT_COLUMNS
from tradestar.plans import star
from tradestar.plans.lasting_ids import DIMENSIONS, names_by_month
from tradestar.session import bounded_broadcast, materialize
from tradestar.sources.storage import exists

_IDS = "dimension string, name string, id long"


def _numbered(spark: SparkSession, star_dir: str) -> DataFrame:
    """The ids of all names in the stored offices, modes and units; no rows before the first build."""
    ids = spark.createDataFrame([], _IDS)
    for dimension, (column, id_column) in DIMENSIONS.items():
        if exists(spark, path := f"{star_dir}/dim_{dimension}"):
            ids = ids.unionAll(spark.read.parquet(path).select(F.lit(dimension), column, id_column))
    return ids


def _digests(facts: DataFrame) -> dict[dt.date, tuple]:
    """Rows of each month and two sums of their hashes, equal for equal rows in any order."""
    row = [F.xxhash64(F.lit(seed), *FACT_COLUMNS).cast("decimal(38,0)") for seed in (1, 2)]
    sums = facts.groupBy("load_period").agg(F.count(F.lit(1)), *[F.sum(r) for r in row])
    return {month: tuple(rest) for month, *rest in sums.collect()}


def refresh_star(raw: DataFrame, countries: DataFrame, star_dir: str, changed: Sequence[dt.date] | None = None) -> list[dt.date]:
    """Store the star of the raw table in ``star_dir`` and return the months whose facts were written.

    ``changed`` names the months of load whose raw rows may differ from those the star was built of;
    None stands for all months.  The five dimensions are always those of a full build.  A run that
    stopped half-way is repaired by one with ``changed`` left out.
    """
    spark = raw.sparkSession
    stg = star.staging(raw, "load_period")
    before = materialize(_numbered(spark, star_dir))
    dims = star.build_dimensions(stg)
    tables = {"customs": dims.customs, "transports": dims.transports, "measurements": dims.measurements, "dates": dims.dates, "hs_code": dims.hs_code}
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{star_dir}/dim_{name}")
    stored = star.Dimensions(*[spark.read.parquet(f"{star_dir}/dim_{name}") for name in tables])
    facts = f"{star_dir}/fact_trade"
    if changed is not None:
        after = _numbered(spark, star_dir)
        moved = after.exceptAll(before).select("dimension", F.col("name").alias("moved"))
        held = names_by_month(stg).join(bounded_broadcast(moved.withColumnRenamed("dimension", "in_dimension")),
                                        (F.col("dimension") == F.col("in_dimension")) & (F.col("name") == F.col("moved")), "left_semi")
        changed = sorted({r.load_period for r in held.select("load_period").distinct().collect()} | set(changed))
        stg = stg.where(F.col("load_period").isin(changed))
    # the month travels with the fact as a further column of staging
    rows = materialize(star.fact_trade(stg, stored, countries, "load_period"))
    old = {}
    if exists(spark, facts):
        kept = spark.read.parquet(facts)
        old = _digests(kept if changed is None else kept.where(F.col("load_period").isin(changed)))
    new = _digests(rows)
    written = [month for month in new if new[month] != old.get(month)]
    if written:
        (rows.where(F.col("load_period").isin(written)).hint("rebalance", "load_period").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("load_period").parquet(facts))
    gone = [month for month in old if month not in new]
    for month in gone:
        rows.drop("load_period").limit(0).write.mode("overwrite").parquet(f"{facts}/load_period={month}")
    return sorted(written + gone)
