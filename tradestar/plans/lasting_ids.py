"""Dimension ids that last: a name keeps the id of the first month that held it.

Numbering a dimension anew gives every later name another id as soon as a new one sorts before it.
Here the ids live in a stored register.  Each month's unknown names are numbered on from the highest
id so far, and the month's facts are stored with these ids in a partition of their own, so facts of
earlier months never change when names are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradestar.customs import FACT_COLUMNS
from tradestar.plans import star
from tradestar.session import bounded_broadcast, materialize
from tradestar.sources.storage import exists

DIMENSIONS = {"customs": ("customs_name", "customs_id"), "transports": ("transport_type", "transport_id"),
              "measurements": ("measurement_name", "measurement_id")}
_REGISTER = "dimension string, name string, id long, first_period date"


def names_by_month(stg: DataFrame) -> DataFrame:
    """How many staging rows of each month of load hold each name: dimension, name, load_period, n_items."""
    pairs = F.array(*[F.struct(F.lit(dimension).alias("dimension"), F.col(column).alias("name")) for dimension, (column, _) in DIMENSIONS.items()])
    return stg.select("load_period", F.explode(pairs).alias("pair")).groupBy("pair.dimension", "pair.name", "load_period").agg(F.count(F.lit(1)).alias("n_items"))


def number_new_names(months: DataFrame, register: DataFrame) -> DataFrame:
    """Register rows for the names that have none yet, in order of the month that holds them first, then by name.

    The names of a dimension are few, whatever the number of items: offices, modes and units.
    """
    first = months.groupBy("dimension", "name").agg(F.min("load_period").alias("first_period"))
    known = register.select(F.col("dimension").alias("known_dimension"), F.col("name").alias("known_name"))
    new = first.join(known, (F.col("dimension") == F.col("known_dimension")) & F.col("name").eqNullSafe(F.col("known_name")), "left_anti")
    highest = register.groupBy("dimension").agg(F.max("id").alias("highest"))
    in_order = Window.partitionBy("dimension").orderBy("first_period", F.col("name").asc_nulls_first())
    return (new.withColumn("place", F.row_number().over(in_order)).join(highest, "dimension", "left")
            .select("dimension", "name", (F.coalesce("highest", F.lit(0)) + F.col("place")).cast("long").alias("id"), "first_period"))


def read_register(spark: SparkSession, store_dir: str) -> DataFrame:
    """All ids given so far: dimension, name, id, first_period."""
    path = f"{store_dir}/ids"
    return spark.read.schema(_REGISTER).parquet(path) if exists(spark, path) else spark.createDataFrame([], _REGISTER)


def load_months(raw: DataFrame, countries: DataFrame, store_dir: str) -> list:
    """Number the names of the months that ``store_dir`` lacks and store their facts; returns these months.

    As everywhere in the fact, a missing name has no id there, though the register numbers it.
    Months must be loaded in order: a month earlier than one already stored raises ``ValueError``,
    as its names should have had lower ids.  A run that stopped half-way is finished by the next.
    """
    spark = raw.sparkSession
    facts = f"{store_dir}/facts"
    stored = {r.load_period for r in spark.read.parquet(facts).select("load_period").distinct().collect()} if exists(spark, facts) else set()
    missing = sorted({r.load_period for r in raw.select("load_period").distinct().collect()} - stored)
    if not missing:
        return []
    if stored and missing[0] < max(stored):
        raise ValueError(f"{missing[0]} is earlier than {max(stored)}, which is stored already")
    stg = star.staging(raw.where(F.col("load_period").isin(missing)), "load_period")
    months = materialize(names_by_month(stg))
    new = materialize(number_new_names(months, read_register(spark, store_dir)))
    if not new.isEmpty():
        new.coalesce(1).write.mode("append").parquet(f"{store_dir}/ids")
    ids = read_register(spark, store_dir)
    rows = star.trade_rows(stg, countries)
    for dimension, (column, id_column) in DIMENSIONS.items():
        side = bounded_broadcast(ids.where(F.col("dimension") == dimension).select(F.col("name").alias("known_name"), F.col("id").alias(id_column)), store=False)
        rows = rows.join(side, F.col(column) == F.col("known_name"), "left").drop("known_name")
    dynamic = {"partitionOverwriteMode": "dynamic"}
    months.repartition(1).write.mode("overwrite").options(**dynamic).partitionBy("load_period").parquet(f"{store_dir}/names")
    rows = rows.select(*FACT_COLUMNS, "load_period").hint("rebalance", "load_period")
    rows.write.mode("overwrite").options(**dynamic).partitionBy("load_period").parquet(facts)
    return missing


def lasting_dimensions(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every name of the three dimensions with its id, the first and last month that hold it and its items."""
    held = spark.read.parquet(f"{store_dir}/names").groupBy("dimension", "name").agg(
        F.max("load_period").alias("last_period"), F.sum("n_items").alias("n_items"))
    held = held.withColumnsRenamed({"dimension": "held_dimension", "name": "held_name"})
    same = (F.col("dimension") == F.col("held_dimension")) & F.col("name").eqNullSafe(F.col("held_name"))
    return read_register(spark, store_dir).join(held, same).select("dimension", "name", "id", "first_period", "last_period", "n_items")
