"""Reading the stored tables the pipeline starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradestar.customs import RAW_SCHEMA


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table ``{base_dir}/{name}.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def scan_raw_table(spark: SparkSession, source: str) -> DataFrame:
    """Read the whole raw table, by catalog name when registered, else by Parquet path.

    Rows come back unchanged, repeats and NULLs included, in the raw table's column
    order with ``load_period`` first, as the raw table is laid out.
    """
    if "/" not in source and spark.catalog.tableExists(source):
        df = spark.table(source)
    else:
        df = spark.read.parquet(source)
    cols = ["load_period"] + [f.name for f in RAW_SCHEMA.fields if f.name != "load_period"]
    return df.select(*cols)
