"""Static lookup CSV files (seeds): countries and customs regimes.

Read with explicit schemas and '"' quoting: a byte-order mark on the header and CRLF
line endings are handled by the CSV reader, empty fields become NULL, and backslashes
and non-ASCII letters are kept as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COUNTRIES_SCHEMA = "country_id bigint, country_name string, continent string"
CUSTOMS_REGIMES_SCHEMA = "operation_id string, operation string, regime string"

SEED_CSV_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8",
                    "mode": "FAILFAST", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_seed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a seed CSV file with a declared schema; values are trimmed of a stray carriage return."""
    df = spark.read.schema(schema).options(**SEED_CSV_OPTIONS).csv(path)
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        out.append(F.regexp_replace(c, "\r$", "").alias(f.name) if f.dataType.simpleString() == "string" else c)
    return df.select(*out)


def seed_countries(spark: SparkSession, path: str) -> DataFrame:
    """The country lookup: (country_id, country_name, continent)."""
    return read_seed(spark, path, COUNTRIES_SCHEMA)


def seed_customs_regimes(spark: SparkSession, path: str) -> DataFrame:
    """The regime lookup: (operation_id, operation, regime)."""
    return read_seed(spark, path, CUSTOMS_REGIMES_SCHEMA)
