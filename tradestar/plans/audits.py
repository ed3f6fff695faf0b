"""Audits of the raw table and the build: late and repeated rows, lookups, imputation, id drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradestar.customs import AMOUNT_COLUMNS, RAW_SCHEMA
from tradestar.functions.cleaning import impute_transport, month_name_to_number, month_start_date
from tradestar.plans.star import (
    NUMBERED_DIMENSIONS,
    STAGING_SQL,
    lookup_side,
    numbered_dimensions,
    staging,
    with_star_sql,
)


def _midx(c: F.Column) -> F.Column:
    return F.year(c) * 12 + F.month(c)


# ---------------------------------------------------------------- late_rows_report
def late_rows_report(raw: DataFrame) -> DataFrame:
    """Per load period: rows declaring that month, an earlier one, a later one, or none."""
    declared = month_start_date("anio", month_name_to_number("mes"))
    df = raw.select("load_period", declared.alias("d"))
    lp, d = F.col("load_period"), F.col("d")
    return df.groupBy("load_period").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(d == lp).alias("n_on_time"),
        F.count_if(d < lp).alias("n_late"),
        F.count_if(d > lp).alias("n_ahead"),
        F.count_if(d.isNull()).alias("n_undated"),
        F.max(F.when(d < lp, _midx(lp) - _midx(d))).cast("int").alias("max_lag_months"))


LATE_ROWS_REPORT_SQL = with_star_sql("""
, r AS (SELECT load_period, make_date(anio, CASE mes WHEN 'ENERO' THEN 1 WHEN 'FEBRERO' THEN 2 WHEN 'MARZO' THEN 3
          WHEN 'ABRIL' THEN 4 WHEN 'MAYO' THEN 5 WHEN 'JUNIO' THEN 6 WHEN 'JULIO' THEN 7 WHEN 'AGOSTO' THEN 8
          WHEN 'SEPTIEMBRE' THEN 9 WHEN 'OCTUBRE' THEN 10 WHEN 'NOVIEMBRE' THEN 11 WHEN 'DICIEMBRE' THEN 12 END, 1) AS d
        FROM raw_records)
SELECT load_period, count(*) AS n_rows, count(*) FILTER (WHERE d = load_period) AS n_on_time, count(*) FILTER (WHERE d < load_period) AS n_late,
  count(*) FILTER (WHERE d > load_period) AS n_ahead, count(*) FILTER (WHERE d IS NULL) AS n_undated,
  CAST(max(CASE WHEN d < load_period THEN (year(load_period) * 12 + month(load_period)) - (year(d) * 12 + month(d))
    END) AS INTEGER) AS max_lag_months
FROM r GROUP BY 1""")


# ---------------------------------------------------------------- repeated_rows_report
def repeated_rows_report(raw: DataFrame) -> DataFrame:
    """Per load period: rows, distinct rows, extra copies and the largest copy count.

    Copies agree in all columns, NULL equal to NULL.  Only the load period and two 64-bit
    hashes of the row cross the network; the chance that any two different rows among a
    trillion of one period share both hashes is below one in 10**14.
    """
    # hashes skip NULLs, so which columns are NULL is hashed as well
    cols = [F.col(f.name) for f in RAW_SCHEMA.fields]
    row = [*cols, *[c.isNull() for c in cols]]
    copies = (raw.select("load_period", F.xxhash64(*row).alias("h"), F.xxhash64(F.lit("again"), *row).alias("again"))
              .groupBy("load_period", "h", "again").agg(F.count(F.lit(1)).alias("c")))
    return copies.groupBy("load_period").agg(
        F.sum("c").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"),
        (F.sum("c") - F.count(F.lit(1))).cast("bigint").alias("n_extra"), F.max("c").cast("bigint").alias("max_copies"))


REPEATED_ROWS_REPORT_SQL = with_star_sql(f"""
, c AS (SELECT load_period, count(*) AS c FROM raw_records GROUP BY ALL_COLUMNS)
SELECT load_period, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_distinct, CAST(sum(c) - count(*) AS BIGINT) AS n_extra,
  max(c) AS max_copies FROM c GROUP BY 1""").replace(
    "GROUP BY ALL_COLUMNS", "GROUP BY " + ", ".join(f.name for f in RAW_SCHEMA.fields))


# ---------------------------------------------------------------- transport_imputation_coverage
def transport_imputation_coverage(raw: DataFrame) -> DataFrame:
    """Per office: missing transport modes, how many the rules fill and how many stay missing."""
    df = raw.select("aduana", "medio_transporte",
                    impute_transport("medio_transporte", "aduana", "pais_origen", "pais_procedenciadestino")
                    .alias("transport_type"))
    missing = F.col("medio_transporte").isNull()
    agg = df.groupBy("aduana").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(missing).alias("n_missing"),
        F.count_if(missing & F.col("transport_type").isNotNull()).alias("n_imputed"))
    return agg.withColumn("n_unresolved", F.col("n_missing") - F.col("n_imputed"))


TRANSPORT_IMPUTATION_COVERAGE_SQL = """
SELECT aduana, count(*) AS n_rows, count(*) FILTER (WHERE medio_transporte IS NULL) AS n_missing,
  count(*) FILTER (WHERE medio_transporte IS NULL AND t IS NOT NULL) AS n_imputed,
  count(*) FILTER (WHERE medio_transporte IS NULL AND t IS NULL) AS n_unresolved
FROM (SELECT aduana, medio_transporte, CASE
    WHEN aduana IN ('AEROP. PETTIROSSI', 'AEROPUERTO GUARANI') THEN 'AVION'
    WHEN aduana = 'CIUDAD DEL ESTE' AND (pais_origen = 'BRASIL' OR pais_procedenciadestino = 'BRASIL') THEN 'CAMION'
    WHEN aduana IN ('CAMPESTRE S.A.', 'INFANTE RIVAROLA', 'JOSE FALCON', 'MARISCAL ESTIGARRIBIA',
                    'PEDRO JUAN CABALLERO', 'PUERTO SECO BOREAL') THEN 'CAMION' END AS t
      FROM raw_records) GROUP BY 1"""


# ---------------------------------------------------------------- raw_fact_reconciliation
def raw_fact_reconciliation(raw: DataFrame, stg: DataFrame, fact: DataFrame) -> DataFrame:
    """Row counts and measure totals of raw, staging and fact, side by side."""
    staging_names = {"cantidad_estadistica": "quantity", "fob_dolar": "usd_fob", "flete_dolar": "usd_freight",
                     "seguro_dolar": "usd_insurance", "imponible_dolar": "usd_totals"}
    total = "decimal(38,6)"

    def totals(df: DataFrame, names: dict[str, str], label: str) -> DataFrame:
        aggs = [F.count(F.lit(1)).cast(total).alias("rows")]
        aggs += [F.sum(F.col(names[m])).cast(total).alias(m) for m in AMOUNT_COLUMNS]
        row = df.agg(*aggs)
        measures = ["rows"] + AMOUNT_COLUMNS
        return row.select(F.explode(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(m).alias(label)) for m in measures])).alias("x")).select("x.*")

    r = totals(raw, {m: m for m in AMOUNT_COLUMNS}, "raw_total")
    s = totals(stg, staging_names, "staging_total")
    f = totals(fact, staging_names, "fact_total")
    out = r.join(s, "measure").join(f, "measure")
    balanced = (F.col("raw_total").eqNullSafe(F.col("staging_total"))
                & F.col("staging_total").eqNullSafe(F.col("fact_total")))
    return out.withColumn("balanced", balanced)


# ---------------------------------------------------------------- unmatched_lookup_values
def unmatched_lookup_values(stg: DataFrame, countries: DataFrame, regimes: DataFrame) -> DataFrame:
    """Cleaned names and codes that match no country or regime, with their row counts."""
    names = lookup_side(countries.select(F.col("country_name").alias("key")).distinct())
    codes = lookup_side(regimes.select(F.col("operation_id").alias("key")).distinct())
    parts = []
    for lookup, column, side in (("origin_country", "country_origin", names),
                                 ("counterpart_country", "country_origin_destination", names),
                                 ("regime", "operation_id", codes)):
        vals = stg.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
            F.count(F.lit(1)).alias("n_rows"))
        miss = vals.join(side, vals["value"] == side["key"], "left_anti")
        parts.append(miss.select(F.lit(lookup).alias("lookup"), "value", "n_rows"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


UNMATCHED_LOOKUP_VALUES_SQL = with_star_sql("""
SELECT 'origin_country' AS lookup, country_origin AS value, count(*) AS n_rows FROM staging
WHERE country_origin IS NOT NULL AND country_origin NOT IN (SELECT country_name FROM countries) GROUP BY 2
UNION ALL
SELECT 'counterpart_country', country_origin_destination, count(*) FROM staging
WHERE country_origin_destination IS NOT NULL
  AND country_origin_destination NOT IN (SELECT country_name FROM countries) GROUP BY 2
UNION ALL
SELECT 'regime', operation_id, count(*) FROM staging
WHERE operation_id IS NOT NULL AND operation_id NOT IN (SELECT operation_id FROM customs_regimes) GROUP BY 2""")


# ---------------------------------------------------------------- dimension_id_drift
def dimension_id_drift(raw: DataFrame, cutoff: str = "2023-01-01") -> DataFrame:
    """Ids of offices, modes and units that change between a build before ``cutoff`` and a full build."""
    old = numbered_dimensions(staging(raw.where(F.col("load_period") < F.lit(cutoff).cast("date"))))
    new = numbered_dimensions(staging(raw))
    parts = []
    for name, value, ident in NUMBERED_DIMENSIONS:
        o = old[name].where(F.col(value).isNotNull()).select(F.col(value).alias("name"), F.col(ident).alias("old_id"))
        n = new[name].where(F.col(value).isNotNull()).select(F.col(value).alias("name"), F.col(ident).alias("new_id"))
        parts.append(o.join(n, "name").select(F.lit(name).alias("dimension"), "name", "old_id", "new_id"))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.withColumn("changed", F.col("old_id") != F.col("new_id"))


def _drift_sql(cutoff: str = "2023-01-01") -> str:
    blocks = []
    for name, value, ident in (("customs", "customs_name", "customs_id"),
                               ("transports", "transport_type", "transport_id"),
                               ("measurements", "measurement_name", "measurement_id")):
        num = f"CAST(row_number() OVER (ORDER BY {value} ASC NULLS FIRST) AS BIGINT)"
        blocks.append(f"""SELECT '{name}' AS dimension, o.v AS name, o.id AS old_id, n.id AS new_id, o.id <> n.id AS changed
FROM (SELECT v, {num.replace(value, 'v')} AS id FROM (SELECT DISTINCT {value} AS v FROM old_staging)) o
JOIN (SELECT v, {num.replace(value, 'v')} AS id FROM (SELECT DISTINCT {value} AS v FROM staging)) n ON o.v = n.v""")
    old = f", old_staging AS ({STAGING_SQL} WHERE load_period < DATE '{cutoff}')\n"
    return with_star_sql(old + "\nUNION ALL\n".join(blocks))


DIMENSION_ID_DRIFT_SQL = _drift_sql()
