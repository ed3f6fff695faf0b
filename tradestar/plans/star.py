"""The trade star: staging, five dimensions and the fact, built from the raw table.

Staging cleans raw rows one for one in a single projection (no shuffle).  The small
dimensions are distinct values numbered in name order; the tariff dimension keeps the
best-described row of each code.  The fact swaps names for ids through left lookups,
so no staging row is ever dropped or multiplied.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradestar.customs import FACT_COLUMNS, STAGING_COLUMNS, STAGING_RENAMES
from tradestar.functions.cleaning import (
    coalesce_brand,
    impute_transport,
    month_name_to_number,
    month_start_date,
    recode_unit,
    strip_country_prefix,
)
from tradestar.operators.dimensions import best_described, lookup_id, numbered_dimension, rank_by_completeness
from tradestar.operators.dimensions import lookup_side as dim_lookup_side
from tradestar.session import bounded_broadcast, materialize


def project_rename(raw: DataFrame, mapping: dict[str, str] = STAGING_RENAMES) -> DataFrame:
    """Rename raw columns to their staging names, discarding unlisted ones."""
    return raw.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def staging(raw: DataFrame, *keep: str) -> DataFrame:
    """Clean raw rows one for one into the 26 staging columns; nothing is filtered.  Raw columns in ``keep`` follow as they are."""
    derived = {
        "transport_type": impute_transport("medio_transporte", "aduana", "pais_origen", "pais_procedenciadestino"),
        "country_origin": strip_country_prefix("pais_origen"),
        "country_origin_destination": strip_country_prefix("pais_procedenciadestino"),
        "measurement_name": recode_unit("unidad_medida_estadistica"),
        "brand": coalesce_brand("marca_item", "marca_subitem"),
    }
    renamed = {dst: F.col(src) for src, dst in STAGING_RENAMES.items()}
    return raw.select(*[(derived.get(c, renamed.get(c))).alias(c) for c in STAGING_COLUMNS], *keep)


def dim_customs(stg: DataFrame) -> DataFrame:
    """Customs offices numbered 1..n in ascending name order, NULL first."""
    return numbered_dimension(stg, "customs_name", "customs_id")


def dim_transports(stg: DataFrame) -> DataFrame:
    """Transport modes after imputation, numbered 1..n, NULL first."""
    return numbered_dimension(stg, "transport_type", "transport_id")


def dim_measurements(stg: DataFrame) -> DataFrame:
    """Statistical units after recoding, numbered 1..n, NULL first."""
    return numbered_dimension(stg, "measurement_name", "measurement_id")


def dim_dates(stg: DataFrame) -> DataFrame:
    """One row per observed (year, month_name) with month number and first-of-month date."""
    pairs = stg.select("year", "month_name").distinct()
    month_number = month_name_to_number("month_name")
    return pairs.select(
        month_start_date("year", month_number).alias("date_id"),
        F.col("year"),
        month_number.alias("month_number"),
        F.col("month_name"),
    )


def dim_hs_code(stg: DataFrame) -> DataFrame:
    """The best-described row of each tariff code (NULL code a group of its own)."""
    return best_described(stg)


def ranked_hs_rows(stg: DataFrame) -> DataFrame:
    """Every staging row's tariff description with its completeness rank within the code."""
    return rank_by_completeness(stg)


def date_id(stg: DataFrame) -> F.Column:
    """The fact's date id of a staging row.

    Equal to looking (year, month_name) up in :func:`dim_dates`, which holds every
    pair of the same staging rows, so the lookup is computed in place without a join.
    """
    return month_start_date("year", month_name_to_number("month_name"))


def with_country_ids(stg: DataFrame, countries: DataFrame) -> DataFrame:
    """Add country_origin_id and country_origin_destination_id by exact name match.

    The country lookup is a small stored table: it is size-checked once and broadcast
    for both roles.
    """
    side = dim_lookup_side(countries, "country_name", "country_id", store=False)
    out = lookup_id(stg, countries, "country_origin", "country_name", "country_id", "country_origin_id", side=side)
    return lookup_id(out, countries, "country_origin_destination", "country_name", "country_id",
                     "country_origin_destination_id", side=side)


@dataclass
class Dimensions:
    customs: DataFrame
    transports: DataFrame
    measurements: DataFrame
    dates: DataFrame
    hs_code: DataFrame


NUMBERED_DIMENSIONS = [("customs", "customs_name", "customs_id"),
                       ("transports", "transport_type", "transport_id"),
                       ("measurements", "measurement_name", "measurement_id")]


def numbered_dimensions(stg: DataFrame) -> dict[str, DataFrame]:
    """The office, mode and unit dimensions from one pass over staging.

    The distinct (dimension, name) pairs of all three are found by one aggregation and
    stored together (they are few); each dimension then numbers its own names.
    """
    pairs = F.array(*[F.struct(F.lit(d).alias("dim"), F.col(c).alias("name")) for d, c, _ in NUMBERED_DIMENSIONS])
    names = materialize(stg.select(F.explode(pairs).alias("p")).select("p.*").distinct())
    w = Window.partitionBy("dim").orderBy(F.col("name").asc_nulls_first())
    numbered = names.withColumn("id", F.row_number().over(w).cast("bigint"))
    return {d: numbered.where(F.col("dim") == d).select(F.col("id").alias(i), F.col("name").alias(c))
            .orderBy(F.col(c).asc_nulls_first())
            for d, c, i in NUMBERED_DIMENSIONS}


def build_dimensions(stg: DataFrame) -> Dimensions:
    small = numbered_dimensions(stg)
    return Dimensions(small["customs"], small["transports"], small["measurements"], dim_dates(stg),
                      dim_hs_code(stg))


def fact_trade(stg: DataFrame, dims: Dimensions, countries: DataFrame, *keep: str) -> DataFrame:
    """One fact row per staging row: names replaced by ids, measures and columns in ``keep`` kept.

    Ids come from exact equality, so NULL or unmatched names get NULL ids; the
    dimensions and the country lookup are bounded, materialized and broadcast, so the
    staging side is never shuffled.
    """
    out = stg.withColumn("date_id", date_id(stg))
    # the dimensions are read from stored rows (a checkpoint or a written build), so their
    # sides are only counted before being broadcast
    out = lookup_id(out, dims.customs, "customs_name", "customs_name", "customs_id", store=False)
    out = lookup_id(out, dims.transports, "transport_type", "transport_type", "transport_id", store=False)
    out = lookup_id(out, dims.measurements, "measurement_name", "measurement_name", "measurement_id", store=False)
    out = with_country_ids(out, countries)
    return out.select(*FACT_COLUMNS, *keep)


def fact_from_raw(raw: DataFrame, countries: DataFrame) -> DataFrame:
    """Staging, dimensions and fact from raw rows in one call."""
    stg = staging(raw)
    return fact_trade(stg, build_dimensions(stg), countries)


def direction_lookup(regimes: DataFrame) -> DataFrame:
    """operation_id -> operation (the trade direction), one row per code."""
    return regimes.groupBy("operation_id").agg(F.min("operation").alias("direction"))


def with_direction(df: DataFrame, regimes: DataFrame, name: str = "direction") -> DataFrame:
    """Add the direction of each row's regime code; NULL when the code is unknown."""
    side = direction_lookup(regimes)
    side = lookup_side(side)
    return (df.join(side.withColumnRenamed("operation_id", "__op"), df["operation_id"] == F.col("__op"), "left")
            .drop("__op").withColumnRenamed("direction", name))


def lookup_side(df: DataFrame) -> DataFrame:
    """A small stored lookup table, broadcast when its measured size allows."""
    return bounded_broadcast(df, store=False)


def with_continent(df: DataFrame, countries: DataFrame, id_col: str = "country_origin_id") -> DataFrame:
    """Add the continent of a country id column; NULL for a NULL or unknown id."""
    side = lookup_side(countries.groupBy("country_id").agg(F.min("continent").alias("continent")))
    return df.join(side.withColumnRenamed("country_id", "__cid"), df[id_col] == F.col("__cid"), "left").drop("__cid")


def trade_rows(stg: DataFrame, countries: DataFrame) -> DataFrame:
    """Staging rows with the fact's date and country ids, for reports that need no other id.

    Values equal those of :func:`fact_trade`; the office, mode and unit lookups are
    left out because no report over the fact reads them.
    """
    return with_country_ids(stg.withColumn("date_id", date_id(stg)), countries)


# Reference SQL (DuckDB) of the staging view over the raw table ``raw_records``.
# White space trimmed as in the Java class \p{IsWhite_Space}: RE2's \s plus VT, NEL and \pZ.
_WS_SQL = r"[\s\x{0B}\x{85}\pZ]"
STAGING_SQL = f"""
SELECT operacion AS operation, destinacion AS operation_id, regimen AS regime, anio AS year,
  mes AS month_name, aduana AS customs_name,
  COALESCE(medio_transporte, CASE
    WHEN aduana IN ('AEROP. PETTIROSSI', 'AEROPUERTO GUARANI') THEN 'AVION'
    WHEN aduana = 'CIUDAD DEL ESTE' AND (pais_origen = 'BRASIL' OR pais_procedenciadestino = 'BRASIL') THEN 'CAMION'
    WHEN aduana IN ('CAMPESTRE S.A.', 'INFANTE RIVAROLA', 'JOSE FALCON', 'MARISCAL ESTIGARRIBIA',
                    'PEDRO JUAN CABALLERO', 'PUERTO SECO BOREAL') THEN 'CAMION' END) AS transport_type,
  canal AS channel, item,
  regexp_replace(regexp_replace(pais_origen, '^[A-Z]{{2}} - ', ''), '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g') AS country_origin,
  regexp_replace(regexp_replace(pais_procedenciadestino, '^[A-Z]{{2}} - ', ''), '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g')
    AS country_origin_destination,
  uso AS usage,
  CASE WHEN unidad_medida_estadistica = 'KG.BRUTO' THEN 'KILOGRAMO' ELSE unidad_medida_estadistica END
    AS measurement_name,
  cantidad_estadistica AS quantity, fob_dolar AS usd_fob, flete_dolar AS usd_freight,
  seguro_dolar AS usd_insurance, imponible_dolar AS usd_totals, posicion AS hs_code, rubro, desc_capitulo,
  desc_partida, mercaderia AS merchandise, desc_subitem, upper(coalesce(marca_item, marca_subitem)) AS brand, acuerdo
FROM raw_records
"""

_MONTH_NUMBER_SQL = """CASE month_name WHEN 'ENERO' THEN 1 WHEN 'FEBRERO' THEN 2 WHEN 'MARZO' THEN 3
  WHEN 'ABRIL' THEN 4 WHEN 'MAYO' THEN 5 WHEN 'JUNIO' THEN 6 WHEN 'JULIO' THEN 7 WHEN 'AGOSTO' THEN 8
  WHEN 'SEPTIEMBRE' THEN 9 WHEN 'OCTUBRE' THEN 10 WHEN 'NOVIEMBRE' THEN 11 WHEN 'DICIEMBRE' THEN 12 END"""

DIM_CUSTOMS_SQL = """SELECT CAST(row_number() OVER (ORDER BY customs_name ASC NULLS FIRST) AS BIGINT) AS customs_id,
  customs_name FROM (SELECT DISTINCT customs_name FROM staging)"""
DIM_TRANSPORTS_SQL = """SELECT CAST(row_number() OVER (ORDER BY transport_type ASC NULLS FIRST) AS BIGINT)
  AS transport_id, transport_type FROM (SELECT DISTINCT transport_type FROM staging)"""
DIM_MEASUREMENTS_SQL = """SELECT CAST(row_number() OVER (ORDER BY measurement_name ASC NULLS FIRST) AS BIGINT)
  AS measurement_id, measurement_name FROM (SELECT DISTINCT measurement_name FROM staging)"""
DIM_DATES_SQL = f"""SELECT make_date(year, month_number, 1) AS date_id, year, month_number, month_name
FROM (SELECT year, month_name, CAST({_MONTH_NUMBER_SQL} AS BIGINT) AS month_number
      FROM (SELECT DISTINCT year, month_name FROM staging))"""
RANK_BY_COMPLETENESS_SQL = """SELECT hs_code, rubro, desc_capitulo, desc_partida,
  CAST(row_number() OVER (PARTITION BY hs_code ORDER BY
    CASE WHEN rubro IS NULL OR rubro = 'NT' THEN 1 ELSE 0 END,
    CASE WHEN desc_capitulo IS NULL THEN 1 ELSE 0 END,
    rubro ASC NULLS LAST, desc_capitulo ASC NULLS LAST, desc_partida ASC NULLS LAST) AS INTEGER) AS row_rank
FROM staging"""
DIM_HS_CODE_SQL = f"""SELECT hs_code, rubro, desc_capitulo, desc_partida
FROM ({RANK_BY_COMPLETENESS_SQL}) WHERE row_rank = 1"""

FACT_TRADE_SQL = """SELECT s.operation_id, d.date_id, c.customs_id, t.transport_id, s.channel,
  co.country_id AS country_origin_id, cd.country_id AS country_origin_destination_id, s.usage,
  m.measurement_id, s.quantity, s.usd_fob, s.usd_freight, s.usd_insurance, s.usd_totals, s.hs_code,
  s.merchandise, s.brand, s.acuerdo
FROM staging s
LEFT JOIN dim_dates d ON s.year = d.year AND s.month_name = d.month_name
LEFT JOIN dim_customs c ON s.customs_name = c.customs_name
LEFT JOIN dim_transports t ON s.transport_type = t.transport_type
LEFT JOIN dim_measurements m ON s.measurement_name = m.measurement_name
LEFT JOIN (SELECT country_name, min(country_id) AS country_id FROM countries GROUP BY 1) co
  ON s.country_origin = co.country_name
LEFT JOIN (SELECT country_name, min(country_id) AS country_id FROM countries GROUP BY 1) cd
  ON s.country_origin_destination = cd.country_name"""


def with_star_sql(body: str) -> str:
    """Prefix a query over the star's names with the reference SQL of the star itself."""
    return (f"WITH staging AS ({STAGING_SQL}),\n dim_customs AS ({DIM_CUSTOMS_SQL}),\n"
            f" dim_transports AS ({DIM_TRANSPORTS_SQL}),\n dim_measurements AS ({DIM_MEASUREMENTS_SQL}),\n"
            f" dim_dates AS ({DIM_DATES_SQL}),\n dim_hs_code AS ({DIM_HS_CODE_SQL}),\n"
            f" fact_trade AS ({FACT_TRADE_SQL})\n{body}")
