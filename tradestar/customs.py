"""Domain constants of the customs trade records: schemas, names and rules.

Every operator takes its rules as arguments; these are the values the monthly
customs pipeline uses by default.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

AMOUNT = DecimalType(24, 6)

# The 27 source columns of the raw table, in table order, with their types.
RAW_SOURCE_FIELDS: list[tuple[str, object]] = [
    ("operacion", StringType()),
    ("destinacion", StringType()),
    ("regimen", StringType()),
    ("anio", LongType()),
    ("mes", StringType()),
    ("aduana", StringType()),
    ("medio_transporte", StringType()),
    ("canal", StringType()),
    ("item", LongType()),
    ("pais_origen", StringType()),
    ("pais_procedenciadestino", StringType()),
    ("uso", StringType()),
    ("unidad_medida_estadistica", StringType()),
    ("cantidad_estadistica", AMOUNT),
    ("fob_dolar", AMOUNT),
    ("flete_dolar", AMOUNT),
    ("seguro_dolar", AMOUNT),
    ("imponible_dolar", AMOUNT),
    ("posicion", StringType()),
    ("rubro", StringType()),
    ("desc_capitulo", StringType()),
    ("desc_partida", StringType()),
    ("mercaderia", StringType()),
    ("desc_subitem", StringType()),
    ("marca_item", StringType()),
    ("marca_subitem", StringType()),
    ("acuerdo", StringType()),
]
RAW_SOURCE_COLUMNS = [name for name, _ in RAW_SOURCE_FIELDS]
INTEGER_COLUMNS = ["anio", "item"]
AMOUNT_COLUMNS = [
    "cantidad_estadistica",
    "fob_dolar",
    "flete_dolar",
    "seguro_dolar",
    "imponible_dolar",
]

RAW_SOURCE_SCHEMA = StructType([StructField(n, t, True) for n, t in RAW_SOURCE_FIELDS])
# The stored raw table: the source columns plus the period the row was loaded for.
RAW_SCHEMA = StructType(RAW_SOURCE_SCHEMA.fields + [StructField("load_period", DateType(), True)])

# Cleaned extract header names that differ from the raw column they fill.
HEADER_ALIASES = {"año": "anio"}
# Extract columns dropped right after header cleaning.
OPTIONAL_COLUMNS = ("oficializacion", "cancelacion")

# Missing-value tokens of the extracts, matched exactly and case-sensitively.
NULL_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# A file whose bad records exceed this count loads nothing.
BAD_RECORD_BUDGET = 100

# Upper-case Spanish month names, January to December.
MONTH_NAMES = [
    "ENERO",
    "FEBRERO",
    "MARZO",
    "ABRIL",
    "MAYO",
    "JUNIO",
    "JULIO",
    "AGOSTO",
    "SEPTIEMBRE",
    "OCTUBRE",
    "NOVIEMBRE",
    "DICIEMBRE",
]

# Staging names of the raw columns passed through unchanged (raw -> staging).
STAGING_RENAMES = {
    "operacion": "operation",
    "destinacion": "operation_id",
    "regimen": "regime",
    "anio": "year",
    "mes": "month_name",
    "aduana": "customs_name",
    "canal": "channel",
    "item": "item",
    "uso": "usage",
    "cantidad_estadistica": "quantity",
    "fob_dolar": "usd_fob",
    "flete_dolar": "usd_freight",
    "seguro_dolar": "usd_insurance",
    "imponible_dolar": "usd_totals",
    "posicion": "hs_code",
    "rubro": "rubro",
    "desc_capitulo": "desc_capitulo",
    "desc_partida": "desc_partida",
    "mercaderia": "merchandise",
    "desc_subitem": "desc_subitem",
    "acuerdo": "acuerdo",
}

STAGING_COLUMNS = [
    "operation",
    "operation_id",
    "regime",
    "year",
    "month_name",
    "customs_name",
    "transport_type",
    "channel",
    "item",
    "country_origin",
    "country_origin_destination",
    "usage",
    "measurement_name",
    "quantity",
    "usd_fob",
    "usd_freight",
    "usd_insurance",
    "usd_totals",
    "hs_code",
    "rubro",
    "desc_capitulo",
    "desc_partida",
    "merchandise",
    "desc_subitem",
    "brand",
    "acuerdo",
]

MEASURE_COLUMNS = ["quantity", "usd_fob", "usd_freight", "usd_insurance", "usd_totals"]

# Transport imputation, first match wins: (offices, a raw country must equal, mode).
TRANSPORT_RULES: list[tuple[tuple[str, ...], str | None, str]] = [
    (("AEROP. PETTIROSSI", "AEROPUERTO GUARANI"), None, "AVION"),
    (("CIUDAD DEL ESTE",), "BRASIL", "CAMION"),
    (
        (
            "CAMPESTRE S.A.",
            "INFANTE RIVAROLA",
            "JOSE FALCON",
            "MARISCAL ESTIGARRIBIA",
            "PEDRO JUAN CABALLERO",
            "PUERTO SECO BOREAL",
        ),
        None,
        "CAMION",
    ),
]

# Statistical units renamed in staging; the quantity is not converted.
UNIT_RECODES = {"KG.BRUTO": "KILOGRAMO"}

# No rubro value: NULL or this code ("not classified").
UNCLASSIFIED_RUBRO = "NT"

ACCEPTED_CHANNELS = ["V", "N", "R"]
ACCEPTED_USAGES = ["NUEVO", "USADO"]

FACT_COLUMNS = [
    "operation_id",
    "date_id",
    "customs_id",
    "transport_id",
    "channel",
    "country_origin_id",
    "country_origin_destination_id",
    "usage",
    "measurement_id",
    "quantity",
    "usd_fob",
    "usd_freight",
    "usd_insurance",
    "usd_totals",
    "hs_code",
    "merchandise",
    "brand",
    "acuerdo",
]

# The 19 declared data checks of the star: (model, column, check, accepted values).
DECLARED_CHECKS: list[tuple[str, str, str, tuple[str, ...] | None]] = [
    ("fact_trade", "operation_id", "not_null", None),
    ("fact_trade", "date_id", "not_null", None),
    ("fact_trade", "channel", "not_null", None),
    ("fact_trade", "channel", "accepted_values", tuple(ACCEPTED_CHANNELS)),
    ("fact_trade", "usage", "not_null", None),
    ("fact_trade", "usage", "accepted_values", tuple(ACCEPTED_USAGES)),
    ("fact_trade", "quantity", "not_null", None),
    ("fact_trade", "usd_fob", "not_null", None),
    ("fact_trade", "usd_freight", "not_null", None),
    ("fact_trade", "usd_insurance", "not_null", None),
    ("fact_trade", "usd_totals", "not_null", None),
    ("dim_hs_code", "hs_code", "not_null", None),
    ("dim_hs_code", "hs_code", "unique", None),
    ("dim_dates", "date_id", "not_null", None),
    ("dim_dates", "date_id", "unique", None),
    ("dim_measurements", "measurement_id", "not_null", None),
    ("dim_measurements", "measurement_id", "unique", None),
    ("dim_customs", "customs_id", "not_null", None),
    ("dim_customs", "customs_id", "unique", None),
]

# Extract file names carry their period: import-export_{YYYY}_{MES}_{NNN}.csv
EXTRACT_NAME_PATTERN = r"_(\d{4})_([A-Z]+)_"
