"""A seven-row raw table exercising NULL handling, rule order, ties and failing checks."""

import datetime as dt
from decimal import Decimal

import pytest

from tradestar.customs import RAW_SCHEMA
from tradestar.operators.quality import quality_report
from tradestar.plans import star

# Made-up declaration rows for the test, not real trade records.
COLS = ["item", "destinacion", "anio", "mes", "aduana", "medio_transporte", "pais_origen", "pais_procedenciadestino",
        "unidad_medida_estadistica", "posicion", "rubro", "desc_capitulo", "desc_partida", "marca_item",
        "marca_subitem", "canal", "uso", "fob_dolar"]
ROWS = [
    (1, "IC04", 2024, "ENERO", "AEROPUERTO GUARANI", None, "CN - CHINA", "CHINA", "KG.BRUTO", "0101", "NT", "C1", "G1",
     "acme", "otra", "V", "NUEVO", "100.5"),
    (2, "IC04", 2024, "ENERO", "CIUDAD DEL ESTE", None, "CHINA", "BRASIL", "KILOGRAMO", "0101", "AGRO", None, "G2",
     None, "ñandú", "N", "USADO", "200"),
    (3, "EC01", 2024, "ENERO", "CIUDAD DEL ESTE", None, "BR - BRASIL", "BR - BRASIL", "UNIDAD", "0202", "METAL", "C2",
     "GB", None, None, "R", "NUEVO", "30"),
    (4, "EC01", 2024, "FEBRERO", "JOSE FALCON", None, "ES - ESPA\\A", "ESPAÑA", "UNIDAD", "0202", "METAL", "C2", "GA",
     "", "otra", "V", "NUEVO", "40"),
    (5, "IDA2", 2024, "FEBRERO", "JOSE FALCON", "BARCO", "cn - CHINA", " CHINA ", None, "0303", None, None, "G3", None,
     None, "X", "NUEVO", "50"),
    (6, "XX99", 2024, "SETIEMBRE", None, None, None, "ATLANTIDA", "UNIDAD", None, "AGRO", "C4", "G4", None, None, "X",
     None, None),
    (7, "IC04", 2025, "ENERO", "CIUDAD DEL ESTE", None, "BRASIL", None, "LITRO", "0303", "NT", "C3", "G5", None, None,
     "V", "NUEVO", "70"),
]


@pytest.fixture(scope="module")
def models(spark):
    data = []
    for r in ROWS:
        d = dict(zip(COLS, r))
        row = []
        for f in RAW_SCHEMA.fields:
            v = d.get(f.name)
            if f.name in ("cantidad_estadistica", "flete_dolar", "seguro_dolar", "imponible_dolar"):
                v = Decimal(1)
            elif f.name == "fob_dolar" and v is not None:
                v = Decimal(v)
            elif f.name == "load_period":
                v = dt.date(2024, 3, 1)
            row.append(v)
        data.append(tuple(row))
    raw = spark.createDataFrame(data, RAW_SCHEMA)
    countries = spark.createDataFrame([(25, "BRASIL", "America"), (35, "CHINA", "Asia"), (56, "ESPA\\A", "Europe")],
                                      "country_id long, country_name string, continent string")
    stg = star.staging(raw)
    dims = star.build_dimensions(stg)
    fact = star.fact_trade(stg.withColumn("item_label", stg["item"]), dims, countries)
    return stg, dims, fact, countries


def test_dimensions(models):
    _, dims, _, _ = models
    assert [tuple(r) for r in dims.customs.collect()] == [(1, None), (2, "AEROPUERTO GUARANI"), (3, "CIUDAD DEL ESTE"),
                                                          (4, "JOSE FALCON")]
    assert [tuple(r) for r in dims.transports.collect()] == [(1, None), (2, "AVION"), (3, "BARCO"), (4, "CAMION")]
    assert [tuple(r) for r in dims.measurements.collect()] == [(1, None), (2, "KILOGRAMO"), (3, "LITRO"), (4, "UNIDAD")]
    dates = sorted((str(r.date_id), r.year, r.month_number, r.month_name) for r in dims.dates.collect())
    assert dates == [("2024-01-01", 2024, 1, "ENERO"), ("2024-02-01", 2024, 2, "FEBRERO"),
                     ("2025-01-01", 2025, 1, "ENERO"), ("None", 2024, None, "SETIEMBRE")]
    hs = sorted((tuple(r) for r in dims.hs_code.collect()), key=lambda t: (t[0] is not None, t[0] or ""))
    assert hs == [(None, "AGRO", "C4", "G4"), ("0101", "AGRO", None, "G2"), ("0202", "METAL", "C2", "GA"),
                  ("0303", "NT", "C3", "G5")]


def test_fact(models, spark):
    stg, dims, _, countries = models
    labelled = star.fact_trade(stg, dims, countries)
    got = [(str(r.date_id) if r.date_id else None, r.customs_id, r.transport_id, r.country_origin_id,
            r.country_origin_destination_id, r.measurement_id, r.hs_code, r.brand)
           for r in labelled.collect()]
    expected = [
        ("2024-01-01", 2, 2, 35, 35, 2, "0101", "ACME"),
        ("2024-01-01", 3, 4, 35, 25, 2, "0101", "ÑANDÚ"),
        ("2024-01-01", 3, None, 25, 25, 4, "0202", None),
        ("2024-02-01", 4, 4, 56, None, 4, "0202", ""),
        ("2024-02-01", 4, 3, None, 35, None, "0303", None),
        (None, None, None, None, None, 4, None, None),
        ("2025-01-01", 3, 4, 25, None, 3, "0303", None),
    ]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_checks_fail_exactly_six(models):
    stg, dims, _, countries = models
    fact = star.fact_trade(stg, dims, countries)
    report = quality_report({"fact_trade": fact, "dim_customs": dims.customs, "dim_transports": dims.transports,
                             "dim_measurements": dims.measurements, "dim_dates": dims.dates,
                             "dim_hs_code": dims.hs_code})
    rows = {(r.model, r.column_name, r.check_name): r.failures for r in report.collect()}
    assert len(rows) == 19
    failing = {k: v for k, v in rows.items() if v > 0}
    assert failing == {("fact_trade", "date_id", "not_null"): 1, ("fact_trade", "usage", "not_null"): 1,
                       ("fact_trade", "usd_fob", "not_null"): 1, ("dim_dates", "date_id", "not_null"): 1,
                       ("dim_hs_code", "hs_code", "not_null"): 1, ("fact_trade", "channel", "accepted_values"): 1}
