"""Renamed headers recognised by their values, on made-up extracts."""

import datetime as dt

from tradestar.customs import RAW_SCHEMA, RAW_SOURCE_COLUMNS
from tradestar.sources.recognition import recognise_headers, with_recognised_headers

OFFICES, COUNTRIES = ["ESTE", "PUERTO NORTE", "SUR"], ["BRASIL", "PERU", "CHILE"]


def extract(name, header, records):
    return [(name, dt.datetime(2024, 2, 1), i + 1, line) for i, line in enumerate([header, *records])]


def test_columns_are_recognised_or_stay_in_doubt(spark):
    known = spark.createDataFrame([{**dict.fromkeys(RAW_SCHEMA.names), "aduana": OFFICES[i % 3], "posicion": f"{i:08d}", "pais_origen": COUNTRIES[i % 3],
                                    "pais_procedenciadestino": COUNTRIES[i % 2]} for i in range(30)], RAW_SCHEMA)
    others = [c for c in RAW_SOURCE_COLUMNS if c not in ("aduana", "posicion", "pais_origen", "pais_procedenciadestino")]
    header = ",".join(["C1", "C2", "C3", "C4", "NRO DESPACHO", *others])

    def record(i):
        # tariff codes that the known rows do not have, offices in another case
        return f"{COUNTRIES[i % 3]},{90000000 + i},{COUNTRIES[i % 2]},{OFFICES[i % 3].lower()},{10**11 + i}" + "," * len(others)

    lines = spark.createDataFrame(
        extract("x_2024_ENERO_0.csv", header, [record(i) for i in range(12)]) + extract("x_2024_ENERO_1.csv", header, [record(i) for i in range(4)])
        + extract("x_2024_ENERO_2.csv", ",".join(RAW_SOURCE_COLUMNS), []) + extract("x_2024_ENERO_3.csv", header, []),
        "file_name string, landed_at timestamp, line_no long, line string")
    recognised = recognise_headers(lines, known)
    found = {(r.file_name[-5], r.header): r for r in recognised.collect()}
    assert len(found) == 15
    assert {key: r.column_name for key, r in found.items() if r.column_name} == {("0", "C2"): "posicion", ("0", "C4"): "aduana"}
    assert sorted(found["0", "C1"].fitting) == ["pais_origen", "pais_procedenciadestino"] and found["0", "NRO DESPACHO"].fitting == []
    renamed = with_recognised_headers(lines, recognised)
    assert renamed.count() == lines.count()
    heads = {r.file_name[-5]: r.line for r in renamed.where("line_no = 1").collect()}
    assert heads["0"].startswith("C1,posicion,C3,aduana,NRO DESPACHO,") and heads["1"] == header
    assert recognise_headers(lines.where("file_name like '%2.csv'"), known).count() == 0
