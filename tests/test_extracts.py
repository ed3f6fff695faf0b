"""Landed extracts: records, headers, tokens, amounts and the budget against a plain-Python statement."""

import collections
import datetime as dt

import duckdb
import random

import pytest
from pyspark.sql import functions as F

from tests import extract_bruteforce as ref
from tradestar.sources.extracts import scan_csv_tolerant
from tests.conftest import data_dir
from tradestar.sources import extracts as ex

LINE_SCHEMA = "file_name string, landed_at timestamp, line_no long, line string"


def _lines_by_file(base):
    files = collections.defaultdict(list)
    con = duckdb.connect()
    for f, _, line in con.execute(
            f"SELECT file_name, line_no, line FROM '{base}/extract_lines.parquet' ORDER BY 1, 2").fetchall():
        files[f].append(line)
    return files


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("block", [7, 1 << 17])
def test_records_match_python_csv(spark, sf, block):
    base = data_dir(sf)
    lines = spark.read.parquet(f"{base}/extract_lines.parquet")
    got = {(r.file_name, r.line_no): list(r.fields) for r in ex.scan_csv_tolerant(lines, block).collect()}
    want = {}
    for f, ls in _lines_by_file(base).items():
        _, recs, _ = ref.records(ls)
        for start, fields in recs:
            want[(f, start)] = fields
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_loaded_rows_and_budget_match_python(spark, sf):
    base = data_dir(sf)
    lines = spark.read.parquet(f"{base}/extract_lines.parquet")
    want, bads = [], {}
    for f, ls in _lines_by_file(base).items():
        rows, n_bad = ref.load_file(f, ls)
        want += rows
        bads[f] = n_bad
    got = [tuple(r) for r in ex.loaded_rows(lines).collect()]
    assert collections.Counter(got) == collections.Counter(want)
    budget = {r.file_name: (r.n_bad, r.passes) for r in ex.load_error_budget(lines).collect()}
    assert budget == {f: (n, n <= 100) for f, n in bads.items()}


def _made_up_file(spark, name, lines):
    # Made-up extract lines for the test, not real declarations.
    ts = dt.datetime(2024, 2, 3)
    return spark.createDataFrame([(name, ts, i + 1, line) for i, line in enumerate(lines)], LINE_SCHEMA)


def test_edge_case_records(spark):
    lines = _made_up_file(spark, "import-export_2024_ENERO_000.csv", [
        "﻿POSICION,MERCADERIA,FOB DOLAR",
        '0101,TUBO,"12,5"',
        "0102,TUBO,12.5",
        '0103,"TUBO 2"", PVC","-0,75"',
        "0104,N/A,",
        "0105,TUBO",
        "0106,TUBO,12,5",
        '0107,TUBO,"1.234,5"',
        "0108,PE\\A,1",
        "",
        '0109,"LINEA',
        'PARTIDA",3',
    ])
    recs = {r.line_no: list(r.fields) for r in ex.scan_csv_tolerant(lines).collect()}
    assert recs[2] == ["0101", "TUBO", "12,5"]
    assert recs[4] == ["0103", 'TUBO 2", PVC', "-0,75"]
    assert recs[6] == ["0105", "TUBO", None]
    assert 7 not in recs
    assert recs[9] == ["0108", "PE\\A", "1"]
    assert recs[11] == ["0109", "LINEA\nPARTIDA", "3"]
    amounts = {r.line_no: (r.text, r.value, r.ok) for r in ex.parse_amounts(lines).collect()}
    assert float(amounts[2][1]) == 12.5 and float(amounts[3][1]) == 12.5 and float(amounts[4][1]) == -0.75
    assert amounts[8][2] is False and 5 not in amounts
    rows = ex.loaded_rows(lines).collect()
    assert sorted(r.posicion for r in rows) == ["0101", "0102", "0103", "0104", "0105", "0108", "0109"]
    assert all(r.load_period == dt.date(2024, 1, 1) for r in rows)
    rep = ex.file_report(lines).first()
    assert (rep.n_lines, rep.n_blank, rep.n_records, rep.n_dropped_long, rep.n_padded_short, rep.n_bad,
            rep.n_loaded, rep.loaded) == (12, 1, 9, 1, 1, 1, 7, True)


@pytest.mark.parametrize("n_bad,loads", [(100, True), (101, False)])
def test_bad_record_budget(spark, n_bad, loads):
    body = ["ITEM,FOB DOLAR"] + ["1,S/D"] * n_bad + ["2,5"]
    lines = _made_up_file(spark, "import-export_2024_MAYO_001.csv", body)
    rows = ex.loaded_rows(lines).collect()
    assert (len(rows) == 1) is loads
    b = ex.load_error_budget(lines).first()
    assert (b.n_good, b.n_bad, b.passes) == (1, n_bad, loads)


def test_headers_and_drift(spark):
    lines = _made_up_file(spark, "import-export_2024_MAYO_002.csv", [
        "﻿ AÑO ,MES,Fob Dolar,OFICIALIZACION,NRO DESPACHO,FOB DOLAR,OPERACION"])
    names = [r.column_name for r in ex.normalize_headers(lines).orderBy("position").collect()]
    assert names == ["año", "mes", "fob_dolar", "oficializacion", "nro_despacho", "fob_dolar", "operacion"]
    cols = ex.drop_optional_columns(lines).first().columns
    assert cols == ["año", "mes", "fob_dolar", "nro_despacho", "fob_dolar", "operacion"]
    d = ex.header_drift(lines).first()
    assert d.extra == ["año", "nro_despacho"] and d.duplicated == ["fob_dolar"] and d.reordered is True
    assert "anio" in d.missing and "operacion" not in d.missing and d.missing[0] == "destinacion"


def test_file_without_a_period_in_its_name_is_not_loaded(spark):
    lines = _made_up_file(spark, "import-export_2024_SETIEMBRE_000.csv", ["ITEM,FOB DOLAR", "1,5"])
    assert ex.loaded_rows(lines).count() == 0
    rep = ex.file_report(lines).first()
    assert (rep.n_records, rep.n_bad, rep.n_loaded, rep.loaded) == (1, 0, 0, False)


@pytest.mark.parametrize("block", [7, None])
def test_random_quotes_match_python_csv(spark, block):
    # made-up lines with stray, doubled and unclosed quotes
    rng = random.Random(5)
    pieces = ["a", "TUBO 2\" PVC", '"', '""', ",", ",", ',"', '",', "x y", '"a,b"', '"abc"def', ""]
    files = {f"f{k}": ["h1,h2,h3,h4,h5,h6,h7,h8,h9", *["".join(rng.choices(pieces, k=rng.randint(0, 8))) for _ in range(30)]] for k in range(40)}
    files["long"] = ["h1,h2", 'a,"' + '""' * 20_000 + '"', "b,c"]
    lines = spark.createDataFrame([(f, k + 1, line) for f, ls in files.items() for k, line in enumerate(ls)], "file_name string, line_no long, line string")
    found = {}
    for row in scan_csv_tolerant(lines, **({"block_lines": block} if block else {})).collect():
        found.setdefault(row.file_name, []).append((row.line_no, row.fields))
    for name, ls in files.items():
        assert sorted(found.get(name, []), key=lambda r: r[0]) == ref.records(ls)[1], name


def test_loads_keep_no_texts_beside_the_values_read_from_them(spark):
    # a made-up extract whose two columns stand in another order than in the raw table
    lines = [("import-export_2024_ENERO_000.csv", dt.datetime(2024, 2, 1), n, line) for n, line in enumerate(["item,operacion", "7,IMPORTACION", "x,EXPORTACION"], 1)]
    with ex.ParsedExtracts(spark.createDataFrame(lines, LINE_SCHEMA)) as parsed:
        assert not [c for c in parsed.bound.columns if c.startswith("t_")]
        assert [(r.operacion, r.item) for r in parsed.rows().collect()] == [("IMPORTACION", 7)]
        assert parsed.report().first().n_bad == 1


def test_a_long_file_is_classified_in_several_blocks(spark):
    """One file of 20,000 lines, made up here, with a quoted line break across a border of blocks."""
    text = F.when(F.col("id") == ex.DEFAULT_BLOCK, 'a,"b').when(F.col("id") == ex.DEFAULT_BLOCK + 1, 'c",d').otherwise("a,b")
    lines = spark.range(1, 20_001).select(F.lit("x.csv").alias("file_name"), F.col("id").alias("line_no"), text.alias("line"))
    found = ex.classify_lines(lines).agg(F.count_distinct("blk").alias("blocks"), F.count_if("in_quote").alias("inside"),
                                         F.max(F.when(F.col("in_quote"), F.col("rec"))).alias("rec")).first()
    assert found.blocks > 1
    assert (found.inside, found.rec) == (1, ex.DEFAULT_BLOCK)


def test_only_marked_lines_are_put_in_order(spark):
    """Of 1,000 lines, made up here, only those of one record with a line break and a blank one are irregular."""
    text = F.when(F.col("id") == 500, 'a,"b').when(F.col("id") == 501, 'c",d').when(F.col("id") == 900, "").otherwise('a,"b,c"')
    lines = spark.range(1, 1_001).select(F.lit("x.csv").alias("file_name"), F.col("id").alias("line_no"), text.alias("line"))
    found = sorted(tuple(r) for r in ex.irregular_lines(lines).select("line_no", "in_quote", "is_blank", "rec").where("not is_blank").collect())
    assert found == [(500, False, False, 500), (501, True, False, 500)]
    assert [r.line_no for r in ex.irregular_lines(lines).where("is_blank").collect()] == [900]


def test_periods_are_read_once_for_each_file(spark):
    # a made-up extract
    lines = _made_up_file(spark, "import-export_2024_ENERO_000.csv", ["item,operacion", "7,IMPORTACION"])
    with ex.ParsedExtracts(lines) as parsed:
        periods = parsed.rows().select("load_period")
        assert ex.EXTRACT_NAME_PATTERN not in periods._jdf.queryExecution().optimizedPlan().toString()
        assert periods.first().load_period == dt.date(2024, 1, 1)
