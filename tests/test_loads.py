"""Loading, fetching and publishing on made-up extracts: reloads, refused files, failed builds."""

import datetime as dt
import io
import tempfile
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from tradestar.customs import RAW_SCHEMA
from tradestar.operators.quality import QualityCheckFailed
from tradestar.plans import audits, ingest
from tradestar.sources import extracts, fetch, storage

LINE_SCHEMA = "file_name string, landed_at timestamp, line_no long, line string"


def _lines(spark, name, body):
    # made-up extract lines for the test
    head = "OPERACION,AÑO,MES,FOB DOLAR"
    return spark.createDataFrame([(name, dt.datetime(2024, 3, 2), k + 1, line) for k, line in enumerate([head, *body])], LINE_SCHEMA)


def _raw(spark, **values):
    # one made-up raw row that passes every declared check, but for the given values
    row = {f.name: None for f in RAW_SCHEMA.fields} | {
        "operacion": "IMPORTACION", "destinacion": "IC04", "regimen": "CONSUMO", "anio": 2024, "mes": "ENERO",
        "aduana": "OFICINA", "medio_transporte": "CAMION", "canal": "V", "item": 1, "pais_origen": "CHINA",
        "pais_procedenciadestino": "CHINA", "uso": "NUEVO", "unidad_medida_estadistica": "UNIDAD", "posicion": "01010101",
        "load_period": dt.date(2024, 1, 1)} | values
    for amount in ("cantidad_estadistica", "fob_dolar", "flete_dolar", "seguro_dolar", "imponible_dolar"):
        row[amount] = row[amount] or Decimal(1)
    return spark.createDataFrame([tuple(row[f.name] for f in RAW_SCHEMA.fields)], RAW_SCHEMA)


def test_reload_from_a_refused_file_leaves_no_old_rows(spark):
    folders = [f"{tempfile.mkdtemp()}/{name}" for name in ("raw", "archive", "reports")]
    january, february = "import-export_2024_ENERO_000.csv", "import-export_2024_FEBRERO_000.csv"
    good = ["IMPORTACION,2024,ENERO,1"] * 3
    ingest.load_extract_lines(_lines(spark, january, good).unionAll(_lines(spark, february, good)), *folders)
    again = ingest.monthly_extract_ingest(_lines(spark, january, ["IMPORTACION,2024,ENERO,S/D"] * 101 + good), "2024-01", *folders)
    assert again.rows.count() == 0 and again.report.first().n_loaded == 0
    left = storage.read_raw(spark, folders[0])
    assert [str(r.load_period) for r in left.collect()] == ["2024-02-01"] * 3
    assert storage.read_archive(spark, folders[1]).count() == 3


def test_only_a_clean_build_changes_the_published_views(spark):
    warehouse = tempfile.mkdtemp()
    countries = spark.createDataFrame([(1, "CHINA", "Asia")], "country_id long, country_name string, continent string")
    _, published = ingest.checked_publish(_raw(spark), countries, warehouse)
    first = ingest.current_build(spark, warehouse)
    assert published and spark.table("staging").count() == spark.table("fact_trade").count() == 1
    bad = _raw(spark).unionAll(_raw(spark, canal="X", posicion="02020202"))
    with pytest.raises(QualityCheckFailed):
        ingest.checked_publish(bad, countries, warehouse)
    assert spark.table("staging").count() == spark.table("fact_trade").count() == 1
    assert ingest.current_build(spark, warehouse) == first
    ingest.checked_publish(_raw(spark, aduana="PUERTO"), countries, warehouse)
    assert ingest.current_build(spark, warehouse) != first
    assert [r.customs_name for r in spark.table("dim_customs").collect()] == ["PUERTO"]
    assert [r.customs_name for r in ingest.open_star(spark.newSession(), warehouse)["dim_customs"].collect()] == ["PUERTO"]


def test_fetch_copies_whole_files_and_fails_on_a_short_transfer(spark):
    source, target = Path(tempfile.mkdtemp()), tempfile.mkdtemp()
    (source / "a.csv").write_bytes(b"x" * 20_000)
    manifest = spark.createDataFrame([(dt.date(2024, 1, 1), f"file://{source}/a.csv", "b.csv")], "load_period date, url string, archive_name string")
    assert fetch.fetch_extracts(manifest, target).first().n_bytes == 20_000
    assert [p.name for p in Path(target).iterdir()] == ["b.csv"]
    # a made-up response that ends early
    short = SimpleNamespace(read=io.BytesIO(b"x" * 10).read, headers={"Content-Length": "11"})
    with pytest.raises(OSError, match="10 of 11"):
        fetch.copy_whole(short, io.BytesIO())


def test_rows_with_nulls_in_other_columns_are_not_copies(spark):
    rows = _raw(spark, marca_item="A").unionAll(_raw(spark, marca_subitem="A")).unionAll(_raw(spark, marca_item="A"))
    report = audits.repeated_rows_report(rows).first()
    assert (report.n_rows, report.n_distinct, report.n_extra, report.max_copies) == (3, 2, 1, 2)


def test_lines_of_split_files_are_numbered_in_order(spark):
    folder = Path(tempfile.mkdtemp())
    texts = {f"{name}.csv": [f"{name} {k} {'x' * (k % 50)}" for k in range(n)] for name, n in (("a", 3000), ("b", 1), ("c", 700))}
    for name, lines in texts.items():
        (folder / name).write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        found = extracts.read_extract_files(spark, [f"file://{folder}"]).orderBy("file_name", "line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [(r.file_name, r.line_no, r.line) for r in found] == [(n, k + 1, line) for n, lines in texts.items() for k, line in enumerate(lines)]


def test_published_files_reach_the_fact(spark):
    source, work = Path(tempfile.mkdtemp()), tempfile.mkdtemp()
    names = ["import-export_2024_ENERO_000.csv", "import-export_2024_ENERO_001.csv"]
    for k, name in enumerate(names):
        (source / name).write_text(f"OPERACION,AÑO,MES,FOB DOLAR\nIMPORTACION,2024,ENERO,{k + 5}\n", encoding="utf-8")
    storage.replace_periods(_raw(spark).unionAll(_raw(spark, load_period=dt.date(2023, 12, 1), fob_dolar=Decimal(3))), f"{work}/raw")
    manifest = spark.createDataFrame([(dt.date(2024, 1, 1), f"file://{source}/{n}", n) for n in names], "load_period date, url string, archive_name string")
    countries = spark.createDataFrame([(1, "CHINA", "Asia")], "country_id long, country_name string, continent string")
    for _ in range(2):
        fact = ingest.publisher_to_star(manifest, countries, f"{work}/raw", work)["fact_trade"]
        assert sorted(int(r.usd_fob) for r in fact.collect()) == [3, 5, 6]


def test_corrections_replace_months_whose_files_are_all_good(spark):
    raw, reports = f"{tempfile.mkdtemp()}/raw", f"{tempfile.mkdtemp()}/reports"
    january, february, march = (f"import-export_2024_{month}_000.csv" for month in ("ENERO", "FEBRERO", "MARZO"))
    ones = ["IMPORTACION,2024,ENERO,1"] * 2
    first = _lines(spark, january, ones).unionAll(_lines(spark, february, ones)).unionAll(_lines(spark, march, ones))
    ingest.load_extract_lines(first, raw, f"{raw}-archive", reports)
    fixed = (_lines(spark, january, [ones[0], "IMPORTACION,2024,ENERO,4", "IMPORTACION,2024,ENERO,4"])
             .unionAll(_lines(spark, february, ones)).unionAll(_lines(spark, february.replace("000", "001"), ["IMPORTACION,2024,ENERO,S/D"] * 101)))
    for n_old, n_same, fob in ((2, 1, 2), (3, 3, 9)):
        found = [tuple(r)[1:] for r in ingest.apply_reissued_extracts(fixed, raw, reports).orderBy("load_period").collect()]
        assert found == [(n_old, 3, n_same, fob, 9, True), (2, 2, 2, 2, 2, False)]
    assert storage.read_raw(spark, raw).count() == 3 + 2 + 2
