"""Archive round trips, period replacement and appends on rows the tests build."""

import datetime as dt
import gzip
import tempfile
from decimal import Decimal
from pathlib import Path

from tradestar.customs import RAW_SCHEMA
from tradestar.sources import storage


def _rows(spark, period, texts):
    # made-up raw rows for the test; only a few columns are filled
    data = []
    for i, t in enumerate(texts):
        row = {f.name: None for f in RAW_SCHEMA.fields}
        row.update(mercaderia=t, item=i, fob_dolar=Decimal("1.5") * i, load_period=period, anio=2024)
        data.append(tuple(row[f.name] for f in RAW_SCHEMA.fields))
    return spark.createDataFrame(data, RAW_SCHEMA)


def test_archive_round_trip_and_replace(spark):
    folder = tempfile.mkdtemp() + "/archive"
    texts = [" lead and trail ", 'quote " inside', "comma, inside", "line\nbreak", "ñandú Ü", "", None, "back\\slash"]
    rows = _rows(spark, dt.date(2024, 1, 1), texts)
    storage.write_archive(rows, folder)
    storage.write_archive(rows, folder)
    back = storage.read_archive(spark, folder, ["2024-01-01"])
    got = sorted((r.item, r.mercaderia, r.fob_dolar) for r in back.collect())
    want = sorted((i, None if t == "" else t, Decimal("1.5") * i) for i, t in enumerate(texts))
    assert got == want


def test_replace_is_idempotent_and_append_duplicates(spark):
    raw = tempfile.mkdtemp() + "/raw"
    jan = _rows(spark, dt.date(2024, 1, 1), ["a", "b"])
    feb = _rows(spark, dt.date(2024, 2, 1), ["c"])
    storage.replace_periods(jan.unionByName(feb), raw)
    storage.replace_periods(jan, raw)
    assert storage.read_raw(spark, raw).count() == 3
    storage.sink_raw_append(feb, raw)
    storage.sink_raw_append(feb, raw)
    got = storage.read_raw(spark, raw)
    assert got.where("load_period = DATE'2024-02-01'").count() == 3
    assert got.count() == 5


def test_archive_is_compressed_csv_with_a_header(spark):
    folder = tempfile.mkdtemp() + "/archive"
    storage.write_archive(_rows(spark, dt.date(2024, 1, 1), ["a"] * 100), folder)
    (file,) = Path(folder, "load_period=2024-01-01").glob("*.csv.gz")
    header, *records = gzip.decompress(file.read_bytes()).decode().splitlines()
    assert header.split(",")[0] == "operacion" and len(records) == 100


def test_gathered_rows_replace_their_periods_without_a_shuffle(spark):
    folder = tempfile.mkdtemp()
    rows = _rows(spark, dt.date(2024, 1, 1), ["a", "b"]).unionByName(_rows(spark, dt.date(2024, 2, 1), ["c"])).coalesce(1)
    for _ in range(2):
        storage.replace_periods(rows, f"{folder}/raw", gathered=True)
    assert sorted(r.mercaderia for r in storage.read_raw(spark, f"{folder}/raw").collect()) == ["a", "b", "c"]
