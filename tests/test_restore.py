"""The raw table and the star rebuilt from the CSV archive, on made-up declarations with awkward texts."""

import datetime as dt
import tempfile
from collections import Counter
from decimal import Decimal

from tradestar.customs import RAW_SCHEMA
from tradestar.plans import ingest, star
from tradestar.sources.storage import read_raw, write_archive

TEXTS = ['TUBO 2" DE ACERO', '"', '""', "a,b", " spaces ", "two\nlines", "two\r\nlines", "bare\rreturn", "back\\slash", '\\"', "NA", "null", "#1", "ñandú", "\t", "0", "'", ""]


def test_restored_rows_equal_the_archived_ones(spark):
    empty = dict.fromkeys(RAW_SCHEMA.names)
    rows = [{**empty, "load_period": dt.date(2023, 1, 1), "mercaderia": text, "marca_item": text, "marca_subitem": "SUB", "posicion": "01012100",
             "fob_dolar": Decimal("-0.000001")} for text in TEXTS]
    # a month with digits only, and one without any value
    rows += [{**empty, "load_period": dt.date(2023, 2, 1), "mercaderia": "007", "posicion": "00000001"}, {**empty, "load_period": dt.date(2023, 3, 1)}]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    countries = spark.createDataFrame([], "country_id long, country_name string, continent string")
    folder = tempfile.mkdtemp()
    write_archive(raw, f"{folder}/archive")
    expected = spark.createDataFrame([{name: value if value != "" else None for name, value in row.items()} for row in rows], RAW_SCHEMA)
    for _ in range(2):
        fact = ingest.restore_from_archive(spark, f"{folder}/archive", countries, f"{folder}/raw", f"{folder}/star")["fact_trade"]
        restored = read_raw(spark, f"{folder}/raw").select(*raw.columns)
        assert Counter(map(tuple, restored.collect())) == Counter(map(tuple, expected.collect()))
        assert Counter(map(tuple, fact.collect())) == Counter(map(tuple, star.fact_from_raw(expected, countries).collect()))
