"""Lasting dimension ids against a plain Python numbering, month by month and all at once."""

import datetime as dt
import tempfile

import pytest

from tradestar.customs import RAW_SCHEMA
from tradestar.plans import lasting_ids

# made-up declarations: (month, office, unit)
ITEMS = [(1, "NORTE", "PAR"), (1, None, "KG.BRUTO"), (1, "NORTE", "PAR"), (2, "ÁREA", "KILOGRAMO"), (2, "NORTE", None), (2, " NORTE", "PAR"),
         (3, "ESTE", "METRO"), (3, "Z", "PAR"), (3, "ÁREA", "LITRO")]


def expected(column):
    ids, rows = {}, {}
    for month in (1, 2, 3):
        names = [{"KG.BRUTO": "KILOGRAMO"}.get(item[column], item[column]) for item in ITEMS if item[0] == month]
        for name in sorted(set(names) - set(ids), key=lambda n: (n is not None, n or "")):
            ids[name] = len(ids) + 1
        for name in set(names):
            first = rows.get(name, (None, month, 0, 0))
            rows[name] = (ids[name], first[1], month, first[3] + names.count(name))
    return rows


def test_ids_last_however_months_are_loaded(spark):
    raw = spark.createDataFrame([{**dict.fromkeys(RAW_SCHEMA.names), "load_period": dt.date(2023, m, 1), "aduana": office, "unidad_medida_estadistica": unit}
                                 for m, office, unit in ITEMS], RAW_SCHEMA)
    countries = spark.createDataFrame([], "country_id long, country_name string, continent string")
    at_once, by_month = tempfile.mkdtemp(), tempfile.mkdtemp()
    lasting_ids.load_months(raw, countries, at_once)
    early = dt.date(2023, 1, 1)
    assert lasting_ids.load_months(raw.where(f"load_period = '{early}'"), countries, by_month) == [early]
    before = sorted(map(tuple, spark.read.parquet(f"{by_month}/facts").select("customs_id", "measurement_id").collect()), key=str)
    assert len(lasting_ids.load_months(raw, countries, by_month)) == 2
    assert lasting_ids.load_months(raw, countries, by_month) == []
    found = {}
    for store in (at_once, by_month):
        table = lasting_ids.lasting_dimensions(spark, store).collect()
        found[store] = {(r.dimension, r.name): (r.id, r.first_period.month, r.last_period.month, r.n_items) for r in table}
        assert len(table) == len(found[store])
    assert found[at_once] == found[by_month]
    for dimension, column in (("customs", 1), ("measurements", 2)):
        assert {name: row for (d, name), row in found[at_once].items() if d == dimension} == expected(column)
    facts = spark.read.parquet(f"{by_month}/facts")
    assert sorted(map(tuple, facts.where(f"load_period = '{early}'").select("customs_id", "measurement_id").collect()), key=str) == before
    assert facts.count() == len(ITEMS)
    earlier = raw.withColumn("load_period", raw["load_period"] - 365)
    with pytest.raises(ValueError, match="earlier"):
        lasting_ids.load_months(earlier, countries, by_month)
