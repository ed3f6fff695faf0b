"""A refreshed star against a full build, on made-up declarations."""

import datetime as dt
import tempfile
from collections import Counter

from tradestar.customs import FACT_COLUMNS, RAW_SCHEMA
from tradestar.plans import refresh, star

JANUARY, FEBRUARY, MARCH, APRIL = (dt.date(2023, m, 1) for m in (1, 2, 3, 4))


def declared(spark, items):
    return spark.createDataFrame([{**dict.fromkeys(RAW_SCHEMA.names), "load_period": month, "aduana": office, "posicion": code}
                                  for month, office, code in items], RAW_SCHEMA)


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_refresh_equals_full_build_and_writes_only_changed_months(spark):
    countries = spark.createDataFrame([], "country_id long, country_name string, continent string")
    folder = tempfile.mkdtemp()

    def run(items, changed):
        raw = declared(spark, items)
        written = refresh.refresh_star(raw, countries, folder, changed)
        stored = spark.read.parquet(f"{folder}/fact_trade").select(*FACT_COLUMNS)
        assert rows(stored) == rows(star.fact_from_raw(raw, countries))
        assert rows(spark.read.parquet(f"{folder}/dim_customs")) == rows(star.build_dimensions(star.staging(raw)).customs)
        return written

    items = [(JANUARY, "ESTE", "1"), (JANUARY, "ESTE", "1"), (FEBRUARY, "NORTE", "2"), (MARCH, "ESTE", "3"), (APRIL, None, "4")]
    assert run(items, None) == [JANUARY, FEBRUARY, MARCH, APRIL]
    assert run(items, [JANUARY, MARCH]) == []
    # a new office in March sorts between the others, so February's id moves too
    items[3] = (MARCH, "LAGO", "3")
    assert run(items, [MARCH]) == [FEBRUARY, MARCH]
    # April has no rows any more, and with it goes the missing office, which was numbered first
    assert run(items[:4], [APRIL]) == [JANUARY, FEBRUARY, MARCH, APRIL]
    assert run(items[:4], [APRIL]) == []
