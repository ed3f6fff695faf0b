"""A star published from sound rows alone, on made-up declarations."""

import datetime as dt
import tempfile
from collections import Counter
from decimal import Decimal

from tradestar.customs import RAW_SCHEMA
from tradestar.plans import ingest, quarantine, star

SOUND = {**dict.fromkeys(RAW_SCHEMA.names), "load_period": dt.date(2023, 1, 1), "destinacion": "IC04", "anio": 2023, "mes": "ENERO", "canal": "V",
         "uso": "NUEVO", "posicion": "01012100", **dict.fromkeys(
             ["cantidad_estadistica", "fob_dolar", "flete_dolar", "seguro_dolar", "imponible_dolar"], Decimal(3))}


def test_rows_that_break_a_check_are_set_aside(spark):
    dirty = [{"canal": "X"}, {"uso": None}, {"mes": "enero"}, {"posicion": None, "canal": None}, {"fob_dolar": None}]
    rows = [SOUND, SOUND, {**SOUND, "aduana": "ESTE"}, *[{**SOUND, "aduana": "ANTES", **change} for change in dirty]]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    countries = spark.createDataFrame([], "country_id long, country_name string, continent string")
    warehouse = tempfile.mkdtemp()
    done = quarantine.publish_with_quarantine(raw, countries, warehouse)
    assert done.published and done.report.count() == 19 and done.report.where("failures > 0").count() == 0
    fact = ingest.open_star(spark, warehouse)["fact_trade"]
    sound = spark.createDataFrame(rows[:3], RAW_SCHEMA)
    assert Counter(map(tuple, fact.collect())) == Counter(map(tuple, star.fact_from_raw(sound, countries).collect()))
    assert sorted(r.broken_checks for r in done.quarantine.collect()) == sorted([
        ["fact_trade.channel.accepted_values"], ["fact_trade.usage.not_null"], ["fact_trade.date_id.not_null", "dim_dates.date_id.not_null"],
        ["fact_trade.channel.not_null", "dim_hs_code.hs_code.not_null"], ["fact_trade.usd_fob.not_null"]])
    together = done.quarantine.select(*raw.columns).unionAll(sound.select(*raw.columns))
    assert Counter(map(tuple, together.collect())) == Counter(map(tuple, raw.collect()))
    assert [tuple(r) for r in done.set_aside.collect()] == [(dt.date(2023, 1, 1), 5, Decimal(12))]
