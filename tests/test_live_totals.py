"""Live totals on made-up extract lines that land in pieces, out of order and around restarts."""

import datetime as dt
import tempfile
from collections import Counter

from tradestar.customs import RAW_SCHEMA
from tradestar.plans import reports, star
from tradestar.sources import storage
from tradestar.streaming import live_totals as live

LINES = "file_name string, landed_at timestamp, line_no long, line string"
HEADER = "OPERACION,AÑO,MES,CANAL,USO,DESTINACION,PAIS ORIGEN,FOB DOLAR"
JANUARY, MARCH = "import-export_2024_ENERO_000.csv", "import-export_2024_MARZO_000.csv"


def numbered(name, body):
    return [(name, dt.datetime(2024, 4, 1), k, line) for k, line in enumerate([HEADER, *body], 1)]


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_totals_follow_pieces_restarts_and_refused_files(spark):
    work = tempfile.mkdtemp()
    landing, raw_dir, state = f"{work}/landing", f"{work}/raw", f"{work}/state"
    regimes = spark.createDataFrame([("IC04", "IMPORTACION", "x")], "operation_id string, operation string, regime string")
    countries = spark.createDataFrame([(1, "CHILE", "America")], "country_id long, country_name string, continent string")
    old = [{"load_period": dt.date(2023, 12, 1), "anio": 2023, "mes": "DICIEMBRE", "destinacion": "IC04", "pais_origen": "CHILE"}]
    storage.replace_periods(spark.createDataFrame([{f: r.get(f) for f in RAW_SCHEMA.names} for r in old], RAW_SCHEMA), raw_dir)

    def land(lines):
        spark.createDataFrame(lines, LINES).coalesce(1).write.mode("append").parquet(landing)

    def totals():
        return live.run_live_totals(spark, landing, raw_dir, state, regimes, countries, max_files_per_trigger=1)

    def expected():
        return rows(reports.trade_summary(star.trade_rows(star.staging(storage.read_raw(spark, raw_dir)), countries), regimes, countries))

    january = numbered(JANUARY, ['IMPORTACION,2024,ENERO,V,NUEVO,IC04,CHILE,"1,5"', "IMPORTACION,2023,DICIEMBRE,V,NUEVO,IC04,CHILE,2",
                                 "EXPORTACION,2024,ENERO,V,NUEVO,??,NARNIA,", 'IMPORTACION,2024,ENERO,V,NUEVO,IC04,CHILE,"1,5"'])
    march = numbered(MARCH, ["IMPORTACION,2024,MARZO,V,NUEVO,IC04,CHILE,7"] + ["IMPORTACION,2024,MARZO,V,NUEVO,IC04,CHILE,S/D"] * 101)
    land(january[3:] + march[:2])  # the later lines of January come first
    assert rows(totals()) == expected()
    assert storage.read_raw(spark, raw_dir).count() == 1 + 1  # January waits for its header, March has one good row
    land(january[:3])
    land(march[2:])  # these put March over the budget
    found = rows(totals())
    assert found == expected() == rows(totals())
    assert storage.read_raw(spark, raw_dir).count() == 1 + 4
    assert found[dt.date(2023, 12, 1), "IMPORTACION", "America", 2, 2, None] == 1
    refused = spark.read.parquet(f"{state}/file_report").where("not loaded")
    assert [r.extract_file for r in refused.collect()] == [MARCH]
    # the last batch run again, as after a stop before its end
    live.load_arrivals(spark.createDataFrame(march[2:], LINES), 2, raw_dir, state, regimes, countries)
    assert rows(live.live_totals(spark, f"{state}/totals")) == found
