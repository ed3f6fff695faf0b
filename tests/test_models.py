"""Learned and heuristic analytics on rows the tests build, and held-out accuracy on the tables."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tradestar.operators.entity import resolve_brands
from tradestar.operators.models import linear_trend_forecast
from tradestar.plans import analytics, jobs
from tradestar.plans.star import date_id


def test_brand_spellings_group_into_makers(spark):
    # made-up brand spellings for the test
    brands = ["ACME S.A.", "Acme", "ACMÉ", "ACME SRL", "  acme  ", "TORRANE", "TORRANE LTDA", "TORRRANE", "ZUBU", "ZUBO"]
    rows = [(b, Decimal("1.0")) for b in brands] + [("ACME", Decimal("2.0"))] * 3
    stg = spark.createDataFrame(rows, "brand string, usd_fob decimal(24,6)")
    got = {r.brand: r.entity_id for r in resolve_brands(stg).collect()}
    acme = {got[b] for b in ["ACME S.A.", "Acme", "ACMÉ", "ACME SRL", "  acme  ", "ACME"]}
    torrane = {got[b] for b in ["TORRANE", "TORRANE LTDA", "TORRRANE"]}
    assert len(acme) == 1 and len(torrane) == 1 and acme != torrane
    # short keys are not merged on one typing error
    assert got["ZUBU"] != got["ZUBO"]


def test_trend_forecast_recovers_a_line(spark):
    rows = []
    for i in range(30):
        month = dt.date(2021 + (i // 12), i % 12 + 1, 1)
        rows.append(("01", "IMPORTACION", month, float(100 + 5 * i)))
    rows.append(("02", "EXPORTACION", dt.date(2023, 6, 1), 50.0))  # a series with one month and gaps after
    series = spark.createDataFrame(rows, "chapter string, direction string, date_id date, fob double")
    out = {(r.chapter, r.horizon): r for r in
           linear_trend_forecast(series, ["chapter", "direction"], "date_id", "fob", horizon=2).collect()}
    assert abs(out[("01", 1)].forecast_fob - (100 + 5 * 30)) < 1e-6
    assert out[("01", 2)].date_id == dt.date(2023, 8, 1)
    assert out[("02", 1)].forecast_fob >= 0


def test_mode_model_beats_office_majority_on_held_out_rows(spark):
    raw = jobs.raw_table(spark, data_dir("sf0.01"))
    m = analytics.transport_mode_evaluation(raw).first()
    assert m.n_test > 0 and m.accuracy >= m.baseline_accuracy
    preds = analytics.transport_mode_model(raw)
    seen = {r.label for r in analytics.mode_features(raw).where("label IS NOT NULL").select("label").distinct()
            .collect()}
    assert {r.predicted_mode for r in preds.select("predicted_mode").distinct().collect()} <= seen


def test_anomaly_scores_flag_a_misdeclared_value(spark):
    rows = [("11112222", "KILOGRAMO", "CHINA", "OFICINA", 2024, "ENERO", Decimal("10"), Decimal(str(100 + i)))
            for i in range(40)]
    rows.append(("11112222", "KILOGRAMO", "CHINA", "OFICINA", 2024, "ENERO", Decimal("10"), Decimal("100000")))
    stg = spark.createDataFrame(rows, "hs_code string, measurement_name string, country_origin string, "
                                      "customs_name string, year long, month_name string, quantity decimal(24,6), "
                                      "usd_fob decimal(24,6)")
    out = analytics.unit_value_anomaly_model(stg).collect()
    flagged = [r for r in out if r.flagged]
    assert len(out) == 41 and len(flagged) == 1 and float(flagged[0].usd_fob) == 100000.0


def test_distinct_brand_estimates_within_five_percent(spark):
    base = data_dir("sf0.01")
    stg = jobs.staging_rows(spark, base)
    est = {r.date_id: r.approx_brands for r in analytics.approx_distinct_brands_by_month(stg).collect()}
    exact = {r.d: r.n for r in stg.where("brand IS NOT NULL AND brand <> ''").select(date_id(stg).alias("d"), "brand")
             .where("d IS NOT NULL").groupBy("d").agg(F.countDistinct("brand").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_rare_spellings_join_a_frequent_name_and_never_chain(spark):
    # made-up brand names
    counts = {"TORRANE": 40, "TORRRANE": 2, "TIQUI": 9, "COQUI": 8, "NOQUI": 7, "東芝": 3, "ソニー": 2}
    stg = spark.createDataFrame([(b, 1.0) for b, n in counts.items() for _ in range(n)], "brand string, usd_fob double")
    got = {r.brand: r.entity_id for r in resolve_brands(stg).collect()}
    assert got.pop("TORRRANE") == "TORRANE" and all(brand == entity for brand, entity in got.items()) and len(got) == 6


def test_mode_model_learns_a_mode_set_by_countries(spark):
    # made-up rows: the mode follows the country in nine of ten rows, and offices hold all countries alike
    modes = {"CHINA": "BARCO", "BRASIL": "CAMION", "JAPON": "AVION"}
    rows = [("OFICINA", c, c, "UNIDAD", "01010101", mode if k % 10 else "TREN", k) for c, mode in modes.items() for k in range(300)]
    raw = spark.createDataFrame(rows, "aduana string, pais_origen string, pais_procedenciadestino string, "
                                      "unidad_medida_estadistica string, posicion string, medio_transporte string, item long")
    found = analytics.transport_mode_evaluation(raw).first()
    assert found.accuracy > 0.8 > 0.5 > found.baseline_accuracy


def test_every_item_gets_a_unit_value_profile(spark):
    rows = [("01010101", "UNIDAD", None, "A", Decimal("5")), ("02020202", "LITRO", "CHINA", None, Decimal("-3"))]
    rows += [("01020304", "UNIDAD", "CHINA", "A", Decimal(100 + k)) for k in range(6)]
    stg = spark.createDataFrame([(*r[:4], 2024, "ENERO", Decimal(1), r[4]) for r in rows],
                                "hs_code string, measurement_name string, country_origin string, customs_name string, "
                                "year long, month_name string, quantity decimal(24,6), usd_fob decimal(24,6)")
    found = {r.hs_code: r for r in analytics.unit_value_anomaly_model(stg).collect()}
    assert analytics.unit_value_anomaly_model(stg).count() == 8
    assert found["01020304"].profile == "code_unit" and found["01010101"].profile == "chapter_unit"
    assert found["02020202"].profile == "all_items" and found["02020202"].score is None and found["02020202"].flagged


def test_suggested_codes_beat_the_most_frequent_code_of_the_heading(spark):
    rows = jobs.staging_rows(spark, data_dir()).withColumn("drawn", F.pmod(F.xxhash64("*"), F.lit(5)) == 0).where("hs_code is not null")
    held_out = rows.where("drawn").withColumn("truth", F.replace("hs_code", F.lit("."), F.lit("")))
    right = [analytics.suggest_codes(rows.where("not drawn"), held_out, *evidence).agg(F.avg((F.col("truth") == F.col("suggested_code")).cast("int"))).first()[0]
             for evidence in ((), ((("desc_partida",),),))]
    assert right[0] > right[1] + 0.05
    nothing = analytics.suggest_codes(rows.where("false"), held_out.limit(3)).select("suggested_code", "confidence").collect()
    assert [tuple(r) for r in nothing] == [(None, 0.0)] * 3
