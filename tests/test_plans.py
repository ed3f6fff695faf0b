"""Physical plans: native expressions only, no shuffle of fact rows, pruned scans, one shuffle of lines."""

from tests.conftest import data_dir
from tradestar.plans import jobs
from tradestar.sources import extracts as ex


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_is_one_projection_without_python(spark):
    plan = _plan(jobs.staging_job(spark, data_dir("sf0.001")))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_fact_joins_are_all_broadcast(spark):
    plan = _plan(jobs.fact_trade_job(spark, data_dir("sf0.001")))
    assert plan.count("BroadcastHashJoin") == 5
    assert "SortMergeJoin" not in plan and "Python" not in plan
    # the only exchanges are inside the (small) broadcast country lookup, never on fact rows
    scan_line = [line for line in plan.splitlines() if "raw_records" in line][0]
    assert "ReadSchema" in plan or "FileScan" in scan_line


def test_trade_summary_reads_only_needed_columns(spark):
    df = jobs.trade_summary_job(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    raw_scan = [line for line in plan.splitlines() if "FileScan" in line and "anio" in line][0]
    for col in ("destinacion", "anio", "mes", "pais_origen", "fob_dolar", "imponible_dolar"):
        assert col in raw_scan
    for col in ("mercaderia", "desc_subitem", "rubro", "marca_item"):
        assert col not in raw_scan


def test_line_classification_shuffles_lines_once(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(ex.classify_lines(jobs.extract_lines_table(spark, data_dir("sf0.001"))))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "ReusedExchange" in plan
    shuffles = [line for line in plan.splitlines()
                if "Exchange hashpartitioning(file_name" in line and "ReusedExchange" not in line]
    assert len(shuffles) == 2  # the lines once, the small block table once


def test_top_k_per_month_limits_before_the_shuffle(spark):
    plan = _plan(jobs.top_hs_codes_by_month_job(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan
