"""The command-line runner stores a job's result."""

import tempfile

from tests.conftest import data_dir
from tradestar.__main__ import available_jobs, main


def test_cli_runs_a_job_and_stores_it(spark):
    out = tempfile.mkdtemp() + "/summary"
    assert main(["trade_summary", data_dir("sf0.001"), out]) == 0
    stored = spark.read.parquet(out)
    assert stored.columns == ["date_id", "operation", "continent", "n_items", "usd_fob", "usd_totals"]
    assert stored.agg({"n_items": "sum"}).first()[0] == spark.read.parquet(
        f"{data_dir('sf0.001')}/raw_records.parquet").count()
    assert "fact_trade" in available_jobs() and not any(n.startswith("_") for n in available_jobs())
