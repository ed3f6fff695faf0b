"""Every query with reference SQL gives the same multiset of rows as DuckDB running that SQL."""

import pytest

from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir
from tradestar.plans import audits, jobs, reports, star


def _pairs():
    pairs = {
        "staging": (jobs.staging_job, star.with_star_sql("SELECT * FROM staging")),
        "dim_customs": (jobs.dim_customs_job, star.with_star_sql("SELECT * FROM dim_customs")),
        "dim_transports": (jobs.dim_transports_job, star.with_star_sql("SELECT * FROM dim_transports")),
        "dim_measurements": (jobs.dim_measurements_job, star.with_star_sql("SELECT * FROM dim_measurements")),
        "dim_dates": (jobs.dim_dates_job, star.with_star_sql("SELECT * FROM dim_dates")),
        "dim_hs_code": (jobs.dim_hs_code_job, star.with_star_sql("SELECT * FROM dim_hs_code")),
        "rank_by_completeness": (jobs.rank_by_completeness_job, star.with_star_sql(star.RANK_BY_COMPLETENESS_SQL)),
        "fact_trade": (jobs.fact_trade_job, star.with_star_sql("SELECT * FROM fact_trade")),
    }
    for mod in (reports, audits, jobs):
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                q = name[:-4].lower()
                if hasattr(jobs, q + "_job"):
                    pairs[q] = (getattr(jobs, q + "_job"), getattr(mod, name))
    return pairs


PAIRS = _pairs()


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_reference_sql(spark, name, sf):
    job, sql = PAIRS[name]
    base = data_dir(sf)
    assert_same_rows(job(spark, base), duck(sql, base))


def test_star_keeps_every_raw_row(spark):
    base = data_dir("odd")
    rec = {r.measure: r for r in jobs.raw_fact_reconciliation_job(spark, base).collect()}
    assert set(rec) == {"rows", "cantidad_estadistica", "fob_dolar", "flete_dolar", "seguro_dolar", "imponible_dolar"}
    assert all(r.balanced for r in rec.values())
    assert int(rec["rows"].raw_total) == spark.read.parquet(f"{base}/raw_records.parquet").count()
