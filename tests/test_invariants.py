"""Results do not depend on how the input is split or how many chunks a hot key is spread over."""

from tests.conftest import data_dir
from tradestar.operators.dimensions import rank_by_completeness
from tradestar.plans import jobs, reports, star


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_reports_survive_repartitioning(spark):
    base = data_dir("odd")
    raw = jobs.raw_table(spark, base)
    countries, regimes = jobs.countries_table(spark, base), jobs.regimes_table(spark, base)

    def summary(r):
        return reports.trade_summary(star.trade_rows(star.staging(r), countries), regimes, countries)

    assert _rows(summary(raw)) == _rows(summary(raw.repartition(7, "aduana")))


def test_completeness_ranks_do_not_depend_on_chunking(spark):
    stg = jobs.staging_rows(spark, data_dir("odd"))
    assert _rows(rank_by_completeness(stg, chunks=1)) == _rows(rank_by_completeness(stg, chunks=97))


def test_completeness_ranks_do_not_depend_on_range_count(spark):
    stg = jobs.staging_rows(spark, data_dir("odd"))
    assert _rows(rank_by_completeness(stg, ranges=1)) == _rows(rank_by_completeness(stg, ranges=13, chunks=5))
