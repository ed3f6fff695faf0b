"""Estimates over twelve months against exact answers, on made-up declarations."""

import datetime as dt
import tempfile

from tradestar.customs import MONTH_NAMES, RAW_SCHEMA
from tradestar.plans import monthly_summaries


def declared(spark, items):
    rows = [{**dict.fromkeys(RAW_SCHEMA.names), "load_period": loaded, "anio": year, "mes": month and MONTH_NAMES[month - 1], "marca_item": brand, "fob_dolar": value}
            for loaded, year, month, brand, value in items]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_windows_merge_stored_months(spark):
    from decimal import Decimal

    folder = tempfile.mkdtemp()
    january, february, next_january = dt.date(2022, 1, 1), dt.date(2022, 2, 1), dt.date(2023, 1, 1)
    monthly_summaries.store_months(declared(spark, [
        *[(january, 2022, 1, f"B{i}", Decimal(i)) for i in range(1, 1001)],
        (january, None, None, "UNDATED", Decimal(1)), (january, 2022, 1, "", None)]), folder)
    # February holds a late item of January, and brands that January has too
    monthly_summaries.store_months(declared(spark, [(february, 2022, 1, "LATE", Decimal(5000)), (february, 2022, 2, "b1", None)]), folder)
    monthly_summaries.store_months(declared(spark, [(next_january, 2023, 1, None, None)]), folder)
    found = {r.date_id: r for r in monthly_summaries.rolling_year_estimates(spark, folder).collect()}
    assert {d: r.n_items for d, r in found.items()} == {january: 1002, february: 1003, next_january: 2}
    assert abs(found[january].approx_brands - 1001) <= 50 and abs(found[february].approx_brands - 1001) <= 50
    assert found[next_january].approx_brands == 1 and found[next_january].p50 is None
    for name, q in monthly_summaries.QUANTILES.items():
        value = found[february][name]
        assert value == int(value) and abs(value - q * 1001) <= 11

    # loading February again replaces its summaries and leaves January's
    monthly_summaries.store_months(declared(spark, [(february, 2022, 2, "b1", None)]), folder)
    again = {r.date_id: r.n_items for r in monthly_summaries.rolling_year_estimates(spark, folder).collect()}
    assert again == {january: 1001, february: 1002, next_january: 2}


def test_no_items(spark):
    assert monthly_summaries.monthly_summaries(declared(spark, [])).count() == 0
