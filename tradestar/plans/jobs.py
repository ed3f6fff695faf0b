"""Runnable jobs: each reads the stored tables under a base folder and returns a result DataFrame.

A job takes ``(spark, base_dir)``, where ``base_dir`` holds ``raw_records.parquet``,
``countries.parquet``, ``customs_regimes.parquet`` and ``extract_lines.parquet``.
Jobs that write tables do so under a fresh folder of the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestar.customs import DECLARED_CHECKS, RAW_SOURCE_FIELDS, STAGING_RENAMES
from tradestar.functions import cleaning as fx
from tradestar.operators import quality
from tradestar.plans import audits, reports, star
from tradestar.session import materialize
from tradestar.sources.tables import read_table, scan_raw_table, table_path


def raw_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_records")


def countries_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "countries")


def regimes_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "customs_regimes")


def staging_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return star.staging(raw_table(spark, base_dir))


def trade_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return star.trade_rows(staging_rows(spark, base_dir), countries_table(spark, base_dir))


def star_models(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    stg = staging_rows(spark, base_dir)
    dims = star.build_dimensions(stg)
    fact = star.fact_trade(stg, dims, countries_table(spark, base_dir))
    return {"staging": stg, "fact_trade": fact, "dim_customs": dims.customs, "dim_transports": dims.transports,
            "dim_measurements": dims.measurements, "dim_dates": dims.dates, "dim_hs_code": dims.hs_code}


# ---------------------------------------------------------------- sources
def scan_raw_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw row, unchanged."""
    return scan_raw_table(spark, table_path(base_dir, "raw_records"))


# ---------------------------------------------------------------- scalar rules, one row per distinct input
def period_labels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each loaded period with its four-digit year text and Spanish month name."""
    periods = raw_table(spark, base_dir).select("load_period").distinct()
    year, month = fx.period_labels("load_period")
    return periods.select("load_period", year.alias("year"), month.alias("month_name"))


def month_name_to_number_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each declared month name with its month number (NULL unless an exact upper-case name)."""
    names = raw_table(spark, base_dir).select("mes").distinct()
    return names.select("mes", fx.month_name_to_number("mes").alias("month_number"))


def month_start_date_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each declared (year, month name) with the first day of that month, NULL when either is unknown."""
    pairs = raw_table(spark, base_dir).select("anio", "mes").distinct()
    return pairs.select("anio", "mes", fx.month_start_date("anio", fx.month_name_to_number("mes")).alias("month_start"))


def strip_country_prefix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw country text with its cleaned form (code prefix dropped, white space trimmed)."""
    raw = raw_table(spark, base_dir)
    values = raw.select(F.col("pais_origen").alias("raw_value")).union(
        raw.select(F.col("pais_procedenciadestino").alias("raw_value"))).distinct()
    return values.select("raw_value", fx.strip_country_prefix("raw_value").alias("cleaned"))


def impute_transport_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw (mode, office, countries) combination with the transport mode after the imputation rules."""
    cols = ["medio_transporte", "aduana", "pais_origen", "pais_procedenciadestino"]
    combos = raw_table(spark, base_dir).select(*cols).distinct()
    return combos.select(*cols, fx.impute_transport(*cols).alias("transport_type"))


def recode_unit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw statistical unit with its staging name (KG.BRUTO becomes KILOGRAMO)."""
    units = raw_table(spark, base_dir).select("unidad_medida_estadistica").distinct()
    return units.select("unidad_medida_estadistica",
                        fx.recode_unit("unidad_medida_estadistica").alias("measurement_name"))


def coalesce_brand_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw (item brand, sub-item brand) pair with the staging brand."""
    pairs = raw_table(spark, base_dir).select("marca_item", "marca_subitem").distinct()
    return pairs.select("marca_item", "marca_subitem", fx.coalesce_brand("marca_item", "marca_subitem").alias("brand"))


# ---------------------------------------------------------------- the star
def staging_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows cleaned one for one into the 26 staging columns."""
    return staging_rows(spark, base_dir)


def dim_customs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customs offices numbered 1..n by name, NULL first."""
    return star.dim_customs(staging_rows(spark, base_dir))


def dim_transports_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Imputed transport modes numbered 1..n, NULL first."""
    return star.dim_transports(staging_rows(spark, base_dir))


def dim_measurements_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recoded statistical units numbered 1..n, NULL first."""
    return star.dim_measurements(staging_rows(spark, base_dir))


def dim_dates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed (year, month name) pairs with month number and first-of-month date."""
    return star.dim_dates(staging_rows(spark, base_dir))


def dim_hs_code_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best-described sector, chapter and heading of each tariff code."""
    return star.dim_hs_code(staging_rows(spark, base_dir))


def rank_by_completeness_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every staging row's tariff description ranked within its code, best described first."""
    return star.ranked_hs_rows(staging_rows(spark, base_dir))


def fact_trade_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trade fact: one row per staging row with dimension and lookup ids and the measures."""
    return star_models(spark, base_dir)["fact_trade"]


# ---------------------------------------------------------------- checks
def check_not_null_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL counts of the 13 declared not-null columns of the star."""
    return quality.not_null_counts(star_models(spark, base_dir))


def check_unique_job(spark: SparkSession, base_dir: str, model: str = "staging", column: str = "hs_code") -> DataFrame:
    """Non-NULL values of ``model.column`` occurring in more than one row (default: staging tariff codes)."""
    df = staging_rows(spark, base_dir) if model == "staging" else star_models(spark, base_dir)[model]
    return quality.check_unique(df, column)


def check_accepted_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel and usage values outside their accepted lists, with row counts."""
    from tradestar.customs import ACCEPTED_CHANNELS, ACCEPTED_USAGES

    fact = staging_rows(spark, base_dir)  # channel and usage pass from staging to the fact unchanged
    parts = [quality.check_accepted_values(fact, c, v).select(F.lit(c).alias("column_name"), "value", "n_records")
             for c, v in (("channel", ACCEPTED_CHANNELS), ("usage", ACCEPTED_USAGES))]
    return parts[0].unionByName(parts[1])


def quality_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All 19 declared checks of the star with their failure counts."""
    return quality.quality_report(star_models(spark, base_dir))


# ---------------------------------------------------------------- reports
def trade_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly trade value by direction and continent of origin (NULL groups kept)."""
    return reports.trade_summary(trade_rows(spark, base_dir), regimes_table(spark, base_dir),
                                 countries_table(spark, base_dir))


def monthly_trade_by_counterpart_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly value and items by direction and counterpart country."""
    return reports.monthly_trade_by_counterpart(trade_rows(spark, base_dir), regimes_table(spark, base_dir),
                                                countries_table(spark, base_dir))


def trade_balance_by_country_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly exports, imports and FOB balance per counterpart country."""
    return reports.trade_balance_by_country(trade_rows(spark, base_dir), regimes_table(spark, base_dir))


def top_hs_codes_by_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten tariff codes with the highest FOB value in each month."""
    return reports.top_hs_codes_by_month(trade_rows(spark, base_dir))


def hs_chapter_yoy_growth_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-over-year FOB growth per tariff chapter."""
    return reports.hs_chapter_yoy_growth(trade_rows(spark, base_dir))


def rolling_12_month_value_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing twelve-month FOB value per direction and month."""
    return reports.rolling_12_month_value(trade_rows(spark, base_dir), regimes_table(spark, base_dir))


def year_to_date_value_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative FOB value and items from January per direction and month."""
    return reports.year_to_date_value(trade_rows(spark, base_dir), regimes_table(spark, base_dir))


def office_monthly_activity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items, distinct codes, FOB value and red-channel share per office and month."""
    return reports.office_monthly_activity(trade_rows(spark, base_dir))


def channel_mix_by_office_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of each inspection channel, stray values and NULLs per office."""
    return reports.channel_mix_by_office(staging_rows(spark, base_dir))


def brand_share_by_hs_code_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three leading brands of each tariff code and their share of its FOB value."""
    return reports.brand_share_by_hs_code(staging_rows(spark, base_dir))


def trade_rollup_cube_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """FOB value and items by year, direction and continent with every subtotal level."""
    return reports.trade_rollup_cube(trade_rows(spark, base_dir), regimes_table(spark, base_dir),
                                     countries_table(spark, base_dir))


def agreement_usage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each year's and direction's FOB value per trade agreement."""
    return reports.agreement_usage(trade_rows(spark, base_dir), regimes_table(spark, base_dir))


def unit_value_by_hs_code_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median, minimum and maximum unit value per tariff code and unit."""
    return reports.unit_value_by_hs_code(staging_rows(spark, base_dir))


def unit_value_outliers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items whose unit value is over ten times above or below their group median."""
    return reports.unit_value_outliers(staging_rows(spark, base_dir))


def freight_share_by_transport_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Freight and insurance as shares of FOB value per imputed transport mode."""
    return reports.freight_share_by_transport(staging_rows(spark, base_dir))


def new_hs_codes_by_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """First month, first-month value, active months and last month of each tariff code."""
    return reports.new_hs_codes_by_month(trade_rows(spark, base_dir))


def origin_concentration_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Herfindahl concentration of each chapter's imports over countries of origin, per year."""
    return reports.origin_concentration(trade_rows(spark, base_dir), regimes_table(spark, base_dir))


def hs_code_description_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tariff codes whose rows disagree on sector, chapter or heading."""
    return reports.hs_code_description_conflicts(staging_rows(spark, base_dir))


def brand_normalized_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """FOB value and items per brand folded for case and white space, with spelling counts."""
    return reports.brand_normalized_totals(staging_rows(spark, base_dir))


def merchandise_term_search_job(spark: SparkSession, base_dir: str, term: str = "MOTOR") -> DataFrame:
    """Items and FOB value per tariff code of goods whose description holds a word."""
    return reports.merchandise_term_search(staging_rows(spark, base_dir), term)


# ---------------------------------------------------------------- audits
def late_rows_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per loaded month: rows declaring that month, an earlier one, a later one, or none."""
    return audits.late_rows_report(raw_table(spark, base_dir))


def repeated_rows_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per loaded month: rows, distinct rows, extra copies and the largest copy count."""
    return audits.repeated_rows_report(raw_table(spark, base_dir))


def transport_imputation_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per office: missing transport modes, how many the rules fill, how many stay missing."""
    return audits.transport_imputation_coverage(raw_table(spark, base_dir))


def raw_fact_reconciliation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts and measure totals of raw, staging and fact side by side."""
    models = star_models(spark, base_dir)
    return audits.raw_fact_reconciliation(raw_table(spark, base_dir), models["staging"], models["fact_trade"])


def unmatched_lookup_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned countries and regime codes that match no lookup, with row counts."""
    return audits.unmatched_lookup_values(staging_rows(spark, base_dir), countries_table(spark, base_dir),
                                          regimes_table(spark, base_dir))


def dimension_id_drift_job(spark: SparkSession, base_dir: str, cutoff: str = "2023-01-01") -> DataFrame:
    """Office, mode and unit ids that change between a build before a cutoff and a full build."""
    return audits.dimension_id_drift(raw_table(spark, base_dir), cutoff)


# ---------------------------------------------------------------- landed extracts
def extract_lines_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "extract_lines")


def scan_csv_tolerant_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed file's CSV records (too-long records dropped, short ones padded)."""
    from tradestar.sources import extracts

    return extracts.scan_csv_tolerant(extract_lines_table(spark, base_dir))


def normalize_headers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed file's header names with their cleaned column names."""
    from tradestar.sources import extracts

    return extracts.normalize_headers(extract_lines_table(spark, base_dir))


def drop_optional_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed file's cleaned columns without the optional ones."""
    from tradestar.sources import extracts

    return extracts.drop_optional_columns(extract_lines_table(spark, base_dir))


def normalize_null_tokens_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed record with missing-value tokens turned into NULL."""
    from tradestar.sources import extracts

    return extracts.normalize_null_tokens(extracts.scan_csv_tolerant(extract_lines_table(spark, base_dir)))


def parse_decimal_comma_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed amount text with its parsed value and whether it is a number."""
    from tradestar.sources import extracts

    return extracts.parse_amounts(extract_lines_table(spark, base_dir))


def load_error_budget_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file: good and bad records and whether it passes the budget."""
    from tradestar.sources import extracts

    return extracts.load_error_budget(extract_lines_table(spark, base_dir))


def ingest_reject_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file: lines, blanks, records, dropped, padded, rejected and loaded."""
    from tradestar.sources import extracts

    return extracts.file_report(extract_lines_table(spark, base_dir))


def header_drift_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file: raw columns missing, extra and duplicated names, and reordering."""
    from tradestar.sources import extracts

    return extracts.header_drift(extract_lines_table(spark, base_dir))


def file_landing_lag_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file: its period, landing time, days after the month ended and lateness."""
    from tradestar.sources import extracts

    return extracts.landing_lag(extract_lines_table(spark, base_dir))


# ---------------------------------------------------------------- flows that write
def monthly_extract_ingest_job(spark: SparkSession, base_dir: str, period: str = "2024-01") -> DataFrame:
    """Load one month of landed extracts into a raw table under a fresh work folder."""
    from tradestar.customs import RAW_SOURCE_COLUMNS
    from tradestar.plans import ingest
    from tradestar.session import scratch_dir

    work = scratch_dir(spark, "monthly-ingest")
    res = ingest.monthly_extract_ingest(extract_lines_table(spark, base_dir), period, f"{work}/raw",
                                        f"{work}/archive", f"{work}/reports")
    return res.rows.select(*RAW_SOURCE_COLUMNS, "load_period")


def backfill_periods_job(spark: SparkSession, base_dir: str, first: str = "2024-01",
                         last: str = "2024-12") -> DataFrame:
    """Load every landed month between two periods into a raw table under a fresh work folder."""
    from tradestar.plans import ingest
    from tradestar.session import scratch_dir

    work = scratch_dir(spark, "backfill")
    return ingest.backfill_periods(extract_lines_table(spark, base_dir), first, last, f"{work}/raw",
                                   f"{work}/archive", f"{work}/reports").rows


def star_schema_build_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild and store the whole star from the raw table; returns the stored fact."""
    from tradestar.plans import ingest
    from tradestar.session import scratch_dir

    build = scratch_dir(spark, "star")
    models = ingest.build_star(raw_table(spark, base_dir), countries_table(spark, base_dir), build)
    return models["fact_trade"]


def checked_publish_job(spark: SparkSession, base_dir: str, period: str = "2024-01") -> DataFrame:
    """The monthly run on the raw table plus one landed month; returns the 19-row check report."""
    from tradestar.plans import ingest
    from tradestar.session import scratch_dir

    work = scratch_dir(spark, "monthly-run")
    report, _ = ingest.monthly_flow(extract_lines_table(spark, base_dir), period, raw_table(spark, base_dir),
                                    countries_table(spark, base_dir), work, raise_on_failure=False)
    return report


def period_manifest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The month manifest spanning the raw table's loaded periods."""
    from tradestar.plans import ingest

    span = raw_table(spark, base_dir).agg(F.min("load_period").alias("a"), F.max("load_period").alias("b")).first()
    return ingest.period_manifest(spark, span.a.isoformat()[:7], span.b.isoformat()[:7])


# ---------------------------------------------------------------- archive round trips
def sink_csv_archive_job(spark: SparkSession, base_dir: str, period: str = "2023-06-01") -> DataFrame:
    """Archive one period of the raw table as CSV (twice, the second replacing the first) and read it back."""
    from tradestar.customs import RAW_SOURCE_COLUMNS
    from tradestar.session import scratch_dir
    from tradestar.sources.storage import period_literal, read_archive, write_archive

    archive = scratch_dir(spark, "archive")
    rows = raw_table(spark, base_dir).where(F.col("load_period") == period_literal(period))
    write_archive(rows, archive)
    write_archive(rows, archive)
    return read_archive(spark, archive, [period[:7] + "-01"]).select(*RAW_SOURCE_COLUMNS)


def load_csv_autodetect_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every period of the raw table, then load the archive with detected column types."""
    from tradestar.session import scratch_dir
    from tradestar.sources.storage import load_csv_autodetect, write_archive

    archive = scratch_dir(spark, "archive")
    write_archive(raw_table(spark, base_dir), archive)
    return load_csv_autodetect(spark, archive)


# ---------------------------------------------------------------- approximate, graph and learned analytics
def approx_distinct_brands_by_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct brands per month (HyperLogLog++) with exact item counts."""
    from tradestar.plans import analytics

    return analytics.approx_distinct_brands_by_month(staging_rows(spark, base_dir))


def approx_unit_value_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile unit values per code and unit."""
    from tradestar.plans import analytics

    return analytics.approx_unit_value_quantiles(staging_rows(spark, base_dir))


def heavy_hitter_hs_codes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tariff codes holding at least one percent of all items, with their share."""
    from tradestar.plans import analytics

    return analytics.heavy_hitter_hs_codes(staging_rows(spark, base_dir))


def trade_partner_rank_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of countries in the FOB-weighted origin-to-counterpart flow graph."""
    from tradestar.plans import analytics

    return analytics.trade_partner_rank(trade_rows(spark, base_dir))


def brand_entity_resolution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brand spellings grouped into maker entities."""
    from tradestar.plans import analytics

    return analytics.brand_entity_resolution(staging_rows(spark, base_dir))


def transport_mode_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted transport mode for feature combinations the rules leave without a mode."""
    from tradestar.plans import analytics

    return analytics.transport_mode_model(raw_table(spark, base_dir))


def monthly_value_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next three months' FOB value per chapter and direction from a trend over the whole history that weighs recent months more."""
    from tradestar.plans import analytics

    return analytics.monthly_value_forecast(trade_rows(spark, base_dir), regimes_table(spark, base_dir))


def unit_value_anomaly_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every item with a unit value, scored against the profile of the items most like it."""
    from tradestar.plans import analytics

    return analytics.unit_value_anomaly_model(staging_rows(spark, base_dir))


# ---------------------------------------------------------------- single operators of the star, one query each
def project_rename_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw columns renamed to their staging names; unlisted columns are discarded."""
    return star.project_rename(raw_table(spark, base_dir))


def distinct_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct staging customs offices (NULL counted as a value)."""
    from tradestar.operators.dimensions import distinct_values

    return distinct_values(staging_rows(spark, base_dir), "customs_name")


def distinct_tuples_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct staging (year, month_name) pairs with the computed month number."""
    from tradestar.operators.dimensions import distinct_tuples

    return distinct_tuples(staging_rows(spark, base_dir),
                           ["year", "month_name", fx.month_name_to_number("month_name").alias("month_number")])


def surrogate_key_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct tariff codes numbered 1..n in ascending order, NULL first."""
    from tradestar.operators.dimensions import distinct_values, surrogate_key

    return surrogate_key(distinct_values(staging_rows(spark, base_dir), "hs_code"), "hs_code", "hs_code_id")


def sort_dimension_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customs dimension ordered by name, NULL first."""
    from tradestar.operators.dimensions import sort_dimension

    return sort_dimension(star.dim_customs(staging_rows(spark, base_dir)), "customs_name")


def filter_first_rank_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows ranked first by completeness within each tariff code."""
    from tradestar.operators.dimensions import filter_first_rank

    return filter_first_rank(star.ranked_hs_rows(staging_rows(spark, base_dir)))


def _lookup_job(spark: SparkSession, base_dir: str, key: str, dim_name: str, id_col: str) -> DataFrame:
    from tradestar.operators.dimensions import lookup_id

    stg = staging_rows(spark, base_dir).select(key)
    dim = getattr(star, dim_name)(staging_rows(spark, base_dir))
    return lookup_id(stg, dim, key, key, id_col)


def join_customs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each staging row's office with its customs_id (NULL for a NULL office)."""
    return _lookup_job(spark, base_dir, "customs_name", "dim_customs", "customs_id")


def join_transport_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each staging row's imputed transport mode with its transport_id."""
    return _lookup_job(spark, base_dir, "transport_type", "dim_transports", "transport_id")


def join_measurement_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each staging row's recoded unit with its measurement_id."""
    return _lookup_job(spark, base_dir, "measurement_name", "dim_measurements", "measurement_id")


def join_origin_country_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each staging row's cleaned country of origin with its country id."""
    from tradestar.operators.dimensions import lookup_id

    stg = staging_rows(spark, base_dir).select("country_origin")
    return lookup_id(stg, countries_table(spark, base_dir), "country_origin", "country_name", "country_id",
                     "country_origin_id", store=False)


def join_counterpart_country_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each staging row's cleaned counterpart country with its country id."""
    from tradestar.operators.dimensions import lookup_id

    stg = staging_rows(spark, base_dir).select("country_origin_destination")
    return lookup_id(stg, countries_table(spark, base_dir), "country_origin_destination", "country_name",
                     "country_id", "country_origin_destination_id", store=False)


def join_regime_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each staging row's regime code with the regime lookup's direction and description."""
    stg = staging_rows(spark, base_dir).select("operation_id")
    side = star.lookup_side(regimes_table(spark, base_dir).groupBy("operation_id").agg(
        F.min("operation").alias("regime_operation"), F.min("regime").alias("regime_description"))
        .withColumnRenamed("operation_id", "__op"))
    return stg.join(side, stg["operation_id"] == side["__op"], "left").drop("__op")


def join_hs_code_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each staging row matched to the tariff dimension, taking the code from the dimension's side."""
    stg = staging_rows(spark, base_dir)
    dim = star.dim_hs_code(stg).select(F.col("hs_code").alias("dim_hs_code"), F.col("rubro").alias("dim_rubro"))
    from tradestar.session import bounded_broadcast

    side = bounded_broadcast(dim)
    out = stg.select(F.col("hs_code").alias("staging_hs_code")).join(
        side, F.col("staging_hs_code") == side["dim_hs_code"], "left")
    return out.select(F.col("dim_hs_code").alias("hs_code"), "dim_rubro")


def join_date_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each staging row's (year, month_name) with the date id from the dates dimension."""
    from tradestar.operators.dimensions import lookup_id

    stg = staging_rows(spark, base_dir)
    return lookup_id(stg.select("year", "month_name"), star.dim_dates(stg), ["year", "month_name"],
                     ["year", "month_name"], "date_id")


def materialize_view_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging published as the named view ``staging`` and read back by name."""
    from tradestar.sources.storage import materialize_view

    return materialize_view(staging_rows(spark, base_dir), "staging")


def materialize_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact stored as a Parquet table (rebuilt in full) and read back."""
    from tradestar.session import scratch_dir
    from tradestar.sources.storage import materialize_table

    return materialize_table(fact_trade_job(spark, base_dir), scratch_dir(spark, "fact-table"))


def pipeline_end_to_end_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole flow for every landed month: load, archive, rebuild, check, publish if clean."""
    from tradestar.plans import ingest
    from tradestar.session import scratch_dir

    work = scratch_dir(spark, "end-to-end")
    lines = extract_lines_table(spark, base_dir)
    loaded = ingest.load_extract_lines(lines, f"{work}/raw", f"{work}/archive", f"{work}/reports").rows
    base = raw_table(spark, base_dir)
    periods = loaded.select("load_period").distinct()
    raw = base.join(periods, "load_period", "left_anti").select(*base.columns).unionByName(
        loaded.select(*base.columns))
    report, _ = ingest.checked_publish(raw, countries_table(spark, base_dir), f"{work}/warehouse",
                                       raise_on_failure=False)
    return report


def dashboard_from_stored_star_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and publish the star once, then answer the dashboards from its stored tables alone."""
    from tradestar.plans import ingest
    from tradestar.session import scratch_dir

    warehouse, raw = scratch_dir(spark, "dashboard"), raw_table(spark, base_dir)
    ingest.build_star(raw, countries_table(spark, base_dir), f"{warehouse}/star")
    ingest.publish(spark, warehouse, f"{warehouse}/star", raw)
    return reports.dashboard_totals(ingest.open_star(spark, warehouse), regimes_table(spark, base_dir))


def tariff_code_suggestion_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A suggested tariff code, with its confidence, for each item declared without one."""
    from tradestar.plans import analytics

    return analytics.tariff_code_suggestion(staging_rows(spark, base_dir))


def misdeclared_items_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each declared item has a wrong value, learned from the items examined after clearance."""
    from tradestar.plans import misdeclaration

    raw = raw_table(spark, base_dir)
    model = misdeclaration.train_misdeclaration_model(raw, read_table(spark, base_dir, "audited_items"))
    columns = ["load_period", "aduana", "pais_origen", "unidad_medida_estadistica", "posicion", "cantidad_estadistica", "fob_dolar"]
    return misdeclaration.score_items(raw.select(*columns), model)


def brand_makers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The maker of every declared brand text, found through the spellings that a clerk traced to their maker."""
    from tradestar.operators.linkage import link_spellings

    reviews = read_table(spark, base_dir, "brand_reviews")
    declared = staging_rows(spark, base_dir).groupBy("brand").agg(F.count(F.lit(1)).alias("n_items"))
    reviewed = reviews.groupBy(F.col("marca").alias("brand"), "maker").agg(F.count(F.lit(1)).alias("n_reviews"))
    texts = declared.unionByName(reviewed, allowMissingColumns=True).na.fill(0, ["n_items", "n_reviews"])
    linked = materialize(link_spellings(texts.groupBy("brand").agg(F.sum(F.col("n_items") + F.col("n_reviews")).alias("n"), F.sum("n_items").alias("n_items"))))
    traced = reviewed.where("maker is not null").join(linked.select("brand", "entity"), "brand").groupBy("entity", "maker").agg(F.sum("n_reviews").alias("n"))
    makers = traced.groupBy("entity").agg(F.max(F.struct("n", "maker"))["maker"].alias("maker"))
    return linked.where("n_items > 0").join(makers, "entity", "left").select("brand", "entity", "maker", "n_items")


def lasting_dimension_ids_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offices, transport modes and units with ids that later months never change."""
    from tradestar.plans import lasting_ids
    from tradestar.session import scratch_dir

    store = scratch_dir(spark, "lasting-ids")
    lasting_ids.load_months(raw_table(spark, base_dir), countries_table(spark, base_dir), store)
    return lasting_ids.lasting_dimensions(spark, store)


def rolling_year_estimates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct brands and typical item values of each year up to a month, from summaries stored per month."""
    from tradestar.plans import monthly_summaries
    from tradestar.session import scratch_dir

    store = scratch_dir(spark, "monthly-summaries")
    monthly_summaries.store_months(raw_table(spark, base_dir), store)
    return monthly_summaries.rolling_year_estimates(spark, store)


def goods_search_by_relevance_job(spark: SparkSession, base_dir: str, phrase: str = "bomba de acero para motor") -> DataFrame:
    """The ten goods descriptions that match a phrase best, with their items and FOB value."""
    from tradestar.operators import goods_index
    from tradestar.session import scratch_dir

    index = scratch_dir(spark, "goods-index")
    goods_index.build_index(staging_rows(spark, base_dir), index)
    return goods_index.search(spark, index, phrase)


def publish_with_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The published fact of a star built from sound rows alone; rows that break a check are set aside."""
    from tradestar.plans import ingest, quarantine
    from tradestar.session import scratch_dir

    warehouse = scratch_dir(spark, "quarantine")
    quarantine.publish_with_quarantine(raw_table(spark, base_dir), countries_table(spark, base_dir), warehouse)
    return ingest.open_star(spark, warehouse)["fact_trade"]


def restore_from_archive_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every loaded month as CSV, then rebuild the raw table and the star from the archive alone."""
    from tradestar.plans import ingest
    from tradestar.session import scratch_dir
    from tradestar.sources.storage import write_archive

    work = scratch_dir(spark, "restore")
    write_archive(raw_table(spark, base_dir), f"{work}/archive")
    return ingest.restore_from_archive(spark, f"{work}/archive", countries_table(spark, base_dir), f"{work}/raw", f"{work}/star")["fact_trade"]


def trade_price_volume_index_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price and volume index of imports and exports for each year."""
    return reports.trade_price_volume_index(staging_rows(spark, base_dir), regimes_table(spark, base_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB) of the jobs above
_MONTH_CASE = """CASE {c} WHEN 'ENERO' THEN 1 WHEN 'FEBRERO' THEN 2 WHEN 'MARZO' THEN 3 WHEN 'ABRIL' THEN 4
  WHEN 'MAYO' THEN 5 WHEN 'JUNIO' THEN 6 WHEN 'JULIO' THEN 7 WHEN 'AGOSTO' THEN 8 WHEN 'SEPTIEMBRE' THEN 9
  WHEN 'OCTUBRE' THEN 10 WHEN 'NOVIEMBRE' THEN 11 WHEN 'DICIEMBRE' THEN 12 END"""
_RAW_COLS = ", ".join(["load_period"] + [n for n, _ in RAW_SOURCE_FIELDS])
_COUNTRY_BY_NAME = "(SELECT country_name, min(country_id) AS country_id FROM countries GROUP BY 1)"

SCAN_RAW_TABLE_SQL = f"SELECT {_RAW_COLS} FROM raw_records"
PERIOD_LABELS_SQL = """SELECT load_period, strftime(load_period, '%Y') AS year,
  ['ENERO', 'FEBRERO', 'MARZO', 'ABRIL', 'MAYO', 'JUNIO', 'JULIO', 'AGOSTO', 'SEPTIEMBRE', 'OCTUBRE', 'NOVIEMBRE',
   'DICIEMBRE'][month(load_period)] AS month_name
FROM (SELECT DISTINCT load_period FROM raw_records)"""
MONTH_NAME_TO_NUMBER_SQL = f"""SELECT mes, CAST({_MONTH_CASE.format(c='mes')} AS BIGINT) AS month_number
FROM (SELECT DISTINCT mes FROM raw_records)"""
MONTH_START_DATE_SQL = f"""SELECT anio, mes, make_date(anio, {_MONTH_CASE.format(c='mes')}, 1) AS month_start
FROM (SELECT DISTINCT anio, mes FROM raw_records)"""
STRIP_COUNTRY_PREFIX_SQL = r"""SELECT raw_value, regexp_replace(regexp_replace(raw_value, '^[A-Z]{2} - ', ''),
  '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS cleaned
FROM (SELECT pais_origen AS raw_value FROM raw_records UNION SELECT pais_procedenciadestino FROM raw_records)"""
IMPUTE_TRANSPORT_SQL = """SELECT medio_transporte, aduana, pais_origen, pais_procedenciadestino,
  COALESCE(medio_transporte, CASE
    WHEN aduana IN ('AEROP. PETTIROSSI', 'AEROPUERTO GUARANI') THEN 'AVION'
    WHEN aduana = 'CIUDAD DEL ESTE' AND (pais_origen = 'BRASIL' OR pais_procedenciadestino = 'BRASIL') THEN 'CAMION'
    WHEN aduana IN ('CAMPESTRE S.A.', 'INFANTE RIVAROLA', 'JOSE FALCON', 'MARISCAL ESTIGARRIBIA',
                    'PEDRO JUAN CABALLERO', 'PUERTO SECO BOREAL') THEN 'CAMION' END) AS transport_type
FROM (SELECT DISTINCT medio_transporte, aduana, pais_origen, pais_procedenciadestino FROM raw_records)"""
RECODE_UNIT_SQL = """SELECT unidad_medida_estadistica, CASE WHEN unidad_medida_estadistica = 'KG.BRUTO' THEN 'KILOGRAMO'
  ELSE unidad_medida_estadistica END AS measurement_name FROM (SELECT DISTINCT unidad_medida_estadistica FROM raw_records)"""
COALESCE_BRAND_SQL = """SELECT marca_item, marca_subitem, upper(coalesce(marca_item, marca_subitem)) AS brand
FROM (SELECT DISTINCT marca_item, marca_subitem FROM raw_records)"""

STAR_SCHEMA_BUILD_SQL = star.with_star_sql("SELECT * FROM fact_trade")
MATERIALIZE_TABLE_SQL = STAR_SCHEMA_BUILD_SQL
MATERIALIZE_VIEW_SQL = star.with_star_sql("SELECT * FROM staging")
PROJECT_RENAME_SQL = "SELECT " + ", ".join(
    f"{src} AS {dst}" for src, dst in STAGING_RENAMES.items()
) + " FROM raw_records"
DISTINCT_VALUES_SQL = star.with_star_sql("SELECT DISTINCT customs_name FROM staging")
DISTINCT_TUPLES_SQL = star.with_star_sql(
    f"SELECT DISTINCT year, month_name, CAST({_MONTH_CASE.format(c='month_name')} AS BIGINT) AS month_number "
    "FROM staging")
SURROGATE_KEY_SQL = star.with_star_sql("""SELECT CAST(row_number() OVER (ORDER BY hs_code ASC NULLS FIRST) AS BIGINT)
  AS hs_code_id, hs_code FROM (SELECT DISTINCT hs_code FROM staging)""")
SORT_DIMENSION_SQL = star.with_star_sql("SELECT * FROM dim_customs")
FILTER_FIRST_RANK_SQL = star.with_star_sql(f"SELECT * FROM ({star.RANK_BY_COMPLETENESS_SQL}) WHERE row_rank = 1")
JOIN_CUSTOMS_SQL = star.with_star_sql("""SELECT s.customs_name, d.customs_id FROM staging s
LEFT JOIN dim_customs d ON s.customs_name = d.customs_name""")
JOIN_TRANSPORT_SQL = star.with_star_sql("""SELECT s.transport_type, d.transport_id FROM staging s
LEFT JOIN dim_transports d ON s.transport_type = d.transport_type""")
JOIN_MEASUREMENT_SQL = star.with_star_sql("""SELECT s.measurement_name, d.measurement_id FROM staging s
LEFT JOIN dim_measurements d ON s.measurement_name = d.measurement_name""")
JOIN_ORIGIN_COUNTRY_SQL = star.with_star_sql(f"""SELECT s.country_origin, c.country_id AS country_origin_id
FROM staging s LEFT JOIN {_COUNTRY_BY_NAME} c ON s.country_origin = c.country_name""")
JOIN_COUNTERPART_COUNTRY_SQL = star.with_star_sql(f"""SELECT s.country_origin_destination,
  c.country_id AS country_origin_destination_id
FROM staging s LEFT JOIN {_COUNTRY_BY_NAME} c ON s.country_origin_destination = c.country_name""")
JOIN_REGIME_SQL = star.with_star_sql("""SELECT s.operation_id, r.operation AS regime_operation,
  r.regime AS regime_description FROM staging s LEFT JOIN customs_regimes r ON s.operation_id = r.operation_id""")
JOIN_HS_CODE_SQL = star.with_star_sql("""SELECT h.hs_code, h.rubro AS dim_rubro FROM staging s
LEFT JOIN dim_hs_code h ON s.hs_code = h.hs_code""")
JOIN_DATE_SQL = star.with_star_sql("""SELECT s.year, s.month_name, d.date_id FROM staging s
LEFT JOIN dim_dates d ON s.year = d.year AND s.month_name = d.month_name""")

CHECK_NOT_NULL_SQL = star.with_star_sql("\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {m}"
    for m, c, k, _ in DECLARED_CHECKS if k == "not_null"))
CHECK_UNIQUE_SQL = star.with_star_sql("""SELECT hs_code AS value, count(*) AS n_records FROM staging
WHERE hs_code IS NOT NULL GROUP BY 1 HAVING count(*) > 1""")
CHECK_ACCEPTED_VALUES_SQL = star.with_star_sql("""SELECT 'channel' AS column_name, channel AS value, count(*) AS n_records
FROM fact_trade WHERE channel IS NOT NULL AND channel NOT IN ('V', 'N', 'R') GROUP BY 2
UNION ALL SELECT 'usage', usage, count(*) FROM fact_trade
WHERE usage IS NOT NULL AND usage NOT IN ('NUEVO', 'USADO') GROUP BY 2""")


def _quality_report_sql() -> str:
    parts = []
    for m, c, k, values in DECLARED_CHECKS:
        if k == "not_null":
            parts.append(f"SELECT '{m}' AS model, '{c}' AS column_name, 'not_null' AS check_name, "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {m}")
        elif k == "unique":
            parts.append(f"SELECT '{m}', '{c}', 'unique', count(*) FROM (SELECT {c} FROM {m} WHERE {c} IS NOT NULL "
                         f"GROUP BY 1 HAVING count(*) > 1)")
        else:
            listed = ", ".join(f"'{v}'" for v in values)
            parts.append(f"SELECT '{m}', '{c}', 'accepted_values', count(DISTINCT {c}) FROM {m} "
                         f"WHERE {c} IS NOT NULL AND {c} NOT IN ({listed})")
    return star.with_star_sql("\nUNION ALL\n".join(parts))


QUALITY_REPORT_SQL = _quality_report_sql()

RAW_FACT_RECONCILIATION_SQL = star.with_star_sql("\nUNION ALL\n".join(
    f"""SELECT '{m}' AS measure, CAST(r AS DECIMAL(38,6)) AS raw_total, CAST(s AS DECIMAL(38,6)) AS staging_total,
  CAST(f AS DECIMAL(38,6)) AS fact_total, r IS NOT DISTINCT FROM s AND s IS NOT DISTINCT FROM f AS balanced
FROM (SELECT {ra} AS r FROM raw_records), (SELECT {sa} AS s FROM staging), (SELECT {sa} AS f FROM fact_trade)"""
    for m, ra, sa in [("rows", "count(*)", "count(*)"),
                      ("cantidad_estadistica", "sum(cantidad_estadistica)", "sum(quantity)"),
                      ("fob_dolar", "sum(fob_dolar)", "sum(usd_fob)"),
                      ("flete_dolar", "sum(flete_dolar)", "sum(usd_freight)"),
                      ("seguro_dolar", "sum(seguro_dolar)", "sum(usd_insurance)"),
                      ("imponible_dolar", "sum(imponible_dolar)", "sum(usd_totals)")]))

SINK_CSV_ARCHIVE_SQL = "SELECT " + ", ".join(
    f"nullif({n}, '') AS {n}" if t.simpleString() == "string" else n
    for n, t in RAW_SOURCE_FIELDS
) + " FROM raw_records WHERE load_period = DATE '2023-06-01'"
HEAVY_HITTER_HS_CODES_SQL = """SELECT posicion AS hs_code, count(*) / (SELECT count(*) FROM raw_records) AS est_share
FROM raw_records WHERE posicion IS NOT NULL GROUP BY 1 HAVING count(*) / (SELECT count(*) FROM raw_records) >= 0.01"""
PERIOD_MANIFEST_SQL = """SELECT CAST(d AS DATE) AS load_period,
  strftime(d, '%Y') || '/' || m || '/' || strftime(d, '%Y') || '_' || m || '.csv' AS url,
  'raw/import-export_' || strftime(d, '%Y') || '_' || m || '.csv' AS archive_path
FROM (SELECT d, ['ENERO', 'FEBRERO', 'MARZO', 'ABRIL', 'MAYO', 'JUNIO', 'JULIO', 'AGOSTO', 'SEPTIEMBRE', 'OCTUBRE',
                 'NOVIEMBRE', 'DICIEMBRE'][month(d)] AS m
      FROM generate_series((SELECT min(load_period) FROM raw_records), (SELECT max(load_period) FROM raw_records),
                           INTERVAL 1 MONTH) AS t(d))"""
FILE_LANDING_LAG_SQL = f"""SELECT file_name, period, landed_at,
  (epoch(landed_at) - epoch(CAST(period + INTERVAL 1 MONTH AS TIMESTAMP))) / 86400.0 AS lag_days,
  (epoch(landed_at) - epoch(CAST(period + INTERVAL 1 MONTH AS TIMESTAMP))) / 86400.0 > 31 AS late, n_lines
FROM (SELECT file_name, min(landed_at) AS landed_at, count(*) AS n_lines,
        make_date(CAST(regexp_extract(file_name, '_(\\d{{4}})_([A-Z]+)_', 1) AS BIGINT),
                  {_MONTH_CASE.format(c="regexp_extract(file_name, '_(\\d{4})_([A-Z]+)_', 2)")}, 1) AS period
      FROM extract_lines GROUP BY 1)"""
NORMALIZE_HEADERS_SQL = r"""SELECT file_name, CAST(i AS INTEGER) AS position, raw[i] AS header,
  regexp_replace(regexp_replace(lower(trim(bare[i])), '[^\pL\pN_\s]', '', 'g'), '\s+', '_', 'g') AS column_name
FROM (SELECT file_name, string_split(line, ',') AS raw,
        string_split(regexp_replace(line, '^\x{FEFF}', ''), ',') AS bare,
        generate_series(1, len(string_split(line, ','))) AS idx
      FROM extract_lines WHERE line_no = 1), unnest(idx) AS t(i)"""
DROP_OPTIONAL_COLUMNS_SQL = r"""SELECT file_name, list_filter(list_transform(
    string_split(regexp_replace(line, '^\x{FEFF}', ''), ','),
    lambda h: regexp_replace(regexp_replace(lower(trim(h)), '[^\pL\pN_\s]', '', 'g'), '\s+', '_', 'g')),
  lambda n: n NOT IN ('oficializacion', 'cancelacion')) AS columns
FROM extract_lines WHERE line_no = 1"""
