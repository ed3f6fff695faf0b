"""Trade reports over the star: the reads the dashboards make.

Each report is a function of DataFrames (staging rows, fact rows, lookups) returning a
DataFrame, paired with a reference SQL text (DuckDB dialect, over ``raw_records``,
``countries`` and ``customs_regimes``) stating the same result for tests.
Aggregations sum decimals (exact, order-independent) and cast to double only in the
final projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradestar.operators.quantiles import exact_median
from tradestar.plans.star import date_id, lookup_side, with_continent, with_direction, with_star_sql
from tradestar.session import bounded_broadcast

MONEY = "decimal(34,6)"


def _sum(c: str) -> F.Column:
    return F.sum(c).cast(MONEY)


def _sum0(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def _ratio(num: F.Column, den: F.Column) -> F.Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


# ---------------------------------------------------------------- trade_summary
def trade_summary(rows: DataFrame, regimes: DataFrame, countries: DataFrame, *by: str) -> DataFrame:
    """Monthly trade value by direction and continent of origin, and by further columns if given; NULL groups kept."""
    df = with_continent(with_direction(rows.drop("operation"), regimes, "operation"), countries)
    return df.groupBy(*by, "date_id", "operation", "continent").agg(
        F.count(F.lit(1)).alias("n_items"), _sum("usd_fob").alias("usd_fob"), _sum("usd_totals").alias("usd_totals"))


TRADE_SUMMARY_SQL = with_star_sql("""
SELECT f.date_id, r.operation, c.continent, count(*) AS n_items, sum(f.usd_fob) AS usd_fob,
  sum(f.usd_totals) AS usd_totals
FROM fact_trade f
LEFT JOIN customs_regimes r ON f.operation_id = r.operation_id
LEFT JOIN countries c ON f.country_origin_id = c.country_id
GROUP BY 1, 2, 3""")


# ---------------------------------------------------------------- monthly_trade_by_counterpart
def monthly_trade_by_counterpart(rows: DataFrame, regimes: DataFrame, countries: DataFrame) -> DataFrame:
    """Monthly value and items by direction and counterpart country."""
    agg = with_direction(rows, regimes).groupBy("date_id", "direction", "country_origin_destination_id").agg(
        F.count(F.lit(1)).alias("n_items"), _sum("usd_fob").alias("usd_fob"), _sum("usd_totals").alias("usd_totals"))
    names = lookup_side(countries.groupBy("country_id").agg(F.min("country_name").alias("country_name")))
    out = agg.join(names, agg["country_origin_destination_id"] == names["country_id"], "left")
    return out.select("date_id", "direction", "country_origin_destination_id", "country_name", "n_items",
                      "usd_fob", "usd_totals")


MONTHLY_TRADE_BY_COUNTERPART_SQL = with_star_sql("""
SELECT f.date_id, r.operation AS direction, f.country_origin_destination_id, c.country_name,
  count(*) AS n_items, sum(f.usd_fob) AS usd_fob, sum(f.usd_totals) AS usd_totals
FROM fact_trade f
LEFT JOIN customs_regimes r ON f.operation_id = r.operation_id
LEFT JOIN countries c ON f.country_origin_destination_id = c.country_id
GROUP BY 1, 2, 3, 4""")


# ---------------------------------------------------------------- trade_balance_by_country
def trade_balance_by_country(rows: DataFrame, regimes: DataFrame) -> DataFrame:
    """Yearly exports, imports and balance (FOB) per counterpart country."""
    df = with_direction(rows, regimes).where(
        F.col("date_id").isNotNull() & F.col("country_origin_destination_id").isNotNull()
        & F.col("direction").isin("EXPORTACION", "IMPORTACION"))
    agg = df.groupBy(F.year("date_id").alias("year"), F.col("country_origin_destination_id").alias("country_id")).agg(
        _sum0(F.when(F.col("direction") == "EXPORTACION", F.col("usd_fob"))).alias("exports_fob"),
        _sum0(F.when(F.col("direction") == "IMPORTACION", F.col("usd_fob"))).alias("imports_fob"))
    return agg.withColumn("balance", (F.col("exports_fob") - F.col("imports_fob")).cast("decimal(35,6)"))


TRADE_BALANCE_BY_COUNTRY_SQL = with_star_sql("""
SELECT CAST(year(f.date_id) AS INTEGER) AS year, f.country_origin_destination_id AS country_id,
  coalesce(sum(CASE WHEN r.operation = 'EXPORTACION' THEN f.usd_fob END), 0) AS exports_fob,
  coalesce(sum(CASE WHEN r.operation = 'IMPORTACION' THEN f.usd_fob END), 0) AS imports_fob,
  coalesce(sum(CASE WHEN r.operation = 'EXPORTACION' THEN f.usd_fob END), 0)
    - coalesce(sum(CASE WHEN r.operation = 'IMPORTACION' THEN f.usd_fob END), 0) AS balance
FROM fact_trade f JOIN customs_regimes r ON f.operation_id = r.operation_id
WHERE f.date_id IS NOT NULL AND f.country_origin_destination_id IS NOT NULL
  AND r.operation IN ('EXPORTACION', 'IMPORTACION')
GROUP BY 1, 2""")


# ---------------------------------------------------------------- top_hs_codes_by_month
def top_hs_codes_by_month(rows: DataFrame, k: int = 10) -> DataFrame:
    """The k tariff codes with the highest FOB value in each month (ties by code)."""
    agg = (rows.where(F.col("date_id").isNotNull() & F.col("hs_code").isNotNull())
           .groupBy("date_id", "hs_code").agg(_sum("usd_fob").alias("usd_fob"), F.count(F.lit(1)).alias("n_items"))
           .where(F.col("usd_fob").isNotNull()))
    w = Window.partitionBy("date_id").orderBy(F.col("usd_fob").desc(), F.col("hs_code").asc())
    return (agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("date_id", "rank", "hs_code", "usd_fob", "n_items"))


TOP_HS_CODES_BY_MONTH_SQL = with_star_sql("""
SELECT date_id, CAST(rank AS INTEGER) AS rank, hs_code, usd_fob, n_items FROM (
  SELECT date_id, hs_code, usd_fob, n_items,
    row_number() OVER (PARTITION BY date_id ORDER BY usd_fob DESC, hs_code ASC) AS rank
  FROM (SELECT date_id, hs_code, sum(usd_fob) AS usd_fob, count(*) AS n_items FROM fact_trade
        WHERE date_id IS NOT NULL AND hs_code IS NOT NULL GROUP BY 1, 2)
  WHERE usd_fob IS NOT NULL)
WHERE rank <= 10""")


# ---------------------------------------------------------------- hs_chapter_yoy_growth
def hs_chapter_yoy_growth(rows: DataFrame) -> DataFrame:
    """Year-over-year change of FOB value per tariff chapter (first two code characters)."""
    agg = (rows.where(F.col("date_id").isNotNull() & F.col("hs_code").isNotNull())
           .groupBy(F.substring("hs_code", 1, 2).alias("chapter"), F.year("date_id").alias("year"))
           .agg(_sum0("usd_fob").alias("usd_fob")))
    w = Window.partitionBy("chapter").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("usd_fob").over(w)).cast(MONEY)
    out = agg.withColumn("prev_usd_fob", prev)
    return out.withColumn("growth", _ratio(F.col("usd_fob") - F.col("prev_usd_fob"), F.col("prev_usd_fob")))


HS_CHAPTER_YOY_GROWTH_SQL = with_star_sql("""
, g AS (SELECT substr(hs_code, 1, 2) AS chapter, CAST(year(date_id) AS INTEGER) AS year,
          coalesce(sum(usd_fob), 0) AS usd_fob
        FROM fact_trade WHERE date_id IS NOT NULL AND hs_code IS NOT NULL GROUP BY 1, 2)
SELECT a.chapter, a.year, a.usd_fob, b.usd_fob AS prev_usd_fob,
  CASE WHEN b.usd_fob <> 0 THEN (CAST(a.usd_fob AS DOUBLE) - CAST(b.usd_fob AS DOUBLE)) / CAST(b.usd_fob AS DOUBLE)
  END AS growth
FROM g a LEFT JOIN g b ON a.chapter = b.chapter AND b.year = a.year - 1""")


# ---------------------------------------------------------------- rolling_12_month_value / year_to_date_value
def _monthly_by_direction(rows: DataFrame, regimes: DataFrame) -> DataFrame:
    return (with_direction(rows, regimes).where(F.col("date_id").isNotNull())
            .groupBy("direction", "date_id")
            .agg(_sum("usd_fob").alias("fob"), F.count(F.lit(1)).alias("n")))


def rolling_12_month_value(rows: DataFrame, regimes: DataFrame) -> DataFrame:
    """Trailing twelve-month FOB value per direction; months without rows count 0."""
    m = _monthly_by_direction(rows, regimes).withColumn(
        "midx", F.year("date_id") * 12 + F.month("date_id"))
    w = Window.partitionBy("direction").orderBy("midx").rangeBetween(-11, 0)
    return m.select("direction", "date_id",
                    F.coalesce(F.col("fob"), F.lit(0)).cast(MONEY).alias("usd_fob_month"),
                    F.coalesce(F.sum("fob").over(w), F.lit(0)).cast(MONEY).alias("usd_fob_12m"))


ROLLING_12_MONTH_VALUE_SQL = with_star_sql("""
, m AS (SELECT r.operation AS direction, f.date_id, coalesce(sum(f.usd_fob), 0) AS fob
        FROM fact_trade f LEFT JOIN customs_regimes r ON f.operation_id = r.operation_id
        WHERE f.date_id IS NOT NULL GROUP BY 1, 2)
SELECT a.direction, a.date_id, a.fob AS usd_fob_month, sum(b.fob) AS usd_fob_12m
FROM m a JOIN m b ON a.direction IS NOT DISTINCT FROM b.direction
  AND b.date_id > a.date_id - INTERVAL 12 MONTH AND b.date_id <= a.date_id
GROUP BY 1, 2, 3""")


def year_to_date_value(rows: DataFrame, regimes: DataFrame) -> DataFrame:
    """Cumulative FOB value and items from January to each month, per direction and year."""
    m = _monthly_by_direction(rows, regimes)
    w = (Window.partitionBy("direction", F.year("date_id")).orderBy("date_id")
         .rowsBetween(Window.unboundedPreceding, 0))
    return m.select("direction", "date_id", F.sum("fob").over(w).cast(MONEY).alias("usd_fob_ytd"),
                    F.sum("n").over(w).cast("bigint").alias("n_items_ytd"))


YEAR_TO_DATE_VALUE_SQL = with_star_sql("""
, m AS (SELECT r.operation AS direction, f.date_id, sum(f.usd_fob) AS fob, count(*) AS n
        FROM fact_trade f LEFT JOIN customs_regimes r ON f.operation_id = r.operation_id
        WHERE f.date_id IS NOT NULL GROUP BY 1, 2)
SELECT a.direction, a.date_id, sum(b.fob) AS usd_fob_ytd, CAST(sum(b.n) AS BIGINT) AS n_items_ytd
FROM m a JOIN m b ON a.direction IS NOT DISTINCT FROM b.direction
  AND year(b.date_id) = year(a.date_id) AND b.date_id <= a.date_id
GROUP BY 1, 2""")


# ---------------------------------------------------------------- office_monthly_activity
def office_monthly_activity(rows: DataFrame) -> DataFrame:
    """Per office and month: items, distinct codes, FOB value and red-channel share."""
    return rows.groupBy("customs_name", "date_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.countDistinct("hs_code").alias("n_hs_codes"),
        _sum("usd_fob").alias("usd_fob"),
        (F.count_if(F.col("channel") == "R") / F.count(F.lit(1))).cast("double").alias("red_share"),
    )


OFFICE_MONTHLY_ACTIVITY_SQL = with_star_sql("""
SELECT s.customs_name, d.date_id, count(*) AS n_items, count(DISTINCT s.hs_code) AS n_hs_codes,
  sum(s.usd_fob) AS usd_fob, CAST(count(*) FILTER (WHERE s.channel = 'R') AS DOUBLE) / count(*) AS red_share
FROM staging s LEFT JOIN dim_dates d ON s.year = d.year AND s.month_name = d.month_name
GROUP BY 1, 2""")


# ---------------------------------------------------------------- channel_mix_by_office
def channel_mix_by_office(stg: DataFrame) -> DataFrame:
    """Counts of channels V, N, R, other values and NULL per office."""
    ch = F.col("channel")
    return stg.groupBy("customs_name").agg(
        F.count_if(ch == "V").alias("n_v"), F.count_if(ch == "N").alias("n_n"), F.count_if(ch == "R").alias("n_r"),
        F.count_if(ch.isNotNull() & ~ch.isin("V", "N", "R")).alias("n_other"),
        F.count_if(ch.isNull()).alias("n_null"))


CHANNEL_MIX_BY_OFFICE_SQL = with_star_sql("""
SELECT customs_name, count(*) FILTER (WHERE channel = 'V') AS n_v, count(*) FILTER (WHERE channel = 'N') AS n_n,
  count(*) FILTER (WHERE channel = 'R') AS n_r, count(*) FILTER (WHERE channel NOT IN ('V', 'N', 'R')) AS n_other,
  count(*) FILTER (WHERE channel IS NULL) AS n_null
FROM staging GROUP BY 1""")


# ---------------------------------------------------------------- brand_share_by_hs_code
def brand_share_by_hs_code(stg: DataFrame, k: int = 3) -> DataFrame:
    """The k brands with the largest FOB value per code and their share of the code's value."""
    base = stg.where(F.col("hs_code").isNotNull() & F.col("usd_fob").isNotNull())
    code = base.groupBy("hs_code").agg(_sum("usd_fob").alias("code_fob"))
    brands = (base.where(F.col("brand").isNotNull() & (F.col("brand") != ""))
              .groupBy("hs_code", "brand").agg(_sum("usd_fob").alias("brand_fob")))
    w = Window.partitionBy("hs_code").orderBy(F.col("brand_fob").desc(), F.col("brand").asc())
    top = brands.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return (top.join(code, "hs_code")
            .select("hs_code", "rank", "brand", "brand_fob",
                    _ratio(F.col("brand_fob"), F.col("code_fob")).alias("share")))


BRAND_SHARE_BY_HS_CODE_SQL = with_star_sql("""
, base AS (SELECT * FROM staging WHERE hs_code IS NOT NULL AND usd_fob IS NOT NULL)
, code AS (SELECT hs_code, sum(usd_fob) AS code_fob FROM base GROUP BY 1)
, b AS (SELECT hs_code, brand, sum(usd_fob) AS brand_fob FROM base
        WHERE brand IS NOT NULL AND brand <> '' GROUP BY 1, 2)
SELECT b.hs_code, CAST(rank AS INTEGER) AS rank, brand, brand_fob,
  CASE WHEN code_fob <> 0 THEN CAST(brand_fob AS DOUBLE) / CAST(code_fob AS DOUBLE) END AS share
FROM (SELECT *, row_number() OVER (PARTITION BY hs_code ORDER BY brand_fob DESC, brand ASC) AS rank FROM b) b
JOIN code c ON b.hs_code = c.hs_code WHERE rank <= 3""")


# ---------------------------------------------------------------- trade_rollup_cube
def trade_rollup_cube(rows: DataFrame, regimes: DataFrame, countries: DataFrame) -> DataFrame:
    """FOB value and items by year, direction and continent with every subtotal level."""
    df = with_continent(with_direction(rows, regimes), countries).withColumn("year", F.year("date_id"))
    agg = df.rollup("year", "direction", "continent").agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("n_items"), _sum("usd_fob").alias("usd_fob"))
    level = (F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2).when(F.col("gid") == 3, 1).otherwise(0))
    return agg.select(level.cast("int").alias("level"), "year", "direction", "continent", "n_items", "usd_fob")


TRADE_ROLLUP_CUBE_SQL = with_star_sql("""
, x AS (SELECT CAST(year(f.date_id) AS INTEGER) AS year, r.operation AS direction, c.continent, f.usd_fob
        FROM fact_trade f LEFT JOIN customs_regimes r ON f.operation_id = r.operation_id
        LEFT JOIN countries c ON f.country_origin_id = c.country_id)
SELECT 3 AS level, year, direction, continent, count(*) AS n_items, sum(usd_fob) AS usd_fob FROM x GROUP BY 2, 3, 4
UNION ALL SELECT 2, year, direction, NULL, count(*), sum(usd_fob) FROM x GROUP BY 2, 3
UNION ALL SELECT 1, year, NULL, NULL, count(*), sum(usd_fob) FROM x GROUP BY 2
UNION ALL SELECT 0, NULL, NULL, NULL, count(*), sum(usd_fob) FROM x""")


# ---------------------------------------------------------------- agreement_usage
def agreement_usage(rows: DataFrame, regimes: DataFrame) -> DataFrame:
    """Share of each (year, direction)'s FOB value declared under each agreement."""
    agg = (with_direction(rows, regimes).where(F.col("date_id").isNotNull())
           .groupBy(F.year("date_id").alias("year"), "direction", "acuerdo").agg(_sum0("usd_fob").alias("usd_fob")))
    total = F.sum("usd_fob").over(Window.partitionBy("year", "direction"))
    return agg.withColumn("share", _ratio(F.col("usd_fob"), total))


AGREEMENT_USAGE_SQL = with_star_sql("""
, a AS (SELECT CAST(year(f.date_id) AS INTEGER) AS year, r.operation AS direction, f.acuerdo,
          coalesce(sum(f.usd_fob), 0) AS usd_fob
        FROM fact_trade f LEFT JOIN customs_regimes r ON f.operation_id = r.operation_id
        WHERE f.date_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT year, direction, acuerdo, usd_fob,
  CASE WHEN sum(usd_fob) OVER (PARTITION BY year, direction) <> 0
    THEN CAST(usd_fob AS DOUBLE) / CAST(sum(usd_fob) OVER (PARTITION BY year, direction) AS DOUBLE) END AS share
FROM a""")


# ---------------------------------------------------------------- unit values
def unit_values(stg: DataFrame) -> DataFrame:
    """Staging rows usable for unit values, with ``unit_value = usd_fob / quantity`` as a double."""
    return (stg.where(F.col("hs_code").isNotNull() & F.col("measurement_name").isNotNull()
                      & F.col("usd_fob").isNotNull() & (F.col("quantity") > 0))
            .withColumn("unit_value", F.col("usd_fob").cast("double") / F.col("quantity").cast("double")))


def unit_value_by_hs_code(stg: DataFrame) -> DataFrame:
    """Exact median, min and max unit value per tariff code and unit."""
    med = exact_median(unit_values(stg), ["hs_code", "measurement_name"], "unit_value")
    return med.select("hs_code", "measurement_name", F.col("n").alias("n_items"),
                      F.col("median").alias("median_unit_value"), F.col("min_value").alias("min_unit_value"),
                      F.col("max_value").alias("max_unit_value"))


_UNIT_VALUES_SQL = """SELECT *, CAST(usd_fob AS DOUBLE) / CAST(quantity AS DOUBLE) AS unit_value FROM staging
  WHERE hs_code IS NOT NULL AND measurement_name IS NOT NULL AND usd_fob IS NOT NULL AND quantity > 0"""

UNIT_VALUE_BY_HS_CODE_SQL = with_star_sql(f"""
SELECT hs_code, measurement_name, count(*) AS n_items, median(unit_value) AS median_unit_value,
  min(unit_value) AS min_unit_value, max(unit_value) AS max_unit_value
FROM ({_UNIT_VALUES_SQL}) GROUP BY 1, 2""")


def unit_value_outliers(stg: DataFrame, factor: float = 10.0, min_items: int = 5) -> DataFrame:
    """Items whose unit value is over ``factor`` times above or below their group median."""
    uv = unit_values(stg)
    med = (exact_median(uv, ["hs_code", "measurement_name"], "unit_value")
           .where((F.col("n") >= min_items) & (F.col("median") > 0))
           .select("hs_code", "measurement_name", F.col("median").alias("group_median")))
    joined = uv.join(bounded_broadcast(med), ["hs_code", "measurement_name"], "inner")
    out = joined.where((F.col("unit_value") > factor * F.col("group_median"))
                       | (F.col("unit_value") < F.col("group_median") / factor))
    return out.select("hs_code", "measurement_name", "year", "month_name", "customs_name", "quantity", "usd_fob",
                      "unit_value", "group_median", (F.col("unit_value") / F.col("group_median")).alias("ratio"))


UNIT_VALUE_OUTLIERS_SQL = with_star_sql(f"""
, u AS ({_UNIT_VALUES_SQL})
, g AS (SELECT hs_code, measurement_name, median(unit_value) AS group_median FROM u GROUP BY 1, 2
        HAVING count(*) >= 5 AND median(unit_value) > 0)
SELECT u.hs_code, u.measurement_name, u.year, u.month_name, u.customs_name, u.quantity, u.usd_fob, u.unit_value,
  g.group_median, u.unit_value / g.group_median AS ratio
FROM u JOIN g ON u.hs_code = g.hs_code AND u.measurement_name = g.measurement_name
WHERE u.unit_value > 10 * g.group_median OR u.unit_value < g.group_median / 10""")


# ---------------------------------------------------------------- freight_share_by_transport
def freight_share_by_transport(stg: DataFrame) -> DataFrame:
    """Freight and insurance as shares of FOB value per imputed transport mode."""
    base = stg.where(F.col("usd_fob").isNotNull() & F.col("usd_freight").isNotNull()
                     & F.col("usd_insurance").isNotNull())
    agg = base.groupBy("transport_type").agg(
        F.count(F.lit(1)).alias("n_items"), _sum("usd_fob").alias("usd_fob"), _sum("usd_freight").alias("usd_freight"),
        _sum("usd_insurance").alias("usd_insurance"))
    return agg.select("*", _ratio(F.col("usd_freight"), F.col("usd_fob")).alias("freight_share"),
                      _ratio(F.col("usd_insurance"), F.col("usd_fob")).alias("insurance_share"))


FREIGHT_SHARE_BY_TRANSPORT_SQL = with_star_sql("""
SELECT transport_type, count(*) AS n_items, sum(usd_fob) AS usd_fob, sum(usd_freight) AS usd_freight,
  sum(usd_insurance) AS usd_insurance,
  CASE WHEN sum(usd_fob) <> 0 THEN CAST(sum(usd_freight) AS DOUBLE) / CAST(sum(usd_fob) AS DOUBLE) END
    AS freight_share,
  CASE WHEN sum(usd_fob) <> 0 THEN CAST(sum(usd_insurance) AS DOUBLE) / CAST(sum(usd_fob) AS DOUBLE) END
    AS insurance_share
FROM staging WHERE usd_fob IS NOT NULL AND usd_freight IS NOT NULL AND usd_insurance IS NOT NULL GROUP BY 1""")


# ---------------------------------------------------------------- new_hs_codes_by_month
def new_hs_codes_by_month(rows: DataFrame) -> DataFrame:
    """First month, first-month value, active months and last month of each tariff code."""
    monthly = (rows.where(F.col("hs_code").isNotNull() & F.col("date_id").isNotNull())
               .groupBy("hs_code", "date_id").agg(_sum("usd_fob").alias("fob")))
    return monthly.groupBy("hs_code").agg(
        F.min("date_id").alias("first_date_id"),
        F.min(F.struct("date_id", "fob"))["fob"].cast(MONEY).alias("first_month_fob"),
        F.count(F.lit(1)).alias("n_months"),
        F.max("date_id").alias("last_date_id"))


NEW_HS_CODES_BY_MONTH_SQL = with_star_sql("""
, m AS (SELECT hs_code, date_id, sum(usd_fob) AS fob FROM fact_trade
        WHERE hs_code IS NOT NULL AND date_id IS NOT NULL GROUP BY 1, 2)
SELECT a.hs_code, a.first_date_id, m.fob AS first_month_fob, a.n_months, a.last_date_id
FROM (SELECT hs_code, min(date_id) AS first_date_id, count(*) AS n_months, max(date_id) AS last_date_id
      FROM m GROUP BY 1) a
JOIN m ON m.hs_code = a.hs_code AND m.date_id = a.first_date_id""")


# ---------------------------------------------------------------- origin_concentration
def origin_concentration(rows: DataFrame, regimes: DataFrame) -> DataFrame:
    """Herfindahl index of each chapter's imports over countries of origin, per year."""
    df = with_direction(rows, regimes).where(
        (F.col("direction") == "IMPORTACION") & F.col("date_id").isNotNull() & F.col("hs_code").isNotNull()
        & (F.col("usd_fob") > 0))
    per_origin = df.groupBy(F.year("date_id").alias("year"), F.substring("hs_code", 1, 2).alias("chapter"),
                            "country_origin_id").agg(F.sum("usd_fob").alias("o"))
    total = F.sum("o").over(Window.partitionBy("year", "chapter"))
    shares = per_origin.withColumn("share", F.col("o").cast("double") / total.cast("double"))
    return shares.groupBy("year", "chapter").agg(
        F.sum("o").cast(MONEY).alias("total_fob"), F.count(F.lit(1)).alias("n_origins"),
        F.sum(F.col("share") * F.col("share")).alias("hhi"))


ORIGIN_CONCENTRATION_SQL = with_star_sql("""
, o AS (SELECT CAST(year(f.date_id) AS INTEGER) AS year, substr(f.hs_code, 1, 2) AS chapter, f.country_origin_id,
          sum(f.usd_fob) AS o
        FROM fact_trade f JOIN customs_regimes r ON f.operation_id = r.operation_id
        WHERE r.operation = 'IMPORTACION' AND f.date_id IS NOT NULL AND f.hs_code IS NOT NULL AND f.usd_fob > 0
        GROUP BY 1, 2, 3)
, t AS (SELECT year, chapter, sum(o) AS total_fob, count(*) AS n_origins FROM o GROUP BY 1, 2)
SELECT t.year, t.chapter, t.total_fob, t.n_origins,
  sum((CAST(o.o AS DOUBLE) / CAST(t.total_fob AS DOUBLE)) * (CAST(o.o AS DOUBLE) / CAST(t.total_fob AS DOUBLE))) AS hhi
FROM t JOIN o ON t.year = o.year AND t.chapter = o.chapter GROUP BY 1, 2, 3, 4""")


# ---------------------------------------------------------------- hs_code_description_conflicts
def hs_code_description_conflicts(stg: DataFrame) -> DataFrame:
    """Tariff codes whose rows disagree on sector, chapter or heading description."""
    tuples = (stg.where(F.col("hs_code").isNotNull())
              .groupBy("hs_code", "rubro", "desc_capitulo", "desc_partida").agg(F.count(F.lit(1)).alias("n")))
    agg = tuples.groupBy("hs_code").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.countDistinct(F.when(F.col("rubro") != "NT", F.col("rubro"))).alias("n_rubros"),
        F.countDistinct("desc_capitulo").alias("n_capitulos"),
        F.countDistinct("desc_partida").alias("n_partidas"))
    return agg.where((F.col("n_rubros") > 1) | (F.col("n_capitulos") > 1) | (F.col("n_partidas") > 1))


HS_CODE_DESCRIPTION_CONFLICTS_SQL = with_star_sql("""
SELECT hs_code, count(*) AS n_rows, count(DISTINCT CASE WHEN rubro <> 'NT' THEN rubro END) AS n_rubros,
  count(DISTINCT desc_capitulo) AS n_capitulos, count(DISTINCT desc_partida) AS n_partidas
FROM staging WHERE hs_code IS NOT NULL GROUP BY 1
HAVING count(DISTINCT CASE WHEN rubro <> 'NT' THEN rubro END) > 1 OR count(DISTINCT desc_capitulo) > 1
  OR count(DISTINCT desc_partida) > 1""")


# ---------------------------------------------------------------- brand_normalized_totals
def normalized_brand(c: str = "brand") -> F.Column:
    """Brand upper-cased, trimmed of Unicode white space, inner white-space runs as one space."""
    from tradestar.functions.cleaning import unicode_trim

    return F.regexp_replace(unicode_trim(F.upper(F.col(c))), r"\p{IsWhite_Space}+", " ")


def brand_normalized_totals(stg: DataFrame) -> DataFrame:
    """Trade value per brand after folding case and white space, with its spelling count."""
    per_spelling = (stg.where(F.col("brand").isNotNull())
                    .groupBy("brand").agg(F.count(F.lit(1)).alias("n"), F.sum("usd_fob").alias("fob"))
                    .withColumn("norm_brand", normalized_brand()).where(F.col("norm_brand") != ""))
    return per_spelling.groupBy("norm_brand").agg(
        F.count(F.lit(1)).alias("n_variants"), F.sum("n").cast("bigint").alias("n_items"),
        F.sum("fob").cast(MONEY).alias("usd_fob"))


_WS = r"[\s\x{0B}\x{85}\pZ]"
BRAND_NORMALIZED_TOTALS_SQL = with_star_sql(f"""
, b AS (SELECT brand, usd_fob, regexp_replace(regexp_replace(upper(brand), '^{_WS}+|{_WS}+$', '', 'g'),
          '{_WS}+', ' ', 'g') AS norm_brand FROM staging WHERE brand IS NOT NULL)
SELECT norm_brand, count(DISTINCT brand) AS n_variants, count(*) AS n_items, sum(usd_fob) AS usd_fob
FROM b WHERE norm_brand <> '' GROUP BY 1""")


# ---------------------------------------------------------------- merchandise_term_search
def word_match(text: str, term: str) -> F.Column:
    """True when some word (maximal run of Unicode letters and digits) of ``text`` equals ``term``, any case."""
    pattern = r"(?<![\p{L}\p{Nd}])\Q" + term.upper() + r"\E(?![\p{L}\p{Nd}])"
    return F.upper(F.col(text)).rlike(pattern)


def merchandise_term_search(stg: DataFrame, term: str = "MOTOR") -> DataFrame:
    """Items and FOB value per tariff code of goods whose description contains the word ``term``."""
    return (stg.where(word_match("merchandise", term)).groupBy("hs_code")
            .agg(F.count(F.lit(1)).alias("n_items"), _sum("usd_fob").alias("usd_fob")))


MERCHANDISE_TERM_SEARCH_SQL = with_star_sql("""
SELECT hs_code, count(*) AS n_items, sum(usd_fob) AS usd_fob FROM staging
WHERE regexp_matches(upper(merchandise), '(^|[^\\pL\\p{Nd}])MOTOR([^\\pL\\p{Nd}]|$)') GROUP BY 1""")


# ---------------------------------------------------------------- dashboard_from_stored_star
def dashboard_totals(models: dict[str, DataFrame], regimes: DataFrame) -> DataFrame:
    """Monthly totals by direction, office, transport mode and sector, from the stored star; NULL groups kept."""
    rows = with_direction(models["fact_trade"], regimes)
    for model, key, name in (("dim_customs", "customs_id", "customs_name"), ("dim_transports", "transport_id", "transport_type"),
                             ("dim_hs_code", "hs_code", "rubro")):
        rows = rows.join(lookup_side(models[model].select(key, name)), key, "left")
    amounts = ("usd_fob", "usd_freight", "usd_insurance", "usd_totals")
    return rows.groupBy("date_id", "direction", "customs_name", "transport_type", "rubro").agg(
        F.count(F.lit(1)).alias("n_items"), *[_sum(c).alias(c) for c in amounts])


DASHBOARD_FROM_STORED_STAR_SQL = with_star_sql("""
SELECT f.date_id, r.operation AS direction, c.customs_name, t.transport_type, h.rubro, count(*) AS n_items,
  sum(f.usd_fob) AS usd_fob, sum(f.usd_freight) AS usd_freight, sum(f.usd_insurance) AS usd_insurance,
  sum(f.usd_totals) AS usd_totals
FROM fact_trade f
LEFT JOIN customs_regimes r ON f.operation_id = r.operation_id
LEFT JOIN dim_customs c ON f.customs_id = c.customs_id
LEFT JOIN dim_transports t ON f.transport_id = t.transport_id
LEFT JOIN dim_hs_code h ON f.hs_code = h.hs_code
GROUP BY 1, 2, 3, 4, 5""")


# ---------------------------------------------------------------- trade_price_volume_index
def trade_price_volume_index(stg: DataFrame, regimes: DataFrame) -> DataFrame:
    """Each year's change in import and export value, split into a price and a volume part.

    A good is a tariff code and unit.  Goods traded this year and the year before are matched;
    their unit values give the Fisher price index, and the rest of the change is volume.
    """
    rows = with_direction(stg.withColumn("year", F.year(date_id(stg))), regimes).where(
        "hs_code is not null and measurement_name is not null and usd_fob > 0 and quantity > 0 and year is not null "
        "and direction in ('IMPORTACION', 'EXPORTACION')")
    good = ["direction", "hs_code", "measurement_name"]
    yearly = rows.groupBy(*good, "year").agg(F.sum("usd_fob").alias("value"), F.sum("quantity").alias("quantity"))
    v, q = F.col("value").cast("double"), F.col("quantity").cast("double")
    by_year = Window.partitionBy(*good).orderBy("year")
    matched = F.lag("year").over(by_year) == F.col("year") - 1
    pairs = yearly.select("direction", "year", "value", v.alias("v1"), q.alias("q1"),
                          F.when(matched, F.lag(v).over(by_year)).alias("v0"), F.when(matched, F.lag(q).over(by_year)).alias("q0"))
    v0, v1 = F.sum("v0"), F.sum(F.when(F.col("v0").isNotNull(), F.col("v1")))
    price = F.sqrt(F.sum(F.expr("v1 / q1 * q0")) / v0 * (v1 / F.sum(F.expr("v0 / q0 * q1"))))
    return pairs.groupBy("direction", "year").agg(
        _sum("value").alias("usd_fob"), price.alias("price_index"), (v1 / v0 / price).alias("volume_index"),
        F.coalesce(v1 / F.sum("v1"), F.lit(0.0)).alias("coverage"))


_YEARLY_GOODS = """(SELECT r.operation AS direction, year(f.date_id) AS year, f.hs_code, f.measurement_id,
    sum(f.usd_fob) AS v, sum(f.quantity) AS q
  FROM fact_trade f JOIN customs_regimes r ON f.operation_id = r.operation_id
  JOIN dim_measurements m ON f.measurement_id = m.measurement_id
  WHERE f.hs_code IS NOT NULL AND m.measurement_name IS NOT NULL AND f.usd_fob > 0 AND f.quantity > 0
    AND f.date_id IS NOT NULL AND r.operation IN ('IMPORTACION', 'EXPORTACION')
  GROUP BY 1, 2, 3, 4)"""
TRADE_PRICE_VOLUME_INDEX_SQL = with_star_sql(f"""
SELECT direction, year, usd_fob, price_index, v1 / v0 / price_index AS volume_index, coalesce(v1 / usd_fob, 0) AS coverage
FROM (
  SELECT a.direction, a.year, sum(a.v) AS usd_fob, sum(b.v)::DOUBLE AS v0, (sum(a.v) FILTER (b.v IS NOT NULL))::DOUBLE AS v1,
    sqrt(sum(a.v::DOUBLE / a.q::DOUBLE * b.q::DOUBLE) / sum(b.v)::DOUBLE
      * (sum(a.v) FILTER (b.v IS NOT NULL))::DOUBLE / sum(b.v::DOUBLE / b.q::DOUBLE * a.q::DOUBLE)) AS price_index
  FROM {_YEARLY_GOODS} a LEFT JOIN {_YEARLY_GOODS} b
    ON a.direction = b.direction AND a.hs_code = b.hs_code AND a.measurement_id = b.measurement_id AND a.year = b.year + 1
  GROUP BY 1, 2)""")
