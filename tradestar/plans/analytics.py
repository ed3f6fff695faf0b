"""Approximate, graph and learned analytics over the star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradestar.functions.cleaning import impute_transport, recode_unit, strip_country_prefix
from tradestar.operators import models, sketches
from tradestar.operators.entity import resolve_brands
from tradestar.operators.graph import pagerank
from tradestar.plans.reports import unit_values
from tradestar.plans.star import date_id, with_direction
from tradestar.session import bounded_broadcast, materialize


def approx_distinct_brands_by_month(stg: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct brands per month (HyperLogLog++), with the exact row count."""
    df = stg.withColumn("date_id", date_id(stg)).where(
        F.col("date_id").isNotNull() & F.col("brand").isNotNull() & (F.col("brand") != ""))
    return sketches.approx_distinct(df, ["date_id"], "brand", rsd).select(
        "date_id", F.col("approx_distinct").alias("approx_brands"), F.col("n").alias("n_items"))


def approx_unit_value_quantiles(stg: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of unit value per code and unit."""
    q = sketches.approx_quantiles(unit_values(stg), ["hs_code", "measurement_name"], "unit_value",
                                  [0.5, 0.9, 0.99], accuracy)
    return q.select("hs_code", "measurement_name", F.col("n").alias("n_items"), F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def heavy_hitter_hs_codes(stg: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Tariff codes holding at least ``min_share`` of all items."""
    return sketches.heavy_hitters(stg.select("hs_code"), "hs_code", min_share)


def trade_partner_rank(rows: DataFrame) -> DataFrame:
    """PageRank of countries in the origin -> counterpart flow graph weighted by FOB value."""
    edges = rows.where(F.col("country_origin_id").isNotNull() & F.col("country_origin_destination_id").isNotNull()
                       & (F.col("country_origin_id") != F.col("country_origin_destination_id"))
                       & (F.col("usd_fob") > 0))
    edges = edges.groupBy(F.col("country_origin_id").alias("src"),
                          F.col("country_origin_destination_id").alias("dst")).agg(F.sum("usd_fob").alias("weight"))
    return pagerank(edges).select(F.col("node").cast("bigint").alias("country_id"), "rank")


def brand_entity_resolution(stg: DataFrame) -> DataFrame:
    """Brand spellings grouped into maker entities."""
    return resolve_brands(stg)


def mode_features(raw: DataFrame) -> DataFrame:
    """Transport-mode features and labels of raw rows, cleaned as staging cleans them.

    ``row_hash`` is taken over the whole raw row, for splits that don't depend on features or label alone.
    """
    return raw.select(
        F.xxhash64(*raw.columns).alias("row_hash"),
        F.col("aduana").alias("customs_name"),
        strip_country_prefix("pais_origen").alias("country_origin"),
        strip_country_prefix("pais_procedenciadestino").alias("country_origin_destination"),
        recode_unit("unidad_medida_estadistica").alias("measurement_name"),
        F.substring("posicion", 1, 2).alias("chapter"),
        F.col("medio_transporte").alias("label"),
        impute_transport("medio_transporte", "aduana", "pais_origen", "pais_procedenciadestino").alias("imputed"))


def transport_mode_model(raw: DataFrame) -> DataFrame:
    """Predicted transport mode per feature combination of the rows the rules leave without a mode.

    The back-off depth and support threshold are chosen on a validation split of the
    labelled rows; the model is then fitted on all labelled rows.
    """
    feats = mode_features(raw)
    labeled = feats.where(F.col("label").isNotNull())
    start, min_support = models.select_back_off(labeled)
    model = models.fit_mode_model(labeled)
    targets = (feats.where(F.col("imputed").isNull()).groupBy(*models.MODE_FEATURES)
               .agg(F.count(F.lit(1)).alias("n_rows")))
    return models.apply_mode_model(targets, model, min_support, start)


def transport_mode_evaluation(raw: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Held-out accuracy of the mode model against predicting each office's most frequent mode.

    Model selection sees only the training rows; the test rows are used once, here.
    """
    labeled = mode_features(raw).where(F.col("label").isNotNull())
    train, test = models.split_by_hash(labeled, ["row_hash"], train_fraction)
    start, min_support = models.select_back_off(train)
    return models.mode_accuracy(test, models.fit_mode_model(train), min_support=min_support, start=start)


def monthly_value_forecast(rows: DataFrame, regimes: DataFrame, horizon: int = 3) -> DataFrame:
    """Next months' FOB value per tariff chapter and direction from a linear trend that weighs recent months more."""
    df = with_direction(rows, regimes).where(F.col("date_id").isNotNull() & F.col("hs_code").isNotNull()
                                             & F.col("direction").isin("IMPORTACION", "EXPORTACION"))
    monthly = df.groupBy(F.substring("hs_code", 1, 2).alias("chapter"), "direction", "date_id").agg(
        F.coalesce(F.sum("usd_fob"), F.lit(0)).alias("fob"))
    return models.linear_trend_forecast(monthly, ["chapter", "direction"], "date_id", "fob", horizon)


# Profiles of unit values, most specific first, with the items each needs; the last takes what is left.
UNIT_VALUE_PROFILES = {
    "code_unit_origin_office": (["hs_code", "measurement_name", "country_origin", "customs_name"], 20),
    "code_unit": (["hs_code", "measurement_name"], 5),
    "chapter_unit": (["chapter", "measurement_name"], 5),
    "unit": (["measurement_name"], 5),
    "all_items": (["everything"], 1),
}


def unit_value_anomaly_model(stg: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Score each item's log unit value against the median and spread (MAD) of the items most like it.

    One row per item with a code, a unit, an amount and a positive quantity.  Its profile is
    the most specific of ``UNIT_VALUE_PROFILES`` that has enough items.  Unit values of 0 or
    less have no logarithm: their score is NULL and they are flagged.
    """
    columns = ["hs_code", "measurement_name", "country_origin", "customs_name", "year", "month_name", "quantity", "usd_fob", "unit_value"]
    items = materialize(unit_values(stg).select(
        *columns, F.when(F.col("unit_value") > 0, F.log("unit_value")).alias("lv"),
        F.substring("hs_code", 1, 2).alias("chapter"), F.lit(True).alias("everything")))
    scored = items
    for name, (keys, enough) in UNIT_VALUE_PROFILES.items():
        profile = models.robust_profile(items.where(F.col("lv").isNotNull()), keys, "lv", enough)
        found = F.struct("med", "mad", F.lit(name).alias("profile")).alias(name)
        scored = scored.join(bounded_broadcast(profile.select(*keys, found)), keys, "left")
    best = F.coalesce(*[F.col(name) for name in UNIT_VALUE_PROFILES])
    score = F.abs(F.col("lv") - F.col("best.med")) / (F.lit(1.4826) * F.col("best.mad") + F.lit(1e-6))
    return scored.select(*columns, "lv", best.alias("best")).select(
        *columns, F.exp("best.med").alias("typical_unit_value"), score.alias("score"), "best.profile",
        F.coalesce(score > threshold, F.lit(True)).alias("flagged"))


# What a tariff code is learned from, most specific first; the most frequent code of all is left for the rest.
CODE_EVIDENCE = (("merchandise", "desc_partida"), ("merchandise",), ("desc_partida",))


def suggest_codes(coded: DataFrame, items: DataFrame, evidence: tuple[tuple[str, ...], ...] = CODE_EVIDENCE) -> DataFrame:
    """Add ``suggested_code`` and ``confidence`` (0 to 1) to items, learned from coded ones.

    An item gets the most frequent code of the coded items that share its descriptions, by
    the first kind of evidence that has any.  The suggestion is NULL only without coded items.
    """
    code = F.replace("hs_code", F.lit("."), F.lit(""))
    counts = materialize(coded.where("hs_code is not null").groupBy("merchandise", "desc_partida", code.alias("code"))
                         .agg(F.count(F.lit(1)).alias("n")))

    def most_frequent(*keys: str) -> DataFrame:
        known = counts.dropna(subset=list(keys)) if keys else counts
        best = known.groupBy(*keys, "code").agg(F.sum("n").alias("n")).groupBy(*keys).agg(
            F.max(F.struct("n", "code")).alias("top"), F.sum("n").alias("all"))
        return best.select(*keys, F.col("top.code").alias("code"), (F.col("top.n") / (F.col("all") + 1)).alias("confidence"))

    overall = most_frequent().first()
    guesses = []
    for level, keys in enumerate(evidence):
        guesses.append(f"guess_{level}")
        items = items.join(bounded_broadcast(most_frequent(*keys).select(*keys, F.struct("code", "confidence").alias(guesses[-1]))), list(keys), "left")
    otherwise = F.struct(F.lit(overall.code).cast("string").alias("code"), F.lit(overall.confidence).cast("double").alias("confidence"))
    return (items.withColumn("guess", F.coalesce(*guesses, otherwise))
            .withColumn("suggested_code", F.col("guess.code")).withColumn("confidence", F.coalesce("guess.confidence", F.lit(0.0)))
            .drop("guess", *guesses))


def tariff_code_suggestion(stg: DataFrame) -> DataFrame:
    """A tariff code for each item declared without one."""
    items = stg.where("hs_code is null").select("merchandise", "desc_subitem", "desc_partida", "usd_fob")
    return suggest_codes(stg, items).select(*items.columns, "suggested_code", "confidence")
