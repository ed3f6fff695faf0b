"""Misdeclared values: a model learned from items that were examined after clearance.

An item is told by how far its value and its quantity lie from what is usual for its tariff code and
unit.  A logistic regression weighs these distances, and the threshold above which items are flagged
is chosen on examined items that the weights were not learned from.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestar.functions.cleaning import recode_unit
from tradestar.session import bounded_broadcast, materialize

# Groups of similar items, most specific first, each with at least ENOUGH items; the last is all items.
SIMILAR = (("hs_code", "measurement_name"), ("chapter", "measurement_name"), ("measurement_name",), ("everything",))
ENOUGH = 5
# Share of the examined items that the threshold is chosen on.
VALIDATION = 0.3
SCORE_STEPS = 200


@dataclass
class MisdeclarationModel:
    typical: list[DataFrame]
    weights: list[float]
    intercept: float
    threshold: float


def _measured(items: DataFrame) -> DataFrame:
    """Add what items are compared by; the logarithms are null for amounts of 0 or less."""
    def log(amount: str) -> Column:
        return F.when((F.col("fob_dolar") > 0) & (F.col("cantidad_estadistica") > 0), F.log(F.col(amount).cast("double")))

    code = F.replace("posicion", F.lit("."), F.lit(""))
    return items.select("*", code.alias("hs_code"), F.substring(code, 1, 2).alias("chapter"), recode_unit("unidad_medida_estadistica").alias("measurement_name"),
                        F.lit(True).alias("everything"), log("fob_dolar").alias("log_value"), log("cantidad_estadistica").alias("log_quantity"))


def typical_amounts(raw: DataFrame) -> list[DataFrame]:
    """Median value and quantity (as logarithms) of each group of similar items, a table for each kind of group."""
    columns = ("posicion", "unidad_medida_estadistica", "fob_dolar", "cantidad_estadistica")
    items = _measured(raw.select(*columns)).where("log_value is not null")
    tables = []
    for level, keys in enumerate(SIMILAR):
        usual = F.struct(F.percentile_approx("log_value", 0.5).alias("value"), F.percentile_approx("log_quantity", 0.5).alias("quantity"))
        groups = items.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), usual.alias(f"typical_{level}"))
        tables.append(bounded_broadcast(groups.where(F.col("n") >= (ENOUGH if keys != ("everything",) else 1)).drop("n")))
    return tables


def _with_distances(items: DataFrame, typical: list[DataFrame]) -> DataFrame:
    for keys, table in zip(SIMILAR, typical):
        items = items.join(table, list(keys), "left")
    items = items.withColumn("typical", F.coalesce(*[f"typical_{level}" for level in range(len(typical))]))
    value, quantity = F.col("log_value") - F.col("typical.value"), F.col("log_quantity") - F.col("typical.quantity")
    return items.withColumn("distances", F.array(F.abs(value), value * value, F.abs(quantity), quantity * quantity, value * quantity))


def _probability(weights: list[float], intercept: float) -> Column:
    total = sum((F.get("distances", F.lit(k)) * weight for k, weight in enumerate(weights)), F.lit(intercept))
    return 1 / (1 + F.exp(-total))


def _best_threshold(scored: DataFrame) -> float:
    """The probability from which on flagging gives the best balance of precision and recall (F1)."""
    steps = scored.groupBy(F.floor(F.col("probability") * SCORE_STEPS).alias("step")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("misdeclared").alias("hits")).orderBy(F.desc("step")).collect()
    every, flagged, found, best, threshold = sum(s.hits for s in steps), 0, 0, -1.0, 1.0
    for step, n, hits in steps:
        flagged, found = flagged + n, found + hits
        if (balance := 2 * found / (flagged + every)) > best:
            best, threshold = balance, step / SCORE_STEPS
    return threshold


def train_misdeclaration_model(raw: DataFrame, audited: DataFrame) -> MisdeclarationModel:
    """Learn from examined items (``misdeclared`` true or false; undecided ones are left out).

    Raises ``ValueError`` unless both outcomes occur among the items the weights are learned from.
    """
    typical = typical_amounts(raw)
    known = materialize(_with_distances(_measured(audited.where("misdeclared is not null")), typical).where("log_value is not null")
                        .select("misdeclared", "distances", (F.pmod(F.xxhash64("audit_id", F.lit("validation")), F.lit(1000)) < 1000 * VALIDATION).alias("validation")))
    learned = known.where("not validation").select(array_to_vector("distances").alias("features"), F.col("misdeclared").cast("double").alias("label"))
    if learned.select("label").distinct().count() < 2:
        raise ValueError("items found misdeclared and items found right are both needed to learn from")
    fitted = LogisticRegression(regParam=1e-4, maxIter=30).fit(learned)
    weights, intercept = [float(w) for w in fitted.coefficients], float(fitted.intercept)
    threshold = _best_threshold(known.where("validation").withColumn("probability", _probability(weights, intercept)))
    return MisdeclarationModel(typical, weights, intercept, threshold)


def score_items(items: DataFrame, model: MisdeclarationModel) -> DataFrame:
    """The items with all their columns, ``misdeclared_probability`` and ``flagged``.

    Items without a positive value and quantity have no probability and aren't flagged.
    """
    probability = _probability(model.weights, model.intercept)
    scored = _with_distances(_measured(items.select(F.struct("*").alias("item"), "posicion", "unidad_medida_estadistica", "fob_dolar", "cantidad_estadistica")), model.typical)
    return (scored.select("item.*", probability.alias("misdeclared_probability"))
            .withColumn("flagged", F.coalesce(F.col("misdeclared_probability") >= model.threshold, F.lit(False))))


def held_out_quality(raw: DataFrame, audited: DataFrame, share: float = 0.3) -> tuple[float, float]:
    """Precision and recall on a share of the examined items that the model is trained without."""
    test = F.pmod(F.xxhash64("audit_id", F.lit("test")), F.lit(1000)) < 1000 * share
    model = train_misdeclaration_model(raw, audited.where(~test))
    flagged, right, every = score_items(audited.where(test).where("misdeclared is not null"), model).agg(
        F.count_if("flagged"), F.count_if(F.col("flagged") & F.col("misdeclared")), F.count_if("misdeclared")).first()
    return right / max(flagged, 1), right / max(every, 1)
