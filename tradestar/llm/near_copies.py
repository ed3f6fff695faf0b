"""Near-duplicate detection with BagMinHash signatures of weighted word shingles.

A text is a bag of five-word shingles weighted by their counts.  Each shingle carries Poisson
processes over the axis of weights, one for each of the cells (0, 1], (1, 2], (2, 4], ...; a
point counts where its height lies within the shingle's weight.  A point belongs to one of the
signature's places, and the earliest at each place is the signature, so two texts agree at a
place with a probability equal to their weighted Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from tradestar.llm.text import bound_text_batches, mix, shingle_hashes
from tradestar.operators.components import connected_components
from tradestar.session import bounded_broadcast, materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# With 20 bands of 4 places, a pair at similarity 0.8 shares no band once in 30,000 cases.
BANDS = 20
BAND_PLACES = 4
PAIRS_PER_TASK = 5_000
# Bands in which no more texts are left to compare need no further leader.
CROWD = 1_000
# Larger lists of ids are joined by shuffle, so the driver's memory does not grow with the number of copies.
BROADCAST_BYTES = 8 << 20
# Shingles are counted in this many cells to tell common from rare ones.
COUNT_CELLS = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _uniform(values: np.ndarray) -> np.ndarray:
    return ((values >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def bag_signature(shingles: np.ndarray, places: int = BANDS * BAND_PLACES) -> np.ndarray:
    """The earliest point at each place, for a non-empty bag of 64-bit shingle hashes."""
    elements, weights = np.unique(shingles, return_counts=True)
    seeds, widths, limits = [elements], [np.ones(len(elements))], [np.ones(len(elements))]
    low = 1
    while (above := weights > low).any():
        elements, weights = elements[above], weights[above]
        seeds.append(mix(elements ^ np.uint64(low)))
        widths.append(np.full(len(elements), float(low)))
        limits.append(np.minimum(weights - low, low).astype(float))
        low *= 2
    seeds, widths, limits = map(np.concatenate, (seeds, widths, limits))
    horizon = places * (np.log(places) + 3) / len(shingles)
    while True:
        early = -np.log(_uniform(mix(seeds + _STEP))) / widths <= horizon
        points = _points(seeds[early], widths[early], horizon)
        time, height, mark, width, limit = *points[:3], widths[early][points[3]], limits[early][points[3]]
        counted = height * width <= limit
        first = np.full(places, np.inf)
        np.minimum.at(first, (mark[counted] * places).astype(np.int64), time[counted])
        if np.isfinite(first).all():
            return first
        horizon *= 2


def _points(seeds: np.ndarray, widths: np.ndarray, horizon: float) -> tuple[np.ndarray, ...]:
    """Time, height and place (both from 0 to 1) and process of all points up to the horizon."""
    columns = int(8 + 1.5 * horizon * widths.max(initial=0))
    while True:
        drawn = mix(seeds[:, None] + np.arange(1, columns + 1, dtype=np.uint64) * _STEP)
        times = np.cumsum(-np.log(_uniform(drawn)), axis=1) / widths[:, None]
        if not len(seeds) or times[:, -1].min() > horizon:
            process, k = np.nonzero(times <= horizon)
            again = mix(drawn[process, k] ^ _STEP)
            return times[process, k], _uniform(again), _uniform(mix(again + _STEP)), process
        columns *= 2


@F.pandas_udf(ArrayType(LongType()))
def text_bands(texts: pd.Series) -> pd.Series:
    """One hash for each band of the text's signature; none for a text without words."""
    def bands(text: str | None) -> list[int]:
        shingles = shingle_hashes(text, SHINGLE_WORDS)
        if not len(shingles):
            return []
        places = bag_signature(shingles).view(np.uint64).reshape(BANDS, BAND_PLACES)
        total = np.arange(BANDS, dtype=np.uint64)
        for k in range(BAND_PLACES):
            total = mix(total * _STEP + places[:, k])
        return total.view(np.int64).tolist()

    return texts.map(bands, na_action=None)


@F.pandas_udf(ArrayType(IntegerType()))
def text_bag(texts: pd.Series) -> pd.Series:
    """The text's shingles as different numbers, the n-th copy of one told from the first."""
    def bag(text: str | None) -> np.ndarray:
        shingles = np.sort(shingle_hashes(text, SHINGLE_WORDS))
        starts = np.flatnonzero(np.diff(shingles, prepend=~shingles[:1]))
        copy = np.arange(len(shingles)) - np.repeat(starts, np.diff(starts, append=len(shingles)))
        return np.unique((mix(shingles + copy.astype(np.uint64) * _STEP) >> np.uint64(32)).astype(np.uint32)).view(np.int32)

    return texts.map(bag, na_action=None)


def bag_overlap(left: Column, right: Column) -> Column:
    """Weighted Jaccard similarity of two bags."""
    shared = F.size(F.array_intersect(left, right))
    every = F.size(left) + F.size(right) - shared
    return F.when(every > 0, shared / every).otherwise(1.0)


def _bags_of(bags: DataFrame, members: DataFrame) -> DataFrame:
    """The rows (id, bag) of some ids, with the other columns of ``members``."""
    return bags.join(bounded_broadcast(members, max_bytes=BROADCAST_BYTES), "id")


def _verified(bags: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of ids whose bags overlap enough."""
    chosen = _bags_of(bags, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    left, right = (chosen.select(F.col("id").alias(side), F.col("bag").alias(f"bag_{side}")) for side in "ab")
    return pairs.join(left, "a").join(right, "b").where(bag_overlap(F.col("bag_a"), F.col("bag_b")) >= similarity).select("a", "b")


def _cell_counts(bags: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(COUNT_CELLS, np.int64)
    for batch in bags:
        for bag in batch["bag"]:
            np.add.at(total, bag.view(np.uint32) % COUNT_CELLS, 1)
    cells = np.flatnonzero(total)
    yield pd.DataFrame({"cell": cells, "n": total[cells]})


def _sharing_rare_shingles(bags: DataFrame, members: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of members (id, group) of different groups, with all that reach the similarity among them.

    With the shingles of all texts in one order, two similar texts share one among the first few
    of each.  Rare shingles come first, so texts that have only common passages in common are no pair.
    """
    bags = materialize(_bags_of(bags, members))
    cells = bags.select("bag").mapInPandas(_cell_counts, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1").toArrow()
    counts = np.zeros(COUNT_CELLS, np.int64)
    counts[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    shared_counts = bags.sparkSession.sparkContext.broadcast(counts)

    @F.pandas_udf("array<struct<shingle: long, place: int>>")
    def rarest(bags: pd.Series) -> pd.Series:
        def first(bag: np.ndarray) -> list[dict]:
            shingles = bag.view(np.uint32)
            order = np.lexsort((shingles, shared_counts.value[shingles % COUNT_CELLS]))
            n = len(shingles) - int(np.ceil(similarity * len(shingles) - 1e-6)) + 1
            return [{"shingle": int(shingle), "place": k} for k, shingle in enumerate(shingles[order[:n]])]

        return bags.map(first)

    size = F.size("bag").cast("long")
    first = materialize(bags.select("id", "group", size.alias("size"), F.explode(rarest("bag")).alias("rare")).select("id", "group", "size", "rare.*"))
    across = first.groupBy("shingle").agg((F.min("group") != F.max("group")).alias("across")).where("across").select("shingle")
    first = materialize(first.join(across, "shingle"))
    # the smaller text of a pair shares at least 2s / (1 + s) of its shingles, so fewer of its first ones will do
    least = F.ceil(F.col("size") * (2 * similarity / (1 + similarity)) - 1e-6)
    smaller = first.where(F.col("place") <= F.col("size") - least).select("shingle", F.col("id").alias("b"), F.col("group").alias("group_b"), F.col("size").alias("size_b"), F.col("place").alias("place_b"))
    in_order = F.struct("size_b", "b") < F.struct(F.col("size").alias("size_b"), F.col("id").alias("b"))
    alike = (F.col("group") != F.col("group_b")) & in_order & (F.col("size_b") >= F.col("size") * similarity - 1e-6)
    # from the first shingle that two similar texts share on, enough are left in both to reach the similarity
    enough = F.least(F.col("size") - F.col("place"), F.col("size_b") - F.col("place_b")) >= (F.col("size") + F.col("size_b")) * (similarity / (1 + similarity)) - 1e-6
    return first.join(smaller, "shingle").where(alike & enough).select(F.col("id").alias("a"), "b").distinct()


def near_copy_groups(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row for each document: doc_id, group_id (the smallest doc_id of its group) and group_size.

    Reads doc_id and text; other columns are ignored, and rows without a doc_id are left out.
    Equal texts are copies, empty ones too; a null text is a group of its own.  Texts of fewer
    than five words are one shingle, and texts without words only match equal ones.  Documents
    joined by a chain of pairs at ``similarity`` or above share a group.

    In every band, texts are compared with a leader, the one that shares its bands with the most
    texts: the original of a group of copies.  As long as a round finds a new link and a band has
    a crowd left, the next compares texts not yet linked with the next leader, so a group of
    thousands costs a few comparisons a text and never all its pairs.  Texts of different groups
    that still share a band then are compared wherever their rarest shingles allow the similarity.
    """
    bound_text_batches(documents.sparkSession)
    documents = documents.where("doc_id is not null")
    key = F.coalesce(F.md5("text"), F.concat(F.lit("null "), F.col("doc_id").cast("string")))
    keyed = materialize(documents.select("doc_id", key.alias("text_key"), text_bands("text").alias("bands")))
    texts = materialize(keyed.groupBy("text_key").agg(F.min("doc_id").alias("id"), F.any_value("bands").alias("bands")))
    banded = texts.select("id", F.explode("bands").alias("band"))
    crowds = banded.groupBy("band").agg(F.count(F.lit(1)).alias("crowd")).where("crowd > 1")
    banded = materialize(banded.join(crowds, "band"))
    central = banded.groupBy("id").agg(F.sum("crowd").alias("company"))
    banded = materialize(banded.select("id", "band").join(central, "id"))
    ids = banded.select("id").distinct()
    # the texts are read once more for all comparisons
    bags = materialize(_bags_of(documents.select(F.col("doc_id").alias("id"), "text"), ids).select("id", text_bag("text").alias("bag")))

    members, links, tested = banded.withColumn("group", F.col("id")), None, None
    while True:
        leader = F.min(F.struct((-F.col("company")).alias("rank"), "id", "group")).alias("leader")
        unsettled = F.min("group") != F.max("group")
        leaders = members.groupBy("band").agg(leader, unsettled.alias("unsettled"), F.count(F.lit(1)).alias("crowd")).where("unsettled")
        rest = materialize(members.join(leaders, "band").where(F.col("id") != F.col("leader.id")))
        pairs = rest.where(F.col("group") != F.col("leader.group")).select(F.col("id").alias("a"), "leader")
        if tested is None:
            # the most central leader settles most texts, so the first round asks only that one
            pairs = pairs.groupBy("a").agg(F.min("leader").alias("leader"))
        pairs = pairs.select("a", F.col("leader.id").alias("b")).distinct()
        pairs = materialize(pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti"))
        pairs = pairs.coalesce(1 + pairs.count() // PAIRS_PER_TASK)
        found = materialize(_verified(bags, pairs, similarity))
        last = tested is not None and (found.isEmpty() or rest.where(F.col("crowd") > CROWD).isEmpty())
        banded = banded if tested is None else rest.select("id", "band", "company")
        tested = pairs if tested is None else tested.unionAll(pairs)
        # earlier links are kept as one link from each text to its group
        components = materialize(connected_components(found if links is None else links.unionAll(found))).withColumnRenamed("node", "id")
        links = components.select(F.col("id").alias("a"), F.col("component").alias("b"))
        members = banded.join(components, "id", "left").select("id", "band", "company", F.coalesce("component", "id").alias("group"))
        if last:
            break

    members = materialize(members.select("id", "band", "group"))
    mixed = members.groupBy("band").agg((F.min("group") != F.max("group")).alias("mixed")).where("mixed")
    untested = materialize(members.join(mixed, "band").select("id", "group").distinct())
    if not untested.isEmpty():
        pairs = materialize(_sharing_rare_shingles(bags, untested, similarity))
        pairs = pairs.coalesce(1 + pairs.count() // PAIRS_PER_TASK)
        components = materialize(connected_components(links.unionAll(_verified(bags, pairs, similarity)))).withColumnRenamed("node", "id")

    groups = ids.join(components, "id", "left").select("id", F.coalesce("component", "id").alias("group"))
    merged = texts.select("text_key", "id").join(groups, "id", "left").select("text_key", F.coalesce("group", "id").alias("group_id"))
    grouped = keyed.select("doc_id", "text_key").join(merged, "text_key").select("doc_id", "group_id")
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select("doc_id", "group_id", "group_size")


def keep_one_of_each(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents, with all their columns, less those that are near copies of one with a smaller doc_id.

    Of rows equal in doc_id and text one stays.  Rows without a doc_id all stay.
    """
    extra = near_copy_groups(documents, similarity).where("doc_id != group_id").select("doc_id")
    kept = documents.join(extra, "doc_id", "left_anti").select(documents.columns)
    repeated = bounded_broadcast(kept.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("doc_id"))
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(documents.columns)
