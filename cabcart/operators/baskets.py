"""Exact counts of frequent item pairs, even when some baskets are very large.

A pair that occurs in ``m`` baskets is still found if any ``m - 1`` of them are excluded. So for
each item, its ``m - 1`` largest oversized baskets are excluded from candidate generation and only
probed for the candidate pairs from other baskets. A basket containing the entire catalogue thus
costs lookups instead of a quadratic number of pairs, and is still counted in full.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcart.functions.numbers import hash_bucket
from cabcart.operators.joins import lookup_join
from cabcart.operators.sizing import spread
from cabcart.workspace import ScratchDir


def frequent_pairs(
    entries: DataFrame, min_baskets: int, scratch: ScratchDir, slice_size: int = 256
) -> DataFrame:
    """Return pairs ``item_a`` < ``item_b`` with a ``baskets`` count of at least ``min_baskets``.

    ``entries`` holds distinct rows of ``basket`` and ``item``, and is read several times. A basket
    of more than ``slice_size`` items is oversized. The result reads from ``scratch``.
    """
    entries = scratch.save(_filter_frequent_items(entries, min_baskets, scratch))
    oversized = entries.filter(F.col("size") > slice_size)
    if oversized.isEmpty():
        pairs = _pairs_within_slices(_slices(entries, slice_size))
        return _count_pairs(pairs).filter(F.col("baskets") >= min_baskets)

    size_window = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    ranked = oversized.withColumn("place", F.row_number().over(size_window))
    excluded = scratch.save(
        ranked.filter(F.col("place") < min_baskets).select("basket", "item")
    )
    slices = _slices(entries.join(excluded, ["basket", "item"], "anti"), slice_size)
    pairs = _pairs_within_slices(slices).union(_pairs_across_slices(slices))
    candidates = scratch.save(_count_pairs(pairs))
    return (
        candidates.unionByName(_match_candidate_pairs(candidates, excluded, oversized))
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
    )


def _filter_frequent_items(
    entries: DataFrame, min_baskets: int, scratch: ScratchDir
) -> DataFrame:
    """Drop infrequent items, then single-item baskets, and add each basket's remaining size."""
    frequent_items = (
        entries.groupBy("item")
        .count()
        .filter(F.col("count") >= min_baskets)
        .select("item")
    )
    entries = scratch.save(lookup_join(entries, frequent_items, "item", "semi"))
    sizes = (
        entries.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    return lookup_join(entries, sizes, "basket")


def _slices(entries: DataFrame, slice_size: int) -> DataFrame:
    """Collect baskets into ``items`` arrays, splitting oversized baskets into slices by hash."""
    sliced = entries.withColumn(
        "slice", hash_bucket(F.ceil(F.col("size") / slice_size), "item")
    )
    grouped = spread(sliced, "basket", "slice").groupBy("basket", "slice")
    return grouped.agg(F.collect_list("item").alias("items"))


def _pairs_within_slices(slices: DataFrame) -> DataFrame:
    exploded = slices.select("items", F.explode("items").alias("item_a"))
    return exploded.select("item_a", F.explode("items").alias("item_b")).filter(
        "item_a < item_b"
    )


def _pairs_across_slices(slices: DataFrame) -> DataFrame:
    """Pair items across slices, repartitioning by slice pair so no task gets a whole basket."""
    slice_pairs = (
        slices.filter(F.col("slice") > 0)
        .withColumn("other_slice", F.explode(F.sequence(F.lit(0), F.col("slice") - 1)))
        .join(
            slices.toDF("basket", "other_slice", "other_items"),
            ["basket", "other_slice"],
        )
    )
    return (
        spread(slice_pairs, "basket", "slice", "other_slice")
        .select("other_items", F.explode("items").alias("one"))
        .select("one", F.explode("other_items").alias("other"))
        .select(
            F.least("one", "other").alias("item_a"),
            F.greatest("one", "other").alias("item_b"),
        )
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    """Count baskets per pair. With map-side aggregation, only partial counts are shuffled."""
    return pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("baskets"))


def _match_candidate_pairs(
    candidates: DataFrame, excluded: DataFrame, oversized: DataFrame
) -> DataFrame:
    """Return a row for each basket that has a candidate pair but was excluded for either item."""
    excluded_by_item = excluded.groupBy("item").agg(F.collect_list("basket"))
    pairs = candidates.drop("baskets")
    for side in ("a", "b"):
        key = f"item_{side}"
        pairs = lookup_join(
            pairs, excluded_by_item.toDF(key, f"ask_{side}"), key, "left", candidates
        )
    probe_baskets = F.array_union(
        F.coalesce("ask_a", "ask_b"), F.coalesce("ask_b", "ask_a")
    )
    probes = pairs.select("item_a", "item_b", F.explode(probe_baskets).alias("basket"))
    for key in ("item_a", "item_b"):
        basket_items = oversized.select("basket", F.col("item").alias(key))
        probes = probes.join(basket_items, ["basket", key], "semi")
    return probes.select("item_a", "item_b", F.lit(1).alias("baskets"))
