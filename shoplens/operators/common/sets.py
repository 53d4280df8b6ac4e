"""Bounded sets of items per key, such as the brands in an order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.common.ranking import top_k_per_group


def collect_bounded_sets(
    df: DataFrame, key: str, item_col: str, max_items: int
) -> DataFrame:
    """Collect each key's sorted distinct ``items``, dropping keys with more than ``max_items``.

    ``max_items + 1`` items are enough to detect an oversized set, so that limit is applied before
    items are shuffled by key or collected.
    """
    distinct_items = df.select(key, item_col).dropna().distinct()
    return (
        top_k_per_group(distinct_items, [key], [item_col], max_items + 1)
        .groupBy(key)
        .agg(F.sort_array(F.collect_list(item_col)).alias("items"))
        .filter(F.size("items") <= max_items)
    )


def item_pairs(item_sets: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each small sorted set into all pairs ``item_a < item_b``, avoiding a self-join."""
    later_items = F.slice("items", F.col("_position") + 2, F.size("items"))
    return item_sets.select(
        *keep_cols, "items", F.posexplode("items").alias("_position", "item_a")
    ).select(*keep_cols, "item_a", F.explode(later_items).alias("item_b"))
