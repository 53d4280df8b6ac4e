"""Level-wise (Apriori-style) mining of frequent itemsets and sequential patterns.

Only frequent patterns are extended, one item at a time. MLlib's algorithms do not fit here:
FP-growth has no maximum itemset size, so a few identical large baskets make it enumerate all their
subsets, and PrefixSpan also mines every combination bought on the same day.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require, require_columns, require_positive
from shoplens.functions.numbers import safe_divide
from shoplens.operators.common.sets import item_pairs, collect_bounded_sets
from shoplens.sources.checkpoints import materialize, write_scratch_table


def _min_support_count(total: int, min_count: int, one_in: int) -> int:
    return max(min_count, -(-total // one_in))


def _empty_prefix() -> Column:
    return F.lit(-1).cast("long").alias("stem")


def _find_frequent_patterns(
    occurrences: DataFrame, levels: list[DataFrame], min_support: int
) -> DataFrame:
    """Find the frequent patterns among occurrences of a prefix (``stem``) followed by an ``item``.

    Each gets a ``pattern_id``, which the next level's occurrences use to reference their prefix.
    The large occurrences table thus needs only two scalar columns to identify a pattern, and only
    this result stores the full ``pattern`` array.
    """
    frequent = (
        occurrences.groupBy("stem", "item")
        .count()
        .filter(F.col("count") >= min_support)
    )
    pattern = F.array("item")
    if levels:
        prefixes = levels[-1].select(F.col("pattern_id").alias("stem"), "pattern")
        frequent = frequent.join(prefixes, "stem")
        pattern = F.concat("pattern", pattern)
    return write_scratch_table(
        frequent.withColumns(
            {"pattern": pattern, "pattern_id": F.monotonically_increasing_id()}
        )
    )


def _filter_frequent(occurrences: DataFrame, frequent_patterns: DataFrame) -> DataFrame:
    return occurrences.join(
        frequent_patterns.select("stem", "item", "pattern_id"), ["stem", "item"]
    )


def _generate_candidate_bundles(occurrences: DataFrame) -> DataFrame:
    """Within each order, merge pairs of frequent bundles that differ only in their last item."""
    prefix_groups = materialize(
        occurrences.groupBy("order_id", "stem")
        .agg(
            F.sort_array(F.collect_list(F.struct("item", "pattern_id"))).alias("items")
        )
        .filter(F.size("items") > 1)
    )
    return item_pairs(prefix_groups, "order_id").select(
        "order_id", F.col("item_a.pattern_id").alias("stem"), "item_b.item"
    )


def frequent_bundles(
    sales: DataFrame,
    max_size: int = 5,
    min_orders: int = 5,
    one_in: int = 100_000,
    max_items: int = 100,
) -> DataFrame:
    """Find frequent itemsets of two to ``max_size`` products, with their support and lift.

    An itemset must appear in at least ``min_orders`` orders and have a support of at least
    ``1 / one_in``. Orders with more than ``max_items`` products are not typical shopping baskets
    and are excluded from all counts.
    """
    require_columns(sales, "order_id", "product_id")
    require(max_size >= 2, "a bundle has at least two products")
    require_positive(min_orders=min_orders, one_in=one_in, max_items=max_items)
    baskets = materialize(
        collect_bounded_sets(sales, "order_id", "product_id", max_items)
    )
    num_baskets = baskets.count()
    min_support = _min_support_count(num_baskets, min_orders, one_in)

    occurrences = baskets.select(
        "order_id", _empty_prefix(), F.explode("items").alias("item")
    )
    levels = [_find_frequent_patterns(occurrences, [], min_support)]
    while len(levels) < max_size and not levels[-1].isEmpty():
        occurrences = _generate_candidate_bundles(
            _filter_frequent(occurrences, levels[-1])
        )
        levels.append(_find_frequent_patterns(occurrences, levels, min_support))

    support = safe_divide("count", F.lit(num_baskets))
    item_supports = levels[0].select("item", support.alias("item_support"))
    return (
        reduce(DataFrame.unionByName, levels)
        .filter(F.size("pattern") > 1)
        .withColumn("item", F.explode("pattern"))
        .join(item_supports, "item")
        .groupBy("pattern", "count")
        .agg(F.product("item_support").alias("by_chance"))
        .select(
            F.array_join(F.col("pattern").cast("array<string>"), ",").alias("bundle"),
            F.size("pattern").cast("long").alias("bundle_size"),
            F.col("count").alias("orders"),
            support.alias("support"),
            safe_divide(support, "by_chance").alias("lift"),
        )
    )


def purchase_sequences(
    sales: DataFrame,
    item: str = "category",
    max_length: int = 4,
    min_customers: int = 2,
    one_in: int = 100,
) -> DataFrame:
    """Find frequent sequences of two to ``max_length`` items bought on strictly increasing dates.

    Other purchases may occur between steps. For each frequent sequence, only a customer's earliest
    completion date is tracked, since it allows the most extensions. Occurrences of each length are
    recomputed by exploding one history row per customer, so they are counted within their partition
    and never materialized.
    """
    require_columns(sales, "customer_id", "order_date", item)
    require(max_length >= 2, "a sequence has at least two steps")
    require_positive(min_customers=min_customers, one_in=one_in)
    # Row size is bounded: a date set has at most one entry per calendar day, and a history has at
    # most one date set per frequent item.
    purchase_dates = write_scratch_table(
        sales.groupBy("customer_id", F.col(item).alias("item")).agg(
            F.collect_set("order_date").alias("dates"),
            F.max("order_date").alias("latest"),
        )
    )
    num_customers = purchase_dates.select("customer_id").distinct().count()
    min_support = _min_support_count(num_customers, min_customers, one_in)
    levels = [
        _find_frequent_patterns(
            purchase_dates.select(_empty_prefix(), "item"), [], min_support
        )
    ]
    # Histories are small but explode into many rows, so Spark must not coalesce their partitions.
    num_partitions = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    histories = write_scratch_table(
        purchase_dates.join(levels[0], "item", "semi")
        .repartition(num_partitions, "customer_id")
        .groupBy("customer_id")
        .agg(F.collect_list(F.struct("item", "dates", "latest")).alias("history"))
    )

    occurrences = histories.select("history", _empty_prefix(), F.inline("history"))
    eligible_dates = F.col("dates")
    while len(levels) < max_length and not levels[-1].isEmpty():
        occurrences = (
            _filter_frequent(occurrences, levels[-1])
            .withColumns(
                {
                    "stem": F.col("pattern_id"),
                    "completed_on": F.array_min(eligible_dates),
                }
            )
            .select("history", "stem", "completed_on", F.inline("history"))
            .filter(F.col("latest") > F.col("completed_on"))
        )
        eligible_dates = F.filter("dates", lambda day: day > F.col("completed_on"))
        levels.append(_find_frequent_patterns(occurrences, levels, min_support))

    return (
        reduce(DataFrame.unionByName, levels)
        .filter(F.size("pattern") > 1)
        .select(
            F.array_join(F.col("pattern").cast("array<string>"), ">").alias("route"),
            F.size("pattern").cast("long").alias("route_length"),
            F.col("count").alias("customers"),
            safe_divide("count", F.lit(num_customers)).alias("support"),
        )
    )
