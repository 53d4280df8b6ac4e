"""Item pairs that co-occur in orders or are viewed by the same users.

Both reports describe ordinary shoppers, so they exclude wholesale-sized baskets and crawlers. This
also bounds the number of pairs that any one order or visitor generates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns, require_positive
from shoplens.functions.numbers import safe_divide
from shoplens.operators.common.ranking import top_k_per_group
from shoplens.operators.common.series import scalar_aggregate
from shoplens.operators.common.sets import item_pairs, collect_bounded_sets
from shoplens.operators.prepare.events import is_type
from shoplens.sources.checkpoints import materialize


def _count_item_pairs(item_sets: DataFrame, min_shared: int) -> DataFrame:
    """Count sets containing both items of a pair (``shared``) and each (``sets_a``, ``sets_b``)."""
    item_counts = materialize(
        item_sets.select(F.explode("items").alias("item")).groupBy("item").count()
    )
    pairs = (
        item_pairs(item_sets)
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("shared"))
        .filter(F.col("shared") >= min_shared)
    )
    for side in "ab":
        pairs = pairs.join(
            item_counts.toDF(f"item_{side}", f"sets_{side}"), f"item_{side}"
        )
    return pairs


def basket_affinity(
    sales: DataFrame, item: str = "brand", min_orders: int = 2, max_items: int = 100
) -> DataFrame:
    """Compute support, confidence and lift for item pairs found in at least ``min_orders`` orders.

    Orders with more than ``max_items`` distinct items are excluded from all counts.
    """
    require_columns(sales, "order_id", item)
    require_positive(min_orders=min_orders, max_items=max_items)
    baskets = materialize(
        collect_bounded_sets(sales, "order_id", item, max_items).select("items")
    )
    confidence = safe_divide("shared", "sets_a")
    return (
        _count_item_pairs(baskets, min_orders)
        .withColumn("baskets", scalar_aggregate(baskets, F.count("*")))
        .select(
            "item_a",
            "item_b",
            F.col("shared").alias("orders"),
            safe_divide("shared", "baskets").alias("support"),
            confidence.alias("confidence"),
            safe_divide(confidence, safe_divide("sets_b", "baskets")).alias("lift"),
        )
    )


def similar_products(
    events: DataFrame, k: int = 10, min_shared: int = 2, robot_products: int = 200
) -> DataFrame:
    """Return each product's ``k`` most similar products, by cosine similarity of viewer sets.

    Users who viewed more than ``robot_products`` products are treated as bots and excluded.
    """
    require_columns(events, "user_id", "event_type", "product_id")
    require_positive(k=k, min_shared=min_shared, robot_products=robot_products)
    viewed_products = collect_bounded_sets(
        events.filter(is_type("view")), "user_id", "product_id", robot_products
    )
    directed_pairs = [
        F.struct(
            F.col(f"item_{source}").alias("product_id"),
            F.col(f"item_{target}").alias("similar_id"),
            F.col(f"sets_{target}").alias("partner_viewers"),
        )
        for source, target in ("ab", "ba")
    ]
    similarity = safe_divide(
        "shared", F.sqrt(F.col("sets_a").cast("double") * F.col("sets_b"))
    )
    candidates = _count_item_pairs(
        materialize(viewed_products.select("items")), min_shared
    ).select(
        F.inline(F.array(*directed_pairs)),
        F.col("shared").alias("shared_users"),
        similarity.alias("similarity"),
    )
    # This ratio of integers gives the same ranking as the similarity, and preserves ties that
    # floating-point error in the square root could break.
    sort_key = safe_divide(
        F.col("shared_users") * F.col("shared_users"), "partner_viewers"
    )
    ranked = top_k_per_group(
        candidates, ["product_id"], [sort_key.desc(), "similar_id"], k
    )
    return ranked.select(
        "product_id", "rank_no", "similar_id", "shared_users", "similarity"
    )
