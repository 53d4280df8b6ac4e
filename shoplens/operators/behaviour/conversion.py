"""Cart abandonment and product conversion metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns
from shoplens.functions.dates import date_of
from shoplens.functions.numbers import safe_divide, sum_if
from shoplens.operators.behaviour.sessions import (
    SESSION_GAP,
    SESSION_KEY,
    session_events,
)
from shoplens.operators.common.lookups import with_attributes
from shoplens.operators.common.series import scalar_aggregate
from shoplens.operators.common.windows import SplitWindow
from shoplens.operators.prepare.events import is_type
from shoplens.sources.checkpoints import materialize

CART_OUTCOMES = ("purchased", "removed", "abandoned", "pending")


def cart_abandonment(
    events: DataFrame, products: DataFrame, within: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Aggregate cart outcomes and abandoned value by day and category.

    A cart event is resolved by the user's next purchase or removal of the product, if that occurs
    at most ``within`` later. Otherwise it is abandoned, or pending if the event log ends before
    the deadline.
    """
    require_columns(
        events, "event_id", "user_id", "ts", "event_type", "product_id", "value_cents"
    )
    is_resolution = is_type("purchase", "remove_from_cart")
    resolution = F.struct("ts", is_type("purchase").alias("bought"))
    user_product_window = SplitWindow(["user_id", "product_id"], ["ts", "event_id"])
    carts = user_product_window.reversed().last_seen(
        events.filter((is_type("cart") | is_resolution) & F.isnotnull("product_id")),
        {"next": F.when(is_resolution, resolution)},
        only=is_type("cart"),
    )
    deadline = F.col("ts") + within
    resolved_outcome = F.when(F.col("next.bought"), "purchased").otherwise("removed")
    outcome = (
        F.when(F.col("next.ts") <= deadline, resolved_outcome)
        .when(deadline > scalar_aggregate(events, F.max("ts")), "pending")
        .otherwise("abandoned")
    )
    return (
        with_attributes(
            carts.withColumn("outcome", outcome), products, "product_id", ["category"]
        )
        .groupBy(date_of("ts").alias("day"), "category")
        .agg(
            F.count("*").alias("carts"),
            *[
                F.count_if(F.col("outcome") == name).alias(name)
                for name in CART_OUTCOMES
            ],
            sum_if(F.col("outcome") == "abandoned", "value_cents").alias(
                "abandoned_cents"
            ),
        )
    )


def product_conversion(
    events: DataFrame, products: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count the sessions that view each product, and how many of those cart or purchase it.

    ``conversion_index`` is the product's conversion rate divided by its category's. A value below
    1 means the product converts worse than its category.
    """
    require_columns(events, "product_id")
    event_types = ("view", "cart", "purchase")
    counts = (
        session_events(events, is_type(*event_types) & F.isnotnull("product_id"), gap)
        .groupBy(*SESSION_KEY, "product_id")
        .agg(
            *[
                F.bool_or(is_type(event_type)).alias(event_type)
                for event_type in event_types
            ]
        )
        .filter("view")
        .groupBy("product_id")
        .agg(
            *[
                F.count_if(event_type).alias(f"{event_type}_sessions")
                for event_type in event_types
            ]
        )
    )
    counts = materialize(with_attributes(counts, products, "product_id", ["category"]))
    category_rate = safe_divide(F.sum("purchase_sessions"), F.sum("view_sessions"))
    category_rates = materialize(
        counts.groupBy("category").agg(category_rate.alias("category_rate"))
    )
    conversion_rate = safe_divide("purchase_sessions", "view_sessions")
    return counts.join(category_rates, "category").select(
        "product_id",
        "category",
        *[f"{event_type}_sessions" for event_type in event_types],
        conversion_rate.alias("conversion_rate"),
        safe_divide(conversion_rate, "category_rate").alias("conversion_index"),
    )
