"""Visitor profiles and bot detection, with one row per visitor."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns
from shoplens.functions.dates import date_of
from shoplens.functions.numbers import sum_if, sums
from shoplens.operators.common.ranking import with_running_total
from shoplens.operators.prepare.events import is_type


def _viewed_product() -> Column:
    return F.when(is_type("view"), F.col("product_id"))


def _peak_events_per_minute(events: DataFrame) -> DataFrame:
    """Return each user's maximum event count in a sliding 60-second window.

    Each event adds 1 to a running total at its timestamp and subtracts 1 after 60 seconds.
    """
    delta_expr = "stack(2, ts, 1, ts + INTERVAL 60 SECONDS, -1) AS (time, step)"
    deltas = (
        events.selectExpr("user_id", delta_expr)
        .groupBy("user_id", "time")
        .agg(*sums("step"))
    )
    running_counts = with_running_total(
        deltas, ["time"], F.col("step"), "recent", ["user_id"]
    )
    return running_counts.groupBy("user_id").agg(
        F.max("recent").alias("peak_minute_events")
    )


def robot_users(
    events: DataFrame,
    minute_events: int = 60,
    day_products: int = 200,
    active_days: int = 90,
) -> DataFrame:
    """Compute activity metrics per user and flag suspected bots.

    A user is ``suspect`` if they reach any of three thresholds: ``minute_events`` events in a
    sliding 60-second window, ``day_products`` distinct products viewed on one date, or
    ``active_days`` days with an event.
    """
    require_columns(events, "user_id", "ts", "event_type", "product_id")
    is_suspect = (
        (F.col("peak_minute_events") >= minute_events)
        | (F.col("peak_day_products") >= day_products)
        | (F.col("active_days") >= active_days)
    )
    return (
        events.withColumn("viewed", _viewed_product())
        .groupBy("user_id", date_of("ts"))
        .agg(F.count("*").alias("events"), F.count_distinct("viewed").alias("products"))
        .groupBy("user_id")
        .agg(
            *sums("events"),
            F.count("*").alias("active_days"),
            F.max("products").alias("peak_day_products"),
        )
        .join(_peak_events_per_minute(events), "user_id")
        .select(
            "user_id",
            "events",
            "active_days",
            "peak_minute_events",
            "peak_day_products",
        )
        .withColumn("suspect", is_suspect)
    )


def visitor_profiles(
    events: DataFrame, products: DataFrame, sessions: DataFrame, progress: DataFrame
) -> DataFrame:
    """Summarise each user's activity, purchases, furthest funnel step and most viewed category.

    ``sessions`` and ``progress`` are the outputs of ``sessionize`` and ``funnel_progress``.
    """
    require_columns(events, "user_id", "ts", "event_type", "product_id", "value_cents")
    require_columns(products, "product_id", "category")
    activity = events.groupBy("user_id").agg(
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.count("*").alias("events"),
        F.count_distinct(date_of("ts")).alias("active_days"),
        F.count_if(is_type("purchase")).alias("purchases"),
        sum_if(is_type("purchase"), "value_cents").alias("purchase_cents"),
    )
    category_sort_key = F.when(
        F.isnotnull("category"), F.struct(-F.col("views"), "category")
    )
    view_stats = (
        events.filter(_viewed_product().isNotNull())
        .groupBy("user_id", "product_id")
        .agg(F.count("*").alias("views"))
        .join(products.select("product_id", "category"), "product_id", "left")
        .groupBy("user_id", "category")
        .agg(F.count("*").alias("products_viewed"), *sums("views"))
        .groupBy("user_id")
        .agg(
            *sums("products_viewed"),
            F.min_by("category", category_sort_key).alias("top_category"),
        )
    )
    return (
        activity.join(
            sessions.groupBy("user_id").agg(F.count("*").alias("sessions")), "user_id"
        )
        .join(view_stats, "user_id", "left")
        .join(progress, "user_id", "left")
        .fillna(0, ["products_viewed", "funnel_step"])
        .select(
            "user_id",
            "first_seen",
            "last_seen",
            "events",
            "sessions",
            "active_days",
            "products_viewed",
            "purchases",
            "purchase_cents",
            "funnel_step",
            "top_category",
        )
    )
