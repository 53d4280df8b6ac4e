"""Path analysis: event transitions, session paths and search conversion."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns
from shoplens.functions.numbers import safe_divide, sums
from shoplens.functions.text import search_key
from shoplens.operators.behaviour.sessions import (
    SESSION_GAP,
    SESSION_KEY,
    event_order_key,
    assign_session_numbers,
    session_events,
    aggregate_slot_spans,
    with_time_slots,
)
from shoplens.operators.common.series import scalar_aggregate
from shoplens.operators.common.windows import SplitWindow
from shoplens.operators.prepare.events import is_type
from shoplens.sources.checkpoints import materialize


def event_transitions(events: DataFrame) -> DataFrame:
    """Compute transition counts and probabilities between consecutive event types.

    Events are paired per user, including across session boundaries.
    """
    require_columns(events, "event_id", "user_id", "ts", "event_type")
    user_window = SplitWindow(["user_id"], ["ts", "event_id"])
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_type"))
    return (
        user_window.lag(events, {"from_type": F.col("event_type")})
        .filter(F.isnotnull("from_type"))
        .groupBy("from_type", F.col("event_type").alias("to_type"))
        .agg(F.count("*").alias("transitions"))
        .withColumn("probability", safe_divide("transitions", outgoing_total))
    )


def session_paths(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate sessions by ``route``: their distinct event types in order of first occurrence."""
    spans = aggregate_slot_spans(
        with_time_slots(events, gap),
        F.min(event_order_key()).alias("first"),
        F.count("*").alias("events"),
        by=["event_type"],
    )
    ordered_steps = F.sort_array(F.collect_list(F.struct("first", "event_type")))
    routes = materialize(
        assign_session_numbers(spans, gap)
        .groupBy(*SESSION_KEY, "event_type")
        .agg(F.min("first").alias("first"), *sums("events"))
        .groupBy(*SESSION_KEY)
        .agg(
            F.array_join(ordered_steps["event_type"], ">").alias("route"),
            *sums("events"),
        )
        .groupBy("route")
        .agg(
            F.count("*").alias("sessions"),
            F.count_distinct("user_id").alias("users"),
            *sums("events"),
        )
    )
    return routes.select(
        "route",
        "sessions",
        "users",
        safe_divide("sessions", scalar_aggregate(routes, F.sum("sessions"))).alias(
            "session_share"
        ),
        safe_divide("events", "sessions").alias("avg_events"),
    )


def search_conversion(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Count session exits and add-to-cart conversions per search term.

    A search converts if a cart event follows it in the same session, before the next search.
    """
    require_columns(events, "search_term")
    search_cart_events = session_events(events, is_type("search", "cart"), gap)
    session_window = SplitWindow(SESSION_KEY, ["ts", "event_id"])
    return (
        session_window.lead(search_cart_events, {"cart_is_next": is_type("cart")})
        .withColumn("term", F.when(is_type("search"), search_key("search_term")))
        .filter(F.isnotnull("term"))
        .groupBy("term")
        .agg(
            F.count("*").alias("searches"),
            F.count_distinct("user_id").alias("users"),
            F.count_if("ends_session").alias("exits"),
            F.count_if("cart_is_next").alias("carted"),
        )
        .withColumn("cart_rate", safe_divide("carted", "searches"))
    )
