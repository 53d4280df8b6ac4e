"""Sessionization: split each user's events wherever inactivity exceeds the session gap.

Events are bucketed into time slots as wide as the gap. A session cannot time out within a slot, so
a user's events in each slot are pre-aggregated into one span before the shuffle. Only the spans
are sorted, and a user has at most one per slot regardless of event volume.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns
from shoplens.functions.dates import date_of, seconds_between, time_bucket
from shoplens.functions.numbers import safe_divide, sums
from shoplens.operators.prepare.events import is_type

SESSION_GAP = timedelta(minutes=30)
SESSION_KEY = ("user_id", "session_no")
SLOT_KEY = ("user_id", "slot")


def event_order_key() -> Column:
    """Return the sort key for a user's events."""
    return F.struct("ts", "event_id")


def with_time_slots(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Add a ``slot`` column that assigns each event to a time bucket of width ``gap``."""
    require_columns(events, "event_id", "user_id", "ts", "event_type")
    return events.withColumn("slot", time_bucket("ts", gap))


def aggregate_slot_spans(
    slotted_events: DataFrame, *agg_exprs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate start time, end time and ``agg_exprs`` per user, slot and ``by`` columns."""
    return slotted_events.groupBy(*SLOT_KEY, *by).agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), *agg_exprs
    )


def assign_session_numbers(spans: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Add ``session_no`` to spans of continuous activity, which may overlap."""
    user_window = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    active_until = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_flag = F.when(F.col("started_at") <= active_until + gap, 0).otherwise(1)
    return (
        spans.withColumn("opens", new_session_flag)
        .withColumn("session_no", F.sum("opens").over(user_window))
        .drop("opens")
    )


def merge_spans(
    spans: DataFrame, sum_cols: Sequence[str], gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge spans into sessions, summing ``sum_cols``. Existing sessions are also valid spans."""
    return (
        assign_session_numbers(spans, gap)
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *sums(*sum_cols),
        )
    )


def sessionize(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per session, numbered from 1 per user, with event and purchase counts."""
    spans = aggregate_slot_spans(
        with_time_slots(events, gap),
        F.count("*").alias("events"),
        F.count_if(is_type("purchase")).alias("purchases"),
    )
    return merge_spans(spans, ["events", "purchases"], gap)


def session_events(
    events: DataFrame, condition: Column, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return the events matching ``condition``, with ``session_no`` and an ``ends_session`` flag.

    Session boundaries are computed from all events, including those that are filtered out.
    """
    slotted_events = with_time_slots(events, gap)
    spans = assign_session_numbers(
        aggregate_slot_spans(slotted_events, F.max(event_order_key()).alias("last")),
        gap,
    )
    last_event = F.max("last").over(Window.partitionBy(*SESSION_KEY))
    session_lookup = spans.select(
        *SLOT_KEY, "session_no", last_event["event_id"].alias("last_event_id")
    )
    return (
        slotted_events.filter(condition)
        .join(session_lookup, list(SLOT_KEY))
        .withColumn("ends_session", F.col("event_id") == F.col("last_event_id"))
        .drop("slot", "last_event_id")
    )


def session_kpis(sessions: DataFrame) -> DataFrame:
    """Compute session count, bounce rate, conversion rate and average duration by start date."""
    require_columns(sessions, "started_at", "ended_at", "events", "purchases")
    total = F.count("*")
    return sessions.groupBy(date_of("started_at").alias("day")).agg(
        total.alias("sessions"),
        safe_divide(F.count_if(F.col("events") == 1), total).alias("bounce_rate"),
        safe_divide(F.count_if(F.col("purchases") > 0), total).alias("conversion_rate"),
        safe_divide(F.sum(seconds_between("started_at", "ended_at")), total).alias(
            "avg_seconds"
        ),
    )
