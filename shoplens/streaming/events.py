"""Validate and deduplicate the tracker stream, and update the views derived from it.

Deliveries must arrive in ``received_at`` order, with equal timestamps in the same micro-batch.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.dates import date_of
from shoplens.operators.common.ranking import min_per_key
from shoplens.operators.prepare.events import (
    EVENT_FIELDS,
    OPTIONAL_FIELDS,
    incomplete_deliveries,
    is_incomplete,
    is_late,
    normalise_events,
)
from shoplens.sources.changes import KEY_COMPACTION_INTERVAL, first_seen
from shoplens.sources.checkpoints import write_scratch_table
from shoplens.sources.schemas import SCHEMAS
from shoplens.sources.store import BatchStore, Table
from shoplens.streaming.runner import start_stream

MAX_BROADCAST_IDS = 2_000_000

_DELIVERY_SCHEMA = ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["site_events"]
)
# Columns of an accepted event, in tie-breaking order for deliveries that share an event id.
_FIELDS = ("received_at", *EVENT_FIELDS)

EVENTS = Table(
    "events",
    "event_id bigint, received_at timestamp_ntz, ts timestamp_ntz, user_id bigint, "
    "event_type string, value_cents bigint, product_id bigint, customer_id bigint, "
    "order_id bigint, device_kind string, search_term string, landing_url string",
    partition=("day", "cast(ts as date)"),
)
SEEN_EVENTS = Table(
    "seen_events", "event_id bigint", fold_every=KEY_COMPACTION_INTERVAL
)
QUARANTINED_EVENTS = Table("quarantined_events", f"{_DELIVERY_SCHEMA}, reason string")
LATE_EVENTS = Table("late_events", _DELIVERY_SCHEMA)


@dataclass(frozen=True)
class EventBatch:
    """A micro-batch's raw deliveries, accepted events, and the distinct dates of those events."""

    deliveries: DataFrame
    events: DataFrame
    days: list[date]


View = Callable[[BatchStore, EventBatch], None]


def expand_days(days: Iterable[date], before: int = 0, after: int = 0) -> list[date]:
    """Return the sorted, distinct dates from ``before`` days before to ``after`` after each day."""
    return sorted(
        {day + timedelta(days=n) for day in days for n in range(-before, after + 1)}
    )


def _deduplicate_deliveries(on_time_df: DataFrame) -> DataFrame:
    """Keep one delivery per event. If few ids are duplicated, only their full rows are shuffled."""

    def keep_first(df: DataFrame) -> DataFrame:
        return min_per_key(df, ["event_id"], _FIELDS, nullable=OPTIONAL_FIELDS)

    counts = on_time_df.groupBy("event_id").count()
    duplicate_ids = write_scratch_table(counts.filter("count > 1").select("event_id"))
    if duplicate_ids.count() > MAX_BROADCAST_IDS:
        return keep_first(on_time_df)
    unique_df = on_time_df.join(F.broadcast(duplicate_ids), "event_id", "anti").select(
        "event_id", *_FIELDS
    )
    return unique_df.unionByName(
        keep_first(on_time_df.join(F.broadcast(duplicate_ids), "event_id", "semi"))
    )


def accept_events(store: BatchStore, deliveries: DataFrame) -> EventBatch:
    """Store the first complete, on-time delivery of each previously unseen event."""
    on_time_df = normalise_events(deliveries.filter(~is_incomplete() & ~is_late()))
    events = first_seen(
        store, SEEN_EVENTS, _deduplicate_deliveries(on_time_df), ["event_id"]
    )
    store.append(EVENTS, events)
    days = events.agg(F.collect_set(date_of("ts"))).first()[0]
    return EventBatch(deliveries, events, sorted(days))


def set_aside(store: BatchStore, batch: EventBatch) -> None:
    """Append raw incomplete and late deliveries to the quarantine and late-event tables."""
    store.append(QUARANTINED_EVENTS, incomplete_deliveries(batch.deliveries))
    store.append(LATE_EVENTS, batch.deliveries.filter(~is_incomplete() & is_late()))


def start_event_stream(
    deliveries: DataFrame, folder: str, views: Sequence[View], every: str | None = None
) -> StreamingQuery:
    """Start a query that ingests events from a stream of deliveries and updates the given views."""

    def process_batch(store: BatchStore, batch_df: DataFrame) -> None:
        batch = accept_events(store, batch_df)
        for update_view in views:
            update_view(store, batch)

    return start_stream(deliveries, folder, process_batch, every)
