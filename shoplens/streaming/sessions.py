"""Incremental sessionization, where late events can extend or merge existing sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numbers import sum_if
from shoplens.operators.behaviour.sessions import (
    merge_spans,
    aggregate_slot_spans,
    with_time_slots,
)
from shoplens.operators.prepare.events import is_type
from shoplens.sources.changes import filter_by_batch_keys, make_sum_merge
from shoplens.sources.store import BatchStore, Table
from shoplens.streaming.events import EventBatch

_TOTAL_COLUMNS = ("events", "purchases", "purchase_cents")
_SESSION_COLUMNS = ("user_id", "started_at", "ended_at", *_TOTAL_COLUMNS)


def _merge_session_changes(changes: DataFrame) -> DataFrame:
    return make_sum_merge(*_SESSION_COLUMNS)(changes).filter(F.col("sign") != 0)


# Changelog table: a row with sign -1 retracts the matching row with sign 1.
SESSIONS = Table(
    "sessions",
    "user_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, events bigint, "
    "purchases bigint, purchase_cents bigint, sign bigint",
    partition=("end_day", "cast(ended_at as date)"),
    merge=_merge_session_changes,
)


def current_sessions(store: BatchStore) -> DataFrame:
    """Return the current state of all sessions, including open ones."""
    return store.read(SESSIONS).drop("sign")


def update_sessions(store: BatchStore, batch: EventBatch) -> None:
    """Merge new events into each user's sessions and append only the changes.

    Sessions are partitioned by end date. Partitions older than the day before the batch's
    earliest event cannot be affected, so they are pruned.
    """
    if not batch.days:
        return
    min_end_day = str(min(batch.days) - timedelta(days=1))
    candidate_partitions = [
        day for day in store.partitions(SESSIONS) if day >= min_end_day
    ]
    existing = _merge_session_changes(
        filter_by_batch_keys(
            store.changes(SESSIONS, candidate_partitions), batch.events, ["user_id"]
        )
    )
    spans = aggregate_slot_spans(
        with_time_slots(batch.events),
        F.count("*").alias("events"),
        F.count_if(is_type("purchase")).alias("purchases"),
        sum_if(is_type("purchase"), "value_cents").alias("purchase_cents"),
    )
    updated = merge_spans(
        spans.select(*_SESSION_COLUMNS).union(existing.select(*_SESSION_COLUMNS)),
        _TOTAL_COLUMNS,
    )
    changes = updated.select(*_SESSION_COLUMNS, F.lit(1).alias("sign"))
    store.append(
        SESSIONS,
        _merge_session_changes(
            changes.union(existing.select(*_SESSION_COLUMNS, F.lit(-1)))
        ),
    )
