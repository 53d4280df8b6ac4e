"""Streaming distinct visitor counts, per hour and per product over 24-hour sliding windows.

The stored tables track which visitors have already been counted. Each batch looks up only its own
visitors and appends deltas for the new ones, so counts stay exact without a full recomputation.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import hour_of, timestamp_ntz_literal, time_bucket
from shoplens.operators.common.ranking import top_k_per_group
from shoplens.operators.prepare.events import is_type
from shoplens.sources.changes import (
    CHANGE_COMPACTION_INTERVAL,
    first_seen,
    filter_by_batch_keys,
    make_sum_merge,
)
from shoplens.sources.checkpoints import write_scratch_table
from shoplens.sources.store import BatchStore, Table
from shoplens.streaming.events import EVENTS, EventBatch, expand_days

TRENDING_TOP_K = 10

_HOUR = timedelta(hours=1)
# Trending windows slide by one time slot and are identified by the index of their first slot.
_SLOT_HOURS, _WINDOW_SLOTS = 6, 4


def _top_products(counts: DataFrame) -> DataFrame:
    order_by = [F.desc("users"), "product_id"]
    ranked = top_k_per_group(counts, ["window_start"], order_by, TRENDING_TOP_K)
    return ranked.select("window_start", "rank_no", "product_id", "users")


def _merge_rankings(contenders: DataFrame) -> DataFrame:
    """Re-rank products by their latest count, which is the maximum since counts never decrease."""
    latest_counts = contenders.groupBy("window_start", "product_id").agg(
        F.max("users").alias("users")
    )
    return _top_products(latest_counts)


HOURLY_VISITORS = Table(
    "hourly_visitors",
    "hour_no bigint, hour_start timestamp_ntz, event_type string, user_id bigint",
    partition=("day", "cast(hour_start as date)"),
)
HOURLY_COUNTS = Table(
    "hourly_counts",
    "hour_start timestamp_ntz, event_type string, events bigint, users bigint, value_cents bigint",
    merge=make_sum_merge("hour_start", "event_type"),
    fold_every=CHANGE_COMPACTION_INTERVAL,
)
PRODUCT_VISITORS = Table(
    "product_visitors",
    "hour_no bigint, window_start timestamp_ntz, product_id bigint, users bigint",
    partition=("day", "cast(window_start as date)"),
    merge=make_sum_merge("hour_no", "window_start", "product_id"),
)
TRENDING_PRODUCTS = Table(
    "trending_products",
    "window_start timestamp_ntz, rank_no bigint, product_id bigint, users bigint",
    merge=_merge_rankings,
    fold_every=CHANGE_COMPACTION_INTERVAL,
)


def update_hourly_counts(store: BatchStore, batch: EventBatch) -> None:
    """Update the event count, distinct user count and total value per hour and event type."""
    events = batch.events.withColumns(
        {"hour_no": time_bucket("ts", _HOUR), "hour_start": hour_of("ts")}
    )
    keys = ["hour_no", "event_type", "user_id"]
    visits = events.select("hour_start", *keys).distinct()
    new_visitors = first_seen(store, HOURLY_VISITORS, visits, keys, batch.days)
    deltas = events.selectExpr(
        "hour_start", "event_type", "1 events", "0 users", "value_cents"
    )
    deltas = deltas.union(
        new_visitors.selectExpr("hour_start", "event_type", "0", "1", "0")
    )
    store.append(HOURLY_COUNTS, HOURLY_COUNTS.merge(deltas))


def _product_visits(events: DataFrame, new: bool) -> DataFrame:
    slot = time_bucket("ts", _SLOT_HOURS * _HOUR).alias("slot")
    visits = events.filter(is_type("view", "cart") & F.isnotnull("product_id"))
    return visits.select("product_id", "user_id", slot, F.lit(new).alias("new"))


def _count_new_visitors(visits: DataFrame) -> DataFrame:
    """Count users per window and product whose visits in that window are all flagged ``new``.

    Visits are aggregated into sets of slots per user and product before being exploded to windows.
    """

    def collect_windows(condition: Column) -> Column:
        slots = F.collect_set(F.when(condition, F.col("slot")))
        return F.flatten(
            F.transform(slots, lambda slot: F.sequence(slot - _WINDOW_SLOTS + 1, slot))
        )

    new_windows = F.array_except(
        collect_windows(F.col("new")), collect_windows(~F.col("new"))
    )
    window_start = timestamp_ntz_literal(datetime.min) + F.make_dt_interval(
        hours=F.col("hour_no").cast("int")
    )
    return (
        visits.groupBy("product_id", "user_id")
        .agg(new_windows.alias("windows"))
        .withColumn("slot", F.explode("windows"))
        .groupBy((F.col("slot") * _SLOT_HOURS).alias("hour_no"), "product_id")
        .agg(F.count("*").alias("users"))
        .withColumn("window_start", window_start)
    )


def update_trending_products(store: BatchStore, batch: EventBatch) -> None:
    """Update the top 10 products by distinct visitors in 24-hour windows sliding every 6 hours.

    Visitors are deduplicated against events from earlier batches. Only products with new visitors
    can move up in rank, so only the top 10 of those are appended as ranking candidates.
    """
    new_visits = _product_visits(batch.events, new=True)
    prior_events = store.committed().read(
        EVENTS, expand_days(batch.days, before=1, after=1)
    )
    prior_visits = filter_by_batch_keys(
        _product_visits(prior_events, new=False), new_visits, ["product_id", "user_id"]
    )
    deltas = write_scratch_table(
        _count_new_visitors(new_visits.unionByName(prior_visits))
    )
    stored_counts = store.changes(PRODUCT_VISITORS, expand_days(batch.days, before=1))
    candidate_counts = deltas.unionByName(
        filter_by_batch_keys(stored_counts, deltas, ["hour_no", "product_id"])
    )
    store.append(
        TRENDING_PRODUCTS, _top_products(PRODUCT_VISITORS.merge(candidate_counts))
    )
    store.append(PRODUCT_VISITORS, deltas)
