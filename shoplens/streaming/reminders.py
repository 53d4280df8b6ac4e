"""Abandoned cart reminders for visitors who add to a cart and then neither add more nor buy.

A reminder cannot be retracted, so it is emitted only once no late event that would still be
accepted could prevent it. Cart and purchase events are appended on arrival, and each batch reads
back only the hour buckets needed to finalize the events its watermark has passed.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.checks import require
from shoplens.functions.dates import timestamp_ntz_literal, time_bucket
from shoplens.functions.numbers import sum_if, sums
from shoplens.operators.behaviour.sessions import (
    SLOT_KEY,
    event_order_key,
    aggregate_slot_spans,
    with_time_slots,
)
from shoplens.operators.common.windows import with_range_blocks
from shoplens.operators.prepare.events import MAX_DELAY, is_type
from shoplens.sources.checkpoints import materialize
from shoplens.sources.store import BatchStore, Table
from shoplens.streaming.events import EventBatch

IDLE_TIMEOUT = timedelta(hours=2)

OUTBOX = Table(
    "cart_reminders",
    "event_id bigint, user_id bigint, product_id bigint, remind_at timestamp_ntz, "
    "cart_adds bigint, cart_cents bigint",
)
CART_EVENTS = Table(
    "cart_events",
    "hour_no bigint, event_id bigint, user_id bigint, product_id bigint, ts timestamp_ntz, "
    "event_type string, value_cents bigint",
    partition=("day", "cast(ts as date)"),
)
# The last finalized event of each open cart, with the running totals up to that event.
OPEN_CARTS = Table(
    "growing_carts",
    "event_id bigint, user_id bigint, product_id bigint, ts timestamp_ntz, event_type string, "
    "cart_adds bigint, cart_cents bigint",
)
_HOUR = timedelta(hours=1)
_TOTAL_COLUMNS = ("cart_adds", "cart_cents")


def _finalized_carts(events: DataFrame) -> DataFrame:
    """Return the last event and totals of each run of finalized (``settled``) cart events.

    Runs ended by a finalized purchase are excluded. A run is ``idle`` if no event follows within
    the idle timeout. A time slot is shorter than that timeout, so only its last event can be idle
    and slots can be pre-aggregated before sorting each user's history.
    """
    slot_window = Window.partitionBy(*SLOT_KEY, "block", "settled")
    last_purchase = F.max(F.when(is_type("purchase"), event_order_key())).over(
        slot_window
    )
    is_unpurchased = F.isnull("last_purchase") | (
        event_order_key() > F.col("last_purchase")
    )
    slotted_events = with_time_slots(with_range_blocks(events, ["user_id", "ts"]))
    spans = aggregate_slot_spans(
        slotted_events.withColumn("last_purchase", last_purchase),
        F.bool_or(is_type("purchase")).alias("bought"),
        F.max(F.struct("ts", "event_id", "event_type", "product_id")).alias("last"),
        *[sum_if(is_unpurchased, name).alias(name) for name in _TOTAL_COLUMNS],
        by=["block", "settled"],
    )
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    next_within_timeout = (
        F.lead("started_at").over(user_window) <= F.col("ended_at") + IDLE_TIMEOUT
    )
    outcome_flags = {
        "idle": ~next_within_timeout.eqNullSafe(True),
        "paid": F.lead(F.col("bought") & F.col("settled"), default=False).over(
            user_window
        ),
    }
    starts_new_run = F.col("bought") | F.lag("idle", default=False).over(user_window)
    return (
        spans.withColumns(outcome_flags)
        .withColumn("restarts", starts_new_run)
        .withColumn("run", F.count_if("restarts").over(user_window))
        .filter("settled")
        .groupBy("user_id", "run")
        .agg(
            F.max(F.struct("last.*", "idle", "paid")).alias("last"),
            *sums(*_TOTAL_COLUMNS),
        )
        .select("user_id", "last.*", *_TOTAL_COLUMNS)
        .filter(is_type("cart") & (F.col("idle") | ~F.col("paid")))
    )


def _finalize_cart_events(store: BatchStore, stream_time: str) -> None:
    """Finalize events whose idle timeout expired more than ``MAX_DELAY`` before ``stream_time``."""
    watermark = datetime.fromisoformat(stream_time) - MAX_DELAY - IDLE_TIMEOUT
    prev_watermark = datetime.fromisoformat(store.progress["settled_until"])
    if watermark <= prev_watermark:
        return
    lookahead_end = watermark + IDLE_TIMEOUT
    days = [
        day
        for day in store.partitions(CART_EVENTS)
        if str(prev_watermark.date()) <= day <= str(lookahead_end)
    ]
    hour_bounds = [
        time_bucket(timestamp_ntz_literal(ts), _HOUR)
        for ts in (prev_watermark, lookahead_end)
    ]
    open_carts = store.read(OPEN_CARTS)
    carts = materialize(
        _finalized_carts(
            store.read(CART_EVENTS, days)
            .filter(
                F.col("hour_no").between(*hour_bounds)
                & (F.col("ts") >= timestamp_ntz_literal(prev_watermark))
            )
            .withColumns({"cart_adds": F.lit(1), "cart_cents": F.col("value_cents")})
            .select(*open_carts.columns)
            .union(open_carts)
            .withColumn("settled", F.col("ts") < timestamp_ntz_literal(watermark))
        )
    )
    store.append(
        OUTBOX, carts.filter("idle").withColumn("remind_at", F.col("ts") + IDLE_TIMEOUT)
    )
    store.replace(OPEN_CARTS, carts.filter(~F.col("idle")))
    store.progress["settled_until"] = watermark.isoformat()


def update_cart_reminders(store: BatchStore, batch: EventBatch) -> None:
    """Append newly finalized reminders to the outbox.

    Stream time is the minimum of the latest event time and the latest arrival time, so a device
    whose clock runs ahead cannot trigger reminders early.
    """
    progress = store.progress
    require(
        "ended" not in progress, f"the input of {store.folder} has been declared ended"
    )
    if batch.days:
        new_events = batch.events.filter(is_type("cart", "purchase"))
        store.append(
            CART_EVENTS, new_events.withColumn("hour_no", time_bucket("ts", _HOUR))
        )
        max_event_time = batch.events.agg(F.max("ts")).first()[0]
        progress["event_clock"] = max(
            progress.get("event_clock", ""), max_event_time.isoformat()
        )
    first_arrival, last_arrival = batch.deliveries.agg(
        F.min("received_at"), F.max("received_at")
    ).first()
    if last_arrival and "event_clock" in progress:
        progress.setdefault("settled_until", (first_arrival - MAX_DELAY).isoformat())
        _finalize_cart_events(
            store, min(progress["event_clock"], last_arrival.isoformat())
        )


def mark_end_of_stream(store: BatchStore) -> None:
    """Flush reminders that only a further delivery could have prevented, and reject further input.

    Stopping the query alone does not flush them. This function is idempotent.
    """
    if "ended" not in store.progress:
        if "event_clock" in store.progress:
            _finalize_cart_events(store, store.progress["event_clock"])
        store.commit(ended=True)
