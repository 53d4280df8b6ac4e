"""Incrementally match purchases with the preceding views of the same product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import MICROS_PER_SECOND, to_epoch_micros, seconds_between
from shoplens.functions.numbers import integer_divide
from shoplens.operators.common.windows import SplitWindow
from shoplens.operators.prepare.events import is_type
from shoplens.sources.changes import filter_by_batch_keys
from shoplens.sources.checkpoints import write_scratch_table
from shoplens.sources.store import BatchStore, Table
from shoplens.streaming.events import EventBatch, expand_days

_MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def _latest_matches(matches: DataFrame) -> DataFrame:
    """Keep each purchase's match with the most views, which is current as views are append-only."""
    best_match = F.max_by(F.struct(*matches.columns), "views").alias("match")
    return matches.groupBy("event_id").agg(best_match).select("match.*")


PRODUCT_EVENTS = Table(
    "product_events",
    "hour_no bigint, user_id bigint, product_id bigint, event_id bigint, ts timestamp_ntz, "
    "event_type string",
    partition=("day", "cast(ts as date)"),
)
VIEWED_PURCHASES = Table(
    "viewed_purchases",
    "event_id bigint, user_id bigint, product_id bigint, ts timestamp_ntz, views bigint, "
    "first_view_at timestamp_ntz, seconds_to_buy double",
    partition=("month", "trunc(cast(ts as date), 'month')"),
    merge=_latest_matches,
)


def views_before_purchases(events: DataFrame) -> DataFrame:
    """For each purchase, summarise the user's views of that product in the preceding hour.

    Each purchase is exploded into a row at each boundary of its lookback window, and the events
    are scanned in reverse time order. The difference between the running view counts at the two
    boundaries is the number of views. This avoids joining views to purchases, and a skewed
    (user, product) key is split across tasks like any other range of rows.
    """
    is_view = F.col("viewed")
    ts_micros = to_epoch_micros("ts")
    sort_times = F.when(is_view, F.array(ts_micros)).otherwise(
        F.array(ts_micros - _MICROS_PER_HOUR, ts_micros)
    )
    purchase_cols = ["event_id", "user_id", "product_id", "ts"]
    timeline = (
        events.filter(is_type("view", "purchase") & F.isnotnull("product_id"))
        .select(*purchase_cols, is_type("view").alias("viewed"))
        .withColumn("clock", F.explode(sort_times))
    )
    reverse_window = SplitWindow(
        ["user_id", "product_id"], ["clock", "viewed", "event_id"]
    ).reversed()
    boundaries = reverse_window.scan(
        timeline,
        totals={"views_ahead": is_view.cast("long")},
        latest={"next_view_at": F.when(is_view, F.col("ts"))},
        only=~is_view,
    )
    view_count = F.max("views_ahead") - F.min("views_ahead")
    return (
        boundaries.groupBy(*purchase_cols)
        .agg(
            view_count.alias("views"),
            F.when(view_count > 0, F.min("next_view_at")).alias("first_view_at"),
        )
        .withColumn(
            "seconds_to_buy", seconds_between("first_view_at", "ts").cast("double")
        )
    )


def update_viewed_purchases(store: BatchStore, batch: EventBatch) -> None:
    """Recompute purchases that new events may affect, using their hour bucket and the previous one.

    Views with no affected purchase nearby are stored but not matched. Another purchase in the
    previous bucket may be recomputed with too few views, but in that case no new view affects it
    and its earlier match, which has the higher count, is kept on merge.
    """
    join_keys = ["hour_no", "user_id", "product_id"]
    hour = F.col("hour_no")
    new_events = batch.events.filter(
        is_type("view", "purchase") & F.isnotnull("product_id")
    )
    new_events = new_events.withColumn(
        "hour_no", integer_divide(to_epoch_micros("ts"), _MICROS_PER_HOUR)
    )
    store.append(PRODUCT_EVENTS, new_events)
    stored_events = store.changes(
        PRODUCT_EVENTS, expand_days(batch.days, before=1, after=1)
    )
    affected_keys = new_events.withColumn("hour_no", F.explode(F.array(hour, hour + 1)))
    purchase_keys = filter_by_batch_keys(
        stored_events.filter(is_type("purchase")), affected_keys, join_keys
    ).select(*join_keys)
    lookback_keys = write_scratch_table(
        purchase_keys.withColumn("hour_no", F.explode(F.array(hour - 1, hour)))
    )
    store.append(
        VIEWED_PURCHASES,
        views_before_purchases(
            filter_by_batch_keys(stored_events, lookback_keys, join_keys)
        ),
    )
