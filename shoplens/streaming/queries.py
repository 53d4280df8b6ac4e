"""Entry points that backfill the streaming jobs from a folder of raw tables.

Each replays the rows not yet processed into its output folder and returns the job's updated table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.arrivals import BATCHES
from shoplens.sources.checkpoints import new_scratch_dir
from shoplens.sources.store import BatchStore
from shoplens.sources.tables import read_table
from shoplens.streaming import (
    health,
    promotions,
    purchases,
    reminders,
    sessions,
    traffic,
)
from shoplens.streaming.events import View, set_aside, start_event_stream
from shoplens.streaming.runner import replay


def replay_events(
    spark: SparkSession, folder: str, output: str | None, batches: int, *views: View
) -> BatchStore:
    """Replay the tracker's event log into all the given views and return their store."""
    output = output or new_scratch_dir(spark)
    start_query = partial(start_event_stream, folder=output, views=views)
    replay(
        spark,
        folder,
        ["site_events"],
        "received_at",
        f"{output}/landing",
        start_query,
        batches,
    )
    return BatchStore(spark, output)


def stream_event_ingest(
    spark: SparkSession, folder: str, output: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Deduplicate events, quarantine incomplete and late deliveries, and maintain hourly counts."""
    store = replay_events(
        spark, folder, output, batches, set_aside, traffic.update_hourly_counts
    )
    return store.read(traffic.HOURLY_COUNTS)


def stream_sessions(
    spark: SparkSession, folder: str, output: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Maintain every user's sessions, including open ones."""
    store = replay_events(spark, folder, output, batches, sessions.update_sessions)
    return sessions.current_sessions(store)


def stream_cart_reminders(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    batches: int = BATCHES,
    ended: bool = True,
) -> DataFrame:
    """Emit a reminder for each cart that is idle for two hours, and return the outbox.

    Pass ``ended=False`` if the log will grow and be replayed into the same output again.
    """
    store = replay_events(
        spark, folder, output, batches, reminders.update_cart_reminders
    )
    if ended:
        reminders.mark_end_of_stream(store)
    return store.read(reminders.OUTBOX)


def stream_view_to_purchase(
    spark: SparkSession, folder: str, output: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Match each purchase with the views of its product in the preceding hour."""
    store = replay_events(
        spark, folder, output, batches, purchases.update_viewed_purchases
    )
    return store.read(purchases.VIEWED_PURCHASES).drop("ts")


def stream_trending_products(
    spark: SparkSession, folder: str, output: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Maintain the top ten products by visitor count for each one-day sliding window."""
    store = replay_events(
        spark, folder, output, batches, traffic.update_trending_products
    )
    return store.read(traffic.TRENDING_PRODUCTS)


def stream_promotion_monitor(
    spark: SparkSession, folder: str, output: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Track each promotion's daily revenue and cumulative discount cost."""
    output = output or new_scratch_dir(spark)
    start_query = partial(
        promotions.start_promotion_monitor,
        products=read_table(spark, folder, "products"),
        promotions=read_table(spark, folder, "promotions"),
        folder=output,
    )
    table_names = ["order_lines", "shop_orders"]
    replay(
        spark,
        folder,
        table_names,
        "loaded_at",
        f"{output}/landing",
        start_query,
        batches,
    )
    return promotions.promotion_days(BatchStore(spark, output))


def stream_tracker_health(
    spark: SparkSession, folder: str, output: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Count the tracker's deliveries and failed quality checks in each closed hourly window."""
    output = output or new_scratch_dir(spark)
    start_query = partial(health.start_health_monitor, folder=output)
    empty_df = health.hourly_health(read_table(spark, folder, "site_events")).limit(0)
    landing_dir = f"{output}/landing"
    session = health.create_monitor_session(spark)
    if not replay(
        session,
        folder,
        ["site_events"],
        "received_at",
        landing_dir,
        start_query,
        batches,
    ):
        return empty_df
    return spark.read.schema(empty_df.schema).parquet(f"{output}/tracker_health")
