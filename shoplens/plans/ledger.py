"""Incremental join of order lines to their orders across batches, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import date_of
from shoplens.sources.changes import (
    KEY_COMPACTION_INTERVAL,
    first_seen,
    filter_by_batch_keys,
)
from shoplens.sources.checkpoints import write_scratch_table
from shoplens.sources.store import BatchStore, Table

ORDERS = Table(
    "orders",
    "order_id bigint, customer_id bigint, ordered_at timestamp_ntz",
    fold_every=KEY_COMPACTION_INTERVAL,
)
EARLY_LINES = Table(
    "early_lines",
    "order_id bigint, product_id bigint, quantity bigint, discount_cents bigint, net_cents bigint",
    fold_every=KEY_COMPACTION_INTERVAL,
)
SEEN_LINES = Table("seen_lines", "line_id bigint", fold_every=KEY_COMPACTION_INTERVAL)


def filter_unseen_lines(store: BatchStore, lines_df: DataFrame) -> DataFrame:
    """Deduplicate priced lines against earlier batches, for sources with at-least-once delivery."""
    return first_seen(store, SEEN_LINES, lines_df, ["line_id"])


def book_lines(
    store: BatchStore, lines_df: DataFrame, shop_orders_df: DataFrame
) -> DataFrame:
    """Ingest new priced lines and raw orders, and return the lines newly booked as sales.

    A line that arrives before its order is written once and buffered with no expiry, then matched
    when the order first arrives. Lines whose order has no customer or timestamp are dropped.
    """
    join_keys = ["order_id"]
    early_lines_df = store.changes(EARLY_LINES)
    orders_df = shop_orders_df.select(
        *join_keys, "customer_id", "ordered_at"
    ).dropDuplicates(join_keys)
    released_df = filter_by_batch_keys(
        early_lines_df, first_seen(store, ORDERS, orders_df, join_keys), join_keys
    )
    unbooked_df = write_scratch_table(
        lines_df.select(*early_lines_df.columns).unionByName(released_df)
    )

    known_orders_df = filter_by_batch_keys(
        store.changes(ORDERS), unbooked_df, join_keys
    ).withColumn("arrived", F.lit(True))
    joined_df = write_scratch_table(
        unbooked_df.join(known_orders_df, join_keys, "left")
    )
    store.append(EARLY_LINES, joined_df.filter(F.isnull("arrived")))
    return (
        joined_df.dropna(subset=["customer_id", "ordered_at"])
        .withColumn("order_date", date_of("ordered_at"))
        .drop("arrived")
    )


def read_pending_lines(store: BatchStore) -> DataFrame:
    """Return the buffered lines whose order has not arrived yet."""
    return store.read(EARLY_LINES).join(store.read(ORDERS), "order_id", "anti")
