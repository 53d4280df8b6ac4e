"""Current-state tables, maintained incrementally from change logs.

Both merges are order-independent, so a batch never needs to read the target table. It appends one
row per affected order or customer, and the rows are compacted periodically.
"""

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.customers import profiles
from shoplens.shop import Shop
from shoplens.sources import order_feed
from shoplens.sources.arrivals import BATCHES, arrival_batches
from shoplens.sources.changes import CHANGE_COMPACTION_INTERVAL
from shoplens.sources.store import BatchStore, Table

MARKETPLACE_ORDERS = Table(
    "marketplace_orders",
    order_feed.DOCUMENT_SCHEMA,
    merge=order_feed.latest_documents,
    fold_every=CHANGE_COMPACTION_INTERVAL,
)
PROFILES = Table(
    "profiles",
    "customer_id bigint, signed_up boolean, closed boolean, "
    "tier struct<changed_at timestamp_ntz, update_id bigint, value string>, "
    "country struct<changed_at timestamp_ntz, update_id bigint, value string>, "
    "opted_in struct<changed_at timestamp_ntz, update_id bigint, value boolean>, "
    "updates bigint, last_changed_at timestamp_ntz",
    merge=profiles.merge_states,
    fold_every=CHANGE_COMPACTION_INTERVAL,
)


def order_feed_upsert(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    num_batches: int = BATCHES,
) -> DataFrame:
    """Upsert marketplace messages received since the last run and return the current order lines.

    The store holds the latest document for each order. A cancellation is kept as a tombstone, so a
    late-arriving older revision cannot restore the order.
    """
    feed_df = Shop(spark, folder).table("order_feed")
    store = BatchStore(spark, output)
    watermark = store.progress.get("received_until")
    for batch_end, (messages_df,) in arrival_batches(
        [feed_df], "received_at", watermark, num_batches
    ):
        documents_df = order_feed.valid_documents(
            order_feed.parse_messages(messages_df)
        )
        store.append(MARKETPLACE_ORDERS, order_feed.latest_documents(documents_df))
        store.commit(received_until=batch_end)
    return order_feed.explode_document_lines(
        order_feed.filter_non_cancelled_orders(store.read(MARKETPLACE_ORDERS))
    )


def customer_profile_merge(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    num_batches: int = BATCHES,
) -> DataFrame:
    """Merge new sign-ups and updates received since the last run, and return the open profiles.

    A closed account is excluded from the result immediately. Its fields are purged from the table's
    files at the next compaction.
    """
    shop = Shop(spark, folder)
    store = BatchStore(spark, output)
    accounts_df = shop.table("shop_customers")
    change_log_df = shop.table("customer_updates")

    sign_ups_df = accounts_df.join(
        store.changes(PROFILES).filter("signed_up"), "customer_id", "anti"
    )
    store.append(PROFILES, profiles.sign_up_states(sign_ups_df))
    store.commit()

    watermark = store.progress.get("received_until")
    for batch_end, (updates_df,) in arrival_batches(
        [change_log_df], "received_at", watermark, num_batches
    ):
        store.append(
            PROFILES, profiles.merge_states(profiles.update_states(updates_df))
        )
        store.commit(received_until=batch_end)
    return profiles.open_profiles(store.read(PROFILES))
