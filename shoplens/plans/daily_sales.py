"""Incremental refresh of the daily sales summary from each new export."""

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.common.lookups import with_attributes
from shoplens.operators.prepare.orders import priced_lines
from shoplens.plans.ledger import book_lines
from shoplens.shop import Shop
from shoplens.sources.arrivals import BATCHES, arrival_batches
from shoplens.sources.changes import (
    CHANGE_COMPACTION_INTERVAL,
    KEY_COMPACTION_INTERVAL,
    first_seen,
    make_sum_merge,
)
from shoplens.sources.store import BatchStore, Table

_DAILY_KEY = ("order_date", "category")

COUNTED_ORDERS = Table(
    "counted_orders",
    "order_id bigint, category string",
    fold_every=KEY_COMPACTION_INTERVAL,
)
DAILY_SALES = Table(
    "daily_sales",
    "order_date date, category string, orders bigint, units bigint, discount_cents bigint, "
    "net_cents bigint",
    merge=make_sum_merge(*_DAILY_KEY),
    fold_every=CHANGE_COMPACTION_INTERVAL,
)


def _update_daily_totals(store: BatchStore, booked_lines: DataFrame) -> None:
    """Add order lines to the totals for their order date, regardless of how late they arrive.

    A late line may belong to an order already counted, so orders are deduplicated across batches.
    """
    orders = booked_lines.select("order_id", *_DAILY_KEY).distinct()
    new_orders = first_seen(store, COUNTED_ORDERS, orders, ["order_id", "category"])
    line_deltas = booked_lines.selectExpr(
        *_DAILY_KEY, "0 orders", "quantity units", "discount_cents", "net_cents"
    )
    deltas = line_deltas.union(new_orders.selectExpr(*_DAILY_KEY, "1", "0", "0", "0"))
    store.append(DAILY_SALES, DAILY_SALES.merge(deltas))


def daily_sales_refresh(
    spark: SparkSession, folder: str, output: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Ingest the orders and lines loaded since the last run, and return the stored summary."""
    shop = Shop(spark, folder)
    store = BatchStore(spark, output)
    exports = [shop.table("order_lines"), shop.table("shop_orders")]
    products = shop.table("products")
    watermark = store.progress.get("loaded_until")
    for batch_end, (lines, orders) in arrival_batches(
        exports, "loaded_at", watermark, batches
    ):
        booked_lines = book_lines(store, priced_lines(lines), orders)
        _update_daily_totals(
            store, with_attributes(booked_lines, products, "product_id", ["category"])
        )
        store.commit(loaded_until=batch_end)
    return store.read(DAILY_SALES)
