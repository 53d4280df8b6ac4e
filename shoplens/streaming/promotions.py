"""Track promotion revenue and discount cost from the order and order line streams."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.numbers import sums
from shoplens.operators.common.lookups import with_attributes
from shoplens.operators.prepare.orders import priced_lines
from shoplens.operators.promotions.lift import is_promotion_active
from shoplens.plans.ledger import book_lines, filter_unseen_lines
from shoplens.sources.changes import CHANGE_COMPACTION_INTERVAL, make_sum_merge
from shoplens.sources.store import BatchStore, Table
from shoplens.streaming.runner import start_stream

PROMOTION_DAYS = Table(
    "promotion_days",
    "promo_id bigint, order_date date, lines bigint, net_cents bigint, discount_cents bigint",
    merge=make_sum_merge("promo_id", "order_date"),
    fold_every=CHANGE_COMPACTION_INTERVAL,
)


def promotion_days(store: BatchStore) -> DataFrame:
    """Return each promotion's current daily totals, with cumulative discount as ``spent_cents``."""
    running_discount = F.sum("discount_cents").over(
        Window.partitionBy("promo_id").orderBy("order_date")
    )
    return store.read(PROMOTION_DAYS).withColumn("spent_cents", running_discount)


def _add_to_totals(store: BatchStore, sales: DataFrame, promotions: DataFrame) -> None:
    """Append daily deltas. Each line is booked once, so amounts are additive even for past days."""
    deltas = (
        sales.groupBy("category", "order_date")
        .agg(F.count("*").alias("lines"), *sums("net_cents", "discount_cents"))
        .join(
            promotions.select("promo_id", "category", "start_date", "end_date"),
            "category",
        )
        .filter(is_promotion_active("order_date"))
    )
    store.append(PROMOTION_DAYS, deltas)


def start_promotion_monitor(
    order_lines: DataFrame,
    shop_orders: DataFrame,
    products: DataFrame,
    promotions: DataFrame,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains each promotion's daily totals. The first two inputs are streams.

    A line can arrive arbitrarily long before or after its order. A stream-stream join would have
    to keep every line in state indefinitely; the ledger buffers only lines awaiting their order.
    """

    def process_batch(store: BatchStore, batch_df: DataFrame) -> None:
        lines, orders = (
            batch_df.filter(F.isnotnull(source)).select(f"{source}.*")
            for source in ("line", "order")
        )
        booked_lines = book_lines(
            store, filter_unseen_lines(store, priced_lines(lines)), orders
        )
        sales = with_attributes(booked_lines, products, "product_id", ["category"])
        _add_to_totals(store, sales, promotions)

    combined_stream = order_lines.select(F.struct("*").alias("line")).unionByName(
        shop_orders.select(F.struct("*").alias("order")), allowMissingColumns=True
    )
    return start_stream(combined_stream, folder, process_batch, every)
