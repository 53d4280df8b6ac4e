"""Monthly point-in-time customer snapshots, for backtests without look-ahead bias.

A raw row takes effect in the first month that starts after its arrival. Features are aggregated by
customer and effective month, and running totals produce snapshots for the months with changes.
Forward-filling the unchanged months comes last, so the filled rows are never aggregated.
"""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import date_of, date_range, month_start
from shoplens.functions.numbers import null_to_zero, sums
from shoplens.operators.common.lookups import join_lookup
from shoplens.operators.customers import profiles
from shoplens.operators.prepare.events import (
    EVENT_FIELDS,
    is_incomplete,
    normalise_events,
)
from shoplens.operators.prepare.orders import order_headers, priced_lines
from shoplens.shop import Shop
from shoplens.sources.store import BatchStore, Table

SNAPSHOTS = Table(
    "customer_snapshots",
    "month date, customer_id bigint, tier string, opted_in boolean, orders bigint, "
    "net_cents bigint, last_order_date date, offers bigint, visit_days bigint",
    partition=("as_of", "month"),
)
VISIT_LOOKBACK_DAYS = 30


def _next_month(time_col: Column | str) -> Column:
    return F.add_months(month_start(time_col), 1).alias("as_of")


def _purchase_features(
    order_lines_df: DataFrame, shop_orders_df: DataFrame
) -> DataFrame:
    """Return order counts and net revenue with the month in which they take effect.

    A line counts once both it and its order have arrived. An order counts with its first such line.
    """
    by_order_month = priced_lines(order_lines_df, "loaded_at").groupBy(
        "order_id", _next_month("loaded_at")
    )
    orders_df = order_headers(shop_orders_df, "loaded_at").distinct()
    is_first = F.row_number().over(Window.partitionBy("order_id").orderBy("as_of")) == 1
    return join_lookup(
        by_order_month.agg(*sums("net_cents")).withColumn(
            "orders", is_first.cast("long")
        ),
        orders_df,
        "order_id",
        "inner",
    ).select(
        "customer_id",
        F.greatest("as_of", _next_month("loaded_at")).alias("as_of"),
        "orders",
        "net_cents",
        "order_date",
    )


def _offer_features(sends_df: DataFrame) -> DataFrame:
    first_sends_df = (
        sends_df.filter("treated")
        .groupBy("customer_id", "campaign")
        .agg(F.min("sent_at"))
    )
    return first_sends_df.select(
        "customer_id", _next_month("min(sent_at)"), F.lit(1).alias("offers")
    )


def _visit_features(site_events_df: DataFrame) -> DataFrame:
    """Count each customer's distinct visit days in the lookback window before each month.

    A later delivery of an event may supersede an earlier one.
    """
    sort_fields = EVENT_FIELDS[: EVENT_FIELDS.index("customer_id") + 1]
    sort_key = F.struct(
        *[expr for name in sort_fields for expr in (F.isnull(name), F.col(name))]
    )
    event_window = Window.partitionBy("event_id").orderBy("as_of")
    event_date = date_of("event.ts")
    month = F.col("month")
    return (
        normalise_events(site_events_df.filter(~is_incomplete()))
        .groupBy("event_id", _next_month("received_at"))
        .agg(F.min(sort_key).alias("event"))
        .withColumn("event", F.min("event").over(event_window))
        .withColumn("until", F.lead("as_of").over(event_window))
        .withColumn(
            "month",
            F.explode(
                date_range(
                    _next_month(event_date), event_date + VISIT_LOOKBACK_DAYS, "month"
                )
            ),
        )
        .filter(
            (month >= F.col("as_of")) & (F.isnull("until") | (month < F.col("until")))
        )
        .groupBy("event.customer_id", month.alias("as_of"))
        .agg(F.count_distinct(event_date).alias("visit_days"))
    )


def build_snapshots(shop: Shop, first_month: date, last_month: date) -> DataFrame:
    """Return a snapshot of every open account as of the start of each month in the given range."""
    accounts_df = shop.table("shop_customers").withColumn(
        "as_of", _next_month("signed_up_at")
    )
    updates_df = shop.table("customer_updates").withColumn(
        "as_of", _next_month("received_at")
    )
    states_df = profiles.sign_up_states(accounts_df, "as_of")
    states_df = states_df.union(profiles.update_states(updates_df, "as_of"))
    feature_dfs = [
        states_df,
        _purchase_features(shop.table("order_lines"), shop.table("shop_orders")),
        _offer_features(shop.table("campaign_sends")),
        _visit_features(shop.table("site_events")),
    ]
    latest_columns = ("closed", "tier", "opted_in", "order_date")
    sum_columns = ("orders", "net_cents", "offers")
    max_exprs = [F.max(name).alias(name) for name in latest_columns]
    customer_window = Window.partitionBy("customer_id").orderBy("as_of")
    valid_until = F.least(
        F.add_months(F.lead("as_of").over(customer_window), -1), F.lit(last_month)
    )
    months = date_range(F.greatest("as_of", F.lit(first_month)), "until", "month")
    visit_days = F.when(F.col("month") == F.col("as_of"), F.col("visit_days"))
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), feature_dfs)
        .groupBy("customer_id", "as_of")
        .agg(*max_exprs, *sums(*sum_columns, "visit_days"))
        .withColumns(
            {name: F.max(name).over(customer_window) for name in latest_columns}
        )
        .withColumns(
            {
                name: null_to_zero(F.sum(name).over(customer_window))
                for name in sum_columns
            }
        )
        .withColumn("until", valid_until)
        .filter("NOT closed")
        .withColumn("month", F.explode(months))
        .select(
            F.col("month").alias("as_of"),
            "customer_id",
            *[F.col(field)["value"].alias(field) for field in ("tier", "opted_in")],
            "orders",
            "net_cents",
            F.col("order_date").alias("last_order_date"),
            "offers",
            null_to_zero(visit_days).alias("visit_days"),
        )
    )


def customer_snapshots(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append the missing months to the customer snapshot table and return the full history."""
    shop = Shop(spark, folder)
    store = BatchStore(spark, output)
    loaded_at = F.col("loaded_at")
    watermark = F.coalesce(
        F.lit(store.progress.get("as_of")).cast("date"), date_of(F.min(loaded_at))
    )
    first_month, last_month = (
        shop.table("shop_orders")
        .agg(_next_month(watermark), month_start(F.max(loaded_at)))
        .first()
    )
    if last_month and first_month <= last_month:
        store.append(
            SNAPSHOTS,
            build_snapshots(shop, first_month, last_month).withColumnRenamed(
                "as_of", "month"
            ),
        )
        store.commit(as_of=last_month.isoformat())
    return store.read(SNAPSHOTS).withColumnRenamed("month", "as_of")
