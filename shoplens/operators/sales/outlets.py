"""Revenue by sales channel: the shop itself and third-party marketplaces."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns
from shoplens.functions.dates import (
    date_of,
    last_complete_month,
    month_index,
    month_start,
)
from shoplens.functions.numbers import growth_rate, safe_divide, sums
from shoplens.operators.common.series import reporting_date
from shoplens.sources.checkpoints import materialize


def sales_channel_mix(orders: DataFrame, marketplace_orders: DataFrame) -> DataFrame:
    """Compute orders, revenue, revenue share and YoY growth per complete month and sales channel.

    ``marketplace_orders`` must have one row per non-cancelled order, at its latest revision.
    """
    require_columns(orders, "order_date", "net_cents")
    require_columns(marketplace_orders, "market", "ordered_at", "net_cents")
    shop_sales = orders.select(
        F.lit("own_shop").alias("outlet"), "order_date", "net_cents"
    )
    marketplace_sales = marketplace_orders.select(
        F.concat(F.lit("market:"), "market").alias("outlet"),
        date_of("ordered_at").alias("order_date"),
        "net_cents",
    )
    monthly = materialize(
        shop_sales.unionByName(marketplace_sales)
        .groupBy(month_start("order_date").alias("month"), "outlet")
        .agg(
            F.count("*").alias("orders"),
            *sums("net_cents"),
            F.max("order_date").alias("latest")
        )
    )
    prior_year_window = (
        Window.partitionBy("outlet")
        .orderBy(month_index("month"))
        .rangeBetween(-12, -12)
    )
    month_total_cents = F.sum("net_cents").over(Window.partitionBy("month"))
    is_complete_month = F.col("month") <= last_complete_month(
        reporting_date(monthly, "latest")
    )
    return monthly.filter(is_complete_month).select(
        "month",
        "outlet",
        "orders",
        "net_cents",
        safe_divide("net_cents", month_total_cents).alias("revenue_share"),
        growth_rate("net_cents", F.sum("net_cents").over(prior_year_window)).alias(
            "yoy"
        ),
    )
