"""Customer order histories aggregated at daily, monthly or lifetime grain.

Each operator starts with an aggregation that Spark applies map-side, before the shuffle. This
leaves at most one row per customer and day, so window partitions stay small even under heavy skew,
such as a reseller who places a third of all orders.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns
from shoplens.functions.dates import days_between, month_start
from shoplens.functions.numbers import sums
from shoplens.operators.common.series import reporting_date, until
from shoplens.sources.checkpoints import materialize


def customer_window(period_col: str) -> WindowSpec:
    """Return a window partitioned by customer and ordered by ``period_col``."""
    return Window.partitionBy("customer_id").orderBy(period_col)


def customer_months(orders: DataFrame, as_of: date | None = None) -> DataFrame:
    """Aggregate orders, revenue and ``latest`` order date by customer and month; add ``cohort``."""
    require_columns(orders, "customer_id", "order_date", "net_cents")
    return (
        until(orders, as_of)
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(
            F.count("*").alias("orders"),
            *sums("net_cents"),
            F.max("order_date").alias("latest"),
        )
        .withColumn("cohort", F.first("month").over(customer_window("month")))
    )


def customer_totals(
    orders: DataFrame, as_of: date | None = None, *extra_aggs: Column
) -> DataFrame:
    """Compute order count, revenue, last order date, recency and ``extra_aggs`` per customer."""
    require_columns(orders, "customer_id", "order_date", "net_cents")
    customers = materialize(
        until(orders, as_of)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count("*").alias("orders"),
            *sums("net_cents"),
            *extra_aggs,
        )
    )
    as_of_date = reporting_date(customers, "last_order_date", as_of)
    return customers.withColumn(
        "recency_days", days_between("last_order_date", as_of_date)
    )


def first_repeat_purchases(orders: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return ``first_date``, ``observed_days`` and ``days_to_repeat`` for each customer.

    Additional orders on the first order date do not count as repeat purchases. ``days_to_repeat``
    is null if the customer has no order on a later date.
    """
    require_columns(orders, "customer_id", "order_date")
    purchase_days = until(orders, as_of).select("customer_id", "order_date").distinct()
    elapsed_days = days_between("first_date", "order_date")
    customers = materialize(
        purchase_days.withColumn(
            "first_date", F.first("order_date").over(customer_window("order_date"))
        )
        .groupBy("customer_id", "first_date")
        .agg(
            F.min(F.when(elapsed_days > 0, elapsed_days)).alias("days_to_repeat"),
            F.max("order_date").alias("latest"),
        )
    )
    observed_days = days_between(
        "first_date", reporting_date(customers, "latest", as_of)
    )
    return customers.withColumn("observed_days", observed_days).drop("latest")
