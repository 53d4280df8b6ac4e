"""Retention and subsequent spend by the attributes of a customer's first order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns, require_positive
from shoplens.functions.dates import days_between
from shoplens.functions.numbers import safe_divide, sum_if, sums
from shoplens.operators.common.series import reporting_date
from shoplens.operators.retention.histories import customer_window
from shoplens.sources.checkpoints import materialize


def first_order_outcomes(
    orders: DataFrame, attribute_cols: Sequence[str], horizon_days: int
) -> DataFrame:
    """Return each customer's first-order attributes and repeat activity within the horizon.

    ``repeated`` and ``later_cents`` exclude orders placed on the first order date. Customers
    observed for fewer than ``horizon_days`` are excluded.
    """
    require_columns(
        orders, "customer_id", "order_id", "ordered_at", "order_date", "net_cents"
    )
    require_columns(orders, *attribute_cols)
    require_positive(horizon_days=horizon_days)
    daily_totals = orders.groupBy("customer_id", "order_date").agg(
        F.min(F.struct("ordered_at", "order_id", *attribute_cols)).alias("first"),
        *sums("net_cents"),
    )
    in_horizon = days_between("first_date", "order_date").between(1, horizon_days)
    customers = materialize(
        daily_totals.withColumn(
            "first_date", F.first("order_date").over(customer_window("order_date"))
        )
        .groupBy("customer_id")
        .agg(
            F.min("first").alias("first"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("latest"),
            F.bool_or(in_horizon).alias("repeated"),
            sum_if(in_horizon, "net_cents").alias("later_cents"),
        )
    )
    observed_days = days_between("first_date", reporting_date(customers, "latest"))
    return customers.filter(observed_days >= horizon_days).select(
        "customer_id",
        *[f"first.{name}" for name in attribute_cols],
        "repeated",
        "later_cents",
    )


def first_order_retention(sales: DataFrame, horizon_days: int = 365) -> DataFrame:
    """Compute repeat rate and later spend by the first order's main category and discount use."""
    order_cols = ("customer_id", "order_id", "ordered_at", "order_date")
    require_columns(sales, *order_cols, "category", "discount_cents", "net_cents")
    main_category = F.min_by("category", F.struct(-F.col("net_cents"), "category"))
    orders = (
        sales.groupBy(*order_cols, "category")
        .agg(*sums("discount_cents", "net_cents"))
        .groupBy(*order_cols)
        .agg(
            main_category.alias("entry_category"),
            (F.sum("discount_cents") > 0).alias("discounted"),
            *sums("net_cents"),
        )
    )
    attribute_cols = ["entry_category", "discounted"]
    customer_count = F.count("*")
    repeat_count = F.count_if("repeated")
    return (
        first_order_outcomes(orders, attribute_cols, horizon_days)
        .groupBy(*attribute_cols)
        .agg(
            customer_count.alias("customers"),
            repeat_count.alias("repeaters"),
            safe_divide(repeat_count, customer_count).alias("repeat_rate"),
            safe_divide(F.sum("later_cents"), customer_count).alias(
                "later_cents_per_customer"
            ),
        )
    )
