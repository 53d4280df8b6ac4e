"""Customer activation: conversion from sign-up to first order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns, require_positive
from shoplens.functions.dates import date_of, days_between, month_start
from shoplens.functions.numbers import safe_divide
from shoplens.operators.common.series import scalar_aggregate
from shoplens.operators.retention.histories import customer_totals


def signup_activation(
    customers: DataFrame, orders: DataFrame, within_days: int = 30
) -> DataFrame:
    """Count accounts per sign-up month that first order within ``within_days``, later or never.

    Only accounts whose activation window is fully covered by the order data are included. Older
    accounts may be missing their true first order, and newer ones have an incomplete window.
    """
    require_columns(customers, "customer_id", "signed_up_at")
    require_positive(within_days=within_days)
    buyers = customer_totals(
        orders, None, F.min("order_date").alias("first_order_date")
    )
    min_signup_date = scalar_aggregate(buyers, F.min("first_order_date"))
    max_signup_date = F.date_sub(
        scalar_aggregate(buyers, F.max("last_order_date")), within_days
    )
    days_to_first_order = days_between(date_of("signed_up_at"), "first_order_date")
    return (
        customers.filter(
            date_of("signed_up_at").between(min_signup_date, max_signup_date)
        )
        .join(buyers, "customer_id", "left")
        .groupBy(month_start("signed_up_at").alias("month"))
        .agg(
            F.count("*").alias("accounts"),
            F.count_if(days_to_first_order <= within_days).alias("activated"),
            F.count_if(days_to_first_order > within_days).alias("activated_later"),
            F.count_if(days_to_first_order.isNull()).alias("never_ordered"),
        )
        .withColumn("activation_rate", safe_divide("activated", "accounts"))
    )
