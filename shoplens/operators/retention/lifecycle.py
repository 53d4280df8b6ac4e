"""Customer lifecycle status and win-back targeting."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require, require_columns, require_positive
from shoplens.functions.dates import days_between, month_start
from shoplens.functions.numbers import safe_divide
from shoplens.operators.retention.histories import customer_totals
from shoplens.operators.retention.rfm import score_customers

RISK_DAYS = 180
CHURN_DAYS = 365
OVERDUE_FACTOR = 2
MIN_PURCHASE_DAYS = 3


def _classify_status(risk_days: int, churn_days: int) -> Column:
    require(0 <= risk_days <= churn_days, "risk_days must lie between 0 and churn_days")
    return (
        F.when(F.col("recency_days") <= risk_days, "active")
        .when(F.col("recency_days") <= churn_days, "at_risk")
        .otherwise("churned")
        .alias("status")
    )


def _purchase_gap_stats(orders: DataFrame, as_of: date | None) -> DataFrame:
    """Return customer totals with the count and total length of gaps between purchase days."""
    return customer_totals(
        orders,
        as_of,
        F.min("order_date").alias("first_order_date"),
        (F.count_distinct("order_date") - 1).alias("gaps"),
    ).withColumn("span_days", days_between("first_order_date", "last_order_date"))


def _is_overdue(factor: float, min_purchase_days: int) -> Column:
    """Check if recency exceeds ``factor`` times the mean gap, cross-multiplied to avoid rounding."""
    require(min_purchase_days >= 2, "a rhythm needs at least two purchase days")
    exceeds_threshold = (
        F.col("recency_days") * F.col("gaps") > F.col("span_days") * factor
    )
    return (F.col("gaps") >= min_purchase_days - 1) & exceeds_threshold


def lifecycle_status(
    orders: DataFrame,
    risk_days: int = RISK_DAYS,
    churn_days: int = CHURN_DAYS,
    as_of: date | None = None,
) -> DataFrame:
    """Classify each customer as ``active``, ``at_risk`` or ``churned`` by order recency."""
    status = _classify_status(risk_days, churn_days)
    customers = customer_totals(orders, as_of)
    return customers.select("customer_id", "last_order_date", "recency_days", status)


def winback_targets(
    orders: DataFrame,
    overdue_factor: float = OVERDUE_FACTOR,
    min_purchase_days: int = MIN_PURCHASE_DAYS,
    k: int = 100,
    as_of: date | None = None,
) -> DataFrame:
    """Return the top ``k`` customers by revenue who are overdue given their mean purchase gap."""
    require_positive(overdue_factor=overdue_factor, k=k)
    is_overdue = _is_overdue(overdue_factor, min_purchase_days)
    return (
        _purchase_gap_stats(orders, as_of)
        .filter(is_overdue)
        .withColumn("mean_gap_days", safe_divide("span_days", "gaps"))
        .select("customer_id", "net_cents", "recency_days", "mean_gap_days")
        .orderBy(F.desc("net_cents"), "customer_id")
        .limit(k)
    )


def customer_sheet(
    orders: DataFrame, profiles: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return one row per buyer for retention campaigns: revenue, RFM segment, status and consent.

    A customer is contactable only if they have an explicit opt-in in ``profiles``.
    """
    require_columns(profiles, "customer_id", "opted_in")
    return (
        score_customers(_purchase_gap_stats(orders, as_of))
        .join(profiles.select("customer_id", "opted_in"), "customer_id", "left")
        .select(
            "customer_id",
            month_start("first_order_date").alias("cohort"),
            "orders",
            "net_cents",
            "recency_days",
            "rfm_segment",
            _classify_status(RISK_DAYS, CHURN_DAYS),
            _is_overdue(OVERDUE_FACTOR, MIN_PURCHASE_DAYS).alias("overdue"),
            F.coalesce("opted_in", F.lit(False)).alias("contactable"),
        )
    )
