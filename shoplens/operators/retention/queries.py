"""Retention reports built from a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.retention import (
    activation,
    cohorts,
    first_orders,
    lifecycle,
    repurchase,
    rfm,
)
from shoplens.shop import Shop


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Report the share of each monthly cohort that buys in each subsequent month."""
    return cohorts.cohort_retention(Shop(spark, folder).orders())


def cohort_ltv(spark: SparkSession, folder: str) -> DataFrame:
    """Report cumulative revenue per customer for each monthly cohort."""
    return cohorts.cohort_ltv(Shop(spark, folder).orders())


def customer_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, retained, resurrected and lapsed buyers per month."""
    return cohorts.customer_flows(Shop(spark, folder).orders())


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Report the share of each cohort that makes a second purchase within 180 days."""
    return repurchase.repeat_purchase_rate(Shop(spark, folder).orders())


def repurchase_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the survival curve for days from first to second purchase."""
    return repurchase.repurchase_survival(Shop(spark, folder).orders())


def purchase_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the days between purchases for each customer segment."""
    return repurchase.purchase_intervals(Shop(spark, folder).orders("segment"))


def replenishment_due(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers due to repurchase a product within 30 days of the latest order date."""
    return repurchase.replenishment_due(Shop(spark, folder).sales())


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign recency, frequency and monetary (RFM) scores and a segment to each customer."""
    return rfm.rfm_segments(Shop(spark, folder).orders())


def approx_rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ``rfm_segments`` using approximate quantiles as cut points."""
    return rfm.rfm_segments(Shop(spark, folder).orders(), exact=False)


def rfm_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Report customer transitions between RFM segments over the last year."""
    return rfm.rfm_migration(Shop(spark, folder).orders())


def lifecycle_status(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each customer as active, at risk or churned."""
    return lifecycle.lifecycle_status(Shop(spark, folder).orders())


def winback_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 customers by revenue who are overdue given their mean purchase gap."""
    return lifecycle.winback_targets(Shop(spark, folder).orders())


def first_order_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Report one-year retention by the first order's main category and discount use."""
    return first_orders.first_order_retention(Shop(spark, folder).sales("category"))


def signup_activation(spark: SparkSession, folder: str) -> DataFrame:
    """Report the share of each month's new accounts that place an order within 30 days."""
    shop = Shop(spark, folder)
    return activation.signup_activation(shop.table("shop_customers"), shop.orders())
