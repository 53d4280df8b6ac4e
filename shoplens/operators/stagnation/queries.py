"""Growth and stagnation reports built from a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions.dates import Period
from shoplens.operators.stagnation import bridges, growth, renewal, seasons
from shoplens.shop import Shop

# Default comparison periods for the revenue bridges.
BASE_PERIOD = Period.year(2023)
CURRENT_PERIOD = Period.year(2024)


def revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue with growth rates and a three-month moving average."""
    return growth.revenue_growth(Shop(spark, folder).orders())


def stagnation_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of three or more consecutive months with at most 2% YoY growth."""
    return growth.stagnation_periods(revenue_growth(spark, folder))


def revenue_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each month's revenue change into buyer, order frequency and order value effects."""
    return growth.revenue_drivers(Shop(spark, folder).orders())


def new_vs_returning(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue from new and returning buyers."""
    return growth.new_vs_returning(Shop(spark, folder).orders())


def segment_contribution(
    spark: SparkSession,
    folder: str,
    base: Period = BASE_PERIOD,
    current: Period = CURRENT_PERIOD,
) -> DataFrame:
    """Return each category's contribution to revenue growth between two periods."""
    return bridges.segment_contribution(
        Shop(spark, folder).sales("category"), base, current
    )


def price_volume_mix(
    spark: SparkSession,
    folder: str,
    base: Period = BASE_PERIOD,
    current: Period = CURRENT_PERIOD,
) -> DataFrame:
    """Decompose each category's revenue change into volume, mix, price and entry/exit effects."""
    return bridges.price_volume_mix(
        Shop(spark, folder).sales("category"), base, current
    )


def customer_revenue_bridge(
    spark: SparkSession,
    folder: str,
    base: Period = BASE_PERIOD,
    current: Period = CURRENT_PERIOD,
) -> DataFrame:
    """Split the revenue change by customer segment and movement type (new, lost, etc.)."""
    return bridges.customer_revenue_bridge(
        Shop(spark, folder).orders("segment"), base, current
    )


def revenue_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Score each category's daily revenue against its same-weekday baseline."""
    return seasons.revenue_anomalies(Shop(spark, folder).sales("category"))


def seasonal_adjustment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trend, seasonal index and adjusted revenue per category and month."""
    return seasons.seasonal_adjustment(Shop(spark, folder).sales("category"))


def cohort_revenue_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Return quarterly revenue and revenue retention by acquisition-year cohort."""
    return renewal.cohort_revenue_layers(Shop(spark, folder).orders())


def range_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of each category's quarterly revenue from products in their first year."""
    return renewal.range_freshness(Shop(spark, folder).sales("category", "launched_on"))
