"""Entry points that build customer tables and reports from a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.customers import households, tiers
from shoplens.shop import Shop
from shoplens.sources.reports import OutputFolder


def _tier_observations(shop: Shop) -> DataFrame:
    return tiers.tier_observations(
        shop.table("shop_customers"), shop.table("customer_updates")
    )


def customer_tier_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each customer's loyalty tier."""
    history = tiers.customer_tier_history(_tier_observations(Shop(spark, folder)))
    return OutputFolder(spark, output).table("customer_tier_history", history)


def revenue_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Return quarterly revenue and discounts by the customer's tier at order time."""
    shop = Shop(spark, folder)
    return tiers.revenue_by_tier(shop.orders(), _tier_observations(shop))


def identity_stitching(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each account to a household based on shared devices and email addresses."""
    shop = Shop(spark, folder)
    return households.identity_stitching(
        shop.events("customer_id"), shop.table("shop_customers")
    )


def household_acquisition(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much a household's additional accounts overstate monthly new customers."""
    orders = Shop(spark, folder).orders()
    return households.household_acquisition(orders, identity_stitching(spark, folder))
