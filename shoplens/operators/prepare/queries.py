"""Entry points that build the prepared DataFrames from a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.prepare import events, orders
from shoplens.shop import Shop


def sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid order lines with amounts in cents and product and customer attributes."""
    shop = Shop(spark, folder)
    return orders.sales_lines(
        shop.table("order_lines"),
        shop.table("shop_orders"),
        shop.table("products"),
        shop.table("shop_customers"),
    )


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the line count, units and revenue of each order."""
    return Shop(spark, folder).orders("segment").select(*orders.ORDER_COLUMNS)


def clean_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return one normalised row per tracked event."""
    return events.clean_events(Shop(spark, folder).table("site_events"))
