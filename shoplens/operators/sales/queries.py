"""Sales reports built from a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.sales import (
    concentration,
    margins,
    order_values,
    outlets,
    products,
    totals,
)
from shoplens.shop import Shop
from shoplens.sources import order_feed


def sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders, buyers, revenue and average order value at each grain from day to year."""
    return totals.sales_kpis(Shop(spark, folder).orders())


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales by category and brand, with subtotals and a grand total."""
    return totals.sales_rollup(Shop(spark, folder).sales("category", "brand"))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five products by revenue in each category."""
    return products.top_products(Shop(spark, folder).sales("category"))


def abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every sold product as A, B or C by cumulative revenue share."""
    return products.abc_classes(Shop(spark, folder).sales())


def approx_order_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 order value by month and customer segment."""
    return order_values.approx_order_value_percentiles(
        Shop(spark, folder).orders("segment")
    )


def sales_channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue for the shop itself and for each marketplace."""
    shop = Shop(spark, folder)
    documents = order_feed.valid_documents(
        order_feed.parse_messages(shop.table("order_feed"))
    )
    marketplace_orders = order_feed.filter_non_cancelled_orders(
        order_feed.latest_documents(documents)
    )
    return outlets.sales_channel_mix(shop.orders(), marketplace_orders)


def category_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Break each category's monthly gross revenue into discounts, refunds, cost and margin."""
    return margins.category_margins(Shop(spark, folder).sales("category", "unit_cost"))


def return_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's return rate and flag those unusually high for their category."""
    return margins.return_hotspots(Shop(spark, folder).sales("category"))


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return each buyer decile's share of annual revenue."""
    return concentration.revenue_concentration(Shop(spark, folder).orders())
