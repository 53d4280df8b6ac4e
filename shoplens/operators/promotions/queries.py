"""Discount and promotion reports built from a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.common.lookups import with_attributes
from shoplens.operators.prepare.orders import booked_lines, booked_orders
from shoplens.operators.promotions import (
    audiences,
    campaigns,
    coupons,
    discounts,
    entitlements,
    lift,
    prices,
)
from shoplens.shop import Shop
from shoplens.sources.checkpoints import materialize
from shoplens.sources.reports import OutputFolder


def discount_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Report volume, cost, revenue and returns by discount band."""
    return discounts.discount_bands(Shop(spark, folder).sales())


def discount_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Report the relationship between discount and quantity sold in each category."""
    return discounts.discount_elasticity(Shop(spark, folder).sales("category"))


def discount_reliance(spark: SparkSession, folder: str) -> DataFrame:
    """Report the discounted share of each customer's purchases."""
    return discounts.discount_reliance(Shop(spark, folder).sales())


def best_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Find the discount level with the highest revenue per line in each category."""
    return discounts.best_discount(Shop(spark, folder).sales("category"))


def promo_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the promotion calendar from the discounts applied to sales."""
    return lift.promo_periods(Shop(spark, folder).sales("category"))


def promo_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the lift of each inferred promotion, using the other categories as the control."""
    daily_totals = materialize(
        lift.daily_category_totals(Shop(spark, folder).sales("category"))
    )
    return lift.promo_lift(daily_totals, lift.promo_periods(daily_totals))


def coupon_redemptions(spark: SparkSession, folder: str) -> DataFrame:
    """Report revenue, cost, reuse and redemptions outside the validity period per coupon code."""
    shop = Shop(spark, folder)
    orders = booked_orders(
        shop.table("order_lines"), shop.table("shop_orders"), "coupon_code"
    )
    return coupons.coupon_redemptions(orders, shop.table("promotions"))


def campaign_incrementality(spark: SparkSession, folder: str) -> DataFrame:
    """Report each campaign's 14-day incremental effect relative to its holdout group."""
    shop = Shop(spark, folder)
    return campaigns.campaign_incrementality(
        shop.table("campaign_sends"), shop.orders()
    )


def price_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report units sold in the four weeks before and after each list price change."""
    shop = Shop(spark, folder)
    return prices.price_change_impact(shop.sales(), shop.table("price_changes"))


def true_discount_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each promotion's savings against the lowest prices in the preceding 30 days."""
    shop = Shop(spark, folder)
    return prices.true_discount_audit(
        shop.sales("category"),
        shop.table("promotions"),
        shop.table("price_changes"),
        shop.table("products"),
    )


def promotion_audiences(spark: SparkSession, folder: str) -> DataFrame:
    """Count each promotion's new, active and lapsed buyers, and how many reorder within 90 days."""
    shop = Shop(spark, folder)
    return audiences.promotion_audiences(
        shop.sales("category"), shop.table("promotions")
    )


def campaign_fatigue(spark: SparkSession, folder: str) -> DataFrame:
    """Report how campaign response varies with the number of offers a customer has received."""
    shop = Shop(spark, folder)
    return campaigns.campaign_fatigue(shop.table("campaign_sends"), shop.orders())


def discount_reconciliation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Match each discount to its source offer, and write monthly totals and unexplained lines."""
    shop = Shop(spark, folder)
    output_folder = OutputFolder(spark, output)
    lines = booked_lines(
        shop.table("order_lines"), shop.table("shop_orders"), "coupon_code"
    )
    sales = with_attributes(lines, shop.table("products"), "product_id", ["category"])
    offer_tables = shop.table("promotions"), shop.table("campaign_sends")
    sources = output_folder.table(
        "discount_sources", entitlements.discount_sources(sales, *offer_tables)
    )
    output_folder.table("monthly_discounts", entitlements.monthly_discounts(sources))
    output_folder.table(
        "unexplained_discounts", sources.filter("source = 'unexplained'")
    )
    return sources
