"""Entry points that build visitor behaviour reports from a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.behaviour import (
    audience,
    conversion,
    funnels,
    journeys,
    sessions,
    sketches,
    visitors,
)
from shoplens.shop import Shop
from shoplens.sources.reports import OutputFolder


def active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily and trailing seven-day active users, and their ratio (stickiness)."""
    return audience.active_users(Shop(spark, folder).events())


def activity_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Return traffic and purchase share by weekday and hour."""
    return audience.activity_heatmap(Shop(spark, folder).events())


def visitor_return_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Return retention and cumulative buyers for each weekly cohort of new visitors."""
    return audience.visitor_return_cohorts(Shop(spark, folder).events())


def sessionize(spark: SparkSession, folder: str) -> DataFrame:
    """Split each user's events into sessions at inactivity gaps of more than 30 minutes."""
    return sessions.sessionize(Shop(spark, folder).events())


def session_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily session count, bounce rate, conversion rate and average duration."""
    return sessions.session_kpis(sessionize(spark, folder))


def funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count users who progress from their first view to a click and a purchase within 24 hours."""
    return funnels.funnel(Shop(spark, folder).events())


def checkout_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sessions that reach each checkout step, by week and device."""
    return funnels.checkout_funnel(Shop(spark, folder).events("device_kind"))


def event_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return transition counts and probabilities between event types."""
    return journeys.event_transitions(Shop(spark, folder).events())


def session_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return session paths with their frequency and average event count."""
    return journeys.session_paths(Shop(spark, folder).events())


def search_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Return add-to-cart conversions and session exits per search term."""
    return journeys.search_conversion(Shop(spark, folder).events("search_term"))


def cart_abandonment(spark: SparkSession, folder: str) -> DataFrame:
    """Return cart outcomes within 24 hours, by day and category."""
    shop = Shop(spark, folder)
    events = shop.events("product_id", "value_cents")
    return conversion.cart_abandonment(events, shop.table("products"))


def product_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each product's view-to-purchase conversion rate with its category's."""
    shop = Shop(spark, folder)
    return conversion.product_conversion(
        shop.events("product_id"), shop.table("products")
    )


def robot_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's peak activity metrics and flag suspected bots."""
    return visitors.robot_users(Shop(spark, folder).events("product_id"))


def approx_active_users(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write daily user sketches and use them to estimate daily, weekly and monthly active users."""
    daily_sketches = sketches.daily_user_sketches(Shop(spark, folder).events())
    stored_sketches = OutputFolder(spark, output).table(
        "daily_user_sketches", daily_sketches
    )
    return sketches.approx_active_users(stored_sketches)


def approx_brand_overlap(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a sketch of each brand's viewers and estimate pairwise audience overlap."""
    shop = Shop(spark, folder)
    brand_sketches = sketches.brand_audience_sketches(
        shop.events("product_id"), shop.table("products")
    )
    stored_sketches = OutputFolder(spark, output).table(
        "brand_audience_sketches", brand_sketches
    )
    return sketches.approx_brand_overlap(stored_sketches)
