"""Attribution reports from a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.attribution import markov, rules
from shoplens.shop import Shop


def last_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute purchases to the last view or click in the preceding 24 hours."""
    return rules.last_touch_attribution(Shop(spark, folder).events("value_cents"))


def channel_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return first-touch, last-touch and linear attribution per channel, with a 7-day lookback."""
    return rules.channel_attribution(
        Shop(spark, folder).events("value_cents", "landing_url")
    )


def markov_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute conversions to marketing channels by Markov removal effect."""
    return markov.markov_attribution(
        Shop(spark, folder).events("value_cents", "landing_url")
    )
