"""Basket reports from a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.baskets import pairs, patterns
from shoplens.shop import Shop


def basket_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of brands that are bought together, with support, confidence and lift."""
    return pairs.basket_affinity(Shop(spark, folder).bought("brand"))


def similar_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's ten most similar products, based on co-views."""
    return pairs.similar_products(Shop(spark, folder).events("product_id"))


def frequent_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Return sets of two to five products that are frequently bought together."""
    return patterns.frequent_bundles(Shop(spark, folder).bought())


def purchase_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return sequences of two to four categories bought in order by at least 1% of customers."""
    return patterns.purchase_sequences(Shop(spark, folder).bought("category"))
