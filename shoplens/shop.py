"""Access to a directory of raw tables and the base DataFrames derived from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.common.lookups import with_attributes
from shoplens.operators.prepare.events import clean_events
from shoplens.operators.prepare.orders import (
    booked_lines,
    booked_orders,
    bought_products,
)
from shoplens.sources.tables import read_table


class Shop:
    """Builds the base DataFrames with only the requested columns.

    Spark cannot eliminate an unused lookup join because it does not know that a file's join key is
    unique, so attributes are joined only on request.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return a raw table with its declared schema."""
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.folder, name)
        return self._tables[name]

    def events(self, *extra_fields: str) -> DataFrame:
        """Return cleaned events with their ID, timestamp, user, type and any extra fields."""
        return clean_events(
            self.table("site_events"), ("ts", "user_id", "event_type", *extra_fields)
        )

    def sales(self, *product_attributes: str) -> DataFrame:
        """Return valid order lines with product attributes such as ``brand`` and ``category``."""
        lines_df = booked_lines(self.table("order_lines"), self.table("shop_orders"))
        return self._describe_products(lines_df, product_attributes)

    def bought(self, *product_attributes: str) -> DataFrame:
        """Return order-product pairs, possibly with duplicates. Cheaper than ``sales``."""
        lines_df = bought_products(self.table("order_lines"), self.table("shop_orders"))
        return self._describe_products(lines_df, product_attributes)

    def orders(self, *customer_attributes: str) -> DataFrame:
        """Return order totals with customer attributes such as ``segment`` and ``country``."""
        orders_df = booked_orders(self.table("order_lines"), self.table("shop_orders"))
        if not customer_attributes:
            return orders_df
        customers_df = self.table("shop_customers")
        return with_attributes(
            orders_df, customers_df, "customer_id", customer_attributes
        )

    def _describe_products(
        self, lines_df: DataFrame, attributes: Sequence[str]
    ) -> DataFrame:
        if not attributes:
            return lines_df
        return with_attributes(
            lines_df, self.table("products"), "product_id", attributes
        )
