"""Clean order lines and orders, with amounts in integer cents.

Revenue is ``net_cents``: after discount, with returned lines included. The exports contain
duplicates, and rows with the same id are identical.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns
from shoplens.functions.dates import date_of
from shoplens.functions.numbers import (
    BASIS_POINTS,
    to_cents,
    null_to_zero,
    integer_divide,
    sums,
)
from shoplens.operators.common.lookups import join_lookup, with_attributes

LINE_COLUMNS = (
    "line_id",
    "order_id",
    "product_id",
    "quantity",
    "gross_amount",
    "discount",
    "returned",
)
SALES_COLUMNS = (
    "line_id",
    "order_id",
    "customer_id",
    "product_id",
    "ordered_at",
    "order_date",
    "brand",
    "category",
    "segment",
    "country",
    "quantity",
    "gross_cents",
    "discount_bp",
    "discount_cents",
    "net_cents",
    "returned",
)
ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "segment",
    "lines",
    "units",
    "net_cents",
)


def line_quality_checks() -> dict[str, Column]:
    """Return row-level data quality failure conditions for raw lines; none evaluates to null."""
    return {
        "no_product": F.isnull("product_id"),
        "bad_quantity": F.isnull("quantity") | (F.col("quantity") <= 0),
        "bad_amount": F.isnull("gross_amount") | (F.col("gross_amount") < 0),
        "bad_discount": F.isnotnull("discount") & ~F.col("discount").between(0, 1),
    }


def _valid_lines(order_lines: DataFrame) -> DataFrame:
    require_columns(order_lines, *LINE_COLUMNS)
    for is_invalid in line_quality_checks().values():
        order_lines = order_lines.filter(~is_invalid)
    return order_lines


def priced_lines(order_lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Return deduplicated valid lines in cents, with ``extra_cols``; discounts round half up."""
    require_columns(order_lines, *extra_cols)
    scaled_discount = F.col("gross_cents") * F.col("discount_bp") + BASIS_POINTS // 2
    return (
        _valid_lines(order_lines)
        .select(
            "line_id",
            "order_id",
            "product_id",
            "quantity",
            to_cents("gross_amount").alias("gross_cents"),
            null_to_zero(F.round(F.col("discount") * BASIS_POINTS).cast("long")).alias(
                "discount_bp"
            ),
            F.coalesce("returned", F.lit(False)).alias("returned"),
            *extra_cols,
        )
        .dropDuplicates(["line_id"])
        .withColumn("discount_cents", integer_divide(scaled_discount, BASIS_POINTS))
        .withColumn("net_cents", F.col("gross_cents") - F.col("discount_cents"))
    )


def order_headers(shop_orders: DataFrame, *extra_cols: str) -> DataFrame:
    """Return orders with a customer and timestamp, adding ``order_date``; duplicates are kept."""
    require_columns(shop_orders, "order_id", "customer_id", "ordered_at", *extra_cols)
    return shop_orders.filter(
        F.isnotnull("customer_id") & F.isnotnull("ordered_at")
    ).select(
        "order_id",
        "customer_id",
        "ordered_at",
        date_of("ordered_at").alias("order_date"),
        *extra_cols,
    )


def booked_lines(
    order_lines: DataFrame, shop_orders: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return sales lines with the order's ``extra_cols`` but no product or customer attributes."""
    # Deduplicate on all columns rather than on the join key alone. The join then gets its own
    # shuffle on both sides, so AQE can split partitions skewed by orders with very many lines.
    orders = order_headers(shop_orders, *extra_cols).distinct()
    return join_lookup(priced_lines(order_lines), orders, "order_id", "inner")


def bought_products(order_lines: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Return the products and orders of ``booked_lines``, for reports that use distinct sets.

    Duplicate lines are kept to avoid shuffling all lines, so amounts are omitted.
    """
    products = _valid_lines(order_lines).select("order_id", "product_id")
    return join_lookup(
        products, order_headers(shop_orders).distinct(), "order_id", "inner"
    )


def sales_lines(
    order_lines: DataFrame,
    shop_orders: DataFrame,
    products: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Build the sales DataFrame: one row per valid line of an order with a customer and timestamp."""
    lines = booked_lines(order_lines, shop_orders)
    lines = with_attributes(lines, products, "product_id", ["brand", "category"])
    lines = with_attributes(lines, customers, "customer_id", ["segment", "country"])
    return lines.select(*SALES_COLUMNS)


def rejected_lines(order_lines: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Return the distinct lines that ``sales_lines`` rejects, with the first matching ``reason``."""
    require_columns(order_lines, *LINE_COLUMNS)
    require_columns(shop_orders, "order_id", "customer_id", "ordered_at")
    order_state = (
        F.when(F.isnull("customer_id"), "guest_order")
        .when(F.isnull("ordered_at"), "undated_order")
        .otherwise("ok")
    )
    orders = shop_orders.select("order_id", order_state.alias("order_state")).distinct()
    line_errors = [
        F.when(is_invalid, name) for name, is_invalid in line_quality_checks().items()
    ]
    reason = F.coalesce(*line_errors, "order_state", F.lit("no_order"))
    return (
        join_lookup(order_lines, orders, "order_id")
        .select(*LINE_COLUMNS, reason.alias("reason"))
        .filter(F.col("reason") != "ok")
        .distinct()
    )


def _order_measures() -> list[Column]:
    return [
        F.count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        *sums("gross_cents", "discount_cents", "net_cents"),
        F.count_if("returned").alias("returned_lines"),
    ]


def order_totals(sales: DataFrame) -> DataFrame:
    """Aggregate sales lines into the orders DataFrame: line count, units and revenue per order."""
    require_columns(sales, *SALES_COLUMNS)
    by_order = sales.groupBy("order_id", "customer_id", "order_date", "segment")
    return by_order.agg(*_order_measures()).select(*ORDER_COLUMNS)


def booked_orders(
    order_lines: DataFrame, shop_orders: DataFrame, *extra_cols: str
) -> DataFrame:
    """Compute order totals directly from the raw tables, with the order's ``extra_cols``.

    Lines are pre-aggregated before the join, so it is one-to-one, cannot be skewed, and needs no
    shuffle beyond those of the two aggregations.
    """
    totals = priced_lines(order_lines).groupBy("order_id").agg(*_order_measures())
    return (
        order_headers(shop_orders, *extra_cols)
        .dropDuplicates(["order_id"])
        .join(totals, "order_id")
    )
