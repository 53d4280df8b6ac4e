"""Sales totals by period and by hierarchy level."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require, require_columns
from shoplens.functions.dates import month_start
from shoplens.functions.numbers import safe_divide, sums
from shoplens.operators.retention.histories import customer_window

GRAINS = ("day", "week", "month", "quarter", "year")


def return_rate() -> Column:
    """Build an aggregate expression for the share of order lines that were returned."""
    return safe_divide(F.count_if("returned"), F.count("*")).alias("return_rate")


def sales_kpis(orders: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Compute orders, exact distinct buyers, revenue and average order value per grain and period.

    Periods are labelled by start date. Partial periods are included; those without orders are not.
    A buyer is counted on their first purchase day in a period, which makes the daily counts
    additive, so all grains can be rolled up at once.
    """
    require_columns(orders, "customer_id", "order_date", "net_cents")
    require(bool(grains) and set(grains) <= set(GRAINS), f"choose grains of {GRAINS}")

    def truncate_date(date_col: str, grain: str) -> Column:
        return F.col(date_col) if grain == "day" else F.trunc(date_col, grain)

    def build_period_struct(grain: str) -> Column:
        already_counted = truncate_date("previous_date", grain).eqNullSafe(
            truncate_date("order_date", grain)
        )
        return F.struct(
            F.lit(grain).alias("grain"),
            truncate_date("order_date", grain).alias("period"),
            F.count_if(~already_counted).alias("buyers"),
        )

    periods = F.array(*map(build_period_struct, dict.fromkeys(grains)))
    return (
        orders.groupBy("customer_id", "order_date")
        .agg(F.count("*").alias("orders"), *sums("net_cents"))
        .withColumn(
            "previous_date", F.lag("order_date").over(customer_window("order_date"))
        )
        .groupBy("order_date")
        .agg(*sums("orders", "net_cents"), periods.alias("periods"))
        .select("orders", "net_cents", F.inline("periods"))
        .groupBy("grain", "period")
        .agg(*sums("orders", "buyers", "net_cents"))
        .withColumn("aov_cents", safe_divide("net_cents", "orders"))
    )


def sales_rollup(
    sales: DataFrame, dims: Sequence[str] = ("category", "brand")
) -> DataFrame:
    """Roll up sales along a hierarchy, counting distinct orders separately at each level.

    ``rollup_level`` is the grouping ID: one bit per dimension, set where it is rolled up.
    """
    require(bool(dims), "a hierarchy needs at least one dimension")
    require_columns(sales, *dims, "order_id", "quantity", "net_cents", "returned")
    return (
        sales.rollup(*dims)
        .agg(
            F.grouping_id().cast("long").alias("rollup_level"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("quantity").alias("units"),
            *sums("net_cents"),
            return_rate(),
        )
        .filter(F.col("orders") > 0)
    )


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Build the monthly sales report: volumes, revenue, return rate and top category by revenue."""
    amount_cols = ("gross_cents", "discount_cents", "net_cents")
    require_columns(
        sales,
        "order_id",
        "customer_id",
        "order_date",
        "category",
        "quantity",
        "returned",
        *amount_cols,
    )
    lines = sales.withColumn("month", month_start("order_date"))
    orders = lines.groupBy("month", "customer_id", "order_id").agg(
        F.count("*").alias("lines"),
        F.count_if("returned").alias("returns"),
        F.sum("quantity").alias("units"),
        *sums(*amount_cols),
    )
    monthly_totals = orders.groupBy("month").agg(
        F.count("*").alias("orders"),
        F.count_distinct("customer_id").alias("buyers"),
        *sums("units", *amount_cols),
        safe_divide(F.sum("net_cents"), F.count("*")).alias("aov_cents"),
        safe_divide(F.sum("returns"), F.sum("lines")).alias("return_rate"),
    )
    top_categories = (
        lines.groupBy("month", "category")
        .agg(*sums("net_cents"))
        .groupBy("month")
        .agg(
            F.min_by("category", F.struct(-F.col("net_cents"), "category")).alias(
                "top_category"
            )
        )
    )
    return monthly_totals.join(top_categories, "month")
