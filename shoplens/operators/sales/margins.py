"""Sales margins after discounts, returns and cost of goods sold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns
from shoplens.functions.dates import month_start
from shoplens.functions.numbers import to_cents, safe_divide, sum_if, sums
from shoplens.sources.checkpoints import materialize


def with_costs(sales: DataFrame) -> DataFrame:
    """Add ``cost_cents`` to each order line; null where ``unit_cost`` is missing."""
    require_columns(sales, "quantity", "unit_cost")
    return sales.withColumn("cost_cents", F.col("quantity") * to_cents("unit_cost"))


def category_margins(sales: DataFrame) -> DataFrame:
    """Break gross revenue down to margin per month and category.

    Returned lines are treated as refunded and restocked. Revenue from products with no known cost
    is reported separately so that it does not inflate the margin. Discounts, refunds, uncosted
    revenue, cost and margin sum to gross revenue.
    """
    amount_cols = ("gross_cents", "discount_cents")
    require_columns(
        sales, "order_date", "category", "returned", "net_cents", *amount_cols
    )
    not_returned = ~F.col("returned")
    has_cost = F.isnotnull("cost_cents")
    costed_revenue = F.col("margin_cents") + F.col("cost_cents")
    return (
        with_costs(sales)
        .groupBy(month_start("order_date").alias("month"), "category")
        .agg(
            *sums(*amount_cols),
            sum_if(~not_returned, "net_cents").alias("refund_cents"),
            sum_if(not_returned & ~has_cost, "net_cents").alias("uncosted_cents"),
            sum_if(not_returned, "cost_cents").alias("cost_cents"),
            sum_if(not_returned, F.col("net_cents") - F.col("cost_cents")).alias(
                "margin_cents"
            ),
        )
        .withColumn("margin_rate", safe_divide("margin_cents", costed_revenue))
    )


def return_hotspots(
    sales: DataFrame, min_returns: int = 5, min_score: float = 3.0
) -> DataFrame:
    """Compare each product's return rate with the rest of its category using a pooled z-score.

    A product is flagged as a ``hotspot`` if it reaches both ``min_returns`` and ``min_score``,
    which makes random variation an unlikely cause.
    """
    require_columns(sales, "product_id", "category", "returned", "net_cents")
    product_totals = materialize(
        sales.groupBy("product_id", "category").agg(
            F.count("*").alias("lines"),
            F.count_if("returned").alias("returns"),
            sum_if(F.col("returned"), "net_cents").alias("refund_cents"),
        )
    )
    category_totals = materialize(
        product_totals.groupBy("category").agg(
            F.sum("lines").alias("all_lines"), F.sum("returns").alias("all_returns")
        )
    )
    peer_lines = F.col("all_lines") - F.col("lines")
    return_rate = safe_divide("returns", "lines")
    pooled_rate = safe_divide("all_returns", "all_lines")
    peer_rate = safe_divide(F.col("all_returns") - F.col("returns"), peer_lines)
    variance = safe_divide(
        pooled_rate * (1 - pooled_rate) * safe_divide("all_lines", "lines"), peer_lines
    )
    z_score = safe_divide(return_rate - peer_rate, F.sqrt(variance))
    is_hotspot = (F.col("returns") >= min_returns) & (z_score >= min_score).eqNullSafe(
        True
    )
    return product_totals.join(category_totals, "category").select(
        *product_totals.columns,
        return_rate.alias("return_rate"),
        peer_rate.alias("peer_rate"),
        z_score.alias("z_score"),
        is_hotspot.alias("hotspot"),
    )
