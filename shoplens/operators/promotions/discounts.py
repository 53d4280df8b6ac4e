"""Sales by discount depth. These reports show correlation, not causation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns, require_positive
from shoplens.functions.numbers import BASIS_POINTS, integer_divide, safe_divide, sums
from shoplens.operators.common.ranking import top_k_per_group
from shoplens.operators.sales.totals import return_rate


def discount_bands(sales: DataFrame, width_bp: int = 250) -> DataFrame:
    """Aggregate volume, discount cost, revenue and returns per band, labelled by its upper bound."""
    require_columns(
        sales, "discount_bp", "quantity", "discount_cents", "net_cents", "returned"
    )
    require_positive(width_bp=width_bp)
    band = integer_divide(F.col("discount_bp") + (width_bp - 1), width_bp) * width_bp
    return sales.groupBy(band.alias("band_bp")).agg(
        F.count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        *sums("discount_cents", "net_cents"),
        safe_divide(F.sum("quantity"), F.count("*")).alias("units_per_line"),
        return_rate(),
    )


def discount_elasticity(
    sales: DataFrame, by: str = "category", min_lines: int = 30
) -> DataFrame:
    """Estimate price elasticity per group by regressing log(quantity) on log(1 - discount).

    Free gifts are excluded because the logarithm is undefined, as are groups with fewer than
    ``min_lines`` lines or a single discount level.
    """
    require_columns(sales, by, "discount_bp", "quantity")
    log_quantity = F.log("quantity")
    log_price = F.log(1 - F.col("discount_bp") / BASIS_POINTS)
    return (
        sales.filter(F.col("discount_bp") < BASIS_POINTS)
        .groupBy(by)
        .agg(
            F.count("*").alias("lines"),
            F.round(F.regr_slope(log_quantity, log_price), 6).alias("elasticity"),
            F.round(F.regr_intercept(log_quantity, log_price), 6).alias("intercept"),
            (F.min("discount_bp") < F.max("discount_bp")).alias("varies"),
        )
        .filter(F.col("varies") & (F.col("lines") >= min_lines))
        .drop("varies")
    )


def discount_reliance(sales: DataFrame, deep_bp: int = 500) -> DataFrame:
    """Classify customers by their share of lines discounted by at least ``deep_bp``.

    Reliance is ``high`` for a share of at least 2/3, ``mixed`` for at least 1/3, else ``low``.
    """
    require_columns(sales, "customer_id", "discount_bp")
    lines = F.col("lines")
    deep_lines = F.col("deep_lines")
    reliance = F.when(3 * deep_lines >= 2 * lines, "high").when(
        3 * deep_lines >= lines, "mixed"
    )
    return (
        sales.groupBy("customer_id")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.col("discount_bp") >= deep_bp).alias("deep_lines"),
        )
        .withColumns(
            {
                "deep_share": safe_divide(deep_lines, lines),
                "reliance": reliance.otherwise("low"),
            }
        )
    )


def best_discount(
    sales: DataFrame, by: str = "category", min_lines: int = 30
) -> DataFrame:
    """Return each group's discount level with the highest revenue per line.

    Levels with fewer than ``min_lines`` lines are excluded.
    """
    require_columns(sales, by, "discount_bp", "net_cents")
    discount_levels = (
        sales.groupBy(by, "discount_bp")
        .agg(
            F.count("*").alias("lines"),
            safe_divide(F.sum("net_cents"), F.count("*")).alias("net_cents_per_line"),
        )
        .filter(F.col("lines") >= min_lines)
    )
    sort_cols = [F.desc("net_cents_per_line"), "discount_bp"]
    return top_k_per_group(discount_levels, [by], sort_cols, 1).drop("rank_no")
