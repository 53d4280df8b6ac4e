"""Monthly revenue growth, stagnation periods and revenue drivers.

All reports cover complete months only, because a partial month would look like a sharp decline.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns, require_positive
from shoplens.functions.dates import last_complete_month, month_index, month_start
from shoplens.functions.numbers import (
    BASIS_POINTS,
    growth_rate,
    safe_divide,
    sum_if,
    sums,
    to_wide_decimal,
)
from shoplens.operators.common.series import (
    fill_calendar,
    with_run_ids,
    scalar_aggregate,
    reporting_date,
    until,
)
from shoplens.operators.retention.histories import customer_months
from shoplens.sources.checkpoints import materialize

MAX_GROWTH_BP = 200


def _complete_months(monthly: DataFrame, as_of: date | None) -> DataFrame:
    """Gap-fill monthly totals through the last complete month.

    ``monthly`` must have a ``latest`` column holding each month's latest order date.
    """
    monthly = materialize(monthly)
    last_month = last_complete_month(reporting_date(monthly, "latest", as_of))
    first_month = scalar_aggregate(monthly, F.min("month"))
    return fill_calendar(
        monthly.drop("latest"), "month", first_month, last_month, "month"
    )


def _monthly_revenue(
    orders: DataFrame, as_of: date | None, *measures: Column
) -> DataFrame:
    require_columns(orders, "order_date", "net_cents")
    orders_by_month = until(orders, as_of).groupBy(
        month_start("order_date").alias("month")
    )
    return _complete_months(
        orders_by_month.agg(
            *sums("net_cents"), *measures, F.max("order_date").alias("latest")
        ),
        as_of,
    )


def _lag_months(col_name: str, months: int) -> Column:
    return F.lag(col_name, months).over(Window.orderBy("month"))


def _is_stagnant(current: Column, prior: Column, max_growth_bp: int) -> Column:
    is_low_growth = (
        to_wide_decimal(current - prior) * BASIS_POINTS
        <= to_wide_decimal(prior) * max_growth_bp
    )
    return F.coalesce((prior > 0) & is_low_growth, F.lit(False))


def _decompose_revenue_change(months: int) -> tuple[dict[str, Column], Column]:
    """Decompose the revenue change over ``months`` into buyer, frequency and order value effects.

    Revenue is buyers x orders per buyer x average order value, and the factors are substituted
    sequentially in that order. Returns exact numerators and their common denominator, so that the
    effects can be compared without rounding. The effects are null if either month has no orders.
    """
    measures = ("buyers", "orders", "net_cents")
    buyers, orders, revenue = (to_wide_decimal(name) for name in measures)
    prior_buyers, prior_orders, prior_revenue = (
        to_wide_decimal(_lag_months(name, months)) for name in measures
    )
    numerators = {
        "buyers": (buyers - prior_buyers) * prior_orders * prior_revenue,
        "frequency": (orders * prior_buyers - prior_orders * buyers) * prior_revenue,
        "aov": (revenue * prior_orders - prior_revenue * orders) * prior_buyers,
    }
    is_comparable = (orders > 0) & (prior_orders > 0)
    effects = {name: F.when(is_comparable, value) for name, value in numerators.items()}
    return effects, prior_buyers * prior_orders


def revenue_growth(orders: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute monthly revenue with MoM and YoY growth and a three-month moving average."""
    three_month_sum = (
        F.col("net_cents") + _lag_months("net_cents", 1) + _lag_months("net_cents", 2)
    )
    return _monthly_revenue(orders, as_of).withColumns(
        {
            "mom": growth_rate("net_cents", _lag_months("net_cents", 1)),
            "yoy": growth_rate("net_cents", _lag_months("net_cents", 12)),
            "ma3_cents": three_month_sum / 3,
        }
    )


def stagnation_periods(
    monthly: DataFrame, max_growth_bp: int = MAX_GROWTH_BP, min_months: int = 3
) -> DataFrame:
    """Find runs of consecutive months with YoY growth of at most ``max_growth_bp``, or a decline.

    ``monthly`` must be a series without gaps, such as the output of ``revenue_growth``.
    """
    require_columns(monthly, "month", "net_cents")
    require_positive(min_months=min_months)
    stagnant_months = monthly.withColumn(
        "prior_year_cents", _lag_months("net_cents", 12)
    ).filter(_is_stagnant(F.col("net_cents"), F.col("prior_year_cents"), max_growth_bp))
    return (
        with_run_ids(stagnant_months, month_index("month"))
        .groupBy("run")
        .agg(
            F.min("month").alias("start_month"),
            F.max("month").alias("end_month"),
            F.count("*").alias("n_months"),
            *sums("net_cents", "prior_year_cents"),
        )
        .filter(F.col("n_months") >= min_months)
        .drop("run")
    )


def revenue_drivers(orders: DataFrame, as_of: date | None = None) -> DataFrame:
    """Decompose each month's revenue change into buyer, order frequency and order value effects."""
    require_columns(orders, "customer_id")
    monthly = _monthly_revenue(
        orders,
        as_of,
        F.count("*").alias("orders"),
        F.count_distinct("customer_id").alias("buyers"),
    )
    effects, denominator = _decompose_revenue_change(months=1)
    return monthly.select(
        "month",
        (F.col("net_cents") - _lag_months("net_cents", 1)).alias("delta_cents"),
        *[
            safe_divide(value, denominator).alias(f"{name}_effect")
            for name, value in effects.items()
        ],
    ).filter(F.isnotnull("delta_cents"))


def new_vs_returning(orders: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute monthly buyers and revenue for new (first-month) and returning customers."""
    buyer_type = F.when(F.col("month") == F.col("cohort"), "new").otherwise("returning")
    monthly = materialize(
        customer_months(orders, as_of)
        .groupBy("month", buyer_type.alias("buyer_type"))
        .agg(
            F.count("*").alias("buyers"),
            *sums("net_cents"),
            F.max("latest").alias("latest"),
        )
    )
    is_complete_month = F.col("month") <= last_complete_month(
        reporting_date(monthly, "latest", as_of)
    )
    revenue_share = safe_divide(
        "net_cents", F.sum("net_cents").over(Window.partitionBy("month"))
    )
    return (
        monthly.filter(is_complete_month)
        .drop("latest")
        .withColumn("revenue_share", revenue_share)
    )


def monthly_diagnosis(
    orders: DataFrame, max_growth_bp: int = MAX_GROWTH_BP, as_of: date | None = None
) -> DataFrame:
    """Compare each month year over year, flagging stagnation and the main negative driver.

    ``main_drag`` is the factor with the most negative effect: ``buyers``, ``frequency`` or ``aov``.
    """
    monthly_totals = (
        customer_months(orders, as_of)
        .groupBy("month")
        .agg(
            F.count("*").alias("buyers"),
            *sums("orders", "net_cents"),
            sum_if(F.col("month") == F.col("cohort"), "net_cents").alias("new_cents"),
            F.max("latest").alias("latest"),
        )
    )
    effects, _ = _decompose_revenue_change(months=12)
    worst_driver = F.least(
        *[
            F.struct(
                value.alias("effect"),
                F.lit(tiebreaker).alias("turn"),
                F.lit(name).alias("factor"),
            )
            for tiebreaker, (name, value) in enumerate(effects.items())
        ]
    )
    prior_year_cents = _lag_months("net_cents", 12)
    return _complete_months(monthly_totals, as_of).withColumns(
        {
            "yoy": growth_rate("net_cents", prior_year_cents),
            "stagnant": _is_stagnant(
                F.col("net_cents"), prior_year_cents, max_growth_bp
            ),
            "main_drag": F.when(worst_driver["effect"] < 0, worst_driver["factor"]),
        }
    )
