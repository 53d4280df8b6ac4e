"""Revenue bridges that decompose the change between a base period and a current period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns
from shoplens.functions.dates import Period
from shoplens.functions.numbers import safe_divide, sum_if, sums
from shoplens.operators.common.series import scalar_aggregate
from shoplens.sources.checkpoints import materialize


def _base_and_current_sums(
    base: Period, current: Period, **measures: Column | str
) -> list[Column]:
    """Build aggregates that sum each measure as ``base_<name>`` and ``current_<name>``."""
    return [
        sum_if(period.holds("order_date"), value).alias(f"{prefix}_{name}")
        for name, value in measures.items()
        for prefix, period in (("base", base), ("current", current))
    ]


def _revenue_delta() -> Column:
    return F.col("current_cents") - F.col("base_cents")


def _compare_periods_by_dimension(
    sales: DataFrame, base: Period, current: Period, dim: str, **measures: str
) -> DataFrame:
    require_columns(sales, dim, "order_date", *measures.values())
    period_sales = sales.filter(base.holds("order_date") | current.holds("order_date"))
    comparison = period_sales.groupBy(dim).agg(
        *_base_and_current_sums(base, current, **measures)
    )
    return materialize(comparison.withColumn("delta_cents", _revenue_delta()))


def segment_contribution(
    sales: DataFrame, base: Period, current: Period, dim: str = "category"
) -> DataFrame:
    """Compute each ``dim`` value's revenue change as a fraction of total base revenue.

    The contributions sum to the overall growth rate.
    """
    comparison = _compare_periods_by_dimension(
        sales, base, current, dim, cents="net_cents"
    )
    base_total = scalar_aggregate(comparison, F.sum("base_cents"))
    return comparison.withColumn("contribution", safe_divide("delta_cents", base_total))


def price_volume_mix(
    sales: DataFrame, base: Period, current: Period, dim: str = "category"
) -> DataFrame:
    """Decompose the revenue change of each ``dim`` group into four additive effects.

    The volume effect comes from the change in total units, mix from the group's share of units,
    and price from its net unit price. A group with sales in only one period has its entire change
    attributed to entry/exit and is excluded from the unit totals.
    """
    comparison = _compare_periods_by_dimension(
        sales, base, current, dim, cents="net_cents", units="quantity"
    )
    in_both_periods = (F.col("base_units") > 0) & (F.col("current_units") > 0)
    unit_totals = scalar_aggregate(
        comparison.filter(in_both_periods),
        F.struct(*sums("base_units", "current_units")),
    )
    base_total = F.col("totals.base_units")
    current_total = F.col("totals.current_units")
    base_share = safe_divide("base_units", base_total)
    current_share = safe_divide("current_units", current_total)
    base_price = safe_divide("base_cents", "base_units")
    current_price = safe_divide("current_cents", "current_units")
    effects = {
        "volume_effect": (current_total - base_total) * base_share * base_price,
        "mix_effect": current_total * (current_share - base_share) * base_price,
        "price_effect": F.col("current_units") * (current_price - base_price),
    }
    return comparison.withColumn("totals", unit_totals).select(
        dim,
        "delta_cents",
        *[
            F.when(in_both_periods, value).otherwise(0.0).alias(name)
            for name, value in effects.items()
        ],
        F.when(in_both_periods, 0.0)
        .otherwise(F.col("delta_cents"))
        .alias("entry_exit_effect"),
    )


def customer_revenue_bridge(
    orders: DataFrame, base: Period, current: Period, by: str = "segment"
) -> DataFrame:
    """Split the revenue change by new, reactivated, lost, expanded, contracted and flat customers."""
    require_columns(orders, by, "customer_id", "order_date", "net_cents")
    customers = (
        orders.groupBy(by, "customer_id")
        .agg(
            *_base_and_current_sums(base, current, cents="net_cents", orders=F.lit(1)),
            F.min("order_date").alias("first_order_date"),
        )
        .filter(F.col("base_orders") + F.col("current_orders") > 0)
    )
    acquisition_type = F.when(
        F.col("first_order_date") < base.first, "reactivated"
    ).otherwise("new")
    movement = (
        F.when(F.col("base_orders") == 0, acquisition_type)
        .when(F.col("current_orders") == 0, "lost")
        .when(_revenue_delta() > 0, "expanded")
        .when(_revenue_delta() < 0, "contracted")
        .otherwise("flat")
    )
    return (
        customers.groupBy(by, movement.alias("movement"))
        .agg(F.count("*").alias("customers"), *sums("base_cents", "current_cents"))
        .withColumn("delta_cents", _revenue_delta())
    )
