"""Recency, frequency and monetary (RFM) scores from 1 to 5, and the segments derived from them.

Scores use quintile cut points rather than ``ntile``, so that equal values get equal scores and no
single task has to sort all customers.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns, require_positive
from shoplens.functions.dates import days_between
from shoplens.functions.numbers import safe_divide, sum_if, sums
from shoplens.operators.common.ranking import with_running_total, discrete_percentile
from shoplens.operators.common.series import scalar_aggregate, reporting_date
from shoplens.operators.retention.histories import customer_totals
from shoplens.sources.checkpoints import materialize, write_scratch_table

MEASURES = ("recency_days", "orders", "net_cents")
QUINTILES = (20, 40, 60, 80)


def _exact_cut_points(customers: DataFrame, measures: Sequence[str]) -> Column:
    """Map each measure to its four cut points, computed from its histogram. Nulls are ignored."""
    value_counts = (
        customers.unpivot([], list(measures), "measure", "value")
        .filter(F.isnotnull("value"))
        .groupBy("measure", "value")
        .agg(F.count("*").alias("n"))
    )
    cumulative = with_running_total(
        value_counts, ["value"], F.col("n"), "at_or_below", keys=["measure"]
    )
    non_null_counts = F.create_map(
        *[part for name in measures for part in (F.lit(name), F.count(name))]
    )
    histogram = cumulative.withColumn(
        "total", scalar_aggregate(customers, non_null_counts)[F.col("measure")]
    )
    cut_points = histogram.groupBy("measure").agg(
        F.array(
            *[discrete_percentile("value", percent) for percent in QUINTILES]
        ).alias("cuts")
    )
    return scalar_aggregate(
        cut_points, F.map_from_entries(F.collect_list(F.struct("measure", "cuts")))
    )


def _approx_cut_points(customers: DataFrame, measures: Sequence[str]) -> Column:
    """Estimate the cut points in one pass, with a relative rank error of at most 1/10,000."""
    quantiles = [percent / 100 for percent in QUINTILES]
    estimates = [
        F.percentile_approx(name, quantiles, 10_000).alias(name) for name in measures
    ]
    return scalar_aggregate(customers, F.struct(*estimates))


def _count_cut_points_below(measure: str) -> Column:
    cut_points = F.col("cuts")[measure]
    return sum(
        (cut_points[i] < F.col(measure)).cast("long") for i in range(len(QUINTILES))
    )


def _classify_segment(recency: Column, frequency: Column) -> Column:
    return (
        F.when((recency >= 4) & (frequency >= 4), "champion")
        .when((recency <= 2) & (frequency >= 4), "slipping")
        .when(recency >= 4, "recent")
        .when(recency <= 2, "dormant")
        .otherwise("regular")
    )


def score_customers(customers: DataFrame, exact: bool = True) -> DataFrame:
    """Add ``r``, ``f``, ``m`` and ``rfm_segment`` columns to the output of ``customer_totals``."""
    cut_points = (_exact_cut_points if exact else _approx_cut_points)(
        customers, MEASURES
    )
    scores = {
        "r": 5 - _count_cut_points_below("recency_days"),
        "f": 1 + _count_cut_points_below("orders"),
        "m": 1 + _count_cut_points_below("net_cents"),
    }
    return (
        customers.withColumn("cuts", cut_points)
        .withColumns(scores)
        .withColumn("rfm_segment", _classify_segment(F.col("r"), F.col("f")))
        .drop("cuts")
    )


def rfm_segments(
    orders: DataFrame, as_of: date | None = None, exact: bool = True
) -> DataFrame:
    """Score and segment every customer. If ``exact`` is false, use approximate cut points."""
    scored = score_customers(customer_totals(orders, as_of), exact)
    return scored.select("customer_id", *MEASURES, "r", "f", "m", "rfm_segment")


def rfm_migration(orders: DataFrame, days: int = 365) -> DataFrame:
    """Count customers by their segment ``days`` ago and now, and sum their spend since then.

    Prior segments are point-in-time: they use only orders up to that date. Customers acquired
    later have a ``from_segment`` of ``none``.
    """
    require_columns(orders, "customer_id", "order_date", "net_cents")
    require_positive(days=days)
    orders = write_scratch_table(
        orders.select("customer_id", "order_date", "net_cents")
    )
    is_prior_order = F.col("age") >= days
    customers = materialize(
        orders.withColumn(
            "age", days_between("order_date", reporting_date(orders, "order_date"))
        )
        .groupBy("customer_id")
        .agg(
            F.min("age").alias("recency_now"),
            F.count("*").alias("orders_now"),
            F.min(F.when(is_prior_order, F.col("age") - days)).alias("recency_then"),
            F.sum(F.when(is_prior_order, 1)).alias("orders_then"),
            sum_if(~is_prior_order, "net_cents").alias("net_cents"),
        )
    )

    def segment_at(suffix: str) -> Column:
        label = _classify_segment(
            5 - _count_cut_points_below(f"recency_{suffix}"),
            1 + _count_cut_points_below(f"orders_{suffix}"),
        )
        return F.when(F.isnull(f"orders_{suffix}"), "none").otherwise(label)

    cut_points = _exact_cut_points(
        customers, ["recency_now", "orders_now", "recency_then", "orders_then"]
    )
    from_segment_size = F.sum("customers").over(Window.partitionBy("from_segment"))
    return (
        customers.withColumn("cuts", cut_points)
        .withColumns(
            {"from_segment": segment_at("then"), "to_segment": segment_at("now")}
        )
        .groupBy("from_segment", "to_segment")
        .agg(F.count("*").alias("customers"), *sums("net_cents"))
        .withColumn("from_share", safe_divide("customers", from_segment_size))
        .select("from_segment", "to_segment", "customers", "from_share", "net_cents")
    )
