"""Monthly cohort analysis and customer flows.

A customer's cohort is the month of their first order. Only complete months are reported, and
months without buyers are zero-filled.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import last_complete_month, month_index
from shoplens.functions.numbers import safe_divide, sums
from shoplens.operators.common.series import (
    fill_calendar,
    scalar_aggregate,
    reporting_date,
)
from shoplens.operators.retention.histories import customer_months, customer_window
from shoplens.sources.checkpoints import materialize


def _cohort_month_matrix(orders: DataFrame, as_of: date | None) -> DataFrame:
    """Aggregate buyers and revenue per cohort for every complete month since acquisition."""
    cohort_totals = materialize(
        customer_months(orders, as_of)
        .groupBy("cohort", "month")
        .agg(
            F.count("*").alias("buyers"),
            *sums("net_cents"),
            F.max("latest").alias("latest")
        )
    )
    last_month = last_complete_month(reporting_date(cohort_totals, "latest", as_of))
    matrix = fill_calendar(
        cohort_totals, "month", F.col("cohort"), last_month, "month", ["cohort"]
    )
    cohort_window = Window.partitionBy("cohort").orderBy("month")
    return matrix.withColumns(
        {
            "month_offset": (month_index("month") - month_index("cohort")).cast("long"),
            "cohort_size": F.first("buyers").over(cohort_window),
            "cumulative_cents": F.sum("net_cents").over(cohort_window),
        }
    )


def cohort_retention(orders: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute the share of each cohort that buys in each month since acquisition."""
    return _cohort_month_matrix(orders, as_of).select(
        "cohort",
        "month_offset",
        "cohort_size",
        "buyers",
        safe_divide("buyers", "cohort_size").alias("retention"),
    )


def cohort_ltv(orders: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute realised (not forecast) LTV: cumulative revenue divided by initial cohort size."""
    return _cohort_month_matrix(orders, as_of).select(
        "cohort",
        "month_offset",
        "net_cents",
        "cumulative_cents",
        safe_divide("cumulative_cents", "cohort_size").alias("ltv_cents"),
    )


def customer_flows(orders: DataFrame, as_of: date | None = None) -> DataFrame:
    """Count new, retained, resurrected and lapsed buyers month over month."""
    previous_month = F.lag("month").over(customer_window("month"))
    gap_months = F.col("months_since_previous")
    flows = materialize(
        customer_months(orders, as_of)
        .withColumn(
            "months_since_previous", month_index("month") - month_index(previous_month)
        )
        .groupBy("month")
        .agg(
            F.count("*").alias("buyers"),
            F.count_if(gap_months.isNull()).alias("new_buyers"),
            F.count_if(gap_months == 1).alias("retained"),
            F.count_if(gap_months > 1).alias("resurrected"),
            F.max("latest").alias("latest"),
        )
    )
    last_month = last_complete_month(reporting_date(flows, "latest", as_of))
    lapsed = F.lag("buyers", default=0).over(Window.orderBy("month")) - F.col(
        "retained"
    )
    return fill_calendar(
        flows, "month", scalar_aggregate(flows, F.min("month")), last_month, "month"
    ).select("month", "new_buyers", "retained", "resurrected", lapsed.alias("lapsed"))
