"""Revenue anomaly detection and adjustment for weekly and yearly seasonality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.checks import require, require_columns
from shoplens.functions.dates import last_complete_month, month_start
from shoplens.functions.numbers import safe_divide, sums
from shoplens.operators.common.series import (
    fill_calendar,
    scalar_aggregate,
    reporting_date,
)
from shoplens.sources.checkpoints import materialize


def revenue_anomalies(
    sales: DataFrame, by: str = "category", weeks: int = 9, threshold: float = 5.0
) -> DataFrame:
    """Score each day's revenue against the same weekday in the preceding ``weeks`` weeks.

    The score is the deviation from their median divided by their median absolute deviation (MAD),
    which is robust to earlier outliers. ``weeks`` must be odd so that both medians are whole cents.
    """
    require_columns(sales, by, "order_date", "net_cents")
    require(
        weeks > 0 and weeks % 2 == 1, f"weeks must be odd and positive, got {weeks}"
    )
    daily = materialize(
        sales.groupBy(by, F.col("order_date").alias("day")).agg(*sums("net_cents"))
    )
    first_day = scalar_aggregate(daily, F.min("day"))
    last_day = scalar_aggregate(daily, F.max("day"))
    day_window = Window.partitionBy(by).orderBy("day")
    history = [
        F.lag("net_cents", 7 * weeks_ago).over(day_window)
        for weeks_ago in range(weeks, 0, -1)
    ]

    def median(values: Column) -> Column:
        return F.sort_array(values)[weeks // 2]

    deviations = F.transform(
        "history", lambda cents: F.abs(cents - F.col("median_cents"))
    )
    return (
        fill_calendar(daily, "day", first_day, last_day, keys=[by])
        .withColumn("history", F.array(*history))
        .filter(F.col("history")[0].isNotNull())
        .withColumn("median_cents", median(F.col("history")))
        .withColumn("mad_cents", median(deviations))
        .withColumn(
            "score",
            safe_divide(F.col("net_cents") - F.col("median_cents"), "mad_cents"),
        )
        .withColumn("anomalous", F.coalesce(F.abs("score") > threshold, F.lit(False)))
        .drop("history")
    )


def seasonal_adjustment(sales: DataFrame, by: str = "category") -> DataFrame:
    """Seasonally adjust monthly revenue using classical multiplicative decomposition.

    The trend is a centred twelve-month moving average. A calendar month's seasonal index is its
    mean ratio to the trend, normalised so that the twelve indices average 1. It is null until all
    twelve can be estimated.
    """
    require_columns(sales, by, "order_date", "net_cents")
    monthly = materialize(
        sales.groupBy(by, month_start("order_date").alias("month")).agg(
            *sums("net_cents"), F.max("order_date").alias("latest")
        )
    )
    first_month = scalar_aggregate(monthly, F.min("month"))
    last_month = last_complete_month(reporting_date(monthly, "latest"))

    group_window = Window.partitionBy(by)
    window_13m, window_11m = (
        group_window.orderBy("month").rowsBetween(-offset, offset) for offset in (6, 5)
    )
    trend = (
        F.sum("net_cents").over(window_13m) + F.sum("net_cents").over(window_11m)
    ) / 24
    calendar_month_window = Window.partitionBy(by, F.month("month"))
    deduped_raw_index = F.when(
        F.col("month") == F.col("first_of_kind"), F.col("raw_index")
    )
    seasonal_index = safe_divide(
        "raw_index", F.avg(deduped_raw_index).over(group_window)
    )
    return (
        fill_calendar(
            monthly.drop("latest"), "month", first_month, last_month, "month", [by]
        )
        .withColumn("trend_cents", F.when(F.count("*").over(window_13m) == 13, trend))
        .withColumn(
            "raw_index",
            F.avg(safe_divide("net_cents", "trend_cents")).over(calendar_month_window),
        )
        .withColumn("first_of_kind", F.min("month").over(calendar_month_window))
        .withColumn(
            "seasonal_index",
            F.when(F.count(deduped_raw_index).over(group_window) == 12, seasonal_index),
        )
        .withColumn("adjusted_cents", safe_divide("net_cents", "seasonal_index"))
        .drop("raw_index", "first_of_kind")
    )
