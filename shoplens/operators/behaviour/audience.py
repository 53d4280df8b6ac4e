"""Active user, traffic and retention metrics. All counts are exact."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns, require_positive
from shoplens.functions.dates import date_of, date_range, days_between, week_start
from shoplens.functions.numbers import integer_divide, safe_divide, sum_if
from shoplens.operators.common.series import (
    fill_calendar,
    scalar_aggregate,
    reporting_date,
)
from shoplens.operators.prepare.events import is_type
from shoplens.sources.checkpoints import materialize


def active_users(events: DataFrame, window_days: int = 7) -> DataFrame:
    """Count distinct users per day and over the trailing window ending on that day.

    Each active day starts an interval that ends when the window expires or just before the user's
    next active day. A user's intervals never overlap, so they can be counted without deduplication,
    at a cost independent of the window length.
    """
    require_columns(events, "user_id", "ts")
    require_positive(window_days=window_days)
    next_day = F.lead("active_on").over(
        Window.partitionBy("user_id").orderBy("active_on")
    )
    interval_end = F.least(
        F.date_sub(next_day, 1), F.date_add("active_on", window_days - 1)
    )
    intervals = materialize(
        events.select("user_id", date_of("ts").alias("active_on"))
        .distinct()
        .withColumn("until", interval_end)
        .groupBy("active_on", "until")
        .agg(F.count("*").alias("users"))
    )
    daily_counts = (
        intervals.withColumn("day", F.explode(date_range("active_on", "until")))
        .groupBy("day")
        .agg(
            sum_if(F.col("day") == F.col("active_on"), "users").alias("dau"),
            F.sum("users").alias("window_users"),
        )
    )
    start = scalar_aggregate(intervals, F.min("active_on"))
    end = scalar_aggregate(intervals, F.max("active_on"))
    return fill_calendar(daily_counts, "day", start, end).withColumn(
        "stickiness", safe_divide("dau", "window_users")
    )


def activity_heatmap(events: DataFrame) -> DataFrame:
    """Aggregate events, distinct users and purchase share by ISO weekday (Monday is 1) and hour."""
    require_columns(events, "user_id", "ts", "event_type")
    return events.groupBy(
        (F.weekday(date_of("ts")) + 1).cast("long").alias("iso_weekday"),
        F.hour("ts").cast("long").alias("hour_of_day"),
    ).agg(
        F.count("*").alias("events"),
        F.count_distinct("user_id").alias("users"),
        safe_divide(F.count_if(is_type("purchase")), F.count("*")).alias(
            "purchase_share"
        ),
    )


def visitor_return_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly retention and cumulative buyers for cohorts defined by first-visit week.

    Weeks start on Monday, and only complete weeks are reported.
    """
    require_columns(events, "user_id", "ts", "event_type")
    user_window = Window.partitionBy("user_id")
    user_weeks = events.groupBy("user_id", week_start("ts").alias("week")).agg(
        F.bool_or(is_type("purchase")).alias("bought"),
        F.max(date_of("ts")).alias("latest"),
    )
    cohort_counts = materialize(
        user_weeks.withColumns(
            {
                "cohort_week": F.min("week").over(user_window),
                "first_bought": F.min(F.when(F.col("bought"), F.col("week"))).over(
                    user_window
                ),
            }
        )
        .groupBy("cohort_week", "week")
        .agg(
            F.count("*").alias("visitors"),
            F.count_if(F.col("week") == F.col("first_bought")).alias("new_buyers"),
            F.max("latest").alias("latest"),
        )
    )
    last_week = week_start(F.date_sub(reporting_date(cohort_counts, "latest"), 6))
    cohort_grid = fill_calendar(
        cohort_counts, "week", F.col("cohort_week"), last_week, "week", ["cohort_week"]
    )
    cohort_window = Window.partitionBy("cohort_week").orderBy("week")
    return cohort_grid.withColumn(
        "cohort_size", F.first("visitors").over(cohort_window)
    ).select(
        "cohort_week",
        integer_divide(days_between("cohort_week", "week"), 7).alias("week_offset"),
        "cohort_size",
        "visitors",
        safe_divide("visitors", "cohort_size").alias("return_rate"),
        F.sum("new_buyers").over(cohort_window).alias("buyers_so_far"),
    )
