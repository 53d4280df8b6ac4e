"""Approximate distinct user counts from mergeable, bounded-size sketches.

The sketches are designed to be stored, so later queries over a date range or a pair of brands can
be answered without rescanning the events.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns, require_positive
from shoplens.functions.dates import date_of
from shoplens.functions.numbers import sum_if
from shoplens.operators.common.series import fill_calendar, scalar_aggregate
from shoplens.operators.prepare.events import is_type

# Sketches of 2**14 buckets or entries have a standard error of about 0.8%.
LOG_SKETCH_SIZE = 14
ACTIVITY_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}


def daily_user_sketches(
    events: DataFrame, log_size: int = LOG_SKETCH_SIZE
) -> DataFrame:
    """Return the exact event count and a HyperLogLog sketch of user IDs for each day."""
    require_columns(events, "user_id", "ts")
    return events.groupBy(date_of("ts").alias("day")).agg(
        F.count("*").alias("events"),
        F.hll_sketch_agg("user_id", log_size).alias("users"),
    )


def approx_active_users(
    sketches: DataFrame, windows: Mapping[str, int] = ACTIVITY_WINDOWS
) -> DataFrame:
    """Estimate active users over trailing windows of days from stored ``daily_user_sketches``."""
    require_columns(sketches, "day", "events", "users")
    require_positive(**windows)
    day_offsets = F.sequence(F.lit(0), F.lit(max(windows.values()) - 1))
    merged_sketches = {
        name: F.hll_union_agg(F.when(F.col("age") < days, F.col("users")))
        for name, days in windows.items()
    }
    estimates = (
        sketches.withColumn("age", F.explode(day_offsets))
        .groupBy(F.date_add("day", "age").alias("day"))
        .agg(
            sum_if(F.col("age") == 0, "events").alias("events"),
            *[
                F.hll_sketch_estimate(sketch).alias(name)
                for name, sketch in merged_sketches.items()
            ],
        )
    )
    start = scalar_aggregate(sketches, F.min("day"))
    end = scalar_aggregate(sketches, F.max("day"))
    return fill_calendar(estimates, "day", start, end)


def brand_audience_sketches(
    events: DataFrame, products: DataFrame, log_size: int = LOG_SKETCH_SIZE
) -> DataFrame:
    """Build a theta sketch per brand of the users who viewed any of its products."""
    require_columns(events, "user_id", "event_type", "product_id")
    require_columns(products, "product_id", "brand")
    return (
        events.filter(is_type("view"))
        .join(products.select("product_id", "brand").dropna(), "product_id")
        .groupBy("brand")
        .agg(F.theta_sketch_agg("user_id", log_size).alias("audience"))
    )


def approx_brand_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate combined reach and shared users for each pair of brands from stored sketches.

    The pairwise matrix is computed in tiles using an equi-join. Each of the ``n`` sketches is
    replicated to about ``sqrt(n)`` tiles instead of being shuffled once per pair.
    """
    require_columns(sketches, "brand", "audience")
    num_tiles = math.isqrt(sketches.count()) + 1
    brands = sketches.withColumns(
        {
            "size": F.theta_sketch_estimate("audience"),
            "tile": F.pmod(F.hash("brand"), F.lit(num_tiles)),
        }
    )

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return brands.select(
            *[F.col(name).alias(f"{name}_{suffix}") for name in brands.columns],
            F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1))).alias(
                f"tile_{other_suffix}"
            ),
        )

    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("audience_a", "audience_b")
    )
    return (
        build_join_side("a", "b")
        .repartition(num_tiles, "tile_a", "tile_b")
        .join(build_join_side("b", "a").hint("merge"), ["tile_a", "tile_b"])
        .filter(F.col("brand_a") < F.col("brand_b"))
        .withColumn("shared_users", F.least(intersection_size, "size_a", "size_b"))
        .withColumn("reach", F.col("size_a") + F.col("size_b") - F.col("shared_users"))
        .select("brand_a", "brand_b", "reach", "shared_users")
    )
