"""Promotion detection and revenue lift, using all other categories as the control group.

All operators work on daily totals per category. Sales are aggregated to that grain first, so
joining promotions never fans out the order lines.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns, require_positive
from shoplens.functions.dates import date_range
from shoplens.functions.numbers import (
    BASIS_POINTS,
    growth_rate,
    null_to_zero,
    integer_divide,
    safe_divide,
    sum_if,
    sums,
    to_wide_decimal,
)
from shoplens.operators.common.series import with_run_ids, scalar_aggregate
from shoplens.sources.checkpoints import materialize

_AMOUNT_COLUMNS = ("gross_cents", "discount_cents", "net_cents")


def daily_category_totals(sales: DataFrame) -> DataFrame:
    """Sum amounts by category and order date. Operators here accept the result as ``sales``."""
    require_columns(sales, "category", "order_date", *_AMOUNT_COLUMNS)
    return sales.groupBy("category", "order_date").agg(*sums(*_AMOUNT_COLUMNS))


def is_promotion_active(date_col: str) -> Column:
    """Check whether a date falls within a promotion. A null ``end_date`` never matches."""
    return F.col(date_col).between(F.col("start_date"), F.col("end_date"))


def _promotion_length_days() -> Column:
    return F.datediff("end_date", "start_date") + 1


def _with_period_totals(promos: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Add category and control revenue for equal periods before, during and after a promotion."""
    order_date = F.col("order_date")
    periods = {
        "before": order_date < F.col("start_date"),
        "during": is_promotion_active("order_date"),
        "after": order_date > F.col("end_date"),
    }
    analysis_dates = date_range(
        F.date_sub("start_date", _promotion_length_days()),
        F.date_add("end_date", _promotion_length_days()),
    )
    shop_totals = daily_totals.groupBy("order_date").agg(
        F.sum("net_cents").alias("shop_cents")
    )
    control_cents = F.col("shop_cents") - null_to_zero("net_cents")
    return (
        promos.withColumn("order_date", F.explode(analysis_dates))
        .join(daily_totals, ["category", "order_date"], "left")
        .join(shop_totals, "order_date", "left")
        .groupBy(*promos.columns)
        .agg(
            *[
                sum_if(cond, "net_cents").alias(f"{name}_cents")
                for name, cond in periods.items()
            ],
            *[
                sum_if(cond, control_cents).alias(f"others_{name}")
                for name, cond in periods.items()
            ],
            sum_if(periods["during"], "discount_cents").alias("discount_cents"),
        )
    )


def _expected_revenue(period: str) -> Column:
    """Estimate a category's revenue in a period had it followed the other categories' trend."""
    return F.col("before_cents") * safe_divide(f"others_{period}", "others_before")


def promo_periods(
    sales: DataFrame, excess_bp: int = 100, min_days: int = 2
) -> DataFrame:
    """Infer promotions from consecutive days with an unusually high category discount rate.

    The daily rate must exceed the category's all-time rate by at least ``excess_bp`` basis points.
    """
    require_positive(min_days=min_days)

    def rate_bp(discount: Column, gross: Column) -> Column:
        return F.when(
            gross > 0, integer_divide(to_wide_decimal(discount) * BASIS_POINTS, gross)
        )

    by_category = Window.partitionBy("category")
    baseline_bp = rate_bp(
        F.sum("discount_cents").over(by_category),
        F.sum("gross_cents").over(by_category),
    )
    promo_days = (
        daily_category_totals(sales)
        .withColumn(
            "excess",
            rate_bp(F.col("discount_cents"), F.col("gross_cents")) - baseline_bp,
        )
        .filter(F.col("excess") >= excess_bp)
    )
    return (
        with_run_ids(promo_days, F.unix_date("order_date"), ["category"])
        .groupBy("category", "run")
        .agg(
            F.min("order_date").alias("start_date"),
            F.max("order_date").alias("end_date"),
        )
        .filter(_promotion_length_days() >= min_days)
        .drop("run")
    )


def promo_lift(sales: DataFrame, promos: DataFrame) -> DataFrame:
    """Compute each promotion's trend-adjusted revenue lift over the equally long prior period.

    Promotions whose baseline period starts before the first order date are excluded.
    """
    key_cols = ("category", "start_date", "end_date")
    require_columns(promos, *key_cols)
    daily_totals = materialize(daily_category_totals(sales))
    has_baseline = F.date_sub(
        "start_date", _promotion_length_days()
    ) >= scalar_aggregate(daily_totals, F.min("order_date"))
    return _with_period_totals(
        promos.select(*key_cols).filter(has_baseline).distinct(), daily_totals
    ).select(
        *key_cols,
        "before_cents",
        "during_cents",
        _expected_revenue("during").alias("expected_cents"),
        growth_rate("during_cents", _expected_revenue("during")).alias("lift"),
    )


def calendar_rejection_reason() -> Column:
    """Return the reason a promotion calendar row is invalid, or null if it is valid."""
    return (
        F.when(F.isnull("category"), "no_category")
        .when(F.isnull("end_date"), "no_end")
        .when(F.col("end_date") < F.col("start_date"), "ends_before_start")
    )


def promotion_scorecard(sales: DataFrame, promotions: DataFrame) -> DataFrame:
    """Compute the discount cost, lift and post-promotion dip of every planned promotion.

    ``net_lift`` combines the promotion and the following period, so that pulled-forward purchases
    cancel out. Metrics are null unless ``status`` is ``scored``. The other statuses are ``invalid``
    and ``unobserved`` (a period extends beyond the date range of the sales).
    """
    require_columns(promotions, "promo_id", "category", "start_date", "end_date")
    daily_totals = materialize(daily_category_totals(sales))
    too_early = F.date_sub("start_date", _promotion_length_days()) < scalar_aggregate(
        daily_totals, F.min("order_date")
    )
    too_late = F.date_add("end_date", _promotion_length_days()) > scalar_aggregate(
        daily_totals, F.max("order_date")
    )
    status = (
        F.when(calendar_rejection_reason().isNotNull(), "invalid")
        .when(~too_early & ~too_late, "scored")
        .otherwise("unobserved")
    )
    calendar = promotions.select(
        "promo_id", "category", "start_date", "end_date", status.alias("status")
    )
    combined_cents = F.col("during_cents") + F.col("after_cents")
    scores = _with_period_totals(
        calendar.filter(F.col("status") == "scored"), daily_totals
    ).select(
        "promo_id",
        "before_cents",
        "during_cents",
        "after_cents",
        "discount_cents",
        growth_rate("during_cents", _expected_revenue("during")).alias("lift"),
        growth_rate("after_cents", _expected_revenue("after")).alias("after_lift"),
        growth_rate(
            combined_cents, _expected_revenue("during") + _expected_revenue("after")
        ).alias("net_lift"),
    )
    return calendar.select("promo_id", "status").join(scores, "promo_id", "left")
