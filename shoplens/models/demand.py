"""Daily demand model per category, shared by the forecast and promotion jobs.

The model is multiplicative, with factors for trend, weekday, month, list price level, the
category's own promotions, the post-promotion dip and promotions in other categories. Spark
aggregates the order lines to one row per category and day and builds the features. Each category
is then fitted independently in pandas; groups stay small because they have only one row per day.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns
from shoplens.functions.dates import date_of, date_range
from shoplens.functions.numbers import BASIS_POINTS, to_column, null_to_zero
from shoplens.functions.text import normalize_coupon_code
from shoplens.operators.common.lookups import with_attributes
from shoplens.operators.common.series import fill_calendar, scalar_aggregate
from shoplens.operators.promotions.lift import calendar_rejection_reason
from shoplens.operators.promotions.prices import effective_price_changes
from shoplens.sources.checkpoints import materialize

DIP_DAYS = 7

# Default discount depth for promotions with a null discount.
_TYPICAL_DISCOUNT_DEPTH = 0.2
# Knots of the piecewise linear trend, in days before the origin. The trend is flat after the origin.
_TREND_KNOTS = (0, 90, 210, 365, 545, 730, 910, 1095, 1460, 2190)

# Predicate taking an offer and a flag for whether it belongs to the row's own category.
_OfferPredicate = Callable[[Column, Column], Column]


def build_daily_panel(
    daily_totals: DataFrame, promotions: DataFrame, end_date: Column
) -> DataFrame:
    """Build one row per category and ``day``, from the category's first sale to ``end_date``.

    ``daily_totals`` holds materialized totals per category and order date. The ``offers`` column
    lists the promotions in any category that are running or in their post-promotion dip that day.
    """
    require_columns(
        promotions,
        "promo_id",
        "category",
        "start_date",
        "end_date",
        "discount_bp",
        "coupon_code",
    )
    first_sale = F.min("order_date").over(Window.partitionBy("category"))
    series = daily_totals.withColumn("first_sale", first_sale).withColumnRenamed(
        "order_date", "day"
    )
    grid = fill_calendar(
        series, "day", F.col("first_sale"), end_date, keys=["category", "first_sale"]
    )

    offer = F.struct(
        "promo_id",
        "category",
        F.coalesce(
            F.col("discount_bp") / BASIS_POINTS, F.lit(_TYPICAL_DISCOUNT_DEPTH)
        ).alias("depth"),
        normalize_coupon_code("coupon_code").isNotNull().alias("coded"),
        (F.col("day") <= F.col("end_date")).alias("running"),
    )
    daily_offers = (
        promotions.where(calendar_rejection_reason().isNull())
        .withColumn(
            "first",
            F.greatest(
                "start_date", scalar_aggregate(daily_totals, F.min("order_date"))
            ),
        )
        .withColumn("last", F.least(F.date_add("end_date", DIP_DAYS), end_date))
        .withColumn("day", F.explode(date_range("first", "last")))
        .groupBy("day")
        .agg(F.sort_array(F.collect_list(offer)).alias("offers"))
    )
    return grid.join(daily_offers, "day", "left").withColumn("price_level", F.lit(0.0))


def with_price_levels(
    panel: DataFrame, price_changes: DataFrame, products: DataFrame
) -> DataFrame:
    """Set ``price_level`` to the cumulative mean log change in the category's list prices.

    Products with no price changes are excluded from the mean.
    """
    effective_changes = materialize(
        with_attributes(
            effective_price_changes(price_changes), products, "product_id", ["category"]
        )
    )
    product_counts = effective_changes.groupBy("category").agg(
        F.count_distinct("product_id").alias("products")
    )
    price_steps = (
        effective_changes.groupBy("category", date_of("valid_from").alias("day"))
        .agg(F.sum(F.log1p("new_cents") - F.log1p("old_cents")).alias("change"))
        .join(product_counts, "category")
        .select(
            "category", "day", (F.col("change") / F.col("products")).alias("price_step")
        )
    )
    price_level = null_to_zero(
        F.sum("price_step").over(Window.partitionBy("category").orderBy("day"))
    )
    panel_with_steps = panel.join(price_steps, ["category", "day"], "left")
    return panel_with_steps.withColumn("price_level", price_level).drop("price_step")


def _features_with_prior_scales(offers: Column) -> list[tuple[Column, float]]:
    """Return each feature with the prior standard deviation of its weight, on the log scale."""

    def get_depths(predicate: _OfferPredicate) -> Column:
        return F.filter(
            offers, lambda o: predicate(o, o["category"] == F.col("category"))
        )["depth"]

    def get_max_depth(predicate: _OfferPredicate) -> Column:
        return null_to_zero(F.array_max(get_depths(predicate)))

    cross_category_depths = get_depths(lambda offer, is_own: ~is_own & offer["running"])
    age_days = F.datediff("origin", "day")
    trend_features = [
        (
            F.least(
                F.greatest((age_days - lower) / (upper - lower), F.lit(0)), F.lit(1)
            ),
            upper / 1000,
        )
        for lower, upper in zip(_TREND_KNOTS, _TREND_KNOTS[1:])
    ]
    return [
        (F.lit(1), 100.0),
        (
            get_max_depth(
                lambda offer, is_own: is_own & offer["running"] & ~offer["coded"]
            ),
            3.0,
        ),
        (get_max_depth(lambda offer, is_own: is_own & offer["running"]), 3.0),
        (get_max_depth(lambda offer, is_own: is_own & ~offer["running"]), 1.0),
        (
            null_to_zero(
                F.aggregate(
                    cross_category_depths, F.lit(0.0), lambda acc, depth: acc + depth
                )
            ),
            0.2,
        ),
        (F.col("price_level"), 1.0),
        *trend_features,
        *[(F.weekday("day") == weekday, 0.1) for weekday in range(7)],
        *[(F.month("day") == month, 0.15) for month in range(1, 13)],
    ]


def features(offers: Column | str = "offers") -> Column:
    """Build a panel row's feature vector for the given offers. Requires an ``origin`` column."""
    return F.array(
        *[
            value.cast("double")
            for value, _ in _features_with_prior_scales(to_column(offers))
        ]
    )


def fit_demand_model(panel: DataFrame, target_col: str) -> DataFrame:
    """Fit a model of ``target_col`` per category and ``origin``, using the days up to that origin.

    This is a ridge-penalised quasi-Poisson regression. The penalty scales with the category's
    dispersion, so small categories shrink towards their mean instead of overfitting. Returns the
    ``weights``, their ``covariance`` and the ``dispersion`` (variance-to-mean ratio, in cents).
    """
    prior_precision = np.diag(
        [scale**-2 for _, scale in _features_with_prior_scales(F.col("offers"))]
    )

    def fit_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        x, y = np.stack(pdf["x"]), pdf["y"].to_numpy()
        weights = np.zeros(x.shape[1])
        weights[0] = np.log1p(y.mean())
        for _ in range(1000):
            mean = np.exp(x @ weights)
            dispersion = max(np.sum((y - mean) ** 2) / mean.sum(), 1.0)
            covariance = np.linalg.inv((x.T * mean) @ x / dispersion + prior_precision)
            step = covariance @ (
                x.T @ (y - mean) / dispersion - prior_precision @ weights
            )
            max_log_change = np.abs(x @ step).max()
            weights += step / max(max_log_change, 1.0)
            if max_log_change < 1e-9:
                return pd.DataFrame([(*key, weights, covariance.tolist(), dispersion)])
        raise ArithmeticError(f"the demand model of {key} has not converged")

    return materialize(
        panel.where(F.col("day") <= F.col("origin"))
        .select(
            "category",
            "origin",
            "day",
            features().alias("x"),
            F.col(target_col).alias("y"),
        )
        .groupBy("category", "origin")
        .applyInPandas(
            fit_group,
            "category string, origin date, weights array<double>, "
            "covariance array<array<double>>, dispersion double",
        )
    )


def dot_product(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two array columns."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def predict_demand(feature_vector: Column | str) -> Column:
    """Predict the target for a feature vector. Requires the fitted ``weights`` column."""
    return F.exp(dot_product("weights", feature_vector))


def feature_count() -> int:
    """Return the length of the feature vector."""
    return len(_features_with_prior_scales(F.col("offers")))
