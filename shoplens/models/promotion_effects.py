"""Incremental revenue per promotion, measured against a counterfactual without that promotion.

The demand model predicts sales without the promotion, holding seasonality, trend, list prices and
all overlapping offers fixed. The estimate is causal only if no other driver of sales was timed to
coincide with promotions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numbers import sum_if, sums
from shoplens.models import demand
from shoplens.operators.common.series import reporting_date
from shoplens.operators.promotions.lift import (
    calendar_rejection_reason,
    daily_category_totals,
)
from shoplens.sources.checkpoints import materialize

# Half-width of a 95% confidence interval, in standard errors.
_Z_SCORE_95 = 1.96
_EFFECT_COMPONENTS = ("direct_cents", "dip_cents", "other_categories_cents")


def _effects_by_category(panel: DataFrame, models: DataFrame) -> DataFrame:
    """Estimate each promotion's effect on each category, with its variance by the delta method.

    While a promotion runs, its category's actual revenue is compared with the counterfactual. The
    post-promotion dip and cross-category effects are too small relative to the noise for that, so
    they are computed as the difference between two model predictions.
    """
    is_own_category = F.col("offer.category") == F.col("category")
    is_running = F.col("offer.running")
    is_direct = is_own_category & is_running
    other_offers = F.filter(
        "offers", lambda offer: offer["promo_id"] != F.col("offer.promo_id")
    )
    indirect_prediction = F.when(is_direct, 0.0).otherwise(
        demand.predict_demand("x_with")
    )
    lift = F.when(is_direct, F.col("net_cents")).otherwise(F.col("with")) - F.col(
        "without"
    )
    gradient = [
        F.sum(
            F.col("with") * F.col("x_with")[i]
            - F.col("without") * F.col("x_without")[i]
        )
        for i in range(demand.feature_count())
    ]
    parameter_variance = demand.dot_product(
        "gradient",
        F.transform("covariance", lambda row: demand.dot_product(row, "gradient")),
    )
    return (
        panel.withColumn("offer", F.explode("offers"))
        .filter(is_own_category | is_running)
        .join(models.select("category", "weights"), "category")
        .withColumns(
            {"x_with": demand.features(), "x_without": demand.features(other_offers)}
        )
        .withColumns(
            {"with": indirect_prediction, "without": demand.predict_demand("x_without")}
        )
        .groupBy("offer.promo_id", "category")
        .agg(
            F.count_if(is_direct).alias("days"),
            sum_if(is_direct, "net_cents").alias("actual_cents"),
            sum_if(is_direct, lift).alias("direct_cents"),
            sum_if(is_own_category & ~is_running, lift).alias("dip_cents"),
            sum_if(~is_own_category, lift).alias("other_categories_cents"),
            sum_if(is_direct, demand.predict_demand("x_with")).alias("fitted_cents"),
            F.array(*gradient).alias("gradient"),
        )
        .join(models, "category")
        .withColumn(
            "variance", parameter_variance + F.col("dispersion") * F.col("fitted_cents")
        )
    )


def promotion_causal_effect(
    sales: DataFrame,
    promotions: DataFrame,
    price_changes: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Estimate each promotion's incremental revenue, its components and a 95% confidence interval.

    The components are the category's lift during the promotion, its dip in the following week, and
    the change in all other categories. The ``verdict`` is ``gain`` or ``loss`` if the interval
    excludes zero, otherwise ``unclear``. Promotions with no estimate are ``invalid`` or
    ``unobserved``.
    """
    daily_totals = materialize(daily_category_totals(sales))
    latest_date = reporting_date(daily_totals, "order_date")
    panel = demand.build_daily_panel(daily_totals, promotions, latest_date).withColumn(
        "origin", latest_date
    )
    panel = materialize(demand.with_price_levels(panel, price_changes, products))

    lift = F.col("added_cents")
    std_error = F.col("standard_error_cents")
    effects = (
        _effects_by_category(panel, demand.fit_demand_model(panel, "net_cents"))
        .groupBy("promo_id")
        .agg(
            *sums("days", "actual_cents", *_EFFECT_COMPONENTS),
            sum(F.sum(component) for component in _EFFECT_COMPONENTS).alias(
                "added_cents"
            ),
            F.sqrt(F.sum("variance")).alias("standard_error_cents"),
        )
        .filter(F.col("days") > 0)
        .withColumns(
            {
                "low_cents": lift - _Z_SCORE_95 * std_error,
                "high_cents": lift + _Z_SCORE_95 * std_error,
            }
        )
    )
    verdict = (
        F.when(calendar_rejection_reason().isNotNull(), "invalid")
        .when(lift.isNull(), "unobserved")
        .when(F.col("low_cents") > 0, "gain")
        .when(F.col("high_cents") < 0, "loss")
        .otherwise("unclear")
    )
    return promotions.join(effects, "promo_id", "left").select(
        "promo_id",
        "category",
        "start_date",
        "end_date",
        verdict.alias("verdict"),
        *effects.drop("promo_id").columns,
    )
