"""Logistic regression of repeat purchase on first-order features."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numbers import null_to_zero
from shoplens.operators.retention.first_orders import first_order_outcomes
from shoplens.sources.checkpoints import materialize

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7


def fit_logistic_mle(
    grouped_counts: DataFrame, features: Sequence[str]
) -> list[float] | None:
    """Fit an unpenalised logistic regression of ``successes`` out of ``cases``; return its weights.

    Each Newton step computes the gradient and Hessian in one Spark aggregation. Unlike MLlib, which
    always returns weights, this returns ``None`` if the likelihood has no unique finite maximum:
    when features are collinear, or separate the outcomes so that the Hessian becomes singular.
    Reaching the iteration limit proves neither, and raises ``ArithmeticError``.
    """
    feature_cols = [F.col(name) for name in features]
    weights, max_curvature = np.zeros(len(features)), 0.0
    for _ in range(_MAX_ITERATIONS):
        log_odds = sum(
            column * float(weight)
            for column, weight in zip(feature_cols, weights, strict=True)
        )
        probability = 1 / (1 + F.exp(-log_odds))
        gradient, hessian = (
            grouped_counts.withColumn(
                "surplus", F.col("successes") - F.col("cases") * probability
            )
            .withColumn("spread", F.col("cases") * probability * (1 - probability))
            .agg(
                F.array(*[F.sum(F.col("surplus") * a) for a in feature_cols]),
                F.array(
                    *[
                        F.sum(F.col("spread") * a * b)
                        for a in feature_cols
                        for b in feature_cols
                    ]
                ),
            )
            .first()
        )
        hessian = np.nan_to_num(np.array(hessian, dtype=float)).reshape(
            len(features), -1
        )
        max_curvature = max(max_curvature, np.abs(hessian).max())
        if np.linalg.matrix_rank(hessian, tol=max_curvature * 1e-13) < len(features):
            return None
        step = np.linalg.solve(hessian, gradient)
        weights += step
        if np.abs(step).max() < _TOLERANCE:
            return weights.tolist()
    raise ArithmeticError(
        f"the regression has not converged in {_MAX_ITERATIONS} steps"
    )


def repeat_purchase_drivers(orders: DataFrame, horizon_days: int = 180) -> DataFrame:
    """Return each feature's coefficient and odds ratio, or nulls if they cannot be estimated."""
    features = {
        "intercept": F.lit(1),
        "discounted": F.col("discount_cents") > 0,
        "log_value": F.log1p(F.col("net_cents") / 100),
        "multi_line": F.col("lines") > 1,
        "had_return": F.col("returned_lines") > 0,
    }
    measures = ["discount_cents", "net_cents", "lines", "returned_lines"]
    grouped_counts = materialize(
        first_order_outcomes(orders, measures, horizon_days)
        .withColumns({name: value.cast("double") for name, value in features.items()})
        .groupBy(*features)
        .agg(F.count("*").alias("cases"), F.count_if("repeated").alias("successes"))
    )
    weights = fit_logistic_mle(grouped_counts, list(features)) or [None] * len(features)
    coefficients = [
        F.struct(
            F.lit(name).alias("feature"),
            F.lit(weight).cast("double").alias("coefficient"),
        )
        for name, weight in zip(features, weights, strict=True)
    ]
    return (
        grouped_counts.agg(null_to_zero(F.sum("cases")).alias("customers"))
        .select("customers", F.inline(F.array(*coefficients)))
        .select(
            "feature",
            "customers",
            "coefficient",
            F.exp("coefficient").alias("odds_ratio"),
        )
    )
