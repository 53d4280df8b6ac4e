"""Predict customer churn, defined as placing no order within the prediction horizon."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.models.classifiers import fit_classifier, with_probability
from shoplens.models.snapshots import HABIT_FEATURES


def _with_churn_label(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("churned", F.col("next_orders") == 0)


def fit_churn_model(snapshots: DataFrame) -> PipelineModel:
    """Fit a churn classifier on purchase behaviour and segment, using labelled snapshots.

    With no snapshots (cold start), fall back to a heuristic: the odds of churn start at 1:1 and
    increase by one for each horizon that passes without an order.
    """
    if snapshots.isEmpty():
        probability_sql = "(recency_days + outlook) / (recency_days + 2 * outlook)"
        heuristic = SQLTransformer(
            statement=f"SELECT *, {probability_sql} AS probability FROM __THIS__"
        )
        return PipelineModel([heuristic])
    return fit_classifier(
        _with_churn_label(snapshots), [*HABIT_FEATURES, "segment"], "churned"
    )


def score_churn(model: PipelineModel, snapshots: DataFrame) -> DataFrame:
    """Return each customer's churn probability and the outcome observed in the data so far."""
    scored = with_probability(model, _with_churn_label(snapshots), "churn_probability")
    return scored.select("customer_id", "recency_days", "churned", "churn_probability")
