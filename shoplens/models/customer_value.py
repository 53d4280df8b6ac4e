"""Customer value prediction: expected orders within the horizon times expected order value."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numbers import null_to_zero, safe_divide, sums
from shoplens.models.classifiers import add_prior_examples
from shoplens.models.snapshots import HABIT_FEATURES

# Prior weight, in orders, used to shrink a customer's mean order value towards the typical value.
_PRIOR_ORDERS = 5
# Recent order count at which a customer's own history and the regression are weighted equally.
_CREDIBLE_ORDERS = 100


def typical_order_cents(customers: DataFrame) -> float:
    """Return the mean of the per-customer average order values in a single snapshot."""
    return customers.agg(
        null_to_zero(F.avg(safe_divide("net_cents", "orders")))
    ).first()[0]


def fit_value_model(
    snapshots: DataFrame,
    typical_cents: float,
    max_influence: float = 10,
    max_rate_ratio: float = 10,
) -> PipelineModel:
    """Fit a Poisson regression of future order count relative to the recent order rate (``pace``).

    Using the rate as an offset makes a reseller's prediction scale with their order volume
    instead of being extrapolated from far smaller customers. Customers with more than
    ``max_influence`` orders per horizon are down-weighted to cap their influence on the fit, and
    the regression's prediction is capped at ``max_rate_ratio`` times the customer's rate.
    """
    examples = snapshots.withColumns(
        {
            "label": F.col("next_orders").cast("double"),
            "weight": F.least(F.lit(1.0), max_influence / F.col("pace")),
        }
    )
    stages = [
        SQLTransformer(
            statement="SELECT *, ln(pace / (1 + shortness)) AS log_pace FROM __THIS__"
        ),
        VectorAssembler(inputCols=list(HABIT_FEATURES), outputCol="features"),
        GeneralizedLinearRegression(
            family="poisson",
            offsetCol="log_pace",
            weightCol="weight",
            regParam=0.001,
            tol=1e-4,
        ),
        SQLTransformer(statement=f"""
                SELECT *,
                    recent_orders / (recent_orders + {_CREDIBLE_ORDERS}) AS credibility,
                    least(prediction, pace * {max_rate_ratio}) AS modelled_orders,
                    (net_cents + {_PRIOR_ORDERS * typical_cents}D) / (orders + {_PRIOR_ORDERS})
                        AS order_cents,
                    (credibility * recent_orders + (1 - credibility) * modelled_orders)
                        * order_cents AS predicted_cents
                FROM __THIS__
            """),
    ]
    return Pipeline(stages=stages).fit(
        add_prior_examples(examples).fillna({"pace": 1.0}).fillna(0)
    )


def predict_value(model: PipelineModel, snapshots: DataFrame) -> DataFrame:
    """Return each customer's predicted revenue and actuals for the previous and next horizons."""
    columns = ("customer_id", "previous_cents", "actual_cents", "predicted_cents")
    return model.transform(snapshots).select(*columns)


def value_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row of test metrics, using the previous horizon's revenue as a naive baseline."""
    actual = F.col("actual_cents")
    return predictions.agg(
        F.count("*").alias("customers"),
        *sums("actual_cents", "predicted_cents"),
        F.avg(F.abs(F.col("predicted_cents") - actual)).alias("mean_error_cents"),
        F.avg(F.abs(F.col("previous_cents") - actual)).alias("naive_mean_error_cents"),
    )
