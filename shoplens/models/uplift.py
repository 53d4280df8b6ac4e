"""Uplift modelling: the incremental effect of an offer on a customer's conversion probability.

Sends are randomised, so one response model is fitted to the treated group and one to the holdout
(a T-learner). A customer's uplift is the difference between the two predictions.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns
from shoplens.functions.dates import date_of
from shoplens.functions.numbers import (
    BASIS_POINTS,
    null_to_zero,
    integer_divide,
    safe_divide,
    sums,
)
from shoplens.models.classifiers import fit_classifier, with_probability
from shoplens.operators.common.lookups import with_attributes
from shoplens.operators.common.ranking import with_rank
from shoplens.operators.common.series import scalar_aggregate
from shoplens.operators.promotions.campaigns import (
    RESPONSE_WINDOW,
    first_sends,
    with_responses,
)
from shoplens.sources.checkpoints import materialize, write_scratch_table

TREATMENT_GROUPS = {"treated": True, "holdout": False}

_RECENT_DAYS = 90
_FEATURES = (
    "segment",
    "tier",
    "offer",
    "log_orders",
    "log_recent_orders",
    "discount_share",
)


def _with_purchase_history(sends: DataFrame, orders: DataFrame) -> DataFrame:
    """Add each customer's purchase history features as of the day before the send.

    Orders are pre-aggregated by day, so a customer's window partition has only one row per order
    day and one per send.
    """
    daily_orders = orders.groupBy(
        "customer_id", F.unix_date(date_of("ordered_at")).alias("day")
    ).agg(F.count("*").alias("orders"), *sums("gross_cents", "discount_cents"))
    customer_window = Window.partitionBy("customer_id").orderBy("day")

    def cumulative_sum(column: str, days_ago: int = 1) -> Column:
        return null_to_zero(
            F.sum(column).over(
                customer_window.rangeBetween(Window.unboundedPreceding, -days_ago)
            )
        )

    features = {
        "log_orders": F.log1p(cumulative_sum("orders")),
        "log_recent_orders": F.log1p(
            cumulative_sum("orders") - cumulative_sum("orders", _RECENT_DAYS + 1)
        ),
        "discount_share": null_to_zero(
            safe_divide(cumulative_sum("discount_cents"), cumulative_sum("gross_cents"))
        ),
    }
    return (
        sends.withColumn("day", F.unix_date(date_of("sent_at")))
        .unionByName(daily_orders, allowMissingColumns=True)
        .withColumns(features)
        .filter(F.isnotnull("send_id"))
        .select(*sends.columns, *features)
    )


def split_campaign_examples(
    sends: DataFrame, orders: DataFrame, customers: DataFrame, test_from: date
) -> tuple[DataFrame, DataFrame]:
    """Add features and labels to sends and split them into training and test sets.

    The training set has the sends whose response window closed before ``test_from``, and the test
    set has those sent on or after it.
    """
    columns = (
        "customer_id",
        "ordered_at",
        "gross_cents",
        "discount_cents",
        "net_cents",
    )
    require_columns(orders, *columns)
    orders = write_scratch_table(orders.select(*columns))
    examples = _with_purchase_history(
        with_responses(first_sends(sends, "offer_bp"), orders), orders
    )
    examples = with_attributes(examples, customers, "customer_id", ["segment", "tier"])
    examples = materialize(
        examples.withColumn("offer", F.col("offer_bp") / BASIS_POINTS)
    )
    return (
        examples.filter(date_of(F.col("sent_at") + RESPONSE_WINDOW) < test_from),
        examples.filter(date_of("sent_at") >= test_from),
    )


def fit_response_models(examples: DataFrame) -> dict[str, PipelineModel]:
    """Fit a conversion classifier for each of the two ``TREATMENT_GROUPS``."""
    return {
        group: fit_classifier(
            examples.filter(F.col("treated") == is_treated), _FEATURES, "converted"
        )
        for group, is_treated in TREATMENT_GROUPS.items()
    }


def score_uplift(models: dict[str, PipelineModel], examples: DataFrame) -> DataFrame:
    """Estimate each send's increase in conversion probability if the customer is treated."""
    for group, model in models.items():
        examples = with_probability(model, examples, f"if_{group}")
    uplift = F.col("if_treated") - F.col("if_holdout")
    return examples.select(
        "send_id", "customer_id", "treated", "converted", uplift.alias("uplift")
    )


def effect_by_decile(scores: DataFrame) -> DataFrame:
    """Return the predicted and observed effect per uplift decile; decile 1 has the top scores."""
    ranked = with_rank(scores, "uplift", "send_id")
    decile = (
        integer_divide(
            (F.col("place") - 1) * 10, scalar_aggregate(scores, F.count("*"))
        )
        + 1
    )
    treated_rate, holdout_rate = (
        F.avg(F.when(F.col("treated") == is_treated, F.col("converted").cast("int")))
        for is_treated in TREATMENT_GROUPS.values()
    )
    return (
        ranked.withColumn("decile", decile)
        .groupBy("decile")
        .agg(
            F.count("*").alias("sends"),
            F.avg("uplift").alias("predicted_effect"),
            (treated_rate - holdout_rate).alias("observed_effect"),
        )
    )
