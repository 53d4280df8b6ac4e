"""Incrementality of retention campaigns, measured against randomised holdout groups."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns
from shoplens.functions.numbers import safe_divide, sum_if
from shoplens.operators.common.ranking import min_per_key
from shoplens.operators.common.time_joins import sum_over_intervals

RESPONSE_WINDOW = timedelta(days=14)


def first_sends(sends: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the first send per campaign and customer.

    The first send determines treatment or holdout assignment; reminders do not change it.
    """
    sort_cols = ("sent_at", "send_id", "treated", *extra_cols)
    require_columns(sends, "campaign", "customer_id", *sort_cols)
    return min_per_key(sends, ["campaign", "customer_id"], sort_cols)


def with_responses(
    sends: DataFrame, orders: DataFrame, response_window: timedelta = RESPONSE_WINDOW
) -> DataFrame:
    """Add a ``converted`` flag and the spend within the response window; sends must be distinct."""
    require_columns(orders, "customer_id", "ordered_at", "net_cents")
    responses = sum_over_intervals(
        sends,
        orders,
        ["customer_id"],
        start=F.col("sent_at"),
        end=F.col("sent_at") + response_window,
        closed="end",
        time="ordered_at",
        measures={"responses": F.lit(1), "response_cents": F.col("net_cents")},
    )
    return responses.withColumn("converted", F.col("responses") > 0).drop("responses")


def _treatment_holdout_aggregates() -> list[Column]:
    """Return aggregates for group sizes, conversion rates, incremental revenue and pooled z-score."""
    groups = {"treated": F.col("treated"), "holdout": ~F.col("treated")}
    converted = F.col("converted")
    size = {name: F.count_if(in_group) for name, in_group in groups.items()}
    rate = {
        name: safe_divide(F.count_if(groups[name] & converted), size[name])
        for name in groups
    }
    avg_spend = {
        name: safe_divide(sum_if(groups[name], "response_cents"), size[name])
        for name in groups
    }
    pooled_rate = safe_divide(F.count_if(converted), F.count("*"))
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * sum(safe_divide(F.lit(1), n) for n in size.values())
    )
    return [
        *[size[name].alias(f"{name}_customers") for name in groups],
        *[rate[name].alias(f"{name}_rate") for name in groups],
        (size["treated"] * (avg_spend["treated"] - avg_spend["holdout"])).alias(
            "incremental_cents"
        ),
        safe_divide(rate["treated"] - rate["holdout"], F.sqrt(variance)).alias(
            "z_score"
        ),
    ]


def campaign_incrementality(
    sends: DataFrame, orders: DataFrame, response_window: timedelta = RESPONSE_WINDOW
) -> DataFrame:
    """Return treatment and holdout conversion, incremental revenue and z-score per campaign."""
    responses = with_responses(first_sends(sends), orders, response_window)
    return responses.groupBy("campaign").agg(*_treatment_holdout_aggregates())


def campaign_fatigue(
    sends: DataFrame, orders: DataFrame, response_window: timedelta = RESPONSE_WINDOW
) -> DataFrame:
    """Measure offer incrementality by the number of offers previously sent to the customer.

    Groups are re-randomised for every campaign, so they are comparable within each output row.
    """
    # A customer has one first send per campaign, which keeps the window partitions small.
    window = Window.partitionBy("customer_id").orderBy("sent_at", "send_id")
    prior_offer_count = F.count_if("treated").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sends_with_counts = first_sends(sends).withColumn(
        "earlier_offers", prior_offer_count
    )
    responses = with_responses(sends_with_counts, orders, response_window)
    return responses.groupBy("earlier_offers").agg(*_treatment_holdout_aggregates())
