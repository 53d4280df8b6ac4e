"""Attribution by removal effects in a first-order Markov chain of channels.

Removing a channel loses exactly the journeys that pass through it and would have converted. With
``N`` the chain's fundamental matrix (expected visits), that count is the channel's touches, divided
by ``N[c, c]`` so that each journey counts once, times the conversion probability from the channel.
Solving the chain once therefore gives the removal effects of all channels.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numbers import null_to_zero, safe_divide, sum_if
from shoplens.operators.attribution.chains import GROUP_SIZE, compute_expected_visits
from shoplens.operators.attribution.rules import select_landings_and_purchases
from shoplens.operators.common.series import scalar_aggregate
from shoplens.operators.common.windows import SplitWindow
from shoplens.sources.checkpoints import materialize, write_scratch_table

# Terminal state of converting journeys. Channel names are never empty, so it cannot collide.
_CONVERSION_STATE = ""


def _build_journey_transitions(events: DataFrame) -> DataFrame:
    """Return each touch up to a user's first purchase with its next state, or null on drop-off."""
    channel_events = write_scratch_table(select_landings_and_purchases(events))
    first_purchases = materialize(
        channel_events.filter("is_purchase")
        .groupBy("user_id")
        .agg(F.min("ts").alias("bought_at"))
    )
    touches = (
        channel_events.filter(F.isnotnull("channel"))
        .join(first_purchases, "user_id", "left")
        .filter(F.isnull("bought_at") | (F.col("ts") <= F.col("bought_at")))
        .withColumn("converts", F.isnotnull("bought_at"))
    )
    user_window = SplitWindow(["user_id"], ["ts", "event_id"])
    transitions = user_window.lead(touches, {"target": F.col("channel")})
    target = F.coalesce("target", F.when(F.col("converts"), _CONVERSION_STATE)).alias(
        "target"
    )
    return write_scratch_table(transitions.select("user_id", "channel", target))


def markov_attribution(events: DataFrame, group_size: int = GROUP_SIZE) -> DataFrame:
    """Compute each channel's removal effect and allocate conversions in proportion to it.

    The removal effect is the share of conversions lost without the channel. A journey is a user's
    landings up to their first purchase, or all of them if they never buy.
    """
    transitions = _build_journey_transitions(events)
    channel_stats = materialize(
        transitions.groupBy("channel").agg(
            F.count_distinct("user_id").alias("journeys"),
            F.count("*").alias("touches"),
            F.count_if(F.col("target") == _CONVERSION_STATE).alias("wins"),
        )
    )
    transition_probs = (
        transitions.filter(F.col("target") != _CONVERSION_STATE)
        .groupBy("channel", "target")
        .count()
        .join(channel_stats, "channel")
        .select("channel", "target", safe_divide("count", "touches"))
        .union(
            channel_stats.select(
                "channel", F.lit(_CONVERSION_STATE), safe_divide("wins", "touches")
            )
        )
    )
    conversion_prob, self_visits = (
        sum_if(F.col("b") == state, "weight")
        for state in (_CONVERSION_STATE, F.col("a"))
    )
    conversions_per_touch = (
        compute_expected_visits(transition_probs.toDF("a", "b", "weight"), group_size)
        .groupBy(F.col("a").alias("channel"))
        .agg(safe_divide(conversion_prob, self_visits).alias("worth"))
    )
    lost_conversions = materialize(
        channel_stats.join(conversions_per_touch, "channel").withColumn(
            "lost", F.greatest(F.col("touches") * null_to_zero("worth"), F.lit(0.0))
        )
    )
    total_conversions = scalar_aggregate(lost_conversions, F.sum("wins"))
    return lost_conversions.select(
        "channel",
        "journeys",
        safe_divide("lost", total_conversions).alias("removal_effect"),
        (
            total_conversions
            * safe_divide("lost", scalar_aggregate(lost_conversions, F.sum("lost")))
        ).alias("conversions"),
    )
