"""Rule-based attribution: first-touch, last-touch and linear.

A highly active user has many purchases, each with many touches in its lookback window. These
operators avoid that many-to-many join.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require, require_columns
from shoplens.functions.numbers import integer_divide, sums
from shoplens.functions.text import DIRECT, marketing_channel
from shoplens.operators.common.windows import SplitWindow
from shoplens.operators.prepare.events import is_type
from shoplens.sources.checkpoints import write_scratch_table

UNATTRIBUTED = "unattributed"

# Sort order for rows with the same timestamp when counting touches.
_WINDOW_OPENS, _TOUCH, _WINDOW_CLOSES = 0, 1, 2
_TOUCHES_PER_BLOCK = 65_536
# Use decimals so that adding a share and later subtracting it leaves no rounding error.
_SHARE_TYPE = "decimal(28,14)"


def last_touch_attribution(
    events: DataFrame,
    touches: Sequence[str] = ("view", "click"),
    lookback: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Credit each purchase to the type of the user's latest touch strictly before it.

    Purchases with no touch in the ``lookback`` window are attributed to ``direct``.
    """
    require_columns(events, "event_id", "user_id", "ts", "event_type", "value_cents")
    require(
        bool(touches) and "purchase" not in touches, "name touches other than purchases"
    )
    # Purchases sort before touches with the same timestamp, so those touches get no credit.
    user_window = SplitWindow(["user_id"], ["ts", "is_touch", "event_id"])
    purchases = user_window.last_seen(
        events.filter(is_type("purchase", *touches)).withColumn(
            "is_touch", is_type(*touches)
        ),
        {"touch": F.when(F.col("is_touch"), F.struct("ts", "event_type"))},
        only=is_type("purchase"),
    )
    attributed_type = F.when(
        F.col("ts") <= F.col("touch.ts") + lookback, F.col("touch.event_type")
    )
    return purchases.groupBy(attributed_type.otherwise(DIRECT).alias("touch_type")).agg(
        F.count("*").alias("purchases"), *sums("value_cents")
    )


def select_landings_and_purchases(events: DataFrame) -> DataFrame:
    """Select landing and purchase events, setting ``channel`` on those with a landing URL."""
    require_columns(
        events, "event_id", "user_id", "ts", "event_type", "value_cents", "landing_url"
    )
    is_landing = F.isnotnull("landing_url")
    return events.filter(is_landing | is_type("purchase")).select(
        "event_id",
        "user_id",
        "ts",
        "value_cents",
        is_type("purchase").alias("is_purchase"),
        F.when(is_landing, marketing_channel("landing_url")).alias("channel"),
    )


def _count_touches(events: DataFrame, lookback: timedelta) -> DataFrame:
    """Return touches and lookback window bounds, with each user's running count ``touch_no``."""

    def build_point(condition: Column, timestamp: Column, sort_order: int) -> Column:
        return F.when(
            condition,
            F.struct(timestamp.alias("time"), F.lit(sort_order).alias("turn")),
        )

    points = F.array(
        build_point(F.col("is_purchase"), F.col("ts") - lookback, _WINDOW_OPENS),
        build_point(F.isnotnull("channel"), F.col("ts"), _TOUCH),
        build_point(F.col("is_purchase"), F.col("ts"), _WINDOW_CLOSES),
    )
    timeline = (
        select_landings_and_purchases(events)
        .select("user_id", "event_id", "channel", "value_cents", F.inline(points))
        .filter(F.isnotnull("turn"))
    )
    user_window = SplitWindow(["user_id"], ["time", "turn", "event_id"])
    return user_window.running_total(
        timeline, {"touch_no": (F.col("turn") == _TOUCH).cast("long")}
    )


def channel_attribution(
    events: DataFrame, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Attribute purchase value to marketing channels by first-touch, last-touch and linear rules.

    With a user's touches numbered in order, each purchase covers a contiguous range. Linear credit
    uses a difference array: a purchase adds its share at the start of its range and subtracts it
    after the end, so one running total gives each touch its credit from all purchases.
    """
    timeline = write_scratch_table(_count_touches(events, lookback))
    purchases = (
        timeline.filter(F.col("turn") != _TOUCH)
        .groupBy("user_id", "event_id", "value_cents")
        .agg(F.min("touch_no").alias("before"), F.max("touch_no").alias("through"))
    )
    value = F.col("value_cents")
    zero = F.lit(0).cast("long")

    # Purchases without touches get the sentinel range [0, 0]; real touches are numbered from 1.
    has_touches = F.col("through") > F.col("before")
    first_touch_no = F.when(has_touches, F.col("before") + 1).otherwise(0)
    last_touch_no = F.when(has_touches, F.col("through")).otherwise(0)
    share = (value / (last_touch_no - first_touch_no + 1)).cast(_SHARE_TYPE)

    def build_credit_entry(
        touch_no: Column, first_cents: Column, last_cents: Column, delta: Column
    ) -> Column:
        return F.struct(
            touch_no.alias("touch_no"),
            first_cents.alias("first_cents"),
            last_cents.alias("last_cents"),
            delta.cast(_SHARE_TYPE).alias("step"),
        )

    credit_entries = F.array(
        build_credit_entry(first_touch_no, value, zero, share),
        build_credit_entry(last_touch_no, zero, value, zero),
        build_credit_entry(last_touch_no + 1, zero, zero, -share),
    )
    touches = timeline.filter(F.col("turn") == _TOUCH).select(
        "user_id", "touch_no", "channel"
    )
    touch_credits = (
        touches.unionByName(
            purchases.select("user_id", F.inline(credit_entries)),
            allowMissingColumns=True,
        )
        .groupBy("user_id", "touch_no")
        .agg(
            F.max("channel").alias("channel"),
            *sums("first_cents", "last_cents", "step"),
        )
    )
    user_window = SplitWindow(
        ["user_id"], ["touch_no"], integer_divide("touch_no", _TOUCHES_PER_BLOCK)
    )
    channel = F.when(F.col("touch_no") == 0, UNATTRIBUTED).otherwise(F.col("channel"))
    return (
        user_window.running_total(
            touch_credits, {"credit": F.col("step")}, only=channel.isNotNull()
        )
        .groupBy(channel.alias("channel"))
        .agg(
            F.count_if(F.col("touch_no") > 0).alias("touches"),
            *sums("first_cents", "last_cents"),
            F.sum("credit").cast("double").alias("linear_cents"),
        )
        .fillna(0)
    )
