"""Funnel analysis: how far users or sessions progress through an ordered list of event types.

Each step matches its earliest event after the previous step's match. Within one time block, only a
few of a user's events can be a match, regardless of earlier blocks, so blocks are pruned in
parallel before the remaining events are shuffled by user.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoplens.functions.checks import require, require_columns
from shoplens.functions.dates import week_start
from shoplens.functions.numbers import safe_divide
from shoplens.functions.text import null_to_unknown
from shoplens.operators.behaviour.sessions import (
    SESSION_GAP,
    SESSION_KEY,
    SLOT_KEY,
    assign_session_numbers,
    with_time_slots,
)
from shoplens.operators.common.windows import with_range_blocks
from shoplens.operators.prepare.events import is_type

FUNNEL_STEPS = ("view", "click", "purchase")
CONVERSION_WINDOW = timedelta(hours=24)
# Maps each checkout step, in order, to the output column that counts sessions reaching it.
CHECKOUT_STEPS = {
    "view": "viewed",
    "cart": "carted",
    "checkout": "checked_out",
    "purchase": "purchased",
}


def _first_step_position(
    step: str, after_col: str | None, window: WindowSpec
) -> Column:
    """Return the first ``position`` of ``step`` in the window, after ``after_col`` if given."""
    is_match = (
        is_type(step) & (F.col("position") > F.col(after_col))
        if after_col
        else is_type(step)
    )
    return F.min(F.when(is_match, F.col("position"))).over(window)


def _prune_to_candidates(
    df: DataFrame, block_window: WindowSpec, steps: Sequence[str], keep: Column
) -> DataFrame:
    """Filter to rows that satisfy ``keep`` or are candidates to match a funnel step.

    A candidate is the first event of a step in its block, or the first after a candidate for the
    previous step. For ``n`` steps, a block has at most ``n(n+1)/2`` candidate positions.
    """
    annotated = df
    previous_cols: list[str] = []
    for step_index, step in enumerate(steps):
        first_positions = {
            f"first_{step_index}_{i}": _first_step_position(
                step, after_col, block_window
            )
            for i, after_col in enumerate([None, *previous_cols])
        }
        annotated, previous_cols = annotated.withColumns(first_positions), list(
            first_positions
        )
        keep |= F.col("position").isin(*map(F.col, previous_cols))
    return annotated.filter(keep).select(*df.columns)


def _match_steps(df: DataFrame, steps: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Add columns ``step_1`` to ``step_n`` with the position at which each key reached the step."""
    previous_col = None
    for step_no, step in enumerate(steps, start=1):
        step_position = _first_step_position(
            step, previous_col, Window.partitionBy(*keys)
        )
        previous_col = f"step_{step_no}"
        df = df.withColumn(previous_col, step_position)
    return df


def funnel_progress(
    events: DataFrame,
    steps: Sequence[str] = FUNNEL_STEPS,
    within: timedelta = CONVERSION_WINDOW,
) -> DataFrame:
    """Return the furthest ``funnel_step`` reached by each user who enters the funnel.

    A user enters only once, at their earliest event of the first step. Each later step must occur
    strictly after the previous one and at most ``within`` after entry.
    """
    require(bool(steps), "a funnel needs at least one step")
    require(within >= timedelta(0), "within cannot be negative")
    require_columns(events, "user_id", "ts", "event_type")
    step_events = events.filter(is_type(*steps)).selectExpr(
        "user_id", "event_type", "ts AS position"
    )
    block_args = with_range_blocks(
        step_events, ["user_id", "position"]
    ), Window.partitionBy("user_id", "block")
    candidates = _prune_to_candidates(*block_args, steps, keep=F.lit(False)).distinct()
    in_window_flags = [
        F.when(F.col(f"step_{step_no}") <= F.col("step_1") + within, 1).otherwise(0)
        for step_no in range(1, len(steps) + 1)
    ]
    return (
        _match_steps(candidates, steps, ["user_id"])
        .filter(F.isnotnull("step_1"))
        .groupBy("user_id")
        .agg(F.max(sum(in_window_flags)).cast("long").alias("funnel_step"))
    )


def funnel_report(
    progress: DataFrame, steps: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """Compute user counts and conversion rates per step from each user's ``funnel_step``."""
    require_columns(progress, "funnel_step")
    step_counts = F.array(
        *[F.count_if(F.col("funnel_step") > i) for i in range(len(steps))]
    )
    users = F.col("users")
    step_rows = [
        F.struct(
            F.lit(i + 1).cast("long").alias("step_no"),
            F.lit(step).alias("step"),
            users[i].alias("users"),
            safe_divide(users[i], users[i - 1] if i else F.lit(None)).alias(
                "rate_from_previous"
            ),
            safe_divide(users[i], users[0]).alias("rate_from_first"),
        )
        for i, step in enumerate(steps)
    ]
    return progress.agg(step_counts.alias("users")).select(
        F.inline(F.array(*step_rows))
    )


def funnel(
    events: DataFrame,
    steps: Sequence[str] = FUNNEL_STEPS,
    within: timedelta = CONVERSION_WINDOW,
) -> DataFrame:
    """Count the users who reach each step within the conversion window; see ``funnel_progress``."""
    return funnel_report(funnel_progress(events, steps, within), steps)


def _checkout_candidate_events(events: DataFrame, gap: timedelta) -> DataFrame:
    """Return the funnel candidates and boundary events of each slot, or each block of a busy slot.

    The first and last events are retained because they determine the session boundaries.
    """
    block_window = Window.partitionBy(*SLOT_KEY, "block")
    ordered_window = block_window.orderBy("ts", "event_id")
    step = F.when(is_type(*CHECKOUT_STEPS), F.col("event_type"))
    previous_step = F.last(step, True).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    marker_cols = {
        "position": F.row_number().over(ordered_window),
        "closes": F.lead("slot").over(ordered_window).isNull(),
        "new_step": step.isNotNull() & ~step.eqNullSafe(previous_step),
    }
    is_boundary = (F.col("position") == 1) | F.col("closes")
    slotted_events = with_time_slots(
        with_range_blocks(events, ["user_id", "ts"]), gap
    ).withColumns(marker_cols)
    relevant_events = slotted_events.filter(is_boundary | F.col("new_step"))
    candidates = _prune_to_candidates(
        relevant_events, block_window, list(CHECKOUT_STEPS), keep=is_boundary
    )
    return candidates.withColumns({"started_at": F.col("ts"), "ended_at": F.col("ts")})


def checkout_funnel(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Count the sessions that reach each checkout step, by their first event's week and device."""
    require_columns(events, "device_kind")
    step_no = F.array_position(F.lit(list(CHECKOUT_STEPS)), F.col("event_type"))
    event = F.struct("ts", "position", step_no.alias("step_no"), "device_kind")
    first_event = F.col("events")[0]
    steps = F.col("events")["step_no"]
    steps_reached = F.aggregate(
        steps, F.lit(0), lambda acc, step: acc + (step == acc + 1).cast("int")
    )
    return (
        assign_session_numbers(_checkout_candidate_events(events, gap), gap)
        .groupBy(*SESSION_KEY)
        .agg(F.sort_array(F.collect_list(event)).alias("events"))
        .withColumn("reached", steps_reached)
        .groupBy(
            week_start(first_event["ts"]).alias("week"),
            null_to_unknown(first_event["device_kind"]).alias("device_kind"),
        )
        .agg(
            F.count("*").alias("sessions"),
            *[
                F.count_if(F.col("reached") > step_index).alias(name)
                for step_index, name in enumerate(CHECKOUT_STEPS.values())
            ],
        )
        .withColumn("completion_rate", safe_divide("purchased", "carted"))
    )
