"""As-of and range joins whose cost is linear in the input size.

An equi-join with a time predicate compares every pair of rows that share a key. These operators
instead union both sides into one timeline and compute the result with ordered window functions.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require
from shoplens.operators.common.windows import SplitWindow

# Tie-break order for rows with the same timestamp.
_BEFORE_FACTS, _FACT, _AFTER_FACTS = 0, 1, 2


def as_of_join(
    df: DataFrame, changes: DataFrame, keys: Sequence[str], time: str, changed_at: str
) -> DataFrame:
    """Join each row to the attributes of its key's latest change at or before ``time``.

    ``changes`` should be unique per key and timestamp. Rows before the first change get nulls.
    """
    attributes = [name for name in changes.columns if name not in (*keys, changed_at)]
    timeline = df.select(
        *keys,
        F.col(time).alias("_time"),
        F.lit(_AFTER_FACTS).alias("_turn"),
        F.struct(*df.columns).alias("_row"),
    ).unionByName(
        changes.dropna(subset=[*keys, changed_at]).select(
            *keys,
            F.col(changed_at).alias("_time"),
            F.lit(_FACT).alias("_turn"),
            F.struct(*attributes).alias("_change"),
        ),
        allowMissingColumns=True,
    )
    window = SplitWindow(keys, ["_time", "_turn", "_row", "_change"])
    matched = window.last_seen(
        timeline, {"_state": F.col("_change")}, F.col("_turn") != _FACT
    )
    return matched.select("_row.*", "_state.*")


def sum_over_intervals(
    intervals: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    *,
    start: Column,
    end: Column,
    time: str,
    measures: Mapping[str, Column],
    closed: Literal["start", "end", "both"] = "start",
) -> DataFrame:
    """For each interval, sum its key's fact measures from ``start`` to ``end``; zero if none match.

    ``closed`` selects the inclusive bounds. Intervals may overlap but must be distinct rows.
    Each sum is a difference of two running totals, so measures should be integers or decimals.
    """
    require(closed in ("start", "end", "both"), f"closed cannot be {closed!r}")

    def make_boundary(ts: Column, tie_break: int, sign: int) -> Column:
        return F.struct(
            ts.alias("_time"),
            F.lit(tie_break).alias("_turn"),
            F.lit(sign).alias("_sign"),
        )

    boundaries = F.array(
        make_boundary(start, _AFTER_FACTS if closed == "end" else _BEFORE_FACTS, -1),
        make_boundary(end, _BEFORE_FACTS if closed == "start" else _AFTER_FACTS, 1),
    )
    timeline = intervals.select(
        *keys, F.struct(*intervals.columns).alias("_span"), F.inline(boundaries)
    ).unionByName(
        facts.dropna(subset=[*keys, time]).select(
            *keys,
            F.col(time).alias("_time"),
            F.lit(_FACT).alias("_turn"),
            *[value.alias(name) for name, value in measures.items()],
        ),
        allowMissingColumns=True,
    )
    running_totals = SplitWindow(
        keys, ["_time", "_turn", "_span", "_sign"]
    ).running_total(
        timeline, {name: F.col(name) for name in measures}, only=F.col("_turn") != _FACT
    )
    return (
        running_totals.groupBy("_span")
        .agg(*[F.sum(F.col(name) * F.col("_sign")).alias(name) for name in measures])
        .select("_span.*", *measures)
    )
