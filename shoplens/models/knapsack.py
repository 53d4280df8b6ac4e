"""Exact knapsack solver for selecting promotions under budget and spacing constraints."""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import groupby
from typing import NamedTuple

import numpy as np


class PromotionOption(NamedTuple):
    """A candidate promotion for a category and start date, with its cost and gain."""

    category: str
    start: date
    cost: int
    gain: float


class _Plans(NamedTuple):
    """Plans in ascending cost and gain order. Each adds at most one option to its source plan."""

    costs: np.ndarray
    gains: np.ndarray
    options: np.ndarray
    sources: np.ndarray


def solve_knapsack(
    options: Sequence[PromotionOption], budget: int, spacing: timedelta
) -> list[int]:
    """Return the indices of the options that maximise total gain within the budget.

    Start dates within a category are at least ``spacing`` apart. This is a multiple-choice
    knapsack, solved by dynamic programming over (category, start date) slots, keeping only the
    Pareto-optimal plans at each stage (Nemhauser and Ullmann, 1969).
    """

    def get_slot(idx: int) -> tuple[str, date]:
        return options[idx][:2]

    zero = np.zeros(1, np.int64)
    stages = [_Plans(zero, zero, zero - 1, zero)]
    slots = []
    predecessors = [0]
    for (category, start), indices in groupby(
        sorted(range(len(options)), key=get_slot), get_slot
    ):
        predecessors.append(sum(slot <= (category, start - spacing) for slot in slots))
        slots.append((category, start))
        candidates = [_extend_plans(stages[-1], -1, 0, 0.0)]
        candidates += [
            _extend_plans(stages[predecessors[-1]], idx, *options[idx][2:])
            for idx in indices
        ]
        stages.append(
            _pareto_frontier(_Plans(*map(np.concatenate, zip(*candidates))), budget)
        )

    selected, stage_idx, plan_idx = [], len(slots), -1
    while stage_idx:
        option_idx = int(stages[stage_idx].options[plan_idx])
        plan_idx = stages[stage_idx].sources[plan_idx]
        selected += [option_idx] if option_idx >= 0 else []
        stage_idx = predecessors[stage_idx] if option_idx >= 0 else stage_idx - 1
    return sorted(selected)


def _extend_plans(plans: _Plans, option_idx: int, cost: int, gain: float) -> _Plans:
    num_plans = len(plans.costs)
    backpointers = np.full(num_plans, option_idx, np.int32), np.arange(
        num_plans, dtype=np.int32
    )
    return _Plans(plans.costs + cost, plans.gains + gain, *backpointers)


def _pareto_frontier(plans: _Plans, budget: int) -> _Plans:
    cost_order = np.argsort(plans.costs, kind="stable")[
        : np.count_nonzero(plans.costs <= budget)
    ]
    running_max_gain = np.maximum.accumulate(plans.gains[cost_order])
    frontier_indices = cost_order[np.diff(running_max_gain, prepend=-np.inf) > 0]
    return _Plans(*(column[frontier_indices] for column in plans))
