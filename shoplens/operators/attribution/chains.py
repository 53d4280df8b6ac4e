"""Expected visits in an absorbing Markov chain, computed by iterative sparse elimination.

Each round eliminates groups of states with no transitions between groups, lowest degree first, and
replaces each group with direct transitions among its neighbours. All leaf states of a hub are thus
eliminated in one round with no fill-in. Back-substitution then gives the entries of ``(I - Q)^-1``
wherever there was a transition, without forming the full matrix (Erisman and Tinney, CACM 1975).
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require_positive
from shoplens.functions.numbers import sums
from shoplens.operators.common.lookups import join_lookup
from shoplens.session import add_library_to_worker_path
from shoplens.sources.checkpoints import write_scratch_table

GROUP_SIZE = 512

_TRANSITION_SCHEMA = "a string, b string, weight double"
_MIN_DEGREE_GROUP_ID = -1


def compute_expected_visits(
    moves: DataFrame, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Compute the expected visits to ``b`` from ``a``, given transition probabilities ``weight``.

    The result's ``weight`` holds the visits for each diagonal entry and for both directions of each
    transition. Pass a zero-weight transition to request an additional entry. Every walk must
    eventually terminate.
    """
    require_positive(group_size=group_size)
    add_library_to_worker_path(moves.sparkSession)
    symmetric_pattern_expr = (
        "stack(4, a, b, weight, b, a, 0D, a, a, 0D, b, b, 0D) AS (a, b, weight)"
    )
    moves = _sum_transitions(moves.selectExpr(symmetric_pattern_expr))
    rounds = []
    while num_states := moves.where("a = b").count():
        groups = _choose_elimination_groups(moves, num_states, group_size)
        for endpoint in ("a", "b"):
            moves = join_lookup(
                moves, groups.toDF(endpoint, f"group_of_{endpoint}"), endpoint
            )
        group = F.coalesce("group_of_a", "group_of_b")
        moves = write_scratch_table(moves.withColumn("group", group))
        eliminated = moves.dropna(subset="group")
        fill_in = eliminated.groupBy("group").applyInPandas(
            _eliminate_group, f"{_TRANSITION_SCHEMA}, group long"
        )
        rounds.append((eliminated, write_scratch_table(fill_in)))
        remaining = moves.where(F.isnull("group"))
        moves = _sum_transitions(
            remaining.unionByName(rounds[-1][1], allowMissingColumns=True)
        )

    visits = moves
    for eliminated, fill_in in reversed(rounds):
        neighbour_visits = (
            fill_in.drop("weight").join(visits, ["a", "b"]).groupBy("group")
        )
        group_visits = (
            eliminated.groupBy("group")
            .cogroup(neighbour_visits)
            .applyInPandas(_back_substitute, _TRANSITION_SCHEMA)
        )
        visits = write_scratch_table(visits.unionByName(group_visits))
    return visits


def _sum_transitions(moves: DataFrame) -> DataFrame:
    return write_scratch_table(moves.groupBy("a", "b").agg(*sums("weight")))


def _choose_elimination_groups(
    moves: DataFrame, num_states: int, group_size: int
) -> DataFrame:
    """Assign a ``group`` to each state that is eliminated in this round.

    The lowest-degree states form one group. Any other state is eliminated if it is a local minimum
    by degree, with ties broken by hash. Those states form an independent set, so they can be
    bucketed arbitrarily.
    """
    rank = F.struct(F.count("*").alias("degree"), F.xxhash64("a").alias("draw"), "a")
    ranks = write_scratch_table(moves.groupBy("a").agg(rank.alias("rank")))
    min_neighbour_ranks = (
        join_lookup(moves, ranks.toDF("b", "rank"), "b")
        .groupBy("a")
        .agg(F.min("rank").alias("lowest"))
    )
    rank_cutoff = ranks.orderBy("rank").limit(group_size).agg(F.max("rank")).scalar()
    bucket = F.pmod(F.col("rank.draw"), math.ceil(num_states / group_size))
    group = F.when(F.col("rank") <= rank_cutoff, _MIN_DEGREE_GROUP_ID).when(
        F.expr("rank = lowest"), bucket
    )
    return write_scratch_table(
        ranks.join(min_neighbour_ranks, "a").select("a", group.alias("group"))
    )


class _GroupMatrix:
    """Dense matrix of transitions from, to and within a group, with its own states listed first."""

    def __init__(self, moves: pd.DataFrame):
        group_states = (
            pd.Index(moves.a[moves.group_of_a.notna()]).unique().sort_values()
        )
        self.states = group_states.append(
            pd.Index(moves.a).unique().difference(group_states)
        )
        self.own = slice(len(group_states))
        self.around = slice(len(group_states), None)
        self.chances = self.matrix(moves)
        self.linked = self.matrix(moves.assign(weight=1.0))
        self.within = np.linalg.inv(
            np.eye(len(group_states)) - self.chances[self.own, self.own]
        )

    def matrix(self, entries: pd.DataFrame) -> np.ndarray:
        matrix = np.zeros((len(self.states),) * 2)
        matrix[self.places(entries)] = entries.weight
        return matrix

    def places(self, entries: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        return self.states.get_indexer(entries.a), self.states.get_indexer(entries.b)


def _eliminate_group(moves: pd.DataFrame) -> pd.DataFrame:
    """Return the transition probability via the group for each pair of neighbours it connects."""
    group = _GroupMatrix(moves)
    internal, boundary = group.own, group.around
    reachable = group.linked[internal, internal]
    for _ in range(len(reachable).bit_length()):
        reachable = np.sign(reachable @ reachable)
    a, b = np.nonzero(
        group.linked[boundary, internal] @ reachable @ group.linked[internal, boundary]
    )
    fill_in = (
        group.chances[boundary, internal]
        @ group.within
        @ group.chances[internal, boundary]
    )
    endpoints = {"a": group.states[boundary][a], "b": group.states[boundary][b]}
    return pd.DataFrame(
        endpoints | {"weight": fill_in[a, b], "group": moves.group.iloc[0]}
    )


def _back_substitute(
    moves: pd.DataFrame, among_neighbours: pd.DataFrame
) -> pd.DataFrame:
    """Compute expected visits for the group's transitions from those among its neighbours."""
    group = _GroupMatrix(moves)
    internal, boundary = group.own, group.around
    visits = group.matrix(among_neighbours)
    entry_visits = group.chances[boundary, internal] @ group.within
    visits[boundary, internal] = visits[boundary, boundary] @ entry_visits
    visits[internal, boundary] = (
        group.within @ group.chances[internal, boundary] @ visits[boundary, boundary]
    )
    visits[internal, internal] = (
        group.within + visits[internal, boundary] @ entry_visits
    )
    return moves[["a", "b"]].assign(weight=visits[group.places(moves)])
