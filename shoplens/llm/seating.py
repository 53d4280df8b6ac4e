"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process (CRP).

Predictions depend on the seating arrangement only through the table count of each dish. These
counts are conditionally independent given the restaurant's auxiliary gamma variable (see
``draw_urge``) and each dish's probability under the parent distribution. With ``x`` the product of
the two, the probability that ``c`` customers occupy ``t`` tables is proportional to
``S(c, t) * x**t``, where the generalised Stirling number ``S`` sums over all such arrangements
(Teh, "A Bayesian interpretation of interpolated Kneser-Ney", 2006).
"""

from dataclasses import dataclass
from functools import cache

import numpy as np

from shoplens.functions.checks import require

_STIRLING_TABLE_SIZE = 256


@dataclass(frozen=True)
class PitmanYorPrior:
    """Discount and strength parameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        require(
            0 < self.discount < 1,
            f"the discount must be between 0 and 1: {self.discount}",
        )
        require(self.strength > 0, f"the strength must be positive: {self.strength}")

    def passed_up(self, table_counts: np.ndarray | int) -> np.ndarray | float:
        """Return the unnormalised weight of opening a new table, i.e. backing off to the parent."""
        return self.strength + self.discount * table_counts

    def draw_urge(
        self, table_counts: np.ndarray | int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each restaurant's auxiliary gamma variable, whose mean is ``passed_up``."""
        return self.discount * rng.gamma(self.strength / self.discount + table_counts)

    def draw_tables(
        self, customer_counts: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the table count of each dish, given its customer count and table weight ``x``.

        Stirling numbers are precomputed for up to 256 customers. Above that, a saddle-point
        approximation gives the mean and variance of the table count, so the cost of sampling does
        not grow with the number of customers.
        """
        log_weights = np.log(np.maximum(weights.astype(np.float64), 1e-300))
        capped_counts = np.minimum(customer_counts, _STIRLING_TABLE_SIZE + 1).astype(
            np.int16
        )
        dishes_by_count = np.split(
            np.argsort(capped_counts, kind="stable"),
            np.cumsum(np.bincount(capped_counts)),
        )
        table_counts = np.minimum(customer_counts, 1)
        for n_customers, dishes in enumerate(dishes_by_count):
            if n_customers < 2 or not len(dishes):
                continue
            if n_customers > _STIRLING_TABLE_SIZE:
                table_counts[dishes] = self._draw_crowded(
                    customer_counts[dishes], log_weights[dishes], rng
                )
                continue
            log_stirling = _log_stirling_table(self.discount)[
                n_customers, 1 : n_customers + 1, None
            ]
            logits = (
                log_stirling + np.arange(n_customers)[:, None] * log_weights[dishes]
            )
            cum_weights = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
            table_counts[dishes] = 1 + (
                cum_weights < cum_weights[-1] * rng.random(len(dishes))
            ).sum(axis=0)
        return table_counts

    def _draw_crowded(
        self,
        customer_counts: np.ndarray,
        log_weights: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample table counts for large customer counts from a moment-matched binomial.

        The saddle point ``q`` solves ``c = x * (1 - q) * q**(d - 1)`` and is found by bisection.
        """
        discount = self.discount
        low = np.full(len(customer_counts), -700.0)
        high = np.zeros(len(customer_counts))
        for _ in range(60):
            mid = (low + high) / 2
            log_expected = log_weights + np.log(-np.expm1(mid)) + (discount - 1) * mid
            above_target = log_expected > np.log(customer_counts)
            low = np.where(above_target, mid, low)
            high = np.where(above_target, high, mid)
        q = np.exp(low)
        mean = np.exp(log_weights) * -np.expm1(discount * low) / discount
        success_prob = np.clip(
            customer_counts * q / (1 - discount + discount * q) / mean, 1e-6, 1
        )
        binomial_mean = np.maximum(mean - success_prob, 1e-12)
        trials = np.maximum(
            np.rint(binomial_mean / success_prob), np.ceil(binomial_mean)
        ).astype(np.int64)
        return np.minimum(
            1 + rng.binomial(trials, binomial_mean / trials), customer_counts
        )


@cache
def _log_stirling_table(discount: float) -> np.ndarray:
    """Tabulate ``log S(c, t)`` using ``S(c + 1, t) = S(c, t - 1) + (c - d * t) * S(c, t)``."""
    log_stirling = np.full(
        (_STIRLING_TABLE_SIZE + 1, _STIRLING_TABLE_SIZE + 1), -np.inf
    )
    np.fill_diagonal(log_stirling, 0)
    for c in range(1, _STIRLING_TABLE_SIZE):
        t = np.arange(1, c + 1)
        existing_table_term = log_stirling[c, t] + np.log(c - discount * t)
        log_stirling[c + 1, t] = np.logaddexp(
            log_stirling[c, t - 1], existing_table_term
        )
    return log_stirling
