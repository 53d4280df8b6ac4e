"""Plan sequence packing using only the histogram of chunk lengths.

A configuration is a multiset of lengths that fits in one sequence. The Gilmore-Gomory (1961)
linear program minimizes the fractional number of sequences whose configurations cover the
histogram. Its size depends on the sequence capacity, not on the number of chunks.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np

# Chunk lengths in descending order, including repeats.
Configuration = tuple[int, ...]

# Maximum fraction of a length's demand covered in one step.
_STEP_SIZE = 1 / 4
# Total decrease in a length's log price as its demand goes from uncovered to fully covered.
_PRICE_DECAY_RATE = 0.1
# Maximum relative gap between a usable configuration's value and the best value.
_TOLERANCE = 0.02
# Initial prices are the length raised to this power, because long chunks are harder to place.
_PRICE_PREMIUM = 1.1
_ROUNDING_PASSES = 2


def plan_packing(histogram: np.ndarray) -> Counter[Configuration]:
    """Return how many times to use each configuration so that every chunk is packed exactly once.

    ``histogram[n]`` is the number of chunks of length ``n``; its last index is the capacity. The
    linear program is solved and rounded down, then solved again for the residual demand. Any
    chunks still remaining are packed with best-fit decreasing.
    """
    remaining = histogram.astype(np.int64)
    plan = Counter()
    for _ in range(_ROUNDING_PASSES):
        rounded = Counter(
            {
                config: int(amount + 1e-9)
                for config, amount in solve_fractional_cover(remaining).items()
            }
        )
        if not rounded.total():
            break
        for config, count in rounded.items():
            np.subtract.at(remaining, list(config), count)
        plan += rounded
    return _best_fit_decreasing(plan, remaining)


def solve_fractional_cover(histogram: np.ndarray) -> dict[Configuration, float]:
    """Compute a fractional cover of the histogram using multiplicative weights (Young, FOCS 2001).

    Each length's price decays exponentially with the fraction of its demand covered, and drops to
    zero once it is fully covered. Each step adds a small amount of a configuration that is
    near-optimal at the current prices.
    """
    demand = histogram.tolist()
    remaining = [float(count) for count in demand]
    prices = [
        length**_PRICE_PREMIUM if count else 0.0 for length, count in enumerate(demand)
    ]
    amounts = Counter()
    while any(prices):
        for min_value, config in _find_near_optimal_configurations(
            np.array(prices), histogram
        ):
            chunk_prices = [prices[length] for length in config]
            if min(chunk_prices) == 0 or sum(chunk_prices) < min_value:
                continue
            length_counts = Counter(config)
            amount = min(
                min(_STEP_SIZE * demand[n], remaining[n]) / count
                for n, count in length_counts.items()
            )
            amounts[config] += amount
            for length, count in length_counts.items():
                remaining[length] -= amount * count
                decay = math.exp(-_PRICE_DECAY_RATE * amount * count / demand[length])
                prices[length] *= (
                    decay if remaining[length] > 1e-9 * demand[length] else 0
                )
    return amounts


def _find_near_optimal_configurations(
    prices: np.ndarray, histogram: np.ndarray
) -> Iterator[tuple[float, Configuration]]:
    """Solve a bounded knapsack and yield the best configuration per longest chunk, if near-optimal.

    Each is paired with the minimum value that counts as near-optimal. Binary splitting groups
    chunks of the same length into bundles of 1, 2, 4 and so on, which can sum to any count.
    """
    capacity = len(prices) - 1
    bundles = []
    for length in np.flatnonzero(prices).tolist():
        remaining = min(int(histogram[length]), capacity // length)
        size = 1
        while remaining:
            bundles.append((length, min(size, remaining)))
            remaining = remaining - bundles[-1][1]
            size = 2 * size

    # dp[i, space] is the maximum value achievable with the first i bundles in the given space.
    dp = np.zeros((len(bundles) + 1, capacity + 1))
    values = np.zeros(len(bundles))
    for index, (length, size) in enumerate(bundles):
        space = length * size
        value_with_bundle = dp[index, : capacity + 1 - space] + prices[length] * size
        dp[index + 1, :space] = dp[index, :space]
        np.maximum(dp[index, space:], value_with_bundle, out=dp[index + 1, space:])
        values[index] = value_with_bundle[-1]

    min_value = values.max() * (1 - _TOLERANCE)
    for index in np.flatnonzero(values >= min_value)[::-1].tolist():
        lengths, space = [], capacity
        while index >= 0:
            length, size = bundles[index]
            lengths += [length] * size
            space -= length * size
            index = int(dp[: index + 1, space].argmax()) - 1
        yield min_value, tuple(lengths)


def _best_fit_decreasing(
    plan: Counter[Configuration], remaining: np.ndarray
) -> Counter[Configuration]:
    """Pack the remaining chunks, longest first, each into the fullest sequence that fits it."""
    capacity = len(remaining) - 1
    by_free_space = [Counter() for _ in range(capacity + 1)]
    by_free_space[capacity][()] = int(remaining.sum())
    for config, num_sequences in plan.items():
        by_free_space[capacity - sum(config)][config] = num_sequences
    for length in np.flatnonzero(remaining)[::-1].tolist():
        num_chunks = int(remaining[length])
        while num_chunks:
            space = next(
                space for space in range(length, capacity + 1) if by_free_space[space]
            )
            config, available = by_free_space[space].popitem()
            chunks_per_sequence = min(space // length, num_chunks)
            num_sequences = min(available, num_chunks // chunks_per_sequence)
            if num_sequences < available:
                by_free_space[space][config] = available - num_sequences
            new_config = tuple(
                sorted(config + (length,) * chunks_per_sequence, reverse=True)
            )
            by_free_space[space - length * chunks_per_sequence][
                new_config
            ] += num_sequences
            num_chunks -= chunks_per_sequence * num_sequences
    return Counter(
        {
            config: count
            for group in by_free_space[:capacity]
            for config, count in group.items()
        }
    )
