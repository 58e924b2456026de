"""Plan the bin packing of pieces into sequences from a histogram of piece lengths.

A *configuration* is a multiset of lengths that fit in one sequence. The linear program minimizes the
number of sequences, allowing fractional usage of configurations, subject to covering the histogram.
Its size depends only on the sequence length, so planning time is independent of the number of pieces.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection
from itertools import chain

import numpy as np

type Configuration = tuple[int, ...]

PRICING_STEPS = 40
UPDATES_PER_PRICING = 40
ROUNDING_STEPS = 2
# Exponents of the multiplicative price and usage updates. Much larger values cause oscillation.
PRICE_LEARNING_RATE = 0.002
USAGE_LEARNING_RATE = 15.0
# New configurations initially cover ENTRY_SHARE of the demand and are pruned when they fall to EXIT_SHARE.
ENTRY_SHARE = 0.05
EXIT_SHARE = 1e-5
# Cycling per-piece penalties stop the knapsack from filling every gap with one slightly overpriced short length.
PIECE_PENALTIES = (0.1, 0.02, 0.004, 0.0)
# Rounding can leave sequences underfilled. For each tolerance, try repacking those with a larger unused fraction.
WASTE_TOLERANCES = (1.0, 0.02, 0.0)


def plan_sequences(histogram: dict[int, int], capacity: int) -> Counter[Configuration]:
    """Return the number of sequences per configuration needed to hold exactly the pieces in ``histogram``.

    The fractional solution is rounded without exceeding the demand, then re-solved for the remaining pieces.
    Any pieces still left are placed by best-fit decreasing.
    """
    demand = np.zeros(capacity + 1, np.int64)
    demand[list(histogram)] = list(histogram.values())
    rounded: Counter[Configuration] = Counter()
    for _ in range(ROUNDING_STEPS):
        remaining = _remaining_demand(demand, rounded)
        if remaining.any():
            rounded += _round_usage(solve_relaxation(remaining), remaining)

    def complete_plan(max_waste: float) -> Counter[Configuration]:
        retained = Counter(
            {
                lengths: n
                for lengths, n in rounded.items()
                if sum(lengths) >= (1 - max_waste) * capacity
            }
        )
        return place_by_best_fit(retained, _remaining_demand(demand, retained))

    return min(map(complete_plan, WASTE_TOLERANCES), key=Counter.total)


def best_configurations(prices: np.ndarray) -> list[Configuration]:
    """Solve the unbounded knapsack, returning the highest-priced configuration for each capacity from 0 up."""
    value = np.zeros(len(prices))
    best: list[Configuration] = [()]
    for capacity in range(1, len(prices)):
        candidate_values = prices[1 : capacity + 1] + value[capacity - 1 :: -1]
        length = int(candidate_values.argmax()) + 1
        value[capacity] = candidate_values[length - 1]
        best.append(
            (length, *best[capacity - length])
            if prices[length] > 0
            else best[capacity - length]
        )
    return best


def solve_relaxation(demand: np.ndarray) -> dict[Configuration, float]:
    """Approximately solve the LP relaxation, returning fractional usage that covers ``demand[length]``.

    Applies multiplicative weights to both the dual and the primal: a length's price rises while it is
    under-covered, and a configuration's usage rises while its total price exceeds its cost of one sequence.
    Between rounds of updates, column generation adds the highest-priced configuration containing each length.
    """
    capacity = len(demand) - 1
    lengths = np.flatnonzero(demand).tolist()
    prices = np.where(demand > 0, np.arange(capacity + 1) / capacity, 0)
    usage = _initial_usage(
        [(length,) * (capacity // length) for length in lengths], demand, ENTRY_SHARE
    )
    for step in range(PRICING_STEPS):
        solutions = best_configurations(
            np.maximum(
                prices - PIECE_PENALTIES[step % len(PIECE_PENALTIES)], prices / 2
            )
        )
        candidates = {
            tuple(sorted((length, *solutions[capacity - length]), reverse=True))
            for length in lengths
        }
        usage |= _initial_usage(
            sorted(candidates - usage.keys()), demand, ENTRY_SHARE if step else 1.0
        )
        usage, prices = _update_weights(usage, prices, demand)
    return usage


def _flatten_configurations(
    configurations: Collection[Configuration],
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays with the configuration index and the length of every piece."""
    config_indices = np.repeat(
        np.arange(len(configurations)), np.fromiter(map(len, configurations), np.int64)
    )
    return config_indices, np.fromiter(chain.from_iterable(configurations), np.int64)


def _initial_usage(
    configurations: list[Configuration], demand: np.ndarray, share: float
) -> dict[Configuration, float]:
    """Initialize usage so that the configurations together cover at most ``share`` of any length's demand."""
    config_indices, lengths = _flatten_configurations(configurations)
    amounts = np.full(len(configurations), np.inf)
    np.minimum.at(
        amounts, config_indices, share * demand[lengths] / np.bincount(lengths)[lengths]
    )
    return dict(zip(configurations, amounts))


def _update_weights(
    usage: dict[Configuration, float], prices: np.ndarray, demand: np.ndarray
) -> tuple[dict[Configuration, float], np.ndarray]:
    amounts = np.array(list(usage.values()))
    config_indices, lengths = _flatten_configurations(usage)
    for _ in range(UPDATES_PER_PRICING):
        demand_ratio = demand / np.maximum(
            np.bincount(lengths, amounts[config_indices], len(demand)), 1e-30
        )
        config_prices = np.bincount(config_indices, prices[lengths])
        weighted_ratio = (
            np.bincount(config_indices, (prices * demand_ratio)[lengths])
            / config_prices
        )
        amounts *= weighted_ratio * np.clip(config_prices**USAGE_LEARNING_RATE, 0.5, 2)
        prices = prices * np.clip(demand_ratio, 0.5, 2) ** PRICE_LEARNING_RATE
    is_active = (
        np.bincount(config_indices, amounts[config_indices] / demand[lengths])
        > EXIT_SHARE
    )
    return {
        configuration: amount
        for configuration, amount, active in zip(usage, amounts, is_active)
        if active
    }, prices


def _remaining_demand(demand: np.ndarray, plan: Counter[Configuration]) -> np.ndarray:
    remaining = demand.copy()
    for configuration, n_sequences in plan.items():
        np.subtract.at(remaining, list(configuration), n_sequences)
    return remaining


def _round_usage(
    usage: dict[Configuration, float], demand: np.ndarray
) -> Counter[Configuration]:
    """Round usage to integers, largest first, without exceeding ``demand``."""
    demand = demand.copy()
    rounded: Counter[Configuration] = Counter()
    for configuration in sorted(
        (key for key, amount in usage.items() if amount >= 0.5),
        key=usage.get,
        reverse=True,
    ):
        counts = Counter(configuration)
        n_sequences = int(
            min(
                round(usage[configuration]),
                *(demand[length] // n for length, n in counts.items()),
            )
        )
        for length, n in counts.items():
            demand[length] -= n * n_sequences
        rounded[configuration] = n_sequences
    return +rounded


def place_by_best_fit(
    plan: Counter[Configuration], demand: np.ndarray
) -> Counter[Configuration]:
    """Add the pieces in ``demand`` by best-fit decreasing, batching sequences that share a configuration."""
    capacity = len(demand) - 1
    by_free_space: dict[int, list[tuple[Configuration, int]]] = defaultdict(list)
    for configuration, n_sequences in [((), int(demand.sum())), *plan.items()]:
        by_free_space[capacity - sum(configuration)].append(
            (configuration, n_sequences)
        )
    for length in np.flatnonzero(demand)[::-1].tolist():
        n_remaining = int(demand[length])
        while n_remaining:
            free_space = next(
                free_space
                for free_space in range(length, capacity + 1)
                if by_free_space[free_space]
            )
            configuration, n_sequences = by_free_space[free_space].pop()
            per_sequence = min(free_space // length, n_remaining)
            n_filled = min(n_sequences, n_remaining // per_sequence)
            by_free_space[free_space - per_sequence * length].append(
                (configuration + (length,) * per_sequence, n_filled)
            )
            if n_filled < n_sequences:
                by_free_space[free_space].append(
                    (configuration, n_sequences - n_filled)
                )
            n_remaining -= n_filled * per_sequence
    final_plan: Counter[Configuration] = Counter()
    for free_space in range(capacity):
        for configuration, n_sequences in by_free_space[free_space]:
            final_plan[tuple(sorted(configuration, reverse=True))] += n_sequences
    return final_plan
