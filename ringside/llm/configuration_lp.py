"""Bin packing of a length histogram using the configuration linear program (LP).

A configuration is one way to fill a sequence. The LP chooses how often to use each so that all items are
packed into the fewest sequences. Its size depends only on the capacity, not on the number of items.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np

# (length, item count) pairs, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]

_TEMPERATURES = np.geomspace(0.05, 0.0001, 50)
_UPDATES_PER_PRICING = 100
_NEGLIGIBLE_SHARE = 1e-9
_MAX_SOLVES = 4


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, int]:
    """Return the number of sequences per configuration needed to pack exactly the items in `histogram`.

    The fractional solution is rounded to the available items, and the LP is solved again for the remainder.
    Each rounded solution is completed with best fit, and the plan with the fewest sequences is returned.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    remaining = +Counter(histogram)
    rounded_plan = Counter()
    plans = []
    while remaining and len(plans) < _MAX_SOLVES:
        rounded_plan += _round_solution(solve(remaining, capacity), remaining)
        remaining = +remaining
        plans.append(_pack_remaining(rounded_plan, remaining, capacity))
    return dict(sorted(min(plans, key=Counter.total, default={}).items()))


def solve(histogram: Mapping[int, int], capacity: int) -> dict[Configuration, float]:
    """Find a near-optimal fractional solution using multiplicative weights.

    Each length has a weight, and a configuration is used in proportion to the product of its items' weights.
    An update multiplies each weight by a power of its length's demand-to-coverage ratio. The log weights serve as
    prices in a knapsack problem that generates better configurations. As the temperature falls, only configurations
    whose total price covers the cost of a sequence stay in use, and the prices approach the dual solution.
    """
    lengths = np.array(sorted(histogram))
    demand = np.zeros(capacity + 1)
    demand[lengths] = [histogram[length] for length in lengths]
    median_demand = np.median(demand[lengths])
    prices = np.arange(capacity + 1) / capacity
    pool = [((length, 1),) for length in lengths.tolist()]
    for temperature in _TEMPERATURES:
        pool = list(
            dict.fromkeys(pool + find_best_configurations(prices, histogram, capacity))
        )
        config_indices = np.repeat(
            np.arange(len(pool)), [len(config) for config in pool]
        )
        length, copies = np.array([pair for config in pool for pair in config]).T
        item_counts = np.bincount(config_indices, copies)[config_indices]
        for _ in range(_UPDATES_PER_PRICING):
            gain = (
                np.bincount(config_indices, copies * prices[length]) - 1
            ) / temperature
            usage = median_demand * np.exp(np.clip(gain, -500, 500))
            supply = copies * usage[config_indices]
            coverage = np.bincount(length, supply)[lengths]
            # All items in a configuration are updated at once, so scale the step by the item count to avoid overshooting.
            step = coverage / np.bincount(length, supply * item_counts)[lengths]
            # Cap price increases in proportion to length, or configurations with many short items would diverge.
            prices[lengths] += temperature * np.minimum(
                step * np.log(demand[lengths] / coverage), lengths / capacity
            )
        is_active = (
            np.bincount(config_indices, supply / demand[length]) > _NEGLIGIBLE_SHARE
        )
        pool, usage = [
            config for config, keep in zip(pool, is_active, strict=True) if keep
        ], usage[is_active]
    return dict(zip(pool, usage.tolist(), strict=True))


def find_best_configurations(
    prices: np.ndarray, histogram: Mapping[int, int], capacity: int
) -> list[Configuration]:
    """Return a configuration per length: one item of that length plus the highest-value packing of the remaining space.

    A single bounded knapsack DP covers all remaining capacities at once. Binary splitting into bundles of
    1, 2, 4, ... items can represent any count of a length that is available and fits.
    """
    lengths, bundles = sorted(histogram), []
    for length in lengths:
        available = (
            min(histogram[length], capacity // length) if prices[length] > 0 else 0
        )
        bundle_size = 1
        while available:
            bundles.append((length, min(bundle_size, available)))
            available = available - min(bundle_size, available)
            bundle_size = 2 * bundle_size

    best_value = np.zeros(capacity + 1)
    taken = np.zeros((len(bundles), capacity + 1), bool)
    for improves, (length, copies) in zip(taken, bundles, strict=True):
        total_length = length * copies
        value_with_bundle = best_value[:-total_length] + copies * prices[length]
        np.greater(
            value_with_bundle,
            best_value[total_length:] - 1e-12,
            out=improves[total_length:],
        )
        np.maximum(
            value_with_bundle, best_value[total_length:], out=best_value[total_length:]
        )

    free_space = capacity - np.array(lengths)
    selections = [{length: 1} for length in lengths]
    for improves, (length, copies) in zip(taken[::-1], bundles[::-1], strict=True):
        for i in improves[free_space].nonzero()[0].tolist():
            free_space[i] -= length * copies
            selections[i][length] = selections[i].get(length, 0) + copies
    return [_to_configuration(selection) for selection in selections]


def _to_configuration(counts_by_length: Mapping[int, int]) -> Configuration:
    return tuple(sorted(counts_by_length.items(), reverse=True))


def _count_tokens(configuration: Configuration) -> int:
    return sum(length * copies for length, copies in configuration)


def _round_solution(
    usage: Mapping[Configuration, float], remaining: Counter
) -> Counter:
    """Round `usage` by allocating integer parts, fullest first, then the larger fractions. Updates `remaining` in place."""
    integer_parts = [
        (config, int(usage[config]))
        for config in sorted(usage, key=_count_tokens, reverse=True)
        if usage[config] >= 1
    ]
    rounded_up = [
        (config, 1)
        for config in sorted(usage, key=lambda config: -(usage[config] % 1))
        if usage[config] % 1 > 0.25
    ]
    plan = Counter()
    for configuration, target_count in integer_parts + rounded_up:
        count = min(
            target_count,
            *(remaining[length] // copies for length, copies in configuration),
        )
        plan[configuration] += count
        remaining.subtract({length: count * copies for length, copies in configuration})
    return +plan


def _pack_remaining(
    rounded_plan: Counter, remaining: Counter, capacity: int
) -> Counter:
    """Return `rounded_plan` with the `remaining` items added, repacking partly filled sequences if that needs fewer."""
    full_sequences = Counter()
    items_to_repack = Counter(remaining)
    for configuration, count in rounded_plan.items():
        if _count_tokens(configuration) == capacity:
            full_sequences[configuration] = count
        else:
            items_to_repack.update(
                {length: count * copies for length, copies in configuration}
            )
    return min(
        best_fit(rounded_plan, remaining, capacity),
        best_fit(full_sequences, items_to_repack, capacity),
        key=Counter.total,
    )


def best_fit(
    plan: Mapping[Configuration, int], remaining: Mapping[int, int], capacity: int
) -> Counter:
    """Return `plan` with the `remaining` items added by best-fit decreasing: longest first, into the tightest fit."""
    by_free_space = defaultdict(list, {capacity: [((), sum(remaining.values()))]})
    for configuration, count in plan.items():
        by_free_space[capacity - _count_tokens(configuration)].append(
            (configuration, count)
        )
    for length, num_unplaced in sorted(remaining.items(), reverse=True):
        while num_unplaced:
            free_space = next(
                free_space
                for free_space in range(length, capacity + 1)
                if by_free_space.get(free_space)
            )
            configuration, count = by_free_space[free_space].pop()
            copies = min(free_space // length, num_unplaced)
            num_updated = min(count, num_unplaced // copies)
            if num_updated < count:
                by_free_space[free_space].append((configuration, count - num_updated))
            updated_config = _to_configuration(
                Counter(dict(configuration)) + Counter({length: copies})
            )
            by_free_space[free_space - length * copies].append(
                (updated_config, num_updated)
            )
            num_unplaced -= num_updated * copies
    packed_plan = Counter()
    for configuration, count in (
        entry
        for free_space, entries in by_free_space.items()
        if free_space < capacity
        for entry in entries
    ):
        packed_plan[configuration] += count
    return packed_plan
