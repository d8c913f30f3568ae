"""ProbMinHash (Ertl 2020): signatures whose per-register collision probability is the probability Jaccard similarity."""

from typing import NamedTuple

import numpy as np

from brinkwatch.llm.words import GOLDEN_RATIO_64, sizes_to_offsets, splitmix64


class WeightedSets(NamedTuple):
    """Weighted sets in CSR layout: set n has the sorted elements `bounds[n]:bounds[n + 1]`, with weights summing to 1."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def part(self, index: int) -> slice:
        return slice(self.bounds[index], self.bounds[index + 1])


def build_weighted_sets(bags: list[np.ndarray]) -> WeightedSets:
    """Build normalized sets with weights of 1 + ln(count), so that a frequently repeated line does not dominate a text."""
    elements, counts = zip(*(np.unique(bag, return_counts=True) for bag in bags))
    weights = [1 + np.log(count) for count in counts]
    normalized = [weight / weight.sum() for weight in weights]
    return WeightedSets(
        np.concatenate(elements),
        np.concatenate(normalized),
        sizes_to_offsets(list(map(len, elements))),
    )


def compute_signatures(sets: WeightedSets, num_registers: int) -> np.ndarray:
    """Return the element with the earliest arrival time for each set and register, or 0 for an empty set.

    Each element seeds a Poisson process with its weight as the rate, and each arrival is assigned to a random register.
    An element is pruned once its time exceeds the maximum over its set's registers, since it can no longer update any.
    """
    elements = sets.elements
    weights = sets.weights
    sizes = np.diff(sets.bounds)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    min_times = np.full(len(sizes) * num_registers, np.inf)
    signatures = np.zeros(len(sizes) * num_registers, np.uint64)
    last_times, num_draws = np.zeros(len(elements)), 0
    while len(elements):
        draw_ids = np.arange(
            num_draws + 1, num_draws + 2 + num_draws // 3, dtype=np.uint64
        )
        bits = splitmix64(elements + (draw_ids * GOLDEN_RATIO_64)[:, None])
        intervals = -np.log(((bits >> 24).view(np.int64) + 0.5) * 2.0**-40) / weights
        times = last_times + (
            intervals.cumsum(axis=0) if len(intervals) > 1 else intervals
        )
        slots = (
            set_ids * num_registers
            + ((bits.view(np.int64) & 0xFFFFFF) * num_registers >> 24)
        ).ravel()
        np.minimum.at(min_times, slots, times.ravel())
        min_indices = np.flatnonzero(times.ravel() == min_times[slots])
        signatures[slots[min_indices]] = elements[min_indices % len(elements)]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, num_registers).max(axis=1)[set_ids]
        )
        elements = elements[active]
        weights = weights[active]
        set_ids = set_ids[active]
        last_times = times[-1][active]
        num_draws += len(draw_ids)
    return signatures.reshape(-1, num_registers)


def band_keys(sets: WeightedSets, bands: int, rows: int) -> np.ndarray:
    """Return one LSH key per set and band. Two sets share a key if all of the band's registers match."""
    salted = splitmix64(
        compute_signatures(sets, bands * rows)
        ^ splitmix64(np.arange(1, bands * rows + 1, dtype=np.uint64))
    )
    return salted.reshape(-1, bands, rows).sum(axis=2).view(np.int64)


def probability_jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the exact similarity (Moulton and Jiang 2018) of two sets, given each set's weights for their intersection."""
    order = np.argsort(left / right)
    left, right = left[order], right[order]
    left_suffix_sums = 1 - (left.cumsum() - left)
    right_prefix_sums = 1 - right.sum() + (right.cumsum() - right)
    return float((1 / (left_suffix_sums / left + right_prefix_sums / right)).sum())
