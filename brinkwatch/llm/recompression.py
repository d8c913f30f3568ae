"""Recompression (Jeż 2015): a locally consistent parse in which equal word sequences get equal inner symbols.

Each round replaces every run of one symbol with a new symbol, then randomly partitions the alphabet into left and right
symbols and replaces every left-right pair. A new symbol's ID is a hash of its children, and one bit of that ID
determines its side. All tasks therefore produce the same IDs and pairs without a shared dictionary.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from brinkwatch.llm.words import combine_hashes, run_offsets

# Merging a run needs one extra symbol of context on each side, so each round does several pair merges per run merge.
PAIRINGS_PER_ROUND = 3
_UNBOUNDED_OFFSET = 1 << 30


class Symbols(NamedTuple):
    """Symbol IDs (`names`) and byte lengths (`weights`). Each symbol depends only on the words in [`low`, `high`)."""

    names: np.ndarray
    weights: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(field[indices] for field in self))


def _merge_runs(level: Symbols) -> tuple[Symbols, np.ndarray]:
    offsets = run_offsets(level.names)
    starts, lengths = offsets[:-1], np.diff(offsets)
    merged = np.flatnonzero(lengths > 1)
    ids = level.names[starts]
    ids[merged] = combine_hashes(ids[merged], lengths[merged].astype(np.uint64))
    low = np.append(-_UNBOUNDED_OFFSET, level.low)[starts]
    high = np.append(level.high, _UNBOUNDED_OFFSET)[offsets[1:]]
    return Symbols(ids, level.weights[starts] * lengths, low, high), merged


def _merge_pairs(level: Symbols, side_bit: int) -> tuple[Symbols, np.ndarray]:
    is_left = level.names & np.uint64(1 << side_bit) != 0
    is_pair_start = is_left[:-1] & ~is_left[1:]
    starts = np.flatnonzero(np.append(True, ~is_pair_start))
    merged = np.flatnonzero(np.append(is_pair_start, False)[starts])
    right_indices = starts[merged] + 1
    ids = level.names[starts]
    weights = level.weights[starts]
    ids[merged] = combine_hashes(ids[merged], level.names[right_indices])
    weights[merged] += level.weights[right_indices]
    # Whether or not it is paired, a left symbol depends on the next symbol and a right symbol on the previous one.
    gaps = starts + is_left[starts]
    return (
        Symbols(
            ids,
            weights,
            np.append(-_UNBOUNDED_OFFSET, level.low)[gaps],
            np.append(level.high, _UNBOUNDED_OFFSET)[gaps],
        ),
        merged,
    )


def inner_symbols(
    ids: np.ndarray, weights: np.ndarray, window: int
) -> Iterator[Symbols]:
    """Yield, for each merge step, the new symbols that depend on at most `window` consecutive words."""
    level = Symbols(
        ids, weights.astype(np.int64), np.arange(len(ids)), np.arange(len(ids)) + 1
    )
    for step in count():
        if not (level.high - level.low <= window).any():
            return
        level, merged = (
            _merge_pairs(level, step % 64)
            if step % (PAIRINGS_PER_ROUND + 1)
            else _merge_runs(level)
        )
        yield level.take(merged[level.high[merged] - level.low[merged] <= window])


def _max_over_covering_ranges(
    starts: np.ndarray, ends: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return, for each position, the maximum value of the ranges that cover it, or 0 if none do."""
    powers = np.frexp(ends - starts)[1].astype(np.int64) - 1
    sparse_table = np.zeros((powers.max(initial=0) + 1, size), np.uint64)
    for positions in (starts, ends - (1 << powers)):
        np.maximum.at(sparse_table.ravel(), powers * size + positions, values)
    for power in range(len(sparse_table) - 1, 0, -1):
        half = 1 << (power - 1)
        parent_row = sparse_table[power]
        child_row = sparse_table[power - 1]
        np.maximum(child_row, parent_row, out=child_row)
        np.maximum(child_row[half:], parent_row[:-half], out=child_row[half:])
    return sparse_table[0]


def core_symbols(ids: np.ndarray, weights: np.ndarray, window: int) -> np.ndarray:
    """Return the highest-weight inner symbol of each sliding window, or the window's first word if it has none.

    Equal windows have the same core symbol regardless of position, and adjacent windows usually share one.
    """
    num_windows = max(len(ids) - window + 1, 0)
    if not num_windows:
        return ids[:0]
    inner = Symbols(*map(np.concatenate, zip(*inner_symbols(ids, weights, window))))
    # Rank by weight, then by ID, with ties going to the earlier symbol. The low 32 bits encode the symbol's index.
    reverse_indices = np.arange(len(inner.names), 0, -1, dtype=np.int64).astype(
        np.uint64
    )
    ranks = (
        np.minimum(inner.weights, 4095).astype(np.uint64) << 52
        | inner.names >> 44 << 32
        | reverse_indices
    )
    max_ranks = _max_over_covering_ranges(
        np.maximum(inner.high - window, 0),
        np.minimum(inner.low + 1, num_windows),
        ranks,
        num_windows,
    )
    core_ids = np.append(inner.names, np.uint64(0))[
        len(reverse_indices) - (max_ranks & 0xFFFFFFFF).astype(np.int64)
    ]
    return np.where(max_ranks > 0, core_ids, ids[:num_windows])
