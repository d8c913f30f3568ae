"""Find word pairs at edit distance 1 using blocking and Gram matrices of letter counts.

An insertion or deletion moves a word's letter-count vector by a squared distance of 1, and a substitution by 2. A block
holds the words of one length together with those one letter longer. A single matrix product gives all squared distances
in the block, and only candidate pairs with a squared distance of at most 2 are verified letter by letter.

Oversized blocks are split without losing any pairs. The edit falls in either the first or the second half of the range
in which the block's words may still differ, so matching words agree on the other half. Splitting stops at a range of
one letter at the latest, where the alphabet size bounds the block size. The cost therefore scales with the vocabulary
size rather than quadratically.
"""

from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from brinkwatch.llm.words import run_offsets
from brinkwatch.operators.distributed.joins import skew_aware_join
from brinkwatch.session import estimate_num_partitions
from brinkwatch.sources.scratch import materialize, materialize_with_count

MAX_BLOCK_WORDS = 2_000
# Hash collisions are harmless: they only put unrelated words in one block, where every candidate is still verified.
_BLOCK_HASH_EXPR = "xxhash64(left(word, start), right(word, size - stop)) AS block"
_BLOCK_KEY_COLUMNS = ["size", "start", "stop", "block"]
_NEIGHBOURS_SCHEMA = "word string, n_near long, nearest string, nearest_n long"
# Computing one word's Gram matrix row costs about as much as processing this many ordinary rows.
_ROWS_PER_WORD = 10
_CELLS_PER_TASK = 256


def letter_counts(letter_ids: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Return the letter-count vector for each row of letter ids."""
    flat_idx = letter_ids + alphabet_size * np.arange(len(letter_ids))[:, None]
    counts = np.bincount(
        flat_idx.ravel(), minlength=alphabet_size * len(letter_ids)
    ).reshape(-1, alphabet_size)
    # Single precision is exact as long as squared norms stay below 2 ** 23.
    return counts.astype(np.float32 if letter_ids.shape[1] < 2_000 else np.float64)


def find_close_count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the row pairs whose squared distance, |l|^2 + |r|^2 - 2 l.r, is at most 2."""
    gram = left @ right.T
    gram -= (right * right).sum(axis=1) / 2
    is_close = gram >= (left * left).sum(axis=1, keepdims=True) / 2 - 1
    return np.divmod(np.flatnonzero(is_close), max(len(right), 1))


def _is_one_edit_apart(
    shorter: np.ndarray, other: np.ndarray, start: int, stop: int
) -> np.ndarray:
    """Return a mask of the row pairs that are one edit apart and whose first difference is in [start, stop)."""
    size = shorter.shape[1]
    prefix_len = np.logical_and.accumulate(shorter == other[:, :size], axis=1).sum(
        axis=1
    )
    suffix_len = np.logical_and.accumulate(
        (shorter == other[:, -size:])[:, ::-1], axis=1
    ).sum(axis=1)
    edit_pos = np.minimum(prefix_len, size - 1)
    return (
        (prefix_len + suffix_len >= other.shape[1] - 1)
        & (start <= edit_pos)
        & (edit_pos < stop)
    )


def find_one_edit_pairs(
    words: list[str], size: int, start: int, stop: int
) -> np.ndarray:
    """Return the pairs in one block that are one edit apart, as a (2, n) array of indices into `words`."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    alphabet, letter_ids = np.unique(code_points, return_inverse=True)
    letter_ids, offsets = (
        letter_ids.astype(np.min_scalar_type(len(alphabet))),
        np.cumsum(lengths) - lengths,
    )

    def select_by_length(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        word_idx = np.flatnonzero(lengths == length)
        encoded = letter_ids[offsets[word_idx, None] + np.arange(length)]
        return word_idx, encoded, letter_counts(encoded, len(alphabet))

    shorter_group = select_by_length(size)
    pairs = [np.empty((2, 0), np.int64)]
    word_idx, encoded, counts = shorter_group
    batch_size = max((1 << 22) // size, 1)
    for other_idx, other_encoded, other_counts in (
        shorter_group,
        select_by_length(size + 1),
    ):
        rows, columns = find_close_count_pairs(counts, other_counts)
        if other_idx is word_idx:
            rows, columns = rows[rows < columns], columns[rows < columns]
        for batch_start in range(0, len(rows), batch_size):
            left = rows[batch_start : batch_start + batch_size]
            right = columns[batch_start : batch_start + batch_size]
            is_match = _is_one_edit_apart(
                encoded[left], other_encoded[right], start, stop
            )
            pairs.append(
                np.array([word_idx[left[is_match]], other_idx[right[is_match]]])
            )
    return np.hstack(pairs)


def _neighbours_in_cell(cell: pa.Table) -> pa.Table:
    cell = cell.sort_by(
        [
            *((name, "ascending") for name in _BLOCK_KEY_COLUMNS),
            ("n", "descending"),
            ("word", "ascending"),
        ]
    )
    words = cell["word"].to_pylist()
    keys = [cell[name].to_numpy() for name in _BLOCK_KEY_COLUMNS]
    n_near = np.zeros(len(words), np.int64)
    nearest_idx = np.full(len(words), len(words))
    for begin, end in pairwise(run_offsets(*keys).tolist()):
        if end - begin > 1:
            pairs = begin + find_one_edit_pairs(
                words[begin:end], *(int(key[begin]) for key in keys[:3])
            )
            np.add.at(n_near, pairs.ravel(), 1)
            np.minimum.at(nearest_idx, pairs.ravel(), pairs[::-1].ravel())
    matched_idx = np.flatnonzero(n_near)
    best_neighbours = cell.select(["word", "n"]).take(nearest_idx[matched_idx])
    columns = [
        cell["word"].take(matched_idx),
        n_near[matched_idx],
        *best_neighbours.columns,
    ]
    return pa.table(columns, ["word", "n_near", "nearest", "nearest_n"])


def assign_blocks(
    vocabulary: DataFrame, max_block_words: int = MAX_BLOCK_WORDS
) -> DataFrame:
    """Return one row per word and block that it belongs to.

    The words in a block have `size` or `size + 1` letters and differ only in [start, stop).
    """
    sized_df = vocabulary.selectExpr(
        "word", "n", "explode(array(length(word), length(word) - 1)) AS size"
    )
    members = sized_df.where("size > 0").selectExpr(
        "*", "0 AS start", "size AS stop", "0L AS block"
    )
    final_dfs = []
    while True:
        block_sizes = (
            members.where("stop - start > 1").groupBy(*_BLOCK_KEY_COLUMNS).count()
        )
        oversized_df, n_oversized = materialize_with_count(
            block_sizes.where(f"count > {max_block_words}")
        )
        if not n_oversized:
            return reduce(DataFrame.unionByName, final_dfs, members)
        final_dfs.append(
            skew_aware_join(
                members,
                oversized_df,
                _BLOCK_KEY_COLUMNS,
                "left_anti",
                counts=oversized_df,
            )
        )
        midpoint = "int((start + stop) DIV 2)"
        split_df = skew_aware_join(
            members, oversized_df, _BLOCK_KEY_COLUMNS, "left_semi", counts=oversized_df
        ).selectExpr(
            "word",
            "n",
            "size",
            f"stack(2, start, {midpoint}, {midpoint}, stop) AS (start, stop)",
        )
        members = materialize(split_df.selectExpr("*", _BLOCK_HASH_EXPR))


def find_block_neighbours(
    vocabulary: DataFrame, max_block_words: int = MAX_BLOCK_WORDS
) -> DataFrame:
    """Return one row per word and block in which the word has neighbours at edit distance 1.

    `n_near` is the number of neighbours. `nearest` and `nearest_n` are the most frequent neighbour and its count, with
    ties broken alphabetically. `vocabulary` must be a materialized table of distinct `word` values and their counts
    `n`. Each pair is counted in exactly one block. Pairs are aggregated within the task that finds them and are never
    emitted as rows.
    """
    n_partitions = estimate_num_partitions(
        vocabulary.sparkSession, 4 * _ROWS_PER_WORD * vocabulary.count()
    )
    cell = f"pmod(xxhash64({', '.join(_BLOCK_KEY_COLUMNS)}), {_CELLS_PER_TASK * n_partitions}) AS cell"
    partitioned_df = (
        assign_blocks(vocabulary, max_block_words)
        .selectExpr("*", cell)
        .repartition(n_partitions, "cell")
    )
    return partitioned_df.groupBy("cell").applyInArrow(
        _neighbours_in_cell, _NEIGHBOURS_SCHEMA
    )
