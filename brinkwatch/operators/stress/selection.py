"""Exact order statistics of stressed Z by multi-pass distributed selection, for scenarios too large for a single task.

Each target rank has a bracket, an interval known to contain its value. The first pass derives it from the shock blocks:
a global quantile lies between the minimum and maximum of the per-block quantiles. In the second pass, each block counts
its values below the bracket and returns the few inside it, all in one row per company, which resolves the rank.

If ties or differently distributed blocks leave too many values in a bracket, selection falls back to histograms. In
each pass, every block counts its values in 256 equal-width bins, Spark sums the counts, and the bin containing the
rank, narrowed to its minimum and maximum value, becomes the next bracket. Bins have equal width in the doubles' 64-bit
sort keys, so eight passes always suffice.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.types import StructType

from brinkwatch.functions import exprs
from brinkwatch.operators.distributed.joins import cross_join_cases
from brinkwatch.operators.stress.shocks import (
    ScenarioBlock,
    Shocks,
    stressed_z,
    extract_terms,
)
from brinkwatch.session import get_max_rows_per_task
from brinkwatch.sources.scratch import ParquetCheckpointer, materialize

_NUM_BINS = 256
# Among n random values, the count below a quantile has a standard deviation of at most sqrt(n) / 2.
_GATHER_LIMIT_FACTOR = 4
_PAIR_KEY = ["_company", "scenario"]
_SEARCH_KEY = [*_PAIR_KEY, "rank"]
_BIN_SCHEMA = "_company long, scenario string, rank long, below long, bin int, n long, low long, high long, value double"


def to_sort_keys(values: np.ndarray) -> np.ndarray:
    """Map doubles to order-preserving int64 keys. Applying it to the keys restores the doubles' bit patterns."""
    bits = values.view(np.int64)
    return bits ^ (bits >> 63 & np.iinfo(np.int64).max)


def _summarize_nonempty_bins(
    sorted_keys: np.ndarray, low: int, high: int
) -> np.ndarray:
    """Return the index, count, minimum key and maximum key of each non-empty bin in the bracket."""
    bin_width = (high - low) // _NUM_BINS + 1
    bin_starts = low + bin_width * np.arange((high - low) // bin_width + 1)
    offsets = np.append(
        np.searchsorted(sorted_keys, bin_starts),
        np.searchsorted(sorted_keys, high, "right"),
    )
    nonempty = np.flatnonzero(np.diff(offsets))
    return np.array(
        [
            nonempty,
            np.diff(offsets)[nonempty],
            sorted_keys[offsets[nonempty]],
            sorted_keys[offsets[nonempty + 1] - 1],
        ]
    )


def _count_in_bins(searches: pa.Table, block: ScenarioBlock) -> list:
    """Build the block's histogram for each search, computing and sorting stressed Z only once per company."""
    searches = searches.sort_by("_company")
    terms = extract_terms(searches)
    histograms = []
    current_company = None
    for row, search in enumerate(
        searches.select(["_company", "low", "high"]).to_pylist()
    ):
        if search["_company"] != current_company:
            current_company = search["_company"]
            sorted_keys = np.sort(
                to_sort_keys(stressed_z(terms[row : row + 1], block.factors)[0])
            )
        histograms.append(
            _summarize_nonempty_bins(sorted_keys, search["low"], search["high"])
        )
    row_indices = np.repeat(
        np.arange(len(histograms)), [bins.shape[1] for bins in histograms]
    )
    company, rank, n_below = (
        searches.select(["_company", "rank", "below"]).take(row_indices).columns
    )
    bins = np.hstack(histograms)
    return [
        company,
        pa.repeat(block.name, len(row_indices)),
        rank,
        n_below,
        *bins,
        to_sort_keys(bins[2]).view(float),
    ]


def _narrow_brackets(searches_df: DataFrame, shocks: Shocks) -> DataFrame:
    """Run one histogram pass, returning each search's next `low` and `high` keys and the count of values `below`."""
    block_bins_df = shocks.meet(
        searches_df,
        _count_in_bins,
        StructType.fromDDL(_BIN_SCHEMA),
        together="_company",
    )
    bins_df = block_bins_df.groupBy(*_SEARCH_KEY, "below", "bin").agg(
        *exprs(
            "sum(n) AS n", "min(low) AS low", "max(high) AS high", "min(value) AS value"
        )
    )
    cumulative_df = bins_df.selectExpr(
        "*",
        f"below + sum(n) OVER (PARTITION BY {', '.join(_SEARCH_KEY)} ORDER BY bin) - n AS first",
    )
    target_bins_df = cumulative_df.where("first <= rank AND rank < first + n")
    return target_bins_df.selectExpr(
        *_SEARCH_KEY, "first AS below", "low", "high", "value"
    )


def _stack_rank_columns(pairs: pa.Table, prefix: str, n_ranks: int) -> np.ndarray:
    return np.column_stack([pairs[f"{prefix}_{i}"].to_numpy() for i in range(n_ranks)])


def _compute_block_brackets(
    pairs: pa.Table, block: ScenarioBlock, n_ranks: int
) -> list:
    """Return the block's values at each rank scaled to the block size: all lower bounds, then all upper bounds."""
    ranks = _stack_rank_columns(pairs, "rank", n_ranks)[0].tolist()
    block_size = len(block.ids)
    local_ranks = np.array(
        [
            *(r * block_size // block.size for r in ranks),
            *(((r + 1) * block_size - 1) // block.size for r in ranks),
        ]
    )
    max_rank = local_ranks.max()
    bounds = np.empty((len(local_ranks), pairs.num_rows))
    for row, terms in enumerate(extract_terms(pairs)):
        (z,) = stressed_z(terms[None], block.factors)
        z.partition(max_rank)
        bounds[:, row] = np.sort(z[: max_rank + 1])[local_ranks]
    return [pairs["_company"], pa.repeat(block.name, pairs.num_rows), *bounds]


def _gather_bracket_values(
    pairs: pa.Table, block: ScenarioBlock, n_ranks: int, most_gathered: int
) -> list:
    """Per bracket, return the count of the block's values below it and the values inside it (null if too many)."""
    block_size = len(block.ids)
    lows = _stack_rank_columns(pairs, "low", n_ranks)
    highs = _stack_rank_columns(pairs, "high", n_ranks)
    gather_limit = min(
        _GATHER_LIMIT_FACTOR * math.sqrt(block_size),
        most_gathered * block_size / block.size,
    )
    n_below = np.empty(lows.shape, np.int64)
    bracket_values = []
    for row, (terms, upper_bound) in enumerate(
        zip(extract_terms(pairs), highs.max(axis=1))
    ):
        (z,) = stressed_z(terms[None], block.factors)
        # NaN sorts as the largest value in both NumPy and Spark.
        z = np.sort(z[~(z > upper_bound)])
        n_below[row] = z.searchsorted(lows[row])
        index_ranges = zip(
            n_below[row].tolist(), z.searchsorted(highs[row], "right").tolist()
        )
        bracket_values.append(
            [
                z[start:stop].copy() if stop - start <= gather_limit else None
                for start, stop in index_ranges
            ]
        )
    value_arrays = (
        pa.array(values, pa.list_(pa.float64())) for values in zip(*bracket_values)
    )
    return [
        pairs["_company"],
        pa.repeat(block.name, pairs.num_rows),
        *n_below.T,
        *value_arrays,
    ]


def _select_by_gathering(
    pairs: DataFrame, shocks: Shocks, ranks: Sequence[str]
) -> DataFrame:
    """Return `n_shocks`, `_ranks` and `_values` per pair. A value is null if its bracket exceeds the gather limit."""

    def format_per_rank(*templates: str) -> list[str]:
        return [template.format(i) for template in templates for i in range(len(ranks))]

    def map_blocks_and_group(
        df: DataFrame, block_fn: Callable, *field_templates: str
    ) -> GroupedData:
        schema = StructType.fromDDL(
            ", ".join(
                ["_company long, scenario string", *format_per_rank(*field_templates)]
            )
        )
        return shocks.meet(
            df, partial(block_fn, n_ranks=len(ranks)), schema, together="_company"
        ).groupBy(*_PAIR_KEY)

    rank_exprs = (f"bigint({rank}) AS rank_{i}" for i, rank in enumerate(ranks))
    ranks_df = pairs.selectExpr(*_PAIR_KEY, "n_shocks", "terms", *rank_exprs)
    block_bounds = map_blocks_and_group(
        ranks_df, _compute_block_brackets, "low_{0} double", "high_{0} double"
    )
    global_bounds_df = block_bounds.agg(
        *exprs(*format_per_rank("min(low_{0}) AS low_{0}", "max(high_{0}) AS high_{0}"))
    )
    brackets_df = ParquetCheckpointer().hand_on(
        ranks_df.join(global_bounds_df, _PAIR_KEY)
    )

    unresolved_df = brackets_df.where(
        " OR ".join(format_per_rank("low_{0} < high_{0}"))
    ).drop(*format_per_rank("rank_{0}"))
    gather_fn = partial(
        _gather_bracket_values, most_gathered=get_max_rows_per_task(pairs.sparkSession)
    )
    gathered_df = map_blocks_and_group(
        unresolved_df, gather_fn, "below_{0} long", "inside_{0} array<double>"
    ).agg(
        *exprs(*format_per_rank("sum(below_{0}) AS below_{0}")),
        *exprs(
            *format_per_rank(
                "IF(count(inside_{0}) = count(*), flatten(collect_list(inside_{0})), NULL) AS inside_{0}"
            )
        ),
    )
    value_exprs = format_per_rank(
        "IF(low_{0} = high_{0}, low_{0}, sort_array(inside_{0})[int(rank_{0} - below_{0})])"
    )
    return brackets_df.join(gathered_df, _PAIR_KEY, "left").selectExpr(
        *_PAIR_KEY,
        "n_shocks",
        f"array({', '.join(format_per_rank('rank_{0}'))}) AS _ranks",
        f"array({', '.join(value_exprs)}) AS _values",
    )


def _select_by_histogram(
    target_ranks_df: DataFrame, indexed_df: DataFrame, shocks: Shocks
) -> DataFrame:
    """Return one row per pair with `_counted`, a map from each target `rank` to its value."""
    min_key = np.iinfo(np.int64).min
    max_key = np.iinfo(np.int64).max
    searches_df = target_ranks_df.selectExpr(
        *_SEARCH_KEY, "0L AS below", f"{min_key}L AS low", f"{max_key}L AS high"
    )
    resolved_dfs = []
    while not searches_df.isEmpty():
        brackets_df = ParquetCheckpointer().hand_on(
            _narrow_brackets(
                searches_df.join(indexed_df.select("_company", "terms"), "_company"),
                shocks,
            )
        )
        resolved_dfs.append(brackets_df.where("low = high"))
        searches_df = brackets_df.where("low < high")
    by_pair = reduce(DataFrame.union, resolved_dfs).groupBy(*_PAIR_KEY)
    return by_pair.agg(
        *exprs("map_from_entries(collect_list(struct(rank, value))) AS _counted")
    )


def compute_order_statistics(
    terms_df: DataFrame, shocks: Shocks, ranks: Mapping[str, str]
) -> DataFrame:
    """Expand the output of `with_terms` per `scenario`, adding `n_shocks` and the stressed Z at each named rank.

    Each rank is a SQL expression over `n_shocks` that gives a zero-based position in ascending order.
    """
    indexed_df = materialize(
        terms_df.selectExpr("*", "monotonically_increasing_id() AS _company")
    )
    order_stats_df = ParquetCheckpointer().hand_on(
        _select_by_gathering(
            cross_join_cases(indexed_df, shocks.sizes), shocks, list(ranks.values())
        )
    )
    value_exprs = [f"_values[{i}]" for i in range(len(ranks))]
    unresolved_df = order_stats_df.selectExpr(
        *_PAIR_KEY, "inline(arrays_zip(_ranks, _values)) AS (rank, value)"
    ).where("value IS NULL")
    if not unresolved_df.isEmpty():
        order_stats_df = order_stats_df.join(
            _select_by_histogram(unresolved_df.distinct(), indexed_df, shocks),
            _PAIR_KEY,
            "left",
        )
        value_exprs = [
            f"coalesce({value}, _counted[_ranks[{i}]])"
            for i, value in enumerate(value_exprs)
        ]
    output_exprs = (f"{value} AS {name}" for name, value in zip(ranks, value_exprs))
    return indexed_df.join(order_stats_df, "_company").selectExpr(
        *terms_df.columns, "scenario", "n_shocks", *output_exprs
    )
