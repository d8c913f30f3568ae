"""Exact quantiles over arbitrarily large groups. The built-in `percentile` would hold a whole group in one task."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions import exprs
from brinkwatch.functions.numbers import INFINITY, double
from brinkwatch.operators.distributed.joins import skew_aware_join
from brinkwatch.operators.distributed.ordered import with_running_total
from brinkwatch.sources.scratch import materialize

_SKETCH_ACCURACY = 1_000
# The sketch's relative rank error is at most 1 / _SKETCH_ACCURACY. With at least _MIN_ROWS_TO_COMPRESS rows, the
# remaining margin exceeds the two rows of error that rounding and interpolation can add.
_BRACKET_MARGIN = 4 / _SKETCH_ACCURACY
_MIN_ROWS_TO_COMPRESS = _SKETCH_ACCURACY


def compute_weighted_quantiles(
    weighted_values: DataFrame,
    group_cols: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute quantiles of `value` per group, treating the integer `weight` column as a frequency.

    Quantile p of N values is at the 0-based position p * (N - 1), with linear interpolation. N is returned as
    `n_values`.
    """
    value_counts = weighted_values.groupBy(*group_cols, "value").agg(
        F.expr("sum(weight) AS weight")
    )
    cumulative = with_running_total(value_counts, group_cols, ["value"], "weight")

    def quantile_expr(probability: float) -> str:
        position = f"({double(probability)} * (group_total - 1))"
        lower = f"min(IF(running_total > floor({position}), value, NULL))"
        upper = f"min(IF(running_total > ceil({position}), value, NULL))"
        return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"

    agg_exprs = (
        f"{quantile_expr(probability)} AS {name}"
        for name, probability in quantiles.items()
    )
    return cumulative.groupBy(*group_cols).agg(
        *exprs("sum(weight) AS n_values", *agg_exprs)
    )


def _compress_to_weighted_values(
    df: DataFrame, group_cols: list[str], value_col: str, probabilities: Iterable[float]
) -> DataFrame:
    """Return `value` and `weight` rows with fewer distinct values but the same quantiles at `probabilities`.

    An approximate sketch first brackets each quantile. Only the count of values outside the brackets matters, so
    they are clamped to the nearest bracket bound below them and combined by partial aggregation before the shuffle.
    About 1% of the values remain to be sorted for each quantile.
    """
    values = df.selectExpr(*group_cols, f"{value_col} AS value").where(
        "value IS NOT NULL"
    )
    sorted_probs = sorted(probabilities, reverse=True)
    bounds = [
        bound
        for p in sorted_probs
        for bound in (p - _BRACKET_MARGIN, p + _BRACKET_MARGIN)
    ]
    bounds_sql = ", ".join(double(min(max(bound, 0.0), 1.0)) for bound in bounds)
    sketches = values.groupBy(*group_cols).agg(
        *exprs(
            "count(*) AS _rows",
            f"percentile_approx(value, array({bounds_sql}), {_SKETCH_ACCURACY}) AS _ends",
        )
    )

    def bound_expr(index: int) -> str:
        unbounded = INFINITY if index % 2 else f"-{INFINITY}"
        is_usable = f"_rows >= {_MIN_ROWS_TO_COMPRESS} AND {0 < bounds[index] < 1}"
        return f"IF({is_usable}, _ends[{index}], {unbounded}) AS _end{index}"

    brackets = materialize(
        sketches.selectExpr(*group_cols, *map(bound_expr, range(len(bounds))))
    )
    when_clauses = " ".join(
        f"WHEN value >= _end{i} THEN least(value, _end{i + 1})"
        for i in range(0, len(bounds), 2)
    )
    return skew_aware_join(values, brackets, group_cols).selectExpr(
        *group_cols,
        f"CASE {when_clauses} ELSE -{INFINITY} END AS value",
        "1L AS weight",
    )


def compute_exact_quantiles(
    df: DataFrame, group_cols: list[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact, interpolated quantiles of the non-null values per group. `df` is read twice."""
    return compute_weighted_quantiles(
        _compress_to_weighted_values(df, group_cols, value_col, quantiles.values()),
        group_cols,
        quantiles,
    )


def compute_equal_frequency_splits(
    df: DataFrame, group_cols: list[str], value_col: str, n_bins: int
) -> DataFrame:
    """Return each group's inner bin edges as `cuts`, at 1-based ranks ceil(N * j / n_bins) of its N non-null values."""
    compressed = _compress_to_weighted_values(
        df, group_cols, value_col, [j / n_bins for j in range(1, n_bins)]
    )
    value_counts = compressed.groupBy(*group_cols, "value").agg(
        F.expr("sum(weight) AS weight")
    )
    split_exprs = (
        f"min(IF(running_total * {n_bins} >= group_total * {j}, value, NULL))"
        for j in range(1, n_bins)
    )
    cumulative = with_running_total(value_counts, group_cols, ["value"], "weight")
    return cumulative.groupBy(*group_cols).agg(
        F.expr(f"array({', '.join(split_exprs)}) AS cuts")
    )
