"""Measure drift in the composite score's inputs relative to the model's baseline panel."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions import exprs
from brinkwatch.functions.numbers import double
from brinkwatch.operators.composite import (
    SCORING_INPUT_COLUMNS,
    unpivot_inputs,
    materialize_scoring_inputs,
)
from brinkwatch.operators.distributed.quantiles import compute_equal_frequency_splits

NUM_BINS = 10
# Conventional population stability index (PSI) threshold for a significant shift.
DRIFT_THRESHOLD = 0.25
MIN_ROWS = 100


def _compute_bin_counts(
    metrics: DataFrame,
    splits: Mapping[str, Sequence[float]],
    bins: int,
    *group_cols: str,
) -> DataFrame:
    """Compute `n_rows` and bin `counts` per group and input that has splits. Bins include their upper edge."""

    def bin_index_expr(name: str) -> str:
        return (
            " + ".join(f"int({name} > {double(split)})" for split in splits[name])
            if name in splits
            else "int(NULL)"
        )

    binned = unpivot_inputs(
        metrics.selectExpr(
            *group_cols,
            *(f"{bin_index_expr(name)} AS {name}" for name in SCORING_INPUT_COLUMNS),
        ),
        *group_cols,
    )
    counts = ", ".join(f"count_if(value = {bin_index})" for bin_index in range(bins))
    by_input = binned.where("value IS NOT NULL").groupBy(*group_cols, "metric")
    return by_input.agg(*exprs("count(*) AS n_rows", f"array({counts}) AS counts"))


def compute_input_drift(
    baseline: DataFrame,
    current: DataFrame,
    bins: int = NUM_BINS,
    limit: float = DRIFT_THRESHOLD,
    min_rows: int = MIN_ROWS,
) -> DataFrame:
    """Compute the population stability index `psi` per input and year of `current`, against all years of `baseline`.

    Both are metric panels. Equal-frequency bins are split at exact baseline values, and 0.5 is added to every count so
    that empty bins keep the PSI finite. A year is flagged as `drifted` if its PSI reaches `limit` and it has at least
    `min_rows` rows. An empty baseline returns no rows.
    """
    inputs = materialize_scoring_inputs(baseline)
    splits = {
        row.metric: row.cuts
        for row in compute_equal_frequency_splits(
            unpivot_inputs(inputs), ["metric"], "value", bins
        ).collect()
    }
    proportions = f"transform(counts, n -> (n + 0.5D) / (n_rows + {double(bins / 2)}))"
    expected = _compute_bin_counts(inputs, splits, bins).selectExpr(
        "metric", f"{proportions} AS expected"
    )
    # Safe to broadcast: `expected` has only one row per input.
    joined = _compute_bin_counts(current, splits, bins, "year").join(
        F.broadcast(expected), "metric"
    )
    return joined.selectExpr(
        "year",
        "metric",
        "n_rows",
        f"aggregate(zip_with({proportions}, expected, (p, q) -> (p - q) * ln(p / q)), 0D, (total, x) -> total + x) AS psi",
        f"psi >= {double(limit)} AND n_rows >= {min_rows} AS drifted",
    )
