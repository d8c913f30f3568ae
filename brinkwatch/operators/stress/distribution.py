"""Distribution of each company's stressed Z-scores: histograms and the zones that their range overlaps."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from brinkwatch.functions.numbers import INFINITY, double
from brinkwatch.operators.stress.outcomes import PAIR_KEY, compute_stressed_quantiles
from brinkwatch.operators.stress.shocks import (
    ScenarioBlock,
    Shocks,
    extract_extras,
    stressed_z,
    with_terms,
)
from brinkwatch.parameters import ALTMAN_MODEL, ZModel


def _compute_min_max(z: np.ndarray) -> np.ndarray:
    return np.array([z.min(axis=1), z.max(axis=1)])


def _compute_histogram(
    terms: np.ndarray, scenario: ScenarioBlock, bins: int
) -> np.ndarray:
    """Return the min, max and bin counts. For a split scenario, the global min and max are passed in as extras."""
    z = stressed_z(terms, scenario.factors)
    low, high = (
        extract_extras(terms) if len(extract_extras(terms)) else _compute_min_max(z)
    )[:, :, None]
    bin_width = np.where(high > low, high - low, 1.0) / bins
    z.sort(axis=1)
    # Bin against the same edges that are reported in the output. A value on an edge goes to the upper bin.
    cumulative_counts = np.array(
        [
            values.searchsorted(edges)
            for values, edges in zip(z, low + np.arange(1, bins) * bin_width)
        ]
    )
    cumulative_counts = np.where(
        high > low, cumulative_counts, z.shape[1] * (np.arange(1, bins) > bins // 2)
    )
    return np.hstack(
        [low, high, np.diff(cumulative_counts, prepend=0, append=z.shape[1])]
    )


def histogram(
    latest: DataFrame, shocks: Shocks, bins: int = 50, model: ZModel = ALTMAN_MODEL
) -> DataFrame:
    """Count stressed Z in equal-width bins from min to max per company and scenario, including empty bins.

    The last bin includes its upper edge. If all values are equal, the range extends 0.5 to either side.
    """
    terms_df = with_terms(latest, model, "ticker")
    if shocks.is_split:
        copied_terms_df = terms_df.selectExpr("*", "terms AS own_terms")
        min_max_df = shocks.reduce(
            copied_terms_df,
            lambda terms, block: _compute_min_max(stressed_z(terms, block.factors)).T,
            ["min", "max"],
        )
        terms_df = min_max_df.selectExpr(
            *PAIR_KEY, "concat(own_terms, summary) AS terms"
        )
    summaries_df = shocks.reduce(
        terms_df,
        partial(_compute_histogram, bins=bins),
        ["min", "max", *["sum"] * bins],
    )
    edges_df = summaries_df.selectExpr(
        "*",
        "summary[0] = summary[1] AS is_flat",
        "summary[0] - IF(is_flat, 0.5D, 0D) AS first_edge",
        "summary[1] + IF(is_flat, 0.5D, 0D) AS last_edge",
        f"IF(is_flat, 1D, summary[1] - summary[0]) / {bins} AS width",
    )
    return edges_df.selectExpr(
        "*", f"posexplode(slice(summary, 3, {bins})) AS (index, n_draws)"
    ).selectExpr(
        *PAIR_KEY,
        "index + 1 AS bin",
        "first_edge + index * width AS bin_lo",
        f"IF(index = {bins - 1}, last_edge, first_edge + (index + 1) * width) AS bin_hi",
        "bigint(n_draws) AS n_draws",
        "n_draws / (n_shocks * width) AS density",
    )


def range_bands(
    latest: DataFrame,
    shocks: Shocks,
    padding: float = 0.05,
    model: ZModel = ALTMAN_MODEL,
) -> DataFrame:
    """Split each company's padded stressed Z range into one band per overlapping zone, with baseline and median Z."""
    terms_df = with_terms(latest, model, "ticker", "z_score AS baseline_z")
    quantiles_df = compute_stressed_quantiles(
        terms_df, shocks, {"least_z": 0.0, "median_z": 0.5, "greatest_z": 1.0}
    )
    distress = double(model.distress_limit)
    safe = double(model.safe_limit)
    zone_bounds_expr = f"stack(3, 'Distress', -{INFINITY}, {distress}, 'Grey', {distress}, {safe}, 'Safe', {safe}, {INFINITY})"
    padded_df = quantiles_df.selectExpr(
        "*",
        f"least_z - {double(padding)} AS range_lo",
        f"greatest_z + {double(padding)} AS range_hi",
        f"{zone_bounds_expr} AS (zone, zone_lo, zone_hi)",
    )
    return padded_df.selectExpr(
        *PAIR_KEY,
        "zone",
        "greatest(range_lo, zone_lo) AS band_lo",
        "least(range_hi, zone_hi) AS band_hi",
        "range_lo",
        "range_hi",
        "baseline_z",
        "median_z",
    ).where("band_lo < band_hi")
