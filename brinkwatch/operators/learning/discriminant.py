"""Refit Z-score models per sector with Fisher's linear discriminant, the method behind the original Z-score.

A single extreme outlier makes the ratios nearly collinear, and rounding error then erases the other rows' contribution
to the covariance. The first pass therefore only finds each sector's principal axes. The second computes the covariance
along those axes, where large and small variances are separated, and only this matrix is tested for singularity.
"""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions import exprs
from brinkwatch.operators.companies import with_sector
from brinkwatch.operators.distributed.joins import skew_aware_join
from brinkwatch.operators.zscores import RATIOS
from brinkwatch.sources.scratch import materialize

_NUM_RATIOS = len(RATIOS)
# A standard deviation below this fraction of the values' magnitude is treated as rounding error.
_ROUNDING_TOLERANCE = 100 * np.finfo(float).eps


def _to_ndarray(series: pd.Series, *shape: int) -> np.ndarray:
    return np.array(series.tolist(), float).reshape(-1, *shape)


def _compute_principal_axes(covariances: pd.Series) -> pd.Series:
    """Return the eigenvectors of each sector's correlation matrix as rows of weights on the ratios."""
    covariance = np.nan_to_num(
        _to_ndarray(covariances, _NUM_RATIOS, _NUM_RATIOS), posinf=0, neginf=0
    )
    std = np.sqrt(np.einsum("sii->si", covariance))
    std[std == 0] = 1
    _, eigvecs = np.linalg.eigh(covariance / std[:, :, None] / std[:, None, :])
    return pd.Series(
        list(
            (eigvecs.transpose(0, 2, 1) / std[:, None, :]).reshape(-1, _NUM_RATIOS**2)
        ),
        dtype=object,
    )


def _solve_weights(
    covariances: pd.Series, gaps: pd.Series, axes: pd.Series, magnitudes: pd.Series
) -> pd.Series:
    """Solve covariance * w = gap in the principal-axis basis and map w back to ratio weights, or null if singular."""
    covariance = _to_ndarray(covariances, _NUM_RATIOS, _NUM_RATIOS)
    basis = _to_ndarray(axes, _NUM_RATIOS, _NUM_RATIOS)
    noise = _ROUNDING_TOLERANCE * np.einsum(
        "sai,si->sa", np.abs(basis), _to_ndarray(magnitudes, _NUM_RATIOS)
    )
    std = np.sqrt(np.einsum("sii->si", covariance))
    is_invertible = np.isfinite(covariance).all(axis=(1, 2)) & (std > noise).all(axis=1)
    covariance[~is_invertible], std[~is_invertible], noise[~is_invertible] = (
        np.eye(_NUM_RATIOS),
        1,
        0,
    )
    correlation = covariance / std[:, :, None] / std[:, None, :]
    denoised_correlation = (
        correlation - np.eye(_NUM_RATIOS) * (noise / std)[:, None, :] ** 2
    )
    is_invertible &= (
        np.linalg.eigvalsh(denoised_correlation)[:, 0] > _ROUNDING_TOLERANCE
    )
    correlation[~is_invertible] = np.eye(_NUM_RATIOS)
    axis_weights = (
        np.linalg.solve(
            correlation, (_to_ndarray(gaps, _NUM_RATIOS) / std)[:, :, None]
        )[:, :, 0]
        / std
    )
    return pd.Series(
        list(np.einsum("sa,sai->si", axis_weights, basis)), dtype=object
    ).where(is_invertible, None)


def _compute_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute per-sector counts, class means (`sound` and `failed`) and the pooled `covariance` in row-major order."""
    means = ", ".join(f"avg({x})" for x in columns)
    scatter = ", ".join(
        f"covar_pop({min(x, y)}, {max(x, y)}) * count(*)"
        for x, y in product(columns, columns)
    )
    moments = f"struct(array({means}) AS mean, array({scatter}) AS scatter) AS moments"
    by_sector = (
        df.groupBy("sector", "label")
        .agg(*exprs("count(*) AS n", moments))
        .groupBy("sector")
    )
    stats = by_sector.agg(
        *exprs(
            "sum(n) AS n_rows",
            "sum(n * label) AS n_events",
            "max(IF(label = 0, moments, NULL)) AS sound",
            "max(IF(label = 1, moments, NULL)) AS failed",
        )
    )
    pooled = "zip_with(sound.scatter, failed.scatter, (a, b) -> (a + b) / greatest(n_rows - 2, 1)) AS covariance"
    return stats.selectExpr(
        "sector",
        "n_rows",
        "n_events",
        pooled,
        "sound.mean AS sound",
        "failed.mean AS failed",
    )


def fit_sector_discriminants(
    labelled: DataFrame, companies: DataFrame, min_rows: int = 30
) -> DataFrame:
    """Fit per-sector weights `w1` to `w5`, where higher scores are healthier, and the cutoff between the classes.

    Both are null for a sector with too few rows, a single class or a singular covariance matrix. Spark aggregates the
    rows to means and covariances, so only one 5x5 system per sector is passed to Python.
    """
    samples = materialize(
        with_sector(labelled, companies).select("sector", "label", *RATIOS)
    )
    sector_stats = materialize(_compute_moments(samples, list(RATIOS)))
    indices = range(_NUM_RATIOS)
    magnitudes = (
        f"sqrt(covariance[{i * (_NUM_RATIOS + 1)}]) + least(abs(sound[{i}]), abs(failed[{i}]))"
        for i in indices
    )
    sector_axes = materialize(
        sector_stats.where(
            f"n_rows >= {max(min_rows, 3)} AND covariance IS NOT NULL"
        ).select(
            "sector",
            F.pandas_udf(_compute_principal_axes, "array<double>")("covariance").alias(
                "axes"
            ),
            F.expr(f"array({', '.join(magnitudes)}) AS magnitudes"),
        )
    )
    projections = {
        f"y{a}": " + ".join(
            f"axes[{a * _NUM_RATIOS + i}] * {x}" for i, x in enumerate(RATIOS)
        )
        for a in indices
    }
    projected = skew_aware_join(samples, sector_axes, ["sector"]).withColumns(
        dict(zip(projections, exprs(*projections.values())))
    )
    udf_args = exprs(
        "covariance", "zip_with(sound, failed, (a, b) -> a - b)", "axes", "magnitudes"
    )
    projected_stats = _compute_moments(projected, list(projections)).join(
        sector_axes, "sector"
    )
    weights = projected_stats.select(
        "sector", F.pandas_udf(_solve_weights, "array<double>")(*udf_args).alias("w")
    )

    cutoff = " + ".join(f"w[{i}] * (sound[{i}] + failed[{i}]) / 2" for i in indices)
    return sector_stats.join(weights, "sector", "left").selectExpr(
        "sector",
        "n_rows",
        "n_events",
        *(f"w[{i}] AS w{i + 1}" for i in indices),
        f"{cutoff} AS cutoff",
    )
