"""Unpenalized logistic regression on a few features, for the model p = 1 / (1 + e^s) with s linear.

Each Newton step is one Spark aggregation. Unlike a general-purpose optimizer, this converges to high precision
in a few passes over the data and detects when no finite optimum exists.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from brinkwatch.functions.numbers import double
from brinkwatch.functions.scores import weighted_sum

# Convergence is quadratic, so the error after a step this small is of the order of its square.
_CONVERGENCE_TOLERANCE = 1e-5
_MIN_CURVATURE = 1e-12


class LogisticFit(NamedTuple):
    """Fit result. `coefficients` starts with the intercept; `unique` is false if a feature is constant or collinear."""

    coefficients: list[float]
    log_loss: float
    unique: bool


def log_loss(score: str) -> str:
    """Return an overflow-safe SQL expression for one row's log loss, given the linear score s and `label`."""
    return f"(greatest(IF(label = 1, {score}, -({score})), 0D) + log1p(exp(-abs({score}))))"


def fit_logistic(
    df: DataFrame, features: Sequence[str], max_iter: int = 200
) -> LogisticFit | None:
    """Minimize the mean log loss over a materialized DataFrame. Return None if the classes are separable."""
    moments = (f"struct(avg({feature}), stddev_pop({feature}))" for feature in features)
    n_rows, n_events, *feature_stats = df.selectExpr(
        "count(*)", "count_if(label = 1)", *moments
    ).first()
    if n_events in (0, n_rows):
        return None
    means = np.array([mean for mean, _ in feature_stats])
    scales = np.array(
        [
            1 / std if std > _MIN_CURVATURE * abs(mean) else 0.0
            for mean, std in feature_stats
        ]
    )
    standardized = (
        f"({x} - {double(mean)}) * {double(scale)}"
        for x, mean, scale in zip(features, means, scales)
    )
    design_matrix = df.selectExpr(
        "label",
        *(f"{column} AS u{i}" for i, column in enumerate(["1D", *standardized])),
    )

    params = np.zeros(len(features) + 1)
    params[0] = math.log((n_rows - n_events) / n_events)
    loss, gradient, hessian = _compute_loss_and_derivatives(design_matrix, params)
    # Keep the directions in which the data vary, scaled so that the initial Hessian is the identity in this basis.
    eigvals, eigvecs = np.linalg.eigh(hessian)
    has_variance = eigvals > _MIN_CURVATURE * eigvals.max()
    basis = eigvecs[:, has_variance] / np.sqrt(eigvals[has_variance])

    damping = 1.0
    for _ in range(max_iter):
        reduced_hessian = basis.T @ hessian @ basis
        is_perfectly_separated = loss * n_rows < math.log(2)
        if (
            is_perfectly_separated
            or np.linalg.eigvalsh(reduced_hessian).min() < _MIN_CURVATURE
        ):
            return None
        step = -basis @ np.linalg.solve(reduced_hessian, basis.T @ gradient)
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            intercept, *slopes = params + step
            weights = slopes * scales
            coefficients = np.array([intercept - weights @ means, *weights]).tolist()
            return LogisticFit(
                coefficients,
                float(loss + gradient @ step / 2),
                bool(has_variance.all()),
            )
        trial = _compute_loss_and_derivatives(design_matrix, params + damping * step)
        if trial[0] <= loss * (1 + _MIN_CURVATURE):
            params, (loss, gradient, hessian), damping = (
                params + damping * step,
                trial,
                1.0,
            )
        else:
            damping /= 2
    raise RuntimeError(f"the logistic fit did not settle within {max_iter} passes")


def _compute_loss_and_derivatives(
    design_matrix: DataFrame, params: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the mean loss, gradient and Hessian at `params` in a single pass."""
    indices = range(len(params))
    index_pairs = list(combinations_with_replacement(indices, 2))
    scored = design_matrix.selectExpr(
        "*",
        f"{weighted_sum(params, (f'u{i}' for i in indices))} AS s",
        "1D / (1D + exp(abs(s))) AS doubt",
        "IF(s >= 0, label - doubt, (label - 1) + doubt) AS residual",
    )
    loss, *derivatives = scored.selectExpr(
        f"avg({log_loss('s')})",
        *(f"avg(residual * u{i})" for i in indices),
        *(f"avg(doubt * (1 - doubt) * u{i} * u{j})" for i, j in index_pairs),
    ).first()
    hessian = np.zeros((len(params), len(params)))
    for (i, j), value in zip(index_pairs, derivatives[len(params) :]):
        hessian[i, j] = hessian[j, i] = value
    return loss, np.array(derivatives[: len(params)]), hessian
