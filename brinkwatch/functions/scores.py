"""Weighted scores, the distress probability curve and the labels derived from them."""

from collections.abc import Iterable

from brinkwatch.functions.numbers import double
from brinkwatch.parameters import ALTMAN_MODEL, CODED_WEIGHTS, CompositeModel, ZModel


def weighted_sum(weights: Iterable[float], values: Iterable[str]) -> str:
    """Return the weighted sum of the values, evaluated from left to right."""
    return (
        "("
        + " + ".join(
            f"{double(weight)} * {value}"
            for weight, value in zip(weights, values, strict=True)
        )
        + ")"
    )


def zone(z_score: str, model: ZModel = ALTMAN_MODEL) -> str:
    """Classify a Z-score as 'Safe', 'Grey' or 'Distress'. Boundary scores get the worse zone; null and NaN get 'Distress'."""
    score_or_null = f"nanvl({z_score}, double(NULL))"
    return (
        f"CASE WHEN {score_or_null} > {double(model.safe_limit)} THEN 'Safe' "
        f"WHEN {score_or_null} > {double(model.distress_limit)} THEN 'Grey' ELSE 'Distress' END"
    )


def trend(z_change: str, model: ZModel = ALTMAN_MODEL) -> str:
    """Classify a Z-score change as 'Improving', 'Declining' or 'Stable', or 'N/A' if there is no previous score."""
    return (
        f"CASE WHEN {z_change} IS NULL THEN 'N/A' WHEN {z_change} > {double(model.trend_margin)} THEN 'Improving' "
        f"WHEN {z_change} < {double(-model.trend_margin)} THEN 'Declining' ELSE 'Stable' END"
    )


def distress_probability(
    composite_score: str, model: CompositeModel = CODED_WEIGHTS
) -> str:
    """Return the distress probability in percent: a logistic curve that is 50 at the midpoint and falls as the score rises."""
    return f"(100D / (1D + exp({double(model.steepness)} * ({composite_score} - {double(model.midpoint)}))))"


def assessment(probability: str, model: CompositeModel = CODED_WEIGHTS) -> str:
    """'High Risk', 'Moderate Risk' or 'Low Risk' for a probability in percent."""
    return (
        f"CASE WHEN {probability} >= {double(model.high_risk_from)} THEN 'High Risk' "
        f"WHEN {probability} >= {double(model.moderate_risk_from)} THEN 'Moderate Risk' ELSE 'Low Risk' END"
    )


def format_percent(percent: str) -> str:
    """Format a percentage, e.g. '7.0%'. Casting to decimal keeps the output independent of the executor locale."""
    return f"concat(CAST({percent} AS decimal(12, 1)), '%')"
