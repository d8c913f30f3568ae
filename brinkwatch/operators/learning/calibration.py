"""Calibrate the probability curve and category weights by fitting them to observed credit events."""

from dataclasses import replace

from pyspark.sql import DataFrame

from brinkwatch.functions.numbers import double
from brinkwatch.operators.composite import CATEGORY_COLUMNS
from brinkwatch.operators.learning.logistic import fit_logistic, log_loss
from brinkwatch.parameters import CODED_WEIGHTS, CompositeModel
from brinkwatch.sources.scratch import materialize

# A fitted slope below this is rounding noise around a flat curve, which has no midpoint.
_MIN_STEEPNESS = 1e-12


def calibrate_curve(
    labelled: DataFrame, model: CompositeModel = CODED_WEIGHTS
) -> DataFrame:
    """Return one row with the steepness and midpoint that minimize log loss, null if no unique finite fit exists."""
    training_data = materialize(labelled.selectExpr("composite_score", "label"))
    fit = fit_logistic(training_data, ["composite_score"])
    steepness = midpoint = loss = None
    if fit and fit.unique and abs(fit.coefficients[1]) > _MIN_STEEPNESS:
        intercept, steepness = fit.coefficients
        midpoint = -intercept / steepness
        loss = fit.log_loss
    default_score_expr = (
        f"{double(model.steepness)} * (composite_score - {double(model.midpoint)})"
    )
    return training_data.selectExpr(
        "count(*) AS n_rows",
        "count_if(label = 1) AS n_events",
        f"{double(steepness)} AS steepness",
        f"{double(midpoint)} AS midpoint",
        f"avg({log_loss(default_score_expr)}) AS default_log_loss",
        f"{double(loss)} AS fitted_log_loss",
    )


def learn_weights(
    labelled: DataFrame, model: CompositeModel = CODED_WEIGHTS
) -> DataFrame:
    """Return one row per regression term with its default and fitted coefficient (null if there is no fit)."""
    fit = fit_logistic(
        materialize(labelled.selectExpr(*CATEGORY_COLUMNS, "label")), CATEGORY_COLUMNS
    )
    terms = ["intercept", *CATEGORY_COLUMNS]
    default_coefficients = [
        round(model.steepness * weight, 12)
        for weight in (-model.midpoint, *model.weights)
    ]
    fitted_coefficients = fit.coefficients if fit else [None] * len(terms)
    values_sql = ", ".join(
        f"('{term}', {double(default)}, {double(coefficient)}, {double(fit.log_loss if fit else None)})"
        for term, default, coefficient in zip(
            terms, default_coefficients, fitted_coefficients
        )
    )
    return labelled.sparkSession.sql(
        f"VALUES {values_sql} AS fit(term, default_coefficient, coefficient, log_loss)"
    )


def with_fitted_curve(model: CompositeModel, curve: DataFrame) -> CompositeModel:
    """Return a copy of the model with the steepness and midpoint fitted by `calibrate_curve`."""
    fitted = curve.first()
    if fitted.steepness is None:
        raise ValueError("the credit events do not determine a probability curve")
    return replace(model, steepness=fitted.steepness, midpoint=fitted.midpoint)


def with_fitted_weights(model: CompositeModel, weights: DataFrame) -> CompositeModel:
    """Return a copy of the model whose weights and midpoint reproduce the probabilities fitted by `learn_weights`."""
    coefficients = {row.term: row.coefficient for row in weights.collect()}
    if None in coefficients.values():
        raise ValueError("the credit events do not determine finite weights")
    return replace(
        model,
        weights=tuple(
            coefficients[category] / model.steepness for category in CATEGORY_COLUMNS
        ),
        midpoint=-coefficients["intercept"] / model.steepness,
    )
