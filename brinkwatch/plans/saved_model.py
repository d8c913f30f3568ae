"""Score with a frozen model, so that a new filing affects only its own score.

Standard composite scoring rescales the whole panel after every load. A saved model freezes the scaling bounds, the
weights and the probability curve. Out-of-range values are counted rather than clamped, as a signal to refit the model.
"""

import json
from dataclasses import asdict, replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from brinkwatch.operators import composite
from brinkwatch.operators.learning import calibration
from brinkwatch.operators.learning.evaluation import with_label
from brinkwatch.parameters import CompositeModel, ZModel
from brinkwatch.plans.job import Job
from brinkwatch.sources.schemas import COMPANY_YEAR_KEY, DISTRESS_EVENTS
from brinkwatch.sources.warehouse import TableChange, Replace, Warehouse

SCORING_MODEL_TABLE = "scoring_model"
MODEL_PANEL_TABLE = "scoring_model_panel"
MODEL_SCORES_TABLE = "saved_model_scores"
_RANGE_TOLERANCE = "1e-9D"


class SavedModel(NamedTuple):
    """All parameters needed for scoring. `bounds` is empty if the model was fitted on an empty panel."""

    z_model: ZModel
    composite_model: CompositeModel
    bounds: dict[str, float]


def save_model(job: Job) -> DataFrame:
    """Save the panel's bounds, the job's weights and a curve fitted to credit events (or the job's curve as fallback)."""
    z_model, model = job.settings.z_model, job.settings.composite_model
    scoring_inputs = composite.materialize_scoring_inputs(
        composite.build_metric_panel(job.statements(), z_model)
    )
    bounds = {
        name: value
        for name, value in composite.compute_panel_bounds(scoring_inputs).items()
        if value is not None
    }
    scores = composite.with_composite_score(
        composite.with_bounds(scoring_inputs, bounds), model
    )
    curve = calibration.calibrate_curve(
        with_label(scores, job.inputs.read(DISTRESS_EVENTS)), model
    ).first()
    if curve.steepness is not None:
        model = replace(model, steepness=curve.steepness, midpoint=curve.midpoint)
    json_fields = [
        json.dumps(field) for field in (asdict(z_model), asdict(model), bounds)
    ]
    model_df = job.spark.sql(
        f"SELECT {', '.join(f'? AS {name}' for name in SavedModel._fields)}",
        args=json_fields,
    )
    job.warehouse.commit(
        [
            Replace(SCORING_MODEL_TABLE, model_df),
            Replace(MODEL_PANEL_TABLE, scoring_inputs.select(*COMPANY_YEAR_KEY)),
        ]
    )
    return job.warehouse.read(SCORING_MODEL_TABLE)


def load_saved_model(warehouse: Warehouse) -> SavedModel:
    """Load the model most recently saved by `save_model`."""

    def parse_fields(json_text: str) -> dict:
        return {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in json.loads(json_text).items()
        }

    z_params, composite_params, bounds = map(
        parse_fields, warehouse.read(SCORING_MODEL_TABLE).first()
    )
    return SavedModel(ZModel(**z_params), CompositeModel(**composite_params), bounds)


def saved_model_scores(job: Job) -> list[TableChange]:
    """Score the current statements with the saved model. `is_new` flags company-years outside its training panel."""
    z_model, model, bounds = load_saved_model(job.warehouse)
    metrics = composite.with_bounds(
        composite.build_metric_panel(job.statements(), z_model), bounds
    )
    scores = composite.with_composite_score(
        metrics.where("z_score_min IS NOT NULL"), model
    )
    out_of_range_exprs = (
        f"int({column}_min - {column} > {_RANGE_TOLERANCE} OR {column} - {column}_max > {_RANGE_TOLERANCE})"
        for column in composite.SCORING_INPUT_COLUMNS
    )
    training_keys = job.warehouse.read(MODEL_PANEL_TABLE).selectExpr(
        *COMPANY_YEAR_KEY, "true AS is_known"
    )
    result_df = scores.join(training_keys, COMPANY_YEAR_KEY, "left").selectExpr(
        *COMPANY_YEAR_KEY,
        "composite_score",
        "distress_probability AS calibrated_probability",
        f"{' + '.join(out_of_range_exprs)} AS n_out_of_range",
        "is_known IS NULL AS is_new",
    )
    return [Replace(MODEL_SCORES_TABLE, result_df)]
