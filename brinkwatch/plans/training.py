"""Fit models to observed credit events and persist them in the warehouse for later scoring."""

import uuid
import warnings

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from brinkwatch.operators import composite
from brinkwatch.operators.learning import calibration, prediction
from brinkwatch.operators.learning.evaluation import with_label
from brinkwatch.parameters import CompositeModel
from brinkwatch.plans.job import Job
from brinkwatch.sources.schemas import COMPANY_YEAR_KEY, DISTRESS_EVENTS
from brinkwatch.sources.scratch import materialize
from brinkwatch.sources.warehouse import Replace, Warehouse

CURVE_TABLE = "distress_curve"
WEIGHTS_TABLE = "composite_weights"
EVENT_MODEL_NAME = "event_model"
EVENT_PREDICTIONS_TABLE = "event_predictions"


def _build_metrics(job: Job) -> DataFrame:
    return composite.build_metric_panel(job.statements(), job.settings.z_model)


def _build_labelled_scores(job: Job) -> DataFrame:
    scores = composite.build_composite_panel(
        _build_metrics(job), job.settings.composite_model
    )
    return with_label(scores, job.inputs.read(DISTRESS_EVENTS))


def fit_curve(job: Job) -> DataFrame:
    """Fit and store the steepness and midpoint of the probability curve."""
    curve = calibration.calibrate_curve(
        _build_labelled_scores(job), job.settings.composite_model
    )
    job.warehouse.commit([Replace(CURVE_TABLE, curve)])
    return job.warehouse.read(CURVE_TABLE)


def fit_weights(job: Job) -> DataFrame:
    """Fit and store the weights of the four category scores."""
    weights = calibration.learn_weights(
        _build_labelled_scores(job), job.settings.composite_model
    )
    job.warehouse.commit([Replace(WEIGHTS_TABLE, weights)])
    return job.warehouse.read(WEIGHTS_TABLE)


def model_with_stored_curve(
    warehouse: Warehouse, model: CompositeModel
) -> CompositeModel:
    """Return `model` with the stored curve applied. Pass the same model that `fit_curve` used."""
    return calibration.with_fitted_curve(model, warehouse.read(CURVE_TABLE))


def model_with_stored_weights(
    warehouse: Warehouse, model: CompositeModel
) -> CompositeModel:
    """Return `model` with the stored weights applied. Pass the same model that `fit_weights` used."""
    return calibration.with_fitted_weights(model, warehouse.read(WEIGHTS_TABLE))


def fit_event_model(job: Job, last_training_year: int = 2019) -> DataFrame:
    """Train on all years through `last_training_year`, save the model, and store its predictions for later years.

    If the training set is empty, no model is saved and predictions fall back to a fixed function of the Z-score.
    """
    features = prediction.build_prediction_features(
        _build_metrics(job), job.companies()
    )
    labelled_df = materialize(with_label(features, job.inputs.read(DISTRESS_EVENTS)))
    holdout_df = labelled_df.where(f"year > {last_training_year:d}")
    model = prediction.train_event_model(
        labelled_df.where(f"year <= {last_training_year:d}")
    )
    if model is None:
        warnings.warn(
            "there are no company-years to train on, so predictions rest on Z alone",
            stacklevel=2,
        )
        model_dir = None
        predictions = prediction.with_fallback_probability(
            holdout_df, job.settings.z_model
        )
    else:
        model_dir = f"_models/{uuid.uuid4().hex}"
        predictions = prediction.with_event_probability(holdout_df, model)
        model.save(job.warehouse.folder / model_dir)

    metadata_df = job.spark.sql(
        "SELECT string(?) AS folder, ? AS last_training_year",
        args=[model_dir, last_training_year],
    )
    job.warehouse.commit(
        [
            Replace(EVENT_MODEL_NAME, metadata_df),
            Replace(
                EVENT_PREDICTIONS_TABLE,
                predictions.selectExpr(*COMPANY_YEAR_KEY, "label", "event_probability"),
            ),
        ]
    )
    return job.warehouse.read(EVENT_PREDICTIONS_TABLE)


def load_event_model(warehouse: Warehouse) -> PipelineModel:
    """Load the model saved by the most recent `fit_event_model` run."""
    model_dir = warehouse.read(EVENT_MODEL_NAME).first().folder
    if model_dir is None:
        raise LookupError("the last fit had nothing to train on and saved no model")
    return PipelineModel.load(warehouse.folder / model_dir)
