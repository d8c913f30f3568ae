"""Trial runs of the batch jobs. Each runs against a fresh warehouse and returns the results read back from it."""

from pyspark.sql import DataFrame, SparkSession

from brinkwatch.operators.composite import build_metric_panel
from brinkwatch.operators.coverage import outer_join_statements
from brinkwatch.operators.learning.drift import compute_input_drift
from brinkwatch.parameters import Settings
from brinkwatch.plans import (
    incremental,
    overview,
    publishing,
    refresh,
    saved_model,
    stages,
)
from brinkwatch.plans.job import Job
from brinkwatch.plans.runner import run_all, run_stages
from brinkwatch.sources.schemas import (
    COMPOSITE_SCORES,
    CREDIT_LOSSES,
    LOAD_LEDGER,
    LOAD_TOTALS,
    RANKING_HISTORY,
    STRESS_RESULTS,
    Z_SCORES,
)

_SCORING_STAGES = (stages.z_scores, stages.composite_scores)
_SUPPLIED_SHOCK_SETTINGS = Settings(shock_source="supplied")


def _run_stages(spark: SparkSession, data_dir: str, *chosen: stages.Stage) -> Job:
    job = Job.trial(spark, data_dir)
    run_stages(job, *chosen)
    return job


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into the four statement tables and return their outer join."""
    return outer_join_statements(
        _run_stages(spark, data_dir, stages.load, stages.load_report).statements()
    )


def z_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five ratios, Z-score and zone for each company-year."""
    return _run_stages(spark, data_dir, stages.z_scores).warehouse.read(Z_SCORES)


def composite_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the category scores, composite score and distress probability for each company-year."""
    return _run_stages(spark, data_dir, *_SCORING_STAGES).warehouse.read(
        COMPOSITE_SCORES
    )


def stress_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each company's median and tail Z-scores under 10,000 random shocks per scenario."""
    return _run_stages(
        spark, data_dir, *_SCORING_STAGES, stages.stress_results
    ).warehouse.read(STRESS_RESULTS)


def chart_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five chart datasets from stored results and return counts of the published data."""
    job = _run_stages(
        spark, data_dir, *_SCORING_STAGES, stages.stress_results, stages.chart_data
    )
    return overview.summarize_charts(job.charts)


def end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages from landed statements to chart data and return each company's rank and stress results."""
    job = Job.trial(spark, data_dir)
    run_all(job)
    return overview.build_risk_overview(job.warehouse)


def company_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all scores, then look up the revenue, income and scores of the first loaded company in the list."""
    return overview.look_up_company(_run_stages(spark, data_dir, *_SCORING_STAGES))


def refresh_z_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Z-scores after a new load, flagged as added, current or stale."""
    return refresh.refresh_z_scores(Job.trial(spark, data_dir))


def refresh_composite_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return composite scores after a new load, flagged as added, current or stale."""
    return refresh.refresh_composite_scores(Job.trial(spark, data_dir))


def refresh_stress_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stress results under the supplied shocks after a new load, flagged as added, current or stale."""
    return refresh.refresh_stress_results(
        Job.trial(spark, data_dir, _SUPPLIED_SHOCK_SETTINGS)
    )


def publish_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish statements, scores and chart data as plain datasets before and after a load, and summarize the output."""
    job = Job.trial(spark, data_dir, _SUPPLIED_SHOCK_SETTINGS)
    for load_stages in ([], [stages.load]):
        run_stages(job, *load_stages, *_SCORING_STAGES, stages.stress_results)
        publication = publishing.publish_results(
            job, job.warehouse.folder / "published"
        )
    return publishing.summarize_publication(publication)


def ranking_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the distress ranking as of the end of each month in which statements were fetched."""
    return _run_stages(spark, data_dir, stages.ranking_history).warehouse.read(
        RANKING_HISTORY
    )


def saved_model_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a calibrated model, load the feed, and score with that model so new filings cannot shift the calibration."""
    job = Job.trial(spark, data_dir)
    saved_model.save_model(job)
    run_stages(job, stages.load, saved_model.saved_model_scores)
    return job.warehouse.read(saved_model.MODEL_SCORES_TABLE)


def credit_loss_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the expected credit loss per company and scenario, and each company's share of portfolio tail losses."""
    job = Job.trial(spark, data_dir, _SUPPLIED_SHOCK_SETTINGS)
    run_stages(job, stages.credit_losses)
    return job.warehouse.read(CREDIT_LOSSES)


def incremental_rescore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed in quarterly batches, rescore only the affected rows, and return the cause of each change."""
    return incremental.apply_quarterly_loads(Job.trial(spark, data_dir))


def load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed and return the read, usable and rejected row counts observed during the load."""
    return (
        _run_stages(spark, data_dir, stages.load)
        .warehouse.read(LOAD_TOTALS)
        .drop("load_id")
    )


def load_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed and return the loaded, duplicate, rejected and skipped row counts for each fetch."""
    return (
        _run_stages(spark, data_dir, stages.load_with_ledger)
        .warehouse.read(LOAD_LEDGER)
        .drop("load_id")
    )


def scoring_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed and measure the drift of each year's scoring inputs against the pre-load panel."""
    job = _run_stages(spark, data_dir, stages.load)
    return compute_input_drift(
        build_metric_panel(job.opening_statements()),
        build_metric_panel(job.statements()),
    )
