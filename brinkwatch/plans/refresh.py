"""Load new statements, refresh a single result table and report what changed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from brinkwatch.operators import composite, zscores
from brinkwatch.operators.stress import outcomes
from brinkwatch.operators.stress.shocks import Shocks
from brinkwatch.plans import stages
from brinkwatch.plans.job import Job
from brinkwatch.plans.runner import run_stages
from brinkwatch.sources.inputs import Statements
from brinkwatch.sources.schemas import (
    COMPOSITE_SCORES,
    STRESS_RESULTS,
    Z_SCORES,
    TableSchema,
)
from brinkwatch.sources.scratch import materialize
from brinkwatch.sources.warehouse import Upsert


def refresh_table(
    job: Job,
    table: TableSchema,
    score_fn: Callable[[Statements], DataFrame],
    tracked_column: str,
    previous_alias: str,
) -> DataFrame:
    """Load the feed, rescore the statements and upsert the table. A missing table is first built from pre-load data.

    Returns the stored table with the previous value of `tracked_column` as `previous_alias`, plus a `state` column:
    'added', 'current', or 'stale' for a row that the statements no longer produce and the upsert leaves unchanged.
    """
    if not job.warehouse.has(table):
        job.warehouse.commit([Upsert(table, score_fn(job.statements()))])
    previous_df = job.warehouse.read(table).selectExpr(
        *table.key, f"{tracked_column} AS {previous_alias}", "true AS was_stored"
    )
    run_stages(job, stages.load)
    rescored_df = materialize(score_fn(job.statements()).selectExpr(*table.columns))
    job.warehouse.commit([Upsert(table, rescored_df, is_complete=True)])

    rescored_keys = rescored_df.selectExpr(*table.key, "true AS is_renewed")
    state_expr = "CASE WHEN was_stored IS NULL THEN 'added' WHEN is_renewed THEN 'current' ELSE 'stale' END AS state"
    joined_df = (
        job.warehouse.read(table)
        .join(previous_df, table.key, "left")
        .join(rescored_keys, table.key, "left")
    )
    return joined_df.selectExpr(*table.columns, previous_alias, state_expr)


def refresh_z_scores(job: Job) -> DataFrame:
    """Refresh `z_scores` and return it with each row's previous score."""

    def compute_scores(statements: Statements) -> DataFrame:
        return zscores.z_scores(statements, job.settings.z_model)

    return refresh_table(job, Z_SCORES, compute_scores, "z_score", "previous_z")


def refresh_composite_scores(job: Job) -> DataFrame:
    """Refresh `composite_scores` with new scaling bounds and return it with each row's previous probability."""

    def compute_scores(statements: Statements) -> DataFrame:
        metrics = composite.build_metric_panel(statements, job.settings.z_model)
        return composite.build_composite_panel(metrics, job.settings.composite_model)

    return refresh_table(
        job,
        COMPOSITE_SCORES,
        compute_scores,
        "distress_probability",
        "previous_probability",
    )


def refresh_stress_results(job: Job) -> DataFrame:
    """Refresh `stress_results` and return it with each row's previous baseline year."""
    shocks = Shocks(job.shocks())
    settings = job.settings

    def compute_stress_results(statements: Statements) -> DataFrame:
        metrics = composite.build_metric_panel(statements, settings.z_model)
        latest_scores = composite.compute_latest_scores(
            metrics, model=settings.composite_model
        )
        return outcomes.stress_results(latest_scores, shocks, settings.z_model)

    return refresh_table(
        job, STRESS_RESULTS, compute_stress_results, "year", "previous_year"
    )
