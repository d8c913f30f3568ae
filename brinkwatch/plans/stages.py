"""Pipeline stages, from statement ingestion to chart data.

A stage reads only inputs and stored tables, and returns a list of table changes. The runner commits them atomically,
so any stage can be run on its own, rerun, or interrupted at any point.
"""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.operators import (
    backfill,
    composite,
    coverage,
    keys,
    reports,
    z_history,
    zscores,
)
from brinkwatch.operators.stress import losses, outcomes, vulnerability
from brinkwatch.operators.stress.shocks import Shocks
from brinkwatch.plans.current import (
    build_chart_datasets,
    read_current_results,
    read_latest_scores,
)
from brinkwatch.plans.delivery import Delivery
from brinkwatch.plans.job import Job
from brinkwatch.plans.saved_model import saved_model_scores
from brinkwatch.session import run_concurrently
from brinkwatch.sources.panels import clear_bucket_metadata
from brinkwatch.sources.schemas import (
    COMPANIES,
    COMPOSITE_SCORES,
    CREDIT_LOSSES,
    FETCH_LOG,
    QUARANTINED_ROWS,
    RANKING_HISTORY,
    STATEMENT_ITEMS,
    STATEMENT_TABLES,
    STRESS_RESULTS,
    Z_SCORES,
)
from brinkwatch.sources.scratch import materialize
from brinkwatch.sources.warehouse import TableChange, Create, Patch, Replace, Upsert

Stage = Callable[[Job], list[TableChange]]


def load(job: Job) -> list[TableChange]:
    """Upsert the feed into the four statement tables, quarantine rejected rows, and record each company's status."""
    delivery = Delivery.read(job)
    return [*delivery.statement_changes(), *delivery.records()]


def load_with_ledger(job: Job) -> list[TableChange]:
    """Like `load`, but also store an audit ledger with the outcome of every input row, per fetch."""
    delivery = Delivery.read(job)
    return [*delivery.statement_changes(), *delivery.records(), *delivery.ledger()]


def import_tables(job: Job) -> list[TableChange]:
    """Upsert the input folder's company-year files, keeping the last row per key and quarantining the rest."""
    input_tables = [table for table in STATEMENT_TABLES if job.inputs.has(table)]
    if not input_tables:
        raise FileNotFoundError(
            f"{job.inputs.folder.path} has none of the statement tables"
        )
    dedup_tasks = [
        partial(keys.settle_keys, job.inputs.in_order(table), table)
        for table in input_tables
    ]
    valid_dfs, quarantined_dfs = zip(*run_concurrently(job.spark, dedup_tasks))
    return [
        *map(Upsert, input_tables, valid_dfs),
        *(Create(table) for table in STATEMENT_TABLES if table not in input_tables),
        Patch(QUARANTINED_ROWS, reduce(DataFrame.union, quarantined_dfs)),
    ]


def load_report(job: Job) -> list[TableChange]:
    """Report the years currently stored for each company."""
    return [
        Replace(
            "statement_coverage", coverage.statement_coverage(job.statements().income)
        )
    ]


def z_scores(job: Job) -> list[TableChange]:
    """Upsert the Z-score of every company-year."""
    scores = zscores.z_scores(
        job.statements(), job.settings.z_model, job.warehouse.buckets
    )
    return [Upsert(Z_SCORES, scores, is_complete=True)]


def composite_scores(job: Job) -> list[TableChange]:
    """Rescore the whole panel from the stored Z-scores, since any new min or max affects every composite score.

    The bounds pass and the scoring pass each read warehouse statements without a shuffle. Statements from the input
    folder are shuffled once and materialized for both passes.
    """
    metrics = composite.build_metric_panel_from_stored(
        job.statements(), job.warehouse.read(Z_SCORES)
    )
    if not all(map(job.warehouse.has, STATEMENT_TABLES)):
        metrics = clear_bucket_metadata(composite.materialize_scoring_inputs(metrics))
    scores = composite.with_composite_score(
        composite.with_panel_bounds(metrics), job.settings.composite_model
    )
    return [Upsert(COMPOSITE_SCORES, scores, is_complete=True)]


def stress_results(job: Job) -> list[TableChange]:
    """Stress-test each company's latest stored scores, overwriting its results for any previously tested year."""
    results = outcomes.stress_results(
        read_latest_scores(job), Shocks(job.shocks()), job.settings.z_model
    )
    return [Upsert(STRESS_RESULTS, results, is_complete=True)]


def score_reports(job: Job) -> list[TableChange]:
    """Build the report, trend and ranking tables from the non-stale results."""
    z_df, composite_df, stress_df, latest_df = read_current_results(job)
    companies = job.companies()
    income = job.statements().income
    scenarios = job.scenarios()
    settings = job.settings
    return _replace(
        job,
        {
            "z_trend": lambda: z_history.z_trend(z_df, companies, settings.z_model),
            "z_report": lambda: reports.z_report(z_df, companies),
            "missing_companies": lambda: coverage.missing_companies(
                companies, z_df, income
            ),
            "composite_report": lambda: reports.composite_report(
                composite_df, companies
            ),
            "distress_ranking": lambda: reports.distress_ranking(
                latest_df, settings.composite_model
            ),
            "scenario_vulnerability": lambda: vulnerability.scenario_vulnerability(
                stress_df, scenarios
            ),
            "overall_vulnerability": lambda: vulnerability.overall_vulnerability(
                stress_df
            ),
        },
    )


def chart_data(job: Job) -> list[TableChange]:
    """Publish the five chart datasets as plain Parquet folders, overwriting the previous versions."""
    job.charts.replace(build_chart_datasets(job, read_current_results(job)))
    return []


def credit_losses(job: Job) -> list[TableChange]:
    """Store the credit losses under each scenario, per company and for the whole portfolio."""
    z_model = job.settings.z_model
    model = job.settings.composite_model
    latest_scores = composite.compute_latest_scores(
        composite.build_metric_panel(job.statements(), z_model),
        "total_liabilities",
        model=model,
    )
    company_losses = materialize(
        losses.credit_losses(
            latest_scores,
            Shocks(job.shocks()),
            job.settings.recovery_rate,
            z_model,
            model,
        )
    )
    return [
        Replace(CREDIT_LOSSES.name, company_losses),
        Replace("portfolio_losses", losses.portfolio_losses(company_losses)),
    ]


def ranking_history(job: Job) -> list[TableChange]:
    """Backfill the ranking for every month the feed covers. Other months and all current tables are left unchanged."""
    items, fetch_log, companies = map(
        job.inputs.read, (STATEMENT_ITEMS, FETCH_LOG, COMPANIES)
    )
    months = backfill.get_fetch_months(items)
    models = (job.settings.z_model, job.settings.composite_model)
    history = backfill.ranking_history(
        job.opening_statements(), items, fetch_log, companies, months, *models
    )
    if not job.warehouse.has(RANKING_HISTORY):
        return [Patch(RANKING_HISTORY, history)]
    history = materialize(history)
    existing_history = job.warehouse.read(RANKING_HISTORY).where(
        F.col("month_end").isin(months)
    )
    return [
        Patch(
            RANKING_HISTORY,
            history,
            removed=existing_history.join(history, RANKING_HISTORY.key, "left_anti"),
        )
    ]


# The stages of a full run in execution order, followed by the optional stages that run only on request.
STAGES: dict[str, Stage] = {
    stage.__name__: stage
    for stage in (
        load,
        load_report,
        z_scores,
        composite_scores,
        stress_results,
        score_reports,
        chart_data,
    )
}
OPTIONAL_STAGES: dict[str, Stage] = {
    stage.__name__: stage
    for stage in (
        load_with_ledger,
        import_tables,
        credit_losses,
        ranking_history,
        saved_model_scores,
    )
}
IMPORT_STAGES = (import_tables, z_scores, composite_scores)


def _replace(
    job: Job, builders: Mapping[str, Callable[[], DataFrame]]
) -> list[TableChange]:
    return list(
        map(Replace, builders, run_concurrently(job.spark, list(builders.values())))
    )
