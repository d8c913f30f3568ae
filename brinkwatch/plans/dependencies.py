"""The dependency graph of a full run's stages, which determines what must be rerun after a change."""

from dataclasses import dataclass, fields
from functools import partial

from brinkwatch.parameters import Settings
from brinkwatch.plans.job import Job
from brinkwatch.session import run_concurrently
from brinkwatch.sources.schemas import (
    BALANCE_SHEET,
    COMPANIES,
    COMPOSITE_SCORES,
    FETCH_LOG,
    INCOME_STATEMENT,
    MARKET_DATA,
    SCENARIOS,
    STATEMENT_ITEMS,
    STATEMENT_TABLES,
    STRESS_RESULTS,
    SUPPLIED_SHOCKS,
    Z_SCORES,
    TableSchema,
)

# These tables are edited by hand and re-exported, so they are fingerprinted by row content. All others use their files.
_MANUALLY_EDITED_TABLES = (COMPANIES, SCENARIOS)


@dataclass(frozen=True)
class StageDependencies:
    """The input tables, warehouse tables and settings fields that a stage reads."""

    inputs: tuple[TableSchema, ...] = ()
    stored: tuple[TableSchema, ...] = ()
    settings: tuple[str, ...] = ()


def get_stage_dependencies(stage: str, settings: Settings) -> StageDependencies:
    """Return a stage's dependencies under the given settings. An unknown stage is assumed to depend on everything."""
    is_supplied = settings.shock_source == "supplied"
    shock_table = SUPPLIED_SHOCKS if is_supplied else SCENARIOS
    stress_settings = (
        "z_model",
        "shock_source",
        *([] if is_supplied else ["simulation"]),
    )
    feed_tables = (STATEMENT_ITEMS, FETCH_LOG, COMPANIES, *STATEMENT_TABLES)
    score_tables = (BALANCE_SHEET, Z_SCORES, COMPOSITE_SCORES)
    result_tables = (*score_tables, STRESS_RESULTS)
    deps_by_stage = {
        "load": StageDependencies(feed_tables),
        "load_report": StageDependencies(stored=(INCOME_STATEMENT,)),
        "z_scores": StageDependencies(
            stored=(INCOME_STATEMENT, BALANCE_SHEET, MARKET_DATA), settings=("z_model",)
        ),
        "composite_scores": StageDependencies(
            stored=(*STATEMENT_TABLES, Z_SCORES), settings=("composite_model",)
        ),
        "stress_results": StageDependencies(
            (shock_table,), score_tables, stress_settings
        ),
        "score_reports": StageDependencies(
            (COMPANIES, SCENARIOS, shock_table),
            (INCOME_STATEMENT, *result_tables),
            ("z_model", "composite_model", "shock_source"),
        ),
        "chart_data": StageDependencies(
            (COMPANIES, shock_table),
            result_tables,
            (*stress_settings, "histogram_scenario", "compared_scenarios"),
        ),
    }
    all_settings = tuple(field.name for field in fields(settings))
    return deps_by_stage.get(
        stage,
        StageDependencies(
            (*feed_tables, SCENARIOS, SUPPLIED_SHOCKS),
            (*STATEMENT_TABLES, *result_tables),
            all_settings,
        ),
    )


def made_from(job: Job, stages: list[str]) -> dict[str, dict[str, str]]:
    """Return, for each stage, the current fingerprint of every input table and the value of every setting it reads."""
    deps_by_stage = {
        stage: get_stage_dependencies(stage, job.settings) for stage in stages
    }
    tables = list({table for deps in deps_by_stage.values() for table in deps.inputs})
    tasks = [
        partial(
            job.inputs.fingerprint, table, by_content=table in _MANUALLY_EDITED_TABLES
        )
        for table in tables
    ]
    fingerprints = dict(zip(tables, run_concurrently(job.spark, tasks)))
    return {
        stage: {table.name: fingerprints[table] for table in deps.inputs}
        | {setting: repr(getattr(job.settings, setting)) for setting in deps.settings}
        for stage, deps in deps_by_stage.items()
    }
