"""Stored results with stale rows filtered out, and the chart datasets built from them.

Upserts never delete, so a score remains after its statements stop qualifying, and a stress result remains after its
scenario is removed or its year is superseded. All user-facing output is built from this one view to stay consistent.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from brinkwatch.operators import charts, zscores
from brinkwatch.operators.companies import join_listed_companies, filter_by_values
from brinkwatch.operators.distributed.picks import get_latest_per_company
from brinkwatch.operators.stress import distribution
from brinkwatch.operators.stress.shocks import Shocks
from brinkwatch.plans.job import Job
from brinkwatch.session import run_concurrently
from brinkwatch.sources.schemas import (
    BALANCE_SHEET,
    COMPANY_YEAR_KEY,
    COMPOSITE_SCORES,
    STRESS_RESULTS,
    Z_SCORES,
)
from brinkwatch.sources.scratch import materialize


class CurrentResults(NamedTuple):
    """The three result tables without stale rows, and each company's latest year with all its scores."""

    z_scores: DataFrame
    composite_scores: DataFrame
    stress_results: DataFrame
    latest: DataFrame


def read_latest_scores(job: Job) -> DataFrame:
    """Read each company's latest stored scores whose statements are still scorable."""
    z_scores_df, composite_df = map(job.warehouse.read, (Z_SCORES, COMPOSITE_SCORES))
    return get_latest_per_company(
        zscores.filter_scorable(z_scores_df, job.statements(), composite_df)
    )


def read_current_results(job: Job) -> CurrentResults:
    """Read the stored results and filter out stale rows, without recomputing anything.

    With statements in the warehouse, scores are filtered without a shuffle and keep their bucketing for the reports'
    window functions. Statements in the input folder need a shuffle, so the filtered scores are materialized for reuse.
    """
    score_dfs = [
        zscores.filter_scorable(job.warehouse.read(t), job.statements())
        for t in (Z_SCORES, COMPOSITE_SCORES)
    ]
    to_materialize = [
        read_latest_scores(job),
        *([] if job.warehouse.has(BALANCE_SHEET) else score_dfs),
    ]
    latest_df, *materialized_dfs = run_concurrently(
        job.spark, [partial(materialize, df) for df in to_materialize]
    )
    z_scores_df, composite_df = materialized_dfs or score_dfs
    stress_df = job.warehouse.read(STRESS_RESULTS).join(
        job.scenario_names(), "scenario", "left_semi"
    )
    stress_df = materialize(
        stress_df.join(latest_df, COMPANY_YEAR_KEY, "left_semi").select(
            *STRESS_RESULTS.columns
        )
    )
    return CurrentResults(z_scores_df, composite_df, stress_df, latest_df)


def build_chart_datasets(job: Job, results: CurrentResults) -> dict[str, DataFrame]:
    """Build the datasets for the five charts, keyed by name. Only the histogram's stressed values are recomputed."""
    z_scores_df, composite_df, stress_df, latest_df = results
    companies_df = job.companies()
    settings = job.settings
    years = charts.collect_axis_values(composite_df, "year")
    compared_scenarios = settings.compared_scenarios or charts.collect_axis_values(
        stress_df, "scenario"
    )
    latest_z_df = join_listed_companies(
        get_latest_per_company(z_scores_df), companies_df
    )
    shocks = Shocks(
        filter_by_values(job.shocks(), scenario=settings.histogram_scenario)
    )
    return {
        "z_timeline": charts.z_timeline(z_scores_df, companies_df),
        "distress_heatmap": charts.build_heatmap_cells(
            composite_df, companies_df, years
        ),
        "distress_heatmap_wide": charts.build_heatmap_matrix(
            composite_df, companies_df, years
        ),
        "category_profile": charts.category_profile(latest_df),
        "stress_comparison": charts.stress_comparison(
            stress_df, companies_df, compared_scenarios
        ),
        "stress_histogram": distribution.histogram(
            latest_z_df, shocks, model=settings.z_model
        ).drop("scenario"),
        "stress_range_bands": distribution.range_bands(
            latest_z_df, shocks, model=settings.z_model
        ).drop("scenario"),
    }
