"""Summaries of stored warehouse tables. No results are recomputed."""

from functools import reduce

from pyspark.sql import DataFrame

from brinkwatch.functions import exprs
from brinkwatch.operators import reports
from brinkwatch.plans.job import Job
from brinkwatch.plans.runner import get_attempts_by_table
from brinkwatch.sources.publication import DatasetPublisher
from brinkwatch.sources.schemas import (
    COMPANY_YEAR_KEY,
    COMPOSITE_SCORES,
    QUARANTINED_ROWS,
    STATEMENT_TABLES,
    STRESS_RESULTS,
    Z_SCORES,
)
from brinkwatch.sources.warehouse import Warehouse

# Maps each chart dataset to the column summed for its control total.
_CHART_CONTROL_COLUMNS = {
    "z_timeline": "z_score",
    "distress_heatmap": "distress_probability",
    "category_profile": "score",
    "stress_comparison": "baseline_z",
    "stress_histogram": "n_draws",
}


def build_risk_overview(warehouse: Warehouse) -> DataFrame:
    """Join each company's latest scores, assessment and rank to its stress results, one row per scenario."""
    stress_df = warehouse.read(STRESS_RESULTS).withColumnRenamed(
        "zone", "stressed_zone"
    )
    reported_df = stress_df.join(
        warehouse.read("scenario_vulnerability"), STRESS_RESULTS.key, "left_semi"
    )
    return reported_df.join(
        warehouse.read("distress_ranking"), COMPANY_YEAR_KEY
    ).selectExpr(
        "ticker",
        "scenario",
        "year",
        "baseline_z AS z_score",
        "zone",
        "composite_score",
        "distress_probability",
        "assessment",
        "risk_rank",
        "median_z",
        "p5_z",
        "p1_z",
        "stressed_zone",
        "z_change",
    )


def look_up_company(
    job: Job, ticker: str | None = None, unit: str = "billions"
) -> DataFrame:
    """Return a company's revenue, income and stored scores by year. Defaults to the first listed ticker with data."""
    income = job.statements().income
    if ticker is None:
        ticker = reports.get_first_listed_ticker(job.companies(), income)
    z_scores = job.warehouse.read(Z_SCORES)
    composite_scores = job.warehouse.read(COMPOSITE_SCORES)
    return reports.build_company_history(
        income, z_scores, composite_scores, [] if ticker is None else [ticker], unit
    )


def summarize_charts(publisher: DatasetPublisher) -> DataFrame:
    """Return the row count, ticker count and control total of each of the five chart datasets."""
    summaries = (
        publisher.read(name).selectExpr(
            f"'{name}' AS dataset",
            "count(*) AS n_rows",
            "count(DISTINCT ticker) AS n_tickers",
            f"coalesce(sum(double({column})), 0D) AS total",
        )
        for name, column in _CHART_CONTROL_COLUMNS.items()
    )
    return reduce(DataFrame.union, summaries)


def summarize_tables(warehouse: Warehouse) -> DataFrame:
    """Return each statement and score table's row count, ticker count, year range and the run attempt that wrote it."""
    attempts = get_attempts_by_table(warehouse)
    summaries = (
        warehouse.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            f"int({attempts.get(table.name, 'NULL')}) AS attempt",
            "count(*) AS n_rows",
            "count(DISTINCT ticker) AS n_tickers",
            "min(year) AS first_year",
            "max(year) AS last_year",
        )
        for table in (*STATEMENT_TABLES, Z_SCORES, COMPOSITE_SCORES, STRESS_RESULTS)
    )
    return reduce(DataFrame.union, summaries)


def summarize_import(warehouse: Warehouse) -> DataFrame:
    """Return row counts and control totals by table, status and ticker, covering stored and quarantined rows.

    The total sums a statement table's first value column or a score table's score. Null tickers become empty strings.
    """
    control_columns = {table.name: table.value_columns[0] for table in STATEMENT_TABLES}
    control_column_case = "CASE table_name " + " ".join(
        f"WHEN '{name}' THEN '{column}'" for name, column in control_columns.items()
    )
    amounts_df = warehouse.read(QUARANTINED_ROWS).selectExpr(
        "table_name",
        "status",
        "coalesce(ticker, '') AS ticker",
        "n_rows",
        f"amounts[{control_column_case} END] AS amount",
    )
    for name, column in (
        control_columns
        | {Z_SCORES.name: "z_score", COMPOSITE_SCORES.name: "composite_score"}
    ).items():
        amounts_df = amounts_df.union(
            warehouse.read(name).selectExpr(
                f"'{name}'", "'stored'", "ticker", "1L", column
            )
        )
    by_ticker = amounts_df.groupBy("table_name", "status", "ticker")
    return by_ticker.agg(
        *exprs("sum(n_rows) AS n_rows", "coalesce(sum(n_rows * amount), 0D) AS total")
    )
