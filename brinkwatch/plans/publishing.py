"""Publish current warehouse data for dashboards and SQL clients."""

from functools import reduce

from pyspark.sql import DataFrame

from brinkwatch.functions import exprs
from brinkwatch.plans.current import build_chart_datasets, read_current_results
from brinkwatch.plans.job import Job
from brinkwatch.sources.publication import DatasetPublisher
from brinkwatch.sources.schemas import STATEMENT_TABLES

# Maps each published dataset to the column summed for its control total.
PUBLISHED_CONTROL_COLUMNS = {
    "income_statement": "revenue",
    "balance_sheet": "total_assets",
    "cash_flow": "free_cash_flow",
    "market_data": "market_cap",
    "z_scores": "z_score",
    "composite_scores": "composite_score",
    "stress_results": "median_z",
    "z_timeline": "z_score",
    "distress_heatmap": "distress_probability",
    "category_profile": "score",
    "stress_comparison": "baseline_z",
    "stress_histogram": "bin_lo",
}


def publish_results(job: Job, output_path: str) -> DatasetPublisher:
    """Overwrite the datasets in `output_path` with the current statements, results and chart data, and create views."""
    results = read_current_results(job)
    statements = {
        table.name: df for table, df in zip(STATEMENT_TABLES, job.statements())
    }
    datasets = statements | results._asdict() | build_chart_datasets(job, results)
    publisher = DatasetPublisher(job.spark, output_path)
    publisher.replace({name: datasets[name] for name in PUBLISHED_CONTROL_COLUMNS})
    publisher.create_views(*PUBLISHED_CONTROL_COLUMNS)
    return publisher


def summarize_publication(publisher: DatasetPublisher) -> DataFrame:
    """Return the row count, latest year and control total per dataset and ticker, read as plain Parquet."""

    def read_control_amounts(name: str) -> DataFrame:
        df = publisher.read(name)
        year_expr = "year" if "year" in df.columns else "int(NULL) AS year"
        return df.selectExpr(
            f"'{name}' AS dataset",
            "ticker",
            year_expr,
            f"{PUBLISHED_CONTROL_COLUMNS[name]} AS amount",
        )

    by_ticker = reduce(
        DataFrame.union, map(read_control_amounts, PUBLISHED_CONTROL_COLUMNS)
    ).groupBy("dataset", "ticker")
    return by_ticker.agg(
        *exprs(
            "count(*) AS n_rows",
            "max(year) AS last_year",
            "coalesce(sum(amount), 0D) AS total",
        )
    )
