"""Queries over the raw feed, the load output and the statement tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from brinkwatch.operators import coverage, feed, feed_audit, reports, zscores
from brinkwatch.plans.job import Job
from brinkwatch.sources.inputs import InputFolder
from brinkwatch.sources.schemas import (
    COMPANIES,
    FETCH_LOG,
    INCOME_STATEMENT,
    INPUT_TABLES,
    REJECTED_ITEMS,
    STATEMENT_ITEMS,
)
from brinkwatch.sources.warehouse import Upsert


def _read_items_and_companies(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = InputFolder(spark, data_dir)
    return inputs.read(STATEMENT_ITEMS), inputs.read(COMPANIES)


def input_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each input table for missing, duplicate and conflicting keys."""
    inputs = InputFolder(spark, data_dir)
    checks = [
        coverage.check_key_integrity(inputs.read(table), table)
        for table in INPUT_TABLES
        if inputs.has(table)
    ]
    if not checks:
        raise FileNotFoundError(f"{data_dir} holds none of the input tables")
    return reduce(DataFrame.union, checks)


def clean_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw statement items of listed companies with their parsed numeric values."""
    return feed.clean_values(
        feed.filter_listed_items(*_read_items_and_companies(spark, data_dir))
    )


def feed_company_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of cleaned statement amounts per listed company and year, from its latest fetch."""
    return feed.build_company_years(*_read_items_and_companies(spark, data_dir))


def fetched_market_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market cap from each fetch's company record, or the reason it is missing."""
    return feed.get_distinct_market_caps(InputFolder(spark, data_dir).read(FETCH_LOG))


def load_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows a load would upsert: each company-year's amounts with the market cap from the same fetch."""
    return feed.build_load_batch(
        *map(InputFolder(spark, data_dir).read, (STATEMENT_ITEMS, FETCH_LOG, COMPANIES))
    )


def rejected_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the statement rows that cannot be loaded and return them with their rejection reasons."""
    job = Job.trial(spark, data_dir)
    rejected_df = feed.rejected_items(job.inputs.read(STATEMENT_ITEMS), job.companies())
    job.warehouse.commit([Upsert(REJECTED_ITEMS, rejected_df)])
    return job.warehouse.read(REJECTED_ITEMS)


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years loaded for each listed company and whether its latest fetch failed."""
    return feed_audit.preview_load_status(
        *map(InputFolder(spark, data_dir).read, (STATEMENT_ITEMS, FETCH_LOG, COMPANIES))
    )


def zero_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reported zeros versus zeros filled in for missing or unparseable items."""
    return feed_audit.audit_zero_fills(*_read_items_and_companies(spark, data_dir))


def misaligned_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statements that the load skips because no income statement has exactly the same date."""
    return feed_audit.find_misaligned_periods(
        *_read_items_and_companies(spark, data_dir)
    )


def upsert_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load and report what it would insert, update or leave unchanged in each statement table."""
    return feed_audit.build_change_log(
        load_batch(spark, data_dir), InputFolder(spark, data_dir).statements()
    )


def load_zone_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company-years that would change zone or lose their score after the load."""
    return feed_audit.compute_load_impact(
        load_batch(spark, data_dir), InputFolder(spark, data_dir).statements()
    )


def restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change to a reported value between consecutive fetches."""
    return feed_audit.build_restatement_history(
        *_read_items_and_companies(spark, data_dir)
    )


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's labels with approximate distinct counts of companies and periods."""
    return feed_audit.profile_feed(InputFolder(spark, data_dir).read(STATEMENT_ITEMS))


def statement_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and range of years stored for each company."""
    return coverage.statement_coverage(
        InputFolder(spark, data_dir).read(INCOME_STATEMENT)
    )


def revenue_billions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's revenue and net income in billions, latest year first, for spot-checking a load."""
    return reports.build_revenue_history(
        InputFolder(spark, data_dir).read(INCOME_STATEMENT)
    )


def unscored_company_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored company-years that are excluded from scoring, with the reason for each."""
    return coverage.find_unscored_company_years(
        InputFolder(spark, data_dir).statements()
    )


def missing_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed companies that have no Z-score in any year."""
    inputs = InputFolder(spark, data_dir)
    statements = inputs.statements()
    return coverage.missing_companies(
        inputs.read(COMPANIES), zscores.build_z_inputs(statements), statements.income
    )
