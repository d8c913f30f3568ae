"""Altman Z-score queries: current status, history and forecasts."""

from pyspark.sql import DataFrame, SparkSession

from brinkwatch.operators import (
    charts,
    market,
    quarterly,
    reports,
    sectors,
    z_history,
    zscores,
)
from brinkwatch.sources.inputs import InputFolder
from brinkwatch.sources.schemas import (
    COMPANIES,
    MARKET_QUOTES,
    QUARTERLY_REPORTS,
    TableSchema,
)


def _load_z_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return zscores.build_z_panel(InputFolder(spark, data_dir).statements())


def _load_z_panel_and_table(
    table: TableSchema, spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = InputFolder(spark, data_dir)
    return zscores.build_z_panel(inputs.statements()), inputs.read(table)


def z_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which listed companies are currently in distress and whether their Z-scores are improving or declining."""
    return z_history.z_trend(*_load_z_panel_and_table(COMPANIES, spark, data_dir))


def z_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratios, Z-score and zone of all listed companies in list order, latest year first."""
    return reports.z_report(*_load_z_panel_and_table(COMPANIES, spark, data_dir))


def z_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed company's Z-score time series with the latest point flagged."""
    return charts.z_timeline(*_load_z_panel_and_table(COMPANIES, spark, data_dir))


def z_change_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each change in a company's Z-score into the contributions of the five ratios."""
    return z_history.decompose_z_changes(_load_z_panel(spark, data_dir))


def zone_exit_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much a single line item must improve, all else equal, to move a company up to the next zone."""
    return zscores.compute_zone_exit_targets(_load_z_panel(spark, data_dir))


def zone_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year zone migration matrix."""
    return z_history.build_zone_migration_matrix(_load_z_panel(spark, data_dir))


def distress_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive years in the Distress zone and whether the company recovered."""
    return z_history.find_distress_spells(_load_z_panel(spark, data_dir))


def multi_year_distress_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the probability of reaching the Distress zone within one to ten years, by sector."""
    return z_history.forecast_distress(
        *_load_z_panel_and_table(COMPANIES, spark, data_dir)
    )


def sector_zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize zones, median Z-score and distressed debt by sector and year, with a total for each year."""
    return sectors.summarize_zones(*_load_z_panel_and_table(COMPANIES, spark, data_dir))


def point_in_time_z(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Z-scores without look-ahead bias, using the market cap as of each year end."""
    return market.compute_point_in_time_z(
        *_load_z_panel_and_table(MARKET_QUOTES, spark, data_dir)
    )


def quote_zone_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every market quote that moved a company into another zone, as a batch backfill of the alert stream."""
    panel, quotes = _load_z_panel_and_table(MARKET_QUOTES, spark, data_dir)
    return market.find_zone_crossings(quotes, panel)


def trailing_quarter_z(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Z-score for every quarter from the company's trailing four quarterly reports."""
    return quarterly.compute_trailing_z(
        quarterly.get_latest_quarterly_reports(
            InputFolder(spark, data_dir).read(QUARTERLY_REPORTS)
        )
    )
