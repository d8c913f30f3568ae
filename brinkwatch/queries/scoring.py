"""Queries for composite scores and distress probabilities."""

from pyspark.sql import DataFrame, SparkSession

from brinkwatch.operators import charts, composite, composite_variants, reports, sectors
from brinkwatch.plans.job import Job
from brinkwatch.sources.inputs import InputFolder
from brinkwatch.sources.schemas import COMPANIES, COMPANY_YEAR_KEY
from brinkwatch.sources.warehouse import Replace


def _load_metric_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return composite.build_metric_panel(InputFolder(spark, data_dir).statements())


def _read_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputFolder(spark, data_dir).read(COMPANIES)


def extended_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company-year's profitability, liquidity and efficiency ratios with their underlying amounts."""
    amount_cols = [
        "revenue",
        "net_income",
        "total_assets",
        "total_liabilities",
        "shareholders_equity",
        "free_cash_flow",
    ]
    return _load_metric_panel(spark, data_dir).selectExpr(
        *COMPANY_YEAR_KEY, *composite.METRICS, *amount_cols, "z_score", "zone"
    )


def scaling_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min-max scaling bounds of each composite score input and the companies that set them."""
    return composite.summarize_scaling_bounds(_load_metric_panel(spark, data_dir))


def scaled_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company-year's seven inputs scaled to 0-100, to help explain low category scores."""
    return composite.scaled_inputs(_load_metric_panel(spark, data_dir))


def composite_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category scores, composite score and distress probability for all listed companies, in list order."""
    return reports.composite_report(
        composite.build_composite_panel(_load_metric_panel(spark, data_dir)),
        _read_companies(spark, data_dir),
    )


def distress_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all companies by their latest year's distress probability and assign a risk label."""
    return reports.distress_ranking(
        composite.compute_latest_scores(_load_metric_panel(spark, data_dir), "zone")
    )


def latest_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stress test baseline: amounts and scores for each company's latest fully scored year."""
    amount_cols = [
        "revenue",
        "ebit",
        "net_income",
        "total_assets",
        "total_liabilities",
        "working_capital",
        "retained_earnings",
        "shareholders_equity",
        "current_assets",
        "current_liabilities",
        "market_cap",
    ]
    latest_df = composite.compute_latest_scores(
        _load_metric_panel(spark, data_dir), *amount_cols, "zone"
    )
    return latest_df.selectExpr(
        *COMPANY_YEAR_KEY,
        *amount_cols,
        "z_score",
        "zone",
        "composite_score",
        "distress_probability"
    )


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four category scores for each company's latest year, in long format."""
    return charts.category_profile(
        composite.compute_latest_scores(_load_metric_panel(spark, data_dir))
    )


def distress_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write distress probability per listed company and year in long and wide format, and return the long table."""
    job = Job.trial(spark, data_dir)
    scores_df = composite.build_composite_panel(
        composite.build_metric_panel(job.statements())
    )
    years = charts.collect_axis_values(scores_df, "year")
    job.warehouse.commit(
        [
            Replace(
                "distress_heatmap",
                charts.build_heatmap_cells(scores_df, job.companies(), years),
            ),
            Replace(
                "distress_heatmap_wide",
                charts.build_heatmap_matrix(scores_df, job.companies(), years),
            ),
        ]
    )
    return job.warehouse.read("distress_heatmap")


def distress_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the heatmap to one row per listed company and one probability column per year."""
    scores_df = composite.build_composite_panel(_load_metric_panel(spark, data_dir))
    return charts.build_heatmap_matrix(
        scores_df,
        _read_companies(spark, data_dir),
        charts.collect_axis_values(scores_df, "year"),
    )


def weight_preset_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores, ranks and risk labels under the 'coded' and 'documented' weight presets."""
    return composite_variants.compare_models(_load_metric_panel(spark, data_dir))


def outlier_proof_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute composite scores with each input winsorized at its 1st and 99th percentiles."""
    return composite_variants.compute_winsorized_composite(
        _load_metric_panel(spark, data_dir)
    )


def sector_relative_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank each company-year within its sector and year."""
    return composite_variants.sector_relative_scores(
        _load_metric_panel(spark, data_dir), _read_companies(spark, data_dir)
    )


def approx_ratio_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the Z-score and each ratio per sector and year."""
    return sectors.compute_ratio_benchmarks(
        _load_metric_panel(spark, data_dir), _read_companies(spark, data_dir)
    )
