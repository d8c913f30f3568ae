"""Stress test queries on each company's latest year, using the input folder's scenarios or supplied shocks."""

from pyspark.sql import DataFrame, SparkSession

from brinkwatch.operators import charts, composite, zscores
from brinkwatch.operators.companies import join_listed_companies, filter_by_values
from brinkwatch.operators.distributed.picks import get_latest_per_company
from brinkwatch.operators.stress import (
    backtest,
    distribution,
    draws,
    outcomes,
    portfolio,
    vulnerability,
    what_if,
)
from brinkwatch.operators.stress.shocks import Shocks
from brinkwatch.parameters import DEFAULT_SETTINGS, Simulation
from brinkwatch.sources.inputs import InputFolder
from brinkwatch.sources.schemas import (
    BALANCE_SHEET,
    COMPANIES,
    INCOME_STATEMENT,
    SCENARIOS,
    SUPPLIED_SHOCKS,
)

_EXTREME_TAIL_SIMULATION = Simulation(draws=50_000)
_EXTREME_TAIL_SHOCKS_PER_BLOCK = 25_000


def _load_latest_scores(inputs: InputFolder, *amounts: str) -> DataFrame:
    return composite.compute_latest_scores(
        composite.build_metric_panel(inputs.statements()), *amounts
    )


def _read_supplied_shocks(inputs: InputFolder) -> Shocks:
    return Shocks(inputs.read(SUPPLIED_SHOCKS))


def _compute_supplied_shock_results(inputs: InputFolder) -> DataFrame:
    return outcomes.stress_results(
        _load_latest_scores(inputs), _read_supplied_shocks(inputs)
    )


def _load_histogram_inputs(inputs: InputFolder) -> tuple[DataFrame, Shocks]:
    """Return each listed company's latest Z-scored year and the supplied shocks for the histogram scenario."""
    latest_df = join_listed_companies(
        get_latest_per_company(zscores.z_scores(inputs.statements())),
        inputs.read(COMPANIES),
    )
    return latest_df, Shocks(
        filter_by_values(
            inputs.read(SUPPLIED_SHOCKS), scenario=DEFAULT_SETTINGS.histogram_scenario
        )
    )


def shock_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random shocks used by a stress run, which are reproducible so the run can be audited."""
    shocks_df = draws.normal_draws(InputFolder(spark, data_dir).read(SCENARIOS))
    return shocks_df.selectExpr(
        "scenario",
        "int(shock_id) AS sim_id",
        "revenue_shock",
        "cost_shock",
        "asset_shock",
    )


def mean_shock_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's stressed amounts and Z-score under each scenario's mean shocks."""
    inputs = InputFolder(spark, data_dir)
    latest_df = _load_latest_scores(inputs, *zscores.BOOK_AMOUNTS, "market_cap")
    return what_if.compute_shocked_financials(
        latest_df, draws.build_mean_shocks(inputs.read(SCENARIOS))
    )


def reverse_stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the severity at which each scenario moves a company into the Distress zone."""
    inputs = InputFolder(spark, data_dir)
    return what_if.compute_breaking_severity(
        _load_latest_scores(inputs), inputs.read(SCENARIOS)
    )


def historical_shock_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate historical revenue, cost and asset shocks per sector and year."""
    inputs = InputFolder(spark, data_dir)
    return what_if.compute_historical_shocks(
        *map(inputs.read, (INCOME_STATEMENT, BALANCE_SHEET, COMPANIES))
    )


def worst_year_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the shocks from each sector's worst historical year to its companies' latest financials."""
    inputs = InputFolder(spark, data_dir)
    shocks_df = what_if.find_worst_years(historical_shock_estimates(spark, data_dir))
    return what_if.apply_sector_shocks(
        get_latest_per_company(zscores.build_z_panel(inputs.statements())),
        inputs.read(COMPANIES),
        shocks_df,
    )


def correlated_stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail Z-scores under correlated, fat-tailed shocks."""
    inputs = InputFolder(spark, data_dir)
    return outcomes.stress_results(
        _load_latest_scores(inputs),
        Shocks(draws.fat_tailed_draws(inputs.read(SCENARIOS))),
    )


def independent_draw_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail Z-scores from 10,000 independent random shocks per company and scenario."""
    inputs = InputFolder(spark, data_dir)
    return outcomes.compute_independent_stress_results(
        _load_latest_scores(inputs), inputs.read(SCENARIOS)
    )


def stress_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of the Distress zone per company and scenario, adding draws only where not converged."""
    inputs = InputFolder(spark, data_dir)
    return outcomes.distress_share_until_stable(
        _load_latest_scores(inputs), Shocks(draws.normal_draws(inputs.read(SCENARIOS)))
    )


def supplied_shock_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's exact median and tail Z-scores under the supplied shocks."""
    return _compute_supplied_shock_results(InputFolder(spark, data_dir))


def scenario_vulnerability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all companies by Z-score decline within each scenario."""
    inputs = InputFolder(spark, data_dir)
    return vulnerability.scenario_vulnerability(
        _compute_supplied_shock_results(inputs), inputs.read(SCENARIOS)
    )


def overall_vulnerability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each company's Z-score change across scenarios and flag the most vulnerable company."""
    return vulnerability.overall_vulnerability(
        _compute_supplied_shock_results(InputFolder(spark, data_dir))
    )


def most_vulnerable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company with the largest average Z-score decline."""
    avg_z_change_df = vulnerability.compute_average_z_change(
        _compute_supplied_shock_results(InputFolder(spark, data_dir))
    )
    return vulnerability.most_vulnerable(avg_z_change_df)


def stress_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listed company's baseline Z-score with its median stressed Z-score in each scenario."""
    inputs = InputFolder(spark, data_dir)
    return charts.stress_comparison(
        _compute_supplied_shock_results(inputs),
        inputs.read(COMPANIES),
        DEFAULT_SETTINGS.compared_scenarios,
    )


def stress_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 50-bin histogram of each listed company's stressed Z-scores in the recession scenario."""
    return distribution.histogram(
        *_load_histogram_inputs(InputFolder(spark, data_dir))
    ).drop("scenario")


def stress_range_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones that overlap each listed company's range of outcomes in the recession scenario."""
    return distribution.range_bands(
        *_load_histogram_inputs(InputFolder(spark, data_dir))
    ).drop("scenario")


def stress_tail_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's probability of ending in each zone and its mean Z-score in the worst 5% of outcomes."""
    inputs = InputFolder(spark, data_dir)
    return outcomes.tail_risk(
        _load_latest_scores(inputs), _read_supplied_shocks(inputs)
    )


def stressed_distress_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected and worst-case distress probability and the risk label per company and scenario."""
    inputs = InputFolder(spark, data_dir)
    return outcomes.stressed_probability(
        _load_latest_scores(inputs), _read_supplied_shocks(inputs)
    )


def portfolio_distress_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of distressed company counts and debt when each shock applies to all companies."""
    inputs = InputFolder(spark, data_dir)
    return portfolio.distress_distribution(
        _load_latest_scores(inputs, "total_liabilities"), _read_supplied_shocks(inputs)
    )


def approx_sector_stress_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail Z-scores per sector and scenario, pooled over companies and shocks."""
    inputs = InputFolder(spark, data_dir)
    return portfolio.compute_sector_quantiles(
        _load_latest_scores(inputs),
        inputs.read(COMPANIES),
        _read_supplied_shocks(inputs),
    )


def stress_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest how often actual next-year Z-scores fell below the stressed median and tails, per scenario and year."""
    inputs = InputFolder(spark, data_dir)
    return backtest.backtest_stress_quantiles(
        zscores.z_scores(inputs.statements()), _read_supplied_shocks(inputs)
    )


def extreme_tail_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's exact 1-in-200 and 1-in-1,000 Z-scores from 50,000 draws distributed across tasks."""
    inputs = InputFolder(spark, data_dir)
    shocks = Shocks(
        draws.normal_draws(inputs.read(SCENARIOS), _EXTREME_TAIL_SIMULATION),
        _EXTREME_TAIL_SHOCKS_PER_BLOCK,
    )
    return outcomes.compute_extreme_tails(_load_latest_scores(inputs), shocks)
