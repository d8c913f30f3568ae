"""Deterministic stress tests: what-if shocks, reverse stress testing and historical replay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions import exprs
from brinkwatch.functions.numbers import double
from brinkwatch.operators.companies import with_sector
from brinkwatch.operators.distributed.joins import skew_aware_join, cross_join_cases
from brinkwatch.operators.distributed.picks import get_top_n_per_key
from brinkwatch.operators.stress.draws import SHOCK_VARIABLES, build_mean_shocks
from brinkwatch.operators.stress.shocks import with_terms
from brinkwatch.operators.zscores import BOOK_AMOUNTS, with_z_score
from brinkwatch.parameters import ALTMAN_MODEL, ZModel
from brinkwatch.sources.schemas import COMPANY_YEAR_KEY
from brinkwatch.sources.scratch import materialize

_EXPOSURE_COLUMNS = [
    *COMPANY_YEAR_KEY,
    "z_score AS baseline_z",
    *BOOK_AMOUNTS,
    "market_cap",
]


def compute_shocked_financials(
    latest_df: DataFrame, shocks_df: DataFrame, model: ZModel = ALTMAN_MODEL
) -> DataFrame:
    """Compute each company's stressed amounts, Z-score and zone for each row of a shock table.

    The shock table's other columns, such as `scenario` and `shock_id`, are passed through to identify the rows.
    """
    return _apply_shock(
        cross_join_cases(latest_df.selectExpr(*_EXPOSURE_COLUMNS), shocks_df),
        shocks_df.columns,
        model,
    )


def _apply_shock(
    pairs_df: DataFrame, shock_columns: list[str], model: ZModel
) -> DataFrame:
    label_columns = [
        column
        for column in shock_columns
        if column not in {f"{name}_shock" for name in SHOCK_VARIABLES}
    ]
    stressed_df = pairs_df.selectExpr(
        "* EXCEPT (revenue, ebit, total_assets, working_capital)",
        "revenue * (1 + revenue_shock) AS revenue",
        "ebit * (1 + revenue_shock) * (1 - cost_shock) AS ebit",
        "total_assets * (1 + asset_shock) AS total_assets",
        "working_capital * (1 + revenue_shock) AS working_capital",
    )
    return with_z_score(stressed_df, model).selectExpr(
        "ticker",
        *label_columns,
        "year",
        "baseline_z",
        "revenue AS stressed_revenue",
        "ebit AS stressed_ebit",
        "total_assets AS stressed_assets",
        "working_capital AS stressed_working_capital",
        "z_score AS stressed_z",
        "zone AS stressed_zone",
    )


def compute_breaking_severity(
    latest_df: DataFrame,
    scenarios_df: DataFrame,
    max_shock: float = 0.95,
    model: ZModel = ALTMAN_MODEL,
) -> DataFrame:
    """Find the smallest multiple of a scenario's mean shocks that puts a company in Distress.

    Multiples are considered only until any shock reaches `max_shock`, so stressed assets stay positive. Multiplying
    Z(s) - limit by the stressed assets gives a quadratic in s, whose smallest positive root is the first crossing.
    """
    if not 0 < max_shock < 1:
        raise ValueError("the largest shock must lie between 0 and 1")
    limit = double(model.distress_limit)
    pairs_df = cross_join_cases(
        with_terms(latest_df, model, "ticker", "z_score AS baseline_z"),
        build_mean_shocks(scenarios_df),
    )
    roots_df = pairs_df.selectExpr(
        "*",
        f"baseline_z - {limit} AS constant",
        f"""revenue_shock * (terms[0] + terms[2] + terms[4]) - cost_shock * terms[2]
            + asset_shock * (terms[3] - {limit}) AS linear""",
        "-revenue_shock * cost_shock * terms[2] AS quadratic",
        "linear * linear - 4 * quadratic * constant AS discriminant",
        # Each branch uses the form of the quadratic formula that avoids catastrophic cancellation.
        """CASE WHEN discriminant < 0 THEN NULL
                WHEN linear < 0 THEN 2 * constant / (sqrt(discriminant) - linear)
                WHEN quadratic < 0 THEN (sqrt(discriminant) + linear) / (-2 * quadratic) END AS crossing""",
        f"""crossing * greatest(abs(revenue_shock), abs(cost_shock), abs(asset_shock)) <= {double(max_shock)}
            AS breaks""",
    )
    return roots_df.selectExpr(
        "ticker",
        "scenario",
        "baseline_z",
        "CASE WHEN constant <= 0 THEN 0D WHEN breaks THEN crossing END AS severity",
        "CASE WHEN constant <= 0 THEN 'already_distress' WHEN breaks THEN 'breaks' ELSE 'survives' END AS outcome",
    )


def compute_historical_shocks(
    income_df: DataFrame, balance_df: DataFrame, companies_df: DataFrame
) -> DataFrame:
    """Compute the mean and standard deviation of the shocks implied by year-over-year changes, per sector and year."""
    profitable_df = income_df.where("revenue > 0 AND ebit > 0").join(
        balance_df.where("total_assets > 0"), COMPANY_YEAR_KEY
    )
    window = "OVER (PARTITION BY ticker ORDER BY year)"
    growth_df = profitable_df.selectExpr(
        *COMPANY_YEAR_KEY,
        f"lag(year) {window} AS previous_year",
        *(
            f"{amount} / lag({amount}) {window} AS {amount}_growth"
            for amount in ("revenue", "ebit", "total_assets")
        ),
    )
    shocks_df = growth_df.where("previous_year = year - 1").selectExpr(
        *COMPANY_YEAR_KEY,
        "revenue_growth - 1 AS revenue_shock",
        "1 - ebit_growth / revenue_growth AS cost_shock",
        "total_assets_growth - 1 AS asset_shock",
    )
    stat_exprs = (
        f"{stat}({name}_shock) AS {name}_{stat}"
        for name in SHOCK_VARIABLES
        for stat in ("mean", "std")
    )
    return (
        with_sector(shocks_df, companies_df)
        .groupBy("sector", "year")
        .agg(*exprs("count(*) AS n_pairs", *stat_exprs))
    )


def find_worst_years(sector_years_df: DataFrame) -> DataFrame:
    """Return one shock per sector from `compute_historical_shocks`: that of the year with the largest revenue drop.

    All years on record are considered, and ties go to the earliest. `n_pairs` is the shock's sample size in companies.
    """
    worst_years_df = get_top_n_per_key(
        sector_years_df, ["sector"], "revenue_mean, year", 1, "place"
    )
    shock_exprs = (f"{name}_mean AS {name}_shock" for name in SHOCK_VARIABLES)
    return worst_years_df.selectExpr(
        "sector", "year AS replayed_year", "n_pairs", *shock_exprs
    )


def apply_sector_shocks(
    latest_df: DataFrame,
    companies_df: DataFrame,
    shocks_df: DataFrame,
    model: ZModel = ALTMAN_MODEL,
) -> DataFrame:
    """Like `compute_shocked_financials`, but apply only the single shock of each company's own sector.

    A company whose sector has no shock keeps its row, with nulls in all stressed columns.
    """
    exposures_df = with_sector(latest_df.selectExpr(*_EXPOSURE_COLUMNS), companies_df)
    stressed_df = _apply_shock(
        skew_aware_join(exposures_df, materialize(shocks_df), ["sector"], "left"),
        shocks_df.columns,
        model,
    )
    score_columns = ("stressed_z", "stressed_zone")
    return stressed_df.withColumns(
        {
            name: F.expr(f"IF(stressed_assets IS NULL, NULL, {name})")
            for name in score_columns
        }
    )
