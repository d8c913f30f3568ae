"""Build the datasets for the timeline, heatmap, radar and bar charts. See `stress.distribution` for the histogram."""

import re
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.operators.companies import join_listed_companies
from brinkwatch.operators.composite import CATEGORY_COLUMNS
from brinkwatch.sources.schemas import COMPANY_YEAR_KEY

# Radar chart axis labels, in the same order as CATEGORY_COLUMNS.
RADAR_AXES = ("Altman Z-Score", "Profitability", "Liquidity", "Efficiency")
_LEGEND_COLUMNS = ["company_name", "display_order"]


def z_timeline(z_scores: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each listed company's Z-scores as numbered points, flagging the last one for label placement."""
    ticker_window = "OVER (PARTITION BY ticker ORDER BY year)"
    points_df = z_scores.selectExpr(
        *COMPANY_YEAR_KEY,
        "z_score",
        f"row_number() {ticker_window} AS point_no",
        f"lead(year) {ticker_window} IS NULL AS is_last",
    )
    return join_listed_companies(points_df, companies, *_LEGEND_COLUMNS).selectExpr(
        "ticker", *_LEGEND_COLUMNS, "year", "z_score", "point_no", "is_last"
    )


def collect_axis_values(df: DataFrame, column: str, limit: int = 10_000) -> list:
    """Collect the sorted distinct years or scenarios for a chart axis. Raise ValueError if there are over `limit`."""
    values = sorted(value for (value,) in df.select(column).distinct().take(limit + 1))
    if len(values) > limit:
        raise ValueError(
            f"{column} has more than {limit} distinct values, too many for a chart's axis"
        )
    return values


def _group_probabilities_by_year(
    composite_scores: DataFrame, companies: DataFrame
) -> DataFrame:
    probability_map = F.expr(
        "map_from_entries(collect_list(struct(year, distress_probability))) AS by_year"
    )
    return companies.join(
        composite_scores.groupBy("ticker").agg(probability_map), "ticker", "left"
    )


def build_heatmap_cells(
    composite_scores: DataFrame, companies: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Return one row per listed company and year with its distress probability, or null if unscored."""
    explode_years_expr = (
        f"explode(CAST(array({', '.join(map(str, years))}) AS array<int>)) AS year"
    )
    cells_df = _group_probabilities_by_year(composite_scores, companies).selectExpr(
        "*", explode_years_expr
    )
    return cells_df.selectExpr(
        "ticker", *_LEGEND_COLUMNS, "year", "by_year[year] AS distress_probability"
    )


def build_heatmap_matrix(
    composite_scores: DataFrame, companies: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Return the heatmap in wide format: one row per listed company and one column per year."""
    probabilities_df = _group_probabilities_by_year(composite_scores, companies)
    return probabilities_df.selectExpr(
        "ticker", *_LEGEND_COLUMNS, *(f"by_year[{year}] AS `{year}`" for year in years)
    )


def category_profile(latest_scores: DataFrame) -> DataFrame:
    """Unpivot the category scores into four rows per input row, one for each radar chart axis."""
    axis_structs = ", ".join(
        f"struct('{axis}' AS category, {axis_no} AS axis_no, {score_column} AS score)"
        for axis_no, (axis, score_column) in enumerate(
            zip(RADAR_AXES, CATEGORY_COLUMNS), start=1
        )
    )
    return latest_scores.selectExpr(*COMPANY_YEAR_KEY, f"inline(array({axis_structs}))")


def _get_median_column_names(scenarios: Sequence[str]) -> dict[str, str]:
    """Map unique column names to scenarios: 'Rate Shock' becomes `rate_shock_z`, or `rate_shock_2_z` on a collision."""
    scenario_by_column: dict[str, str] = {}
    for scenario in dict.fromkeys(scenarios):
        prefix = re.sub(r"\W+", "_", scenario.lower())
        candidates = (
            f"{prefix}_z" if suffix == 1 else f"{prefix}_{suffix}_z"
            for suffix in count(1)
        )
        scenario_by_column[
            next(
                name
                for name in candidates
                if name not in scenario_by_column and name != "baseline_z"
            )
        ] = scenario
    return scenario_by_column


def stress_comparison(
    stress_results: DataFrame, companies: DataFrame, scenarios: Sequence[str]
) -> DataFrame:
    """Return each listed company's baseline Z and median Z per scenario, with null for scenarios without results."""
    scenario_by_column = _get_median_column_names(scenarios)
    median_exprs = [
        F.max(F.when(F.col("scenario") == scenario, F.col("median_z"))).alias(column)
        for column, scenario in scenario_by_column.items()
    ]
    pivoted_df = stress_results.groupBy("ticker").agg(
        F.expr("max_by(baseline_z, year) AS baseline_z"), *median_exprs
    )
    return join_listed_companies(pivoted_df, companies, *_LEGEND_COLUMNS).select(
        "ticker", *_LEGEND_COLUMNS, "baseline_z", *scenario_by_column
    )
