"""Backtest stress scenarios by comparing stressed quantiles with the following year's actual Z-scores."""

from pyspark.sql import DataFrame

from brinkwatch.functions import exprs
from brinkwatch.functions.numbers import double
from brinkwatch.operators.stress.outcomes import (
    REPORTED_QUANTILES,
    compute_stressed_quantiles,
)
from brinkwatch.operators.stress.shocks import Shocks, with_terms
from brinkwatch.parameters import ALTMAN_MODEL, ZModel

# Without a tolerance, floating-point error could count as a breach for a company that no shock affects.
_TOLERANCE = 1e-9


def backtest_stress_quantiles(
    z_scores: DataFrame, shocks: Shocks, model: ZModel = ALTMAN_MODEL
) -> DataFrame:
    """Per scenario and year, count companies whose next-year Z fell below their stressed median and tail quantiles.

    Each company-year with data for the next calendar year is stressed using its own financials. `n_new_distress`
    counts those that then entered Distress, and `n_unforeseen` the subset whose 1st percentile was outside Distress.
    """
    window_clause = "OVER (PARTITION BY ticker ORDER BY year)"
    year_pairs_df = z_scores.selectExpr(
        "*",
        f"IF(lead(year) {window_clause} = year + 1L, lead(z_score) {window_clause}, NULL) AS real_z",
    ).where("real_z IS NOT NULL")
    distress_limit = double(model.distress_limit)
    enters_distress_expr = (
        f"real_z <= {distress_limit} AND z_score > {distress_limit} AS falls"
    )
    terms_df = with_terms(
        year_pairs_df, model, "ticker", "year", "real_z", enters_distress_expr
    )
    breach_count_exprs = (
        f"count_if({quantile} - real_z > {double(_TOLERANCE)}) AS n_below_{quantile.removesuffix('_z')}"
        for quantile in REPORTED_QUANTILES
    )
    by_scenario_year = compute_stressed_quantiles(
        terms_df, shocks, REPORTED_QUANTILES
    ).groupBy("scenario", "year")
    return by_scenario_year.agg(
        *exprs(
            "count(*) AS n_pairs",
            *breach_count_exprs,
            "count_if(falls) AS n_new_distress",
            f"count_if(falls AND p1_z > {distress_limit}) AS n_unforeseen",
        )
    )
