"""The Altman Z-score: five balance-sheet ratios, their weighted sum and its zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions.numbers import double, safe_divide, fill_zero
from brinkwatch.functions.scores import weighted_sum, zone
from brinkwatch.operators.companies import inner_join_company_years
from brinkwatch.operators.distributed.picks import get_latest_per_company
from brinkwatch.parameters import ALTMAN_MODEL, ZModel
from brinkwatch.sources.inputs import Statements
from brinkwatch.sources.schemas import COMPANY_YEAR_KEY, Z_SCORES

# Numerator and denominator of each ratio.
RATIOS = {
    "x1": ("working_capital", "total_assets"),
    "x2": ("retained_earnings", "total_assets"),
    "x3": ("ebit", "total_assets"),
    "x4": ("market_cap", "total_liabilities"),
    "x5": ("revenue", "total_assets"),
}
# Input columns for the ratios, other than market cap.
BOOK_AMOUNTS = [
    "working_capital",
    "retained_earnings",
    "ebit",
    "revenue",
    "total_assets",
    "total_liabilities",
]
IS_SCORABLE = "total_assets > 0"
_ZONE_ARRAY_EXPR = "array('Distress', 'Grey', 'Safe')"


def build_z_inputs(
    statements: Statements, *extra_dfs: DataFrame, buckets: int | None = None
) -> DataFrame:
    """Return company-years with an income statement, positive assets, market data and a row in each of `extra_dfs`.

    A null market cap is treated as 0.
    """
    market_df = statements.market.selectExpr(
        *COMPANY_YEAR_KEY, f"{fill_zero('market_cap')} AS market_cap"
    )
    return inner_join_company_years(
        statements.income,
        statements.balance.where(IS_SCORABLE),
        market_df,
        *extra_dfs,
        buckets=buckets,
    )


def with_z_score(amounts_df: DataFrame, model: ZModel = ALTMAN_MODEL) -> DataFrame:
    """Add `x1` to `x5`, `z_score` and `zone` to any DataFrame that has the book amounts and a `market_cap`."""
    return amounts_df.selectExpr(
        "*",
        *(f"{safe_divide(*operands)} AS {name}" for name, operands in RATIOS.items()),
        f"{weighted_sum(model.coefficients, RATIOS)} AS z_score",
        f"{zone('z_score', model)} AS zone",
    )


def build_z_panel(statements: Statements, model: ZModel = ALTMAN_MODEL) -> DataFrame:
    """Return every scorable company-year with its amounts, ratios, Z-score and zone."""
    return with_z_score(build_z_inputs(statements), model)


def z_scores(
    statements: Statements, model: ZModel = ALTMAN_MODEL, buckets: int | None = None
) -> DataFrame:
    """Compute the `z_scores` table. Statements that need a shuffle are repartitioned directly into `buckets` buckets."""
    return with_z_score(build_z_inputs(statements, buckets=buckets), model).selectExpr(
        *Z_SCORES.columns
    )


def join_stored_scores(
    scores_df: DataFrame, *other_dfs: DataFrame, without: DataFrame | None = None
) -> DataFrame:
    """Inner join stored scores to other tables by company-year. `zone` is integer-encoded meanwhile to avoid a sort."""
    if "zone" not in scores_df.columns:
        return inner_join_company_years(scores_df, *other_dfs, without=without)
    encoded_df = scores_df.withColumn(
        "zone", F.expr(f"int(array_position({_ZONE_ARRAY_EXPR}, zone))")
    )
    return inner_join_company_years(encoded_df, *other_dfs, without=without).withColumn(
        "zone", F.expr(f"get({_ZONE_ARRAY_EXPR}, zone - 1)")
    )


def filter_scorable(
    scores_df: DataFrame, statements: Statements, *extra_dfs: DataFrame
) -> DataFrame:
    """Drop stored scores whose company-year no longer has positive assets. Upserts leave these stale rows behind."""
    return join_stored_scores(
        scores_df,
        *extra_dfs,
        statements.balance.where(IS_SCORABLE).selectExpr(*COMPANY_YEAR_KEY),
    )


def compute_zone_exit_targets(
    panel_df: DataFrame, model: ZModel = ALTMAN_MODEL
) -> DataFrame:
    """For each company outside the Safe zone, compute the change in any one amount that reaches the next threshold."""
    w1, w2, w3, w4, w5 = map(double, model.coefficients)
    at_risk_df = get_latest_per_company(panel_df).where("zone != 'Safe'")
    target_expr = f"IF(zone = 'Distress', {double(model.distress_limit)}, {double(model.safe_limit)})"
    return at_risk_df.selectExpr(
        "*", f"{target_expr} AS target_z", "target_z - z_score AS gap"
    ).selectExpr(
        *COMPANY_YEAR_KEY,
        "z_score",
        "zone",
        "target_z",
        f"try_divide(gap * total_assets, {w1}) AS extra_working_capital",
        f"try_divide(gap * total_assets, {w2}) AS extra_retained_earnings",
        f"try_divide(gap * total_assets, {w3}) AS extra_ebit",
        f"try_divide(gap * total_assets, {w5}) AS extra_revenue",
        f"IF(total_liabilities > 0, try_divide(gap * total_liabilities, {w4}), NULL) AS extra_market_cap",
        f"""IF(total_liabilities > 0 AND {w4} * x4 > 0, total_liabilities * gap / (gap + {w4} * x4), NULL)
            AS liabilities_cut""",
    )
