"""Composite health score: the Z-score and six ratios, min-max scaled to 0-100, weighted and mapped to a probability.

Scaling bounds span all companies and years, so one new extreme value changes every score. Filter for display only
after scoring. Signs are preserved: negative equity gives a negative debt-to-equity ratio, which scores as the best
leverage.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from brinkwatch.functions import exprs
from brinkwatch.functions.numbers import double, safe_divide, min_max_scale
from brinkwatch.functions.scores import distress_probability, weighted_sum
from brinkwatch.operators.zscores import (
    RATIOS,
    IS_SCORABLE,
    join_stored_scores,
    with_z_score,
    build_z_inputs,
)
from brinkwatch.parameters import ALTMAN_MODEL, CODED_WEIGHTS, CompositeModel, ZModel
from brinkwatch.sources.inputs import Statements
from brinkwatch.sources.schemas import COMPANY_YEAR_KEY
from brinkwatch.sources.scratch import materialize

# Numerator and denominator of each ratio.
METRICS = {
    "net_profit_margin": ("net_income", "revenue"),
    "return_on_assets": ("net_income", "total_assets"),
    "current_ratio": ("current_assets", "current_liabilities"),
    "fcf_margin": ("free_cash_flow", "revenue"),
    "asset_turnover": ("revenue", "total_assets"),
    "debt_to_equity": ("total_liabilities", "shareholders_equity"),
}
SCORING_INPUT_COLUMNS = ["z_score", *METRICS]
CATEGORY_COLUMNS = [
    "altman_score",
    "profitability_score",
    "liquidity_score",
    "efficiency_score",
]
# Maps each scaling bound column to its aggregate function and input column.
BOUNDS = {
    f"{name}_{agg}": (agg, name)
    for name in SCORING_INPUT_COLUMNS
    for agg in ("min", "max")
}
BOUND_AGGREGATES = [
    f"{agg}({name}) AS {bound}" for bound, (agg, name) in BOUNDS.items()
]
MERGE_BOUND_AGGREGATES = [
    f"{agg}({bound}) AS {bound}" for bound, (agg, _) in BOUNDS.items()
]


def with_metrics(amounts_df: DataFrame) -> DataFrame:
    """Add the six ratios to rows that contain the amounts from all statements."""
    return amounts_df.selectExpr(
        "*",
        *(f"{safe_divide(*operands)} AS {name}" for name, operands in METRICS.items()),
    )


def _select_free_cash_flow(statements: Statements) -> DataFrame:
    return statements.cash_flow.selectExpr(*COMPANY_YEAR_KEY, "free_cash_flow")


def build_metric_panel(
    statements: Statements, model: ZModel = ALTMAN_MODEL
) -> DataFrame:
    """Return the amounts and six ratios for every company-year with a Z-score and a matching cash flow statement."""
    return with_metrics(
        with_z_score(
            build_z_inputs(statements, _select_free_cash_flow(statements)), model
        )
    )


def build_metric_panel_from_stored(
    statements: Statements, z_scores: DataFrame, without: DataFrame | None = None
) -> DataFrame:
    """Like `build_metric_panel`, but reuse stored Z-scores and exclude the company-years in `without`."""
    statement_dfs = (
        statements.income,
        statements.balance.where(IS_SCORABLE),
        _select_free_cash_flow(statements),
    )
    return with_metrics(join_stored_scores(z_scores, *statement_dfs, without=without))


def unpivot_inputs(metrics: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the seven scoring inputs into `metric` and `value` columns."""
    metric_structs = ", ".join(
        f"struct('{name}' AS metric, {name} AS value)" for name in SCORING_INPUT_COLUMNS
    )
    return metrics.selectExpr(*id_columns, f"inline(array({metric_structs}))")


def with_bounds(df: DataFrame, bounds: Mapping[str, float | None]) -> DataFrame:
    """Add the scaling bounds as literal columns, so the optimizer can constant-fold them into the formulas."""
    return df.selectExpr(
        "*", *(f"{double(bounds.get(bound))} AS {bound}" for bound in BOUNDS)
    )


def _scaled_input_expr(name: str) -> str:
    return min_max_scale(
        name, f"{name}_min", f"{name}_max", higher_is_better=name != "debt_to_equity"
    )


def with_composite_score(
    df: DataFrame, model: CompositeModel = CODED_WEIGHTS
) -> DataFrame:
    """Add the category scores, composite score and distress probability. Requires the input and bound columns."""
    profitability = weighted_sum(
        (0.5, 0.5), map(_scaled_input_expr, ("net_profit_margin", "return_on_assets"))
    )
    liquidity = weighted_sum(
        (0.5, 0.5), map(_scaled_input_expr, ("current_ratio", "fcf_margin"))
    )
    efficiency_weights = (model.turnover_weight, model.leverage_weight)
    efficiency = weighted_sum(
        efficiency_weights,
        map(_scaled_input_expr, ("asset_turnover", "debt_to_equity")),
    )
    return df.selectExpr(
        "*",
        f"{_scaled_input_expr('z_score')} AS altman_score",
        f"{profitability} AS profitability_score",
        f"{liquidity} AS liquidity_score",
        f"{efficiency} AS efficiency_score",
        f"{weighted_sum(model.weights, CATEGORY_COLUMNS)} AS composite_score",
        f"{distress_probability('composite_score', model)} AS distress_probability",
    )


def materialize_scoring_inputs(metrics: DataFrame, *extra_columns: str) -> DataFrame:
    """Materialize the columns that scoring reads more than once, so the upstream joins run only once."""
    return materialize(
        metrics.selectExpr(*COMPANY_YEAR_KEY, *SCORING_INPUT_COLUMNS, *extra_columns)
    )


def compute_panel_bounds(inputs_df: DataFrame) -> dict[str, float | None]:
    """Return the minimum and maximum of each scoring input over all rows."""
    return inputs_df.selectExpr(*BOUND_AGGREGATES).first().asDict()


def with_panel_bounds(inputs_df: DataFrame) -> DataFrame:
    """Add scaling bounds computed from the same DataFrame by `compute_panel_bounds`."""
    return with_bounds(inputs_df, compute_panel_bounds(inputs_df))


def scaled_inputs(metrics: DataFrame) -> DataFrame:
    """Scale each company-year's inputs from 0 (worst) to 100 using panel-wide bounds, without weighting them."""
    return with_panel_bounds(materialize_scoring_inputs(metrics)).selectExpr(
        *COMPANY_YEAR_KEY,
        *(
            f"{_scaled_input_expr(name)} AS scaled_{name}"
            for name in SCORING_INPUT_COLUMNS
        ),
    )


def build_composite_panel(
    metrics: DataFrame, model: CompositeModel = CODED_WEIGHTS
) -> DataFrame:
    """Return every company-year with its zone, inputs, category scores, composite score and distress probability."""
    return with_composite_score(
        with_panel_bounds(materialize_scoring_inputs(metrics, "zone")), model
    )


def merge_group_bounds(group_bounds: DataFrame) -> dict[str, float | None]:
    """Merge per-group scaling bounds into panel-wide bounds."""
    return group_bounds.selectExpr(*MERGE_BOUND_AGGREGATES).first().asDict()


def get_latest_with_panel_bounds(metrics: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each company's latest ratios, Z-score and `extra_columns`, with the panel-wide bounds.

    A single aggregation computes each company's latest row and bounds, so only one row per company is materialized.
    """
    columns = ["year", *RATIOS, *SCORING_INPUT_COLUMNS, *extra_columns]
    latest_exprs = (f"max_by({column}, year) AS {column}" for column in columns)
    per_company_df = materialize(
        metrics.groupBy("ticker").agg(*exprs(*latest_exprs, *BOUND_AGGREGATES))
    )
    return with_bounds(
        per_company_df.selectExpr("ticker", *columns),
        merge_group_bounds(per_company_df),
    )


def compute_latest_scores(
    metrics: DataFrame, *extra_columns: str, model: CompositeModel = CODED_WEIGHTS
) -> DataFrame:
    """Score each company's latest row against the panel-wide bounds, keeping `extra_columns`."""
    return with_composite_score(
        get_latest_with_panel_bounds(metrics, *extra_columns), model
    )


def summarize_scaling_bounds(metrics: DataFrame) -> DataFrame:
    """Return each input's minimum and maximum with their company-years. Ties go to the lowest ticker, then year."""
    extremes_df = metrics.selectExpr(
        *(
            f"min(struct({name} AS value, ticker, year)) AS least_{name}"
            for name in SCORING_INPUT_COLUMNS
        ),
        *(
            f"min(struct(-{name} AS negated, ticker, year)) AS greatest_{name}"
            for name in SCORING_INPUT_COLUMNS
        ),
    )
    stack_args = ", ".join(
        f"'{name}', least_{name}, greatest_{name}" for name in SCORING_INPUT_COLUMNS
    )
    unpivoted_df = extremes_df.selectExpr(
        f"stack({len(SCORING_INPUT_COLUMNS)}, {stack_args}) AS (metric, low, high)"
    )
    return unpivoted_df.where("low IS NOT NULL").selectExpr(
        "metric",
        "low.value AS min_value",
        "low.ticker AS min_ticker",
        "low.year AS min_year",
        "-high.negated AS max_value",
        "high.ticker AS max_ticker",
        "high.year AS max_year",
    )
