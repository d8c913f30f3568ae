"""Composite score variants with alternative weights and scaling bounds."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions import exprs
from brinkwatch.operators import composite
from brinkwatch.operators.companies import with_sector
from brinkwatch.operators.composite import SCORING_INPUT_COLUMNS
from brinkwatch.operators.distributed.joins import skew_aware_join
from brinkwatch.operators.distributed.ordered import with_group_row_number
from brinkwatch.operators.distributed.quantiles import compute_exact_quantiles
from brinkwatch.operators.reports import TIE_DECIMALS, distress_ranking
from brinkwatch.parameters import CODED_WEIGHTS, WEIGHT_PRESETS, CompositeModel
from brinkwatch.sources.schemas import COMPANY_YEAR_KEY, COMPOSITE_SCORES
from brinkwatch.sources.scratch import materialize


def compare_models(
    metrics: DataFrame, models: Mapping[str, CompositeModel] = WEIGHT_PRESETS
) -> DataFrame:
    """Return each company's latest score, probability, rank and assessment per model, prefixed by the model name."""
    latest_df = composite.get_latest_with_panel_bounds(metrics, "zone")
    ranking_dfs = [
        distress_ranking(
            composite.with_composite_score(latest_df, model), model
        ).selectExpr(
            *COMPANY_YEAR_KEY,
            f"composite_score AS {name}_score",
            f"distress_probability AS {name}_probability",
            f"risk_rank AS {name}_rank",
            f"assessment AS {name}_assessment",
        )
        for name, model in models.items()
    ]
    assessment_columns = ", ".join(f"{name}_assessment" for name in models)
    joined_df = reduce(
        lambda left, right: left.join(right, COMPANY_YEAR_KEY), ranking_dfs
    )
    return joined_df.selectExpr(
        "*",
        f"size(array_distinct(array({assessment_columns}))) > 1 AS assessment_changed",
    )


def compute_winsorized_composite(
    metrics: DataFrame, tail: float = 0.01, model: CompositeModel = CODED_WEIGHTS
) -> DataFrame:
    """Score with each input clipped to its exact `tail` and `1 - tail` quantiles, so outliers do not distort scaling."""
    if not 0 <= tail < 0.5:
        raise ValueError("the clipped tail must be at least 0 and below one half")
    inputs_df = composite.materialize_scoring_inputs(metrics)
    quantiles_df = compute_exact_quantiles(
        composite.unpivot_inputs(inputs_df),
        ["metric"],
        "value",
        {"min": tail, "max": 1 - tail},
    )
    bounds = {
        f"{row.metric}_{bound}": row[bound]
        for row in quantiles_df.collect()
        for bound in ("min", "max")
    }
    clipped_count_expr = " + ".join(
        f"int({name} NOT BETWEEN {name}_min AND {name}_max)"
        for name in SCORING_INPUT_COLUMNS
    )
    clipped_df = composite.with_bounds(inputs_df, bounds).selectExpr(
        *COMPANY_YEAR_KEY,
        *composite.BOUNDS,
        f"{clipped_count_expr} AS n_clipped",
        *(
            f"least(greatest({name}, {name}_min), {name}_max) AS {name}"
            for name in SCORING_INPUT_COLUMNS
        ),
    )
    return composite.with_composite_score(clipped_df, model).selectExpr(
        *COMPOSITE_SCORES.columns, "n_clipped"
    )


def sector_relative_scores(
    metrics: DataFrame, companies: DataFrame, model: CompositeModel = CODED_WEIGHTS
) -> DataFrame:
    """Score and rank each company-year within its sector and year, and include its panel-wide probability."""
    peer_keys = ["sector", "year"]
    inputs_df = composite.materialize_scoring_inputs(
        with_sector(metrics, companies), "sector"
    )
    peer_bounds_df = materialize(
        inputs_df.groupBy(*peer_keys).agg(*exprs(*composite.BOUND_AGGREGATES))
    )
    panel_scores_df = composite.with_composite_score(
        composite.with_bounds(inputs_df, composite.merge_group_bounds(peer_bounds_df)),
        model,
    )
    panel_scores_df = panel_scores_df.selectExpr(
        *inputs_df.columns, "distress_probability AS panel_probability"
    )
    sector_scores_df = composite.with_composite_score(
        skew_aware_join(panel_scores_df, peer_bounds_df, peer_keys), model
    ).selectExpr(
        "ticker",
        *peer_keys,
        "composite_score AS sector_score",
        "distress_probability AS sector_probability",
        "panel_probability",
        f"round(distress_probability, {TIE_DECIMALS}) AS compared",
    )
    ranked_df = with_group_row_number(
        sector_scores_df,
        peer_keys,
        [F.desc("compared"), "ticker"],
        "sector_rank",
        size="n_peers",
    )
    return ranked_df.selectExpr(
        *COMPANY_YEAR_KEY,
        "sector",
        "n_peers",
        "sector_score",
        "sector_probability",
        "sector_rank",
        "panel_probability",
    )
