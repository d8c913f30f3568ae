"""Credit losses under stress, and each company's contribution to the portfolio's tail losses."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions import exprs
from brinkwatch.functions.numbers import double
from brinkwatch.operators.distributed.ordered import with_group_row_number
from brinkwatch.operators.stress.outcomes import (
    PAIR_KEY,
    probability_extra_exprs,
    compute_stressed_probabilities,
)
from brinkwatch.operators.stress.shocks import (
    ScenarioBlock,
    Shocks,
    extract_extras,
    with_terms,
)
from brinkwatch.parameters import (
    ALTMAN_MODEL,
    CODED_WEIGHTS,
    RECOVERY_RATE,
    CompositeModel,
    ZModel,
)
from brinkwatch.sources.scratch import materialize

# Maps each metric to N. The metric is the mean loss over the portfolio's worst ceil(n_shocks / N) shocks.
MEAN_LOSSES = {"expected_loss": 1, "tail5_loss": 20, "tail1_loss": 100}


def _compute_losses(terms: np.ndarray, scenario: ScenarioBlock) -> np.ndarray:
    return (
        compute_stressed_probabilities(terms, scenario.factors)
        * extract_extras(terms)[-1][:, None]
    )


def _sum_losses_per_shock(terms: np.ndarray, scenario: ScenarioBlock) -> np.ndarray:
    return _compute_losses(terms, scenario).sum(axis=0, keepdims=True)


def _compute_mean_loss_contributions(
    terms: np.ndarray, scenario: ScenarioBlock
) -> np.ndarray:
    """Return this block's contribution to each mean loss. Shock IDs must be one-based severity ranks."""
    losses = _compute_losses(terms, scenario)
    tail_sizes = [math.ceil(scenario.size / one_in) for one_in in MEAN_LOSSES.values()]
    end_indices = np.searchsorted(scenario.ids, tail_sizes, "right")
    return np.column_stack(
        [
            losses[:, :end].sum(axis=1) / tail_size
            for end, tail_size in zip(end_indices, tail_sizes)
        ]
    )


def credit_losses(
    latest: DataFrame,
    shocks: Shocks,
    recovery_rate: float = RECOVERY_RATE,
    z_model: ZModel = ALTMAN_MODEL,
    model: CompositeModel = CODED_WEIGHTS,
) -> DataFrame:
    """Compute exposure, baseline loss, expected loss and portfolio tail loss contributions per company and scenario.

    Exposure is total liabilities, floored at zero. The loss under a shock is exposure times (1 - `recovery_rate`) times
    the stressed distress probability. The first pass ranks shocks by total portfolio loss, breaking ties by shock ID.
    The second averages each company's loss over the worst shocks, so company losses sum to the portfolio's.
    """
    exposure_expr = "greatest(total_liabilities, 0D)"
    loss_per_percent_expr = f"{exposure_expr} * {double(1 - recovery_rate)} / 100D"
    output_exprs = [
        "ticker",
        f"{exposure_expr} AS exposure",
        f"{loss_per_percent_expr} * distress_probability AS baseline_loss",
    ]
    terms_df = with_terms(
        latest,
        z_model,
        *output_exprs,
        **probability_extra_exprs(model),
        loss_per_percent=loss_per_percent_expr,
    )

    totals_df = materialize(shocks.totals(terms_df, ["loss"], _sum_losses_per_shock))
    ranks_df = with_group_row_number(
        totals_df, ["scenario"], [F.desc("loss"), "shock_id"], "severity"
    )
    ranked_shocks_df = shocks.rows.join(ranks_df, ["scenario", "shock_id"]).withColumn(
        "shock_id", F.col("severity")
    )
    summaries_df = Shocks(ranked_shocks_df, shocks.block_shocks).reduce(
        terms_df, _compute_mean_loss_contributions, ["sum"] * len(MEAN_LOSSES)
    )
    mean_loss_exprs = (f"summary[{i}] AS {name}" for i, name in enumerate(MEAN_LOSSES))
    return summaries_df.selectExpr(
        *PAIR_KEY, "exposure", "baseline_loss", *mean_loss_exprs
    )


def portfolio_losses(losses: DataFrame) -> DataFrame:
    """Sum the output of `credit_losses` per scenario."""
    sum_exprs = (
        f"sum({name}) AS {name}" for name in ("exposure", "baseline_loss", *MEAN_LOSSES)
    )
    return losses.groupBy("scenario").agg(*exprs("count(*) AS n_companies", *sum_exprs))
