"""Summary statistics of stressed Z-scores per company and scenario.

`latest` has one row per company with `x1` to `x5` and its scores, as returned by `composite.compute_latest_scores`.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from brinkwatch.functions.numbers import double, safe_divide
from brinkwatch.functions.scores import assessment, zone
from brinkwatch.operators.distributed.joins import cross_join_cases
from brinkwatch.operators.distributed.ordered import with_group_row_number
from brinkwatch.operators.stress.draws import (
    MOMENT_COLUMNS,
    generate_independent_draws,
    with_pair_key,
)
from brinkwatch.operators.stress.selection import compute_order_statistics
from brinkwatch.operators.stress.shocks import (
    ScenarioBlock,
    Shocks,
    extract_extras,
    compute_shock_factors,
    stressed_z,
    extract_terms,
    with_terms,
)
from brinkwatch.parameters import (
    ALTMAN_MODEL,
    CODED_WEIGHTS,
    DEFAULT_SIMULATION,
    CompositeModel,
    Simulation,
    ZModel,
)
from brinkwatch.session import estimate_num_partitions
from brinkwatch.sources.schemas import STRESS_RESULTS
from brinkwatch.sources.scratch import materialize_with_count

PAIR_KEY = ["ticker", "scenario"]
REPORTED_QUANTILES = {"median_z": 0.5, "p5_z": 0.05, "p1_z": 0.01}
EXTREME_QUANTILES = {"one_in_200_z": 0.005, "one_in_1000_z": 0.001}
# When sizing partitions, this many draws generated inside a task count as one input row.
_DRAWS_PER_ROW = 50


def _unpack_summary(summaries_df: DataFrame, *names: str) -> DataFrame:
    return summaries_df.selectExpr(
        "* EXCEPT (summary)",
        *(f"summary[{i}] AS {name}" for i, name in enumerate(names)),
    )


def _compute_quantiles(
    terms: np.ndarray, scenario: ScenarioBlock, probabilities: Sequence[float]
) -> np.ndarray:
    return _compute_row_quantiles(stressed_z(terms, scenario.factors), probabilities)


def _compute_row_quantiles(
    values: np.ndarray, probabilities: Sequence[float]
) -> np.ndarray:
    # Partitioning from the highest quantile down, on a shrinking prefix of the values, is faster than a full sort.
    last_position, quantiles = values.shape[1] - 1, {}
    for probability in sorted(probabilities, reverse=True):
        position = probability * last_position
        upper_index = math.ceil(position)
        values.partition(upper_index, axis=1)
        upper_value = values[:, upper_index].copy()
        lower_value = (
            values[:, :upper_index].max(axis=1)
            if position < upper_index
            else upper_value
        )
        quantiles[probability] = lower_value + (upper_value - lower_value) * (
            position - math.floor(position)
        )
        values = values[:, : upper_index + 1]
    return np.column_stack([quantiles[probability] for probability in probabilities])


def compute_stressed_quantiles(
    terms_df: DataFrame, shocks: Shocks, quantiles: Mapping[str, float]
) -> DataFrame:
    """Add `scenario` and exact, linearly interpolated quantiles of stressed Z to the output of `with_terms`."""
    if not shocks.is_split:
        reducer = partial(_compute_quantiles, probabilities=list(quantiles.values()))
        return _unpack_summary(
            shocks.reduce(terms_df, reducer).drop("n_shocks"), *quantiles
        )
    position_exprs = {
        name: f"({double(probability)} * (n_shocks - 1))"
        for name, probability in quantiles.items()
    }
    rank_exprs = {
        f"_{rounding}_{name}": f"{rounding}{position}"
        for name, position in position_exprs.items()
        for rounding in ("floor", "ceil")
    }
    interpolation_exprs = (
        f"_floor_{name} + (_ceil_{name} - _floor_{name}) * ({position} - floor{position}) AS {name}"
        for name, position in position_exprs.items()
    )
    order_stats_df = compute_order_statistics(terms_df, shocks, rank_exprs)
    return order_stats_df.selectExpr(
        *terms_df.drop("terms").columns, "scenario", *interpolation_exprs
    )


def _with_baseline(latest: DataFrame, model: ZModel) -> DataFrame:
    return with_terms(
        latest,
        model,
        "ticker",
        "year",
        "z_score AS baseline_z",
        "distress_probability AS baseline_prob",
    )


def _to_stress_results(quantiles_df: DataFrame, model: ZModel) -> DataFrame:
    results_df = quantiles_df.selectExpr(
        "*", f"{zone('median_z', model)} AS zone", "median_z - baseline_z AS z_change"
    )
    return results_df.selectExpr(*STRESS_RESULTS.columns)


def stress_results(
    latest: DataFrame, shocks: Shocks, model: ZModel = ALTMAN_MODEL
) -> DataFrame:
    """Build the `stress_results` table: baseline, median and tail Z, and the zone of the median."""
    return _to_stress_results(
        compute_stressed_quantiles(
            _with_baseline(latest, model), shocks, REPORTED_QUANTILES
        ),
        model,
    )


def compute_extreme_tails(
    latest: DataFrame, shocks: Shocks, model: ZModel = ALTMAN_MODEL
) -> DataFrame:
    """Compute the 1-in-200 and 1-in-1,000 lower quantiles of stressed Z, and the zone of the latter."""
    tails_df = compute_stressed_quantiles(
        with_terms(latest, model, "ticker"), shocks, EXTREME_QUANTILES
    )
    return tails_df.selectExpr(
        *PAIR_KEY, *EXTREME_QUANTILES, f"{zone('one_in_1000_z', model)} AS zone"
    )


def compute_independent_stress_results(
    latest: DataFrame,
    scenarios: DataFrame,
    simulation: Simulation = DEFAULT_SIMULATION,
    model: ZModel = ALTMAN_MODEL,
) -> DataFrame:
    """Compute `stress_results` with independent normal draws per company, seeded by ticker and scenario.

    Shared draws give all companies the same sampling error, which suits rankings. With independent draws, errors
    cancel out in aggregates. The data is partitioned by company and scenario, and each task generates and reduces the
    shocks for one pair at a time, so they are never materialized as rows.
    """
    moments_df = scenarios.select("scenario", *MOMENT_COLUMNS).distinct()
    pairs_df, n_pairs = materialize_with_count(
        cross_join_cases(_with_baseline(latest, model), moments_df)
    )
    repartitioned_df = pairs_df.repartition(
        estimate_num_partitions(
            latest.sparkSession, n_pairs * simulation.draws / _DRAWS_PER_ROW
        ),
        *PAIR_KEY,
    )
    passthrough_schema = pairs_df.drop("terms", *MOMENT_COLUMNS).schema
    probabilities = list(REPORTED_QUANTILES.values())

    def simulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            quantiles = np.empty((len(probabilities), batch.num_rows))
            for row, (terms, shocks) in enumerate(
                zip(extract_terms(batch), generate_independent_draws(batch, simulation))
            ):
                quantiles[:, row] = _compute_row_quantiles(
                    stressed_z(terms[None], compute_shock_factors(*shocks)),
                    probabilities,
                )[0]
            yield pa.record_batch(
                [*batch.select(passthrough_schema.names).columns, *quantiles],
                [*passthrough_schema.names, *REPORTED_QUANTILES],
            )

    schema = StructType(
        [
            *passthrough_schema,
            *(StructField(name, DoubleType()) for name in REPORTED_QUANTILES),
        ]
    )
    return _to_stress_results(
        with_pair_key(repartitioned_df, simulation).mapInArrow(simulate, schema), model
    )


def _compute_tail_stats(
    terms: np.ndarray, scenario: ScenarioBlock, limits: tuple[float, float], one_in: int
) -> np.ndarray:
    """Return the Distress and Safe counts, the tail cutoff, the tail's mean shortfall below it, and the minimum Z.

    A block of a split scenario cannot derive the cutoff from its own shocks, so it is passed in as the only extra.
    """
    z = stressed_z(terms, scenario.factors)
    tail_size = math.ceil(scenario.size / one_in)
    n_distress = np.count_nonzero(z <= limits[0], axis=1)
    n_safe = np.count_nonzero(z > limits[1], axis=1)
    if len(extract_extras(terms)):
        (cutoff,) = extract_extras(terms)
    else:
        z.partition(tail_size - 1, axis=1)
        z, cutoff = z[:, :tail_size], z[:, tail_size - 1]
    shortfall = np.maximum(cutoff[:, None] - z, 0).sum(axis=1) / tail_size
    return np.column_stack([n_distress, n_safe, cutoff, shortfall, z.min(axis=1)])


def tail_risk(
    latest: DataFrame,
    shocks: Shocks,
    worst_one_in: int = 20,
    model: ZModel = ALTMAN_MODEL,
) -> DataFrame:
    """Compute zone shares, the mean Z of the worst 1 / `worst_one_in` of outcomes (rounded up), and the minimum Z."""
    terms_df = with_terms(latest, model, "ticker")
    if shocks.is_split:
        cutoffs_df = compute_order_statistics(
            terms_df, shocks, {"edge": f"ceil(n_shocks / {worst_one_in}) - 1"}
        )
        terms_df = cutoffs_df.selectExpr(
            *PAIR_KEY, "array_append(terms, edge) AS terms"
        )
    reducer = partial(
        _compute_tail_stats,
        limits=(model.distress_limit, model.safe_limit),
        one_in=worst_one_in,
    )
    merge_aggs = {
        "n_distress": "sum",
        "n_safe": "sum",
        "edge": "min",
        "shortfall": "sum",
        "worst_z": "min",
    }
    tail_stats_df = _unpack_summary(
        shocks.reduce(terms_df, reducer, list(merge_aggs.values())), *merge_aggs
    )
    return tail_stats_df.selectExpr(
        *PAIR_KEY,
        "n_shocks",
        "n_distress / n_shocks AS distress_share",
        "(n_shocks - n_distress - n_safe) / n_shocks AS grey_share",
        "n_safe / n_shocks AS safe_share",
        "greatest(edge - shortfall, worst_z) AS tail_mean_z",
        "worst_z",
    )


def probability_extra_exprs(model: CompositeModel) -> dict[str, str]:
    """Return the expressions that `compute_stressed_probabilities` expects as the first extras of `with_terms`.

    The scaling bounds and the other three categories are held constant, so the logistic exponent is linear in Z.
    """
    return {
        "baseline_z": "z_score",
        "exponent": f"{double(model.steepness)} * (composite_score - {double(model.midpoint)})",
        "slope": safe_divide(
            double(100 * model.steepness * model.weights[0]),
            "z_score_max - z_score_min",
        ),
    }


def compute_stressed_probabilities(
    terms: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """Return a companies-by-shocks matrix of distress probabilities (%), using stressed Z in the composite score."""
    baseline_z, exponent, slope = extract_extras(terms)[:3, :, None]
    with np.errstate(over="ignore"):
        return 100 / (
            1 + np.exp(exponent + slope * (stressed_z(terms, factors) - baseline_z))
        )


def _compute_probability_stats(
    terms: np.ndarray, scenario: ScenarioBlock
) -> np.ndarray:
    probabilities = compute_stressed_probabilities(terms, scenario.factors)
    return np.column_stack(
        [probabilities.sum(axis=1) / scenario.size, probabilities.max(axis=1)]
    )


def stressed_probability(
    latest: DataFrame,
    shocks: Shocks,
    z_model: ZModel = ALTMAN_MODEL,
    model: CompositeModel = CODED_WEIGHTS,
) -> DataFrame:
    """Compute the mean and maximum distress probability, using stressed Z in the composite score."""
    baseline_expr = "distress_probability AS baseline_prob"
    terms_df = with_terms(
        latest, z_model, "ticker", baseline_expr, **probability_extra_exprs(model)
    )
    probabilities_df = _unpack_summary(
        shocks.reduce(terms_df, _compute_probability_stats, ["sum", "max"]),
        "mean_prob",
        "worst_prob",
    )
    return probabilities_df.selectExpr(
        *PAIR_KEY,
        "baseline_prob",
        "mean_prob",
        "worst_prob",
        f"{assessment('mean_prob', model)} AS assessment",
    )


def _sample_until_converged(
    terms: np.ndarray, scenario: ScenarioBlock, limit: float, step: int, variance: float
) -> np.ndarray:
    n_draws = np.zeros(len(terms))
    n_distress = np.zeros(len(terms))
    unconverged = np.arange(len(terms))
    factors = scenario.factors
    for start in range(0, factors.shape[1], step):
        z = stressed_z(terms[unconverged], factors[:, start : start + step])
        n_draws[unconverged] += z.shape[1]
        n_distress[unconverged] += np.count_nonzero(z <= limit, axis=1)
        share = n_distress[unconverged] / n_draws[unconverged]
        unconverged = unconverged[share * (1 - share) / n_draws[unconverged] > variance]
        if not unconverged.size:
            break
    return np.column_stack([n_draws, n_distress])


def distress_share_until_stable(
    latest: DataFrame,
    draws: Shocks,
    step: int = 1_000,
    standard_error: float = 0.005,
    model: ZModel = ALTMAN_MODEL,
) -> DataFrame:
    """Estimate the probability of Distress, `step` draws at a time, until `standard_error` is met or draws run out.

    Draws are consumed in ID order, and sampling stops for each company once its estimate has converged.
    """
    if draws.is_split:
        # Even the highest-variance case (p = 0.5) converges within this many draws, so later ones are never used.
        max_draws = step * (math.floor(0.25 / standard_error**2 / step) + 2)
        truncated_df = with_group_row_number(
            draws.rows, ["scenario"], ["shock_id"], "_draw"
        ).where(f"_draw <= {max_draws}")
        draws = Shocks(truncated_df, block_shocks=max_draws)
    terms_df = with_terms(latest, model, "ticker")
    reducer = partial(
        _sample_until_converged,
        limit=model.distress_limit,
        step=step,
        variance=standard_error**2,
    )
    estimates_df = _unpack_summary(
        draws.reduce(terms_df, reducer), "n_draws", "n_distress"
    )
    return estimates_df.selectExpr(
        *PAIR_KEY,
        "int(n_draws) AS n_draws",
        "int(n_distress) AS n_distress",
        "n_distress / n_draws AS distress_share",
    )
