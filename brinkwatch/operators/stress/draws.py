"""Generate shock tables from scenarios. Each draw is deterministic given the seed, scenario and draw ID."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from brinkwatch.functions.numbers import double
from brinkwatch.functions.scores import weighted_sum
from brinkwatch.functions.variates import chi_square, normal, normal_triples
from brinkwatch.parameters import DEFAULT_SIMULATION, Simulation
from brinkwatch.session import estimate_num_partitions
from brinkwatch.sources.schemas import SCENARIOS

SHOCK_VARIABLES = ("revenue", "cost", "asset")
MOMENT_COLUMNS = [
    f"{name}_{moment}" for moment in ("mean", "std") for name in SHOCK_VARIABLES
]
# Mean and standard deviation of the revenue, cost and asset shocks in the default scenarios.
DEFAULT_SCENARIOS = [
    (
        "Recession",
        -0.20,
        0.05,
        0.10,
        0.03,
        -0.10,
        0.03,
        "Demand falls across the economy while costs rise",
    ),
    (
        "Rate Shock",
        -0.05,
        0.02,
        0.15,
        0.04,
        -0.05,
        0.02,
        "Dearer credit raises costs more than it hurts sales",
    ),
    (
        "Sector Crisis",
        -0.30,
        0.08,
        0.05,
        0.02,
        -0.15,
        0.05,
        "An industry's sales collapse and its assets lose value",
    ),
]
_DRAWS_PER_BLOCK = 5_000


@dataclass(frozen=True)
class StudentTParams:
    """Degrees of freedom and pairwise correlations for a multivariate Student t distribution of the three shocks."""

    degrees_of_freedom: int = 5
    revenue_cost: float = -0.5
    revenue_asset: float = 0.5
    cost_asset: float = -0.5

    def __post_init__(self) -> None:
        if not isinstance(self.degrees_of_freedom, int) or self.degrees_of_freedom < 3:
            raise ValueError(
                "a finite standard deviation needs a whole number of at least 3 degrees of freedom"
            )
        if np.linalg.eigvalsh(self.correlations()).min() <= 0:
            raise ValueError("no three shocks can have these correlations")

    def correlations(self) -> np.ndarray:
        return np.array(
            [
                [1.0, self.revenue_cost, self.revenue_asset],
                [self.revenue_cost, 1.0, self.cost_asset],
                [self.revenue_asset, self.cost_asset, 1.0],
            ]
        )


DEFAULT_STUDENT_T_PARAMS = StudentTParams()


def create_default_scenarios(spark: SparkSession) -> DataFrame:
    """Create the default scenarios, which jobs use when the input directory provides none."""
    return spark.createDataFrame(DEFAULT_SCENARIOS, SCENARIOS.ddl)


def build_mean_shocks(scenarios: DataFrame) -> DataFrame:
    """Return one deterministic shock per scenario, equal to the scenario's means."""
    return scenarios.selectExpr(
        "scenario", *(f"{name}_mean AS {name}_shock" for name in SHOCK_VARIABLES)
    )


def normal_draws(
    scenarios: DataFrame, simulation: Simulation = DEFAULT_SIMULATION
) -> DataFrame:
    """Generate independent, unclipped normal shocks, with a zero-based `shock_id` within each scenario."""
    return _select_shocks(
        _explode_draw_ids(scenarios, simulation),
        [normal("draw_key", index) for index in range(3)],
    )


def fat_tailed_draws(
    scenarios: DataFrame,
    simulation: Simulation = DEFAULT_SIMULATION,
    tails: StudentTParams = DEFAULT_STUDENT_T_PARAMS,
) -> DataFrame:
    """Generate correlated Student t shocks with the same means and standard deviations as `normal_draws`."""
    dof = tails.degrees_of_freedom
    normal_cols = [f"normal_{index}" for index in range(3)]
    variates_df = _explode_draw_ids(scenarios, simulation).selectExpr(
        "*",
        *(
            f"{normal('draw_key', index)} AS {name}"
            for index, name in enumerate(normal_cols)
        ),
        f"sqrt({double(dof - 2)} / {chi_square('draw_key', dof, first_index=3)}) AS turbulence",
    )
    cholesky_factor = np.linalg.cholesky(tails.correlations())
    return _select_shocks(
        variates_df,
        [f"{weighted_sum(row, normal_cols)} * turbulence" for row in cholesky_factor],
    )


def with_pair_key(
    pairs_df: DataFrame, simulation: Simulation = DEFAULT_SIMULATION
) -> DataFrame:
    """Add `pair_key`, the hash of seed, ticker and scenario that seeds `generate_independent_draws`."""
    return pairs_df.selectExpr(
        "*", f"xxhash64({simulation.seed:d}L, ticker, scenario) AS pair_key"
    )


def generate_independent_draws(
    batch: pa.RecordBatch, simulation: Simulation = DEFAULT_SIMULATION
) -> Iterator[list[np.ndarray]]:
    """Yield three arrays of normal shocks per row, drawn independently using its `pair_key` and `MOMENT_COLUMNS`."""
    moments = np.column_stack(
        [batch[name].to_numpy(zero_copy_only=False) for name in MOMENT_COLUMNS]
    )
    for key, (means, stds) in zip(
        batch["pair_key"].to_pylist(), moments.reshape(-1, 2, len(SHOCK_VARIABLES))
    ):
        variates = (
            normal_triples(key, simulation.draws)
            if stds.any()
            else np.zeros((3, simulation.draws))
        )
        yield [
            mean + std * variate for mean, std, variate in zip(means, stds, variates)
        ]


def _explode_draw_ids(scenarios: DataFrame, simulation: Simulation) -> DataFrame:
    """Return one row per scenario and draw. Blocks of draws are repartitioned before they are exploded."""
    num_blocks = math.ceil(simulation.draws / _DRAWS_PER_BLOCK)
    num_partitions = estimate_num_partitions(
        scenarios.sparkSession, 2 * scenarios.count() * simulation.draws
    )
    blocks_df = scenarios.selectExpr(
        "*", f"explode(sequence(0L, {num_blocks - 1}L)) AS block"
    )
    blocks_df = blocks_df.repartition(num_partitions, "scenario", "block")
    last_id_expr = f"least((block + 1) * {_DRAWS_PER_BLOCK}, {simulation.draws}) - 1"
    draws_df = blocks_df.selectExpr(
        "*",
        f"explode(sequence(block * {_DRAWS_PER_BLOCK}, {last_id_expr})) AS shock_id",
    )
    return draws_df.selectExpr(
        "*",
        f"concat_ws('|', '{simulation.seed:d}', scenario, string(shock_id)) AS draw_key",
    )


def _scaled_shock_exprs(standardized_exprs: list[str]) -> list[str]:
    return [
        f"{name}_mean + {name}_std * ({variate}) AS {name}_shock"
        for name, variate in zip(SHOCK_VARIABLES, standardized_exprs)
    ]


def _select_shocks(draws_df: DataFrame, standardized_exprs: list[str]) -> DataFrame:
    return draws_df.selectExpr(
        "scenario", "shock_id", *_scaled_shock_exprs(standardized_exprs)
    )
