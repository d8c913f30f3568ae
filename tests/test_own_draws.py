"""Test independent per-company random draws against a SQL reference implementation."""

import numpy as np
import pytest

from brinkwatch.operators.stress import draws, outcomes
from brinkwatch.parameters import Simulation
from brinkwatch.sources.schemas import SCENARIOS
from tests.builders import SMALL_PANEL, make_df
from tests.support import collect_by_key, get_query_plan
from tests.test_stress import reference_stressed_z, newest_scores


def defined_shock(index: int) -> str:
    def uniform_sql(stream_index: int) -> str:
        hash_sql = (
            f"xxhash64(xxhash64(xxhash64(7L, ticker, scenario), n), {stream_index})"
        )
        return f"(shiftrightunsigned({hash_sql}, 12) + 0.5D) / {2**52}D"

    name = draws.SHOCK_VARIABLES[index]
    first_stream = index // 2 * 2
    trig_func = "sin" if index % 2 else "cos"
    return f"{name}_mean + {name}_std * sqrt(-2 * ln({uniform_sql(first_stream)})) * {trig_func}(2 * pi() * {uniform_sql(first_stream + 1)})"


def test_independent_draws_match_sql_reference_without_exploding_rows(spark):
    zero_std_scenarios = [
        ("Wiped out", -0.1, 0.2, 0.0, 0.0, -1.0, 0.0, ""),
        ("Fixed", -0.4, 0.0, 0.2, 0.0, 0.0, 0.0, ""),
    ]
    scenarios_df = make_df(
        spark, SCENARIOS, [*draws.DEFAULT_SCENARIOS, *zero_std_scenarios]
    )
    latest_df = newest_scores(spark, SMALL_PANEL)
    results_df = outcomes.compute_independent_stress_results(
        latest_df, scenarios_df, Simulation(500, 7)
    )
    assert "Generate" not in get_query_plan(results_df)

    shocks_sql = f"transform(sequence(0, 499), n -> array({', '.join(map(defined_shock, range(3)))})) AS shocks"
    expected = collect_by_key(
        latest_df.crossJoin(scenarios_df).selectExpr("*", shocks_sql),
        *outcomes.PAIR_KEY,
    )
    actual = collect_by_key(results_df, *outcomes.PAIR_KEY)
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        z = reference_stressed_z(expected[key], np.array(expected[key].shocks))
        assert [row.median_z, row.p5_z, row.p1_z] == pytest.approx(
            np.percentile(z, [50, 5, 1]), abs=1e-12
        )
