"""Compare stress results with a NumPy reference implementation, using both large and small task sizes."""

import math
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brinkwatch.operators import composite
from brinkwatch.operators.stress import (
    backtest,
    distribution,
    draws,
    losses,
    outcomes,
    portfolio,
    selection,
    what_if,
)
from brinkwatch.operators.stress.shocks import Shocks, with_terms
from brinkwatch.operators.zscores import BOOK_AMOUNTS, z_scores
from brinkwatch.parameters import ALTMAN_MODEL, Simulation
from brinkwatch.session import BROADCAST_BYTES_KEY, TASK_ROWS_KEY
from brinkwatch.sources.schemas import COMPANIES, SCENARIOS, SUPPLIED_SHOCKS
from tests.builders import (
    SMALL_PANEL,
    make_companies,
    make_company_year,
    make_df,
    make_random_panel,
    statements,
    make_company_year_with_z,
)
from tests.support import assert_same_rows, configured, collect_by_key

SHOCK_COLUMNS = ["revenue_shock", "cost_shock", "asset_shock"]
_RNG = np.random.default_rng(11)
SHOCKS = {
    "Wide": np.vstack(
        [
            _RNG.normal([-0.2, 0.1, -0.1], [0.3, 0.2, 0.1], (97, 3)),
            [[0.1, 0.0, -1.0]],
            np.zeros((3, 3)),
        ]
    ),
    "Pair": np.array([[-0.5, 0.2, 0.0], [0.25, 0.0, 0.1]]),
    "Calm": np.zeros((1, 3)),
}


def reference_stressed_z(company, shock_matrix: np.ndarray) -> np.ndarray:
    revenue_shock, cost_shock, asset_shock = shock_matrix.T
    assets = company.total_assets * (1 + asset_shock)
    numerator = (
        1.2 * company.working_capital * (1 + revenue_shock)
        + 1.4 * company.retained_earnings
        + 3.3 * company.ebit * (1 + revenue_shock) * (1 - cost_shock)
        + company.revenue * (1 + revenue_shock)
    )
    leverage = (
        company.market_cap / company.total_liabilities
        if company.total_liabilities
        else 0.0
    )
    return (
        np.divide(numerator, assets, out=np.zeros(len(shock_matrix)), where=assets != 0)
        + 0.6 * leverage
    )


def newest_scores(spark, rows):
    return composite.compute_latest_scores(
        composite.build_metric_panel(statements(spark, rows)),
        *BOOK_AMOUNTS,
        "market_cap",
    )


def to_shock_matrix(shocks_df, scenario: str) -> np.ndarray:
    table = (
        shocks_df.where(shocks_df.scenario == scenario).toArrow().sort_by("shock_id")
    )
    return np.column_stack([table[column] for column in SHOCK_COLUMNS])


def assert_quantiles_close(row, reference_z: np.ndarray) -> None:
    """Assert that the row's median and tail quantiles match the reference within the sampling error of 10,000 draws."""
    assert 0.47 < (reference_z <= row.median_z).mean() < 0.53
    assert 0.037 < (reference_z <= row.p5_z).mean() < 0.063
    assert 0.004 < (reference_z <= row.p1_z).mean() < 0.017


@pytest.fixture(scope="module")
def latest(spark):
    return newest_scores(
        spark,
        [*SMALL_PANEL, make_company_year("DORMANT", 2024, shareholders_equity=1000.0)],
    )


@pytest.fixture(scope="module")
def stressed(latest):
    """Map each (ticker, scenario) to the company's row and its reference stressed Z-scores."""
    return {
        (row.ticker, name): (row, reference_stressed_z(row, values))
        for row in latest.collect()
        for name, values in SHOCKS.items()
    }


@pytest.fixture
def shocks(spark):
    rows = [(name, *shock) for name, values in SHOCKS.items() for shock in values]
    return Shocks(
        make_df(
            spark,
            SUPPLIED_SHOCKS,
            [(shock_id, *row) for shock_id, row in enumerate(rows)],
        )
    )


@pytest.fixture(scope="module")
def scenarios(spark):
    return make_df(
        spark,
        SCENARIOS,
        [*draws.DEFAULT_SCENARIOS, ("Fixed", -0.4, 0.0, 0.2, 0.0, 0.0, 0.0, "")],
    )


def collect_by_ticker_and_scenario(df, expected) -> dict:
    rows_by_key = collect_by_key(df, "ticker", "scenario")
    assert rows_by_key.keys() == expected.keys()
    return rows_by_key


def test_quantiles(latest, shocks, stressed, any_size):
    results = collect_by_ticker_and_scenario(
        outcomes.stress_results(latest, shocks), stressed
    )
    for key, (_, z) in stressed.items():
        row = results[key]
        assert [row.median_z, row.p5_z, row.p1_z] == pytest.approx(
            np.percentile(z, [50, 5, 1]), abs=1e-12
        )
    assert all(row.z_change == 0 for row in results.values() if row.scenario == "Calm")


def test_tail_risk(latest, shocks, stressed, any_size):
    results = collect_by_ticker_and_scenario(
        outcomes.tail_risk(latest, shocks), stressed
    )
    for key, (_, z) in stressed.items():
        zone_shares = [
            (z <= 1.81).mean(),
            ((z > 1.81) & (z <= 2.99)).mean(),
            (z > 2.99).mean(),
        ]
        tail = np.sort(z)[: math.ceil(len(z) / 20)]
        assert results[key][2:] == pytest.approx(
            (len(z), *zone_shares, tail.mean(), z.min()), abs=1e-12
        )


def test_stressed_probability(latest, shocks, stressed, any_size):
    results = collect_by_ticker_and_scenario(
        outcomes.stressed_probability(latest, shocks), stressed
    )
    for key, (company, z) in stressed.items():
        altman_score = 100 * (z + 0.065) / (5.415 + 0.065)
        probability_pct = 100 / (
            1
            + np.exp(
                0.1
                * (
                    company.composite_score
                    + 0.4 * (altman_score - company.altman_score)
                    - 50
                )
            )
        )
        assert (results[key].mean_prob, results[key].worst_prob) == pytest.approx(
            (probability_pct.mean(), probability_pct.max())
        )


def test_credit_loss_tails_rank_shocks_by_portfolio_loss(
    latest, shocks, stressed, any_size
):
    def compute_loss(company, z):
        score = company.composite_score + 40 * (z - company.z_score) / (5.415 + 0.065)
        return company.total_liabilities * 0.75 / (1 + np.exp(0.1 * (score - 50)))

    losses_df = losses.credit_losses(latest, shocks, recovery_rate=0.25)
    results = collect_by_ticker_and_scenario(losses_df, stressed)
    for (ticker, scenario), (company, z) in stressed.items():
        portfolio_loss = sum(
            compute_loss(*company_and_z)
            for (_, name), company_and_z in stressed.items()
            if name == scenario
        )
        ranked_losses = compute_loss(company, z)[
            np.argsort(-portfolio_loss, kind="stable")
        ]
        means = [
            ranked_losses[: math.ceil(len(z) / tail_divisor)].mean()
            for tail_divisor in (1, 20, 100)
        ]
        expected = (
            company.total_liabilities,
            compute_loss(company, company.z_score),
            *means,
        )
        assert results[ticker, scenario][2:] == pytest.approx(expected)
    totals = collect_by_key(losses.portfolio_losses(losses_df), "scenario")
    assert (
        totals["Wide"].expected_loss
        < totals["Wide"].tail5_loss
        < totals["Wide"].tail1_loss
    )
    assert totals["Calm"].tail1_loss == pytest.approx(totals["Calm"].baseline_loss)


def test_partition_count_scales_with_workload(spark, scenarios):
    def count_partitions(n_companies: int, n_draws: int) -> int:
        shocks = Shocks(draws.normal_draws(scenarios, Simulation(n_draws)))
        results_df = outcomes.stress_results(
            newest_scores(spark, make_random_panel(n_companies, [2024])), shocks
        )
        return results_df.rdd.getNumPartitions()

    with configured(spark, {TASK_ROWS_KEY: "1000"}):
        assert (
            count_partitions(400, 20_000)
            == 2 * count_partitions(200, 20_000)
            > 4 * count_partitions(200, 1_000)
            > 4
        )


@pytest.mark.parametrize(
    "summarize",
    [
        outcomes.stress_results,
        outcomes.tail_risk,
        outcomes.stressed_probability,
        partial(outcomes.distress_share_until_stable, step=5, standard_error=0.1),
        distribution.histogram,
        distribution.range_bands,
        losses.credit_losses,
        portfolio.distress_distribution,
    ],
)
def test_splitting_scenario_into_blocks_preserves_results(latest, shocks, summarize):
    split_shocks = Shocks(shocks.rows, block_shocks=12)
    assert split_shocks.is_split and not shocks.is_split
    assert_same_rows(summarize(latest, split_shocks), summarize(latest, shocks))


def test_large_scenario_is_split_across_partitions_with_exact_quantiles(
    spark, latest, scenarios
):
    draws_df = draws.fat_tailed_draws(scenarios, Simulation(20_000))
    split_shocks = Shocks(draws_df, block_shocks=5_000)
    with configured(spark, {TASK_ROWS_KEY: "50000"}):
        companies_df = with_terms(latest, ALTMAN_MODEL, "ticker")
        schema = StructType.fromDDL("scenario string, n long")
        block_sizes_df = split_shocks.meet(
            companies_df,
            lambda company_batch, block: [[block.name], [len(block.ids)]],
            schema,
        )
        assert (
            max(
                row[2]
                for row in block_sizes_df.groupBy("scenario", F.spark_partition_id())
                .sum("n")
                .collect()
            )
            < 7_000
        )
    results = collect_by_key(
        outcomes.stress_results(latest, split_shocks), "ticker", "scenario"
    )
    for scenario in ("Sector Crisis", "Fixed"):
        values = to_shock_matrix(draws_df, scenario)
        for company in latest.collect():
            row, z = results[company.ticker, scenario], reference_stressed_z(
                company, values
            )
            assert [row.median_z, row.p5_z, row.p1_z] == pytest.approx(
                np.percentile(z, [50, 5, 1]), abs=1e-12
            )


def test_extreme_tails_emit_at_most_two_rows_per_company_and_block(
    latest, scenarios, monkeypatch
):
    captured_dfs, original_meet = [], Shocks.meet
    monkeypatch.setattr(
        Shocks,
        "meet",
        lambda *args, **kwargs: captured_dfs.append(original_meet(*args, **kwargs))
        or captured_dfs[-1],
    )
    draws_df = draws.normal_draws(scenarios, Simulation(6_000))
    tails = outcomes.compute_extreme_tails(
        latest, Shocks(draws_df, block_shocks=2_000)
    ).toArrow()
    assert sum(df.count() for df in captured_dfs) <= 2 * 3 * tails.num_rows
    assert_same_rows(tails, outcomes.compute_extreme_tails(latest, Shocks(draws_df)))


def test_quantile_selection_falls_back_to_counting_with_many_ties(spark, latest):
    """The median lies between two runs of 300 equal values, too many for any block to return."""
    tied_df = make_df(
        spark,
        SUPPLIED_SHOCKS,
        [(n, "Either", -0.5 if n < 300 else 0.25, 0.0, 0.0) for n in range(600)],
    )
    split_df, unsplit_df = (
        outcomes.stress_results(latest, Shocks(tied_df, block_size))
        for block_size in (200, 600)
    )
    assert_same_rows(split_df, unsplit_df)


def test_sort_keys_preserve_double_ordering_and_round_trip():
    values = np.array(
        [
            -np.inf,
            -1e300,
            -1.0,
            -5e-324,
            -0.0,
            0.0,
            5e-324,
            1.0,
            np.nextafter(1, 2),
            np.inf,
        ]
    )
    keys = selection.to_sort_keys(values)
    assert (keys[:-1] < keys[1:]).all() and (
        selection.to_sort_keys(keys).view(float) == values
    ).all()


def test_backtest_counts_breaches_for_consecutive_years_only(spark):
    history = {
        "FALLS": {2020: 4.0, 2021: 1.0},
        "SLIPS": {2020: 2.0, 2021: 1.5, 2022: 1.2},
    }
    history["GAP"] = {2019: 3.0, 2021: 0.1}
    rows = [
        make_company_year_with_z(ticker, year, z)
        for ticker, z_by_year in history.items()
        for year, z in z_by_year.items()
    ]
    # Only revenue contributes to Z, so the shocks scale it to 50%, 80% and 100% (median 80%, p5 53%, p1 50.6%).
    shocks = Shocks(
        make_df(
            spark,
            SUPPLIED_SHOCKS,
            [(n, "Slump", r, 0.0, 0.0) for n, r in enumerate([-0.5, -0.2, 0.0])],
        )
    )
    backtest_df = backtest.backtest_stress_quantiles(
        z_scores(statements(spark, rows)), shocks
    )
    assert sorted(map(tuple, backtest_df.collect())) == [
        ("Slump", 2020, 2, 2, 1, 1, 2, 1),
        ("Slump", 2021, 1, 0, 0, 0, 0, 0),
    ]


def test_sector_quantiles_are_independent_of_task_size(spark, scenarios):
    latest = newest_scores(spark, make_random_panel(500, [2024]))
    companies_df = make_df(spark, COMPANIES, make_companies("C0001"))
    shocks = Shocks(draws.normal_draws(scenarios))
    expected = sorted(
        portfolio.compute_sector_quantiles(latest, companies_df, shocks).collect()
    )
    with configured(spark, {TASK_ROWS_KEY: "2000", BROADCAST_BYTES_KEY: "0"}):
        assert (
            sorted(
                portfolio.compute_sector_quantiles(
                    latest, companies_df, shocks
                ).collect()
            )
            == expected
        )


def test_histogram(latest, shocks, stressed, any_size):
    bins = collect_by_key(
        distribution.histogram(latest, shocks), "ticker", "scenario", "bin"
    )
    assert len(bins) == 50 * len(stressed)
    for key, (_, z) in stressed.items():
        counts, edges = np.histogram(z, 50)
        if z.min() == z.max():
            counts = len(z) * (np.arange(1, 51) == 26)
        rows = [bins[(*key, bin_number)] for bin_number in range(1, 51)]
        assert [row.n_draws for row in rows] == counts.tolist()
        assert [rows[0].bin_lo, *(row.bin_hi for row in rows)] == pytest.approx(
            edges, abs=1e-12
        )
        assert sum(
            row.density * (row.bin_hi - row.bin_lo) for row in rows
        ) == pytest.approx(1)


def test_bands_cover_range_without_gaps(latest, shocks, stressed):
    bands = sorted(
        distribution.range_bands(latest, shocks).collect(), key=lambda row: row.band_lo
    )
    for key, (_, z) in stressed.items():
        group_bands = [row for row in bands if (row.ticker, row.scenario) == key]
        assert (group_bands[0].band_lo, group_bands[-1].band_hi) == pytest.approx(
            (z.min() - 0.05, z.max() + 0.05)
        )
        assert [row.band_hi for row in group_bands[:-1]] == [
            row.band_lo for row in group_bands[1:]
        ]


def test_portfolio_distribution(latest, shocks, stressed, any_size):
    results = sorted(portfolio.distress_distribution(latest, shocks).collect())
    for name in SHOCKS:
        distress_masks = [
            (company, z <= 1.81)
            for (_, scenario), (company, z) in stressed.items()
            if scenario == name
        ]
        counts = sum(mask for _, mask in distress_masks)
        expected = zip(
            counts,
            sum(mask * (company.z_score > 1.81) for company, mask in distress_masks),
            sum(mask * company.total_liabilities for company, mask in distress_masks),
            [(counts >= count).mean() for count in counts],
        )
        assert [row[2:] for row in results if row.scenario == name] == list(expected)


def test_empty_companies_give_zero_distress_and_empty_shocks_give_no_rows(
    spark, latest, shocks
):
    results = portfolio.distress_distribution(
        latest.where("year < 0"), shocks
    ).collect()
    assert [row[2:] for row in results] == [(0, 0, 0, 1)] * sum(
        map(len, SHOCKS.values())
    )
    empty_shocks = Shocks(make_df(spark, SUPPLIED_SHOCKS, []))
    assert (
        outcomes.stress_results(latest, empty_shocks).collect()
        == distribution.histogram(latest, empty_shocks).collect()
        == []
    )


def test_sector_quantiles_are_within_rank_error(spark, shocks, any_size):
    rows = make_random_panel(400, [2024])
    latest = newest_scores(spark, rows)
    companies_df = make_df(
        spark, COMPANIES, make_companies(*(row["ticker"] for row in rows[3:]))
    )
    results = collect_by_key(
        portfolio.compute_sector_quantiles(latest, companies_df, shocks),
        "sector",
        "scenario",
    )
    scored_rows = sorted(latest.collect())
    for sector, members in {
        "Unknown": scored_rows[:3],
        "Metals": scored_rows[3:],
    }.items():
        for scenario, values in SHOCKS.items():
            row = results[sector, scenario]
            pooled_z = np.sort(
                np.concatenate(
                    [reference_stressed_z(company, values) for company in members]
                )
            )
            assert (row.n_companies, row.n_values) == (len(members), len(pooled_z))
            for name, p in outcomes.REPORTED_QUANTILES.items():
                rank_bounds = [
                    math.floor((p - 0.001) * len(pooled_z)),
                    math.ceil((p + 0.001) * len(pooled_z) + 1),
                ]
                low, high = pooled_z[np.clip(rank_bounds, 1, len(pooled_z)) - 1]
                assert low - 1e-9 <= row[name] <= high + 1e-9


def test_sampling_stops_early_at_target_standard_error(latest, scenarios, any_size):
    draws_df = draws.normal_draws(scenarios, Simulation(draws=450))
    estimates_df = outcomes.distress_share_until_stable(
        latest, Shocks(draws_df), step=100, standard_error=0.015
    )
    results = collect_by_key(estimates_df, "ticker", "scenario")
    companies = latest.collect()
    for scenario in ("Recession", "Sector Crisis", "Fixed"):
        values = to_shock_matrix(draws_df, scenario)
        for company in companies:
            is_distressed = reference_stressed_z(company, values) <= 1.81
            n_draws = next(
                (
                    n
                    for n in (100, 200, 300, 400)
                    if is_distressed[:n].var() / n <= 0.015**2
                ),
                450,
            )
            assert results[company.ticker, scenario][2:] == (
                n_draws,
                is_distressed[:n_draws].sum(),
                is_distressed[:n_draws].mean(),
            )
    assert {100, 450} <= {row.n_draws for row in results.values()}


def test_normal_draws_match_configured_distribution(scenarios):
    draws_df = draws.normal_draws(scenarios)
    recession_shocks = to_shock_matrix(draws_df, "Recession")
    assert recession_shocks[0] == pytest.approx(
        [-0.162065493, 0.109993757, -0.071846941], abs=1e-9
    )
    standardized = (recession_shocks - [-0.2, 0.1, -0.1]) / [0.05, 0.03, 0.03]
    assert standardized.shape == (10_000, 3)
    assert standardized.mean(axis=0) == pytest.approx(np.zeros(3), abs=0.04)
    assert np.cov(standardized.T) == pytest.approx(np.eye(3), abs=0.04)
    assert (np.abs(standardized) > 2).mean(axis=0) == pytest.approx(
        np.full(3, 0.0455), abs=0.008
    )
    assert (to_shock_matrix(draws_df, "Fixed") == [-0.4, 0.2, 0.0]).all()


def test_fat_tailed_results_match_reference_simulation(latest, scenarios):
    rng, n_samples = np.random.default_rng(2), 400_000
    correlations = [[1, -0.5, 0.5], [-0.5, 1, -0.5], [0.5, -0.5, 1]]
    t_samples = rng.multivariate_normal(np.zeros(3), correlations, n_samples) * np.sqrt(
        3 / rng.chisquare(5, (n_samples, 1))
    )
    means = [-0.3, 0.05, -0.15]
    stddevs = [0.08, 0.02, 0.05]
    draws_df = draws.fat_tailed_draws(scenarios)
    standardized = (to_shock_matrix(draws_df, "Sector Crisis") - means) / stddevs
    assert np.cov(standardized.T) == pytest.approx(np.array(correlations), abs=0.1)
    assert (np.abs(standardized) > 3).mean() == pytest.approx(
        (np.abs(t_samples) > 3).mean(), rel=0.25
    )

    results = collect_by_key(
        outcomes.stress_results(latest, Shocks(draws_df)), "ticker", "scenario"
    )
    for company in latest.where("ticker != 'DORMANT'").collect():
        assert_quantiles_close(
            results[company.ticker, "Sector Crisis"],
            reference_stressed_z(company, means + t_samples * stddevs),
        )


def test_independent_draws_differ_for_identical_companies_and_match_reference_simulation(
    spark, scenarios
):
    latest = newest_scores(spark, [*SMALL_PANEL, SMALL_PANEL[0] | {"ticker": "AAA-B"}])
    results = collect_by_key(
        outcomes.compute_independent_stress_results(latest, scenarios),
        "ticker",
        "scenario",
    )
    recession_shocks = np.random.default_rng(3).normal(
        [-0.2, 0.1, -0.1], [0.05, 0.03, 0.03], (400_000, 3)
    )
    for company in latest.collect():
        assert_quantiles_close(
            results[company.ticker, "Recession"],
            reference_stressed_z(company, recession_shocks),
        )
        fixed_row = results[company.ticker, "Fixed"]
        assert (
            fixed_row.p1_z
            == fixed_row.median_z
            == pytest.approx(
                reference_stressed_z(company, np.array([[-0.4, 0.2, 0.0]]))[0]
            )
        )
    assert (
        results["AAA", "Recession"].median_z != results["AAA-B", "Recession"].median_z
    )
    single_company_rows = outcomes.compute_independent_stress_results(
        latest.where("ticker = 'BBB'"), scenarios
    ).collect()
    assert all(row == results["BBB", row.scenario] for row in single_company_rows)


def test_results_depend_on_seed_but_not_on_partitioning(spark, latest, scenarios):
    def run_simulation(companies_df, seed: int) -> list:
        return sorted(
            outcomes.stress_results(
                companies_df,
                Shocks(draws.normal_draws(scenarios, Simulation(500, seed))),
            ).collect()
        )

    baseline = run_simulation(latest, 42)
    with configured(
        spark,
        {
            "spark.sql.shuffle.partitions": "19",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
        },
    ):
        assert run_simulation(latest.repartition(3), 42) == baseline
    assert run_simulation(latest, 43) != baseline


def test_mean_shocks_match_worked_example(latest, scenarios):
    results = collect_by_key(
        what_if.compute_shocked_financials(latest, draws.build_mean_shocks(scenarios)),
        "ticker",
        "scenario",
    )
    expected = {
        "AAA": (5.196000, 5.362855, 5.116676),
        "BBB": (1.949778, 2.054987, 1.898500),
        "CCC": (-0.092000, -0.054987, -0.124382),
        "DDD": (0.213333, 0.240000, 0.197647),
    }
    for ticker, scores in expected.items():
        stressed_z = [
            results[ticker, name].stressed_z
            for name in ("Recession", "Rate Shock", "Sector Crisis")
        ]
        assert stressed_z == pytest.approx(scores, abs=1e-6)


def test_breaking_severity_matches_first_threshold_crossing_in_grid_search(spark):
    non_monotonic_company = make_company_year(
        "DIP",
        2024,
        ebit=1000.0,
        market_cap=3300.0,
        total_liabilities=1000.0,
        revenue=-2500.0,
    )
    latest = newest_scores(
        spark, [*make_random_panel(40, [2024]), *SMALL_PANEL, non_monotonic_company]
    )
    mean_shocks = {
        f"S{i}": shock
        for i, shock in enumerate(np.random.default_rng(4).uniform(-0.4, 0.4, (12, 3)))
    }
    mean_shocks |= {
        "None": np.zeros(3),
        "Costs only": np.array([0, 0.2, 0]),
        "Squeeze": np.array([-0.3, 0.3, 0]),
    }
    scenarios = make_df(
        spark,
        SCENARIOS,
        [(name, r, 0.0, c, 0.0, a, 0.0, "") for name, (r, c, a) in mean_shocks.items()],
    )
    results = collect_by_key(
        what_if.compute_breaking_severity(latest, scenarios), "ticker", "scenario"
    )

    n_recoveries = 0
    for company in latest.collect():
        for name, shock in mean_shocks.items():
            severities, step = np.linspace(
                0,
                0.95 / np.abs(shock).max() if shock.any() else 0,
                20_001,
                retstep=True,
            )
            is_distressed = (
                reference_stressed_z(company, np.outer(severities, shock)) <= 1.81
            )
            row = results[company.ticker, name]
            if not is_distressed.any():
                assert (row.outcome, row.severity) == ("survives", None)
            elif is_distressed[0]:
                assert (row.outcome, row.severity) == ("already_distress", 0)
            else:
                assert (row.outcome, row.severity) == (
                    "breaks",
                    pytest.approx(severities[is_distressed.argmax()], abs=step),
                )
                assert reference_stressed_z(
                    company, row.severity * shock[None]
                ) == pytest.approx([1.81], abs=1e-9)
                n_recoveries += not is_distressed[-1]
    assert n_recoveries > 0
