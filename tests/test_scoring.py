"""Tests for Z-scores, composite scores and their reports, using a small hand-computed panel."""

import pytest

from brinkwatch.operators import (
    charts,
    composite,
    composite_variants,
    coverage,
    reports,
    sectors,
    zscores,
)
from brinkwatch.parameters import CODED_WEIGHTS, DOCUMENTED_WEIGHTS, ZModel
from brinkwatch.sources.schemas import (
    CASH_FLOW,
    COMPANIES,
    COMPOSITE_SCORES,
    STRESS_RESULTS,
)
from tests.builders import (
    SMALL_PANEL,
    make_companies,
    make_company_year,
    make_df,
    make_random_panel,
    statements,
    make_company_year_with_z,
)
from tests.support import assert_same_rows, collect_by_key

# Z-score, Altman score, profitability score and liquidity score by (ticker, year).
EXPECTED_SHARED_SCORES = {
    ("AAA", 2024): (5.4150, 100.0000, 100.0000, 100.0000),
    ("AAA", 2023): (4.1900, 77.6460, 84.0944, 80.0000),
    ("BBB", 2024): (2.0650, 38.8686, 65.2207, 70.8333),
    ("BBB", 2022): (2.3360, 43.8139, 73.6820, 76.1364),
    ("CCC", 2024): (-0.0650, 0.0000, 0.0000, 12.5000),
    ("CCC", 2023): (0.0789, 2.6268, 12.7473, 27.0833),
    ("DDD", 2023): (0.2400, 5.5657, 55.0989, 25.0000),
}
# Efficiency score, composite score and distress probability per preset, in the same row order as above.
EXPECTED_PRESET_SCORES = {
    CODED_WEIGHTS: [
        (121.1111, 113.1667, 0.1803),
        (110.0000, 92.9914, 1.3398),
        (103.3333, 68.0414, 14.1348),
        (113.3333, 75.5415, 7.2148),
        (125.0000, 21.2500, 94.6597),
        (24.0000, 14.5289, 97.1999),
        (63.3333, 36.0109, 80.2011),
    ],
    DOCUMENTED_WEIGHTS: [
        (84.4444, 97.6667, 0.8437),
        (74.0000, 79.1820, 5.1261),
        (68.3333, 56.2693, 34.8207),
        (78.3333, 62.9233, 21.5458),
        (65.0000, 12.2500, 97.7577),
        (24.0000, 13.2542, 97.5267),
        (25.3333, 24.8010, 92.5525),
    ],
}


@pytest.fixture(scope="module")
def panel(spark):
    return statements(spark, SMALL_PANEL)


@pytest.mark.parametrize("model", EXPECTED_PRESET_SCORES, ids=["coded", "documented"])
def test_scores_match_worked_example(panel, model):
    scores = collect_by_key(
        composite.build_composite_panel(composite.build_metric_panel(panel), model),
        "ticker",
        "year",
    )
    assert scores.keys() == EXPECTED_SHARED_SCORES.keys()
    for (key, shared_scores), preset_scores in zip(
        EXPECTED_SHARED_SCORES.items(), EXPECTED_PRESET_SCORES[model]
    ):
        actual = [
            scores[key][column]
            for column in ("z_score", *COMPOSITE_SCORES.value_columns)
        ]
        assert actual == pytest.approx([*shared_scores, *preset_scores], abs=1e-4)


def test_z_score_is_independent_of_currency_unit(spark, panel):
    rows_in_cents = [
        {
            name: value * 100 if isinstance(value, float) else value
            for name, value in row.items()
        }
        for row in SMALL_PANEL
    ]
    assert_same_rows(
        zscores.z_scores(statements(spark, rows_in_cents)), zscores.z_scores(panel)
    )


def test_custom_z_model_changes_score_and_zone(panel):
    model = ZModel(coefficients=(0, 0, 0, 0, 2), distress_limit=1.0, safe_limit=2.1)
    scores = collect_by_key(
        zscores.z_scores(panel, model).where("year = 2024"), "ticker"
    )
    assert {ticker: (row.z_score, row.zone) for ticker, row in scores.items()} == {
        "AAA": (2.4, "Safe"),
        "BBB": (1.8, "Grey"),
        "CCC": (1.0, "Distress"),
    }


def test_year_with_missing_cash_flow_is_skipped(spark, panel):
    partial_cash_flow_df = make_df(spark, CASH_FLOW, SMALL_PANEL[1:])
    incomplete_panel = panel._replace(cash_flow=partial_cash_flow_df)
    latest = collect_by_key(
        composite.compute_latest_scores(
            composite.build_metric_panel(incomplete_panel), "free_cash_flow"
        ),
        "ticker",
    )
    assert {
        ticker: (row.year, row.free_cash_flow) for ticker, row in latest.items()
    } == {
        "AAA": (2023, 60),
        "BBB": (2024, 30),
        "CCC": (2024, -50),
        "DDD": (2023, 0),
    }
    assert sorted(
        map(tuple, coverage.find_unscored_company_years(incomplete_panel).collect())
    ) == [
        ("AAA", 2024, True, True, False, True, 1000, True),
        ("EEE", 2024, True, True, True, True, 0, False),
    ]


def test_key_integrity_distinguishes_duplicates_from_conflicts(spark):
    duplicate_rows = [("A", 2024, 1.0, 2.0, 3.0)] * 3
    conflicting_rows = [("B", 2024, 1.0, None, 3.0), ("B", 2024, None, 1.0, 3.0)]
    null_key_rows = [
        (None, 2024, 1.0, 2.0, 3.0),
        ("C", None, 1.0, 2.0, 3.0),
        ("C", None, 0.0, 0.0, 0.0),
    ]
    integrity_df = coverage.check_key_integrity(
        make_df(spark, CASH_FLOW, duplicate_rows + conflicting_rows + null_key_rows),
        CASH_FLOW,
    )
    assert tuple(integrity_df.first()) == ("cash_flow", 8, 3, 3, 1)


def test_single_row_scales_to_midpoint_and_empty_input_returns_no_rows(spark):
    single_row_df = composite.build_metric_panel(
        statements(
            spark,
            [make_company_year("A", 2024, market_cap=None, total_liabilities=5.0)],
        )
    )
    (row,) = composite.build_composite_panel(single_row_df).collect()
    assert (row.z_score, row.altman_score, row.efficiency_score) == (0, 50, 80)
    empty_df = single_row_df.where("year < 0")
    assert (
        composite.build_composite_panel(empty_df).collect()
        == composite.summarize_scaling_bounds(empty_df).collect()
        == []
    )


def test_ties_are_broken_by_ticker_order(spark):
    tied_rows = [
        row | {"ticker": ticker}
        for row in SMALL_PANEL
        if row["ticker"] == "CCC"
        for ticker in ("ccc", "CCC-B")
    ]
    metrics_df = composite.build_metric_panel(
        statements(spark, tied_rows + SMALL_PANEL)
    )
    ranking = sorted(
        reports.distress_ranking(
            composite.compute_latest_scores(metrics_df, "zone")
        ).collect()
    )
    assert [row.ticker for row in ranking] == [
        "CCC",
        "CCC-B",
        "ccc",
        "DDD",
        "BBB",
        "AAA",
    ]
    assert [row.assessment for row in ranking] == ["High Risk"] * 4 + ["Low Risk"] * 2
    leverage_bounds = collect_by_key(
        composite.summarize_scaling_bounds(metrics_df), "metric"
    )["debt_to_equity"]
    assert tuple(leverage_bounds) == (
        "debt_to_equity",
        -11,
        "CCC",
        2024,
        19,
        "CCC",
        2023,
    )


def test_winsorizing_prevents_outlier_from_compressing_scores(spark):
    rows = [
        *make_random_panel(150, [2024]),
        make_company_year("WILD", 2024, revenue=1e12),
    ]
    metrics_df = composite.build_metric_panel(statements(spark, rows))

    def compute_inlier_stddev(scores_df) -> float:
        return (
            scores_df.where("ticker != 'WILD'")
            .selectExpr("stddev(altman_score)")
            .first()[0]
        )

    assert compute_inlier_stddev(composite.build_composite_panel(metrics_df)) < 0.001
    assert (
        compute_inlier_stddev(
            composite_variants.compute_winsorized_composite(metrics_df)
        )
        > 20
    )


def test_z_report_assigns_zone_from_unrounded_score(spark):
    rows = [
        make_company_year_with_z("A", 2023, 0.1235),
        make_company_year_with_z("A", 2024, 2.9904),
        make_company_year_with_z("B", 2024, -0.1235),
    ]
    z_scores_df = zscores.z_scores(
        statements(spark, [*rows, make_company_year_with_z("UNLISTED", 2024, 1.0)])
    )
    report = sorted(
        reports.z_report(
            z_scores_df, make_df(spark, COMPANIES, make_companies("B", "A"))
        ).collect()
    )
    assert [(row.line_no, row.ticker, row.z_score, row.zone) for row in report] == [
        (1, "B", -0.124, "Distress"),
        (2, "A", 2.99, "Safe"),
        (3, "A", 0.124, "Distress"),
    ]


def test_each_exit_target_independently_reaches_next_zone(spark, panel):
    targets = collect_by_key(
        zscores.compute_zone_exit_targets(zscores.build_z_panel(panel)), "ticker"
    )
    assert targets.keys() == {"BBB", "CCC", "DDD"}
    assert (
        targets["DDD"].extra_market_cap is None
        and targets["DDD"].liabilities_cut is None
    )
    baseline, target = SMALL_PANEL[4], targets["CCC"]
    deltas = {
        name.removeprefix("extra_"): target[name]
        for name in target.asDict()
        if name.startswith("extra_")
    }
    deltas["total_liabilities"] = -target.liabilities_cut
    adjusted_rows = [
        baseline | {"ticker": column, column: baseline[column] + delta}
        for column, delta in deltas.items()
    ]
    assert [
        row.z_score
        for row in zscores.z_scores(statements(spark, adjusted_rows)).collect()
    ] == pytest.approx([1.81] * 6)


def test_heatmap_keeps_null_cells_and_unscored_companies(spark, panel):
    scores_df = composite.build_composite_panel(composite.build_metric_panel(panel))
    companies_df = make_df(spark, COMPANIES, make_companies("BBB", "EEE"))
    years = charts.collect_axis_values(scores_df, "year")
    matrix = collect_by_key(
        charts.build_heatmap_matrix(scores_df, companies_df, years), "ticker"
    )
    assert years == [2022, 2023, 2024]
    assert matrix["BBB"][3:] == pytest.approx((7.2148, None, 14.1348), abs=1e-4)
    assert matrix["EEE"][3:] == (None, None, None)
    cells = collect_by_key(
        charts.build_heatmap_cells(scores_df, companies_df, years), "ticker", "year"
    )
    assert {key: row.distress_probability for key, row in cells.items()} == {
        (ticker, year): row[str(year)]
        for ticker, row in matrix.items()
        for year in years
    }


def test_stress_comparison_sanitizes_scenario_names_into_unique_columns(spark):
    results_df = make_df(
        spark, STRESS_RESULTS, [("A", "It's Bad", 2024, 2.0, 10.0, 1.5)]
    )
    companies_df = make_df(spark, COMPANIES, make_companies("A"))
    (row,) = charts.stress_comparison(
        results_df, companies_df, ["It's Bad", "Calm"]
    ).collect()
    assert (row.baseline_z, row.it_s_bad_z, row.calm_z) == (2.0, 1.5, None)
    (row,) = charts.stress_comparison(
        results_df, companies_df, ["it-s bad", "It's Bad", "Baseline"]
    ).collect()
    assert (row.baseline_z, row.it_s_bad_z, row.it_s_bad_2_z, row.baseline_2_z) == (
        2.0,
        None,
        1.5,
        None,
    )


def test_benchmark_quartiles_are_within_rank_error(spark):
    rows = make_random_panel(3000, [2024])
    metrics_df = composite.build_metric_panel(statements(spark, rows))
    companies_df = make_df(
        spark, COMPANIES, make_companies(*(row["ticker"] for row in rows[1:]))
    )
    benchmarks = collect_by_key(
        sectors.compute_ratio_benchmarks(metrics_df, companies_df), "sector", "metric"
    )
    metals_table = metrics_df.where("ticker != 'C0000'").toArrow()
    for metric in composite.SCORING_INPUT_COLUMNS:
        row, values, unknown_row = (
            benchmarks["Metals", metric],
            metals_table[metric].to_numpy(),
            benchmarks["Unknown", metric],
        )
        assert (row.n_values, row.min_value, row.max_value) == (
            2999,
            values.min(),
            values.max(),
        )
        ranks = [
            (values <= quartile).mean() for quartile in (row.p25, row.p50, row.p75)
        ]
        assert ranks == pytest.approx([0.25, 0.5, 0.75], abs=0.005)
        assert (
            unknown_row.n_values == 1
            and unknown_row.min_value
            == unknown_row.p25
            == unknown_row.p75
            == unknown_row.max_value
        )
