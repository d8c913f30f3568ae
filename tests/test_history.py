"""Tests for Z-score history across annual statements, market quotes and quarterly reports."""

from datetime import date, datetime

import pytest

from brinkwatch.operators import market, quarterly, z_history, zscores
from brinkwatch.sources.schemas import COMPANIES, MARKET_QUOTES, QUARTERLY_REPORTS
from tests.builders import (
    make_companies,
    make_df,
    make_quarterly_report,
    statements,
    make_company_year_with_z,
)
from tests.support import collect_by_key

Z_SCORE_HISTORIES = {
    "A": {2018: 1.0, 2019: 0.5, 2020: 0.5, 2021: 2.5, 2022: 1.81},
    "B": {2018: 1.5, 2020: 3.5, 2021: 2.0, 2022: 2.05},
    "C": {2019: 4.0},
    "D": {2018: 2.0, 2022: 3.0},
}


@pytest.fixture(scope="module")
def panel(spark):
    rows = [
        make_company_year_with_z(ticker, year, z)
        for ticker, history in Z_SCORE_HISTORIES.items()
        for year, z in history.items()
    ]
    return zscores.build_z_panel(statements(spark, rows))


def test_trend_uses_previous_scored_year_across_gaps(spark, panel):
    trends = collect_by_key(
        z_history.z_trend(
            panel, make_df(spark, COMPANIES, make_companies(*Z_SCORE_HISTORIES))
        ),
        "ticker",
    )
    assert {
        ticker: (row.previous_year, row.trend) for ticker, row in trends.items()
    } == {
        "A": (2021, "Declining"),
        "B": (2021, "Stable"),
        "C": (None, "N/A"),
        "D": (2018, "Improving"),
    }


def test_unchanged_score_has_no_main_driver(panel):
    effects = collect_by_key(z_history.decompose_z_changes(panel), "ticker", "year")
    assert (effects["A", 2019].effect_x5, effects["A", 2019].main_driver) == (
        -0.5,
        "x5",
    )
    assert effects["A", 2020].main_driver is None


def test_distress_spells_are_classified_as_recovered_gap_or_ongoing(panel):
    assert sorted(map(tuple, z_history.find_distress_spells(panel).collect())) == [
        ("A", 2018, 2020, 3, 0.5, 2019, "recovered"),
        ("A", 2022, 2022, 1, 1.81, 2022, "ongoing"),
        ("B", 2018, 2018, 1, 1.5, 2018, "gap"),
    ]


def test_missing_year_counts_as_transition_to_unscored(panel):
    transitions = collect_by_key(
        z_history.build_zone_migration_matrix(panel), "year", "from_zone", "to_zone"
    )
    assert (
        transitions[2018, "Distress", "Unscored"].share
        == transitions[2018, "Distress", "Distress"].share
        == 0.5
    )
    assert max(year for year, _, _ in transitions) == 2021


def test_distress_forecast_compounds_observed_transition_probabilities(spark, panel):
    forecast = collect_by_key(
        z_history.forecast_distress(panel, make_df(spark, COMPANIES, []), horizon=3),
        "start_zone",
        "horizon",
    )
    assert [forecast["Grey", years].distress_chance for years in (1, 2, 3)] == [
        0.5,
        0.75,
        0.875,
    ]
    assert [forecast["Safe", years].distress_chance for years in (1, 2, 3)] == [
        0,
        0.5,
        0.75,
    ]


def test_point_in_time_z_uses_latest_valid_quote_as_of_year_end(spark, panel):
    quotes = [
        (2, "A", datetime(2019, 12, 31, 23, 59), 5.0),
        (1, "A", datetime(2019, 12, 31, 23, 59), 7.0),
        *(
            (3 + i, "A", datetime(2020, 6, 1), market_cap)
            for i, market_cap in enumerate(
                [None, 0.0, -1.0, float("nan"), float("inf")]
            )
        ),
        (9, "A", datetime(2022, 1, 1), 1.0),
    ]
    scores = collect_by_key(
        market.compute_point_in_time_z(
            panel, make_df(spark, MARKET_QUOTES, quotes * 2)
        ).where("ticker = 'A'"),
        "year",
    )
    assert {year: row.market_cap for year, row in scores.items()} == {
        2018: None,
        2019: 5,
        2020: 5,
        2021: 5,
        2022: 1,
    }
    assert (scores[2019].z_score, scores[2019].zone, scores[2019].stored_zone) == (
        3.5,
        "Safe",
        "Distress",
    )
    assert scores[2018].z_score is None and scores[2018].zone is None


def test_finds_zone_crossings_for_ticker_with_many_quotes(spark, panel, any_size):
    quotes = [
        (i, "A", datetime(2020, 1, 1), 10.0 if i % 3 == 2 else 1.0) for i in range(200)
    ]
    early_quote = (999, "A", datetime(2018, 6, 1), 10.0)
    crossings = collect_by_key(
        market.find_zone_crossings(
            make_df(spark, MARKET_QUOTES, [early_quote, *quotes] * 2), panel
        ),
        "quote_id",
    )
    assert crossings.keys() == {i for i in range(1, 200) if i % 3 != 1}
    assert tuple(crossings[2])[3:] == (2019, 6.5, "Distress", "Safe")


def test_trailing_scores_require_four_consecutive_quarters_and_use_amendments(spark):
    reports = [
        make_quarterly_report("A", quarter, revenue=100.0)
        for quarter in (0, 1, 2, 3, 4, 6)
    ]
    reports.append(
        make_quarterly_report("A", 1, revenue=None, amendment=1) | {"balance": None}
    )
    reports.append(make_quarterly_report(None, 5, revenue=100.0))
    scores = quarterly.compute_trailing_z(
        quarterly.get_latest_quarterly_reports(
            make_df(spark, QUARTERLY_REPORTS, reports * 2)
        )
    )
    assert {
        row.quarter_end: (row.trailing_revenue, row.z_score) for row in scores.collect()
    } == {
        date(2023, 12, 30): (300, 3.0),
        date(2024, 3, 30): (300, 3.0),
    }
