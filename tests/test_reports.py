"""Test the built-in reports on a synthetic panel small enough to verify by hand.

In `make_company_year_with_z` rows, only Z and asset turnover (which equals Z) vary; the other five inputs scale to 50.
If n is Z min-max scaled to 0-100, the composite score is 35 + 0.49 n. Here Z ranges from 1 to 6, so n = 20 (Z - 1).
"""

import math
from datetime import date, datetime

import pytest
from pytest import approx

from brinkwatch.queries.catalog import discover_queries
from brinkwatch.sources.schemas import (
    COMPANIES,
    DISTRESS_EVENTS,
    FETCH_LOG,
    MARKET_QUOTES,
    SCENARIOS,
    STATEMENT_ITEMS,
    STATEMENT_TABLES,
    SUPPLIED_SHOCKS,
)
from tests.builders import (
    make_statement_item,
    make_companies,
    make_company_year,
    write_input_tables,
    make_company_year_with_z,
)
from tests.support import get_sample_dir

Z = {
    ("A", 2020): 1.0,
    ("A", 2021): 1.5,
    ("A", 2023): 5.0,
    ("B", 2022): 3.0,
    ("B", 2023): 2.0,
    ("C", 2023): 2.0,
}
Z["unlisted", 2023] = 6.0
PANEL = [
    *(make_company_year_with_z(*key, z) for key, z in Z.items()),
    make_company_year("D", 2023, total_assets=0.0),
]
RECORDED_AT = datetime(2026, 1, 1)
EVENTS = [
    ("A", date(2022, 5, 1)),
    ("A", date(2022, 2, 1)),
    ("B", date(2024, 1, 1)),
    ("C", date(2020, 1, 1)),
    ("C", None),
]
# The feed raises the maximum Z to 11, adds ticker NEW, and restates 2023 for B and C without a balance sheet.
FEED_ITEMS = [
    *(
        make_statement_item(ticker, amount, "1")
        for ticker in ("A", "NEW")
        for amount in ("total_assets", "total_liabilities")
    ),
    make_statement_item("A", "revenue", "11"),
    make_statement_item("NEW", "revenue", "4"),
    *(
        make_statement_item(ticker, "revenue", "2", period_end=date(2023, 12, 31))
        for ticker in "BC"
    ),
]
TABLES = dict.fromkeys(STATEMENT_TABLES, PANEL) | {
    COMPANIES: [
        ("B", "B Works", 1, "Metals"),
        ("A", None, 5, "Metals"),
        ("C", "C Works", 5, None),
        ("NEW", None, 9, None),
    ],
    STATEMENT_ITEMS: FEED_ITEMS,
    FETCH_LOG: [],
    DISTRESS_EVENTS: [
        (event_id, *event, None, RECORDED_AT)
        for event_id, event in enumerate(EVENTS * 2)
    ],
    SCENARIOS: [("Halved", *[0.0] * 6, "Sales halve")],
    SUPPLIED_SHOCKS: [
        (0, "Halved", -0.5, 0.0, 0.0),
        *((n, "Boom", n / 10, 0.0, 0.0) for n in (1, 2, 3)),
    ],
}


def expected_distress_percent(score: float) -> float:
    return 100 / (1 + math.exp(0.1 * (score - 50)))


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a report and collects the selected columns as sorted tuples.

    The report reads the default input tables unless they are overridden.
    """

    def run_report(
        name: str, columns: str = "*", panel: list | None = None, **overrides
    ) -> list[tuple]:
        tables = (
            TABLES
            | dict.fromkeys(STATEMENT_TABLES, panel or PANEL)
            | {MARKET_QUOTES: []}
        )
        input_dir = write_input_tables(
            tmp_path,
            {table: overrides.get(table.name, rows) for table, rows in tables.items()},
        )
        return sorted(
            map(
                tuple,
                discover_queries()[name](spark, input_dir)
                .select(*columns.split())
                .collect(),
            )
        )

    return run_report


def close(rows: list[tuple]) -> list:
    return [approx(row) for row in rows]


def test_coverage_handles_year_gaps_empty_statements_and_unlisted_tickers(report):
    assert report("statement_coverage") == [
        ("A", 3, 2020, 2023),
        ("B", 2, 2022, 2023),
        *((ticker, 1, 2023, 2023) for ticker in ("C", "D", "unlisted")),
    ]


def test_timeline_numbers_points_consecutively_and_flags_latest(report):
    assert report("z_timeline") == [
        ("A", None, 5, 2020, 1.0, 1, False),
        ("A", None, 5, 2021, 1.5, 2, False),
        ("A", None, 5, 2023, 5.0, 3, True),
        ("B", "B Works", 1, 2022, 3.0, 1, False),
        ("B", "B Works", 1, 2023, 2.0, 2, True),
        ("C", "C Works", 5, 2023, 2.0, 1, True),
    ]


def test_profile_scales_over_all_years_and_does_not_clamp(report):
    rows = report("category_profile", "ticker axis_no year category score")
    assert len(rows) == 4 * 4
    axes = [
        (1, "Altman Z-Score", 80),
        (2, "Profitability", 50),
        (3, "Liquidity", 50),
        (4, "Efficiency", 98),
    ]
    assert rows[:4] == close(
        [("A", axis_no, 2023, category, score) for axis_no, category, score in axes]
    )
    assert rows[-1] == approx(("unlisted", 4, 2023, "Efficiency", 110))


def test_inputs_are_min_max_scaled_and_constant_inputs_scale_to_50(report):
    rows = report(
        "scaled_inputs",
        "ticker year scaled_z_score scaled_asset_turnover scaled_debt_to_equity",
    )
    assert rows == close(
        [(*key, 20 * (z - 1), 20 * (z - 1), 50) for key, z in Z.items()]
    )


def test_composite_report_follows_list_order_and_includes_unlisted_tickers_in_scaling(
    report,
):
    assert report(
        "composite_report",
        "line_no ticker year altman_score composite_score distress_label",
    ) == [
        (1, "B", 2023, 20.0, 44.8, "62.7%"),
        (2, "B", 2022, 40.0, 54.6, "38.7%"),
        (3, "A", 2023, 80.0, 74.2, "8.2%"),
        (4, "A", 2021, 10.0, 39.9, "73.3%"),
        (5, "A", 2020, 0.0, 35.0, "81.8%"),
        (6, "C", 2023, 20.0, 44.8, "62.7%"),
    ]


def test_sector_summary_rolls_up_to_year_totals(report):
    rows = report("sector_zone_summary")
    assert rows[:2] == [
        (2020, "All", True, 1, 0, 0, 1, 1.0, 1, 1),
        (2020, "Metals", False, 1, 0, 0, 1, 1.0, 1, 1),
    ]
    assert rows[-3:] == [
        (2023, "All", True, 4, 2, 2, 0, 3.5, 4, 0),
        (2023, "Metals", False, 2, 1, 1, 0, 3.5, 2, 0),
        (2023, "Unknown", False, 2, 1, 1, 0, 4.0, 2, 0),
    ]


def test_relative_scores_are_computed_within_sector_and_year(report):
    rows = report(
        "sector_relative_scores",
        "ticker year sector n_peers sector_score sector_rank panel_probability",
    )
    assert rows[2:] == close(
        [
            ("A", 2023, "Metals", 2, 84, 2, expected_distress_percent(74.2)),
            ("B", 2022, "Metals", 1, 59.5, 1, expected_distress_percent(54.6)),
            ("B", 2023, "Metals", 2, 35, 1, expected_distress_percent(44.8)),
            ("C", 2023, "Unknown", 2, 35, 1, expected_distress_percent(44.8)),
            ("unlisted", 2023, "Unknown", 2, 84, 2, expected_distress_percent(84)),
        ]
    )


def test_documented_weights_lower_scores_and_can_change_assessment(report):
    columns = "ticker coded_score documented_score coded_rank documented_rank documented_assessment assessment_changed"
    assert report("weight_preset_comparison", columns) == close(
        [
            ("A", 74.2, 64.7, 3, 3, "Low Risk", False),
            ("B", 44.8, 35.3, 1, 1, "High Risk", True),
            ("C", 44.8, 35.3, 2, 2, "High Risk", True),
            ("unlisted", 84, 74.5, 4, 4, "Low Risk", False),
        ]
    )


def test_only_values_strictly_outside_percentile_bounds_count_as_clipped(report):
    panel = [
        make_company_year_with_z(f"T{n:03d}", 2023, float(n) if n < 100 else 1e6)
        for n in range(101)
    ]
    rows = report("outlier_proof_composite", "ticker altman_score n_clipped", panel)
    assert [rows[n][1:] for n in (0, 1, 50, 99, 100)] == close(
        [(0, 2), (0, 0), (50, 0), (100, 0), (100, 2)]
    )


HISTORY = [
    make_company_year(ticker, year, revenue=revenue, ebit=ebit, total_assets=assets)
    for ticker, year, revenue, ebit, assets in [
        ("A", 2020, 100.0, 10.0, 100.0),
        ("A", 2021, 50.0, 4.0, 80.0),
        ("A", 2022, 100.0, 8.0, 80.0),
        ("B", 2020, 100.0, 10.0, 100.0),
        ("B", 2021, 90.0, 9.0, 100.0),
        ("B", 2023, 1.0, 1.0, 100.0),
        ("LONE", 2020, 100.0, 10.0, 100.0),
        ("LONE", 2021, 80.0, 8.0, 100.0),
        ("LOSS", 2020, 100.0, -1.0, 100.0),
        ("LOSS", 2021, 100.0, 1.0, 100.0),
    ]
]
SECTOR_COMPANIES = make_companies("A", "B") + make_companies("LONE", sector="Glass")


def test_historical_shocks_use_consecutive_profitable_years(report):
    sqrt_2 = math.sqrt(2)
    assert report(
        "historical_shock_estimates", panel=HISTORY, companies=SECTOR_COMPANIES
    ) == close(
        [
            ("Glass", 2021, 1, -0.2, None, 0, None, 0, None),
            (
                "Metals",
                2021,
                2,
                -0.3,
                0.2 * sqrt_2,
                0.1,
                0.1 * sqrt_2,
                -0.1,
                0.1 * sqrt_2,
            ),
            ("Metals", 2022, 1, 1, None, 0, None, 0, None),
        ]
    )


def test_worst_year_replay_includes_every_company(spark, report):
    columns = "ticker replayed_year n_pairs stressed_revenue stressed_ebit stressed_assets stressed_z stressed_zone"
    assert report(
        "worst_year_replay", columns, HISTORY, companies=SECTOR_COMPANIES
    ) == close(
        [
            ("A", 2021, 2, 70, 5.04, 72, (70 + 3.3 * 5.04) / 72, "Distress"),
            ("B", 2021, 2, 0.7, 0.63, 90, (0.7 + 3.3 * 0.63) / 90, "Distress"),
            ("LONE", 2021, 1, 64, 6.4, 100, 0.8512, "Distress"),
            ("LOSS", *[None] * 7),
        ]
    )
    assert (
        discover_queries()["worst_year_replay"](
            spark, get_sample_dir("sf0.001")
        ).count()
        == 19
    )


# Tickers "a" and "Z" differ only in market cap, so their Z changes are equal up to rounding. Uppercase sorts first.
TIED_ROWS = [
    make_company_year_with_z("a", 2023, 0.7) | {"market_cap": 1234.567},
    make_company_year_with_z("Z", 2023, 0.7),
    make_company_year_with_z("M", 2023, 0.1),
]


def test_scenario_ranks_break_ties_by_ticker_and_include_gains(report):
    assert report(
        "scenario_vulnerability",
        "scenario vulnerability_rank ticker description z_change",
        TIED_ROWS,
    ) == close(
        [
            ("Boom", 1, "M", None, 0.02),
            ("Boom", 2, "Z", None, 0.14),
            ("Boom", 3, "a", None, 0.14),
            ("Halved", 1, "Z", "Sales halve", -0.35),
            ("Halved", 2, "a", "Sales halve", -0.35),
            ("Halved", 3, "M", "Sales halve", -0.05),
        ]
    )


def test_overall_vulnerability_weights_scenarios_equally_and_flags_one_company(report):
    expected = [
        ("M", 2, -0.015, False),
        ("Z", 2, -0.105, True),
        ("a", 2, -0.105, False),
    ]
    assert report("overall_vulnerability", panel=TIED_ROWS) == close(expected)
    assert report("most_vulnerable", panel=TIED_ROWS) == close([("Z", 2, -0.105)])
    assert report("overall_vulnerability", supplied_shocks=[]) == []


def test_composite_refresh_rescales_unchanged_rows_and_keeps_stale_rows(report):
    assert report(
        "refresh_composite_scores",
        "ticker year state composite_score previous_probability",
    ) == close(
        [
            ("A", 2020, "current", 35, expected_distress_percent(35)),
            ("A", 2021, "current", 37.45, expected_distress_percent(39.9)),
            ("A", 2023, "current", 54.6, expected_distress_percent(74.2)),
            ("A", 2024, "added", 84, None),
            ("B", 2022, "current", 44.8, expected_distress_percent(54.6)),
            ("B", 2023, "stale", 44.8, expected_distress_percent(44.8)),
            ("C", 2023, "stale", 44.8, expected_distress_percent(44.8)),
            ("NEW", 2024, "added", 49.7, None),
            ("unlisted", 2023, "current", 59.5, expected_distress_percent(84)),
        ]
    )


def test_stress_refresh_replaces_results_with_later_or_earlier_years(report):
    rows = report(
        "refresh_stress_results", "scenario ticker state year previous_year median_z"
    )
    assert [row[1:] for row in rows if row[0] == "Halved"] == [
        ("A", "current", 2024, 2023, 5.5),
        ("B", "current", 2022, 2023, 1.5),
        ("C", "stale", 2023, 2023, 1.0),
        ("NEW", "added", 2024, None, 2.0),
        ("unlisted", "current", 2023, 2023, 3.0),
    ]


def test_change_log_distinguishes_null_from_zero(report):
    panel = [
        make_company_year_with_z("B", 2023, 2.0) | {"market_cap": None},
        make_company_year_with_z("C", 2023, 2.0),
    ]
    rows = report(
        "upsert_change_log", "ticker table_name action changed_columns n_zeroed", panel
    )
    assert len(rows) == 4 * 4 and {
        row[2:] for row in rows if row[0] in ("A", "NEW")
    } == {("insert", "", 0)}
    assert rows[4:8] == [
        ("B", "balance_sheet", "update", "total_assets,total_liabilities", 2),
        ("B", "cash_flow", "unchanged", "", 0),
        ("B", "income_statement", "unchanged", "", 0),
        ("B", "market_data", "update", "market_cap", 0),
    ]
    assert rows[11] == ("C", "market_data", "unchanged", "", 0)


def test_zone_impact_lists_only_zone_changes_and_newly_unscored_rows(report):
    panel = [
        make_company_year_with_z("A", 2024, 1.0),
        make_company_year_with_z("NEW", 2024, 3.5),
        make_company_year_with_z("B", 2023, 2.0),
    ]
    assert report(
        "load_zone_impact", "ticker year stored_zone loaded_zone loaded_z", panel
    ) == [
        ("A", 2024, "Distress", "Safe", 11.0),
        ("B", 2023, "Grey", "Unscored", None),
    ]


def test_value_parsing_keeps_all_items_for_listed_tickers(report):
    expected_amounts = {
        " +1.5e3 ": 1500.0,
        "0": 0.0,
        "1,250": None,
        "(500)": None,
        "NaN": None,
        "": None,
        None: None,
    }
    items = [
        *(
            make_statement_item("A", "revenue", raw_value)
            for raw_value in expected_amounts
        ),
        make_statement_item("a", "revenue", "1"),
        make_statement_item(None, "revenue", "1"),
    ]
    rows = report(
        "clean_values", "item_id value amount is_readable", statement_items=items
    )
    assert [row[1:] for row in rows] == [
        (raw_value, amount or 0, amount is not None)
        for raw_value, amount in expected_amounts.items()
    ]


def test_integrity_check_detects_microsecond_and_null_conflicts(report):
    noon = datetime(2025, 1, 1, 12)
    quotes = [
        (1, "A", noon, 1.0),
        (1, "A", noon.replace(microsecond=800), 1.0),
        *[(2, "A", noon, None)] * 2,
    ]
    quotes += [(3, None, noon, 1.0), (3, "", noon, 1.0)]
    assert ("market_quotes", 6, 0, 3, 2) in report(
        "input_integrity", market_quotes=quotes
    )
