"""Test the feed load rules on hand-written statement items. The invalid values and malformed JSON are synthetic."""

from datetime import date, datetime

import pytest

from brinkwatch.operators import feed, feed_audit
from brinkwatch.queries import loading
from brinkwatch.queries.sql import statement
from brinkwatch.session import TASK_ROWS_KEY
from brinkwatch.sources.schemas import COMPANIES, FETCH_LOG, STATEMENT_ITEMS
from tests.builders import (
    make_statement_item,
    make_companies,
    make_fetch_log_row,
    make_df,
)
from tests.support import (
    assert_same_rows,
    configured,
    collect_by_key,
    run_duckdb_sql,
    get_sample_dir,
)


@pytest.fixture
def companies(spark):
    return make_df(spark, COMPANIES, make_companies("A", "B", "C", "D"))


def test_company_year_uses_only_its_latest_fetch(spark, companies):
    items = [
        make_statement_item("A", "revenue", "100", fetch=2),
        make_statement_item("A", "revenue", "110", fetch=2),
        make_statement_item("A", "net_income", "9", fetch=2),
        make_statement_item("A", "net_income", "n/a", fetch=2),
        make_statement_item("A", "current_assets", "50", fetch=2),
        make_statement_item("A", "operating_cash_flow", "30", fetch=2),
        make_statement_item("A", "capital_expenditure", "12", fetch=2),
        make_statement_item("A", "revenue", "90", fetch=1),
        make_statement_item("A", "ebit", "20", fetch=1),
        make_statement_item("A", "total_assets", "999", fetch=3),
    ]
    (row,) = feed.build_company_years(
        make_df(spark, STATEMENT_ITEMS, items * 2), companies
    ).collect()
    assert (row.fetch_id, row.revenue, row.net_income, row.ebit, row.total_assets) == (
        2,
        110,
        0,
        0,
        0,
    )
    assert (row.working_capital, row.free_cash_flow) == (50, 18)


def test_labels_dates_and_tickers_must_match_exactly(spark, companies):
    items = [
        make_statement_item("A", "revenue", "1", line_item="total revenue"),
        make_statement_item("A", "net_income", "2", statement="cashflow"),
        make_statement_item("A", "total_assets", "3", period_end=date(2024, 12, 30)),
        make_statement_item("a", "revenue", "4"),
        make_statement_item("B", "total_assets", "5"),
    ]
    (row,) = feed.build_company_years(
        make_df(spark, STATEMENT_ITEMS, items), companies
    ).collect()
    assert row.ticker == "A"
    assert {row[column] for column in feed.AMOUNT_COLUMNS} == {0}


def test_company_year_prioritizes_fetch_time_over_fetch_id_and_uses_latest_period(
    spark, companies
):
    items = [
        make_statement_item("A", "revenue", "1", fetch=9),
        make_statement_item(
            "A", "revenue", "2", fetch=1, fetched_at=datetime(2026, 1, 1)
        ),
        make_statement_item("B", "revenue", "3", period_end=date(2024, 12, 28)),
        make_statement_item("B", "revenue", "4", period_end=date(2024, 1, 2)),
    ]
    company_years = collect_by_key(
        feed.build_company_years(make_df(spark, STATEMENT_ITEMS, items), companies),
        "ticker",
    )
    assert (company_years["A"].revenue, company_years["B"].revenue) == (2, 3)


def test_market_cap_parsing_requires_single_valid_json_object(spark):
    expected = {
        '{"marketCap": 12}': (12, "ok"),
        ' {"old": {"marketCap": 1}, "marketCap": " 1.5e3 "}\n': (1500, "ok"),
        '{"marketCap": 1, "marketCap": -2}': (-2, "ok"),
        None: (0, "no_info"),
        '{"old": {"marketCap": 1}}': (0, "absent"),
        '{"MarketCap": 1}': (0, "absent"),
        '{"marketCap": null}': (0, "absent"),
    }
    for value in ('"1.2B"', "true", "[1]", "1e999", '""'):
        expected['{"marketCap": ' + value + "}"] = (0, "not_numeric")
    for suffix in ("1} x", "1},{}", "1},{}]", "NaN}", "1,}", '1, "name": "cut'):
        expected['{"marketCap": ' + suffix] = (0, "bad_json")
    for payload in ("", "null", "12", '[{"marketCap": 1}]', "{'marketCap': 1}"):
        expected[payload] = (0, "bad_json")
    log_rows = [
        make_fetch_log_row("A", fetch_id, info)
        for fetch_id, info in enumerate(expected, start=1)
    ]
    market_caps = collect_by_key(
        feed.get_distinct_market_caps(make_df(spark, FETCH_LOG, log_rows * 2)),
        "fetch_id",
    )
    assert {
        info: (market_caps[fetch_id].market_cap, market_caps[fetch_id].cap_status)
        for fetch_id, info in enumerate(expected, start=1)
    } == expected


def test_company_year_uses_market_cap_from_same_fetch(spark, companies, any_size):
    items_df = make_df(
        spark,
        STATEMENT_ITEMS,
        [
            make_statement_item("A", "revenue", "1", fetch=1),
            make_statement_item("B", "revenue", "1", fetch=3),
        ],
    )
    fetch_log_df = make_df(
        spark,
        FETCH_LOG,
        [
            make_fetch_log_row("A", 1, '{"marketCap": 5}'),
            make_fetch_log_row("A", 2, '{"marketCap": 6}'),
        ],
    )
    batch = collect_by_key(
        feed.build_load_batch(items_df, fetch_log_df, companies), "ticker"
    )
    assert (batch["A"].market_cap, batch["B"].market_cap) == (5, 0)


def test_rejected_items_report_first_matching_reason(spark, companies, any_size):
    items_by_reason = {
        "no_ticker": make_statement_item(None, "revenue", "1", statement=None),
        "unlisted_ticker": make_statement_item("A ", "revenue", "1", period_end=None),
        "bad_statement": make_statement_item(
            "A", "revenue", "1", statement=None, line_item=None
        ),
        "no_line_item": make_statement_item(
            "A", "revenue", "1", line_item=None, period_end=None
        ),
        "no_period_end": make_statement_item("A", "revenue", "1", period_end=None),
    }
    accepted_item = make_statement_item(
        "A", "revenue", "garbled", line_item="Unheard Of"
    )
    rejected_df = feed.rejected_items(
        make_df(
            spark, STATEMENT_ITEMS, [*items_by_reason.values(), accepted_item] * 50
        ),
        companies,
    )
    assert {
        reason: row.item_id
        for reason, row in collect_by_key(rejected_df, "reason").items()
    } == {reason: item["item_id"] for reason, item in items_by_reason.items()}


def test_load_status_reflects_latest_fetch(spark, companies):
    items = [
        make_statement_item("A", "revenue", "1"),
        make_statement_item("B", "revenue", "1"),
        make_statement_item("C", "revenue", "1", period_end=None),
    ]
    log_rows = [
        make_fetch_log_row("A", 1),
        make_fetch_log_row("A", 2, error="timeout"),
        make_fetch_log_row("B", 3, error="timeout"),
        make_fetch_log_row("B", 4),
        make_fetch_log_row("C", 5),
    ]
    status_df = feed_audit.preview_load_status(
        make_df(spark, STATEMENT_ITEMS, items * 2),
        make_df(spark, FETCH_LOG, log_rows * 2),
        companies,
    )
    assert sorted(map(tuple, status_df.collect())) == [
        ("A", 2, 1, "timeout", 1, 0, "failed"),
        ("B", 2, 1, None, 1, 0, "loaded"),
        ("C", 1, 0, None, 0, 1, "empty"),
        ("D", 0, 0, None, 0, 0, "not_fetched"),
    ]


def test_zero_fill_audit_distinguishes_missing_null_and_reported_zero(spark, companies):
    items = [
        make_statement_item("A", "ebit", "1"),
        make_statement_item("B", "revenue", None),
        make_statement_item("C", "revenue", "-0.0"),
        make_statement_item("D", "revenue", "3"),
    ]
    audit = collect_by_key(
        feed_audit.audit_zero_fills(make_df(spark, STATEMENT_ITEMS, items), companies),
        "amount",
    )
    assert audit.keys() == feed.LINE_ITEM_LABELS.keys()
    assert tuple(audit["revenue"]) == (2024, "revenue", 4, 1, 1, 1, 1)


def test_misaligned_periods_report_offset_from_nearest_income_date(
    spark, companies, any_size
):
    items = [
        make_statement_item("A", "revenue", "1", period_end=date(2024, 6, 10)),
        make_statement_item("A", "revenue", "1", period_end=date(2024, 6, 20)),
        *(
            make_statement_item("A", "total_assets", "1", period_end=date(2024, 6, day))
            for day in (9, 10, 15, 15, 16, 30)
        ),
        make_statement_item(
            "A", "operating_cash_flow", "1", fetch=2, period_end=date(2024, 6, 20)
        ),
    ]
    actual = feed_audit.find_misaligned_periods(
        make_df(spark, STATEMENT_ITEMS, items * 2), companies
    ).collect()
    assert {row.period_end.day: (row.n_items, row.days_off) for row in actual} == {
        9: (1, -1),
        15: (2, 5),
        16: (1, -4),
        30: (1, 10),
        20: (1, None),
    }


def test_restatements_compare_numerically_and_skip_unparseable_values(
    spark, companies, any_size
):
    values = ["1500.0", "1.5E3", "n/a", "1600", "1500", "1500", "1700"]
    items = [
        make_statement_item("A", "revenue", value, fetch=fetch_id)
        for fetch_id, value in enumerate(values, start=1)
    ]
    items += [
        make_statement_item("A", "revenue", None, fetch=7),
        make_statement_item("X", "ebit", "1"),
        make_statement_item("X", "ebit", "2", fetch=2),
    ]
    history_df = feed_audit.build_restatement_history(
        make_df(spark, STATEMENT_ITEMS, items * 2), companies
    )
    changes = sorted(
        (row.revision, row.fetch_id, row.old_value, row.new_value)
        for row in history_df.collect()
    )
    assert changes == [(1, 4, 1500, 1600), (2, 5, 1600, 1500)]


def test_restatements_checkpoint_rows_only_when_a_period_is_skewed(
    spark, companies, monkeypatch
):
    items = [
        make_statement_item("A", "revenue", value, fetch=day)
        for day in range(1, 29)
        for value in ("9", str(day // 2 % 3))
    ]
    items += [
        make_statement_item(ticker, "ebit", str(day), fetch=day)
        for ticker in "BX"
        for day in (1, 2, 3)
    ]
    items_df = make_df(
        spark,
        STATEMENT_ITEMS,
        [*items, make_statement_item("A", "revenue", "n/a", fetch=4)],
    )
    checkpointed_dfs = []
    original_checkpoint = type(items_df).checkpoint
    monkeypatch.setattr(
        type(items_df),
        "checkpoint",
        lambda df: checkpointed_dfs.append(original_checkpoint(df))
        or checkpointed_dfs[-1],
    )
    history = feed_audit.build_restatement_history(items_df, companies).toArrow()
    assert history.num_rows == 14 + 2 and all(df.isEmpty() for df in checkpointed_dfs)
    with configured(spark, {TASK_ROWS_KEY: "40"}):
        assert_same_rows(
            feed_audit.build_restatement_history(items_df, companies), history
        )
    assert not all(df.isEmpty() for df in checkpointed_dfs)


def test_feed_profile_estimates_are_close_to_exact_counts(spark):
    data_dir = get_sample_dir("sf0.1")
    exact_profile = run_duckdb_sql(
        statement("exact_feed_profile"), data_dir
    ).to_pylist()
    approx_profile = collect_by_key(
        loading.approx_feed_profile(spark, data_dir), "statement", "line_item"
    )
    assert len(approx_profile) == len(exact_profile)
    for expected in exact_profile:
        row = approx_profile[expected["statement"], expected["line_item"]]
        assert all(
            row[column] == expected[column]
            for column in ("n_rows", "first_seen", "last_seen")
        )
        assert (row.approx_tickers, row.approx_cells) == pytest.approx(
            (expected["tickers"], expected["cells"]), rel=0.04
        )
