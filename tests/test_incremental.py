"""Tests that incremental scoring matches a full rescoring after every load."""

from dataclasses import replace
from datetime import date, datetime
from itertools import count

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brinkwatch.operators import composite, rescoring, zscores
from brinkwatch.operators.feed import LINE_ITEM_LABELS
from brinkwatch.parameters import DOCUMENTED_WEIGHTS, Settings
from brinkwatch.plans import incremental, stages
from brinkwatch.plans.job import Job
from brinkwatch.plans.runner import run_stages
from brinkwatch.sources import panels
from brinkwatch.sources.schemas import (
    CASH_FLOW,
    COMPANIES,
    COMPOSITE_SCORES,
    FETCH_LOG,
    SCORE_CHANGES,
    STATEMENT_ITEMS,
    STATEMENT_TABLES,
    Z_SCORES,
)
from tests.builders import (
    SMALL_PANEL,
    make_statement_item,
    make_companies,
    make_fetch_log_row,
    make_df,
    write_input_tables,
)
from tests.support import assert_same_rows, collect_by_key

ROWS_BY_COMPANY_YEAR = {(row["ticker"], row["year"]): row for row in SMALL_PANEL}
# Neither row below sets a min/max scaling bound. NOCAP has a null market cap, and NOCASH has no cash-flow statement.
BASELINE_ROW = ROWS_BY_COMPANY_YEAR["BBB", 2024]
INCOMPLETE_ROWS = [
    BASELINE_ROW | {"ticker": "NOCAP", "market_cap": None},
    BASELINE_ROW | {"ticker": "NOCASH"},
]
FETCH_ID_BY_MARKET_CAP = {600.0: 1, 2000.0: 2}
_DAY_COUNTER = count(1)


def make_filing_items(row: dict, **overrides) -> list[dict]:
    """Build the statement items for a company-year.

    The fetch ID links to the row's market cap in the fetch log. Without a match, the market cap loads as 0.
    """
    item_fields = {
        "period_end": date(row["year"], 12, 31),
        "fetch": FETCH_ID_BY_MARKET_CAP.get(row["market_cap"], 3),
    } | overrides
    return [
        make_statement_item(
            row["ticker"], line_item, str(row[line_item]), **item_fields
        )
        for line_item in LINE_ITEM_LABELS
    ]


def make_job(spark, tmp_path, items=()) -> Job:
    tables = dict.fromkeys(STATEMENT_TABLES, SMALL_PANEL + INCOMPLETE_ROWS) | {
        CASH_FLOW: SMALL_PANEL + INCOMPLETE_ROWS[:1],
        STATEMENT_ITEMS: items,
        FETCH_LOG: [
            make_fetch_log_row("any", fetch_id, f'{{"marketCap": {cap}}}')
            for cap, fetch_id in FETCH_ID_BY_MARKET_CAP.items()
        ],
        COMPANIES: make_companies("AAA", "BBB", "CCC", "NOCAP", "NOCASH"),
    }
    return Job.between(
        spark,
        write_input_tables(tmp_path / "input", tables),
        str(tmp_path / "warehouse"),
    )


def assert_equals_full_rescoring(job: Job) -> None:
    statements = job.statements()
    composite_df = composite.build_composite_panel(
        composite.build_metric_panel(statements), job.settings.composite_model
    )
    for table, expected_df in (
        (Z_SCORES, zscores.z_scores(statements)),
        (COMPOSITE_SCORES, composite_df),
    ):
        assert_same_rows(
            zscores.filter_scorable(job.warehouse.read(table), statements),
            expected_df.select(*table.columns),
        )


def load(job: Job, *rows: dict) -> tuple[dict, set]:
    """Apply and verify an incremental load, returning its change log and the (table, year) partitions written."""
    tables_before = job.warehouse.tables()
    items_df = make_df(
        job.spark,
        STATEMENT_ITEMS,
        [item for row in rows for item in make_filing_items(row)],
    )
    change_log = collect_by_key(
        incremental.apply_load(job, date(2025, 1, next(_DAY_COUNTER)), items_df),
        "ticker",
        "year",
    )
    assert_equals_full_rescoring(job)
    tables_after = job.warehouse.tables()
    new_folders = (
        (name, folder)
        for name, folders in tables_after.items()
        for folder in {*folders} - {*tables_before.get(name, ())}
    )
    return change_log, {
        (name, int(folder.rpartition("=")[2]))
        for name, folder in new_folders
        if "/year=" in folder
    }


def get_change_causes(change_log: dict, but: str = "") -> dict:
    return {key: row.cause for key, row in change_log.items() if row.cause != but}


def test_load_with_unchanged_bounds_updates_only_affected_rows_and_partitions(
    spark, tmp_path
):
    job = make_job(spark, tmp_path)
    assert incremental.ensure_scores(job) and not incremental.ensure_scores(job)

    change_log, written_partitions = load(
        job, BASELINE_ROW | {"year": 2025}, ROWS_BY_COMPANY_YEAR["AAA", 2023]
    )
    assert get_change_causes(change_log) == {("BBB", 2025): "added"}
    assert written_partitions == {
        (table.name, 2025) for table in (*STATEMENT_TABLES, Z_SCORES, COMPOSITE_SCORES)
    }

    change_log, written_partitions = load(
        job, ROWS_BY_COMPANY_YEAR["BBB", 2022] | {"gross_profit": 5.0}, *INCOMPLETE_ROWS
    )
    assert get_change_causes(change_log) == {
        ("BBB", 2022): "restated",
        ("NOCAP", 2024): "restated",
        ("NOCASH", 2024): "added",
    }
    partitions_2024 = {
        (name, 2024) for name in ("market_data", "cash_flow", "composite_scores")
    }
    assert written_partitions == {("income_statement", 2022), *partitions_2024}
    assert load(job, *INCOMPLETE_ROWS) == ({}, set())


def test_scaling_bounds_widen_narrow_and_exclude_stale_rows(
    spark, tmp_path, as_if_large
):
    job = make_job(spark, tmp_path)
    best_row = ROWS_BY_COMPANY_YEAR["AAA", 2024]
    for revenue in (5000.0, 100.0):
        change_log, _ = load(job, best_row | {"revenue": revenue})
        assert (
            get_change_causes(change_log, but="rescaled") == {("AAA", 2024): "restated"}
            and len(change_log) == 8
        )
    last_scores = change_log["AAA", 2024][-3:]

    change_log, written_partitions = load(job, best_row | {"total_assets": 0.0})
    assert (
        get_change_causes(change_log, but="rescaled") == {("AAA", 2024): "stale"}
        and change_log["AAA", 2024][-3:] == last_scores
    )
    assert len(change_log) == 8 and "z_scores" not in dict(written_partitions)
    assert (
        collect_by_key(job.warehouse.read(COMPOSITE_SCORES), "ticker", "year")[
            "AAA", 2024
        ][-2:]
        == last_scores[1:]
    )
    assert get_change_causes(load(job, best_row)[0], but="rescaled") == {
        ("AAA", 2024): "added"
    }


def test_quarterly_loads_are_atomic_resumable_and_idempotent(
    spark, tmp_path, monkeypatch
):
    fetch_times = [datetime(2025, 3, 31, 23, 59, 59, 999999), datetime(2025, 4, 1)]
    items = [
        item
        for i, ts in enumerate(fetch_times)
        for item in make_filing_items(BASELINE_ROW | {"ebit": 40.0 + i}, fetched_at=ts)
    ]
    job = make_job(spark, tmp_path, items)
    original_write = panels.write_version
    incremental.ensure_scores(job)
    tables_before = job.warehouse.tables()

    def failing_write(df, table, *args):
        if table is COMPOSITE_SCORES:
            raise InterruptedError
        return original_write(df, table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(panels, "write_version", failing_write)
        incremental.apply_quarterly_loads(job)
    assert job.warehouse.tables() == tables_before

    change_log = sorted(incremental.apply_quarterly_loads(job).collect())
    assert [row.load_end for row in change_log] == [
        date(2025, 3, 31),
        date(2025, 6, 30),
    ]
    assert {row.cause for row in change_log} == {"restated"}
    tables_after = job.warehouse.tables()
    assert sorted(incremental.apply_quarterly_loads(job).collect()) == change_log
    assert all(
        job.warehouse.tables()[t.name] == tables_after[t.name]
        for t in (*STATEMENT_TABLES, Z_SCORES, SCORE_CHANGES)
    )


def test_model_change_or_external_load_forces_full_rescoring(spark, tmp_path):
    job = make_job(
        spark, tmp_path, make_filing_items(BASELINE_ROW | {"revenue": 9000.0})
    )
    incremental.ensure_scores(job)
    run_stages(job, stages.load)
    for changed_job in (
        job,
        replace(job, settings=Settings(composite_model=DOCUMENTED_WEIGHTS)),
    ):
        assert incremental.ensure_scores(changed_job)
        assert_equals_full_rescoring(changed_job)


_YEAR_VALUES_STRATEGY = st.lists(
    st.tuples(st.integers(2020, 2022), st.integers(-3, 3)), max_size=6
)


@settings(max_examples=500, deadline=None, database=None)
@given(
    kept=_YEAR_VALUES_STRATEGY,
    retracted=_YEAR_VALUES_STRATEGY,
    added=_YEAR_VALUES_STRATEGY,
)
def test_rescanning_only_invalidated_years_gives_correct_bounds(kept, retracted, added):
    def compute_bounds(values: list) -> dict:
        return rescoring.merge_bounds_by_year(
            *({year: dict.fromkeys(composite.BOUNDS, value)} for year, value in values)
        )

    stored_bounds = compute_bounds(kept + retracted)
    years_to_rescan = rescoring.find_years_to_rescan(
        stored_bounds, compute_bounds(retracted), compute_bounds(added)
    )
    valid_bounds = {
        year: bounds
        for year, bounds in stored_bounds.items()
        if year not in years_to_rescan
    }
    recomputed_bounds = compute_bounds(
        [(year, value) for year, value in kept if year in years_to_rescan]
    )
    assert rescoring.merge_bounds_by_year(
        valid_bounds, recomputed_bounds, compute_bounds(added)
    ) == compute_bounds(kept + added)
    assert (
        rescoring.find_years_to_rescan(
            stored_bounds, compute_bounds(retracted), compute_bounds(retracted)
        )
        == []
    )
