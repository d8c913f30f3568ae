"""Tests for input reconciliation: imports with null or duplicate keys, the load ledger, and scoring input drift."""

import math
import re
from datetime import date

import numpy as np
import pytest

from brinkwatch.operators import composite, keys, ledger
from brinkwatch.operators.learning.drift import compute_input_drift
from brinkwatch.plans import overview, stages
from brinkwatch.plans.job import Job
from brinkwatch.plans.runner import run_stages
from brinkwatch.session import TASK_ROWS_KEY
from brinkwatch.sources.schemas import (
    COMPANIES,
    COMPOSITE_SCORES,
    FETCH_LOG,
    INCOME_STATEMENT,
    LEDGER_TOTALS,
    LOAD_LEDGER,
    LOAD_TOTALS,
    MARKET_DATA,
    QUARANTINED_ROWS,
    STATEMENT_ITEMS,
    STATEMENT_TABLES,
    UNREADABLE_RECORDS,
)
from tests.builders import (
    SMALL_PANEL,
    make_statement_item,
    make_companies,
    make_df,
    statements,
    write_input_tables,
)
from tests.support import assert_same_rows, configured, collect_by_key, get_query_plan


def test_import_keeps_last_row_per_key_and_is_idempotent(spark, tmp_path):
    first_row = SMALL_PANEL[0]
    income_rows = [
        first_row,
        first_row | {"revenue": 7.0},
        *SMALL_PANEL * 2,
        first_row | {"ticker": None},
        first_row | {"year": None},
    ]
    input_dir = write_input_tables(
        tmp_path / "input",
        dict.fromkeys(STATEMENT_TABLES, SMALL_PANEL) | {INCOME_STATEMENT: income_rows},
    )
    expected_df = composite.build_composite_panel(
        composite.build_metric_panel(statements(spark, SMALL_PANEL))
    )
    for _ in range(2):
        job = Job.between(spark, input_dir, str(tmp_path / "warehouse"))
        run_stages(job, *stages.IMPORT_STAGES)
        assert_same_rows(
            job.warehouse.read(COMPOSITE_SCORES),
            expected_df.select(*COMPOSITE_SCORES.columns),
        )
        summary_df = overview.summarize_import(job.warehouse).where(
            "table_name = 'income_statement' AND ticker < 'B'"
        )
        assert sorted(row[1:] for row in summary_df.collect()) == [
            ("null_key", "", 1, 1200),
            ("null_key", "AAA", 1, 1200),
            ("repeated", "AAA", 3, 3400),
            ("replaced", "AAA", 1, 7),
            ("stored", "AAA", 2, 2200),
        ]


def test_import_orders_csv_files_by_name_and_treats_missing_tables_as_empty(
    spark, tmp_path
):
    csv_dir = tmp_path / "input" / "market_data.csv"
    csv_dir.mkdir(parents=True)
    # The record with an unparseable year is deliberately malformed.
    (csv_dir / "1.csv").write_text(
        "ticker,year,market_cap\nA,2020,9\nB,2020,\nC,last,1\nB,2020,4\n"
    )
    (csv_dir / "2.csv").write_text(
        "ticker,year,market_cap\nA,2020,3\nA,2020,2\nB,2020,\n"
    )
    job = Job.between(spark, str(csv_dir.parent), str(tmp_path / "warehouse"))
    run_stages(job, stages.import_tables)
    assert {
        row.ticker: row.market_cap for row in job.statements().market.collect()
    } == {"A": 2, "B": None}
    quarantined_rows = job.warehouse.read(QUARANTINED_ROWS).collect()
    actual = {
        (row.ticker, row.amounts["market_cap"], row.status) for row in quarantined_rows
    }
    assert actual == {
        ("A", 9, "replaced"),
        ("A", 3, "replaced"),
        ("B", 4, "replaced"),
        ("B", None, "repeated"),
    }
    assert [
        row.raw_text for row in job.warehouse.read(UNREADABLE_RECORDS).collect()
    ] == ["C,last,1"]
    assert job.statements().income.isEmpty()


def test_deduplication_handles_hot_key(spark, as_if_large):
    input_df = spark.range(1000).selectExpr(
        "IF(id < 900, 'HOT', string(id)) AS ticker",
        "2020 AS year",
        "double(id % 3) AS market_cap",
        "'file' AS source_file",
        "id AS position",
    )
    deduplicated_df, quarantined_df = keys.settle_keys(input_df, MARKET_DATA)
    assert (
        deduplicated_df.count() == 101
        and collect_by_key(deduplicated_df, "ticker")["HOT"].market_cap == 2
    )
    counts = sorted((row.status, row.n_rows) for row in quarantined_df.collect())
    assert counts == [("repeated", 299), ("replaced", 300), ("replaced", 300)]


def make_feed_job(spark, tmp_path, items) -> Job:
    tables = {STATEMENT_ITEMS: items, FETCH_LOG: [], COMPANIES: make_companies("A")}
    return Job.between(
        spark,
        write_input_tables(tmp_path / "input", tables),
        str(tmp_path / "warehouse"),
    )


def test_ledger_repartitions_items_before_deduplicating_ids(spark):
    companies_df = make_df(spark, COMPANIES, make_companies("A"))
    items_df = make_df(
        spark,
        STATEMENT_ITEMS,
        [make_statement_item("A", "revenue", "1") for _ in range(1500)] * 2,
    )
    with configured(spark, {TASK_ROWS_KEY: "100"}):
        ledger_df = ledger.build_load_ledger(items_df, companies_df, items_df.limit(1))
    n_partitions = max(30, spark.sparkContext.defaultParallelism)
    assert re.search(
        rf"partial_count\(1\)\]\)\n.*Exchange hashpartitioning\(fetch_id.*, {n_partitions}\)",
        get_query_plan(ledger_df),
    )
    assert [tuple(row) for row in ledger_df.collect()] == [
        (1, 3000, 1500, 0, 0, 0, 1499, 0, 1)
    ]


def test_ledger_assigns_one_outcome_per_row_and_reload_is_idempotent(spark, tmp_path):
    older_items = [
        make_statement_item("A", "revenue", "1", fetch=1),
        make_statement_item("A", "revenue", "n/a", fetch=1),
        make_statement_item(None, "ebit", "1", fetch=1),
    ]
    newer_items = [
        make_statement_item("A", "revenue", "n/a", fetch=2),
        make_statement_item("A", "revenue", "0", fetch=2),
        make_statement_item("A", "ebit", "5", fetch=2),
        make_statement_item("A", "ebit", None, fetch=2),
        make_statement_item("A", "total_assets", "9", fetch=2),
        make_statement_item(
            "A", "total_assets", "9", fetch=2, period_end=date(2024, 12, 30)
        ),
        make_statement_item("A", "net_income", "1", fetch=2, statement="cashflow"),
        make_statement_item("B", "revenue", "1", fetch=2),
    ]
    items = [
        *older_items,
        *newer_items,
        newer_items[1],
        newer_items[1],
        newer_items[-1],
    ]
    for batch in (items, items[::-1]):
        job = make_feed_job(spark, tmp_path, batch)
        run_stages(job, stages.load_with_ledger)
        assert sorted(row[1:] for row in job.warehouse.read(LOAD_LEDGER).collect()) == [
            (1, 3, 0, 1, 0, 2, 0, 0, 0),
            (2, 11, 3, 1, 1, 1, 2, 1, 2),
        ]
        assert [row[1:] for row in job.warehouse.read(LEDGER_TOTALS).collect()] == [
            (14, 3, 2, 1, 3, 2, 1, 2)
        ]
        assert [row[1:] for row in job.warehouse.read(LOAD_TOTALS).collect()] == [
            (14, 11, 3)
        ]

    job = make_feed_job(spark, tmp_path, [])
    run_stages(job, stages.load_with_ledger)
    assert sorted(row.n_read for row in job.warehouse.read(LOAD_TOTALS).collect()) == [
        0,
        14,
    ]
    assert sorted(
        row.n_loaded for row in job.warehouse.read(LEDGER_TOTALS).collect()
    ) == [0, 2]


def test_drift_matches_reference_psi_with_ties_and_empty_bins(spark):
    rng = np.random.default_rng(3)
    baseline = np.concatenate([np.zeros(900), rng.normal(size=2101).round(2)])
    samples_by_year = {
        2020: rng.choice(baseline, 400),
        2021: rng.normal(2, 1, 100),
        2022: np.full(99, 7.0),
    }

    def make_panel(values_by_year: dict):
        rows = [
            ("T", year, float(value))
            for year, values in values_by_year.items()
            for value in values
        ]
        input_exprs = (
            f"value * {scale} AS {name}"
            for scale, name in enumerate(composite.SCORING_INPUT_COLUMNS, 1)
        )
        return make_df(spark, "ticker string, year int, value double", rows).selectExpr(
            "ticker", "year", *input_exprs
        )

    def compute_bin_proportions(values: np.ndarray) -> np.ndarray:
        bin_edges = np.sort(baseline)[
            [math.ceil(len(baseline) * j / 10) - 1 for j in range(1, 10)]
        ]
        return (np.bincount(np.searchsorted(bin_edges, values), minlength=10) + 0.5) / (
            len(values) + 5
        )

    actual = collect_by_key(
        compute_input_drift(make_panel({2019: baseline}), make_panel(samples_by_year)),
        "year",
        "metric",
    )
    assert len(actual) == 3 * 7
    for (year, _), row in actual.items():
        p = compute_bin_proportions(samples_by_year[year])
        q = compute_bin_proportions(baseline)
        assert row[2:] == (
            len(samples_by_year[year]),
            pytest.approx(((p - q) * np.log(p / q)).sum()),
            year == 2021,
        )
    assert (
        compute_input_drift(make_panel({}), make_panel(samples_by_year)).collect() == []
    )
