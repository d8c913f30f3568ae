"""Tests for publishing, the ranking backfill and saved-model scoring."""

from datetime import date, datetime
from pathlib import Path

import duckdb
import pytest

from brinkwatch.operators import composite, reports
from brinkwatch.parameters import Settings
from brinkwatch.plans import publishing, saved_model, stages
from brinkwatch.plans.job import Job
from brinkwatch.plans.runner import run_stages
from brinkwatch.sources.publication import DatasetPublisher
from brinkwatch.sources.schemas import (
    COMPANIES,
    DISTRESS_EVENTS,
    FETCH_LOG,
    RANKING_HISTORY,
    STATEMENT_ITEMS,
    STATEMENT_TABLES,
    SUPPLIED_SHOCKS,
    Z_SCORES,
)
from tests.builders import (
    make_statement_item,
    make_companies,
    make_fetch_log_row,
    write_input_tables,
    make_company_year_with_z,
)
from tests.support import assert_same_rows, collect_by_key


def make_item_in_month(
    month: int,
    ticker: str | None,
    amount: str,
    value: str,
    fetch_id: int,
    year: int = 2024,
) -> dict:
    return make_statement_item(
        ticker,
        amount,
        value,
        fetch_id,
        fetched_at=datetime(2025, month, fetch_id),
        period_end=date(year, 12, 31),
    )


# A's 2024 items arrive over two months. B becomes unscorable in February and scorable again in May.
FEED_ITEMS = [
    make_item_in_month(1, "A", "revenue", "11", 1),
    make_item_in_month(2, "A", "total_assets", "1", 1),
    make_item_in_month(2, "A", "total_liabilities", "6", 1),
    make_item_in_month(2, "B", "revenue", "2", 2, 2023),
    make_item_in_month(4, None, "revenue", "1", 3),
    make_item_in_month(5, "B", "revenue", "0.5", 4, 2022),
    make_item_in_month(5, "B", "total_assets", "1", 4, 2022),
]
PANEL = [
    make_company_year_with_z("A", 2023, 1.0),
    make_company_year_with_z("B", 2023, 2.0),
    make_company_year_with_z("C", 2023, 6.0),
    make_company_year_with_z("C2", 2023, 6.0),
]
TABLES = dict.fromkeys(STATEMENT_TABLES, PANEL) | {
    STATEMENT_ITEMS: FEED_ITEMS * 2,
    FETCH_LOG: [make_fetch_log_row("A", 1, '{"marketCap": 10}')],
    COMPANIES: make_companies("A", "B", "C"),
    DISTRESS_EVENTS: [],
    SUPPLIED_SHOCKS: [
        (1, "Recession", -0.5, 0.0, 0.0),
        (2, "Recession", 0.0, 0.0, 0.0),
    ],
}
SCORING_STAGES = (stages.z_scores, stages.composite_scores, stages.stress_results)


def make_job(spark, base_dir: Path, tables: dict = TABLES) -> Job:
    input_dir = write_input_tables(base_dir / "input", tables)
    return Job.between(
        spark, input_dir, str(base_dir / "warehouse"), Settings(shock_source="supplied")
    )


def test_republishing_matches_fresh_publication(spark, tmp_path):
    job = make_job(
        spark,
        tmp_path,
        TABLES
        | {SUPPLIED_SHOCKS: [*TABLES[SUPPLIED_SHOCKS], (3, "Retired", 0.1, 0.0, 0.0)]},
    )
    run_stages(job, *SCORING_STAGES)
    publishing.publish_results(job, str(tmp_path / "it's public"))
    job = make_job(spark, tmp_path)
    run_stages(job, stages.load, *SCORING_STAGES)
    republished = publishing.publish_results(job, str(tmp_path / "it's public"))
    assert spark.sql("SELECT year FROM z_scores WHERE ticker = 'B'").collect() == [
        (2022,)
    ]
    assert job.warehouse.read(Z_SCORES).where("ticker = 'B'").count() == 2

    fresh_job = make_job(spark, tmp_path / "fresh")
    run_stages(fresh_job, stages.load, *SCORING_STAGES)
    fresh_publication = publishing.publish_results(
        fresh_job, str(tmp_path / "fresh/public")
    )
    with duckdb.connect() as conn:
        conn.execute(republished.folder.read_text("duckdb_views.sql"))
        for name, statement in zip(
            publishing.PUBLISHED_CONTROL_COLUMNS,
            republished.folder.read_text("spark_views.sql").splitlines(),
            strict=True,
        ):
            spark.sql(statement)
            assert_same_rows(spark.table(name), fresh_publication.read(name))
            assert conn.sql(f"SELECT count(*) FROM {name}").fetchall() == [
                (fresh_publication.read(name).count(),)
            ]

    summary = collect_by_key(
        publishing.summarize_publication(republished), "dataset", "ticker"
    )
    assert summary["z_scores", "A"][2:] == (2, 2024, 13.0)
    assert summary["stress_results", "B"][2:] == (1, 2022, 0.375)
    assert summary["stress_comparison", "C"][2:] == (1, None, 6.0)


@pytest.mark.parametrize("failing", ["write", "rename"])
def test_failed_publish_preserves_previous_datasets(
    spark, tmp_path, monkeypatch, failing
):
    publisher = DatasetPublisher(spark, str(tmp_path))
    publisher.replace({"first": spark.range(1), "second": spark.range(2)})
    datasets = {
        "first": spark.range(5),
        "third": spark.range(5),
        "second": spark.range(5),
    }
    original_move = publisher.folder.move

    def failing_move(name: str, new_name: str) -> None:
        if name.startswith("_staging") and new_name == "second":
            raise OSError("storage lost")
        original_move(name, new_name)

    if failing == "write":
        datasets["second"] = spark.range(5).where(
            "IF(id = 3, raise_error('storage lost'), true)"
        )
    else:
        monkeypatch.setattr(publisher.folder, "move", failing_move)
    with pytest.raises(Exception, match="storage lost"):
        publisher.replace(datasets)
    assert (publisher.read("first").count(), publisher.read("second").count()) == (1, 2)
    assert not publisher.has("third")


def test_backfill_matches_point_in_time_load_for_each_month(spark, tmp_path):
    job = make_job(spark, tmp_path)
    run_stages(job, stages.ranking_history, stages.ranking_history)
    history_df = job.warehouse.read(RANKING_HISTORY)
    assert (
        list(job.warehouse.tables()) == ["ranking_history"]
        and dict(history_df.dtypes) == RANKING_HISTORY.types
    )
    for month in (1, 2, 4, 5):
        items_to_date = [
            item for item in FEED_ITEMS if item["fetched_at"].month <= month
        ]
        as_of_job = make_job(
            spark, tmp_path / str(month), TABLES | {STATEMENT_ITEMS: items_to_date}
        )
        run_stages(as_of_job, stages.load)
        expected_df = reports.distress_ranking(
            composite.compute_latest_scores(
                composite.build_metric_panel(as_of_job.statements()), "zone"
            )
        )
        assert_same_rows(
            history_df.where(f"month(month_end) = {month}").select(
                *expected_df.columns
            ),
            expected_df,
        )

    ranks = {
        (row.ticker, row.month_end): (row.risk_rank, row.previous_rank)
        for row in history_df.collect()
    }
    assert len(ranks) == history_df.count() == 4 + 3 + 3 + 4
    assert [
        ranks["A", date(2025, *month_day)]
        for month_day in [(1, 31), (2, 28), (4, 30), (5, 31)]
    ] == [(1, None), (3, 1), (3, 3), (4, 3)]
    assert ranks["B", date(2025, 5, 31)] == (1, None)


def test_backfill_preserves_months_missing_from_feed(spark, tmp_path):
    run_stages(make_job(spark, tmp_path), stages.ranking_history)
    job = make_job(spark, tmp_path, TABLES | {STATEMENT_ITEMS: []})
    run_stages(job, stages.ranking_history)
    assert job.warehouse.read(RANKING_HISTORY).count() == 14


def test_saved_model_scores_new_filings_without_changing_existing_scores(
    spark, tmp_path
):
    saved_model.save_model(make_job(spark, tmp_path))
    input_dir_without_events = write_input_tables(
        tmp_path / "later",
        {table: rows for table, rows in TABLES.items() if table is not DISTRESS_EVENTS},
    )
    job = Job.between(spark, input_dir_without_events, str(tmp_path / "warehouse"))
    run_stages(
        job, stages.load, saved_model.saved_model_scores, saved_model.saved_model_scores
    )
    scores = collect_by_key(
        job.warehouse.read(saved_model.MODEL_SCORES_TABLE), "ticker", "year"
    )
    # The saved scaling range is 1 to 6 for both Z and turnover, so the score is 35 + 8 (Z - 1) + 1.8 (turnover - 1).
    assert {
        key: (pytest.approx(row.composite_score), row.n_out_of_range, row.is_new)
        for key, row in scores.items()
    } == {
        ("A", 2023): (35, 0, False),
        ("A", 2024): (141, 2, True),
        ("B", 2022): (30.1, 2, True),
        ("C", 2023): (84, 0, False),
        ("C2", 2023): (84, 0, False),
    }
    assert scores["A", 2023].calibrated_probability == pytest.approx(81.757448)
