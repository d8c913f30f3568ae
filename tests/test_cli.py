import re
import shutil
from datetime import date

import pytest

from brinkwatch import cli
from brinkwatch.sources.schemas import (
    COMPANIES,
    FETCH_LOG,
    STATEMENT_ITEMS,
    STATEMENT_TABLES,
)
from brinkwatch.sources.warehouse import Warehouse
from tests.builders import (
    SMALL_PANEL,
    make_statement_item,
    make_companies,
    write_input_tables,
)
from tests.support import get_sample_dir


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def small_input(spark, tmp_path):
    tables = dict.fromkeys(STATEMENT_TABLES, SMALL_PANEL) | {
        COMPANIES: make_companies("AAA")
    }
    return write_input_tables(tmp_path / "input", tables)


def run_cli(
    command: str, input_dir: str, warehouse: Warehouse, *extra_args: str
) -> None:
    cli.main(
        [
            *command.split(),
            "--input",
            input_dir,
            "--warehouse",
            warehouse.folder.path,
            *extra_args,
        ]
    )


def test_lookup_and_export_read_stage_output(
    spark, small_input, warehouse, tmp_path, capsys
):
    run_cli(
        "stage z_scores composite_scores --weights documented", small_input, warehouse
    )
    run_cli("lookup AAA --unit thousands", small_input, warehouse)
    assert "0.8436" in capsys.readouterr().out
    export_dir = str(tmp_path / "export")
    cli.main(
        [
            "show",
            "z_scores",
            "--warehouse",
            warehouse.folder.path,
            "--export",
            export_dir,
            "--format",
            "csv",
        ]
    )
    assert spark.read.csv(export_dir, header=True).count() == 7


def test_imported_tables_can_be_rebucketed_and_rescored(
    small_input, warehouse, tmp_path, capsys
):
    run_cli("import", small_input, warehouse)
    cli.main(["rebucket", "3", "--warehouse", warehouse.folder.path])
    new_items = [
        make_statement_item("AAA", amount, "1000", period_end=date(2025, 12, 31))
        for amount in ("revenue", "total_assets")
    ]
    feed_dir = write_input_tables(
        tmp_path / "feed", {STATEMENT_ITEMS: new_items, FETCH_LOG: []}
    )
    run_cli(
        "rescore --load-end 2026-03-31", small_input, warehouse, "--overrides", feed_dir
    )
    run_cli("status", small_input, warehouse)
    output = capsys.readouterr().out
    assert (
        re.search(r"2026-03-31\|AAA *\|2025\|added", output)
        and "stress_results: no record" in output
    )
    assert warehouse.buckets == 3 and warehouse.read("composite_scores").count() == 8


def test_query_prints_result(small_input, capsys):
    cli.main(["query", "z_trend", "--input", small_input])
    assert "Improving" in capsys.readouterr().out


def test_scoring_with_fitted_curve_matches_event_rate(warehouse):
    run_cli("fit curve", get_sample_dir("sf0.001"), warehouse)
    run_cli(
        "stage z_scores composite_scores --use-fitted curve",
        get_sample_dir("sf0.001"),
        warehouse,
    )
    curve = warehouse.read("distress_curve").first()
    (mean_percent,) = (
        warehouse.read("composite_scores")
        .selectExpr("avg(distress_probability)")
        .first()
    )
    assert mean_percent == pytest.approx(100 * curve.n_events / curve.n_rows)


def test_stream_starts_with_empty_inbox_and_processes_new_files_on_restart(
    spark, small_input, warehouse, tmp_path
):
    inbox_dir = tmp_path / "inbox"
    fetch_log_path = f"{get_sample_dir('sf0.001')}/fetch_log.parquet"
    run_cli("stream fetch_health", small_input, warehouse, "--inbox", str(inbox_dir))
    assert warehouse.read("fetch_health").isEmpty()
    shutil.copy2(fetch_log_path, inbox_dir / "fetch_log")
    run_cli("stream fetch_health", small_input, warehouse, "--inbox", str(inbox_dir))
    (fetch_count,) = warehouse.read("fetch_health").selectExpr("sum(n_fetches)").first()
    assert (
        fetch_count
        == spark.read.parquet(fetch_log_path).select("fetch_id").distinct().count()
    )


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        cli.main(["query", "horoscope", "--input", "anywhere"])
