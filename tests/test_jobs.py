"""End-to-end pipeline tests on a small synthetic input folder, covering reruns, failure recovery and stale rows."""

import os
from dataclasses import replace
from pathlib import Path

import pytest

from brinkwatch.operators.distributed.picks import get_latest_per_company
from brinkwatch.operators.stress.draws import DEFAULT_SCENARIOS
from brinkwatch.parameters import DOCUMENTED_WEIGHTS, Settings, Simulation
from brinkwatch.plans import overview, refresh, stages
from brinkwatch.plans.current import read_current_results
from brinkwatch.plans.job import Job
from brinkwatch.plans.runner import find_outdated_stages, run_all, run_stages
from brinkwatch.sources.landing import write_landing_files
from brinkwatch.sources.schemas import (
    COMPANIES,
    COMPOSITE_SCORES,
    FETCH_LOG,
    INCOME_STATEMENT,
    REJECTED_ITEMS,
    SCENARIOS,
    STATEMENT_ITEMS,
    STATEMENT_TABLES,
    STRESS_RESULTS,
    UNREADABLE_RECORDS,
)
from brinkwatch.sources.warehouse import Replace
from tests.builders import (
    SMALL_PANEL,
    make_statement_item,
    make_companies,
    make_fetch_log_row,
    make_df,
    write_input_tables,
)
from tests.support import assert_same_rows, collect_by_key, get_query_plan

# The feed adds NEW, restates BBB's 2024 without a balance sheet, and includes one row with an unlisted ticker.
ITEMS = [
    make_statement_item("NEW", "revenue", "3000", fetch=1),
    make_statement_item("NEW", "total_assets", "1000", fetch=1),
    make_statement_item("NEW", "total_liabilities", "600", fetch=1),
    make_statement_item("BBB", "revenue", "950", fetch=2),
    make_statement_item("???", "revenue", "1", fetch=2),
]
FEED_TABLES = {
    STATEMENT_ITEMS: ITEMS,
    FETCH_LOG: [make_fetch_log_row("NEW", 1, '{"marketCap": 500}')],
    COMPANIES: make_companies("AAA", "BBB", "CCC", "EEE", "NEW"),
}
SETTINGS = Settings(simulation=Simulation(draws=200))


@pytest.fixture(scope="module")
def input_dir(spark, tmp_path_factory):
    tables = (
        FEED_TABLES
        | dict.fromkeys(STATEMENT_TABLES, SMALL_PANEL)
        | {SCENARIOS: DEFAULT_SCENARIOS}
    )
    return write_input_tables(tmp_path_factory.mktemp("input"), tables)


@pytest.fixture
def job(spark, input_dir, tmp_path):
    return Job.between(spark, input_dir, str(tmp_path / "warehouse"), SETTINGS)


@pytest.fixture(scope="module")
def finished(spark, input_dir, tmp_path_factory):
    job = Job.between(
        spark, input_dir, str(tmp_path_factory.mktemp("warehouse")), SETTINGS
    )
    assert run_all(job) == list(stages.STAGES)
    return job


@pytest.fixture(scope="module")
def first_results(finished):
    return {name: df.toArrow() for name, df in read_job_outputs(finished).items()}


def read_job_outputs(job: Job) -> dict:
    """Return the warehouse tables and chart datasets by name, reading the chart datasets as plain Parquet."""
    chart_dirs = [
        folder
        for folder in Path(job.charts.folder.path).glob("[a-z]*")
        if folder.is_dir()
    ]
    warehouse_tables = {
        name: job.warehouse.read(name) for name in job.warehouse.tables()
    }
    return warehouse_tables | {
        folder.name: job.spark.read.parquet(str(folder)) for folder in chart_dirs
    }


def assert_job_outputs(job: Job, expected: dict) -> None:
    outputs = read_job_outputs(job)
    assert outputs.keys() == expected.keys() > {"z_timeline", "stress_range_bands"}
    for name, expected_rows in expected.items():
        assert_same_rows(outputs[name], expected_rows)


def test_run_scores_and_stress_tests_loaded_statements(finished):
    rows = collect_by_key(
        overview.build_risk_overview(finished.warehouse), "ticker", "scenario"
    )
    assert len(rows) == 5 * 3
    ranking = sorted({(row.risk_rank, row.ticker, row.year) for row in rows.values()})
    assert ranking == [
        (1, "CCC", 2024),
        (2, "DDD", 2023),
        (3, "NEW", 2024),
        (4, "BBB", 2022),
        (5, "AAA", 2024),
    ]
    new_row = rows["NEW", "Recession"]
    assert (new_row.z_score, new_row.zone, new_row.composite_score) == (
        3.5,
        "Safe",
        pytest.approx(68.8, abs=0.05),
    )
    assert (
        new_row.p1_z
        < new_row.p5_z
        < new_row.median_z
        == pytest.approx(3 * 0.8 / 0.9 + 0.5, abs=0.05)
    )
    assert [
        row.reason for row in finished.warehouse.read(REJECTED_ITEMS).collect()
    ] == ["unlisted_ticker"]
    assert [
        row.ticker for row in finished.warehouse.read("missing_companies").collect()
    ] == ["EEE"]


def test_reports_select_latest_year_per_company_without_shuffle(finished, as_if_large):
    results = read_current_results(finished)
    for scores_df in (results.z_scores, results.composite_scores):
        assert "Exchange" not in get_query_plan(get_latest_per_company(scores_df))


def test_chart_datasets_cover_listed_companies(finished):
    summary = collect_by_key(overview.summarize_charts(finished.charts), "dataset")
    assert {name: (row.n_rows, row.n_tickers) for name, row in summary.items()} == {
        "z_timeline": (6, 4),
        "distress_heatmap": (15, 5),
        "category_profile": (20, 5),
        "stress_comparison": (4, 4),
        "stress_histogram": (200, 4),
    }
    assert summary["stress_histogram"].total == 4 * SETTINGS.simulation.draws
    assert summary["stress_comparison"].total == pytest.approx(
        5.415 + 2.336 - 0.065 + 3.5
    )


def test_rerun_is_idempotent_and_leaves_inputs_unchanged(
    finished, first_results, input_dir
):
    original_contents = {path: path.read_bytes() for path in Path(input_dir).iterdir()}
    assert run_all(finished) == []
    assert run_all(finished, force=True) == list(stages.STAGES)
    assert_job_outputs(finished, first_results)
    assert {
        path: path.read_bytes() for path in Path(input_dir).iterdir()
    } == original_contents


def test_run_resumes_after_write_failure_with_same_results(job, first_results):
    def failing_stage(job: Job):
        (scores_write,) = stages.composite_scores(job)
        return [
            replace(
                scores_write,
                rows=scores_write.rows.where(
                    "IF(ticker = 'DDD', raise_error('executor lost'), true)"
                ),
            )
        ]

    with pytest.raises(Exception, match="executor lost"):
        run_all(job, stages.STAGES | {"composite_scores": failing_stage})
    committed_tables = job.warehouse.tables()
    assert "z_scores" in committed_tables and "composite_scores" not in committed_tables

    assert run_all(job) == [
        "composite_scores",
        "stress_results",
        "score_reports",
        "chart_data",
    ]
    assert all(
        job.warehouse.tables()[name] == folders
        for name, folders in committed_tables.items()
    )
    assert_job_outputs(job, first_results)
    summary = collect_by_key(overview.summarize_tables(job.warehouse), "table_name")
    assert {name for name, row in summary.items() if row.attempt == 2} == {
        "composite_scores",
        "stress_results",
    }


@pytest.mark.parametrize(
    ("change", "resumes"),
    [
        ("nothing", True),
        ("another table", True),
        ("its own table", False),
        ("settings", False),
        ("input", False),
    ],
)
def test_interrupted_run_restarts_if_inputs_settings_or_outputs_changed(
    spark, tmp_path, change, resumes
):
    job = Job.between(
        spark,
        write_input_tables(tmp_path / "input", FEED_TABLES),
        str(tmp_path / "warehouse"),
    )

    def interrupt(job: Job):
        raise InterruptedError

    stub_stages = {
        "first": lambda job: [Replace("its own table", spark.range(1))],
        "second": lambda job: [],
    }
    with pytest.raises(InterruptedError):
        run_all(job, stub_stages | {"second": interrupt})
    if change == "settings":
        job = replace(job, settings=SETTINGS)
    elif change == "input":
        write_input_tables(tmp_path / "input", {STATEMENT_ITEMS: ITEMS[:2]})
    elif change != "nothing":
        job.warehouse.commit([Replace(change, spark.range(2))])
    assert run_all(job, stub_stages) == (["second"] if resumes else ["first", "second"])


def test_rerun_executes_only_stages_downstream_of_change(
    spark, tmp_path, first_results
):
    milder_scenarios = [
        (name, revenue_shock / 2, *rest)
        for name, revenue_shock, *rest in DEFAULT_SCENARIOS
    ]
    input_path = write_input_tables(
        tmp_path / "input",
        FEED_TABLES
        | dict.fromkeys(STATEMENT_TABLES, SMALL_PANEL)
        | {SCENARIOS: milder_scenarios},
    )
    documented_settings = replace(SETTINGS, composite_model=DOCUMENTED_WEIGHTS)

    def make_job(settings: Settings) -> Job:
        return Job.between(spark, input_path, str(tmp_path / "warehouse"), settings)

    run_all(make_job(documented_settings))
    # Corrupt the feed but preserve its size and mtime, so any stage that reads it would fail.
    feed_path = Path(input_path, "statement_items.parquet")
    feed_stat = feed_path.stat()
    feed_path.write_bytes(bytes(feed_stat.st_size))
    os.utime(feed_path, ns=(feed_stat.st_atime_ns, feed_stat.st_mtime_ns))

    write_input_tables(
        Path(input_path),
        {SCENARIOS: milder_scenarios[::-1], COMPANIES: FEED_TABLES[COMPANIES]},
    )
    assert run_all(make_job(replace(documented_settings, recovery_rate=0.9))) == []
    write_input_tables(Path(input_path), {SCENARIOS: DEFAULT_SCENARIOS})
    downstream_stages = ["stress_results", "score_reports", "chart_data"]
    assert find_outdated_stages(make_job(documented_settings)) == dict.fromkeys(
        downstream_stages, ["scenarios"]
    )
    assert run_all(make_job(documented_settings)) == downstream_stages
    assert run_all(make_job(SETTINGS)) == ["composite_scores", *downstream_stages]
    assert_job_outputs(make_job(SETTINGS), first_results)

    rate_shock_settings = replace(SETTINGS, histogram_scenario="Rate Shock")
    assert find_outdated_stages(make_job(rate_shock_settings)) == {
        "chart_data": ["histogram_scenario"]
    }
    write_input_tables(Path(input_path), {STATEMENT_ITEMS: ITEMS * 2})
    assert run_all(make_job(SETTINGS)) == ["load"]


def test_stale_scores_are_retained_but_not_stress_tested(job):
    run_stages(job, stages.z_scores, stages.composite_scores)
    states = collect_by_key(
        refresh.refresh_z_scores(job).where("year = 2024"), "ticker"
    )
    assert {ticker: row.state for ticker, row in states.items()} == {
        "AAA": "current",
        "BBB": "stale",
        "CCC": "current",
        "NEW": "added",
    }
    assert states["BBB"].z_score == states["BBB"].previous_z == pytest.approx(2.065)
    run_stages(job, stages.composite_scores, stages.stress_results)
    assert job.warehouse.read(COMPOSITE_SCORES).where("ticker = 'BBB'").count() == 2
    assert {
        row.year
        for row in job.warehouse.read(STRESS_RESULTS).where("ticker = 'BBB'").collect()
    } == {2022}


def test_reports_use_consistent_years_and_scenarios_after_second_load(spark, tmp_path):
    scenario_names = ["Recession", "Rate Shock", "Rate-Shock", "Baseline", "Retired"]
    scenarios = [
        (name, -0.1 * i, *[0.0] * 5, "") for i, name in enumerate(scenario_names, 1)
    ]
    tables = FEED_TABLES | dict.fromkeys(STATEMENT_TABLES, SMALL_PANEL)
    settings = replace(SETTINGS, compared_scenarios=())
    for overrides in (
        {STATEMENT_ITEMS: [], SCENARIOS: scenarios},
        {SCENARIOS: scenarios[:-1]},
    ):
        job = Job.between(
            spark,
            write_input_tables(tmp_path / "input", tables | overrides),
            str(tmp_path / "out"),
            settings,
        )
        run_all(job)

    company_outputs = {
        name: df for name, df in read_job_outputs(job).items() if "ticker" in df.columns
    }
    bbb_rows = {
        name: df.where("ticker = 'BBB'").collect()
        for name, df in company_outputs.items()
    }
    assert {row.year for row in bbb_rows["z_scores"]} == {2022, 2024} and len(
        bbb_rows["stress_results"]
    ) == 5
    for name in (
        "z_trend",
        "z_report",
        "composite_report",
        "distress_ranking",
        "z_timeline",
        "category_profile",
    ):
        assert {row.year for row in bbb_rows[name]} == {2022}, name
    assert [
        row.year
        for row in bbb_rows["distress_heatmap"]
        if row.distress_probability is not None
    ] == [2022]
    assert bbb_rows["overall_vulnerability"][0].n_scenarios == 4
    assert {
        row.scenario for row in overview.build_risk_overview(job.warehouse).collect()
    } == set(scenario_names[:-1])
    (comparison,) = bbb_rows["stress_comparison"]
    assert (
        pytest.approx(2.336)
        == comparison.baseline_z
        > comparison.recession_z
        > comparison.rate_shock_z
        > comparison.rate_shock_2_z
    )
    assert comparison.rate_shock_2_z > comparison.baseline_2_z


@pytest.mark.filterwarnings("ignore:skipping 1 unreadable")
def test_malformed_rows_in_initial_tables_are_quarantined(spark, tmp_path):
    input_path = write_input_tables(tmp_path / "input", FEED_TABLES)
    # The second record is deliberately malformed.
    Path(input_path, "market_data.csv").write_text(
        "ticker,year,market_cap\nAAA,2020,5\nAAA,last,6\n"
    )
    job = Job.between(spark, input_path, str(tmp_path / "warehouse"))
    run_stages(job, stages.load)
    assert job.statements().market.where("ticker = 'AAA'").count() == 1
    assert [
        row.raw_text for row in job.warehouse.read(UNREADABLE_RECORDS).collect()
    ] == ["AAA,last,6"]


def test_initial_load_from_text_files_requires_no_existing_tables(spark, tmp_path):
    input_path = write_input_tables(
        tmp_path / "input",
        {FETCH_LOG: FEED_TABLES[FETCH_LOG], COMPANIES: FEED_TABLES[COMPANIES]},
    )
    write_landing_files(
        make_df(spark, STATEMENT_ITEMS, ITEMS),
        f"{input_path}/statement_items.json",
        "json",
    )
    # Simulate a truncated input file.
    Path(input_path, "statement_items.json", "cut.json").write_text('{"item_id": 9\n')
    job = Job.between(spark, input_path, str(tmp_path / "warehouse"))
    run_stages(job, stages.load)
    assert {
        row.ticker: row.revenue
        for row in job.warehouse.read(INCOME_STATEMENT).collect()
    } == {"NEW": 3000, "BBB": 950}
    assert [
        row.raw_text for row in job.warehouse.read(UNREADABLE_RECORDS).collect()
    ] == ['{"item_id": 9']
    assert job.scenarios().count() == len(DEFAULT_SCENARIOS)


def test_company_lookup_pushes_down_ticker_filter_and_prunes_buckets(finished):
    history_df = overview.look_up_company(finished, "BBB", unit="thousands")
    assert [
        (row.line_no, row.year, row.revenue_thousands, row.zone)
        for row in sorted(history_df.collect())
    ] == [
        (1, 2024, 0.95, None),
        (2, 2022, 1.1, "Grey"),
    ]
    plan = get_query_plan(overview.look_up_company(finished, "BBB"), "formatted")
    assert plan.count("EqualTo(ticker,BBB)") == plan.count("ReadSchema") >= 3
    assert "SelectedBucketsCount: 1 out of 2" in plan
