"""Tests for stored company-year tables: bucketing, year partitions, key constraints and point lookups."""

import re
from dataclasses import replace
from pathlib import Path

import duckdb
import pytest

from brinkwatch.operators import composite, zscores
from brinkwatch.plans import current, stages
from brinkwatch.plans.job import Job
from brinkwatch.plans.runner import run_stages
from brinkwatch.session import BUCKETS_KEY
from brinkwatch.sources import panels
from brinkwatch.sources.schemas import (
    CASH_FLOW,
    COMPOSITE_SCORES,
    MARKET_DATA,
    STATEMENT_TABLES,
    Z_SCORES,
)
from brinkwatch.sources.warehouse import Create, Patch, Replace, Upsert, Warehouse
from tests.builders import (
    SMALL_PANEL,
    make_company_year,
    make_df,
    make_random_panel,
    statements,
    write_input_tables,
)
from tests.support import assert_same_rows, configured, collect_by_key, get_query_plan

PANEL = [*SMALL_PANEL, *make_random_panel(30, [2022, 2023])]
MARKET_CAPS = {("A", 2022): 1.0, ("B", 2022): None, ("A", 2023): 3.0, ("C", -5): 4.0}


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house's [1]"))


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the table name and query plan of every panel write."""
    plans, original_write = [], panels.write_version

    def write_spy(df, table, *args):
        plans.append((table.name, get_query_plan(df)))
        return original_write(df, table, *args)

    monkeypatch.setattr(panels, "write_version", write_spy)
    return plans


def make_market_caps_df(spark, market_caps):
    pairs = market_caps.items() if isinstance(market_caps, dict) else market_caps
    return make_df(spark, MARKET_DATA, [(*key, cap) for key, cap in pairs])


def read_market_caps(warehouse) -> dict:
    return {
        key: row.market_cap
        for key, row in collect_by_key(
            warehouse.read(MARKET_DATA), "ticker", "year"
        ).items()
    }


def get_year_partitions(warehouse) -> dict[int, str]:
    return {
        int(path.rpartition("=")[2]): path for path in warehouse.tables()["market_data"]
    }


def make_scoring_job(spark, tmp_path) -> Job:
    input_dir = write_input_tables(
        tmp_path / "input", dict.fromkeys(STATEMENT_TABLES, PANEL)
    )
    return Job.between(spark, input_dir, str(tmp_path / "warehouse"))


def test_scoring_bucketed_statements_avoids_shuffle(
    spark, tmp_path, as_if_large, written_plans
):
    job = make_scoring_job(spark, tmp_path)
    with configured(spark, {BUCKETS_KEY: "3"}):
        job.warehouse.commit(
            Create(table, job.opening_rows(table)) for table in STATEMENT_TABLES
        )
    written_plans.clear()
    run_stages(job, stages.z_scores, stages.composite_scores)

    latest_df = current.read_latest_scores(job)
    scorable_df = zscores.filter_scorable(
        job.warehouse.read(Z_SCORES), job.statements()
    )
    assert [name for name, _ in written_plans] == ["z_scores", "composite_scores"]
    for plan in [
        *(plan for _, plan in written_plans),
        get_query_plan(latest_df),
        get_query_plan(scorable_df),
    ]:
        assert "Exchange" not in plan and "SortAggregate" not in plan
        assert (
            plan.count("FileScan") == plan.count("SelectedBucketsCount: 3 out of 3") > 1
        )
    expected_df = composite.build_composite_panel(
        composite.build_metric_panel(statements(spark, PANEL))
    )
    assert_same_rows(
        job.warehouse.read(COMPOSITE_SCORES),
        expected_df.select(*COMPOSITE_SCORES.columns),
    )
    assert_same_rows(scorable_df, zscores.z_scores(statements(spark, PANEL)))
    assert latest_df.count() == 34


def test_scoring_input_folder_shuffles_once_and_rerun_writes_nothing(
    spark, tmp_path, as_if_large, written_plans
):
    job = make_scoring_job(spark, tmp_path)
    run_stages(job, *[stages.z_scores, stages.composite_scores] * 2)
    shuffle_counts = [(name, plan.count("Exchange")) for name, plan in written_plans]
    assert shuffle_counts == [("z_scores", 1), ("composite_scores", 1)]
    assert get_query_plan(current.read_latest_scores(job)).count("Exchange") == 1


def test_initial_upsert_shuffles_each_side_once_and_writes_one_file_per_year_and_bucket(
    spark, warehouse, written_plans
):
    initial_caps = {
        (f"T{n}", year): 1.0 for n in range(40) for year in range(2015, 2024)
    }
    updates = {("T1", 2023): 2.0, ("NEW", 2020): 3.0}
    with configured(spark, {BUCKETS_KEY: "3"}):
        warehouse.commit(
            [
                Upsert(
                    MARKET_DATA,
                    make_market_caps_df(spark, updates),
                    initial=make_market_caps_df(spark, initial_caps),
                )
            ]
        )
    assert re.findall(r"Exchange \w+\((\w+)#", written_plans[0][1]) == [
        "_file",
        "_file",
    ]
    assert len(list(Path(warehouse.folder.path).rglob("*.parquet"))) == 9 * 3
    assert read_market_caps(warehouse) == initial_caps | updates
    assert warehouse.read(MARKET_DATA).where("ticker = 'T1'").count() == 9


def test_upsert_reads_and_rewrites_only_changed_partitions(
    spark, warehouse, written_plans
):
    warehouse.commit([Upsert(MARKET_DATA, make_market_caps_df(spark, MARKET_CAPS))])
    partitions_before = get_year_partitions(warehouse)
    snapshot_df = warehouse.read(MARKET_DATA)
    updates = {("B", 2022): 2.0, ("A", 2023): 3.0, ("D", 2024): 5.0}
    warehouse.commit([Upsert(MARKET_DATA, make_market_caps_df(spark, updates))])

    partitions_after = get_year_partitions(warehouse)
    assert {
        year
        for year in partitions_after
        if partitions_after[year] != partitions_before.get(year)
    } == {2022, 2024}
    assert re.search(
        r"PartitionFilters: \[\(year#\d+ IN \(202[24],202[24]\)", written_plans[-1][1]
    )
    assert written_plans[-1][1].count("Exchange") == 1
    assert read_market_caps(
        warehouse
    ) == MARKET_CAPS | updates and snapshot_df.count() == len(MARKET_CAPS)
    single_year_df = warehouse.read(MARKET_DATA).where("year = 2023")
    assert re.search(
        r"PartitionFilters: \[.*year#\d+ = 2023", get_query_plan(single_year_df)
    )


def test_table_is_readable_without_existing_catalog_entry(spark, warehouse):
    existing_tables = set(spark.sql("SHOW TABLES").collect())
    warehouse.commit(
        [
            Create(MARKET_DATA, make_market_caps_df(spark, MARKET_CAPS)),
            Create(CASH_FLOW),
        ]
    )
    warehouse.commit(
        [Upsert(MARKET_DATA, make_market_caps_df(spark, {("A", 2023): 9.0}))]
    )
    for catalog_entry in set(spark.sql("SHOW TABLES").collect()) - existing_tables:
        spark.sql(f"DROP TABLE {catalog_entry.tableName}")
    reopened = Warehouse(spark, warehouse.folder.path)
    assert read_market_caps(reopened) == MARKET_CAPS | {("A", 2023): 9.0}
    assert (
        reopened.read(CASH_FLOW).collect() == []
        and reopened.read(CASH_FLOW).columns == CASH_FLOW.columns
    )


@pytest.mark.parametrize(
    ("rows", "message"),
    [
        (
            [(("A", 2022), 1.0)] * 2,
            r"market_data cannot hold the repeated key \{A, 2022\}",
        ),
        (
            [((None, 2022), 1.0)],
            r"market_data cannot hold the incomplete key \{null, 2022\}",
        ),
        (
            [(("A", None), 1.0)],
            r"market_data cannot hold the incomplete key \{A, null\}",
        ),
    ],
)
def test_null_or_duplicate_key_aborts_commit_and_reports_key(
    spark, warehouse, rows, message
):
    for change in (
        Create(MARKET_DATA, make_market_caps_df(spark, rows)),
        Upsert(
            MARKET_DATA,
            make_market_caps_df(spark, MARKET_CAPS),
            make_market_caps_df(spark, rows),
        ),
    ):
        with pytest.raises(Exception, match=message):
            warehouse.commit([Create(CASH_FLOW), change])
    assert warehouse.tables() == {}
    warehouse.commit([Create(MARKET_DATA, make_market_caps_df(spark, MARKET_CAPS))])
    with pytest.raises(Exception, match=message):
        warehouse.commit([Upsert(MARKET_DATA, make_market_caps_df(spark, rows))])
    assert read_market_caps(warehouse) == MARKET_CAPS


def test_input_statements_allow_exact_duplicates_and_report_conflicts(spark):
    clean = statements(spark, SMALL_PANEL)
    with_duplicates = clean._replace(
        income=clean.income.union(clean.income),
        market=clean.market.where("ticker != 'BBB'"),
    )
    assert_same_rows(
        zscores.z_scores(with_duplicates),
        zscores.z_scores(clean).where("ticker != 'BBB'"),
    )
    with pytest.raises(Exception, match="conflicting rows for AAA in 2024"):
        zscores.z_scores(
            statements(spark, [*SMALL_PANEL, SMALL_PANEL[0] | {"revenue": 1.0}])
        ).collect()


def test_compaction_rewrites_only_affected_partitions_and_rebucketing_preserves_rows(
    spark, warehouse
):
    warehouse.commit([Replace("market_data", make_market_caps_df(spark, MARKET_CAPS))])
    warehouse.commit([Upsert(MARKET_DATA, make_market_caps_df(spark, {}))])
    partitions_before = get_year_partitions(warehouse)
    warehouse.commit(
        [
            Patch(
                MARKET_DATA,
                make_market_caps_df(spark, {("B", 2023): 7.0}),
                removed=make_market_caps_df(spark, {("C", -5): None}),
            )
        ]
    )
    warehouse.commit(
        [Upsert(MARKET_DATA, make_market_caps_df(spark, {("D", 2024): 8.0}))]
    )
    expected = {key: cap for key, cap in MARKET_CAPS.items() if key[0] != "C"} | {
        ("B", 2023): 7.0,
        ("D", 2024): 8.0,
    }
    assert read_market_caps(warehouse) == expected
    assert get_year_partitions(warehouse).items() & partitions_before.items() == {
        (2022, partitions_before[2022])
    }

    warehouse.rebucket(5)
    assert warehouse.buckets == 5 and read_market_caps(warehouse) == expected
    assert warehouse.read(MARKET_DATA).where("ticker = 'B'").count() == 2


def test_merge_on_read_uses_single_shuffle_for_patches_only(spark, warehouse, any_size):
    warehouse.commit([Create(MARKET_DATA, make_market_caps_df(spark, MARKET_CAPS))])
    deletes_df = make_market_caps_df(spark, {("A", 2023): None, ("C", -5): None})
    warehouse.commit(
        [
            Patch(
                MARKET_DATA,
                make_market_caps_df(spark, {("A", 2022): 7.0, ("D", 2024): 8.0}),
                removed=deletes_df,
            )
        ]
    )
    warehouse.commit(
        [
            Patch(
                MARKET_DATA,
                make_market_caps_df(spark, {("A", 2022): None, ("C", -5): 9.0}),
            )
        ]
    )
    plan = get_query_plan(warehouse.read(MARKET_DATA))
    assert (plan.count("Exchange"), plan.count("FileScan")) == (1, 3)
    assert read_market_caps(warehouse) == {
        ("A", 2022): None,
        ("B", 2022): None,
        ("C", -5): 9.0,
        ("D", 2024): 8.0,
    }
    assert warehouse.read(MARKET_DATA).where("ticker = 'A'").collect() == [
        ("A", 2022, None)
    ]


def test_shared_patch_applies_on_commit_and_compacts_per_table(spark, warehouse):
    patch_df = make_df(
        spark,
        f"{CASH_FLOW.ddl}, market_cap double",
        [make_company_year("A", 2022, operating_cash_flow=5.0)],
    )
    warehouse.commit([Create(MARKET_DATA, make_market_caps_df(spark, MARKET_CAPS))])
    changes = warehouse.shared_patches([MARKET_DATA, CASH_FLOW], patch_df)
    assert read_market_caps(warehouse) == MARKET_CAPS
    for _ in range(9):
        warehouse.commit(changes)
    assert set(get_year_partitions(warehouse)) == {2022, 2023, -5}
    assert read_market_caps(warehouse) == MARKET_CAPS | {("A", 2022): 0.0}
    assert warehouse.read(CASH_FLOW).collect() == [("A", 2022, 5.0, 0.0, 5.0)]


def test_unbucketed_table_accepts_shared_patches_and_migrates_to_panel_layout(
    spark, warehouse
):
    warehouse.commit(
        [
            Create(
                replace(MARKET_DATA, is_panel=False),
                make_market_caps_df(spark, MARKET_CAPS),
            )
        ]
    )
    changes = warehouse.shared_patches(
        [MARKET_DATA], make_market_caps_df(spark, {("A", 2022): 7.0})
    )
    for num_commits in (1, 8):
        for _ in range(num_commits):
            warehouse.commit(changes)
        assert read_market_caps(warehouse) == MARKET_CAPS | {("A", 2022): 7.0}
    assert set(get_year_partitions(warehouse)) == {2022, 2023, -5}


def test_shared_patch_rejects_invalid_keys_and_non_panel_tables(spark, warehouse):
    for rows, violation in (
        ([(("A", 2022), 1.0)] * 2, "repeated"),
        ([((None, 2022), 1.0)], "incomplete"),
    ):
        with pytest.raises(
            Exception, match=f"market_data cannot hold the {violation} key"
        ):
            warehouse.shared_patches([MARKET_DATA], make_market_caps_df(spark, rows))
    with pytest.raises(ValueError, match="only panels"):
        warehouse.shared_patches(
            [replace(MARKET_DATA, is_panel=False)],
            make_market_caps_df(spark, MARKET_CAPS),
        )


def test_point_lookup_bytes_read_do_not_scale_with_table_size(spark, tmp_path):
    def get_bytes_read() -> int:
        statistics = (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        )
        return statistics.get("file").getLong("bytesRead")

    def measure_lookup_bytes(num_companies: int) -> int:
        warehouse = Warehouse(spark, str(tmp_path / str(num_companies)))
        source_df = (
            spark.range(num_companies)
            .selectExpr("hex(hash(id)) || id", "2024", "sin(id)")
            .toDF(*MARKET_DATA.columns)
        )
        warehouse.commit([Create(MARKET_DATA, source_df)])
        target_row = source_df.first()
        stored_df = warehouse.read(MARKET_DATA)
        bytes_before = get_bytes_read()
        assert stored_df.where(stored_df.ticker == target_row.ticker).collect() == [
            target_row
        ]
        return get_bytes_read() - bytes_before

    # Disable vectored I/O because Hadoop's bytesRead metric does not count vectored reads.
    with configured(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        small_table_bytes = measure_lookup_bytes(200_000)
        large_table_bytes = measure_lookup_bytes(2_000_000)
    assert 50_000 < small_table_bytes and large_table_bytes < 1.25 * small_table_bytes
    parquet_file = next(Path(tmp_path, "200000").rglob("*.parquet"))
    bloom_probe = duckdb.sql(
        f"SELECT DISTINCT bloom_filter_excludes FROM parquet_bloom_probe('{parquet_file}', 'ticker', '7X')"
    )
    assert bloom_probe.fetchall() == [(True,)]
