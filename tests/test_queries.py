"""Test that every built-in query matches its reference SQL on the sample data and has a scalable plan."""

import re

import pytest

from brinkwatch.operators import feed
from brinkwatch.queries.catalog import discover_queries
from brinkwatch.queries.sql import load_query_sql
from brinkwatch.session import BROADCAST_BYTES_KEY
from brinkwatch.sources.inputs import InputFolder
from brinkwatch.sources.schemas import COMPANIES, STATEMENT_ITEMS
from tests.support import (
    assert_same_rows,
    configured,
    get_query_plan,
    run_duckdb_sql,
    get_sample_dir,
)

QUERIES = discover_queries()
UNSCALABLE_PLAN_PATTERNS = {
    "a join without keys": r"CartesianProduct|BroadcastNestedLoopJoin",
    "row-at-a-time Python": r"BatchEvalPython",
    "a window or sort in one task": r"Sort .*\n.*Exchange SinglePartition|Window .*\n.*Exchange SinglePartition",
}


@pytest.fixture
def checkpointed_plans(spark, monkeypatch):
    """Capture the query plan before each checkpoint, since checkpointing truncates lineage in the final plan."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        plans.append(get_query_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return plans


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql_and_has_scalable_plan(
    spark, checkpointed_plans, name
):
    data_dir = get_sample_dir("sf0.01")
    result_df = QUERIES[name](spark, data_dir)
    for plan in [*checkpointed_plans, get_query_plan(result_df)]:
        for description, pattern in UNSCALABLE_PLAN_PATTERNS.items():
            assert not re.search(pattern, plan), f"{description} in\n{plan}"

    arrow_table = result_df.toArrow()
    assert arrow_table.num_rows > 0
    if sql := load_query_sql(QUERIES[name]):
        assert_same_rows(arrow_table, run_duckdb_sql(sql, data_dir))


def test_scans_use_column_pruning_and_predicate_pushdown(spark):
    plan = get_query_plan(
        QUERIES["z_trend"](spark, get_sample_dir("sf0.001")), "formatted"
    )
    assert "GreaterThan(total_assets,0.0)" in plan
    assert (
        "ReadSchema: struct<ticker:string,year:int,revenue:double,ebit:double>" in plan
    )
    assert "cash_flow" not in plan


def test_feed_is_reduced_map_side_before_each_shuffle(spark):
    plan = get_query_plan(
        QUERIES["feed_company_years"](spark, get_sample_dir("sf0.001"))
    )
    shuffle_inputs = re.findall(r"Exchange hashpartitioning.*\n(.*)", plan)
    assert len(shuffle_inputs) == 2
    assert all(
        re.search(r"HashAggregate.*partial_|WindowGroupLimit.*Partial", node)
        for node in shuffle_inputs
    )


def test_stressed_values_are_never_shuffled(spark):
    plan = get_query_plan(
        QUERIES["supplied_shock_stress"](spark, get_sample_dir("sf0.001"))
    )
    assert "Exchange" not in plan[: plan.index("FlatMapCoGroupsInArrow")]
    assert plan.count("Exchange") == 2


def test_panel_is_shuffled_once_for_joins_and_windows(
    spark, as_if_large, checkpointed_plans
):
    QUERIES["distress_ranking"](spark, get_sample_dir("sf0.001"))
    assert checkpointed_plans[0].count("Exchange") == 1
    panel_and_company_shuffle_keys = re.findall(
        r"Exchange \w+\((\w+)#\d+, \d",
        get_query_plan(QUERIES["z_trend"](spark, get_sample_dir("sf0.001"))),
    )
    assert panel_and_company_shuffle_keys == ["ticker", "ticker"]


def test_load_avoids_feed_shuffle_when_company_list_exceeds_broadcast_threshold(
    spark, checkpointed_plans
):
    data_dir = get_sample_dir("sf0.01")
    with configured(
        spark,
        {BROADCAST_BYTES_KEY: "3000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        assert_same_rows(
            QUERIES["ingest_job"](spark, data_dir),
            run_duckdb_sql(load_query_sql(QUERIES["ingest_job"]), data_dir),
        )
        plans = "\n".join(checkpointed_plans)
        rejected_df = feed.rejected_items(
            *map(InputFolder(spark, data_dir).read, (STATEMENT_ITEMS, COMPANIES))
        )
        assert (
            "LeftAnti" in plans
            and len(re.findall(r"FileScan parquet \[[^\]]*value#", plans)) == 2
        )
        assert re.search(
            r"Exchange hash.*Filter.*BroadcastHashJoin",
            get_query_plan(rejected_df),
            re.S,
        )
        assert get_query_plan(rejected_df).count("Exchange hash") == 1
        assert_same_rows(
            rejected_df,
            run_duckdb_sql(load_query_sql(QUERIES["rejected_items"]), data_dir),
        )
