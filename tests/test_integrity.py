"""Tests for key integrity checks on tables that are too large for a single task."""

import re

import pytest

from brinkwatch.operators import coverage
from brinkwatch.session import TASK_ROWS_KEY
from brinkwatch.sources.schemas import MARKET_DATA
from tests.support import configured, get_query_plan


@pytest.mark.parametrize("n_rows", [2000, 4000])
def test_key_check_repartitions_by_row_count_before_aggregating(spark, n_rows):
    single_partition_df = spark.range(n_rows, numPartitions=1).selectExpr(
        "string(id DIV 2) AS ticker", "2024 AS year", "double(id % 4 = 0) AS market_cap"
    )
    with configured(spark, {TASK_ROWS_KEY: "100"}):
        result_df = coverage.check_key_integrity(single_partition_df, MARKET_DATA)
    n_partitions = max(n_rows // 100, spark.sparkContext.defaultParallelism)
    _, pre_shuffle_plan = re.split(
        rf"Exchange hashpartitioning\(.*, {n_partitions}\)", get_query_plan(result_df)
    )
    assert "Aggregate" not in pre_shuffle_plan
    assert tuple(result_df.first()) == (
        "market_data",
        n_rows,
        0,
        n_rows // 2,
        n_rows // 4,
    )
