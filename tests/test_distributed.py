"""Test the skew-resistant operators against brute-force results, using data dominated by one hot key."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from brinkwatch.operators.distributed import joins, ordered, quantiles
from brinkwatch.operators.distributed.neighbours import find_nearest_neighbours
from brinkwatch.session import BROADCAST_BYTES_KEY
from tests.builders import make_df
from tests.support import assert_same_rows, configured, collect_by_key, get_query_plan

GROUP_SIZES = {"a": 1, "b": 7, "hot": 400, "z": 30}
ROWS = [
    (key, step, None if step % 11 == 5 else step * 7 % 5)
    for key, size in GROUP_SIZES.items()
    for step in range(size)
]


@pytest.fixture
def skewed(spark):
    shuffled_rows = [ROWS[i] for i in np.random.default_rng(0).permutation(len(ROWS))]
    return make_df(spark, "key string, step int, amount int", shuffled_rows)


def test_row_numbers_follow_sort_order(skewed, any_size):
    actual = collect_by_key(
        ordered.with_row_number(skewed, [F.desc("key"), "step"], "position"), "position"
    )
    expected = sorted(ROWS, key=lambda row: row[0], reverse=True)
    assert [
        tuple(actual[position])[:3] for position in range(1, len(ROWS) + 1)
    ] == expected


def test_group_row_numbers_restart_per_group(skewed, any_size):
    ranked_rows = ordered.with_group_row_number(
        skewed, ["key"], [F.desc("step")], "place", size="size"
    ).collect()
    assert len(ranked_rows) == len(ROWS)
    assert all(
        (row.place, row.size) == (GROUP_SIZES[row.key] - row.step, GROUP_SIZES[row.key])
        for row in ranked_rows
    )


def test_running_totals_carry_across_partitions(skewed, any_size):
    actual = collect_by_key(
        ordered.with_running_total(skewed.fillna(0), ["key"], ["step"], "amount"),
        "key",
        "step",
    )
    for key, size in GROUP_SIZES.items():
        expected_totals = list(
            accumulate(amount or 0 for group, _, amount in ROWS if group == key)
        )
        assert [
            actual[key, step].running_total for step in range(size)
        ] == expected_totals
        assert actual[key, 0].group_total == expected_totals[-1]


def test_lag_carries_across_partitions_but_not_groups(skewed, any_size):
    actual = collect_by_key(
        ordered.with_lag(skewed, ["key"], ["step"], "amount", "before"), "key", "step"
    )
    amounts = {(key, step): amount for key, step, amount in ROWS}
    assert {row_key: row.before for row_key, row in actual.items()} == {
        (k, step): amounts.get((k, step - 1)) for k, step in amounts
    }


def test_ordered_operators_handle_empty_input(skewed):
    empty_df = skewed.where("step < 0")
    assert ordered.with_row_number(empty_df, ["step"], "position").collect() == []
    assert (
        ordered.with_group_row_number(empty_df, ["key"], ["step"], "place").collect()
        == []
    )
    assert (
        ordered.with_lag(empty_df, ["key"], ["step"], "amount", "before").collect()
        == []
    )


def test_quantiles_are_exact(spark, any_size):
    rng = np.random.default_rng(3)
    groups = {
        "one": np.array([4.0]),
        "four": np.array([1.0, 2.0, 3.0, 4.0]),
        "heavy tails": rng.standard_cauchy(6000),
        "mostly zero": np.where(
            rng.uniform(size=3001) < 0.6, 0.0, rng.normal(size=3001)
        ),
        "just large enough to narrow": rng.normal(size=1000),
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    probabilities = {
        "least": 0.0,
        "p1": 0.01,
        "close_to_p1": 0.012,
        "middle": 0.5,
        "p99": 0.99,
        "most": 1.0,
    }
    actual = collect_by_key(
        quantiles.compute_exact_quantiles(
            make_df(spark, "key string, x double", rows), ["key"], "x", probabilities
        ),
        "key",
    )
    for key, values in groups.items():
        expected = np.quantile(values, list(probabilities.values()))
        assert [actual[key][name] for name in probabilities] == pytest.approx(
            expected, rel=1e-12
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, as_if_large, how):
    facts_df = skewed.union(
        make_df(spark, "key string, step int, amount int", [(None, 0, 0)] * 100)
    )
    lookup_df = make_df(
        spark, "key string, label string", [("hot", "h"), ("b", None), ("unused", "u")]
    )
    assert_same_rows(
        joins.skew_aware_join(facts_df, lookup_df, ["key"], how),
        facts_df.join(lookup_df, "key", how),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, as_if_large):
    joined_df = joins.skew_aware_join(
        skewed, make_df(spark, "key string", [("hot",)]), ["key"]
    )
    partition_sizes = Counter(
        row.task
        for row in joined_df.selectExpr("spark_partition_id() AS task").collect()
    )
    assert max(partition_sizes.values()) < GROUP_SIZES["hot"] / 2


def test_precomputed_counts_salt_hot_key_without_scanning_fact_table(
    spark, skewed, as_if_large
):
    lookup_df = make_df(
        spark, "key string, label string", [("hot", "h"), ("z", "not counted")]
    )
    counts_df = make_df(
        spark, "key string, count bigint", [("hot", GROUP_SIZES["hot"])]
    )
    joined_df = joins.skew_aware_join(skewed, lookup_df, ["key"], "left", counts_df)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", "left"))
    partition_sizes = Counter(
        row.task
        for row in joined_df.selectExpr("spark_partition_id() AS task").collect()
    )
    assert max(partition_sizes.values()) < GROUP_SIZES["hot"] / 2

    fail_on_scan_df = spark.range(1).selectExpr(
        "string(raise_error(string(id))) AS key"
    )
    assert joins.skew_aware_join(
        fail_on_scan_df, lookup_df, ["key"], counts=counts_df
    ).columns == ["key", "label"]


@pytest.mark.parametrize(
    "limit", ["0", "100"], ids=["hot keys shuffled", "hot keys broadcast"]
)
def test_salted_join_spreads_duplicate_rows_across_partitions(
    spark, as_if_large, limit
):
    duplicates_df = spark.range(0, 3200, 1, 32).selectExpr("7L AS id")
    with configured(spark, {BROADCAST_BYTES_KEY: limit}):
        joined_df = joins.skew_aware_join(duplicates_df, spark.range(100), ["id"])
    partition_sizes = Counter(
        row.task
        for row in joined_df.selectExpr("spark_partition_id() AS task").collect()
    )
    assert partition_sizes.total() == 3200 and max(partition_sizes.values()) < 1200


def test_broadcast_threshold_counts_bytes_including_hash_table_overhead(spark):
    with configured(spark, {BROADCAST_BYTES_KEY: "1000"}):
        assert joins.fits_broadcast_threshold(
            make_df(spark, "name string", [("short",)] * 10)
        )
        assert not joins.fits_broadcast_threshold(
            make_df(spark, "name string", [("short",)] * 20)
        )
        assert not joins.fits_broadcast_threshold(
            make_df(spark, "name string", [("long" * 300,)])
        )
        assert not joins.fits_broadcast_threshold(
            make_df(spark, "numbers array<double>", [([0.5] * 300,)])
        )


def test_cross_join_pairs_each_row_with_each_case_once(spark, any_size):
    cases_df = spark.range(100).selectExpr("id % 90 AS case_no")
    joined_df = joins.cross_join_cases(spark.range(7), cases_df)
    assert sorted(map(tuple, joined_df.collect())) == sorted(
        (row, case % 90) for row in range(7) for case in range(100)
    )
    assert "Cartesian" not in get_query_plan(
        joined_df
    ) and "NestedLoop" not in get_query_plan(joined_df)


def brute_force_neighbours(points: np.ndarray, k: int) -> list[tuple]:
    rows = []
    for i, point in enumerate(points):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        nearest = [j for j in np.argsort(distances, kind="stable") if j != i][:k]
        rows += [
            (f"P{i:04d}", rank, f"P{j:04d}", distances[j])
            for rank, j in enumerate(nearest, start=1)
        ]
    return rows


def assert_neighbours_match_brute_force(
    spark, points: np.ndarray, cell_size: int
) -> None:
    points_df = make_df(
        spark,
        "name string, a double, b double, c double",
        [(f"P{i:04d}", *p) for i, p in enumerate(points)],
    )
    expected_df = make_df(
        spark,
        "name string, rank int, neighbour string, distance double",
        brute_force_neighbours(points, 5),
    )
    assert_same_rows(
        find_nearest_neighbours(points_df, "name", ["a", "b", "c"], 5, cell_size),
        expected_df,
    )


def test_neighbours_are_exact_with_duplicates_clusters_ties_and_outliers(spark):
    rng = np.random.default_rng(5)
    point_sets = [
        np.ones((300, 3)),
        rng.normal(1, 1e-6, (150, 3)),
        rng.normal(0, 3, (300, 3)),
        rng.integers(0, 4, (150, 3)),
        rng.normal(0, 1e6, (4, 3)),
    ]
    assert_neighbours_match_brute_force(
        spark, rng.permutation(np.vstack(point_sets)), cell_size=40
    )


def test_neighbours_are_exact_without_broadcast(spark, as_if_large):
    assert_neighbours_match_brute_force(
        spark,
        np.vstack([np.zeros((60, 3)), np.random.default_rng(6).normal(size=(90, 3))]),
        cell_size=40,
    )


@pytest.mark.parametrize("size", [0, 1, 3])
def test_returns_available_neighbours_when_fewer_than_k_points(spark, size):
    assert_neighbours_match_brute_force(
        spark, np.random.default_rng(7).normal(size=(size, 3)), cell_size=40
    )
