"""Contiguous sharding that minimizes the largest shard without splitting groups of rows.

A running total of group sizes gives each group an offset range. A binary search over a summary of those ranges finds
the smallest capacity at which greedy packing fits in the given number of shards. Whenever the search depends on a range
of several groups, Spark subdivides that range, until the cut points depend only on single groups and are exact.
"""

from bisect import bisect_left, bisect_right
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions import exprs
from brinkwatch.llm.frames import column_named, columns_except, unique_column_name
from brinkwatch.operators.distributed.joins import skew_aware_join
from brinkwatch.operators.distributed.ordered import (
    with_group_row_number,
    with_running_total,
)
from brinkwatch.sources.files import HadoopFolder
from brinkwatch.sources.scratch import materialize


class _GroupRange(NamedTuple):
    """A range of consecutive groups: the start offsets of the first and last group, and the end offset of the last."""

    start: int
    last_start: int
    end: int

    @property
    def divisible(self) -> bool:
        return self.last_start > self.start


def _find_range_index(ranges: list[_GroupRange], offset: int) -> int:
    return bisect_right(ranges, offset, key=lambda r: r.start) - 1


def _greedy_cuts(
    ranges: list[_GroupRange], capacity: int, num_shards: int
) -> list[int]:
    """Return 0 and each shard's end offset. Cuts inside a divisible range are upper bounds on the exact cuts."""
    cuts = [0]
    for _ in range(num_shards):
        limit = min(cuts[-1] + capacity, ranges[-1].end)
        limit_range = ranges[_find_range_index(ranges, limit)]
        shard_end = (
            limit
            if limit_range.divisible or limit == limit_range.end
            else limit_range.start
        )
        cuts.append(max(shard_end, ranges[_find_range_index(ranges, cuts[-1])].end))
    return cuts


def _balanced_cuts(bounds: list[int], capacity: int, num_shards: int) -> list[int]:
    """Return cuts within the capacity that spread the slack evenly; greedy packing leaves it all in the last shard."""
    total, min_indices = bounds[-1], [len(bounds) - 1]
    for _ in range(num_shards - 1):
        min_indices.append(
            max(
                min(
                    bisect_left(bounds, bounds[min_indices[-1]] - capacity),
                    min_indices[-1] - 1,
                ),
                0,
            )
        )
    cuts, last = [], 0
    for remaining_shards in range(num_shards - 1, 0, -1):
        target = bounds[last] + (total - bounds[last]) / (remaining_shards + 1)
        upper = bisect_left(bounds, target)
        nearest = upper - (target - bounds[upper - 1] < bounds[upper] - target)
        last = max(
            min(nearest, bisect_right(bounds, bounds[last] + capacity) - 1),
            min_indices[remaining_shards],
            last + 1,
        )
        if bounds[last] == total:
            break
        cuts.append(bounds[last])
    return cuts


def _subdivide_ranges(
    groups: DataFrame, ranges: list[_GroupRange], target_ranges: int
) -> list[_GroupRange]:
    """Split `ranges` into about `target_ranges` smaller ranges that cover the same offsets."""
    num_splits = max(2, target_ranges // len(ranges))
    ranges_sql = ", ".join(
        f"struct({r.start}L AS low, {r.last_start}L AS high)" for r in ranges
    )
    in_range = groups.selectExpr(
        "start",
        "end",
        f"inline(filter(array({ranges_sql}), s -> start BETWEEN s.low AND s.high))",
    )
    buckets = in_range.groupBy(
        "low", F.expr(f"(start - low) DIV ((high - low) DIV {num_splits} + 1)")
    )
    return [
        _GroupRange(*row[2:])
        for row in buckets.agg(*exprs("min(start)", "max(start)", "max(end)")).collect()
    ]


def _minimax_cuts(groups: DataFrame, num_shards: int, target_ranges: int) -> list[int]:
    """Return the start offset of every shard except the first."""
    full_range = _GroupRange(
        *groups.selectExpr("min(start)", "max(start)", "max(end)").first()
    )
    if full_range.end is None:
        return []
    ranges = [full_range]
    while True:
        capacity = bisect_left(
            range(full_range.end),
            True,
            key=lambda candidate: _greedy_cuts(ranges, candidate, num_shards)[-1]
            == full_range.end,
        )
        starts = [
            cut
            for cut in _greedy_cuts(ranges, capacity, num_shards)
            if cut < full_range.end
        ]
        boundary_indices = {
            _find_range_index(ranges, offset)
            for start in starts
            for offset in (start, start + capacity)
        }
        if not any(ranges[i].divisible for i in boundary_indices):
            return _balanced_cuts(
                [*(r.start for r in ranges), full_range.end], capacity, num_shards
            )
        # Refinement shifts the cuts slightly, so subdivide the neighboring ranges in the same pass.
        to_refine = {
            r
            for i in boundary_indices
            for r in ranges[max(i - 2, 0) : i + 3]
            if r.divisible
        }
        ranges = sorted(
            [
                *(set(ranges) - to_refine),
                *_subdivide_ranges(groups, sorted(to_refine), target_ranges),
            ]
        )


def with_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    group_key: Column,
    order_by: str = "doc_id",
    summary_rows: int = 8192,
) -> DataFrame:
    """Add a zero-based `shard` and `slot`, the row's consecutive zero-based position within its shard.

    Rows with the same `group_key`, including null, share a shard. Groups are ordered by their minimum non-null
    `order_by`, then by key. The largest shard is the smallest possible for that order. A group that exceeds the capacity
    gets its own shard so that the others stay balanced; with few groups, the trailing shards are empty. A null or
    negative `size` counts as 0. Duplicate rows each count and each get a slot. Each search pass collects about
    `summary_rows` rows to the driver.

    Assignment uses only a text's size, whatever its length. Existing `shard` and `slot` columns are replaced, and empty
    input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    payload = F.struct(*map(column_named, columns_except(df, ["shard", "slot"])))
    keyed = materialize(
        df.select(
            payload.alias("row"),
            F.struct(group_key.alias("value")).alias("key"),
            column_named(order_by).alias("place"),
            F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        )
    )
    group_sizes = keyed.groupBy("key").agg(
        *exprs("min(place) AS first_place", "sum(size) AS size", "0 AS axis")
    )
    groups = materialize(
        with_running_total(
            group_sizes, ["axis"], ["first_place", "key"], "size"
        ).selectExpr(
            "key",
            "first_place",
            "running_total - size AS start",
            "running_total AS end",
        )
    )
    cuts = F.lit(
        _minimax_cuts(groups.where("end > start"), num_shards, summary_rows)
    ).cast("array<bigint>")
    shard = F.size(F.filter(cuts, lambda cut: cut <= F.col("start")))
    assigned = skew_aware_join(
        keyed, groups.select("key", "first_place", shard.alias("shard")), ["key"]
    )
    ranked = with_group_row_number(
        assigned, ["shard"], ["first_place", "key", "place"], "rank"
    )
    return ranked.select("row.*", "shard", (F.col("rank") - 1).alias("slot"))


def write_shards(
    df: DataFrame, output_dir: str, file_slots: int = 100_000
) -> DataFrame:
    """Write rows with `shard` and `slot` columns to a new directory as Parquet and return a file manifest.

    Each `shard=s/part=p` partition is one sorted file with the `file_slots` slots starting at p * `file_slots`, so that
    tasks can write a shard in parallel and readers can seek to any slot. The manifest has columns shard, first_slot,
    n_rows and file, and is empty for empty input. Fails if the directory already exists.
    """
    part_col = unique_column_name(df, "part")
    partitioned = df.withColumn(part_col, F.expr(f"slot DIV {file_slots}")).repartition(
        "shard", part_col
    )
    partitioned.sortWithinPartitions("shard", part_col, "slot").write.partitionBy(
        "shard", part_col
    ).parquet(output_dir)
    written = df.sparkSession.read.schema(partitioned.schema).parquet(
        HadoopFolder(df.sparkSession, output_dir).pattern("")
    )
    by_file = written.select(
        "shard", "slot", F.input_file_name().alias("file")
    ).groupBy("shard", "file")
    manifest = by_file.agg(*exprs("min(slot) AS first_slot", "count(*) AS n_rows"))
    return manifest.select("shard", "first_slot", "n_rows", "file")
