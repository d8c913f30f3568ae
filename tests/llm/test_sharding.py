import random
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from brinkwatch.llm import queries
from brinkwatch.llm.sharding import with_shards, write_shards
from tests.llm.texts import with_conflicting_columns
from tests.support import get_sample_dir

SCHEMA = "doc_id long, bytes long, family string"


def optimal_max_shard_size(sizes: list[int], n_shards: int) -> int:
    """Return the minimum size of the largest shard over all contiguous splits, using dynamic programming."""
    best = prefix_sums = list(accumulate(sizes, initial=0))
    for _ in range(n_shards - 1):
        best = [
            min(
                max(best[split], prefix_sums[end] - prefix_sums[split])
                for split in range(end + 1)
            )
            for end in range(len(prefix_sums))
        ]
    return best[-1]


def sum_shard_sizes(rows, size_col: str) -> Counter:
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        shard_sizes[row.shard] += max(row[size_col] or 0, 0)
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_sizes


@pytest.mark.parametrize(
    ("shards", "summary_rows", "spread"),
    [(1, 8192, 1), (7, 8192, 1), (7, 40, 1), (5, 40, 3), (24, 300, 2)],
)
def test_minimizes_max_shard_size(spark, shards, summary_rows, spread):
    rng = random.Random(shards)
    sizes = [1 + int(100 * rng.lognormvariate(0, spread)) for _ in range(250)]
    df = spark.createDataFrame(
        [(n, size, str(n)) for n, size in enumerate(sizes)], SCHEMA
    )
    rows = sorted(
        with_shards(
            df, shards, F.col("bytes"), F.col("family"), summary_rows=summary_rows
        ).collect()
    )
    assert max(sum_shard_sizes(rows, "bytes").values()) == optimal_max_shard_size(
        sizes, shards
    )
    assignments = [(row.shard, row.slot) for row in rows]
    assert assignments == sorted(assignments) and assignments[-1][0] < shards


def test_skewed_group_is_not_split_and_other_shards_are_balanced(spark, as_if_large):
    df = spark.createDataFrame(
        [(n, 10, "hot" if n % 3 == 0 else str(n)) for n in range(900)], SCHEMA
    )
    rows = with_shards(df, 7, F.col("bytes"), F.col("family")).collect()
    assert sum_shard_sizes(rows, "bytes") == {
        0: 3000,
        **dict.fromkeys(range(1, 7), 1000),
    }


def test_handles_edge_case_rows_and_empty_table(spark, any_size):
    edge_case_rows = [
        (None, 5, None),
        (1, None, "a"),
        (2, -4, "b"),
        (3, 9, "c"),
        (3, 9, "c"),
        (4, 5, None),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(edge_case_rows, SCHEMA), "shard", "key", "row", "size"
    )
    rows = with_shards(df, 5, F.col("bytes"), F.col("family")).collect()
    assert len(rows) == len(edge_case_rows) and sum_shard_sizes(rows, "bytes") == {
        0: 18,
        1: 10,
    }
    assert with_shards(df.limit(0), 5, F.col("bytes"), F.col("family")).collect() == []


def test_output_files_contain_consecutive_slots_in_order(spark, tmp_path):
    sharded_df = (
        spark.range(50)
        .selectExpr("id", "int(id DIV 25) AS shard", "id % 25 AS slot")
        .orderBy(F.xxhash64("id"))
    )
    df = with_conflicting_columns(sharded_df, "part", "file")
    files = sorted(write_shards(df, str(tmp_path / "shards"), file_slots=10).collect())
    assert [row[:3] for row in files] == [
        (shard, *part) for shard in (0, 1) for part in [(0, 10), (10, 10), (20, 5)]
    ]
    written_rows = [
        row for entry in files for row in pq.ParquetFile(entry.file).read().to_pylist()
    ]
    assert [(row["id"], row["part"]) for row in written_rows] == [
        (n, "own") for n in range(50)
    ]
    assert write_shards(df.limit(0), str(tmp_path / "none")).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(df, str(tmp_path / "shards"))


def test_report_assigns_duplicate_texts_to_same_shard(spark):
    sample_dir = get_sample_dir("sf0.01")
    rows = (
        queries.document_shards(spark, sample_dir)
        .join(queries.read_table(spark, sample_dir, "documents"), "doc_id")
        .collect()
    )
    shard_sizes = sum_shard_sizes(rows, "size")
    assert all(row["size"] == len(row.text.encode()) + 8 for row in rows)
    assert len({(row.text, row.shard) for row in rows}) == len(
        {row.text for row in rows}
    )
    assert len(shard_sizes) == 24 and all(
        0.85 < size / (shard_sizes.total() / 24) < 1.1 for size in shard_sizes.values()
    )
