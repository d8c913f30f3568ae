"""Spark session setup for the CLI, and the size thresholds that operators read from any session's config."""

import math
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

BROADCAST_BYTES_KEY = "spark.brinkwatch.broadcastBytes"
TASK_ROWS_KEY = "spark.brinkwatch.taskRows"
BUCKETS_KEY = "spark.brinkwatch.buckets"
CSV_BY_LINES_KEY = "spark.brinkwatch.csvByLines"

RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE use a shuffled hash join instead of a sort-merge join when every partition fits in a hash table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Sketches per sector-year or label need a few hundred groups. Above this threshold, aggregation is sort-based.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Large enough that streaming queries do not recompile generated code in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming queries never drop late data, so use RocksDB to let their state grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("brinkwatch").config(
        map={**RECOMMENDED_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(32 * 1024 * 1024)))


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a skewed key is split across multiple tasks."""
    return int(spark.conf.get(TASK_ROWS_KEY, "1000000"))


def estimate_num_partitions(spark: SparkSession, num_rows: float) -> int:
    """Estimate the partition count for a step whose cost, equivalent to `num_rows` rows, is not shown by input size.

    The count scales with the workload and has no upper bound. Small jobs still use all cores unless tasks would be tiny.
    """
    full_tasks = num_rows / get_max_rows_per_task(spark)
    return max(
        math.ceil(full_tasks),
        min(spark.sparkContext.defaultParallelism, math.ceil(100 * full_tasks)),
        1,
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so stragglers do not idle the cluster. Blocks until all finish."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
