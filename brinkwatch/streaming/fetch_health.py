"""Daily health metrics for the provider feed."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from brinkwatch.functions import exprs
from brinkwatch.plans.job import Job
from brinkwatch.sources.schemas import FETCH_LOG, define_table
from brinkwatch.sources.warehouse import Create, Patch
from brinkwatch.streaming.inbox import Inbox

FETCH_HEALTH = define_table(
    "fetch_health",
    ["fetch_date"],
    fetch_date="date",
    n_fetches="bigint",
    n_failed="bigint",
    n_tickers="bigint",
    failure_share="double",
    is_outage="boolean",
)


def _deduplicate_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def compute_daily_health(fetch_log_df: DataFrame) -> DataFrame:
    """Count distinct fetches, failures and tickers per day, flagging an outage when at least half the fetches failed.

    Streaming does not support distinct aggregations, so each row is unpivoted into one row for its fetch and one
    for its ticker. These are then deduplicated and counted.
    """
    unpivoted_df = fetch_log_df.selectExpr(
        "date(fetched_at) AS fetch_date",
        "stack(2, fetch_id, error IS NOT NULL, NULL, NULL, false, ticker) AS (fetch, failed, company)",
    )
    # Streaming deduplication shuffles every row, so deduplicate map-side first to limit skew from hot tickers.
    grouped_by_date = (
        unpivoted_df.mapInArrow(_deduplicate_per_batch, unpivoted_df.schema)
        .dropDuplicates()
        .groupBy("fetch_date")
    )
    counts_df = grouped_by_date.agg(
        *exprs(
            "count(fetch) AS n_fetches",
            "count_if(failed) AS n_failed",
            "count(company) AS n_tickers",
        )
    )
    return counts_df.selectExpr(
        "*",
        "n_failed / n_fetches AS failure_share",
        "2 * n_failed >= n_fetches AS is_outage",
    )


def start_fetch_health(job: Job, inbox: Inbox) -> list[StreamingQuery]:
    """Start a stream that upserts health metrics for the dates affected by each micro-batch of the fetch log."""
    job.warehouse.commit([Create(FETCH_HEALTH)])
    daily_health_df = compute_daily_health(inbox.stream(job.spark, FETCH_LOG))
    return [
        inbox.start_stateful(
            "fetch_health",
            daily_health_df,
            job.warehouse,
            lambda batch_df: [Patch(FETCH_HEALTH, batch_df)],
        )
    ]
