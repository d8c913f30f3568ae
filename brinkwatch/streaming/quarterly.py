"""Maintain a watch list from a stream of quarterly filings."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from brinkwatch.operators.quarterly import (
    REPORT_FIELDS,
    build_deterioration_watchlist,
    get_latest_quarterly_reports,
    compute_trailing_z,
)
from brinkwatch.plans.job import Job
from brinkwatch.sources.schemas import QUARTERLY_REPORTS, define_table, double_columns
from brinkwatch.sources.scratch import materialize
from brinkwatch.sources.warehouse import TableChange, Create, Patch, upsert_rows
from brinkwatch.streaming.inbox import Inbox, get_affected_rows

QUARTERS = define_table(
    "quarters",
    ["ticker", "quarter_no"],
    ticker="string",
    quarter_no="int",
    report_id="bigint",
    quarter_end="date",
    **double_columns(*REPORT_FIELDS),
)
WATCH_LIST = define_table(
    "watch_list",
    ["ticker"],
    ticker="string",
    quarter_end="date",
    z_score="double",
    zone="string",
    z_change="double",
    trend="string",
    declining_streak="int",
    flagged="boolean",
)


def start_watch_list(job: Job, inbox: Inbox) -> list[StreamingQuery]:
    """Start a stream that rescores companies with new or amended reports and removes those with no scorable quarter."""
    warehouse = job.warehouse
    model = job.settings.z_model
    warehouse.commit([Create(QUARTERS), Create(WATCH_LIST)])

    def rescore_batch(batch_df: DataFrame) -> list[TableChange]:
        tickers_df = batch_df.select("ticker").distinct()
        quarters_df = upsert_rows(
            get_affected_rows(warehouse.read(QUARTERS), batch_df, "ticker"),
            batch_df,
            QUARTERS.key,
        )
        watch_list_df = materialize(
            build_deterioration_watchlist(compute_trailing_z(quarters_df, model), model)
        )
        unscorable_df = tickers_df.join(watch_list_df, "ticker", "left_anti")
        return [
            Patch(QUARTERS, batch_df),
            Patch(WATCH_LIST, watch_list_df, removed=unscorable_df),
        ]

    reports_df = get_latest_quarterly_reports(
        inbox.stream(job.spark, QUARTERLY_REPORTS)
    )
    return [inbox.start_stateful("watch_list", reports_df, warehouse, rescore_batch)]
