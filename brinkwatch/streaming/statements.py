"""Streaming jobs for the statement feed: incremental loading and per-fetch scoring."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from brinkwatch.functions import exprs
from brinkwatch.operators import feed
from brinkwatch.operators.zscores import BOOK_AMOUNTS, IS_SCORABLE, with_z_score
from brinkwatch.plans.job import Job
from brinkwatch.sources.schemas import (
    COMPANY_YEAR_KEY,
    FETCH_LOG,
    REJECTED_ITEMS,
    STATEMENT_ITEMS,
    STATEMENT_TABLES,
    TableSchema,
    define_table,
    double_columns,
)
from brinkwatch.sources.scratch import materialize
from brinkwatch.sources.warehouse import TableChange, Create, Patch
from brinkwatch.streaming.inbox import Inbox, get_affected_rows

# Tracks the filing that each company-year was last loaded from.
LOADED_FILINGS = TableSchema(
    "loaded_filings",
    COMPANY_YEAR_KEY,
    {
        "ticker": "string",
        "year": "int",
        "fetched_at": "timestamp_ntz",
        "fetch_id": "bigint",
        "period_end": "date",
    },
    is_panel=True,
)
# Data received so far for each fetch: its log entry, its latest period's amounts, or both.
FETCH_PARTS = define_table(
    "fetch_parts",
    ["fetch_id", "ticker"],
    fetch_id="bigint",
    ticker="string",
    fetched_at="timestamp_ntz",
    period_end="date",
    **double_columns("market_cap", *BOOK_AMOUNTS),
)
FETCH_SCORES = define_table(
    "fetch_scores",
    ["fetch_id"],
    fetch_id="bigint",
    ticker="string",
    fetched_at="timestamp_ntz",
    period_end="date",
    market_cap="double",
    z_score="double",
    zone="string",
)


def start_load(job: Job, inbox: Inbox) -> list[StreamingQuery]:
    """Incrementally update the four statement tables and the quarantine table as statement items arrive.

    A stateful aggregation assembles each filing from its line items across micro-batches. An updated filing is loaded
    unless a newer one is already loaded for that year. The company list and the fetch log are read from the input
    folder at stream startup, so a fetch's market cap is only available if the fetch was logged by then.
    """
    warehouse = job.warehouse
    companies = job.companies()
    table_creates = [
        Create(table, job.opening_rows(table)) for table in STATEMENT_TABLES
    ]
    market_caps = feed.materialize_market_caps(job.inputs.read(FETCH_LOG))
    warehouse.commit(
        [
            *table_creates,
            Create(LOADED_FILINGS),
            Create(REJECTED_ITEMS),
            *job.quarantine(),
        ]
    )
    filing_order = f"struct({', '.join(feed.FILING_ORDER)})"

    def load_batch(changed_filings: DataFrame) -> list[TableChange]:
        loaded = get_affected_rows(
            warehouse.read(LOADED_FILINGS), changed_filings, "ticker"
        )
        loaded = loaded.selectExpr(*COMPANY_YEAR_KEY, f"{filing_order} AS loaded")
        candidates = feed.get_latest_filings(changed_filings, companies).join(
            loaded, COMPANY_YEAR_KEY, "left"
        )
        accepted = feed.with_clean_amounts(
            candidates.where(f"loaded IS NULL OR {filing_order} >= loaded").drop(
                "loaded"
            )
        )
        return warehouse.shared_patches(
            [*STATEMENT_TABLES, LOADED_FILINGS],
            feed.with_market_cap(accepted, market_caps),
        )

    def quarantine_rejected_items(new_items: DataFrame) -> list[TableChange]:
        return [Patch(REJECTED_ITEMS, feed.rejected_items(new_items, companies))]

    items = inbox.stream(job.spark, STATEMENT_ITEMS)
    return [
        inbox.start_stateful("load", feed.pivot_filings(items), warehouse, load_batch),
        inbox.start("quarantine", items, warehouse, quarantine_rejected_items),
    ]


def _merge_fetch_parts(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Merge each fetch's log entry and latest period from both inputs, preferring the new batch when periods tie."""
    combined = existing_df.selectExpr("*", "false AS is_new").unionByName(
        batch_df.selectExpr("*", "true AS is_new")
    )
    merged = combined.groupBy(*FETCH_PARTS.key).agg(
        *exprs(
            "max(fetched_at) AS fetched_at",
            "max(market_cap) AS market_cap",
            f"max_by(struct(period_end, {', '.join(BOOK_AMOUNTS)}), struct(period_end, is_new)) AS filing",
        )
    )
    return merged.selectExpr("* EXCEPT (filing)", "filing.*")


def start_fetch_scoring(job: Job, inbox: Inbox) -> list[StreamingQuery]:
    """Score each fetch's latest period once both its statements and its log entry have arrived, in either order.

    Late-arriving line items update the score.
    """
    warehouse = job.warehouse
    companies = job.companies()
    warehouse.commit([Create(FETCH_PARTS), Create(FETCH_SCORES)])

    def score_batch(batch_df: DataFrame) -> list[TableChange]:
        existing_df = get_affected_rows(
            warehouse.read(FETCH_PARTS), batch_df, "fetch_id"
        )
        parts = materialize(
            _merge_fetch_parts(
                existing_df, feed.filter_listed_items(batch_df, companies)
            )
        )
        complete_fetches = with_z_score(
            parts.where("fetched_at IS NOT NULL AND period_end IS NOT NULL"),
            job.settings.z_model,
        )
        scores = complete_fetches.selectExpr(
            "* EXCEPT (z_score, zone)",
            f"IF({IS_SCORABLE}, z_score, NULL) AS z_score",
            f"IF({IS_SCORABLE}, zone, NULL) AS zone",
        )
        return [Patch(FETCH_PARTS, parts), Patch(FETCH_SCORES, scores)]

    filings_with_income = feed.pivot_filings(
        inbox.stream(job.spark, STATEMENT_ITEMS)
    ).where("fetched_at IS NOT NULL")
    filings = feed.with_clean_amounts(filings_with_income).selectExpr(
        *feed.FILING_KEY, *BOOK_AMOUNTS
    )
    log_entries = feed.parse_market_caps(inbox.stream(job.spark, FETCH_LOG)).drop(
        "cap_status"
    )
    combined_stream = filings.unionByName(log_entries, allowMissingColumns=True)
    return [
        inbox.start_stateful("fetch_scoring", combined_stream, warehouse, score_batch)
    ]
