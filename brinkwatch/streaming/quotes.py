"""Streaming jobs for market quotes: a live Z-score per company, and alerts on zone transitions."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brinkwatch.functions import exprs
from brinkwatch.operators import market
from brinkwatch.operators.distributed.picks import (
    get_latest_per_company,
    get_latest_per_key,
)
from brinkwatch.operators.zscores import BOOK_AMOUNTS, build_z_inputs, build_z_panel
from brinkwatch.plans.job import Job
from brinkwatch.sources.schemas import (
    COMPANY_YEAR_KEY,
    MARKET_QUOTES,
    TableSchema,
    define_table,
)
from brinkwatch.sources.scratch import materialize
from brinkwatch.sources.warehouse import (
    TableChange,
    Create,
    Patch,
    Upsert,
    Warehouse,
    create_empty_df,
)
from brinkwatch.streaming.inbox import Inbox

LIVE_Z = define_table(
    "live_z",
    ["ticker"],
    ticker="string",
    year="int",
    stored_z="double",
    quoted_at="timestamp_ntz",
    market_cap="double",
    live_z="double",
    live_zone="string",
)
_QUOTE_COLUMNS = {
    "quote_id": "bigint",
    "ticker": "string",
    "quoted_at": "timestamp_ntz",
    "quote_date": "date",
    "statement_year": "int",
    "z_score": "double",
}
# The quote log has no key, so appends are cheap. Each quote keeps its original score. The log and alerts are sorted by
# time so a batch can skip dates before its own quotes; Parquet scans cannot push down filters on timestamp_ntz.
SCORED_QUOTES = replace(
    define_table("scored_quotes", [], **_QUOTE_COLUMNS, zone="string"),
    sorted_by=("quoted_at",),
)
# The date is part of the key so that date filters are also pushed down to the table's patches.
ZONE_ALERTS = define_table(
    "zone_alerts",
    ["quote_date", "quote_id"],
    **_QUOTE_COLUMNS,
    from_zone="string",
    to_zone="string",
)
QUOTE_SPANS = define_table(
    "quote_spans",
    ["ticker"],
    ticker="string",
    first_at="timestamp_ntz",
    last_at="timestamp_ntz",
    last_zone="string",
)
_QUOTE_ORDER_STRUCT = f"struct({', '.join(market.QUOTE_ORDER)})"


def start_live_z(job: Job, inbox: Inbox) -> list[StreamingQuery]:
    """Rescore each company's latest statements with its latest quote. Statements are read at stream startup."""
    warehouse = job.warehouse
    model = job.settings.z_model
    baseline = materialize(
        market.select_quote_baseline(
            get_latest_per_company(build_z_panel(job.statements(), model))
        )
    )
    stored_scores = (
        warehouse.read(LIVE_Z)
        if warehouse.has(LIVE_Z)
        else create_empty_df(job.spark, LIVE_Z)
    )
    stored_quotes = stored_scores.selectExpr("ticker", "quoted_at", "market_cap")
    warehouse.commit(
        [
            Upsert(
                LIVE_Z,
                market.live_z(baseline.join(stored_quotes, "ticker", "left"), model),
            )
        ]
    )

    def rescore_batch(quotes: DataFrame) -> list[TableChange]:
        return [Patch(LIVE_Z, market.live_z(baseline.join(quotes, "ticker"), model))]

    latest_quotes = market.get_latest_quotes(
        inbox.stream(job.spark, MARKET_QUOTES), ["ticker"]
    )
    return [inbox.start_stateful("live_z", latest_quotes, warehouse, rescore_batch)]


def _aggregate_quote_spans(quotes: DataFrame) -> DataFrame:
    last_zone = f"max_by(zone, {_QUOTE_ORDER_STRUCT}) AS last_zone"
    return quotes.groupBy("ticker").agg(
        *exprs("min(quoted_at) AS first_at", "max(quoted_at) AS last_at", last_zone)
    )


def build_alert_changes(warehouse: Warehouse, batch_df: DataFrame) -> list[TableChange]:
    """Build the table changes for a materialized micro-batch of scored quotes.

    Each company is reprocessed only from its earliest new quote (`since`). Its zone just before that time is the
    `from_zone` of its first subsequent alert, or its last zone if there is no such alert. As a result, nothing older
    than the batch's late-arriving quotes is read, and a batch without late quotes reads no history.
    """
    earliest_times = batch_df.groupBy("ticker").agg(F.expr("min(quoted_at) AS since"))
    affected_tickers = materialize(
        earliest_times.join(warehouse.read(QUOTE_SPANS), "ticker", "left")
    )
    late_tickers = affected_tickers.where("since <= last_at").select("ticker", "since")
    min_late_date = late_tickers.selectExpr("date(min(since))").first()[0]

    def read_rows_to_reprocess(table: TableSchema) -> DataFrame:
        recent_rows = warehouse.read(table).where(
            F.col("quote_date") >= F.lit(min_late_date)
        )
        return (
            recent_rows.join(late_tickers, "ticker")
            .where("quoted_at >= since")
            .drop("since")
        )

    existing_alerts = materialize(
        read_rows_to_reprocess(ZONE_ALERTS).select(
            "ticker", *market.QUOTE_ORDER, "from_zone"
        )
    )
    prior_zones = existing_alerts.groupBy("ticker").agg(
        F.expr(f"min_by(from_zone, {_QUOTE_ORDER_STRUCT}) AS left_zone")
    )
    tickers_with_history = affected_tickers.join(prior_zones, "ticker", "left").where(
        "first_at < since"
    )
    seed_rows = tickers_with_history.selectExpr(
        "ticker", "first_at AS quoted_at", "coalesce(left_zone, last_zone) AS zone"
    )
    quotes = batch_df.selectExpr("*", "date(quoted_at) AS quote_date", "false AS seen")
    quotes = quotes.unionByName(
        read_rows_to_reprocess(SCORED_QUOTES).selectExpr("*", "true AS seen")
    )
    transitions = materialize(
        market.with_zone_transitions(
            get_latest_per_key(quotes, ["quote_id"], ["seen"]).unionByName(
                seed_rows, True
            )
        )
    )

    retracted_alerts = transitions.where("from_zone = to_zone").join(
        existing_alerts, "quote_id", "left_semi"
    )
    return [
        Patch(SCORED_QUOTES, transitions.where("NOT seen")),
        Patch(
            ZONE_ALERTS,
            transitions.where("from_zone != to_zone"),
            removed=retracted_alerts,
        ),
        Patch(QUOTE_SPANS, _aggregate_quote_spans(transitions)),
    ]


def start_zone_alerts(job: Job, inbox: Inbox) -> list[StreamingQuery]:
    """Maintain a table of the quotes that changed a company's zone. Late-arriving quotes can add or retract alerts.

    Scored quotes are stored in a table because a single hot ticker would overflow per-company streaming state.
    """
    warehouse = job.warehouse
    book_amounts = materialize(
        build_z_inputs(job.statements()).selectExpr(*COMPANY_YEAR_KEY, *BOOK_AMOUNTS)
    )
    warehouse.commit([Create(SCORED_QUOTES), Create(ZONE_ALERTS), Create(QUOTE_SPANS)])

    def process_batch(quotes: DataFrame) -> list[TableChange]:
        return build_alert_changes(
            warehouse,
            materialize(
                market.score_quotes(quotes, book_amounts, job.settings.z_model)
            ),
        )

    quotes = market.filter_valid_quotes(inbox.stream(job.spark, MARKET_QUOTES))
    return [inbox.start("zone_alerts", quotes, warehouse, process_batch)]
