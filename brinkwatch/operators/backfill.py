"""Backfill point-in-time distress rankings for each month end, using only the statements fetched by then.

Instead of replaying the loads month by month, a single pass over the feed builds every version of each company-year
with its validity interval. All months are then scored and ranked together.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions import exprs
from brinkwatch.functions.scores import assessment
from brinkwatch.operators import composite, feed
from brinkwatch.operators.companies import join_listed_companies
from brinkwatch.operators.distributed.joins import skew_aware_join
from brinkwatch.operators.distributed.ordered import with_group_row_number
from brinkwatch.operators.distributed.picks import get_latest_per_key
from brinkwatch.operators.zscores import IS_SCORABLE, with_z_score
from brinkwatch.parameters import ALTMAN_MODEL, CODED_WEIGHTS, CompositeModel, ZModel
from brinkwatch.sources.inputs import Statements
from brinkwatch.sources.schemas import COMPANY_YEAR_KEY
from brinkwatch.sources.scratch import materialize

_MONTH_END = "last_day(fetched_at)"


def get_fetch_months(items: DataFrame) -> list:
    """Return the sorted month-end dates of all months with a fetch. One row per month is safe to collect."""
    return sorted(
        month_end
        for (month_end,) in items.selectExpr(_MONTH_END).dropna().distinct().collect()
    )


def _build_monthly_versions(
    items: DataFrame, fetch_log: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return the row a load would have stored for each company-year in each month (`since`) with new feed data."""
    cells_df = feed.select_labelled_cells(items, f"{_MONTH_END} AS since")
    # Aggregate amounts and item ids separately: numeric buffers allow map-side hash aggregation.
    item_id_exprs = {
        name: f"IF(slot = {slot}, item_id, NULL)"
        for slot, name in enumerate(feed.LINE_ITEM_LABELS)
    }
    amount_exprs = (
        f"struct(max({item_id}) AS item, max_by(number, {item_id}) AS number) AS {name}"
        for name, item_id in item_id_exprs.items()
    )
    monthly_df = cells_df.groupBy(*feed.FILING_KEY, "since").agg(
        *exprs("max(income_at) AS income_at", *amount_exprs)
    )
    cumulative_window = (
        f"OVER (PARTITION BY {', '.join(feed.FILING_KEY)} ORDER BY since)"
    )
    filings_df = monthly_df.selectExpr(
        *feed.FILING_KEY,
        "since",
        "year(period_end) AS year",
        f"max(income_at) {cumulative_window} AS fetched_at",
        *(
            f"(max({name}) {cumulative_window}).number AS {name}"
            for name in feed.LINE_ITEM_LABELS
        ),
    )
    candidates_df = get_latest_per_key(
        filings_df.where("fetched_at IS NOT NULL"),
        [*COMPANY_YEAR_KEY, "since"],
        feed.FILING_ORDER,
    )
    filing_fields = ", ".join(
        [*feed.FILING_ORDER, "since AS offered", *feed.LINE_ITEM_LABELS]
    )
    effective_df = join_listed_companies(candidates_df, companies).selectExpr(
        *COMPANY_YEAR_KEY,
        "since",
        f"max(struct({filing_fields})) OVER (PARTITION BY ticker, year ORDER BY since) AS filing",
    )
    amounts_df = feed.with_clean_amounts(
        effective_df.selectExpr(*COMPANY_YEAR_KEY, "since", "filing.*")
    )
    return feed.with_market_cap(amounts_df, feed.get_distinct_market_caps(fetch_log))


def ranking_history(
    initial_statements: Statements,
    items: DataFrame,
    fetch_log: DataFrame,
    companies: DataFrame,
    months: list,
    z_model: ZModel = ALTMAN_MODEL,
    model: CompositeModel = CODED_WEIGHTS,
) -> DataFrame:
    """Build the ranking for each month, scaled by that month's panel, with the previous month's rank and assessment.

    `months` comes from `get_fetch_months`. `initial_statements` holds the statement tables before any feed load.
    """
    panel_columns = [*COMPANY_YEAR_KEY, *composite.SCORING_INPUT_COLUMNS, "zone"]
    initial_df = composite.build_metric_panel(initial_statements, z_model).selectExpr(
        *panel_columns, "date(NULL) AS since", "true AS is_scored"
    )
    updates_df = composite.with_metrics(
        with_z_score(_build_monthly_versions(items, fetch_log, companies), z_model)
    )
    combined_df = initial_df.union(
        updates_df.selectExpr(*panel_columns, "since", IS_SCORABLE)
    )
    intervals_df = combined_df.selectExpr(
        "*", "lead(since) OVER (PARTITION BY ticker, year ORDER BY since) AS until"
    )
    versions_df = materialize(intervals_df.where("is_scored"))

    def explode_months(df: DataFrame) -> DataFrame:
        month_ends = F.lit(months).cast("array<date>")
        start = F.coalesce(
            F.array_position(month_ends, F.col("since")) - 1, F.lit(0)
        ).cast("int")
        end = F.coalesce(
            F.array_position(month_ends, F.col("until")) - 1, F.lit(len(months))
        ).cast("int")
        exploded_df = df.where(start < end).withColumn(
            "month_no", F.explode(F.sequence(start, end - 1))
        )
        return exploded_df.withColumn("month_end", month_ends[F.col("month_no")])

    interval_bounds_df = versions_df.groupBy("since", "until").agg(
        *exprs(*composite.BOUND_AGGREGATES)
    )
    monthly_bounds_df = materialize(
        explode_months(interval_bounds_df)
        .groupBy("month_no")
        .agg(*exprs(*composite.MERGE_BOUND_AGGREGATES))
    )
    latest_df = get_latest_per_key(
        explode_months(versions_df.repartition("ticker")),
        ["ticker", "month_no"],
        ["year"],
    )
    score_columns = [
        *COMPANY_YEAR_KEY,
        "zone",
        "composite_score",
        "distress_probability",
    ]
    scored_df = composite.with_composite_score(
        skew_aware_join(latest_df, monthly_bounds_df, ["month_no"]), model
    ).selectExpr(
        "month_no",
        "month_end",
        *score_columns,
        f"{assessment('distress_probability', model)} AS assessment",
    )
    ranked_df = with_group_row_number(
        materialize(scored_df),
        ["month_no"],
        [F.desc("distress_probability"), "ticker"],
        "risk_rank",
    )

    def previous_month_expr(column: str) -> str:
        ticker_window = "OVER (PARTITION BY ticker ORDER BY month_no)"
        return f"IF(lag(month_no) {ticker_window} = month_no - 1, lag({column}) {ticker_window}, NULL)"

    return ranked_df.selectExpr(
        "month_end",
        "risk_rank",
        *score_columns,
        "assessment",
        f"{previous_month_expr('risk_rank')} AS previous_rank",
        f"{previous_month_expr('assessment')} AS previous_assessment",
    )
