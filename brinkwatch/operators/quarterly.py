"""Trailing Z-scores between annual statements, computed from each company's last four quarterly reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions import exprs
from brinkwatch.functions.scores import trend
from brinkwatch.operators.zscores import IS_SCORABLE, with_z_score
from brinkwatch.parameters import ALTMAN_MODEL, ZModel

# Maps each amount column to its field path in the nested report schema.
REPORT_FIELDS = {
    "revenue": "income.revenue",
    "ebit": "income.ebit",
    "total_assets": "balance.total_assets",
    "current_assets": "balance.current_assets",
    "current_liabilities": "balance.current_liabilities",
    "total_liabilities": "balance.total_liabilities",
    "retained_earnings": "balance.retained_earnings",
    "market_cap": "market_cap",
}
_QUARTER_WINDOW = "PARTITION BY ticker ORDER BY quarter_no"


def get_latest_quarterly_reports(reports: DataFrame) -> DataFrame:
    """Return the latest filed report per company and calendar quarter, flattened and with null amounts set to zero.

    `quarter_no` is a sequential index, so consecutive quarters differ by one. Supports streaming DataFrames.
    """
    amounts = ", ".join(
        f"coalesce({field}, 0D) AS {name}" for name, field in REPORT_FIELDS.items()
    )
    keyed_reports = reports.where(
        "ticker IS NOT NULL AND quarter_end IS NOT NULL"
    ).selectExpr(
        "ticker",
        "year(quarter_end) * 4 + quarter(quarter_end) AS quarter_no",
        f"struct(filed_at, report_id, quarter_end, {amounts}) AS report",
    )
    latest_reports = keyed_reports.groupBy("ticker", "quarter_no").agg(
        F.expr("max(report) AS report")
    )
    return latest_reports.selectExpr("ticker", "quarter_no", "report.*").drop(
        "filed_at"
    )


def compute_trailing_z(
    quarterly_reports: DataFrame, model: ZModel = ALTMAN_MODEL
) -> DataFrame:
    """Score each quarter that ends four consecutive reports, using their summed income and its own balance sheet."""
    trailing_window = f"OVER ({_QUARTER_WINDOW} ROWS 3 PRECEDING)"
    trailing = quarterly_reports.selectExpr(
        "* EXCEPT (revenue, ebit)",
        f"sum(revenue) {trailing_window} AS revenue",
        f"sum(ebit) {trailing_window} AS ebit",
        f"lag(quarter_no, 3) OVER ({_QUARTER_WINDOW}) AS opening_quarter",
        "current_assets - current_liabilities AS working_capital",
    )
    scored = with_z_score(
        trailing.where(f"opening_quarter = quarter_no - 3 AND {IS_SCORABLE}"), model
    )
    return scored.selectExpr(
        "ticker",
        "quarter_end",
        "report_id",
        "revenue AS trailing_revenue",
        "ebit AS trailing_ebit",
        "z_score",
        "zone",
    )


def build_deterioration_watchlist(
    trailing_scores: DataFrame, model: ZModel = ALTMAN_MODEL
) -> DataFrame:
    """Return each company's latest trailing Z-score, its trend and its current streak of declining scored quarters."""
    changes = trailing_scores.selectExpr(
        "*",
        "z_score - lag(z_score) OVER (PARTITION BY ticker ORDER BY quarter_end) AS z_change",
        "row_number() OVER (PARTITION BY ticker ORDER BY quarter_end) AS step",
    )
    # A company's first quarter is never 'Declining', so `declining_streak` is never null.
    latest = changes.selectExpr("*", f"{trend('z_change', model)} AS trend").groupBy(
        "ticker"
    )
    latest = latest.agg(
        *exprs(
            "max_by(struct(quarter_end, z_score, zone, z_change, trend), step) AS newest",
            "max(step) - max(IF(trend = 'Declining', NULL, step)) AS declining_streak",
        )
    )
    return latest.selectExpr(
        "ticker",
        "newest.*",
        "declining_streak",
        "newest.trend = 'Declining' AS flagged",
    )
