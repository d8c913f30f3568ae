"""Explicit schemas and keys for all input and stored tables. Schemas are never inferred."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class TableSchema:
    """A table's name, primary key columns and SQL column types.

    Stored files are sorted by the key, or by `sorted_by` when readers mostly filter on other columns. A panel table
    is keyed by ticker and year, bucketed by ticker and partitioned by year.
    """

    name: str
    key: list[str]
    types: Mapping[str, str]
    sorted_by: tuple[str, ...] = ()
    is_panel: bool = False

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def value_columns(self) -> list[str]:
        return [column for column in self.types if column not in self.key]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{column}` {sql_type}" for column, sql_type in self.types.items()
        )


COMPANY_YEAR_KEY = ["ticker", "year"]


def define_table(name: str, key: list[str], /, **column_types: str) -> TableSchema:
    """Define a table schema, with column types given as keyword arguments."""
    return TableSchema(name, key, column_types)


def double_columns(*columns: str) -> dict[str, str]:
    """Map each column name to the `double` type, for amounts and scores."""
    return dict.fromkeys(columns, "double")


def _define_panel_table(
    name: str, *numeric_columns: str, **other_types: str
) -> TableSchema:
    return TableSchema(
        name,
        COMPANY_YEAR_KEY,
        {"ticker": "string", "year": "int"}
        | double_columns(*numeric_columns)
        | other_types,
        is_panel=True,
    )


# Input tables. The four feeds (fetches, items, quotes, reports) may repeat a key, but only in exact duplicate rows.

COMPANIES = define_table(
    "companies",
    ["ticker"],
    ticker="string",
    company_name="string",
    display_order="bigint",
    sector="string",
)
FETCH_LOG = define_table(
    "fetch_log",
    ["fetch_id"],
    fetch_id="bigint",
    ticker="string",
    fetched_at="timestamp_ntz",
    error="string",
    info="string",
)
STATEMENT_ITEMS = define_table(
    "statement_items",
    ["item_id"],
    item_id="bigint",
    fetch_id="bigint",
    ticker="string",
    statement="string",
    line_item="string",
    period_end="date",
    value="string",
    fetched_at="timestamp_ntz",
)
MARKET_QUOTES = define_table(
    "market_quotes",
    ["quote_id"],
    quote_id="bigint",
    ticker="string",
    quoted_at="timestamp_ntz",
    market_cap="double",
)
QUARTERLY_REPORTS = define_table(
    "quarterly_reports",
    ["report_id"],
    report_id="bigint",
    ticker="string",
    quarter_end="date",
    filed_at="timestamp_ntz",
    income="struct<revenue: double, ebit: double, net_income: double>",
    balance=(
        "struct<total_assets: double, current_assets: double, current_liabilities: double, "
        "total_liabilities: double, retained_earnings: double>"
    ),
    market_cap="double",
)
DISTRESS_EVENTS = define_table(
    "distress_events",
    ["event_id"],
    event_id="bigint",
    ticker="string",
    event_date="date",
    event_type="string",
    recorded_at="timestamp_ntz",
)
SCENARIOS = define_table(
    "scenarios",
    ["scenario"],
    scenario="string",
    **double_columns(
        "revenue_mean",
        "revenue_std",
        "cost_mean",
        "cost_std",
        "asset_mean",
        "asset_std",
    ),
    description="string",
)
SUPPLIED_SHOCKS = define_table(
    "supplied_shocks",
    ["shock_id"],
    shock_id="bigint",
    scenario="string",
    **double_columns("revenue_shock", "cost_shock", "asset_shock"),
)

# Financial statement tables, one row per company and year.

INCOME_STATEMENT = _define_panel_table(
    "income_statement", "revenue", "gross_profit", "ebit", "net_income"
)
BALANCE_SHEET = _define_panel_table(
    "balance_sheet",
    "total_assets",
    "current_assets",
    "current_liabilities",
    "total_liabilities",
    "retained_earnings",
    "shareholders_equity",
    "working_capital",
)
CASH_FLOW = _define_panel_table(
    "cash_flow", "operating_cash_flow", "capital_expenditure", "free_cash_flow"
)
MARKET_DATA = _define_panel_table("market_data", "market_cap")
STATEMENT_TABLES = (INCOME_STATEMENT, BALANCE_SHEET, CASH_FLOW, MARKET_DATA)
INPUT_TABLES = (
    COMPANIES,
    FETCH_LOG,
    STATEMENT_ITEMS,
    MARKET_QUOTES,
    QUARTERLY_REPORTS,
    DISTRESS_EVENTS,
    SCENARIOS,
    SUPPLIED_SHOCKS,
    *STATEMENT_TABLES,
)

# Result tables.

Z_SCORES = _define_panel_table(
    "z_scores", "x1", "x2", "x3", "x4", "x5", "z_score", zone="string"
)
COMPOSITE_SCORES = _define_panel_table(
    "composite_scores",
    "altman_score",
    "profitability_score",
    "liquidity_score",
    "efficiency_score",
    "composite_score",
    "distress_probability",
)
STRESS_RESULTS = define_table(
    "stress_results",
    ["ticker", "scenario"],
    ticker="string",
    scenario="string",
    year="int",
    **double_columns("baseline_z", "baseline_prob", "median_z", "p5_z", "p1_z"),
    zone="string",
    z_change="double",
)
CREDIT_LOSSES = define_table(
    "credit_losses",
    ["ticker", "scenario"],
    ticker="string",
    scenario="string",
    **double_columns(
        "exposure", "baseline_loss", "expected_loss", "tail5_loss", "tail1_loss"
    ),
)
RANKING_HISTORY = define_table(
    "ranking_history",
    ["month_end", "ticker"],
    month_end="date",
    risk_rank="bigint",
    ticker="string",
    year="int",
    zone="string",
    **double_columns("composite_score", "distress_probability"),
    assessment="string",
    previous_rank="bigint",
    previous_assessment="string",
)
SCORE_CHANGES = define_table(
    "score_changes",
    ["load_end", *COMPANY_YEAR_KEY],
    load_end="date",
    ticker="string",
    year="int",
    cause="string",
    **double_columns("z_score", "composite_score", "distress_probability"),
)

# Load audit tables.

LOAD_TOTALS = define_table(
    "load_totals",
    ["load_id"],
    load_id="string",
    n_read="bigint",
    n_usable="bigint",
    n_rejected="bigint",
)
LEDGER_COUNT_COLUMNS = dict.fromkeys(
    [
        "n_read",
        "n_repeated",
        "n_rejected",
        "n_other_label",
        "n_passed_over",
        "n_corrected",
        "n_unreadable",
        "n_loaded",
    ],
    "bigint",
)
LOAD_LEDGER = define_table(
    "load_ledger",
    ["load_id", "fetch_id"],
    load_id="string",
    fetch_id="bigint",
    **LEDGER_COUNT_COLUMNS,
)
LEDGER_TOTALS = define_table(
    "load_ledger_totals", ["load_id"], load_id="string", **LEDGER_COUNT_COLUMNS
)

# Quarantine tables.

REJECTED_ITEMS = define_table(
    "rejected_items",
    ["item_id"],
    item_id="bigint",
    fetch_id="bigint",
    ticker="string",
    statement="string",
    line_item="string",
    period_end="date",
    value="string",
    reason="string",
)
UNREADABLE_RECORDS = define_table(
    "unreadable_records",
    ["source_file", "raw_text"],
    source_file="string",
    raw_text="string",
)
QUARANTINED_ROWS = define_table(
    "quarantined_rows",
    ["row_id"],
    row_id="string",
    table_name="string",
    status="string",
    source_file="string",
    ticker="string",
    year="int",
    amounts="map<string, double>",
    n_rows="bigint",
)
