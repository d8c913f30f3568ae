"""Transform the provider's raw statement items and company records into one clean row per company and year."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions import exprs
from brinkwatch.functions.numbers import NOT_A_NUMBER, parse_number, fill_zero
from brinkwatch.operators.companies import join_listed_companies
from brinkwatch.operators.distributed.joins import (
    fits_broadcast_threshold,
    skew_aware_join,
)
from brinkwatch.operators.distributed.picks import get_latest_per_key
from brinkwatch.sources.schemas import (
    BALANCE_SHEET,
    CASH_FLOW,
    COMPANY_YEAR_KEY,
    INCOME_STATEMENT,
    REJECTED_ITEMS,
)
from brinkwatch.sources.scratch import materialize


class LineItemLabel(NamedTuple):
    statement: str
    line_item: str


# Maps each amount column to the provider's label. Both the statement and the line item must match.
LINE_ITEM_LABELS = {
    "revenue": LineItemLabel("income", "Total Revenue"),
    "gross_profit": LineItemLabel("income", "Gross Profit"),
    "ebit": LineItemLabel("income", "EBIT"),
    "net_income": LineItemLabel("income", "Net Income"),
    "total_assets": LineItemLabel("balance", "Total Assets"),
    "current_assets": LineItemLabel("balance", "Current Assets"),
    "current_liabilities": LineItemLabel("balance", "Current Liabilities"),
    "total_liabilities": LineItemLabel(
        "balance", "Total Liabilities Net Minority Interest"
    ),
    "retained_earnings": LineItemLabel("balance", "Retained Earnings"),
    "shareholders_equity": LineItemLabel("balance", "Stockholders Equity"),
    "operating_cash_flow": LineItemLabel("cashflow", "Operating Cash Flow"),
    "capital_expenditure": LineItemLabel("cashflow", "Capital Expenditure"),
}
# The index of an item's label in LINE_ITEM_LABELS, or null if it is unmapped.
LABEL_INDEX_EXPR = "CASE {} END".format(
    " ".join(
        f"WHEN line_item = '{label.line_item}' AND statement = '{label.statement}' THEN {index}"
        for index, label in enumerate(LINE_ITEM_LABELS.values())
    )
)
AMOUNT_COLUMNS = [
    *INCOME_STATEMENT.value_columns,
    *BALANCE_SHEET.value_columns,
    *CASH_FLOW.value_columns,
]

# A filing is one fetch's data for one company and fiscal year. The latest filing by FILING_ORDER takes precedence.
FILING_KEY = ["ticker", "fetch_id", "period_end"]
FILING_ORDER = ["fetched_at", "fetch_id", "period_end"]

_IS_KNOWN_STATEMENT = "statement IN ('income', 'balance', 'cashflow')"
IS_WELL_FORMED = f"ticker IS NOT NULL AND {_IS_KNOWN_STATEMENT} AND line_item IS NOT NULL AND period_end IS NOT NULL"


def _with_is_listed(items: DataFrame, companies: DataFrame) -> DataFrame:
    """Add `is_listed` without shuffling the feed, which may be heavily skewed by ticker.

    If the company list is too large to broadcast, join on the feed's unlisted tickers instead, since they are few.
    """
    listed_tickers = companies.selectExpr("ticker", "true AS is_listed")
    if fits_broadcast_threshold(listed_tickers):
        flagged = items.join(F.broadcast(listed_tickers), "ticker", "left")
        return flagged.selectExpr(*items.columns, "is_listed IS NOT NULL AS is_listed")
    unlisted_tickers = (
        items.select("ticker").distinct().join(listed_tickers, "ticker", "left_anti")
    )
    flagged = skew_aware_join(
        items,
        materialize(unlisted_tickers.selectExpr("ticker", "true AS is_stranger")),
        ["ticker"],
        "left",
    )
    return flagged.selectExpr(
        *items.columns, "ticker IS NOT NULL AND is_stranger IS NULL AS is_listed"
    )


def filter_listed_items(items: DataFrame, companies: DataFrame) -> DataFrame:
    """Keep the rows of listed companies."""
    return _with_is_listed(items, companies).where("is_listed").drop("is_listed")


def clean_values(items: DataFrame) -> DataFrame:
    """Parse `value` into the numeric `amount` a load would store, and flag successful parses with `is_readable`."""
    parsed = items.selectExpr("*", f"{parse_number('value')} AS number")
    return parsed.selectExpr(
        *items.columns,
        "coalesce(number, 0D) AS amount",
        "number IS NOT NULL AS is_readable",
    )


def validate_items(items: DataFrame, companies: DataFrame) -> DataFrame:
    """Add `reason`, the first validation check that an item fails, or null if it is valid."""
    reason_expr = f"""CASE WHEN ticker IS NULL THEN 'no_ticker'
                      WHEN NOT is_listed THEN 'unlisted_ticker'
                      WHEN ({_IS_KNOWN_STATEMENT}) IS NOT TRUE THEN 'bad_statement'
                      WHEN line_item IS NULL THEN 'no_line_item'
                      WHEN period_end IS NULL THEN 'no_period_end' END"""
    return _with_is_listed(items, companies).selectExpr(
        *items.columns, f"{reason_expr} AS reason"
    )


def select_rejects(validated_items: DataFrame) -> DataFrame:
    """Return the rows that failed `validate_items`, including duplicates, in the quarantine schema."""
    return validated_items.where("reason IS NOT NULL").selectExpr(
        *REJECTED_ITEMS.columns
    )


def rejected_items(items: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the deduplicated invalid items, each with the first check it fails."""
    return select_rejects(validate_items(items, companies)).distinct()


def select_labelled_cells(items: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the cells a load reads, with the label index `slot`, parsed `number`, and `income_at` for income rows."""
    line_items = ", ".join(
        f"'{label.line_item}'" for label in LINE_ITEM_LABELS.values()
    )
    return items.where(
        f"{IS_WELL_FORMED} AND (statement = 'income' OR line_item IN ({line_items}))"
    ).selectExpr(
        *FILING_KEY,
        *extra_cols,
        "item_id",
        "IF(statement = 'income', fetched_at, NULL) AS income_at",
        f"{LABEL_INDEX_EXPR} AS slot",
        f"IF(slot IS NULL, NULL, coalesce({parse_number('value')}, {NOT_A_NUMBER})) AS number",
    )


def pivot_filings(items: DataFrame) -> DataFrame:
    """Pivot cells into one row per filing with the twelve labelled amounts. Supports streaming input.

    An amount is null if its item is missing and NaN if it is unparseable; duplicates resolve to the highest
    `item_id`. `fetched_at` is null until the filing has an income row, since income periods drive the load.
    All aggregation buffers are numeric, so Spark can use partial hash aggregation before the shuffle.
    """
    amount_exprs = (
        f"max_by(number, IF(slot = {index}, item_id, NULL)) AS {column}"
        for index, column in enumerate(LINE_ITEM_LABELS)
    )
    return (
        select_labelled_cells(items)
        .groupBy(*FILING_KEY)
        .agg(*exprs("max(income_at) AS fetched_at", *amount_exprs))
    )


def get_latest_filings(all_filings: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the latest filing with an income statement for each listed company and calendar year."""
    income_filings = all_filings.where("fetched_at IS NOT NULL").selectExpr(
        "*", "year(period_end) AS year"
    )
    return join_listed_companies(
        get_latest_per_key(income_filings, COMPANY_YEAR_KEY, FILING_ORDER), companies
    )


def with_clean_amounts(raw_filings: DataFrame) -> DataFrame:
    """Fill missing and unparseable amounts with 0, then derive working capital and free cash flow."""
    filled = raw_filings.selectExpr(
        *(
            f"{fill_zero(column)} AS {column}" if column in LINE_ITEM_LABELS else column
            for column in raw_filings.columns
        )
    )
    return filled.selectExpr(
        "*",
        "current_assets - current_liabilities AS working_capital",
        "operating_cash_flow - abs(capital_expenditure) AS free_cash_flow",
    )


def build_company_years(items: DataFrame, companies: DataFrame) -> DataFrame:
    """Build one row of statement amounts per listed company and year, each from a single fetch and period end."""
    latest_filings = with_clean_amounts(
        get_latest_filings(pivot_filings(items), companies)
    )
    return latest_filings.selectExpr(
        *COMPANY_YEAR_KEY, "fetch_id", "period_end", *AMOUNT_COLUMNS
    )


def parse_market_caps(fetch_log: DataFrame) -> DataFrame:
    """Parse the top-level `marketCap` from each row's JSON, or 0 with the reason in `cap_status`. Supports streaming."""
    # Spark's JSON functions ignore trailing content after the first value. To detect it, wrap the record in an array
    # followed by a sentinel element, and accept it as one complete object only if the sentinel is parsed too.
    wrapped_json = """concat('[', info, ',{"marketCap":"', end_mark, '"}]')"""
    strict_options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    )
    parsed = fetch_log.selectExpr(
        "*",
        "string(xxhash64(info)) AS end_mark",
        f"from_json({wrapped_json}, 'array<struct<marketCap: string>>', {strict_options}).marketCap AS members",
        r"info RLIKE r'\A\s*\{' AND size(members) = 2 AND get(members, 1) = end_mark AS is_object",
        "get(members, 0) AS figure",
        f"{parse_number('figure')} AS number",
    )
    status_expr = """CASE WHEN info IS NULL THEN 'no_info' WHEN is_object IS NOT TRUE THEN 'bad_json'
                     WHEN figure IS NULL THEN 'absent' WHEN number IS NULL THEN 'not_numeric' ELSE 'ok' END"""
    return parsed.selectExpr(
        "fetch_id",
        "ticker",
        "fetched_at",
        "coalesce(IF(is_object, number, NULL), 0D) AS market_cap",
        f"{status_expr} AS cap_status",
    )


def get_distinct_market_caps(fetch_log: DataFrame) -> DataFrame:
    """Return one `parse_market_caps` row per fetch, deduplicating after parsing to avoid shuffling the large JSON."""
    return parse_market_caps(fetch_log).distinct()


def materialize_market_caps(fetch_log: DataFrame) -> DataFrame:
    """Materialize a narrow table of `fetch_id` and `market_cap`, so that the JSON is parsed only once."""
    return materialize(
        get_distinct_market_caps(fetch_log).selectExpr("fetch_id", "market_cap")
    )


def with_market_cap(company_years: DataFrame, market_caps: DataFrame) -> DataFrame:
    """Add the market cap from each company-year's source fetch, or 0 if that fetch was not logged.

    Both sides are shuffled only for this join, so adaptive query execution can split a skewed `fetch_id` partition.
    """
    joined = company_years.join(
        market_caps.select("fetch_id", "market_cap"), "fetch_id", "left"
    )
    return joined.selectExpr(
        *company_years.columns, "coalesce(market_cap, 0D) AS market_cap"
    )


def build_load_batch(
    items: DataFrame, fetch_log: DataFrame, companies: DataFrame
) -> DataFrame:
    """Build the rows to upsert, with the columns of all four statement tables."""
    return with_market_cap(
        build_company_years(items, companies), get_distinct_market_caps(fetch_log)
    )
