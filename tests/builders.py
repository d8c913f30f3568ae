"""Test data builders. All companies and figures are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brinkwatch.operators.feed import LINE_ITEM_LABELS
from brinkwatch.sources.inputs import Statements
from brinkwatch.sources.schemas import STATEMENT_TABLES, TableSchema

_ID_COUNTER = count(1)


def _to_struct_type(schema: TableSchema | str) -> StructType:
    return StructType.fromDDL(schema if isinstance(schema, str) else schema.ddl)


def make_arrow_table(
    schema: TableSchema | str, rows: Iterable[Mapping | tuple]
) -> pa.Table:
    """Build an Arrow table from tuples in column order or from mappings. Keys not in the schema are ignored."""
    arrow_schema = to_arrow_schema(_to_struct_type(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: TableSchema | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), _to_struct_type(schema)
    )


def write_input_tables(
    folder: Path, tables: Mapping[TableSchema, Iterable[Mapping | tuple]]
) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(make_arrow_table(table, rows), folder / f"{table.name}.parquet")
    return str(folder)


def make_company_year(ticker: str, year: int, **amounts: float | None) -> dict:
    """Build a row with the columns of all four statement tables. Total assets default to 1,000, other amounts to 0."""
    row = (
        dict.fromkeys([*LINE_ITEM_LABELS, "market_cap"], 0.0)
        | {"total_assets": 1000.0}
        | amounts
    )
    return row | {
        "ticker": ticker,
        "year": year,
        "working_capital": row["current_assets"] - row["current_liabilities"],
        "free_cash_flow": row["operating_cash_flow"] - abs(row["capital_expenditure"]),
    }


def make_company_year_with_z(ticker: str, year: int, z_score: float) -> dict:
    """Build a company-year row with exactly the given Z-score."""
    return make_company_year(
        ticker, year, total_assets=1.0, revenue=z_score, total_liabilities=1.0
    )


def statements(spark: SparkSession, rows: list[dict]) -> Statements:
    return Statements(*(make_df(spark, table, rows) for table in STATEMENT_TABLES))


def make_companies(*tickers: str, sector: str | None = "Metals") -> list[tuple]:
    return [
        (ticker, f"{ticker} Works", position, sector)
        for position, ticker in enumerate(tickers)
    ]


def make_statement_item(
    ticker: str | None,
    amount_column: str,
    value: str | None,
    fetch: int = 1,
    **overrides,
) -> dict:
    """Build a statement item with an auto-incrementing id. Fetch n is dated day n of the month."""
    return {
        "item_id": next(_ID_COUNTER),
        "fetch_id": fetch,
        "ticker": ticker,
        "statement": LINE_ITEM_LABELS[amount_column].statement,
        "line_item": LINE_ITEM_LABELS[amount_column].line_item,
        "period_end": date(2024, 12, 31),
        "value": value,
        "fetched_at": datetime(2025, 3, fetch),
    } | overrides


def make_fetch_log_row(
    ticker: str, fetch_id: int, info: str | None = None, error: str | None = None
) -> tuple:
    return fetch_id, ticker, datetime(2025, 3, fetch_id), error, info


def make_quarterly_report(
    ticker: str | None,
    quarter: int,
    revenue: float | None,
    amendment: int = 0,
    assets: float = 100.0,
) -> dict:
    """Build a report for the given quarter, where 0 is Q1 2023. Higher amendment numbers get later filing dates."""
    return {
        "report_id": next(_ID_COUNTER),
        "ticker": ticker,
        "quarter_end": date(2023 + quarter // 4, quarter % 4 * 3 + 3, 30),
        "filed_at": datetime(2026, 1, 1 + amendment),
        "income": {"revenue": revenue},
        "balance": {"total_assets": assets},
    }


def make_random_panel(
    n_companies: int, years: Iterable[int], seed: int = 1
) -> list[dict]:
    """Generate plausible, balanced statements, driven by a fixed per-company `health` factor between 0 and 1."""
    rng, rows = np.random.default_rng(seed), []
    for company_index in range(n_companies):
        health = rng.uniform()
        size = 10 ** rng.uniform(6, 9)
        for year in years:
            assets = size * rng.uniform(0.9, 1.1)
            noise = rng.uniform(-1, 1, 8)
            liabilities = assets * (0.75 - 0.4 * health + 0.05 * noise[0])
            revenue = assets * (0.6 + 0.6 * health + 0.1 * noise[1])
            amounts = {
                "total_assets": assets,
                "total_liabilities": liabilities,
                "shareholders_equity": assets - liabilities,
                "revenue": revenue,
                "ebit": revenue * (0.2 * health - 0.04 + 0.03 * noise[2]),
                "net_income": revenue * (0.15 * health - 0.05 + 0.03 * noise[3]),
                "current_assets": assets * (0.3 + 0.1 * health + 0.04 * noise[4]),
                "current_liabilities": liabilities * 0.4,
                "retained_earnings": assets * (0.3 * health + 0.05 * noise[5]),
                "operating_cash_flow": revenue * (0.1 * health + 0.03 * noise[6]),
                "market_cap": assets * (0.3 + health + 0.1 * noise[7]),
            }
            rows.append(
                make_company_year(f"C{company_index:04d}", year, **amounts)
                | {"health": health}
            )
    return rows


_PANEL_COLUMNS = (
    "revenue ebit net_income total_assets current_assets current_liabilities total_liabilities retained_earnings "
    "shareholders_equity operating_cash_flow capital_expenditure market_cap"
).split()
# AAA: healthy. BBB: missing year and positive capex. CCC: negative equity. DDD: zero denominators. EEE: zero assets.
SMALL_PANEL = [
    make_company_year(ticker, year, **dict(zip(_PANEL_COLUMNS, map(float, amounts))))
    for ticker, year, *amounts in [
        ("AAA", 2024, 1200, 150, 100, 1000, 500, 250, 400, 300, 600, 160, -40, 2000),
        ("AAA", 2023, 1000, 100, 60, 1000, 400, 250, 500, 200, 500, 110, -50, 2000),
        ("BBB", 2024, 900, 50, 20, 1000, 300, 200, 600, 200, 400, 60, 30, 600),
        ("BBB", 2022, 1100, 80, 40, 1000, 300, 200, 600, 180, 400, 90, -30, 600),
        ("CCC", 2024, 500, -50, -80, 1000, 200, 400, 1100, -200, -100, -20, -30, 220),
        ("CCC", 2023, 480, -40, -60, 1000, 200, 400, 950, -120, 50, 10, -30, 220),
        ("DDD", 2023, 0, 0, 0, 500, 100, 0, 0, 0, 500, 0, 0, 0),
        ("EEE", 2024, 100, 10, 5, 0, 0, 0, 0, 0, 0, 0, 0, 50),
    ]
]
