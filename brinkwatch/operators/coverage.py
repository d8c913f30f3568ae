"""Which keys, companies and years the tables hold, and which of them never get a score."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

from brinkwatch.functions import exprs
from brinkwatch.operators.companies import outer_join_company_years
from brinkwatch.session import estimate_num_partitions
from brinkwatch.sources.inputs import Statements
from brinkwatch.sources.schemas import COMPANY_YEAR_KEY, TableSchema


def _null_safe_hash_exprs(value: str, kind: DataType) -> list[str]:
    """A hash skips nulls, so a value counts together with whether it is there, as does every field of a struct."""
    if not isinstance(kind, StructType):
        return [f"{value} IS NULL", value]
    return [
        f"{value} IS NULL",
        *(
            part
            for f in kind
            for part in _null_safe_hash_exprs(f"{value}.{f.name}", f.dataType)
        ),
    ]


def check_key_integrity(rows: DataFrame, table: TableSchema) -> DataFrame:
    """One row that says whether an input table keeps its declared key, on which all joins and upserts rely.

    `n_repeats` counts the rows beyond the first of each key, and `n_conflicts` the keys whose rows differ.

    The rows are counted first and dealt out by key to as many tasks as they call for, so the keys that a task
    remembers do not grow with the table or its files.
    """
    has_key = " AND ".join(f"{column} IS NOT NULL" for column in table.key)
    n_rows, n_keyed = rows.selectExpr("count(*)", f"count_if({has_key})").first()
    parts = (
        part
        for name in table.value_columns
        for part in _null_safe_hash_exprs(name, rows.schema[name].dataType)
    )
    contents = rows.where(has_key).selectExpr(
        *table.key, f"xxhash64({', '.join(parts)}) AS content"
    )
    by_key = contents.repartition(
        estimate_num_partitions(rows.sparkSession, n_keyed), *table.key
    ).groupBy(*table.key)
    return by_key.agg(*exprs("min(content) != max(content) AS differ")).selectExpr(
        f"'{table.name}' AS table_name",
        f"{n_rows}L AS n_rows",
        f"{n_rows - n_keyed}L AS n_without_key",
        f"{n_keyed}L - count(*) AS n_repeats",
        "count_if(differ) AS n_conflicts",
    )


def outer_join_statements(statements: Statements) -> DataFrame:
    """One row per company-year of any of the four tables, with nulls for a table that lacks it."""
    return outer_join_company_years(*statements).drop("_tables")


def statement_coverage(income: DataFrame) -> DataFrame:
    """The number and range of years stored for each ticker."""
    return income.groupBy("ticker").agg(
        *exprs(
            "count(*) AS years_of_data",
            "min(year) AS earliest_year",
            "max(year) AS latest_year",
        )
    )


def find_unscored_company_years(statements: Statements) -> DataFrame:
    """Company-years without a composite score, with the tables that hold them and their total assets."""
    held = Statements(
        statements.income.selectExpr(*COMPANY_YEAR_KEY, "true AS has_income"),
        statements.balance.selectExpr(
            *COMPANY_YEAR_KEY, "true AS has_balance", "total_assets"
        ),
        statements.cash_flow.selectExpr(*COMPANY_YEAR_KEY, "true AS has_cash_flow"),
        statements.market.selectExpr(*COMPANY_YEAR_KEY, "true AS has_market"),
    )
    flags = ["has_income", "has_balance", "has_cash_flow", "has_market"]
    has_z_score = (
        "has_income AND has_balance AND has_market AND total_assets > 0 AS has_z_score"
    )
    explained = (
        outer_join_statements(held)
        .fillna(False)
        .selectExpr(*COMPANY_YEAR_KEY, *flags, "total_assets", has_z_score)
    )
    return explained.where("NOT (has_z_score AND has_cash_flow)")


def missing_companies(
    companies: DataFrame, z_scores: DataFrame, income: DataFrame
) -> DataFrame:
    """Listed companies with no Z-score in any year, and how many years were loaded for them all the same."""
    unscored = companies.join(
        z_scores.select("ticker").distinct(), "ticker", "left_anti"
    )
    return unscored.join(statement_coverage(income), "ticker", "left").selectExpr(
        "ticker",
        "company_name",
        "display_order",
        "coalesce(years_of_data, 0) AS years_loaded",
    )
