"""Company list lookups (membership, display columns, sectors) and joins for tables with few rows per ticker."""

from collections.abc import Iterable
from functools import reduce
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions import exprs
from brinkwatch.sources.panels import bucket_count, in_buckets
from brinkwatch.sources.schemas import COMPANY_YEAR_KEY

UNKNOWN_SECTOR = "Unknown"


def join_listed_companies(
    df: DataFrame, companies: DataFrame, *company_columns: str
) -> DataFrame:
    """Inner join to the company list on ticker, adding the given company columns."""
    return df.join(companies.selectExpr("ticker", *company_columns), "ticker")


def with_sector(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add each ticker's sector, defaulting to 'Unknown' if it is null or the ticker is not in the company list."""
    joined_df = df.join(companies.selectExpr("ticker", "sector"), "ticker", "left")
    return joined_df.fillna({"sector": UNKNOWN_SECTOR})


def filter_by_values(df: DataFrame, **filters: str | Iterable[str]) -> DataFrame:
    """Filter rows by column values, e.g. `filter_by_values(results, ticker="ABC", scenario=["Recession"])`."""
    for column, values in filters.items():
        df = df.where(
            F.col(column).isin([values] if isinstance(values, str) else list(values))
        )
    return df


def _union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def _single_value_expr(column: str) -> str:
    conflict_error = (
        "raise_error(concat('conflicting rows for ', ticker, ' in ', year))"
    )
    return f"IF(min({column}) < max({column}), {conflict_error}, max({column}))"


def outer_join_company_years(
    *tables: DataFrame, buckets: int | None = None
) -> DataFrame:
    """Full outer join numeric company-year tables, partitioned by ticker. Bit n of `_tables` marks presence in table n.

    Implemented as a union and an aggregation, because Spark would shuffle even bucketed tables for a join on ticker
    and year, and again for any downstream per-company operation. Bucketed panels are not shuffled. All other tables
    share a single shuffle, using the panels' bucket count or else `buckets`.

    Duplicate rows are deduplicated. Conflicting rows for the same key raise an error that identifies the key.
    """
    tagged_dfs = [
        table.selectExpr("*", f"{1 << index} AS _tables")
        for index, table in enumerate(tables)
    ]
    bucket_counts = list(map(bucket_count, tables))
    partitioned_dfs = list(compress(tagged_dfs, bucket_counts))
    buckets = next(filter(None, bucket_counts), buckets)
    if unbucketed_dfs := [
        table for table, count in zip(tagged_dfs, bucket_counts) if not count
    ]:
        partitioned_dfs.append(
            in_buckets(_union_by_name(unbucketed_dfs), buckets)
            if buckets
            else _union_by_name(unbucketed_dfs).repartition("ticker")
        )
    union_df = _union_by_name(partitioned_dfs)
    unvalidated_columns = {
        column for table in unbucketed_dfs for column in table.columns
    }
    value_exprs = (
        f"{_single_value_expr(column) if column in unvalidated_columns else f'max({column})'} AS {column}"
        for column in union_df.columns
        if column not in (*COMPANY_YEAR_KEY, "_tables")
    )
    keyed_df = union_df.where("ticker IS NOT NULL AND year IS NOT NULL")
    return keyed_df.groupBy(*COMPANY_YEAR_KEY).agg(
        *exprs("bit_or(_tables) AS _tables", *value_exprs)
    )


def inner_join_company_years(
    *tables: DataFrame, without: DataFrame | None = None, buckets: int | None = None
) -> DataFrame:
    """Inner join the tables using `outer_join_company_years`, excluding the company-years in `without`."""
    exclusion_dfs = [] if without is None else [without.selectExpr(*COMPANY_YEAR_KEY)]
    joined_df = outer_join_company_years(*tables, *exclusion_dfs, buckets=buckets)
    return joined_df.where(f"_tables = {(1 << len(tables)) - 1}").drop("_tables")
