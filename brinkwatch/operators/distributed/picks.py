"""Top-N and latest-row selection per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows per key, sorted by the SQL clause `order_by` and numbered from 1 in `rank_col`.

    Spark applies the limit before the shuffle, so each task shuffles at most `n` rows even for a hot key.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS {rank_col}"
    return df.selectExpr("*", rank_expr).where(f"{rank_col} <= {n}")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key."""
    return get_top_n_per_key(
        df, keys, ", ".join(f"{column} DESC" for column in order_by), 1, "_recency"
    ).drop("_recency")


def get_latest_per_company(panel: DataFrame) -> DataFrame:
    """Return the latest row for each company in a company-year panel."""
    return get_latest_per_key(panel, ["ticker"], ["year"])
