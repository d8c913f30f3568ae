"""Recompute Z-scores with quoted market caps in place of the stored ones, which are as of the load date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions.numbers import INFINITY
from brinkwatch.operators.distributed.joins import skew_aware_join
from brinkwatch.operators.distributed.ordered import with_lag
from brinkwatch.operators.zscores import BOOK_AMOUNTS, with_z_score
from brinkwatch.parameters import ALTMAN_MODEL, ZModel
from brinkwatch.sources.schemas import COMPANY_YEAR_KEY
from brinkwatch.sources.scratch import materialize

QUOTE_ORDER = ["quoted_at", "quote_id"]


def filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a ticker and a finite, positive market cap. Spark sorts NaN above infinity, so it is dropped."""
    return quotes.where(
        f"ticker IS NOT NULL AND market_cap > 0 AND market_cap < {INFINITY}"
    )


def get_latest_quotes(quotes: DataFrame, keys: list[str]) -> DataFrame:
    """Return the timestamp and market cap of the latest valid quote per key. Supports streaming DataFrames."""
    latest = (
        filter_valid_quotes(quotes)
        .groupBy(*keys)
        .agg(F.expr("max(struct(quoted_at, quote_id, market_cap)) AS quote"))
    )
    return latest.selectExpr(*keys, "quote.quoted_at", "quote.market_cap")


def join_as_of_year(company_years: DataFrame, history: DataFrame) -> DataFrame:
    """As-of join each company-year to the company's latest `history` row up to that year, with nulls if there is none.

    Both sides must have at most one row per company and year. They are unioned and the history is forward-filled,
    which takes one shuffle and avoids a range join against all earlier years.
    """
    value_cols = [
        column for column in history.columns if column not in COMPANY_YEAR_KEY
    ]
    history_structs = history.selectExpr(
        *COMPANY_YEAR_KEY, f"struct({', '.join(value_cols)}) AS _known"
    )
    unioned = company_years.unionByName(history_structs, allowMissingColumns=True)
    filled = unioned.selectExpr(
        "*", "last(_known, true) OVER (PARTITION BY ticker ORDER BY year) AS _newest"
    )
    return filled.where("_known IS NULL").selectExpr(
        *company_years.columns, "_newest.*"
    )


def select_quote_baseline(panel: DataFrame) -> DataFrame:
    """Select the Z-score panel columns needed to rescore with a quote."""
    return panel.selectExpr(
        *COMPANY_YEAR_KEY, *BOOK_AMOUNTS, "z_score AS stored_z", "zone AS stored_zone"
    )


def compute_point_in_time_z(
    panel: DataFrame, quotes: DataFrame, model: ZModel = ALTMAN_MODEL
) -> DataFrame:
    """Rescore each year of a Z-score panel with the latest market cap quoted by that year's end."""
    year_end_quotes = get_latest_quotes(
        quotes.selectExpr("*", "year(quoted_at) AS year"), COMPANY_YEAR_KEY
    )
    return with_z_score(
        join_as_of_year(select_quote_baseline(panel), year_end_quotes), model
    ).selectExpr(
        *COMPANY_YEAR_KEY,
        "quoted_at",
        "market_cap",
        "IF(quoted_at IS NULL, NULL, z_score) AS z_score",
        "IF(quoted_at IS NULL, NULL, zone) AS zone",
        "stored_z",
        "stored_zone",
    )


def live_z(quoted_baseline: DataFrame, model: ZModel = ALTMAN_MODEL) -> DataFrame:
    """Score `select_quote_baseline` rows joined with `quoted_at` and `market_cap`, using the stored Z if unquoted."""
    return with_z_score(quoted_baseline, model).selectExpr(
        *COMPANY_YEAR_KEY,
        "stored_z",
        "quoted_at",
        "market_cap",
        "IF(quoted_at IS NULL, stored_z, z_score) AS live_z",
        "IF(quoted_at IS NULL, stored_zone, zone) AS live_zone",
    )


def score_quotes(
    quotes: DataFrame, panel: DataFrame, model: ZModel = ALTMAN_MODEL
) -> DataFrame:
    """Deduplicate the valid quotes and score each against the latest statements from before the quote's year."""
    keyed_quotes = (
        filter_valid_quotes(quotes)
        .distinct()
        .selectExpr("*", "year(quoted_at) - 1 AS year")
    )
    statements = panel.selectExpr(
        *COMPANY_YEAR_KEY, "year AS statement_year", *BOOK_AMOUNTS
    )
    as_of_statements = join_as_of_year(
        keyed_quotes.select(*COMPANY_YEAR_KEY).distinct(), statements
    ).where("statement_year IS NOT NULL")
    scored = with_z_score(
        skew_aware_join(keyed_quotes, materialize(as_of_statements), COMPANY_YEAR_KEY),
        model,
    )
    return scored.selectExpr(
        "quote_id", "ticker", "quoted_at", "statement_year", "z_score", "zone"
    )


def with_zone_transitions(scored_quotes: DataFrame) -> DataFrame:
    """Add each quote's zone as `to_zone` and the zone of the company's previous quote as `from_zone`."""
    return with_lag(
        scored_quotes, ["ticker"], QUOTE_ORDER, "zone", "from_zone"
    ).selectExpr("*", "zone AS to_zone")


def find_zone_crossings(
    quotes: DataFrame, panel: DataFrame, model: ZModel = ALTMAN_MODEL
) -> DataFrame:
    """Return the quotes whose zone differs from that of the company's previous quote."""
    return (
        with_zone_transitions(score_quotes(quotes, panel, model))
        .where("from_zone != to_zone")
        .drop("zone")
    )
