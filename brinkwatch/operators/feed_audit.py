"""Data quality audits for feed loads: failed fetches, zero-fills, skipped statements, overwrites and restatements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions import exprs
from brinkwatch.functions.numbers import parse_number
from brinkwatch.operators import feed
from brinkwatch.operators.companies import join_listed_companies
from brinkwatch.operators.distributed.joins import skew_aware_join
from brinkwatch.operators.distributed.ordered import with_lag, with_group_row_number
from brinkwatch.operators.zscores import IS_SCORABLE, with_z_score, z_scores
from brinkwatch.parameters import ALTMAN_MODEL, ZModel
from brinkwatch.session import estimate_num_partitions, get_max_rows_per_task
from brinkwatch.sources.inputs import Statements
from brinkwatch.sources.schemas import COMPANY_YEAR_KEY, STATEMENT_TABLES
from brinkwatch.sources.scratch import materialize

_CELL_KEY = ["ticker", "statement", "line_item", "period_end"]
_CELL_HASH_EXPR = f"xxhash64({', '.join(_CELL_KEY)}) AS cell"
_PERIOD_KEY = ["ticker", "period_end"]
_CHANGE_COLUMNS = ["fetch_id", "fetched_at", "old_value", "new_value"]
# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def summarize_delivery(items: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute control totals per listed ticker, for reconciling two deliveries or file formats."""
    totals = items.groupBy("ticker").agg(
        *exprs(
            "count(*) AS n_rows",
            "count_if(value IS NULL) AS n_null_values",
            "count_if(value = '') AS n_empty_values",
            "coalesce(sum(char_length(value)), 0) AS value_chars",
            "max(period_end) AS last_period_end",
            "max(fetched_at) AS last_fetched_at",
        )
    )
    return join_listed_companies(totals, companies)


def preview_load_status(
    items: DataFrame, fetch_log: DataFrame, companies: DataFrame
) -> DataFrame:
    """Preview the result of `compute_load_status` without loading, using one scan of the feed's key columns."""
    outcomes = items.where("ticker IS NOT NULL").selectExpr(
        "ticker",
        f"IF({feed.IS_WELL_FORMED} AND statement = 'income', year(period_end), NULL) AS year",
        f"IF({feed.IS_WELL_FORMED}, NULL, item_id) AS item_id",
    )
    return _build_company_status(outcomes.distinct(), fetch_log, companies)


def compute_load_status(
    batch: DataFrame, rejected: DataFrame, fetch_log: DataFrame, companies: DataFrame
) -> DataFrame:
    """Report each listed company's status, latest fetch's error, and counts of fetches, loaded years and rejects."""
    outcomes = batch.select(*COMPANY_YEAR_KEY).unionByName(
        rejected.select("ticker", "item_id"), allowMissingColumns=True
    )
    return _build_company_status(outcomes, fetch_log, companies)


def _build_company_status(
    outcomes: DataFrame, fetch_log: DataFrame, companies: DataFrame
) -> DataFrame:
    fetches = fetch_log.selectExpr(
        "fetch_id", "ticker", "fetched_at", "error"
    ).distinct()
    fetch_stats = fetches.groupBy("ticker").agg(
        *exprs(
            "count(*) AS n_fetches",
            "count(error) AS n_failed",
            "max_by(error, struct(fetched_at, fetch_id)) AS last_error",
        )
    )
    load_stats = outcomes.groupBy("ticker").agg(
        *exprs("count(year) AS n_years", "count(item_id) AS n_rejected")
    )
    status_expr = """CASE WHEN last_error IS NOT NULL THEN 'failed' WHEN n_years > 0 THEN 'loaded'
                     WHEN n_fetches > 0 THEN 'empty' ELSE 'not_fetched' END"""
    joined = (
        companies.select("ticker")
        .join(fetch_stats, "ticker", "left")
        .join(load_stats, "ticker", "left")
    )
    return joined.fillna(0).selectExpr("*", f"{status_expr} AS status")


def audit_zero_fills(items: DataFrame, companies: DataFrame) -> DataFrame:
    """Count the loaded values that were missing, unparseable, reported as zero or nonzero, per year and amount."""
    latest_filings = feed.get_latest_filings(feed.pivot_filings(items), companies)
    unpivoted = latest_filings.unpivot(
        "year", list(feed.LINE_ITEM_LABELS), "amount", "number"
    )
    return unpivoted.groupBy("year", "amount").agg(
        *exprs(
            "count(*) AS n_company_years",
            "count_if(number IS NULL) AS n_absent",
            "count_if(isnan(number)) AS n_unreadable",
            "count_if(number = 0) AS n_zero",
            "count_if(number != 0 AND NOT isnan(number)) AS n_nonzero",
        )
    )


def find_misaligned_periods(items: DataFrame, companies: DataFrame) -> DataFrame:
    """Find balance sheets and cash flow statements whose fetch has no income statement with the same period end."""
    well_formed = items.where(feed.IS_WELL_FORMED)
    periods = well_formed.groupBy(*feed.FILING_KEY).agg(
        F.expr("bool_or(statement = 'income') AS has_income")
    )

    # Each window partition holds one row per period end of a single fetch, regardless of the fetch's cell count.
    def closest_income_expr(order_by: str) -> str:
        return f"last(IF(has_income, period_end, NULL), true) OVER (PARTITION BY ticker, fetch_id ORDER BY {order_by})"

    with_income_dates = periods.selectExpr(
        "*",
        f"{closest_income_expr('period_end')} AS earlier",
        f"{closest_income_expr('period_end DESC')} AS later",
    )
    nearest_expr = "IF(earlier IS NULL OR datediff(later, period_end) < datediff(period_end, earlier), later, earlier)"
    skipped_periods = materialize(
        with_income_dates.where("NOT has_income").selectExpr(
            *feed.FILING_KEY, f"{nearest_expr} AS nearest_income_end"
        )
    )
    # Count item IDs in a second scan, so that only those of the few skipped statements are shuffled.
    skipped_items = feed.filter_listed_items(
        skew_aware_join(well_formed, skipped_periods, feed.FILING_KEY), companies
    )
    grouped = skipped_items.groupBy(*feed.FILING_KEY, "statement", "nearest_income_end")
    return grouped.agg(F.expr("count(DISTINCT item_id) AS n_items")).selectExpr(
        "ticker",
        "fetch_id",
        "statement",
        "period_end",
        "n_items",
        "nearest_income_end",
        "datediff(period_end, nearest_income_end) AS days_off",
    )


def build_change_log(batch: DataFrame, stored: Statements) -> DataFrame:
    """Classify each batch row as an insert, update or unchanged, returning one row per statement table and batch row."""
    comparisons = []
    for table, table_df in zip(STATEMENT_TABLES, stored):
        value_cols, old_col = table.value_columns, f"old_{table.name}"
        stored_amounts = table_df.selectExpr(
            *COMPANY_YEAR_KEY, f"struct({', '.join(value_cols)}) AS {old_col}"
        )
        batch = batch.join(stored_amounts, COMPANY_YEAR_KEY, "left")
        changed_cols_expr = ", ".join(
            f"IF({old_col} IS NULL OR {old_col}.{name} <=> {name}, NULL, '{name}')"
            for name in value_cols
        )
        n_zeroed_expr = " + ".join(
            f"IF({old_col}.{name} != 0 AND {name} = 0, 1, 0)" for name in value_cols
        )
        comparisons.append(
            f"""struct('{table.name}' AS table_name, {old_col} IS NULL AS is_new,
                       concat_ws(',', {changed_cols_expr}) AS changed_columns, {n_zeroed_expr} AS n_zeroed)"""
        )
    return batch.selectExpr(
        *COMPANY_YEAR_KEY, f"inline(array({', '.join(comparisons)}))"
    ).selectExpr(
        "table_name",
        *COMPANY_YEAR_KEY,
        "CASE WHEN is_new THEN 'insert' WHEN changed_columns != '' THEN 'update' ELSE 'unchanged' END AS action",
        "changed_columns",
        "n_zeroed",
    )


def compute_load_impact(
    batch: DataFrame, stored: Statements, model: ZModel = ALTMAN_MODEL
) -> DataFrame:
    """Return the scored company-years that would change zone or become unscored if the batch were upserted."""
    before = z_scores(stored, model).selectExpr(
        *COMPANY_YEAR_KEY, "z_score AS stored_z", "zone AS stored_zone"
    )
    after = with_z_score(batch, model).selectExpr(
        *COMPANY_YEAR_KEY,
        "fetch_id",
        f"IF({IS_SCORABLE}, z_score, NULL) AS loaded_z",
        f"IF({IS_SCORABLE}, zone, 'Unscored') AS loaded_zone",
    )
    return before.join(after, COMPANY_YEAR_KEY).where("stored_zone != loaded_zone")


def build_restatement_history(items: DataFrame, companies: DataFrame) -> DataFrame:
    """Return every change in a reported value between consecutive fetches, with a revision number per cell.

    The feed is shuffled once by company and period, with a partition count based on its size. Only periods that
    exceed the per-task row limit are sorted across partitions.
    """
    spark = items.sparkSession
    well_formed = items.where(feed.IS_WELL_FORMED)
    hot_keys = materialize(
        well_formed.groupBy(*_PERIOD_KEY)
        .count()
        .where(f"count > {get_max_rows_per_task(spark)}")
        .drop("count")
    )
    n_partitions = estimate_num_partitions(spark, items.count())
    if hot_keys.isEmpty():
        return _find_restatements_within_partitions(
            well_formed, companies, n_partitions
        )
    regular_items, skewed_items = (
        skew_aware_join(well_formed, hot_keys, _PERIOD_KEY, how)
        for how in ("left_anti", "left_semi")
    )
    return _find_restatements_within_partitions(
        regular_items, companies, n_partitions
    ).union(_find_restatements_across_partitions(skewed_items, companies))


def _find_restatements_within_partitions(
    items: DataFrame, companies: DataFrame, n_partitions: int
) -> DataFrame:
    parsed = items.where("item_id IS NOT NULL").selectExpr(
        *_CELL_KEY,
        "fetch_id",
        "item_id",
        "fetched_at",
        f"{parse_number('value')} AS new_value",
    )
    # Use the cell hash as the leading sort key to avoid most string comparisons.
    cells = parsed.repartition(n_partitions, *_PERIOD_KEY).selectExpr(
        "*", _CELL_HASH_EXPR
    )
    window_prefix = f"PARTITION BY cell, {', '.join(_CELL_KEY)} ORDER BY"
    item_window = f"OVER ({window_prefix} fetch_id, item_id)"
    time_window = f"OVER ({window_prefix} fetched_at, fetch_id)"
    is_last = f"lead(item_id) {item_window} IS NULL OR NOT lead(fetch_id) {item_window} <=> fetch_id AS is_last"
    fetch_values = cells.selectExpr("*", is_last).where(
        "is_last AND new_value IS NOT NULL"
    )
    changes = fetch_values.selectExpr(
        "*", f"lag(new_value) {time_window} AS old_value"
    ).where("old_value != new_value")
    revisions = changes.selectExpr(
        *_CELL_KEY, f"row_number() {time_window} AS revision", *_CHANGE_COLUMNS
    )
    return join_listed_companies(revisions, companies.select("ticker").distinct())


def _find_restatements_across_partitions(
    items: DataFrame, companies: DataFrame
) -> DataFrame:
    # Most cells have the same raw value in every fetch. Filter them out by hash before parsing or sorting.
    cells = items.selectExpr("*", _CELL_HASH_EXPR)
    change_flags = cells.groupBy("ticker", "cell").agg(
        F.expr("min(xxhash64(value)) != max(xxhash64(value)) AS varies")
    )
    candidate_keys = materialize(
        join_listed_companies(change_flags.where("varies").drop("varies"), companies)
    )
    candidate_cells = skew_aware_join(
        cells, candidate_keys, ["ticker", "cell"], "left_semi"
    )

    per_fetch = candidate_cells.selectExpr(
        "*", f"{parse_number('value')} AS number"
    ).groupBy(*_CELL_KEY, "fetch_id")
    fetch_values = per_fetch.agg(
        *exprs(
            "max_by(fetched_at, item_id) AS fetched_at",
            "max_by(number, item_id) AS new_value",
        )
    )
    order_by = ["fetched_at", "fetch_id"]
    lagged = with_lag(
        fetch_values.where("new_value IS NOT NULL"),
        _CELL_KEY,
        order_by,
        "new_value",
        "old_value",
    )
    changes = with_group_row_number(
        materialize(lagged.where("old_value != new_value")),
        _CELL_KEY,
        order_by,
        "revision",
    )
    return changes.selectExpr(*_CELL_KEY, "int(revision) AS revision", *_CHANGE_COLUMNS)


def profile_feed(items: DataFrame) -> DataFrame:
    """Profile each statement and line item: row count, first and last fetch, approximate distinct tickers and cells."""

    def approx_distinct_expr(columns: str) -> str:
        return (
            f"hll_sketch_estimate(hll_sketch_agg(xxhash64({columns}), {_SKETCH_BITS}))"
        )

    keyed_items = items.where(
        " AND ".join(f"{column} IS NOT NULL" for column in _CELL_KEY)
    )
    return keyed_items.groupBy("statement", "line_item").agg(
        *exprs(
            "count(*) AS n_rows",
            "min(fetched_at) AS first_seen",
            "max(fetched_at) AS last_seen",
            f"{approx_distinct_expr('ticker')} AS approx_tickers",
            f"{approx_distinct_expr('ticker, period_end')} AS approx_cells",
        )
    )
