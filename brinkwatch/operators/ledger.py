"""Row-count reconciliation for the statement rows delivered in a load."""

from pyspark.sql import DataFrame

from brinkwatch.functions import exprs
from brinkwatch.functions.numbers import parse_number
from brinkwatch.operators import feed
from brinkwatch.session import estimate_num_partitions
from brinkwatch.sources.schemas import LEDGER_COUNT_COLUMNS

# Consecutive ids of a fetch share a partition, so a filing's items are partially aggregated before the next shuffle.
_IDS_PER_RANGE = 256


def build_load_ledger(
    items: DataFrame, companies: DataFrame, batch: DataFrame
) -> DataFrame:
    """Count rows per `fetch_id` by their outcome in the load that produced `batch`. The outcomes sum to the rows read.

    Duplicate rows of an `item_id` count as repeated. Each item then counts under the first outcome that applies:
    rejected; labelled with a line item that no score uses; superseded by another filing for the same year; corrected by
    a later item for the same cell; unparseable; or loaded.

    Items are repartitioned by id, with the partition count based on the row count, so the deduplication state per task
    does not grow with the feed or its files. Every later step uses partial aggregation, so a fetch or a cell may be of
    any size.
    """
    classified = feed.validate_items(items, companies).selectExpr(
        "item_id",
        "fetch_id",
        f"item_id DIV {_IDS_PER_RANGE} AS id_run",
        "reason IS NOT NULL AS is_rejected",
        f"IF(is_rejected, NULL, {feed.LABEL_INDEX_EXPR}) AS slot",
        "IF(slot IS NULL, NULL, ticker) AS ticker",
        "IF(slot IS NULL, NULL, period_end) AS period_end",
        f"slot IS NOT NULL AND {parse_number('value')} IS NOT NULL AS is_readable",
    )
    partitioned = classified.repartition(
        estimate_num_partitions(items.sparkSession, items.count()), "fetch_id", "id_run"
    )
    deduplicated = partitioned.groupBy(*classified.columns).agg(
        *exprs("count(*) AS copies")
    )
    latest_readable_flags = (
        f"IF(max_by(is_readable, IF(slot = {label_index}, item_id, NULL)), 1, 0)"
        for label_index in range(len(feed.LINE_ITEM_LABELS))
    )
    filings = deduplicated.groupBy(*feed.FILING_KEY).agg(
        *exprs(
            "sum(copies) AS n_rows",
            "count(*) AS n_items",
            "count_if(is_rejected) AS n_rejected",
            "count(slot) AS n_labelled",
            "coalesce(bit_count(bit_or(shiftleft(1, slot))), 0) AS n_cells",
            f"{' + '.join(latest_readable_flags)} AS n_readable",
        )
    )
    outcomes = filings.join(
        batch.selectExpr(*feed.FILING_KEY, "true AS in_force"), feed.FILING_KEY, "left"
    ).selectExpr(
        "fetch_id",
        "n_rows AS n_read",
        "n_rows - n_items AS n_repeated",
        "n_rejected",
        "n_items - n_rejected - n_labelled AS n_other_label",
        "IF(in_force, 0, n_labelled) AS n_passed_over",
        "IF(in_force, n_labelled - n_cells, 0) AS n_corrected",
        "IF(in_force, n_cells - n_readable, 0) AS n_unreadable",
        "IF(in_force, n_readable, 0) AS n_loaded",
    )
    return outcomes.groupBy("fetch_id").agg(
        *exprs(*(f"sum({column}) AS {column}" for column in LEDGER_COUNT_COLUMNS))
    )
