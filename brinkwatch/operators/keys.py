"""Deduplicate delivered company-year rows by primary key, keeping the last row per key and quarantining the rest."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from brinkwatch.functions import exprs
from brinkwatch.operators.distributed.joins import skew_aware_join
from brinkwatch.sources.schemas import QUARANTINED_ROWS, TableSchema
from brinkwatch.sources.scratch import materialize


class KeyValidationResult(NamedTuple):
    """Valid rows in the target table's schema (`kept`) and rejected rows in the quarantine schema (`set_aside`)."""

    kept: DataFrame
    set_aside: DataFrame


def settle_keys(delivered: DataFrame, table: TableSchema) -> KeyValidationResult:
    """Keep the last row per key, ordered by `source_file` name and `position` in the file, and quarantine the rest.

    `delivered` must have those two columns as well as the table's. A row is quarantined as 'null_key' if any key
    column is null, as 'repeated' if it equals the last row for its key (null-safe), and otherwise as 'replaced'.
    Identical rows from one file become a single quarantine row, with their count in `n_rows`.

    Partial aggregation keeps one row per key in each task before the shuffle, so heavy key skew is safe. Only
    duplicated keys are joined back to the input.
    """
    has_key = " AND ".join(f"{column} IS NOT NULL" for column in table.key)
    rows = delivered.selectExpr(
        *table.key,
        f"struct({', '.join(table.value_columns)}) AS amounts",
        "struct(source_file, position) AS place",
    )
    by_key = rows.where(has_key).groupBy(*table.key)
    latest = materialize(
        by_key.agg(
            *exprs(
                "max(struct(place, amounts)) AS last", "count(*) > 1 AS is_contested"
            )
        )
    )

    duplicates = skew_aware_join(
        rows.where(has_key),
        latest.where("is_contested").drop("is_contested"),
        table.key,
    )
    quarantine_cols = [*table.key, "amounts", "place.source_file"]
    superseded = duplicates.where("place != last.place").selectExpr(
        *quarantine_cols,
        "IF(amounts <=> last.amounts, 'repeated', 'replaced') AS status",
    )
    rejected = superseded.union(
        rows.where(f"NOT ({has_key})").selectExpr(*quarantine_cols, "'null_key'")
    )
    map_entries = ", ".join(
        f"'{column}', amounts.{column}" for column in table.value_columns
    )
    rejected_counts = rejected.groupBy(*rejected.columns).agg(
        *exprs("count(*) AS n_rows")
    )
    quarantined = rejected_counts.selectExpr(
        "* EXCEPT (amounts)",
        f"'{table.name}' AS table_name",
        f"sha2(to_json(struct('{table.name}', {', '.join(rejected.columns)})), 256) AS row_id",
        f"map({map_entries}) AS amounts",
    )
    return KeyValidationResult(
        latest.selectExpr(*table.key, "last.amounts.*"),
        quarantined.select(*QUARANTINED_ROWS.columns),
    )
