"""Upserts that enforce a table's primary key within the write job, without a separate validation pass."""

from pyspark.sql import DataFrame

from brinkwatch.sources.schemas import TableSchema


def _join_row_versions(
    table: TableSchema, updates_df: DataFrame, existing_df: DataFrame | None
) -> DataFrame:
    """Return the latest row per key, with its previous version in `_other`. Null or duplicate keys fail at runtime."""
    combined_df = updates_df.selectExpr("*", "true AS _is_new")
    if existing_df is not None:
        combined_df = combined_df.unionByName(
            existing_df.selectExpr("*", "false AS _is_new")
        )
    partition_cols = [
        column for column in updates_df.columns if column not in table.types
    ]
    key_window = f"OVER (PARTITION BY {', '.join([*partition_cols, *reversed(table.key)])} ORDER BY _is_new)"
    paired_df = combined_df.selectExpr(
        "*",
        f"lead(_is_new) {key_window} AS _next_is_new",
        f"lag(struct({', '.join(table.columns)})) {key_window} AS _other",
    )

    def build_error_expr(violation: str) -> str:
        key_expr = f"string(struct({', '.join(table.key)}))"
        return f"raise_error(concat('{table.name} cannot hold the {violation} key ', {key_expr}))"

    has_null_key = " OR ".join(f"{column} IS NULL" for column in table.key)
    return paired_df.where(
        f"""CASE WHEN {has_null_key} THEN {build_error_expr("incomplete")}
                 WHEN _next_is_new = _is_new THEN {build_error_expr("repeated")} ELSE _next_is_new IS NULL END"""
    )


def merge_by_key(
    table: TableSchema, updates_df: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Upsert `updates_df` into `existing_df` by the table's key. Each input is evaluated once.

    A null key, or a duplicate key within either input, raises an error that names the table and the key. Columns
    outside the table schema must be derived from the key; inputs already partitioned by them are not reshuffled.
    """
    return _join_row_versions(table, updates_df, existing_df).selectExpr(*table.columns)


def get_changed_rows(
    table: TableSchema, updates_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return the rows of `updates_df` that are new or changed. Keys are validated as in `merge_by_key`."""
    is_changed = (
        f"IF(_is_new, NOT _other <=> struct({', '.join(table.columns)}), false)"
    )
    return (
        _join_row_versions(table, updates_df, existing_df)
        .where(is_changed)
        .selectExpr(*table.columns)
    )
