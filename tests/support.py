"""Shared test helpers for locating sample data, running DuckDB queries and comparing results."""

import io
import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def get_sample_dir(scale_factor: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def collect_by_key(df: DataFrame, *key_columns: str) -> dict:
    """Collect rows into a dict by key, asserting that the key is unique. Composite keys are tuples."""
    rows = df.collect()
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[column] for column in key_columns)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_columns} is not unique"
    return rows_by_key


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement with each Parquet table in `data_dir` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def _normalize_arrow_type(data_type: pa.DataType) -> pa.DataType:
    return (
        pa.string()
        if pa.types.is_large_string(data_type) or pa.types.is_string_view(data_type)
        else data_type
    )


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    table = table.cast(
        pa.schema(
            [(field.name, _normalize_arrow_type(field.type)) for field in table.schema]
        )
    )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order. Floats are compared with a relative tolerance of 1e-9."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.schema == expected.schema, f"{actual.schema} is not {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for field in actual.schema:
        actual_column = actual[field.name]
        expected_column = expected[field.name]
        assert actual_column.is_null().equals(
            expected_column.is_null()
        ), f"nulls differ in {field.name}"
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_column.to_numpy(),
                expected_column.to_numpy(),
                rtol=1e-9,
                atol=1e-11,
                err_msg=field.name,
            )
        else:
            assert (
                actual_column.to_pylist() == expected_column.to_pylist()
            ), f"values differ in {field.name}"
