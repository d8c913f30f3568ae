"""DataFrame and Arrow utilities shared by the text operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

Item = TypeVar("Item")

SLICE_BYTES = 1 << 20


def columns_except(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the columns not in `names`, comparing case-insensitively as Spark does."""
    excluded = {name.lower() for name in names}
    return [column for column in df.columns if column.lower() not in excluded]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name


def column_named(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots and spaces."""
    return F.col(f"`{name.replace('`', '``')}`")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "CAST(text AS STRING) AS text"
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about `limit` bytes (or list elements) of `column`.

    Task memory then depends on the limit and the largest row rather than on Spark's batch size. Python workers are
    reused across tasks, so unused Arrow memory is released to the OS after each batch.
    """
    for batch in batches:
        if batch.num_rows:
            values = batch[column]
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(values.type)
                else pc.binary_length
            )
            sizes = length_fn(values).fill_null(0).to_numpy().astype(np.int64) + 256
            starts = np.flatnonzero(
                np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
            )
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                yield batch.slice(start, end - start)
            for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
                pool.release_unused()


def chunk_by_size(
    items: Iterable[Item], limit: int, size_fn: Callable[[Item], int] = len
) -> Iterator[list[Item]]:
    """Group consecutive items into chunks with a total size of about `limit`, for combining before a shuffle."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def with_arrow_columns(
    df: DataFrame,
    columns_ddl: str,
    compute_fn: Callable[[pa.RecordBatch], Sequence],
    *,
    reads: Sequence[str] = ("text",),
    limit: int = SLICE_BYTES,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the columns declared in `columns_ddl` using `mapInArrow`.

    `compute_fn` receives a batch slice that includes the `reads` columns and returns one array per new column. The
    first column in `reads` determines the slice size.
    """
    new_fields = StructType.fromDDL(columns_ddl).fields
    arrow_types = [to_arrow_type(field.dataType) for field in new_fields]
    passthrough_cols = columns_except(
        df, [*drop, *(field.name for field in new_fields)]
    )
    input_cols = list(dict.fromkeys([*passthrough_cols, *reads]))
    schema = StructType([*(df.schema[name] for name in passthrough_cols), *new_fields])

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(
            (batch.rename_columns(input_cols) for batch in batches), reads[0], limit
        ):
            new_arrays = [
                (
                    values.cast(arrow_type)
                    if isinstance(values, pa.Array)
                    else pa.array(values, arrow_type)
                )
                for values, arrow_type in zip(
                    compute_fn(batch), arrow_types, strict=True
                )
            ]
            yield pa.record_batch(
                [*(batch[name] for name in passthrough_cols), *new_arrays],
                names=schema.names,
            )

    # Use positional aliases because mapInArrow does not support column names that contain dots.
    return df.select(
        *(column_named(name).alias(f"c{i}") for i, name in enumerate(input_cols))
    ).mapInArrow(append_columns, schema)
