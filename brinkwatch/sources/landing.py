"""Lossless reading and writing of landing files (CSV, JSON Lines and Parquet) with a common schema."""

import uuid
from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brinkwatch.session import CSV_BY_LINES_KEY
from brinkwatch.sources.schemas import TableSchema
from brinkwatch.sources.scratch import create_scratch_folder

SUPPORTED_FORMATS = ("parquet", "csv", "json")

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
# Use RFC 4180 quoting and preserve leading and trailing whitespace.
_CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so cap the number of records per file.
_CSV_FILE_OPTIONS = {"header": True, "maxRecordsPerFile": 1_000_000}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": _CSV_FILE_OPTIONS | _CSV_DIALECT | _TIMESTAMP_OPTIONS,
    "json": _TIMESTAMP_OPTIONS,
}
# Gzip files are not splittable either.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 1_000_000,
}
_PERMISSIVE_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "raw_text",
}
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,\n]*+)'
_VALID_CSV_RECORD_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\r?\z"


class LandingReadResult(NamedTuple):
    """The rows that match the schema and, for text formats, the corrupt records as (source_file, raw_text)."""

    rows: DataFrame
    unreadable: DataFrame | None = None


def write_landing_files(
    df: DataFrame, path: str, file_format: str, compressed: bool = False
) -> None:
    """Write a DataFrame to a new folder in a dialect that round-trips through `read_landing_files`.

    With `compressed`, text files are gzipped. Parquet is always compressed.
    """
    _validate_file_format(file_format)
    compression_options = (
        _GZIP_OPTIONS if compressed and file_format != "parquet" else {}
    )
    df.write.format(file_format).options(
        **_WRITE_OPTIONS[file_format] | compression_options
    ).save(path)


def read_landing_files(
    spark: SparkSession,
    path: str,
    table: TableSchema,
    file_format: str,
    in_order: bool = False,
) -> LandingReadResult:
    """Read a file or folder with the table's schema, separating corrupt records from valid rows.

    With `in_order`, rows also include their `source_file` and a `position` that increases within each file.

    Text formats are fully parsed once and materialized as temporary Parquet. Later reads are columnar, and column
    pruning cannot affect which records count as corrupt.
    """
    _validate_file_format(file_format)
    if file_format == "parquet":
        df = spark.read.schema(table.ddl).parquet(path)
        metadata_exprs = [
            "_metadata.file_path AS source_file",
            "_metadata.row_index AS position",
        ]
        return LandingReadResult(
            df.selectExpr(*table.columns, *metadata_exprs) if in_order else df
        )

    records_df = (_read_csv if file_format == "csv" else _read_json)(spark, path, table)
    parsed_df = _stored(records_df if in_order else records_df.drop("position"))
    return LandingReadResult(
        parsed_df.where("raw_text IS NULL").select(
            *table.columns, *(["source_file", "position"] if in_order else [])
        ),
        parsed_df.where("raw_text IS NOT NULL")
        .select("source_file", "raw_text")
        .distinct(),
    )


def _stored(df: DataFrame) -> DataFrame:
    folder = create_scratch_folder(df.sparkSession)
    df.write.parquet(folder / "parsed")
    return df.sparkSession.read.schema(df.schema).parquet(folder.pattern("parsed"))


def _with_source_position(df: DataFrame) -> DataFrame:
    position_expr = (
        "array(_metadata.file_block_start, monotonically_increasing_id()) AS position"
    )
    return df.selectExpr("*", "_metadata.file_path AS source_file", position_expr)


def _read_json(spark: SparkSession, path: str, table: TableSchema) -> DataFrame:
    return _with_source_position(
        spark.read.schema(f"{table.ddl}, raw_text string")
        .options(**_PERMISSIVE_READ_OPTIONS)
        .json(path)
    )


def _read_csv(spark: SparkSession, path: str, table: TableSchema) -> DataFrame:
    """Read CSV in multiline mode (one task per file), unless `CSV_BY_LINES_KEY` declares that no value has a newline.

    An unclosed quote merges the following lines into one corrupt record. Those lines are reparsed individually, so
    only the line with the unclosed quote and any fragments of multiline records are marked as corrupt.
    """
    # Use a null sentinel that matches no real value, so only unquoted empty fields are null and "" stays a string.
    schema = f"{table.ddl}, raw_text string"
    options = _CSV_DIALECT | _PERMISSIVE_READ_OPTIONS | {"nullValue": uuid.uuid4().hex}
    is_single_line = spark.conf.get(CSV_BY_LINES_KEY, "false").lower() == "true"
    reader = spark.read.schema(schema).options(
        **options, header=True, enforceSchema=False, multiLine=not is_single_line
    )
    corrupt_lines_expr = f"IF(raw_text RLIKE r'{_VALID_CSV_RECORD_PATTERN}', NULL, array_remove(split(raw_text, r'\\r?\\n'), ''))"
    lines_df = _with_source_position(reader.csv(path)).selectExpr(
        "*", f"posexplode_outer({corrupt_lines_expr}) AS (line_no, line)"
    )
    reparsed_line = F.from_csv(
        F.expr(f"IF(line RLIKE r'{_VALID_CSV_RECORD_PATTERN}', line, NULL)"),
        schema,
        options,
    )
    return lines_df.withColumn("alone", reparsed_line).selectExpr(
        *(
            f"IF(line IS NULL, {column}, alone.{column}) AS {column}"
            for column in table.columns
        ),
        "IF(alone IS NULL, coalesce(line, raw_text), alone.raw_text) AS raw_text",
        "source_file",
        "array_append(position, bigint(coalesce(line_no, 0))) AS position",
    )


def union_corrupt_records(
    read_results: Iterable[LandingReadResult],
) -> DataFrame | None:
    """Union the corrupt records from multiple reads, or return None if none of them read a text format."""
    corrupt_dfs = [
        result.unreadable for result in read_results if result.unreadable is not None
    ]
    return reduce(DataFrame.union, corrupt_dfs) if corrupt_dfs else None


def _validate_file_format(file_format: str) -> None:
    if file_format not in SUPPORTED_FORMATS:
        raise ValueError(
            f"unknown file format {file_format!r}; choose one of {', '.join(SUPPORTED_FORMATS)}"
        )
