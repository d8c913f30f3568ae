"""Read-only access to a folder of input tables."""

import warnings
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from brinkwatch.sources.files import HadoopFolder
from brinkwatch.sources.landing import (
    SUPPORTED_FORMATS,
    LandingReadResult,
    union_corrupt_records,
    read_landing_files,
)
from brinkwatch.sources.schemas import STATEMENT_ITEMS, STATEMENT_TABLES, TableSchema


class Statements(NamedTuple):
    """The four statement tables, each unique by ticker and year."""

    income: DataFrame
    balance: DataFrame
    cash_flow: DataFrame
    market: DataFrame


class TableLocation(NamedTuple):
    """A table's parent folder, file or subfolder name, and file format."""

    folder: HadoopFolder
    name: str
    file_format: str

    @property
    def pattern(self) -> str:
        return self.folder.pattern(self.name)


class InputFolder:
    """Reader for tables stored as `<name>.parquet`, `<name>.csv` or `<name>.json`, each a file or a folder of files.

    Tables in the `overrides` folder take precedence, which is useful for trying alternative scenarios or company lists.
    """

    def __init__(self, spark: SparkSession, path: str, overrides: str | None = None):
        self.spark = spark
        self.folder = HadoopFolder(spark, path)
        self._searched = (
            [self.folder]
            if overrides is None
            else [HadoopFolder(spark, overrides), self.folder]
        )
        self._landed: dict[str, LandingReadResult] = {}

    def source_of(self, table: TableSchema) -> TableLocation | None:
        candidates = (
            TableLocation(folder, f"{table.name}.{suffix}", suffix)
            for folder in self._searched
            for suffix in SUPPORTED_FORMATS
        )
        return next(
            (source for source in candidates if source.folder.exists(source.name)), None
        )

    def has(self, table: TableSchema) -> bool:
        return self.source_of(table) is not None

    def _read(self, table: TableSchema, in_order: bool = False) -> LandingReadResult:
        source = self.source_of(table)
        if source is None:
            raise FileNotFoundError(
                f"{self.folder.path} has no {table.name} table ({', '.join(SUPPORTED_FORMATS)})"
            )
        return read_landing_files(
            self.spark, source.pattern, table, source.file_format, in_order
        )

    def landed(self, table: TableSchema) -> LandingReadResult:
        """Return the table's valid rows and corrupt records, memoized per table."""
        if table.name not in self._landed:
            self._landed[table.name] = self._read(table)
        return self._landed[table.name]

    def in_order(self, table: TableSchema) -> DataFrame:
        """Return the table's valid rows with their `source_file` and `position` within that file."""
        valid_df, corrupt_df = self._read(table, in_order=True)
        self._landed[table.name] = LandingReadResult(
            valid_df.select(*table.columns), corrupt_df
        )
        return valid_df

    def read(self, table: TableSchema) -> DataFrame:
        """Return the table's valid rows. Corrupt records are available from `unreadable` for jobs to quarantine."""
        valid_df, corrupt_df = self.landed(table)
        if corrupt_df is not None and (corrupt_count := corrupt_df.count()):
            warnings.warn(
                f"skipping {corrupt_count} unreadable record(s) of {table.name}",
                stacklevel=2,
            )
        return valid_df

    def unreadable(self) -> DataFrame | None:
        """Return the corrupt records from all tables read so far, or None if none of them was CSV or JSON."""
        return union_corrupt_records(self._landed.values())

    def statements(self) -> Statements:
        return Statements(*map(self.read, STATEMENT_TABLES))

    def statement_bytes(self) -> int:
        """Return the total file size in bytes of the statement tables and the feed."""
        sources = map(self.source_of, (*STATEMENT_TABLES, STATEMENT_ITEMS))
        return sum(source.folder.size(source.name) for source in sources if source)

    def fingerprint(self, table: TableSchema, by_content: bool = False) -> str:
        """Return a fingerprint of the table for change detection.

        By default, hash each file's path, size and modification time without reading the data. With `by_content`,
        hash the rows instead, so rewriting the same rows in any order gives the same fingerprint.
        """
        if not self.has(table):
            return "absent"
        if by_content:
            df = self.landed(table).rows
        else:
            reader = self.spark.read.format("binaryFile").option(
                "recursiveFileLookup", True
            )
            df = reader.load(self.source_of(table).pattern).drop("content")
        row_hash = "xxhash64(to_json(struct(*), map('timeZone', 'UTC')))"
        return " ".join(
            map(
                str,
                df.selectExpr(
                    "count(*)", f"sum(CAST({row_hash} AS DECIMAL(20)))"
                ).first(),
            )
        )
