"""Parquet table storage with atomic multi-table commits.

Spark writes every change to a new directory, `<root>/<table>/<id>`. A numbered JSON commit file under `<root>/_commits`
then lists the directories that make up each table. Readers use the latest commit, so a job that fails midway leaves
the previous version intact, and a job can read the table it is replacing. Nothing is ever overwritten or deleted.

Panel (company-year) tables use the layout described in `panels` and reject null or duplicate keys. Patches shared by
several panels are stored in `<root>/shared_patches/<id>`.
"""

import json
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from typing import Any, NamedTuple, TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brinkwatch.functions import exprs
from brinkwatch.session import run_concurrently
from brinkwatch.sources import constraints, panels
from brinkwatch.sources.files import HadoopFolder
from brinkwatch.sources.schemas import COMPANY_YEAR_KEY, TableSchema

_TOMBSTONE_COLUMN = "_removed"
_SHARED_PATCHES_DIR = "shared_patches"
_MAX_PATCHES = 8
_COMPACTION_RATIO = 0.25
_COMMIT_LOCK = threading.Lock()


@dataclass(frozen=True)
class Create:
    """Create the table if it does not exist, either empty or populated from `initial`."""

    table: TableSchema
    initial: DataFrame | None = None


@dataclass(frozen=True)
class Upsert:
    """Insert or replace whole rows by key. Keys in `rows` must be unique. A new table is seeded from `initial`.

    Panels rewrite only the year partitions with changed rows. Detecting those recomputes `rows`, unless `changed_years`
    is provided. Other tables store a small change as a merge-on-read patch and are rewritten for a large one. Set
    `is_complete` when `rows` is a full recomputation of the table, to skip writing a patch.
    """

    table: TableSchema
    rows: DataFrame
    initial: DataFrame | None = None
    is_complete: bool = False
    changed_years: Sequence[int] | None = None


@dataclass(frozen=True)
class Patch:
    """Like `Upsert`, but for frequent changes: several patches accumulate before compaction, regardless of size.

    `removed` lists keys to delete and must not overlap with `rows`. If the table has no key, the rows are appended.
    """

    table: TableSchema
    rows: DataFrame
    removed: DataFrame | None = None


@dataclass(frozen=True)
class SharedPatch:
    """Like `Patch`, but reads the table's columns from the directory `part`, written by `Warehouse.shared_patches`."""

    table: TableSchema
    part: str


@dataclass(frozen=True)
class Replace:
    """Overwrite the named table with `rows`. The schema may change."""

    table: str
    rows: DataFrame


@dataclass(frozen=True)
class Rebucket:
    """Rewrite a panel with a different bucket count."""

    table: TableSchema
    buckets: int


TableChange = Create | Upsert | Patch | SharedPatch | Replace | Rebucket


class TableEntry(TypedDict, total=False):
    """A table's metadata in a commit. `folders` lists the base directory followed by the patches, oldest first.

    Panels also have `buckets`, and `years` maps each year to its directory. `commit` is the last to modify the table.
    """

    schema: dict
    key: list[str]
    folders: list[str]
    buckets: int
    years: dict[str, str]
    commit: int


class Note(NamedTuple):
    content: Any
    changed_since: set[str]


class ConcurrentChangeError(RuntimeError):
    """Raised when another writer modifies a table after a commit reads it but before that commit is published."""


def create_empty_df(spark: SparkSession, table: TableSchema) -> DataFrame:
    """Create an empty DataFrame with the table's schema."""
    return spark.range(0).selectExpr(
        *(
            f"CAST(NULL AS {sql_type}) AS {column}"
            for column, sql_type in table.types.items()
        )
    )


def upsert_rows(
    existing_df: DataFrame, updates_df: DataFrame, key: list[str]
) -> DataFrame:
    """Return all rows of `updates_df`, plus the existing rows whose key is not among them."""
    return existing_df.join(updates_df.select(*key), key, "left_anti").unionByName(
        updates_df
    )


def table_name(table: TableSchema | str) -> str:
    return table if isinstance(table, str) else table.name


class Warehouse:
    """Manages the tables under a root directory. `expected_bytes` returns the input size that sets the initial bucket count."""

    def __init__(
        self, spark: SparkSession, root: str, expected_bytes: Callable[[], int] = int
    ):
        self.spark = spark
        self.folder = HadoopFolder(spark, root)
        self._first_buckets = cache(
            lambda: panels.choose_num_buckets(spark, expected_bytes())
        )
        self._panels: dict[str, DataFrame] = {}
        self._last_seen: dict = {"number": 0, "tables": {}}

    @property
    def buckets(self) -> int:
        """The bucket count shared by all panels."""
        entries = self._newest_commit()["tables"].values()
        return (
            next((entry["buckets"] for entry in entries if "buckets" in entry), None)
            or self._first_buckets()
        )

    def tables(self) -> dict[str, list[str]]:
        """Return each table's active directories. Any other directory holds an old version or an uncommitted write."""

        def get_active_dirs(entry: TableEntry) -> list[str]:
            return (
                [*entry["years"].values(), *entry["folders"][1:]]
                if "years" in entry
                else entry["folders"]
            )

        entries = self._newest_commit()["tables"]
        return {
            name: [self.folder / data_dir for data_dir in get_active_dirs(entry)]
            for name, entry in entries.items()
        }

    def has(self, table: TableSchema | str) -> bool:
        return table_name(table) in self.tables()

    def read(self, table: TableSchema | str) -> DataFrame:
        """Read the current snapshot of the table. Later commits do not affect the returned DataFrame."""
        entry = self._newest_commit()["tables"].get(table_name(table))
        if entry is None:
            raise LookupError(
                f"{self.folder.path} has no table {table_name(table)}; run the job that stores it first"
            )
        return self._rows(entry)

    def notes(self) -> dict[str, Note]:
        """Return the latest commit metadata stored under each name, with the tables modified since it was written."""
        commit = self._newest_commit()
        return {
            name: Note(
                content,
                {
                    table
                    for table, entry in commit["tables"].items()
                    if entry.get("commit", 0) > version
                },
            )
            for name, (version, content) in commit.get("notes", {}).items()
        }

    def commit(
        self, changes: Iterable[TableChange], notes: Mapping[str, Any] | None = None
    ) -> None:
        """Write the changes concurrently, then publish them atomically along with the commit metadata in `notes`."""
        changes = list(changes)
        names = [table_name(change.table) for change in changes]
        if len(set(names)) < len(names):
            raise ValueError(f"a commit can change each table only once: {names}")
        snapshot = self._newest_commit()["tables"]
        write_tasks = [
            partial(self._apply, change, snapshot.get(name))
            for change, name in zip(changes, names)
        ]
        new_entries = dict(zip(names, run_concurrently(self.spark, write_tasks)))

        with _COMMIT_LOCK:
            latest_commit = self._newest_commit()
            if conflicts := [
                name
                for name in names
                if latest_commit["tables"].get(name) != snapshot.get(name)
            ]:
                raise ConcurrentChangeError(
                    f"changed by another writer: {', '.join(conflicts)}"
                )
            version = latest_commit["number"] + 1
            changed_entries = {
                name: entry | {"commit": version}
                for name, entry in new_entries.items()
                if entry != snapshot.get(name)
            }
            merged_notes = latest_commit.get("notes", {}) | {
                name: [version, content] for name, content in (notes or {}).items()
            }
            new_commit = {
                "number": version,
                "tables": latest_commit["tables"] | changed_entries,
                "notes": merged_notes,
            }
            self.folder.publish_text(_get_commit_path(version), json.dumps(new_commit))

    def shared_patches(
        self, tables: Sequence[TableSchema], df: DataFrame
    ) -> list[TableChange]:
        """Return changes that patch several panels from one DataFrame, which is computed, validated and written once.

        The data is written immediately but only becomes visible on commit. Each table reads its own columns.
        """
        types = {
            column: sql_type
            for table in tables
            for column, sql_type in table.types.items()
        }
        merged_schema = TableSchema(
            " or ".join(table.name for table in tables), COMPANY_YEAR_KEY, types
        )
        if not all(
            table.is_panel and table.types.items() <= types.items() for table in tables
        ):
            raise ValueError(
                f"only panels whose common columns have one type can share a patch: {merged_schema.name}"
            )
        validated_df = constraints.merge_by_key(
            merged_schema, _cast_to_schema(df, merged_schema)
        )
        (patch_dir,) = self._write(
            TableSchema(_SHARED_PATCHES_DIR, COMPANY_YEAR_KEY, types), validated_df
        )["folders"]
        return [SharedPatch(table, patch_dir) for table in tables]

    def rebucket(self, buckets: int) -> None:
        """Atomically rewrite all panels with a new bucket count, for a warehouse that has outgrown its initial one."""
        entries = self._newest_commit()["tables"].values()
        self.commit(
            Rebucket(_get_panel_schema(entry), buckets)
            for entry in entries
            if "years" in entry
        )

    def _newest_commit(self) -> dict:
        """Return the latest commit. The commit log is listed only once; later calls just probe for newer versions."""
        commit = self._last_seen
        version = commit["number"]
        if not version and (filename := self.folder.last_match("_commits/*.json")):
            version = int(filename.removesuffix(".json"))
        while self.folder.exists(_get_commit_path(version + 1)):
            version += 1
        if version != commit["number"]:
            self._last_seen = commit = json.loads(
                self.folder.read_text(_get_commit_path(version))
            )
        return commit

    def _apply(self, change: TableChange, entry: TableEntry | None) -> TableEntry:
        """Write a single change and return the resulting table entry."""
        match change:
            case Replace(name, df):
                return self._write(TableSchema(name, [], {}), df)
            case Create(table, initial_df):
                return entry or self._write_table(
                    table,
                    (
                        create_empty_df(self.spark, table)
                        if initial_df is None
                        else initial_df
                    ),
                )
            case Rebucket(table, buckets):
                return self._write_panel(table, self._rows(entry), buckets=buckets)
            case Upsert(table, df, initial_df) if table.is_panel:
                if entry and "years" in entry:
                    return self._upsert_years(change, self._folded(table, entry))
                return self._write_panel(
                    table, df, self._rows(entry) if entry else initial_df
                )
            case Upsert(table, df, is_complete=True) if entry:
                return self._write_table(
                    table,
                    constraints.merge_by_key(
                        table, _cast_to_schema(df, table), self._rows(entry)
                    ),
                )
            case Upsert(table, df) if entry:
                return self._compacted(table, self._patched(table, entry, df, None))
            case Upsert(table, df, initial_df) if initial_df is not None:
                return self._write_table(
                    table,
                    upsert_rows(initial_df, _cast_to_schema(df, table), table.key),
                )
            case Patch(table, df, deletes_df) if entry:
                return self._gathered(
                    table, self._patched(table, entry, df, deletes_df)
                )
            case Upsert(table, df) | Patch(table, df):
                return self._write_table(table, df)
            case SharedPatch(table, patch_dir) if entry:
                return self._gathered(
                    table, entry | {"folders": [*entry["folders"], patch_dir]}
                )
            case SharedPatch(table, patch_dir):
                return self._write_table(
                    table,
                    self.spark.read.schema(table.ddl).parquet(
                        self.folder.pattern(patch_dir)
                    ),
                )
        raise TypeError(f"not a change: {change!r}")

    def _patched(
        self,
        table: TableSchema,
        entry: TableEntry,
        df: DataFrame,
        deletes_df: DataFrame | None,
    ) -> TableEntry:
        patch_df = (
            constraints.merge_by_key(table, _cast_to_schema(df, table))
            if table.is_panel
            else _cast_to_schema(df, table)
        )
        if deletes_df is not None:
            patch_df = patch_df.unionByName(
                deletes_df.selectExpr(*table.key, f"true AS {_TOMBSTONE_COLUMN}"),
                allowMissingColumns=True,
            )
        return entry | {
            "folders": entry["folders"] + self._write(table, patch_df)["folders"]
        }

    def _gathered(self, table: TableSchema, entry: TableEntry) -> TableEntry:
        return (
            self._compacted(table, entry)
            if len(entry["folders"]) - 1 > _MAX_PATCHES
            else entry
        )

    def _compacted(self, table: TableSchema, entry: TableEntry) -> TableEntry:
        """Compact large patches into the base table, or merge many small ones into one patch, which is far cheaper."""
        base_dir, *patch_dirs = entry["folders"]
        base_size = sum(
            map(
                self.folder.size,
                entry["years"].values() if "years" in entry else [base_dir],
            )
        )
        if sum(map(self.folder.size, patch_dirs)) >= _COMPACTION_RATIO * base_size:
            return self._folded(table, entry)
        if len(patch_dirs) > _MAX_PATCHES:
            patch_dirs = self._write(table, self._patches(entry))["folders"]
        return entry | {"folders": [base_dir, *patch_dirs]}

    def _folded(self, table: TableSchema, entry: TableEntry) -> TableEntry:
        """Merge any patches into the base table. For panels, only the affected year partitions are rewritten."""
        if len(entry["folders"]) == 1:
            return entry
        if "years" not in entry:
            return self._write_table(table, self._rows(entry))
        years = _collect_distinct_years(self._patches(entry))
        return _merge_year_partitions(
            self._write_panel(table, _filter_by_years(self._rows(entry), years)),
            entry,
            years,
        )

    def _upsert_years(self, change: Upsert, entry: TableEntry) -> TableEntry:
        table = change.table
        existing_df = self._rows(entry)
        years = change.changed_years
        updates_df = _cast_to_schema(change.rows, table)
        if years is None:
            affected_df = (
                existing_df
                if change.is_complete
                else _filter_by_years(existing_df, _collect_distinct_years(updates_df))
            )
            years = _collect_distinct_years(
                constraints.get_changed_rows(
                    table, panels.in_buckets(updates_df, entry["buckets"]), affected_df
                )
            )
        if not years:
            return entry
        new_entry = self._write_panel(
            table,
            _filter_by_years(updates_df, years),
            _filter_by_years(existing_df, years),
            entry["buckets"],
        )
        return _merge_year_partitions(new_entry, entry, years)

    def _write_panel(
        self,
        table: TableSchema,
        df: DataFrame,
        existing_df: DataFrame | None = None,
        buckets: int | None = None,
    ) -> TableEntry:
        data_dir, buckets = f"{table.name}/{uuid.uuid4().hex}", buckets or self.buckets
        input_dfs = [input_df for input_df in (df, existing_df) if input_df is not None]
        partition_fn = (
            panels.in_buckets
            if buckets in map(panels.bucket_count, input_dfs)
            else panels.by_file
        )
        typed_dfs = [_cast_to_schema(input_df, table) for input_df in input_dfs]
        merged_df = constraints.merge_by_key(
            table, *(partition_fn(typed_df, buckets) for typed_df in typed_dfs)
        )
        self.folder.make(data_dir)
        years = panels.write_version(
            merged_df, table, buckets, self.folder.uri(data_dir)
        )
        layout = {
            "buckets": buckets,
            "years": {year: f"{data_dir}/year={year}" for year in years},
        }
        return {
            "schema": typed_dfs[0].schema.jsonValue(),
            "key": table.key,
            "folders": [data_dir],
        } | layout

    def _write_table(self, table: TableSchema, df: DataFrame) -> TableEntry:
        return (
            self._write_panel(table, df)
            if table.is_panel
            else self._write(table, _cast_to_schema(df, table))
        )

    def _write(self, table: TableSchema, df: DataFrame) -> TableEntry:
        data_dir = f"{table.name}/{uuid.uuid4().hex}"
        sort_columns = table.sorted_by or table.key
        # Sorting lets lookups skip most pages using min/max statistics.
        sorted_df = df.sortWithinPartitions(*sort_columns) if sort_columns else df
        sorted_df.write.options(
            **(panels.LOOKUP_WRITE_OPTIONS if "ticker" in sort_columns else {})
        ).parquet(self.folder / data_dir)
        return {
            "schema": df.schema.jsonValue(),
            "key": table.key,
            "folders": [data_dir],
        }

    def _base(self, entry: TableEntry) -> DataFrame:
        """Read the base table without patches. A keyless table's patches are append-only, so they are included."""
        if "years" not in entry:
            folders = entry["folders"][:1] if entry["key"] else entry["folders"]
            reader = self.spark.read.schema(StructType.fromJson(entry["schema"]))
            return reader.parquet(*map(self.folder.pattern, folders))
        base_dir = entry["folders"][0]
        if base_dir not in self._panels:
            location = self.folder.uri(base_dir)
            year_locations = {
                year: location.removesuffix(base_dir) + folder
                for year, folder in entry["years"].items()
            }
            self._panels[base_dir] = panels.read_version(
                self.spark,
                _get_panel_schema(entry),
                entry["buckets"],
                location,
                year_locations,
            )
        return self._panels[base_dir]

    def _rows(self, entry: TableEntry) -> DataFrame:
        base_df = self._base(entry)
        if len(entry["folders"]) == 1 or not entry["key"]:
            return base_df
        existing_df = base_df.selectExpr("*", f"boolean(NULL) AS {_TOMBSTONE_COLUMN}")
        if "years" in entry:
            patched_df = _get_latest_versions(
                existing_df,
                panels.in_buckets(self._numbered_patches(entry), entry["buckets"]),
            )
        else:
            patched_df = upsert_rows(existing_df, self._patches(entry), entry["key"])
        return patched_df.where(f"{_TOMBSTONE_COLUMN} IS NULL").selectExpr(
            *base_df.columns
        )

    def _numbered_patches(self, entry: TableEntry) -> DataFrame:
        """Union all patches, adding each one's sequence number as `_patch`. The oldest is 0."""
        reader = self.spark.read.schema(
            StructType.fromJson(entry["schema"]).add(_TOMBSTONE_COLUMN, "boolean")
        )
        patch_dfs = [
            reader.parquet(self.folder.pattern(patch_dir)).selectExpr(
                "*", f"{index} AS _patch"
            )
            for index, patch_dir in enumerate(entry["folders"][1:])
        ]
        return reduce(DataFrame.union, patch_dfs)

    def _patches(self, entry: TableEntry) -> DataFrame:
        """Return the latest change for each patched key."""
        patches_df = self._numbered_patches(entry)
        if entry["key"] and len(entry["folders"]) - 1 > 1:
            row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(entry['key'])} ORDER BY _patch DESC) AS _age"
            patches_df = patches_df.selectExpr("*", row_number_expr).where("_age = 1")
        return patches_df.drop("_patch", "_age")


def _get_commit_path(version: int) -> str:
    return f"_commits/{version:012d}.json"


def _get_panel_schema(entry: TableEntry) -> TableSchema:
    types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromJson(entry["schema"])
    }
    return TableSchema(
        entry["folders"][0].partition("/")[0], entry["key"], types, is_panel=True
    )


def _get_latest_versions(existing_df: DataFrame, patches_df: DataFrame) -> DataFrame:
    """Return a panel's latest row for each key. Unlike a join, a union followed by an aggregation preserves bucketing."""
    versions_df = existing_df.selectExpr("*", "-1 AS _patch").unionByName(patches_df)
    agg_exprs = (
        f"max_by({column}, _patch) AS {column}"
        for column in existing_df.columns
        if column not in COMPANY_YEAR_KEY
    )
    return versions_df.groupBy(*COMPANY_YEAR_KEY).agg(*exprs(*agg_exprs))


def _collect_distinct_years(df: DataFrame) -> list[int]:
    return [row.year for row in df.select("year").distinct().collect()]


def _filter_by_years(df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Filter to the given years. Rows with a null year are kept so that key validation rejects them."""
    return df.where(F.col("year").isin(list(years)) | F.isnull("year"))


def _merge_year_partitions(
    new_entry: TableEntry, previous_entry: TableEntry, rewritten_years: Sequence[int]
) -> TableEntry:
    unchanged_partitions = {
        year: folder
        for year, folder in previous_entry["years"].items()
        if int(year) not in rewritten_years
    }
    return new_entry | {"years": unchanged_partitions | new_entry["years"]}


def _cast_to_schema(df: DataFrame, table: TableSchema) -> DataFrame:
    return df.selectExpr(
        *(
            f"CAST({column} AS {sql_type}) AS {column}"
            for column, sql_type in table.types.items()
        )
    )
