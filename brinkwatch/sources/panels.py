"""Panel (company-year) tables as Spark catalog tables: partitioned by year, and bucketed and sorted by ticker.

All panels in a warehouse share a bucket count, so a company's rows are co-located across tables and years without a
shuffle. Each panel version is an external table whose partitions point to the directory that last wrote each year, so
a change writes only the affected years. A lookup by ticker is pruned to one bucket, and then to the matching row group
and page by the sort order and the Bloom filter.
"""

import hashlib
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from brinkwatch.session import BUCKETS_KEY
from brinkwatch.sources.schemas import TableSchema

_BYTES_PER_BUCKET = 1 << 30
_MIN_BYTES_PER_BUCKET = 4 << 20
_MAX_BUCKETS = 1 << 16
# Cap row group and page sizes so that the data read by a point lookup does not grow with file size.
LOOKUP_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": 100_000,
    "parquet.page.row.count.limit": 5_000,
    "parquet.bloom.filter.enabled#ticker": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": 128 << 10,
}


def choose_num_buckets(spark: SparkSession, n_bytes: int) -> int:
    """Choose a new warehouse's bucket count from the input size, unless the session config overrides it."""
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_bytes / _MIN_BYTES_PER_BUCKET),
    )
    default_buckets = min(
        max(math.ceil(n_bytes / _BYTES_PER_BUCKET), parallelism, 2), _MAX_BUCKETS
    )
    return int(spark.conf.get(BUCKETS_KEY, str(default_buckets)))


def bucket_count(rows: DataFrame) -> int | None:
    """Return the source panel's bucket count, if any. It is only a planning hint and never affects results."""
    return rows.schema["ticker"].metadata.get("buckets")


def in_buckets(rows: DataFrame, buckets: int) -> DataFrame:
    """Repartition by ticker to match the panel bucketing. Spark skips the shuffle if the partitioning already matches."""
    return rows.repartition(buckets, "ticker").withMetadata(
        "ticker", {"buckets": buckets}
    )


def by_file(rows: DataFrame, buckets: int) -> DataFrame:
    """Repartition by an added `_file` column that encodes year and bucket. Use when a shuffle is needed anyway.

    Each file then has a single writer regardless of the task count, so a table with few buckets still uses every core.
    """
    num_partitions = max(buckets, rows.sparkSession.sparkContext.defaultParallelism)
    # Encode both in one column: Spark drops a constant year from a window's partition keys, causing another shuffle.
    with_file_id = rows.selectExpr(
        "*", f"year * {buckets}L + pmod(hash(ticker), {buckets}) AS _file"
    )
    return with_file_id.repartition(num_partitions, "_file")


def clear_bucket_metadata(rows: DataFrame) -> DataFrame:
    """Remove the `bucket_count` metadata from a DataFrame that is no longer partitioned like its source panel."""
    return rows.withMetadata("ticker", {})


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_version(
    spark: SparkSession,
    table: TableSchema,
    buckets: int,
    location: str,
    years: Mapping[str, str],
) -> str:
    """Register the version at `location` and its year partitions in the catalog, and return the table name."""
    name = (
        f"brinkwatch_{table.name}_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
    )
    options = ", ".join(
        f"'{option}' '{value}'" for option, value in LOOKUP_WRITE_OPTIONS.items()
    )
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {name} ({table.ddl}) USING parquet OPTIONS ({options})
            PARTITIONED BY (year) CLUSTERED BY (ticker) SORTED BY (ticker) INTO {buckets} BUCKETS
            LOCATION {_quote_sql_string(location)}"""
    )
    if years:
        partitions = (
            f"PARTITION (year = {year}) LOCATION {_quote_sql_string(folder)}"
            for year, folder in years.items()
        )
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partitions)}")
    return name


def read_version(
    spark: SparkSession,
    table: TableSchema,
    buckets: int,
    location: str,
    years: Mapping[str, str],
) -> DataFrame:
    df = spark.table(register_version(spark, table, buckets, location, years))
    return df.selectExpr(*table.columns).withMetadata("ticker", {"buckets": buckets})


def write_version(
    rows: DataFrame, table: TableSchema, buckets: int, location: str
) -> list[str]:
    """Write `in_buckets` or `by_file` output to a new directory, one file per year and bucket, and return its years."""
    name = register_version(rows.sparkSession, table, buckets, location, {})
    rows.selectExpr("ticker", *table.value_columns, "year").write.insertInto(name)
    return [
        row.partition.removeprefix("year=")
        for row in rows.sparkSession.sql(f"SHOW PARTITIONS {name}").collect()
    ]
