"""Join helpers that broadcast based on measured size and salt hot keys when a broadcast is not possible."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from brinkwatch.session import (
    broadcast_bytes,
    estimate_num_partitions,
    get_max_rows_per_task,
)
from brinkwatch.sources.scratch import materialize

# Per-row overhead in a broadcast hash table: headers, a second copy of the key, and the hash slot.
_ROW_OVERHEAD_BYTES = 64


def _byte_size_expr(column: str, data_type: DataType) -> str:
    """Return a SQL expression that estimates the uncompressed size of a column value in bytes."""
    if isinstance(data_type, StringType | BinaryType):
        return f"(8L + coalesce(octet_length({column}), 0))"
    if isinstance(data_type, ArrayType | MapType | StructType):
        return f"(8L + 4L * coalesce(octet_length(to_json({column})), 0))"
    return "8L"


def fits_broadcast_threshold(df: DataFrame) -> bool:
    """Check whether `df` fits the session's broadcast threshold. Fixed-width columns are sized without being read."""
    row_bytes = " + ".join(
        _byte_size_expr(field.name, field.dataType) for field in df.schema
    )
    total_bytes = df.selectExpr(
        f"coalesce(sum({_ROW_OVERHEAD_BYTES} + {row_bytes}), 0)"
    ).first()[0]
    return total_bytes <= broadcast_bytes(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a scan or materialized result if it fits the threshold, else return it unchanged."""
    return F.broadcast(df) if fits_broadcast_threshold(df) else df


def _hashable_expr(column: str, data_type: DataType) -> str:
    """Return a SQL expression that casts columns containing maps to strings, since Spark cannot hash maps."""
    return f"CAST({column} AS STRING)" if "map<" in data_type.simpleString() else column


def skew_aware_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join skewed `facts` to a `lookup` table that has few rows per key.

    A small lookup is broadcast, so the facts are not shuffled. Otherwise each hot key is salted in proportion to
    its row count, and only the lookup rows for those keys are replicated. Both inputs may be read twice, so pass
    a scan or a materialized result.

    Detecting hot keys costs an extra shuffle, unless `counts` provides the keys with their `count` of fact rows.
    Keys missing from `counts` are still joined, but are not salted.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup join cannot be {how!r}")
    if fits_broadcast_threshold(lookup):
        return facts.join(F.broadcast(lookup), keys, how)

    key_hash = f"xxhash64({', '.join(keys)}) AS _key"
    max_rows = get_max_rows_per_task(facts.sparkSession)
    key_counts = (
        facts.selectExpr(*keys, "1L AS count")
        if counts is None
        else counts.where(f"count > {max_rows}")
    )
    salt_counts = key_counts.groupBy(F.expr(key_hash)).agg(
        F.expr(f"ceil(sum(count) / {max_rows}) AS _ways")
    )
    hot_keys = materialize(salt_counts.where("_ways > 1"))

    # Include the partition ID in the hash so that exact duplicate rows are also spread across salts.
    hash_inputs = ", ".join(
        _hashable_expr(field.name, field.dataType) for field in facts.schema
    )
    hashed = facts.selectExpr(
        "*", key_hash, f"xxhash64({hash_inputs}, spark_partition_id()) AS _draw"
    )
    if fits_broadcast_threshold(hot_keys):
        hot_keys = F.broadcast(hot_keys)
        tagged = hashed.join(hot_keys, "_key", "left")
    else:
        # Joining on the key alone would send all of a hot key's rows to one task before they are salted.
        n_buckets = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        replicated_keys = hot_keys.selectExpr(
            "*", f"explode(sequence(0L, {n_buckets - 1})) AS _lane"
        )
        tagged = hashed.selectExpr("*", f"pmod(_draw, {n_buckets}) AS _lane").join(
            replicated_keys, ["_key", "_lane"], "left"
        )
    salted_facts = tagged.selectExpr(
        *facts.columns, "pmod(_draw, coalesce(_ways, 1)) AS _salt"
    )
    salted_lookup = (
        lookup.selectExpr("*", key_hash)
        .join(hot_keys, "_key", "left")
        .selectExpr(
            *lookup.columns, "explode(sequence(0L, coalesce(_ways, 1) - 1)) AS _salt"
        )
    )
    return salted_facts.join(salted_lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def cross_join_cases(df: DataFrame, cases: DataFrame) -> DataFrame:
    """Cross join `df` with `cases`, for what-if results keyed by (company, scenario) or (company, shock).

    If the cases fit the broadcast threshold, they are exploded onto each row without a shuffle. Otherwise both
    sides are hashed into buckets, and the pairs of row bucket and case bucket are distributed across tasks.
    """
    if fits_broadcast_threshold(cases):
        all_cases = cases.selectExpr("collect_list(struct(*))").scalar()
        return df.withColumn("_cases", all_cases).selectExpr(
            *df.columns, "inline(_cases)"
        )

    spark = df.sparkSession
    join_keys = ["_lane", "_block"]
    n_cases = cases.count()
    n_partitions = estimate_num_partitions(spark, df.count() * n_cases)
    n_case_buckets = math.ceil(n_cases / get_max_rows_per_task(spark))
    n_row_buckets = math.ceil(4 * n_partitions / n_case_buckets)
    bucketed_rows = df.selectExpr(
        "*",
        f"pmod(hash({', '.join(df.columns)}), {n_row_buckets}) AS _lane",
        f"explode(sequence(0, {n_case_buckets - 1})) AS _block",
    )
    bucketed_cases = cases.selectExpr(
        "*",
        f"explode(sequence(0, {n_row_buckets - 1})) AS _lane",
        f"pmod(hash({', '.join(cases.columns)}), {n_case_buckets}) AS _block",
    )
    return (
        bucketed_rows.repartition(n_partitions, *join_keys)
        .join(
            bucketed_cases.repartition(n_partitions, *join_keys).hint("merge"),
            join_keys,
        )
        .drop(*join_keys)
    )
