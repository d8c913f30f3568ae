"""Row numbers, running totals and lagged values over arbitrarily large groups.

A window function sends a whole group to one task. These operators instead range-partition the rows by group and
sort order, so a large group spans many partitions, and combine them using per-partition summary rows. Range
boundaries are sampled, so the partitioned rows are checkpointed to give retried tasks the same partitions.

Group columns must not be null, and the sort order must be unique within a group.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions import exprs
from brinkwatch.sources.scratch import materialize


def _range_partition(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Sort and materialize `df`, adding the partition ID `_slice` and a row ID `_place`, consecutive per partition."""
    sorted_df = df.orderBy(*order_by)
    return materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _place",
        )
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add a global 1-based row number. Only one row per partition is collected to the driver."""
    partitioned = _range_partition(df, order_by)
    partition_stats = sorted(
        partitioned.groupBy("_slice").agg(*exprs("min(_place)", "count(*)")).collect()
    )
    starts = accumulate((n_rows for _, _, n_rows in partition_stats), initial=1)
    offsets = {
        partition_id: start - first_id
        for (partition_id, first_id, _), start in zip(partition_stats, starts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return partitioned.selectExpr(
        *df.columns, f"_place + array({offsets_sql})[_slice] AS {output_col}"
    )


def with_group_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    output_col: str,
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group and, optionally, the group's row count in the column named by `size`."""
    partitioned = _range_partition(df, [*group_cols, *order_by])
    partition_by = f"PARTITION BY {', '.join(group_cols)}"
    partition_stats = partitioned.groupBy(*group_cols, "_slice").agg(
        *exprs("min(_place) AS _first", "count(*) AS _rows")
    )
    offsets = partition_stats.selectExpr(
        *group_cols,
        "_slice",
        f"sum(_rows) OVER ({partition_by} ORDER BY _slice) - _rows - _first + 1 AS _shift",
        f"sum(_rows) OVER ({partition_by}) AS _size",
    )
    output_exprs = [
        f"_place + _shift AS {output_col}",
        *([f"_size AS {size}"] if size else []),
    ]
    return partitioned.join(offsets, [*group_cols, "_slice"]).selectExpr(
        *df.columns, *output_exprs
    )


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add the inclusive cumulative sum of `value_col` per group as `running_total`, and its total as `group_total`."""
    partitioned = _range_partition(df, [*group_cols, *order_by])
    partition_by = f"PARTITION BY {', '.join(group_cols)}"
    subtotals = partitioned.groupBy(*group_cols, "_slice").agg(
        F.expr(f"sum({value_col}) AS _amount")
    )
    offsets = subtotals.selectExpr(
        *group_cols,
        "_slice",
        f"sum(_amount) OVER ({partition_by} ORDER BY _slice) - _amount AS _carried",
        f"sum(_amount) OVER ({partition_by}) AS group_total",
    )
    return partitioned.join(offsets, [*group_cols, "_slice"]).selectExpr(
        *df.columns,
        f"_carried + sum({value_col}) OVER ({partition_by}, _slice ORDER BY _place) AS running_total",
        "group_total",
    )


def with_lag(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the value of `value_col` from the previous row in the group, or null for the group's first row."""
    partitioned = _range_partition(df, [*group_cols, *order_by])
    group_cols_sql = ", ".join(group_cols)
    row_struct = f"struct({group_cols_sql}, _place, {value_col})"
    boundary_rows = partitioned.groupBy("_slice").agg(
        F.expr(
            f"array_distinct(array(min_by({row_struct}, _place), max_by({row_struct}, _place))) AS _edges"
        )
    )
    # Small enough to broadcast: it holds only the first and last row of each partition.
    boundary_lags = boundary_rows.selectExpr("inline(_edges)").selectExpr(
        "_place",
        f"lag({value_col}) OVER (PARTITION BY {group_cols_sql} ORDER BY _place) AS _carried",
    )
    window = f"OVER (PARTITION BY {group_cols_sql}, _slice ORDER BY _place)"
    return partitioned.join(F.broadcast(boundary_lags), "_place", "left").selectExpr(
        *df.columns,
        f"IF(row_number() {window} = 1, _carried, lag({value_col}) {window}) AS {output_col}",
    )
