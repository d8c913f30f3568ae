"""Exact k-nearest-neighbour search without an all-pairs comparison.

The space is recursively split at quantiles, one axis at a time, until each cell holds a bounded number of points
regardless of clustering. The k-th nearest distance within a point's own cell is an upper bound on the true one, so
each point searches only the cells within that radius. The per-cell results are then merged.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions import exprs
from brinkwatch.functions.numbers import INFINITY, double
from brinkwatch.operators.distributed.joins import skew_aware_join
from brinkwatch.operators.distributed.picks import get_top_n_per_key
from brinkwatch.session import estimate_num_partitions
from brinkwatch.sources.scratch import (
    ParquetCheckpointer,
    materialize,
    materialize_with_count,
)

_FAN_OUT = 8
_QUERY_POINTS_PER_TILE = 128
# Searching for one point costs about as much as processing this many ordinary rows.
_ROWS_PER_SEARCH = 20
# Pads the search radius to absorb floating-point error in the distance it is derived from.
_RADIUS_TOLERANCE_FACTOR = 1 + 1e-9


def find_nearest_neighbours(
    points: DataFrame, key: str, axes: Sequence[str], k: int, cell_size: int = 1_000
) -> DataFrame:
    """Return the `k` nearest neighbours of each point as rows of (`key`, rank, neighbour, distance).

    `key` must be a unique string column and `axes` must be finite doubles. Distances are Euclidean, with ties broken
    by key. `points` is read more than once.
    """
    if cell_size <= k:
        raise ValueError("a cell must have room for a point and its neighbours")
    # Among points with identical coordinates, only the first k + 1 can be neighbours, and one query covers them all.
    n_nearest = k + 1
    candidates = get_top_n_per_key(points, axes, key, n_nearest, "copy_no").selectExpr(
        f"{key} AS name",
        f"array({', '.join(axes)}) AS point",
        "copy_no",
        "'' AS cell",
        f"{INFINITY} AS radius",
    )
    candidates, n_candidates = materialize_with_count(candidates)
    n_partitions = estimate_num_partitions(
        points.sparkSession, n_candidates * _ROWS_PER_SEARCH
    )
    indexed_points, splits_by_level = _partition_into_cells(
        candidates, len(axes), cell_size
    )
    queries = _apply_per_cell(
        indexed_points,
        n_partitions,
        lambda cell: _compute_search_radii(cell, n_nearest),
        "radius double",
    )
    cell_queries = _replicate_to_cells_in_radius(materialize(queries), splits_by_level)

    search_input = indexed_points.selectExpr("cell", "point", "name").unionByName(
        cell_queries, allowMissingColumns=True
    )
    matches = _apply_per_cell(
        search_input,
        n_partitions,
        lambda cell: _find_nearest_in_cell(cell, n_nearest),
        "neighbour string, distance double",
    )
    matches = matches.selectExpr(
        *(f"point[{i}] AS {axis}" for i, axis in enumerate(axes)),
        "distance",
        "neighbour",
    )
    nearest = get_top_n_per_key(
        matches, axes, "distance, neighbour", n_nearest, "place"
    ).groupBy(*axes)
    nearest = materialize(
        nearest.agg(
            F.expr("sort_array(collect_list(struct(distance, neighbour))) AS nearest")
        )
    )

    neighbours_expr = f"posexplode(slice(filter(nearest, other -> other.neighbour != {key}), 1, {k})) AS (place, other)"
    neighbours = skew_aware_join(
        points.selectExpr(key, *axes), nearest, list(axes)
    ).selectExpr(key, neighbours_expr)
    return neighbours.selectExpr(
        key, "place + 1 AS rank", "other.neighbour", "other.distance"
    )


def _apply_per_cell(
    df: DataFrame,
    n_partitions: int,
    search_fn: Callable[[pa.Table], pa.Table],
    result_schema: str,
) -> DataFrame:
    repartitioned = df.repartition(n_partitions, "cell")
    return repartitioned.groupBy("cell").applyInArrow(
        search_fn, f"point array<double>, {result_schema}"
    )


def _replicate_to_cells_in_radius(
    queries: DataFrame, splits_by_level: Sequence[DataFrame]
) -> DataFrame:
    """Return one row per query point and cell within its radius by traversing the split tree from the root."""
    child_range_expr = f"sequence({_split_index_expr('point[axis] - radius')}, {_split_index_expr('point[axis] + radius')})"
    cells_expr = f"IF(axis IS NULL, array(cell), transform({child_range_expr}, slab -> concat(cell, slab)))"
    cell_queries = queries.selectExpr("*", "'' AS cell")
    for splits in splits_by_level:
        joined = skew_aware_join(cell_queries, splits, ["cell"], "left")
        cell_queries = joined.selectExpr(
            "point", "radius", f"explode({cells_expr}) AS cell"
        )
    return cell_queries


def _split_index_expr(coordinate: str) -> str:
    """Return SQL for the index of the child cell containing a coordinate. A repeated split value gets its own child."""
    is_past_split = f"{coordinate} > cut OR ({coordinate} = cut AND cut = cuts[i + 1])"
    return f"size(filter(slice(cuts, 1, size(cuts) - 1), (cut, i) -> {is_past_split}))"


def _partition_into_cells(
    points: DataFrame, n_dimensions: int, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Split cells until none exceeds `cell_size`, and return the points with their cells and each level's splits.

    A cell's ID is its path in the tree, one digit per split. Slightly oversized cells use every `stride`-th quantile.
    A point's `radius` is set to the diameter of the last cell split, as a fallback if its own cell is nearly empty.
    """
    probabilities = ", ".join(double(i / _FAN_OUT) for i in range(_FAN_OUT + 1))
    quantiles_expr = ", ".join(
        f"percentile_approx(point[{i}], array({probabilities}), 200)"
        for i in range(n_dimensions)
    )
    # Split on the axis with the widest inner quantile range, so that a few outliers do not determine the choice.
    spread_expr = f"struct(q[{_FAN_OUT - 1}] - q[1] AS bulk, q[{_FAN_OUT}] - q[0] AS whole, i AS axis)"
    splits_by_level = []
    checkpointer = ParquetCheckpointer()
    while True:
        cell_stats = points.groupBy("cell").agg(
            *exprs("count(*) AS size", f"array({quantiles_expr}) AS quantiles")
        )
        oversized_cells = cell_stats.where(f"size > {cell_size}").selectExpr(
            "cell",
            f"array_max(transform(quantiles, (q, i) -> {spread_expr})).axis AS axis",
            f"greatest(1, shiftright({_FAN_OUT}, int(least(30, ceil(log2(size / {cell_size})))))) AS stride",
            "filter(quantiles[axis], (cut, i) -> i > 0 AND i % stride = 0) AS cuts",
            f"sqrt(aggregate(quantiles, 0D, (sum, q) -> sum + pow(q[{_FAN_OUT}] - q[0], 2))) AS diameter",
        )
        splits = materialize(oversized_cells.drop("stride"))
        if splits.isEmpty():
            return points, splits_by_level
        splits_by_level.append(splits)
        points = checkpointer.hand_on(
            skew_aware_join(points, splits, ["cell"], "left").selectExpr(
                "name",
                "point",
                "copy_no",
                f"IF(axis IS NULL, cell, concat(cell, {_split_index_expr('point[axis]')})) AS cell",
                "coalesce(diameter, radius) AS radius",
            )
        )


def _extract_coordinates(table: pa.Table) -> np.ndarray:
    return (
        table["point"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
    )


def _iter_distance_tiles(
    queries: pa.Table, candidates: pa.Table, n_nearest: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the start offset, distances to the candidates and tightened search radii for each tile of queries."""
    query_coords = _extract_coordinates(queries)
    candidate_coords = np.ascontiguousarray(_extract_coordinates(candidates).T)
    radii = queries["radius"].to_numpy() * _RADIUS_TOLERANCE_FACTOR
    for start in range(0, len(query_coords), _QUERY_POINTS_PER_TILE):
        tile = slice(start, start + _QUERY_POINTS_PER_TILE)
        distances = np.sqrt(
            sum(
                (query_coords[tile, axis, None] - coords) ** 2
                for axis, coords in enumerate(candidate_coords)
            )
        )
        kth_distances = (
            np.partition(distances, n_nearest - 1, axis=1)[:, n_nearest - 1]
            if candidates.num_rows >= n_nearest
            else np.inf
        )
        yield start, distances, np.minimum(radii[tile], kth_distances)


def _compute_search_radii(cell: pa.Table, n_nearest: int) -> pa.Table:
    queries = cell.filter(cell["copy_no"].to_numpy() == 1)
    radii = np.concatenate(
        [
            tile_radii
            for _, _, tile_radii in _iter_distance_tiles(queries, cell, n_nearest)
        ]
    )
    return pa.table(
        {"point": queries["point"], "radius": radii * _RADIUS_TOLERANCE_FACTOR}
    )


def _find_nearest_in_cell(cell: pa.Table, n_nearest: int) -> pa.Table:
    candidates = cell.filter(cell["name"].is_valid())
    queries = cell.filter(cell["name"].is_null())
    matches = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]
    if candidates.num_rows and queries.num_rows:
        for start, distances, radii in _iter_distance_tiles(
            queries, candidates, n_nearest
        ):
            query_idx, candidate_idx = np.nonzero(distances <= radii[:, None])
            matches.append(
                (start + query_idx, candidate_idx, distances[query_idx, candidate_idx])
            )
    query_idx, candidate_idx, match_distances = map(np.concatenate, zip(*matches))
    return pa.table(
        {
            "point": queries["point"].take(query_idx),
            "neighbour": candidates["name"].take(candidate_idx),
            "distance": match_distances,
        }
    )
