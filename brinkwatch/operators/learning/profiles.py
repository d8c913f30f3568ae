"""Nearest-peer search and k-means clustering on the four category scores."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from brinkwatch.functions import exprs
from brinkwatch.functions.numbers import double
from brinkwatch.operators.composite import CATEGORY_COLUMNS
from brinkwatch.operators.distributed.joins import skew_aware_join
from brinkwatch.operators.distributed.neighbours import find_nearest_neighbours
from brinkwatch.operators.distributed.ordered import with_row_number
from brinkwatch.sources.schemas import COMPANY_YEAR_KEY

# K-means has converged once this fraction of rows is nearest to its own cluster's mean.
_CONVERGENCE_RATIO = 0.99
_CENTROID_EXPR = (
    f"array({', '.join(f'avg({score})' for score in CATEGORY_COLUMNS)}) AS mean"
)


class _KMeansIteration(NamedTuple):
    centres: list[list[float]]
    assigned: DataFrame
    clusters: list[Row]


def find_nearest_peers(latest_scores: DataFrame, k: int = 5) -> DataFrame:
    """Return the exact `k` nearest neighbours of each scored company, with their distress probabilities."""
    pairs = find_nearest_neighbours(
        latest_scores.selectExpr("ticker", *CATEGORY_COLUMNS),
        "ticker",
        CATEGORY_COLUMNS,
        k,
    )
    peers = latest_scores.selectExpr(
        "ticker AS neighbour", "distress_probability AS peer_probability"
    )
    return skew_aware_join(pairs, peers, ["neighbour"]).selectExpr(
        "ticker",
        "rank AS peer_rank",
        "neighbour AS peer_ticker",
        "distance",
        "peer_probability",
    )


def _distance_expr(centre: Sequence[float]) -> str:
    diffs = (
        f"({score} - {double(coordinate)})"
        for score, coordinate in zip(CATEGORY_COLUMNS, centre)
    )
    return "sqrt(" + " + ".join(f"{diff} * {diff}" for diff in diffs) + ")"


def _nearest_centroid_expr(centroids: Sequence[Sequence[float]]) -> str:
    """Return a SQL expression for the zero-based index of the centroid nearest to a row."""
    distances = f"array({', '.join(map(_distance_expr, centroids))})"
    return f"int(array_position({distances}, array_min({distances})) - 1)"


def _compute_initial_centroids(scores: DataFrame, k: int) -> list[list[float]]:
    """Split the rows into `k` equal-sized bands by composite score and return each band's mean category scores."""
    ranked = with_row_number(scores, ["composite_score", *COMPANY_YEAR_KEY], "place")
    band_size, remainder = divmod(ranked.count(), k)
    band = F.expr(
        f"greatest((place - 1) DIV {band_size + 1}, (place - 1 - {remainder}) DIV {band_size})"
    )
    return [
        mean
        for _, mean in sorted(
            ranked.groupBy(band).agg(F.expr(_CENTROID_EXPR)).collect()
        )
    ]


def _run_kmeans(
    scores: DataFrame, k: int, max_iter: int
) -> tuple[DataFrame, list[Row]]:
    """Return the rows with their `centre` index, and each cluster's `mean` profile and mean composite score (`health`).

    Runs Lloyd's algorithm with one aggregation per iteration, initialized from the score bands. No iteration can
    increase the sum of squared distances. An empty cluster is reseeded at the row furthest from its assigned centroid.
    """
    centroids = _compute_initial_centroids(scores, k)
    previous = None
    for _ in range(max_iter):
        assigned = scores.selectExpr(
            "*", f"{_nearest_centroid_expr(centroids)} AS centre"
        )
        distance = f"array_min(array({', '.join(map(_distance_expr, centroids))}))"
        aggregates = exprs(
            _CENTROID_EXPR,
            "avg(composite_score) AS health",
            "count(*) AS n_rows",
            f"count_if(centre = {_nearest_centroid_expr(previous.centres) if previous else -1}) AS n_stayed",
            f"max(struct({distance} AS distance, array({', '.join(CATEGORY_COLUMNS)}) AS point)) AS furthest",
        )
        clusters = sorted(assigned.groupBy("centre").agg(*aggregates).collect())
        if sum(cluster.n_stayed for cluster in clusters) >= _CONVERGENCE_RATIO * sum(
            c.n_rows for c in clusters
        ):
            return previous.assigned, previous.clusters
        previous = (
            _KMeansIteration(centroids, assigned, clusters)
            if len(clusters) == k
            else None
        )
        centroids = [cluster.mean for cluster in clusters]
        if len(centroids) < k:
            centroids.append(max(cluster.furthest for cluster in clusters).point)
    raise RuntimeError(
        f"k-means found no {k} stable, non-empty clusters in {max_iter} passes"
    )


def cluster_profiles(scores: DataFrame, k: int = 5, max_iter: int = 300) -> DataFrame:
    """Group company-years by k-means into `k` non-empty clusters, or one per distinct profile if there are fewer.

    Clusters are numbered from 1 by ascending mean composite score, and `distance` is measured to the cluster's mean.
    The within-cluster sum of squares never exceeds that of equal-sized composite score bands. `scores` is scanned once
    per iteration.
    """
    output_cols = [*COMPANY_YEAR_KEY, "composite_score"]
    k = scores.select(*CATEGORY_COLUMNS).distinct().limit(k).count()
    if k < 2:
        return scores.selectExpr(*output_cols, "1 AS cluster", "0D AS distance")

    assigned, clusters = _run_kmeans(scores, k, max_iter)
    sorted_ids = ", ".join(
        str(cluster.centre)
        for cluster in sorted(clusters, key=lambda cluster: cluster.health)
    )
    distances = ", ".join(_distance_expr(cluster.mean) for cluster in clusters)
    return assigned.selectExpr(
        *output_cols,
        f"int(array_position(array({sorted_ids}), centre)) AS cluster",
        f"array({distances})[centre] AS distance",
    )
