"""Find all pairs of 64-bit fingerprints within a Hamming radius using multi-index hashing (Norouzi et al. 2012).

If two fingerprints differ in at most r bits, one of their two segments differs in at most r / 2 bits. Each segment has
its own hash table. Every fingerprint probes it with the small Hamming ball around its own segment, a join fetches the
candidates in those buckets, and the candidates are filtered by full Hamming distance.

Near-duplicates produce a few skewed buckets. Within those, the search recurses on the two halves of the bits not yet
indexed, using the remaining radius. This bounds the number of rows per join key without missing any pair.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame

from brinkwatch.functions import exprs
from brinkwatch.operators.distributed.joins import skew_aware_join
from brinkwatch.sources.scratch import materialize, materialize_with_count

RADIUS = 3
MAX_BUCKET_ROWS = 2_000
# `mask` identifies a hash table by the bits it indexes, and `bits` identifies a bucket by their value.
_BUCKET_COLUMNS = ["mask", "bits"]
_IS_ENTRY = "fingerprint & mask = bits"


def hamming_ball(width: int, radius: int) -> list[int]:
    """Return all `width`-bit patterns with at most `radius` bits set."""
    return [
        sum(1 << bit for bit in bits)
        for n in range(radius + 1)
        for bits in combinations(range(width), n)
    ]


def _split_segments(probes: DataFrame, width: int) -> DataFrame:
    """Emit one row per half of each probe's unindexed bits, which start at `free`. The other half stays unindexed."""
    stack_expr = (
        f"stack(2, free, free + {width}, free + {width}, free) AS (segment, free)"
    )
    return probes.selectExpr(
        "fingerprint", "mask AS seen", "bits", stack_expr
    ).selectExpr(
        "*",
        f"seen | shiftleft({(1 << width) - 1}L, segment) AS mask",
        "bits | fingerprint & mask & ~seen AS centre",
    )


def _generate_probes(segments: DataFrame, width: int, radius: int) -> DataFrame:
    """Return the buckets each fingerprint probes. If two would find each other, only the larger one probes."""
    flip_masks = ", ".join(f"{flips}L" for flips in hamming_ball(width, radius // 2))
    flipped = segments.selectExpr(
        "*",
        "bit_count(fingerprint & seen ^ bits) AS spent",
        f"explode(array({flip_masks})) AS flips",
    ).selectExpr("*", "centre ^ shiftleft(flips, segment) AS probed")
    probes = flipped.where(
        f"2 * bit_count(flips) <= {radius} - spent AND (spent > 0 OR probed <= centre)"
    )
    return probes.selectExpr("mask", "probed AS bits", "fingerprint", "free")


def _match_probes(probes: DataFrame, entries: DataFrame, radius: int) -> DataFrame:
    hash_table = entries.selectExpr(*_BUCKET_COLUMNS, "fingerprint AS other").hint(
        "shuffle_hash"
    )
    candidates = (
        probes.drop("free")
        .join(hash_table, _BUCKET_COLUMNS)
        .where(f"other < fingerprint OR NOT {_IS_ENTRY}")
    )
    return candidates.where(f"bit_count(fingerprint ^ other) <= {radius}").select(
        "fingerprint", "other"
    )


def find_pairs_within_radius(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return all (`fingerprint`, `other`) pairs that differ in 1 to `radius` bits, at least once and in either order.

    `fingerprints` must be a materialized table of distinct, non-null longs. `max_bucket_rows` affects only the query
    plan, not which pairs are found.
    """
    if not 0 <= radius <= 7:
        raise ValueError(
            "the radius must lie between 0 and 7, beyond which the balls are no longer small"
        )
    pending = fingerprints.selectExpr(
        "0L AS mask", "0L AS bits", "fingerprint", "0 AS free"
    )
    pair_dfs = []
    for width in (32, 16, 8, 4):
        probes = _generate_probes(_split_segments(pending, width), width, radius)
        entries = _generate_probes(
            _split_segments(pending.where(_IS_ENTRY), width), width, 0
        )
        bucket_stats = probes.groupBy(*_BUCKET_COLUMNS).agg(
            *exprs("count(*) AS count", f"bool_or({_IS_ENTRY}) AS has_entries")
        )
        # With four bits left, a bucket has at most 16 entries and its probe count is bounded by the radius.
        skewed, n_skewed = materialize_with_count(
            bucket_stats.where(f"count > {max_bucket_rows} AND {width} > 4")
        )
        if not n_skewed:
            pair_dfs.append(_match_probes(probes, entries, radius))
            break
        non_skewed = (
            skew_aware_join(df, skewed, _BUCKET_COLUMNS, "left_anti", counts=skewed)
            for df in (probes, entries)
        )
        pair_dfs.append(_match_probes(*non_skewed, radius))
        pending = materialize(
            skew_aware_join(
                probes,
                skewed.where("has_entries"),
                _BUCKET_COLUMNS,
                "left_semi",
                counts=skewed,
            )
        )
    return reduce(DataFrame.union, pair_dfs)
