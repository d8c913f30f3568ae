"""Join-based containment search for item sets that are too large to broadcast.

Both sides have one row per distinct `shingle` of a text, with that text's `size` in shingles and its size `partition`.
A shingle is part of the text's MinHash signature at every bin width up to twice its `reach`.
"""

import numpy as np
from pyspark.sql import DataFrame

from brinkwatch.functions import exprs
from brinkwatch.operators.distributed.joins import skew_aware_join
from brinkwatch.sources.scratch import materialize

# Fraction of a match's required shingle overlap that is guaranteed to be probed.
PROBE_FRACTION = 0.25


def build_bloom_filter(entries: DataFrame, n_bytes: int) -> np.ndarray:
    """Build a single-hash Bloom filter of the entries' shingles. Its size is independent of the number of entries."""
    bitset = np.zeros(max(n_bytes // 8, 1), np.int64)
    by_cell = entries.groupBy(
        *exprs(f"pmod(shiftright(shingle, 6), {len(bitset)}) AS cell")
    )
    cell_bits = by_cell.agg(
        *exprs("bit_or(shiftleft(1L, int(shingle & 63))) AS bits")
    ).toArrow()
    bitset[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
    return bitset


def might_contain(bloom_filter: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Test shingles against a `build_bloom_filter` result. The false positive rate is about the fraction of set bits."""
    return (
        bloom_filter[(shingles >> 6) % len(bloom_filter)] >> (shingles & 63) & 1
    ).astype(bool)


def select_probe_entries(entries: DataFrame, counts: DataFrame) -> DataFrame:
    """Select the entries to probe, given each shingle's document frequency in `count`.

    Each item's most frequent shingles are dropped, so that a phrase shared by many items and documents does not cause
    a join explosion. A document with `needed` of the item's shingles still has `PROBE_FRACTION` of them among the rest.
    """
    rank_sql = (
        "row_number() OVER (PARTITION BY item ORDER BY count DESC, shingle) AS place"
    )
    ranked = skew_aware_join(entries, counts, ["shingle"]).selectExpr("*", rank_sql)
    return ranked.where(f"place > needed - ceil({PROBE_FRACTION} * needed)").select(
        *entries.columns
    )


def candidate_pairs(
    hits: DataFrame, entries: DataFrame, bin_widths: np.ndarray
) -> DataFrame:
    """Return the (`doc`, `item`) pairs whose signatures match in a probed bin, at the bin width for their partitions."""
    counts = materialize(hits.groupBy("shingle").count())
    probes = select_probe_entries(entries, counts).selectExpr(
        "shingle", "item", "partition AS item_part", "reach AS item_reach"
    )
    joined = skew_aware_join(hits, materialize(probes), ["shingle"], counts=counts)
    half_widths = ", ".join(f"{width >> 1}L" for width in bin_widths.ravel().tolist())
    match_condition = f"least(reach, item_reach) >= array({half_widths})[partition * {bin_widths.shape[1]} + item_part]"
    return joined.where(match_condition).select("doc", "item").distinct()


def find_contained_pairs(
    hits: DataFrame, entries: DataFrame, bin_widths: np.ndarray
) -> DataFrame:
    """Return the `candidate_pairs` whose exact overlap `n_common` is at least `needed`, along with `n_item_shingles`.

    `entries` must contain all shingles of every `item`, and `hits` at least the shingles of each `doc` that occur in
    any item. Both must be materialized. Shingles and items that match many documents are salted to handle skew.
    """
    item_sets = entries.groupBy("item", "size", "needed").agg(
        *exprs("collect_list(shingle) AS shingles")
    )
    candidates = skew_aware_join(
        materialize(candidate_pairs(hits, entries, bin_widths)),
        materialize(item_sets),
        ["item"],
    )
    exploded = candidates.selectExpr(
        "doc",
        "item",
        "size AS n_item_shingles",
        "needed",
        "explode(shingles) AS shingle",
    )
    matched = exploded.join(hits.hint("merge"), ["doc", "shingle"], "left_semi")
    overlaps = matched.groupBy("doc", "item", "n_item_shingles", "needed").agg(
        *exprs("count(*) AS n_common")
    )
    return overlaps.where("n_common >= needed").drop("needed")
