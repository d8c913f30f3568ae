"""SimHash fingerprints (Charikar 2002) and Hamming search in permuted block tables (Manku et al. 2007)."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brinkwatch.llm.frames import column_named, columns_except
from brinkwatch.operators.distributed.joins import skew_aware_join
from brinkwatch.sources.scratch import materialize

BITS = 64
MAX_WEIGHT = 15
# Each long packs the counters for four bit positions into 16-bit lanes. This many max-weight terms cannot overflow one.
_CHUNK_TERMS = 2048
_LANE_MASK = 0x0001000100010001


def _let(name: str, value: str, body: str) -> str:
    """Build a SQL let-binding that evaluates `value` once, however often the lambdas in `body` reference it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def simhash(text_col: str) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column as a long.

    Terms are the distinct lowercased runs of letters and digits. Each term votes for the set bits of its hash and
    against the unset bits, weighted by its length capped at `MAX_WEIGHT`. Long words are rare, and unlike corpus
    frequency, length never changes, so fingerprints are comparable across runs. Ties produce a 0 bit, so a null text or
    one without terms has fingerprint 0.
    """
    words = rf"array_distinct(split(lower(coalesce({text_col}, '')), r'[^\p{{L}}\p{{N}}]+'))"
    terms = f"transform({words}, w -> struct(xxhash64(w) AS hash, bigint(least(length(w), {MAX_WEIGHT})) AS weight))"
    lanes = f"aggregate(chunk, 0L, (votes, t) -> votes + (shiftrightunsigned(t.hash, k) & {_LANE_MASK}L) * t.weight)"
    chunk_sums = _let(
        "chunk",
        f"slice(terms, first, {_CHUNK_TERMS})",
        f"transform(sequence(0, 15), k -> {lanes})",
    )
    all_chunk_sums = (
        f"transform(sequence(1, size(terms), {_CHUNK_TERMS}), first -> {chunk_sums})"
    )
    bit_weight = "aggregate(tallies, 0L, (votes, t) -> votes + (shiftrightunsigned(t[b % 16], b - b % 16) & 65535))"
    bits = f"aggregate(sequence(0, {BITS - 1}), 0L, (bits, b) -> bits | IF(2 * {bit_weight} > total, shiftleft(1L, b), 0L))"
    total_weight = "aggregate(terms, 0L, (votes, t) -> votes + t.weight)"
    return F.expr(
        _let(
            "terms",
            terms,
            _let("tallies", all_chunk_sums, _let("total", total_weight, bits)),
        )
    )


def hamming_similarity(left: str, right: str) -> Column:
    """Return the fraction of matching bits in two fingerprints: 1 for identical texts, about 0.5 for unrelated ones."""
    return F.expr(f"1e0 - bit_count({left} ^ {right}) / {BITS}e0")


def with_fingerprint(
    docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add each row's `simhash` without a shuffle. Duplicate rows are preserved and get the same fingerprint.

    Texts are never truncated, and a null text is treated as empty. An existing `output_col` is replaced, and empty
    input produces empty output.
    """
    return docs.withColumn(output_col, simhash(text_col))


def _to_signed_long(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _find_neighbour_lists(
    fingerprint_counts: DataFrame, radius: int, num_blocks: int, tile_size: int
) -> DataFrame:
    """Return partial `neighbours` lists per fingerprint. Each neighbour appears exactly once across a fingerprint's rows.

    Fingerprints within the radius match in at least `num_blocks - radius` blocks, so there is one table for each
    combination of that many leading blocks. To avoid duplicates, a pair is emitted only by the table of its first
    matching blocks. Large buckets are split into tiles, and each task probes one tile.
    """
    if not 0 <= radius < num_blocks <= BITS:
        raise ValueError(f"need 0 <= radius < blocks <= {BITS}")
    masks = [
        (1 << BITS * (i + 1) // num_blocks) - (1 << BITS * i // num_blocks)
        for i in range(num_blocks)
    ]
    block_combos = list(combinations(range(num_blocks), num_blocks - radius))
    keys_sql = ", ".join(
        f"fingerprint & {_to_signed_long(sum(masks[i] for i in combo))}L"
        for combo in block_combos
    )
    skipped_masks = [
        [_to_signed_long(masks[i]) for i in range(combo[-1]) if i not in combo]
        for combo in block_combos
    ]
    skipped_sql = ", ".join(
        f"array({', '.join(f'{mask}L' for mask in table_masks)})"
        for table_masks in skipped_masks
    )
    earlier_blocks = f"CAST(array({skipped_sql}) AS ARRAY<ARRAY<BIGINT>>)[permutation]"

    bucket_cols = ["permutation", "prefix"]
    tables = fingerprint_counts.selectExpr(
        "fingerprint",
        "copies",
        f"posexplode(array({keys_sql})) AS (permutation, prefix)",
    )
    shared_buckets = tables.groupBy(*bucket_cols).count().where("count > 1")
    members = materialize(
        skew_aware_join(tables, materialize(shared_buckets), bucket_cols)
    )
    tiles = members.groupBy(
        *bucket_cols,
        F.expr(f"pmod(xxhash64(fingerprint), ceil(count / {tile_size})) AS tile"),
    ).agg(F.expr("collect_list(struct(fingerprint, copies)) AS others"))
    probes = members.selectExpr(
        *bucket_cols,
        "fingerprint",
        f"explode(sequence(0L, ceil(count / {tile_size}) - 1)) AS tile",
    )
    is_neighbour = (
        f"bit_count(other.fingerprint ^ fingerprint) BETWEEN 1 AND {radius}"
        f" AND forall({earlier_blocks}, mask -> ((other.fingerprint ^ fingerprint) & mask) != 0)"
    )
    return probes.join(tiles, [*bucket_cols, "tile"]).selectExpr(
        "fingerprint", f"filter(others, other -> {is_neighbour}) AS neighbours"
    )


def _count_fingerprints(df: DataFrame) -> DataFrame:
    return materialize(
        df.where("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.count("*").alias("copies"))
    )


def hamming_pairs(
    df: DataFrame, radius: int = 3, num_blocks: int = 6, tile_size: int = 1024
) -> DataFrame:
    """Return each pair of distinct `fingerprint` values within the radius once, as (fingerprint, neighbour, distance).

    Fingerprints are deduplicated and nulls are ignored. More blocks produce more tables with smaller buckets.
    """
    neighbour_lists = _find_neighbour_lists(
        _count_fingerprints(df), radius, num_blocks, tile_size
    )
    pairs = neighbour_lists.selectExpr(
        "fingerprint", "explode(neighbours.fingerprint) AS neighbour"
    )
    return pairs.where("fingerprint < neighbour").selectExpr(
        "*", "bit_count(fingerprint ^ neighbour) AS distance"
    )


def with_neighbour_count(
    df: DataFrame, radius: int = 3, num_blocks: int = 6, tile_size: int = 1024
) -> DataFrame:
    """Add `n_near`, the number of other rows whose `fingerprint` is within the radius; null for a null fingerprint.

    Pairs are never exploded into rows. The input is scanned twice, so materialize the fingerprints first.
    """
    fingerprint_counts = _count_fingerprints(df)
    neighbour_counts = _find_neighbour_lists(
        fingerprint_counts, radius, num_blocks, tile_size
    ).selectExpr(
        "fingerprint",
        "aggregate(neighbours, 0L, (n, other) -> n + other.copies) AS n_near",
    )
    duplicate_counts = fingerprint_counts.selectExpr(
        "fingerprint", "copies - 1 AS n_near"
    )
    totals = (
        neighbour_counts.unionByName(duplicate_counts)
        .groupBy("fingerprint")
        .agg(F.sum("n_near").alias("n_near"))
        .where("n_near > 0")
    )
    payload = F.struct(*map(column_named, columns_except(df, ["n_near"]))).alias("row")
    joined = skew_aware_join(
        df.select(payload, "fingerprint"), materialize(totals), ["fingerprint"], "left"
    )
    return joined.selectExpr(
        "row.*", "nvl2(fingerprint, coalesce(n_near, 0), NULL) AS n_near"
    )
