import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from brinkwatch.llm import simhash
from tests.llm.texts import (
    make_corpus,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)
from tests.support import get_query_plan


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def brute_force_simhash(text: str | None) -> int:
    words = set(re.findall(r"[^\W_]+", (text or "").lower()))
    weighted_hashes = [
        (xxhash.xxh64_intdigest(word.encode(), 42), min(len(word), 15))
        for word in words
    ]
    bit_sums = [
        sum(
            weight if word_hash >> bit & 1 else -weight
            for word_hash, weight in weighted_hashes
        )
        for bit in range(64)
    ]
    return to_signed_int64(sum(1 << bit for bit in range(64) if bit_sums[bit] > 0))


def test_fingerprints_match_brute_force_without_python_udf_or_shuffle(spark):
    long_text = " ".join(f"extraordinarily{n}" for n in range(20_000))
    texts = [
        None,
        "",
        "?!",
        "ab cd",
        "Größe, GRÖßE; été",
        prose(1, 300),
        long_text,
        (None, "twice"),
        (None, "twice"),
    ]
    docs_df = simhash.with_fingerprint(
        with_conflicting_columns(
            make_corpus(spark, texts), "fingerprint", "terms", "w", "t", "b"
        )
    )
    rows = docs_df.collect()
    assert len(rows) == len(texts)
    assert all(row.fingerprint == brute_force_simhash(row.text) for row in rows)
    assert "Python" not in get_query_plan(
        docs_df
    ) and "hashpartitioning" not in get_query_plan(docs_df)


def test_hamming_distance_increases_with_edit_count(spark):
    text = prose(1, 1000)
    docs_df = simhash.with_fingerprint(
        make_corpus(
            spark,
            [apply_random_edits(text, n_edits, 1) for n_edits in (0, 5, 150, 1000)],
        )
    )
    original, *others = (row.fingerprint for row in docs_df.orderBy("doc_id").collect())
    small_edit_distance, large_edit_distance, unrelated_distance = (
        distance(original, other) for other in others
    )
    assert (
        small_edit_distance <= 6 < large_edit_distance < unrelated_distance
        and unrelated_distance > 20
    )


@pytest.mark.parametrize(
    ("radius", "blocks", "tile"), [(3, 6, 1024), (3, 4, 5), (6, 7, 20), (0, 1, 5)]
)
def test_hamming_search_matches_brute_force(spark, radius, blocks, tile):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    fingerprints = [
        to_signed_int64(
            c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5)))
        )
        for c in centres
        for _ in range(40)
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(
            [(v,) for v in [*fingerprints, None]], "fingerprint long"
        ),
        "n_near",
        "copies",
    )
    expected_pairs = [
        (a, b, distance(a, b))
        for a, b in combinations(sorted(set(fingerprints)), 2)
        if distance(a, b) <= radius
    ]
    assert (
        sorted(simhash.hamming_pairs(df, radius, blocks, tile).collect())
        == expected_pairs
    )
    rows = simhash.with_neighbour_count(df, radius, blocks, tile).collect()
    expected_counts = {
        value: sum(distance(value, other) <= radius for other in fingerprints) - 1
        for value in fingerprints
    }
    assert len(rows) == len(fingerprints) + 1
    assert all(row.n_near == expected_counts.get(row.fingerprint) for row in rows)


def test_skewed_fingerprint_is_spread_across_partitions(spark, as_if_large):
    df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, 0, IF(id = 1, NULL, xxhash64(id))) AS fingerprint"
    )
    neighbour_counts_df = simhash.with_neighbour_count(
        with_conflicting_columns(df, "row", "_salt")
    )
    partition_counts = (
        neighbour_counts_df.groupBy("n_near", F.spark_partition_id()).count().collect()
    )
    hot_key_counts = [n for n_near, _, n in partition_counts if n_near == 999]
    assert {row.n_near for row in partition_counts} == {None, 0, 999}
    assert sum(hot_key_counts) == 1000 and max(hot_key_counts) < 400


def test_handles_empty_table(spark):
    assert (
        simhash.with_neighbour_count(
            simhash.with_fingerprint(make_corpus(spark, []))
        ).collect()
        == []
    )
