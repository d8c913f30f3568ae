import random
import re

import numpy as np
import pytest
import xxhash

from brinkwatch.llm import multi_index, queries, simhash_dedup
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_corpus,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)
from tests.support import get_sample_dir


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
        )
    )


def pairwise_hamming_distances(fingerprints: list[int]) -> np.ndarray:
    bits = np.array(fingerprints, np.int64).view(np.uint64)
    return np.bitwise_count(bits[:, None] ^ bits)


def brute_force_clusters(ids: list[int], fingerprints: list[int]) -> list[tuple]:
    adjacency = pairwise_hamming_distances(fingerprints) <= 3
    labels = np.array(ids)
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, max(ids)).min(axis=1), labels
    ):
        labels = next_labels
    return sorted(zip(ids, fingerprints, labels.tolist()))


def make_clustered_fingerprints(
    seed: int, n_clusters: int, cluster_size: int
) -> list[int]:
    """Generate fingerprints a few bit flips from random centres, with flips biased towards 12 bits per cluster."""
    rng = random.Random(seed)
    fingerprints = {0, -1, to_signed_int64(1 << 63)}
    for _ in range(n_clusters):
        centre, bit_pool = rng.getrandbits(64), [
            *range(64),
            *rng.sample(range(64), 12) * 20,
        ]
        flip_masks = (
            sum({1 << bit for bit in rng.choices(bit_pool, k=rng.randint(0, 6))})
            for _ in range(cluster_size)
        )
        fingerprints.update(to_signed_int64(centre ^ mask) for mask in flip_masks)
    return sorted(fingerprints)


@pytest.mark.parametrize(
    ("radius", "bucket_rows"), [(3, 2_000), (3, 1), (0, 2_000), (2, 20), (5, 30)]
)
def test_pairs_within_radius_match_brute_force(spark, radius, bucket_rows):
    fingerprints = make_clustered_fingerprints(radius, 3, 200)
    df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    actual = {
        tuple(sorted(row))
        for row in multi_index.find_pairs_within_radius(df, radius, bucket_rows)
        .distinct()
        .collect()
    }
    assert actual == {
        (fingerprints[a], fingerprints[b])
        for a, b in np.argwhere(
            np.triu(pairwise_hamming_distances(fingerprints) <= radius, 1)
        )
    }


def test_connected_components_handle_chains_and_hot_fingerprint(spark, any_size):
    chain = [to_signed_int64((1 << 3 * step) - 1) for step in range(22)]
    fingerprints = [*make_clustered_fingerprints(1, 4, 40), *chain, *[chain[7]] * 150]
    ids = random.Random(2).sample(range(-500, 500), len(fingerprints))
    df = spark.createDataFrame(
        list(zip(ids, fingerprints)), "doc_id long, fingerprint long"
    )
    components_df = simhash_dedup.fingerprint_components(df, bucket_rows=25)
    assert sorted(map(tuple, components_df.collect())) == brute_force_clusters(
        ids, fingerprints
    )


def test_spanning_forest_reduces_clique_to_one_edge_per_non_root_node():
    left, right = np.triu_indices(300, 1)
    nodes, parents = simhash_dedup.spanning_forest(
        np.append(left, -7), np.append(right, -9)
    )
    assert dict(zip(nodes, parents)) == dict.fromkeys(range(1, 300), 0) | {-7: -9}


def test_handles_edge_case_texts_long_documents_and_duplicate_rows(spark):
    long_text = prose(1, 70_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "TWO\nwords",
        "É",
        "é",
        "x y z " * 50,
        long_text,
        apply_random_edits(long_text, 5, 1),
    ]
    rows = [*enumerate(texts), (3, "one"), (3, "another text under a used id")]
    docs_df = with_conflicting_columns(
        make_corpus(spark, rows), "fingerprint", "component_id"
    )
    expected = brute_force_clusters(
        [doc_id for doc_id, _ in rows], [plain_fingerprint(text) for _, text in rows]
    )
    assert (
        sorted(map(tuple, simhash_dedup.simhash_components(docs_df).collect()))
        == expected
    )
    assert (
        expected[:3] == [(0, 0, 0), (1, 0, 0), (2, 0, 0)]
        and expected[-1][2] == len(texts) - 2
    )


def test_handles_null_ids_and_empty_input(spark):
    actual = simhash_dedup.simhash_components(
        make_corpus(spark, [(None, "a"), (4, "a"), (None, "b")])
    ).collect()
    assert {(row.doc_id, row.component_id) for row in actual} == {
        (None, 4),
        (4, 4),
        (None, None),
    }
    assert simhash_dedup.simhash_components(make_corpus(spark, [])).collect() == []


def test_fingerprint_groups_match_brute_force_on_sample_data(spark):
    data_dir = get_sample_dir("sf0.01")
    ids, texts = zip(
        *queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = brute_force_clusters(list(ids), list(map(plain_fingerprint, texts)))
    actual = sorted(map(tuple, queries.fingerprint_groups(spark, data_dir).collect()))
    assert actual == [
        (doc_id, f"{fingerprint % 2**64:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    ]
