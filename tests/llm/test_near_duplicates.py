import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from brinkwatch.llm.components import connected_components
from brinkwatch.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from brinkwatch.llm.prefix_filter import prefix_buckets
from brinkwatch.llm.probminhash import (
    WeightedSets,
    probability_jaccard,
    compute_signatures,
)
from brinkwatch.llm.words import splitmix64
from tests.llm.texts import (
    make_corpus,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)
from tests.support import get_query_plan


def reference_similarity(left: dict, right: dict) -> float:
    all_keys = left.keys() | right.keys()
    weight_pairs = Counter((left[i], right[i]) for i in left.keys() & right.keys())
    return sum(
        n / sum(max(left.get(j, 0) / p, right.get(j, 0) / q) for j in all_keys)
        for (p, q), n in weight_pairs.items()
    )


def find_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted([labels[a], labels[b]])
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def find_similar_pairs(texts: list[str]) -> list[tuple]:
    def compute_shingle_weights(text: str) -> dict:
        words = text.lower().split()
        counts = Counter(tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)))
        return {shingle: 1 + math.log(count) for shingle, count in counts.items()}

    weighted_sets = list(map(compute_shingle_weights, texts))
    return [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if reference_similarity(weighted_sets[a], weighted_sets[b]) > 0.8 - 1e-9
    ]


def brute_force_classes(texts: list[str]) -> dict:
    return find_connected_components(range(len(texts)), find_similar_pairs(texts))


def collect_prefix_buckets(spark, texts: list[str]) -> dict:
    buckets = defaultdict(set)
    for row in prefix_buckets(
        make_corpus(spark, texts), SimilarityConfig().sets, 0.8 - 1e-9
    ).collect():
        buckets[row.doc_id].add(row.bucket)
    return buckets


def collect_duplicate_classes(docs_df, similarity=SimilarityConfig()) -> dict:
    return {
        row.doc_id: row.class_id
        for row in near_duplicate_classes(docs_df, similarity).collect()
    }


@pytest.mark.parametrize("size", [3, 40, 3000])
def test_probability_jaccard_matches_reference_and_signature_estimate(size):
    rng = np.random.default_rng(size)
    shift = size // 3
    left, right = rng.dirichlet(np.ones(size), 2)
    exact = probability_jaccard(left[shift:], right[:-shift])
    if size < 100:
        assert exact == pytest.approx(
            reference_similarity(dict(enumerate(left)), dict(enumerate(right, shift)))
        )
    elements = splitmix64(
        np.concatenate([np.arange(size), np.arange(size) + shift]).astype(np.uint64) + 1
    )
    left_signature, right_signature = compute_signatures(
        WeightedSets(elements, np.append(left, right), np.array([0, size, 2 * size])),
        8192,
    )
    assert (left_signature == right_signature).mean() == pytest.approx(exact, abs=0.02)


@pytest.mark.parametrize("block_docs", [512, 3])
def test_classes_match_brute_force_near_threshold(spark, any_size, block_docs):
    rng, texts = random.Random(1), []
    for seed in range(6):
        original = prose(seed, 120) + " again and again and again" * seed
        texts += [
            apply_random_edits(original, rng.randrange(5), rng.random())
            for _ in range(14)
        ]
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 2, rng.random()))
    rng.shuffle(texts)
    expected = brute_force_classes(texts)
    assert 10 < len(set(expected.values())) < 60
    assert (
        collect_duplicate_classes(
            make_corpus(spark, texts), SimilarityConfig(block_docs=block_docs)
        )
        == expected
    )


def test_large_near_duplicate_group_forms_one_class(spark):
    original = prose(1, 200)
    texts = (
        [apply_random_edits(original, 1, n) for n in range(1200)]
        + [original] * 500
        + [prose(2, 200)]
    )
    assert Counter(
        collect_duplicate_classes(
            make_corpus(spark, texts), SimilarityConfig(block_docs=100)
        ).values()
    ) == {0: 1700, 1700: 1}


def test_large_exact_duplicate_group_uses_salted_join(spark, as_if_large):
    classes_df = near_duplicate_classes(
        make_corpus(
            spark, [prose(n if n % 3 else 0, 30) for n in range(300)] + [None, ""]
        )
    )
    assert "_salt" in get_query_plan(classes_df)
    expected = {n: n if n % 3 or n >= 300 else 0 for n in range(302)}
    assert {row.doc_id: row.class_id for row in classes_df.collect()} == expected


def test_shared_boilerplate_does_not_create_buckets(spark):
    boilerplate = prose(0, 104)
    texts = [f"{boilerplate} {prose(n, 15 + n % 30)}" for n in range(1, 2000)]
    buckets = collect_prefix_buckets(spark, [*texts, f"{texts[20]} more"])
    assert buckets.keys() == {20, 1999} and buckets[20] == buckets[1999]


def test_shared_boilerplate_causes_no_false_negatives(spark):
    rng = random.Random(2)
    boilerplate = prose(0, 84) + " over and over and over" * 3
    texts = [f"{boilerplate} {prose(n, rng.randrange(4, 40))}" for n in range(1, 90)]
    texts += [
        apply_random_edits(text, rng.randrange(1, 4), rng.random())
        for text in texts[:40]
    ]
    pairs = find_similar_pairs(texts)
    buckets = collect_prefix_buckets(spark, texts)
    assert all(buckets[a] & buckets[b] for a, b in pairs)
    expected = find_connected_components(range(len(texts)), pairs)
    assert 20 < len(set(expected.values())) < 100
    assert (
        collect_duplicate_classes(
            make_corpus(spark, texts), SimilarityConfig(block_docs=4)
        )
        == expected
    )


def test_duplicate_id_keeps_text_that_sorts_last(spark):
    rows = [
        (1, None),
        (1, "second wording"),
        (1, "first wording"),
        (2, "zebra"),
        (2, "aardvark"),
    ]
    assert sorted(
        map(tuple, drop_near_duplicates(make_corpus(spark, rows)).collect())
    ) == [rows[1], rows[3]]


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 250_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "Tiny text",
        "tiny  TEXT",
        "tiny",
        long_text,
        apply_random_edits(long_text, 100, 1),
    ]
    docs_df = with_conflicting_columns(
        make_corpus(spark, [*texts, (None, "tiny"), (6, "tiny"), (5, "tiny text")]),
        "class_id",
        "digest",
    )
    assert collect_duplicate_classes(docs_df) == {
        0: 0,
        1: 1,
        2: 2,
        3: 2,
        4: 4,
        5: 4,
        6: 6,
        7: 7,
        8: 7,
    }
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [0, 1, 2, 4, 6, 7, None]
    )


def test_handles_empty_table(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).collect() == []


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((200, n) for n in range(100, 130)), (300, 300)]
    actual = dict(
        connected_components(
            spark.createDataFrame(edges, "node long, parent long")
        ).collect()
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {node: label for node, label in expected.items() if node != label}


def test_long_path_graph_converges_to_one_component(spark):
    edges_df = spark.range(1, 20_000).selectExpr("id AS node", "id - 1 AS parent")
    assert connected_components(edges_df).groupBy("parent").count().collect() == [
        (0, 19_999)
    ]
