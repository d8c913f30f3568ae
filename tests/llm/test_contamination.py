import random

import pytest

from brinkwatch.llm import signature_join
from brinkwatch.llm.contamination import ContainmentConfig, drop_leaks, find_leaks
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_corpus,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)

SHUFFLE_JOIN_CONTAINMENT = ContainmentConfig(broadcast_bytes=64)


def make_benchmark(spark, texts):
    return make_corpus(spark, texts).withColumnRenamed("doc_id", "item_id")


def shingle_set(text: str, length: int) -> set:
    words = text.split()
    return {tuple(words[n : n + length]) for n in range(len(words) - length + 1)}


@pytest.mark.parametrize(
    "containment",
    [
        ContainmentConfig(),
        SHUFFLE_JOIN_CONTAINMENT,
        ContainmentConfig(threshold=0.5, broadcast_bytes=8000),
    ],
)
def test_leaks_match_brute_force_at_all_sizes(spark, containment):
    rng = random.Random(1)
    items = [
        prose(n, length) for n, length in enumerate([5, 6, 9, 14, 25, 60, 400] * 5)
    ]
    texts = [
        f"{prose(rng.random(), length)} {apply_random_edits(item, rng.randrange(4), rng.random())} {prose(rng.random(), length)}"
        for item in items
        for length in (0, 10, 300, 5000)
    ]
    length_overrides = {0.8: {14: 2, 25: 4}, 0.5: {5: 2, 6: 2, 9: 3}}[
        containment.threshold
    ]
    shingle_lengths = [length_overrides.get(len(item.split()), 5) for item in items]
    item_shingles = list(map(shingle_set, items, shingle_lengths))
    expected = {
        (doc_id, item_id, len(item & doc_shingles[length]), len(item))
        for doc_id, doc_shingles in enumerate(
            {length: shingle_set(text, length) for length in set(shingle_lengths)}
            for text in texts
        )
        for item_id, (item, length) in enumerate(zip(item_shingles, shingle_lengths))
        if len(item & doc_shingles[length]) >= containment.threshold * len(item) - 1e-9
    }
    actual = find_leaks(
        make_corpus(spark, texts), make_benchmark(spark, items), containment
    ).collect()
    assert 40 < len(expected) < len(texts)
    assert sorted(row[:4] for row in actual) == sorted(expected)


def test_short_items_match_inside_documents_but_not_as_scattered_words(spark):
    items = [" ".join(f"i{size}w{n}" for n in range(size)) for size in range(1, 31)]
    edited = [
        item.replace(item.split()[len(item.split()) // 2], "other") for item in items
    ]
    scattered = [item.replace(" ", " and ") for item in items]
    texts = [
        f"{prose(1, 300)} {passage} {prose(2, 300)}"
        for passage in items + edited + scattered
    ]
    actual = find_leaks(
        make_corpus(spark, texts), make_benchmark(spark, items)
    ).collect()
    expected = (
        [(n, n) for n in range(30)] + [(30 + n, n) for n in range(10, 30)] + [(60, 0)]
    )
    assert sorted(row[:2] for row in actual) == expected


def test_longer_documents_and_shorter_items_get_longer_signatures():
    widths = ContainmentConfig().bin_widths()
    assert widths[14, 5] < widths[8, 5] < widths[8, 7]


def test_handles_edge_case_rows_and_ignores_case_and_punctuation(spark, any_size):
    item = "What is the capital of the old kingdom, and why?"
    leak = prose(1, 250_000) + '\n"WHAT is the capital — of the old kingdom and why"'
    docs = with_conflicting_columns(
        make_corpus(
            spark,
            [*EDGE_CASE_TEXTS, (20, leak), (20, leak), (None, item), (None, "clean")],
        ),
        "id",
        "text_hash",
    )
    benchmark = with_conflicting_columns(
        make_benchmark(spark, [None, "", "???", "capital", (7, item), (7, item)]),
        "doc_id",
    )
    expected = {
        (20, 7, 6, 6, 1.0),
        (None, 7, 6, 6, 1.0),
        (20, 3, 1, 1, 1.0),
        (None, 3, 1, 1, 1.0),
    }
    assert {tuple(row) for row in find_leaks(docs, benchmark).collect()} == expected
    with pytest.warns(UserWarning, match="1 benchmark item"):
        clean_docs = drop_leaks(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert {row.text for row in clean_docs.collect()} == {*EDGE_CASE_TEXTS, "clean"}


def test_shuffle_join_matches_broadcast_on_edge_case_rows(spark, as_if_large):
    item = prose(1, 40)
    docs = make_corpus(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *[item] * 90,
            (20, item),
            (None, item),
            f"{prose(2, 50_000)} {item.upper()}",
        ],
    )
    benchmark = make_benchmark(
        spark, [None, "", "???", "one", (7, item), (7, item), (8, item), (None, item)]
    )
    shuffle_leaks, broadcast_leaks = (
        find_leaks(docs, benchmark, config).collect()
        for config in (SHUFFLE_JOIN_CONTAINMENT, ContainmentConfig())
    )
    assert (
        set(shuffle_leaks) == set(broadcast_leaks) and len(shuffle_leaks) == 3 * 92 + 1
    )


def test_large_benchmark_scans_corpus_once_and_shared_prefix_adds_no_candidates(
    spark, monkeypatch
):
    shared_prefix = prose(0, 20)
    rows_read = spark.sparkContext.accumulator(0)
    candidate_dfs = []
    items = [f"{shared_prefix} {prose(n, 20)}" for n in range(1, 201)]
    texts = [
        *items[:3],
        *(f"{shared_prefix} {prose(n, 50)}" for n in range(1000, 1300)),
    ]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def spy_candidate_pairs(*args, candidate_pairs=signature_join.candidate_pairs):
        candidate_dfs.append(candidate_pairs(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(signature_join, "candidate_pairs", spy_candidate_pairs)
    docs = make_corpus(spark, texts).mapInArrow(count_rows, "doc_id long, text string")
    actual = find_leaks(
        docs, make_benchmark(spark, items), ContainmentConfig(broadcast_bytes=4000)
    ).collect()
    assert sorted(row[:2] for row in actual) == [(0, 0), (1, 1), (2, 2)]
    assert rows_read.value == len(texts) and candidate_dfs[0].count() == 3


def test_empty_tables(spark):
    assert (
        find_leaks(
            make_corpus(spark, []),
            make_benchmark(spark, ["a b c d e"]),
            SHUFFLE_JOIN_CONTAINMENT,
        ).collect()
        == []
    )
    assert (
        drop_leaks(
            make_corpus(spark, ["a b c d e", ""]),
            make_benchmark(spark, ["", "?"]),
            SHUFFLE_JOIN_CONTAINMENT,
        ).count()
        == 2
    )
    assert (
        find_leaks(
            make_corpus(spark, []), make_benchmark(spark, ["a b c d e"])
        ).collect()
        == []
    )
    assert (
        drop_leaks(make_corpus(spark, ["a b c d e"]), make_benchmark(spark, [])).count()
        == 1
    )
    assert (
        drop_leaks(
            make_corpus(spark, ["a b c d e", ""]), make_benchmark(spark, [""])
        ).count()
        == 2
    )
