import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from brinkwatch.llm import letter_blocks, spelling
from tests.llm.texts import EDGE_CASE_TEXTS, make_corpus, with_conflicting_columns


def is_within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def brute_force_variants(counts: dict[str, int], min_length: int = 5) -> list[tuple]:
    vocab = {
        word: n for word, n in counts.items() if len(word) >= min_length and n >= 3
    }
    neighbours = {
        word: [other for other in vocab if is_within_one_edit(word, other)]
        for word in vocab
    }
    top_neighbours = {
        word: min(candidates, key=lambda other: (-vocab[other], other))
        for word, candidates in neighbours.items()
        if candidates
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbours.items()
        if vocab[form] >= 2 * vocab[word]
    }

    def find_root(word: str) -> str:
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return sorted(
        (
            w,
            preferred_forms.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            vocab.get(preferred_forms.get(w)),
        )
        for w, n in vocab.items()
    )


def collect_variants(spark, counts: dict[str, int], **options) -> list[tuple]:
    counts_df = spark.createDataFrame(list(counts.items()), "word string, n int")
    occurrences_df = counts_df.selectExpr("explode(array_repeat(word, n)) AS word")
    return sorted(
        map(
            tuple,
            spelling.group_variants(
                with_conflicting_columns(occurrences_df, "n", "form"), **options
            ).collect(),
        )
    )


def make_dense_vocabulary() -> dict[str, int]:
    rng = random.Random(5)
    return {
        "".join(rng.choices("abÉ", k=rng.randint(4, 8))): rng.choice(
            [2, 3, 3, 6, 7, 12, 50]
        )
        for _ in range(900)
    }


def test_preferred_forms_tie_breaks_and_roots_match_known_values(spark):
    counts = {
        "hoose": 3,
        "house": 6,
        "horse": 6,
        "horses": 12,
        "mouse": 4,
        "hosue": 3,
        "hose": 99,
        "louse": 2,
    }
    assert collect_variants(spark, counts) == [
        ("hoose", "horse", "horses", 3, 2, 6),
        ("horse", "horses", "horses", 6, 3, 12),
        ("horses", None, "horses", 12, 1, None),
        ("hosue", None, "hosue", 3, 0, None),
        ("house", None, "house", 6, 3, None),
        ("mouse", None, "mouse", 4, 1, None),
    ]


@pytest.mark.parametrize("block_words", [letter_blocks.MAX_BLOCK_WORDS, 1])
def test_variants_match_brute_force_regardless_of_block_size(spark, block_words):
    counts = make_dense_vocabulary()
    assert collect_variants(
        spark, counts, block_words=block_words
    ) == brute_force_variants(counts)


def test_handles_long_chains_and_single_letter_words_without_broadcast(
    spark, as_if_large
):
    counts = {"a" * length: 3 * 2**length for length in range(1, 12)} | {
        "b": 3,
        "ab": 3,
    }
    actual = collect_variants(spark, counts, min_length=1, block_words=3)
    assert actual == brute_force_variants(counts, min_length=1)
    assert {row[2] for row in actual} == {"a" * 11}


def test_block_size_is_bounded_for_words_with_long_common_prefix(spark):
    words = [
        ("electroencephalo" + "".join(suffix), 3)
        for suffix in product("abcdefg", repeat=4)
    ]
    blocks_df = letter_blocks.assign_blocks(
        spark.createDataFrame(words, "word string, n long"), 100
    )
    block_sizes = [
        row["count"]
        for row in blocks_df.groupBy("size", "start", "stop", "block").count().collect()
    ]
    assert max(block_sizes) <= 100
    assert sum(size**2 for size in block_sizes) < len(words) ** 2 / 10


def test_gram_matrix_filter_keeps_pairs_within_squared_distance_two():
    rng = np.random.default_rng(1)
    left, right = (
        letter_blocks.letter_counts(rng.integers(0, 6, (80, length)), 6)
        for length in (7, 8)
    )
    for other in (left, right):
        squared_distances = ((left[:, None] - other) ** 2).sum(axis=2)
        np.testing.assert_array_equal(
            letter_blocks.find_close_count_pairs(left, other),
            np.nonzero(squared_distances <= 2),
        )


def test_handles_edge_case_texts_duplicate_rows_and_long_words(spark):
    long_word = "ab" * 30_000
    texts = [
        *EDGE_CASE_TEXTS,
        f"{long_word} {long_word} {long_word}c",
        "ÉCOLE École, école-ecole a×b÷cd Āabcde",
    ]
    rows = [*enumerate(texts), (None, "école")] * 3
    words_df = spelling.explode_words(
        with_conflicting_columns(make_corpus(spark, rows), "word", "run")
    )
    lowercased_texts = (
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "") for _, text in rows
    )
    counts = Counter(
        word for text in lowercased_texts for word in re.findall("[a-zÀ-ÿ]+", text)
    )
    assert Counter(row.word for row in words_df.collect()) == counts
    actual = sorted(map(tuple, spelling.group_variants(words_df).collect()))
    assert actual == brute_force_variants(counts)
    assert (f"{long_word}c", long_word, long_word, 3, 1, 6) in actual


def test_handles_empty_input_and_rejects_dominance_that_allows_cycles(spark):
    words_df = spelling.explode_words(make_corpus(spark, []))
    assert spelling.group_variants(words_df).collect() == []
    with pytest.raises(ValueError, match="dominance"):
        spelling.group_variants(words_df, dominance=1)
