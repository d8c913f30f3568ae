import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from brinkwatch.llm import hmm, language_model, queries
from brinkwatch.llm.language_model import END_TOKEN, TrainingConfig
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_corpus,
    prose,
    with_conflicting_columns,
)
from tests.support import get_sample_dir

SMALL_TRAINING_CONFIG = TrainingConfig(
    states=3,
    iterations=2,
    token_symbols=5,
    spelling_symbols=7,
    segment_tokens=16,
    frequent_tokens=20,
)


def reference_tokenize(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().lower().split()] + [
        END_TOKEN
    ]


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(1)
    model = hmm.normalize_counts(
        hmm.Hmm(rng.random(3), rng.random((3, 3)), rng.random((4, 3)))
    )
    sequences = [[2], [0, 3, 3, 1, 2], [1, 1], [3, 0]]
    expected = hmm.Hmm(*map(np.zeros_like, model))
    likelihoods = []
    for sequence in sequences:
        path_probs = {
            path: model.start[path[0]]
            * model.transition[path[:-1], path[1:]].prod()
            * model.emission[sequence, path].prod()
            for path in product(range(3), repeat=len(sequence))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            expected.start[path[0]] += prob / likelihoods[-1]
            for transition in pairwise(path):
                expected.transition[transition] += prob / likelihoods[-1]
            np.add.at(expected.emission, (sequence, path), prob / likelihoods[-1])

    symbols = np.concatenate(sequences)
    offsets = np.array([0, 1, 6, 8, 10])
    np.testing.assert_allclose(
        hmm.log10_likelihoods(model, symbols, offsets), np.log10(likelihoods)
    )
    for actual_counts, reference_counts in zip(
        hmm.expected_counts(model, symbols, offsets), expected
    ):
        np.testing.assert_allclose(actual_counts, reference_counts)


@pytest.mark.parametrize("segment", [1, 7, 256])
def test_segmented_counts_match_unsegmented_counts(segment):
    rng = np.random.default_rng(2)
    model = hmm.normalize_counts(
        hmm.Hmm(
            rng.random(4),
            rng.random((4, 4)) + 500 * np.eye(4),
            rng.random((900, 4)) ** 4,
        )
    )
    symbols = rng.integers(0, 900, 1_780)
    offsets = np.array([0, 1_000, 1_001, 1_513, 1_523, 1_780])
    unsegmented = hmm.expected_counts(model, symbols, offsets, len(symbols))
    for actual_counts, reference_counts in zip(
        hmm.expected_counts(model, symbols, offsets, segment), unsegmented
    ):
        np.testing.assert_allclose(actual_counts, reference_counts, atol=1e-12)
    assert (unsegmented.start.sum(), unsegmented.transition.sum()) == pytest.approx(
        (5, 1_775)
    )


def test_scores_match_brute_force_including_edge_case_rows(spark):
    training_texts = (
        [prose(n, 60, 30) + " " + prose(n, 10, 500) for n in range(20)]
        + EDGE_CASE_TEXTS
        + ["ONE One É"]
    )
    training_texts += [
        "é" * 32,
        "é" * 33,
        f"{'😀' * 20}a{'😀' * 20} {'😀' * 20}b{'😀' * 20} {'é' * 33}",
    ]
    model = language_model.train(
        make_corpus(spark, training_texts), SMALL_TRAINING_CONFIG
    )
    counts = Counter(
        token for text in training_texts for token in reference_tokenize(text)
    )
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))

    rows = [
        *enumerate([*training_texts, "never seen é", prose(1, 30_000, 900)]),
        (None, "one"),
        (3, training_texts[3]),
    ]
    docs = with_conflicting_columns(
        make_corpus(spark, rows), "score", "row", "rare", "gain"
    )
    actual = language_model.score(docs, model).collect()
    assert len(actual) == len(rows)
    for row in actual:
        tokens = reference_tokenize(dict(rows)[row.doc_id])
        log_alpha = np.log(model.hmm.start)
        for token, symbol in zip(tokens, model.alphabet.look_up(pa.array(tokens))[0]):
            log_joint = log_alpha + np.log(
                model.hmm.emission[symbol]
                * (counts[token] + 0.1)
                / model.masses[symbol]
            )
            log_alpha = np.logaddexp.reduce(
                log_joint[:, None] + np.log(model.hmm.transition)
            )
        unigram_score = sum(
            math.log10(
                (counts[token] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
            )
            for token in tokens
        )
        assert (row.n_tokens, row.n_known, row.rare) == (
            len(tokens),
            sum(token in counts for token in tokens),
            "own",
        )
        assert row.base_score == pytest.approx(unigram_score, rel=1e-9)
        assert row.score == pytest.approx(
            np.logaddexp.reduce(log_alpha) / math.log(10), rel=1e-9
        )


def test_frequent_long_token_is_in_task_side_vocabulary_with_bounded_length(spark):
    url = "https://example.org/" + "path/" * 1000
    model = language_model.train(
        make_corpus(spark, [f"{url} w{n} {url}" for n in range(50)]),
        SMALL_TRAINING_CONFIG,
    )
    assert model.alphabet.counts.tolist() == [100, 50]
    assert max(map(len, model.alphabet.tokens.to_pylist())) <= 64


def test_training_is_independent_of_partitioning(spark):
    texts = [prose(n, 50, 40) for n in range(30)]
    single_partition_hmm, multi_partition_hmm = (
        language_model.train(
            make_corpus(spark, texts, partitions), SMALL_TRAINING_CONFIG
        ).hmm
        for partitions in (1, 7)
    )
    for left, right in zip(single_partition_hmm, multi_partition_hmm):
        np.testing.assert_allclose(left, right)


def test_hmm_outperforms_unigram_baseline_on_held_out_documents(spark):
    held_out = queries.document_likelihoods(spark, get_sample_dir("sf0.01")).where(
        "held_out"
    )
    gain_per_token, improved_fraction = held_out.selectExpr(
        "sum(score - base_score) / sum(n_tokens)", "avg(int(score > base_score))"
    ).first()
    assert gain_per_token > 0.25 and improved_fraction > 0.95


def test_empty_tables(spark):
    model = language_model.train(make_corpus(spark, []), SMALL_TRAINING_CONFIG)
    row = language_model.score(make_corpus(spark, ["two words"]), model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, pytest.approx(0))
    assert language_model.score(make_corpus(spark, []), model).collect() == []
