"""End-to-end tests of the built-in reports, run through the public API on synthetic edge-case documents."""

import zlib
from collections import defaultdict

import pytest

from brinkwatch.llm import queries
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_by_key

BENCHMARK_ITEM = prose(1, 30)
TEXTS = [
    *EDGE_CASE_TEXTS,
    prose(2, 400),
    prose(2, 400),
    apply_random_edits(prose(2, 400), 1, 1),
    f"{prose(3, 50_000)} {BENCHMARK_ITEM}",
]
TEXTS += [prose(seed, 20) for seed in range(10, 40)]
FIRST_PROSE_DOC_ID = len(EDGE_CASE_TEXTS)


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    docs_df = spark.createDataFrame(
        [(*row, "xx") for row in enumerate(TEXTS)],
        "doc_id long, text string, lang string",
    )
    with_conflicting_columns(docs_df, "held_out", "size", "class_id").write.parquet(
        str(path / "documents.parquet")
    )
    spark.createDataFrame(
        [(7, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def test_shard_report_has_sizes_checksums_and_contiguous_slots(spark, folder):
    actual = collect_by_key(queries.document_shards(spark, folder), "doc_id")
    slots_by_shard = defaultdict(list)
    for doc_id, text in enumerate(TEXTS):
        row = actual[doc_id]
        text_bytes = (text or "").encode()
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (
            len(text_bytes) + 8,
            zlib.crc32(text_bytes),
            "bytes",
            None,
        )
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        0 <= shard < 24 and sorted(slots) == list(range(len(slots)))
        for shard, slots in slots_by_shard.items()
    )
    assert actual[FIRST_PROSE_DOC_ID].shard == actual[FIRST_PROSE_DOC_ID + 1].shard


def test_reports_duplicate_classes_and_benchmark_leaks(spark, folder):
    classes = dict(queries.duplicate_classes(spark, folder).collect())
    assert classes == {n: n for n in range(len(TEXTS))} | {
        2: 1,
        FIRST_PROSE_DOC_ID + 1: FIRST_PROSE_DOC_ID,
        FIRST_PROSE_DOC_ID + 2: FIRST_PROSE_DOC_ID,
    }
    assert [tuple(row) for row in queries.benchmark_leaks(spark, folder).collect()] == [
        (FIRST_PROSE_DOC_ID + 3, 7, 26, 26, 1.0)
    ]


def test_training_excludes_held_out_documents(spark, folder):
    token_counts = [len((text or "").encode().split()) + 1 for text in TEXTS]
    train_tokens = sum(
        count
        for doc_id, count in enumerate(token_counts)
        if assign_fold(doc_id, 10) != 0
    )
    scored_df = queries.document_likelihoods(spark, folder).select(
        "doc_id", "held_out", "n_tokens", "train_tokens"
    )
    assert sorted(map(tuple, scored_df.collect())) == [
        (n, assign_fold(n, 10) == 0, count, train_tokens)
        for n, count in enumerate(token_counts)
    ]
    languages_df = queries.document_languages(spark, folder).select(
        "doc_id", "held_out", "lang_pred"
    )
    assert sorted(map(tuple, languages_df.collect())) == [
        (
            n,
            assign_fold(n, 3) == 1,
            "xx" if any(map(str.isalpha, text or "")) else "und",
        )
        for n, text in enumerate(TEXTS)
    ]
