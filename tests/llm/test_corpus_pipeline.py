import random

import pytest
import sentencepiece

import corpus_pipeline
from brinkwatch.llm import pieces
from tests.llm.texts import apply_random_edits, with_conflicting_columns
from tests.support import collect_by_key, get_sample_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_synthetic_text(seed: int, n_words: int) -> str:
    """Generate random words from a single synthetic language."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne tu ra shi ven dor".split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def write_inputs(spark, folder, rows, benchmark_items) -> str:
    docs = spark.createDataFrame(
        [(n, text, lang, None, text and len(text) or 0) for n, text, lang in rows],
        SCHEMA,
    )
    with_conflicting_columns(
        docs, "score", "row", "n_words", "found", "ids"
    ).write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame(
        list(enumerate(benchmark_items)), "item_id long, text string"
    ).write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def test_every_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    original = make_synthetic_text(1, 300)
    passage = make_synthetic_text(2, 60)
    item = make_synthetic_text(3, 20)
    unique_text = make_synthetic_text(4, 100)
    texts = {
        0: original,
        1: None,
        2: "12345 !!!",
        3: original,
        4: apply_random_edits(original, 2, 1),
        5: f"{make_synthetic_text(5, 100)}\n{passage}",
        6: f"{passage}\n{unique_text}",
        7: passage,
        8: f"{make_synthetic_text(6, 200)} {item} {make_synthetic_text(7, 200)}",
        9: f" {make_synthetic_text(8, 3)}\n",
    }
    rows = [
        *((n, text, "xx") for n, text in texts.items()),
        (10, "Совсем другой язык", None),
        (9, texts[9], "xx"),
    ]
    folder = write_inputs(spark, tmp_path, rows, [item])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    expected_ids_by_stage = [
        [0, 3, 4, 5, 6, 7, 8, 9, 9],
        [0, 5, 6, 7, 8, 9],
        [0, 5, 6, 8, 9],
        [0, 5, 6, 9],
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        input_docs, docs = docs, spark.read.parquet(f"{folder}/{name}")
        assert docs.dtypes == input_docs.dtypes
        assert sorted(row.doc_id for row in docs.collect()) == expected_ids

    expected_texts = {0: texts[0], 5: texts[5], 6: unique_text, 9: texts[9]}
    assert {row.doc_id: (row.text, row.n_chars) for row in docs.collect()} == {
        n: (t, len(t)) for n, t in expected_texts.items()
    }
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=pieces.read_model()
    )
    encoded = collect_by_key(corpus_pipeline.run(spark, folder), "doc_id")
    assert {n: (row.ids, row.lossless) for n, row in encoded.items()} == {
        n: (reference_tokenizer.encode(t), True) for n, t in expected_texts.items()
    }


@pytest.mark.parametrize(("stage", "n_kept"), [(0, 5), (1, 6), (2, 8), (3, 8), (4, 8)])
def test_each_stage_handles_edge_case_rows(spark, tmp_path, stage, n_kept):
    rows = [
        (1, None, None),
        (2, "", "xx"),
        (3, " ", None),
        (4, make_synthetic_text(1, 100_000), "xx"),
    ]
    rows += [
        (5, make_synthetic_text(2, 20), None),
        (None, make_synthetic_text(2, 20), "xx"),
    ] * 2
    folder = write_inputs(spark, tmp_path, rows, [None, ""])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert (
        len(corpus_pipeline.STAGES[stage][1](spark, docs, folder).collect()) == n_kept
    )


def test_drops_unknown_languages_in_same_script_and_random_letters(spark):
    rng = random.Random(1)
    folder = get_sample_dir("sf0.01")
    # Synthetic samples: Finnish, Italian, Dutch and random letters.
    texts = [
        "Eilen illalla kävelimme järven rannalla ja katselimme, kuinka aurinko laski hitaasti metsän taakse. "
        "Kylän lapset leikkivät pihalla myöhään yöhön.",
        "Ieri sera abbiamo camminato lungo il lago e abbiamo guardato il sole che scendeva lentamente dietro il bosco. "
        "I bambini del paese giocavano nel cortile fino a tardi.",
        "Gisteravond liepen we langs het meer en keken hoe de zon langzaam achter het bos verdween. "
        "De kinderen van het dorp speelden tot laat op het plein.",
        " ".join(
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(100)
        ),
    ]
    known_docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "text", "lang"
    )
    unknown_docs = spark.createDataFrame(
        [(-n, text, None) for n, text in enumerate(texts, 1)], known_docs.schema
    )
    actual = (
        corpus_pipeline.keep_known_languages(
            spark, known_docs.union(unknown_docs), folder
        )
        .select("doc_id")
        .collect()
    )
    assert [row.doc_id for row in actual if row.doc_id < 0] == []
    assert len(actual) == known_docs.count()


def test_keeps_known_language_with_large_alphabet(spark):
    # A synthetic language with 3,000 letters; only every other text is labelled.
    rng = random.Random(1)
    letters = [chr(0x4E00 + n) for n in range(3000)]
    rows = [
        (n, "".join(rng.choices(letters, k=rng.randint(200, 900))), [None, "zz"][n % 2])
        for n in range(400)
    ]
    docs = spark.createDataFrame(
        [*rows, (400, make_synthetic_text(1, 500), "xx")],
        "doc_id long, text string, lang string",
    )
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() >= 0.99 * 401


def test_unlabelled_corpus_warns_and_keeps_texts_with_letters(spark):
    rows = [(1, make_synthetic_text(1, 20), None), (2, "123", None), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    with pytest.warns(UserWarning, match="no text has a language label"):
        filtered_docs = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert [row.doc_id for row in filtered_docs.collect()] == [1]


def test_decontamination_ignores_common_items_but_matches_short_rare_ones(
    spark, tmp_path
):
    rare_item = make_synthetic_text(99, 4)
    rows = [
        (n, f"A {make_synthetic_text(n, 40)} all of them {rare_item * (n == 7)}", "xx")
        for n in range(50)
    ]
    folder = write_inputs(spark, tmp_path, rows, ["A.", "All of them!", rare_item])
    with pytest.warns(UserWarning, match="2 benchmark item"):
        clean_docs = corpus_pipeline.drop_benchmark_leaks(
            spark, spark.read.parquet(f"{folder}/documents.parquet"), folder
        )
    assert {row.doc_id for row in clean_docs.collect()} == set(range(50)) - {7}


@pytest.mark.filterwarnings("ignore:no text has a language label")
def test_handles_empty_tables_and_logs_row_counts_per_stage(spark, tmp_path, caplog):
    with caplog.at_level("INFO", "corpus_pipeline"):
        assert (
            corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], [])).collect()
            == []
        )
    assert caplog.messages == [
        f"{name} dropped 0 of 0 rows" for name, _ in corpus_pipeline.STAGES
    ]
