import re
from collections import Counter

import pytest

from brinkwatch.llm import queries
from brinkwatch.llm.language_id import learn_profiles, with_language
from tests.llm.texts import make_corpus, with_conflicting_columns
from tests.support import collect_by_key, get_sample_dir

# Synthetic training sentences.
TRAINING_SAMPLES = [
    (
        "en",
        "The weather was fine, and the children walked through the other garden with their mother.",
    ),
    (
        "de",
        "Das Wetter war schön, und die Kinder gingen mit ihrer Mutter durch den größeren Garten.",
    ),
    ("ru", "Погода была хорошая, и дети гуляли с мамой по другому саду."),
]


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


def rank_ngrams(text: str, profile_size: int) -> dict:
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        word[i : i + n]
        for word in padded_words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return {
        ngram: rank
        for rank, ngram in enumerate(
            sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:profile_size]
        )
    }


def test_profiles_and_distances_match_brute_force(spark):
    profiles = learn_profiles(
        make_labelled_df(spark, [*TRAINING_SAMPLES, (None, "zzz"), ("en", None)]),
        size=60,
    )
    expected = {language: rank_ngrams(text, 60) for language, text in TRAINING_SAMPLES}
    assert set(profiles.collect()) == {
        (lang, *entry) for lang, ranks in expected.items() for entry in ranks.items()
    }

    texts = [
        "Another mother, then the weather.",
        "Die Mutter und der Garten",
        "дети в саду",
    ]
    actual = collect_by_key(
        with_language(make_corpus(spark, texts), profiles, size=25), "doc_id"
    )
    for doc_id, (text, language) in enumerate(zip(texts, expected)):
        doc_ranks, ranks = rank_ngrams(text, 25), expected[language]
        distance = sum(
            abs(ranks[ngram] - rank) if ngram in ranks else 60
            for ngram, rank in doc_ranks.items()
        )
        assert actual[doc_id].lang_pred == language
        assert actual[doc_id].score == pytest.approx(
            1 - distance / (60 * len(doc_ranks))
        )


def test_held_out_accuracy(spark):
    folder = get_sample_dir("sf0.01")
    predictions = queries.document_languages(spark, folder).join(
        queries.read_table(spark, folder, "documents"), "doc_id"
    )
    assert (
        predictions.where("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )


def test_handles_edge_case_rows_and_ties(spark):
    profiles = learn_profiles(
        make_labelled_df(spark, [("b", "same words"), ("a", "same words")])
    )
    texts = [
        None,
        "",
        "12 !? 😀",
        "漢字",
        "same words " * 200_000,
        (None, "same"),
        (None, "same"),
    ]
    rows = with_language(
        with_conflicting_columns(make_corpus(spark, texts), "score", "lang"), profiles
    ).collect()
    assert Counter(
        (row.doc_id, row.lang_pred, row.score > 0) for row in rows
    ) == Counter(
        [
            (0, "und", False),
            (1, "und", False),
            (2, "und", False),
            (3, "a", False),
            (4, "a", True),
        ]
        + [(None, "a", True)] * 2
    )


def test_empty_tables(spark):
    empty_profiles = learn_profiles(make_labelled_df(spark, []))
    assert (
        with_language(make_corpus(spark, ["word"]), empty_profiles).first().lang_pred
        == "und"
    )
    assert with_language(make_corpus(spark, []), empty_profiles).collect() == []
