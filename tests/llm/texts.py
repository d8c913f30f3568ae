"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "!!! 123",
    "İß ǅ é́ 😀 ▁mark\x00",
    "a\x0bb\x0cc\x1cd e",
    "  two  words  ",
]


def prose(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def make_corpus(spark: SparkSession, texts: list, n_partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) pairs, or from plain texts with IDs assigned from 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(
        n_partitions
    )


def with_conflicting_columns(docs_df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns with the given names, plus a column whose name needs quoting and a map column."""
    return docs_df.selectExpr(
        "*",
        *(f"'own' AS {name}" for name in column_names),
        "7 AS `a.b c`",
        "map('k', 1) AS tags",
    )
