"""Spelling variant detection: map likely misspellings in a corpus to their much more frequent canonical forms."""

import string

from pyspark.sql import DataFrame

from brinkwatch.functions import exprs
from brinkwatch.functions.numbers import double
from brinkwatch.llm.frames import select_id_and_text
from brinkwatch.llm.letter_blocks import MAX_BLOCK_WORDS, find_block_neighbours
from brinkwatch.operators.distributed.joins import skew_aware_join
from brinkwatch.sources.scratch import ParquetCheckpointer, materialize

WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"


def explode_words(docs: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Tokenize the full text into one (`doc_id`, `word`) row per maximal run of letters, lowercasing only A-Z.

    Null and empty texts produce no rows. Duplicate rows and null ids are preserved, and other columns are ignored.
    """
    tokens = select_id_and_text(docs).selectExpr(
        "doc_id", f"explode(regexp_extract_all(text, r'{pattern}', 0)) AS run"
    )
    ascii_lower = (
        f"translate(run, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return tokens.selectExpr(
        "doc_id",
        f"IF(octet_length(run) = length(run), lower(run), {ascii_lower}) AS word",
    )


def _resolve_root_forms(forms: DataFrame) -> DataFrame:
    """Resolve each word that has a form to its root by pointer jumping, doubling the distance covered on each pass."""
    checkpointer = ParquetCheckpointer()
    chains = checkpointer.hand_on(
        forms.where("form IS NOT NULL").selectExpr(
            "word", "form AS root", "true AS is_open"
        )
    )
    while not chains.where("is_open").isEmpty():
        next_hops = chains.selectExpr(
            "word AS root", "root AS further", "is_open AS goes_on"
        )
        advanced = skew_aware_join(
            chains.where("is_open"), next_hops, ["root"], "left"
        ).selectExpr(
            "word", "coalesce(further, root) AS root", "goes_on IS TRUE AS is_open"
        )
        chains = checkpointer.hand_on(chains.where("NOT is_open").union(advanced))
    return chains.drop("is_open")


def group_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2.0,
    block_words: int = MAX_BLOCK_WORDS,
) -> DataFrame:
    """Return one row per distinct `word` with at least `min_length` code points and `min_count` occurrences.

    Two words are neighbours if their Levenshtein distance, measured in code points, is 1. The output columns are:

    - `n`, the word's frequency, and `n_near`, its number of neighbours;
    - `form` and `form_n`: its most frequent neighbour and that neighbour's frequency, or null unless it is at least
      `dominance` times as frequent. Ties are broken by code-point order;
    - `root`: the last word in the chain of forms, or the word itself if it has no form.

    Null and empty words are ignored, duplicate rows are each counted, and words are never truncated. Other columns are
    ignored regardless of name. Empty input produces empty output.
    """
    if dominance <= 1:
        raise ValueError("dominance must exceed 1, or forms could lead in a circle")
    eligible_words = occurrences.select("word").where(
        f"length(word) >= {max(min_length, 1)}"
    )
    vocabulary = materialize(
        eligible_words.groupBy("word")
        .agg(*exprs("count(*) AS n"))
        .where(f"n >= {min_count}")
    )
    partial_stats = vocabulary.unionByName(
        find_block_neighbours(vocabulary, block_words), allowMissingColumns=True
    )
    word_stats = partial_stats.groupBy("word").agg(
        *exprs(
            "max(n) AS n",
            "coalesce(sum(n_near), 0) AS n_near",
            "max(nearest_n) AS nearest_n",
            "min(struct(-nearest_n, nearest)) FILTER (WHERE nearest IS NOT NULL) AS best",
        )
    )
    is_variant = f"nearest_n >= {double(dominance)} * n"
    forms = materialize(
        word_stats.selectExpr(
            "word",
            f"IF({is_variant}, best.nearest, NULL) AS form",
            "n",
            "n_near",
            f"IF({is_variant}, nearest_n, NULL) AS form_n",
        )
    )
    with_roots = forms.join(_resolve_root_forms(forms).hint("merge"), "word", "left")
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )
