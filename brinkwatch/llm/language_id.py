"""Language identification by rank-order n-gram profiles and the out-of-place distance (Cavnar and Trenkle 1994)."""

import warnings
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.llm.frames import slice_batches, with_arrow_columns
from brinkwatch.llm.words import run_offsets, utf8_bytes
from brinkwatch.operators.distributed.joins import fits_broadcast_threshold
from brinkwatch.sources.scratch import materialize

UNDETERMINED = "und"
PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300
# Maps a quantile of a language's training scores to a multiplier. The smallest product is its acceptance threshold.
SCORE_MARGINS = {0.5: 0.56, 0.01: 0.8}
# N-grams of up to three characters are packed into one integer, 21 bits per character, which preserves sort order.
_SHIFTS = np.array([42, 21, 0])


def _ngram_counts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, packed 1- to 3-grams of the text's lowercased, space-padded letter runs, and their counts."""
    code_points = np.frombuffer(
        f" {text.decode(errors='replace').lower()} ".encode("utf-32-le"), np.uint32
    )
    is_alpha = np.char.isalpha(code_points.view("U1"))
    code_points = np.where(is_alpha, code_points, ord(" ")).astype(np.int64)
    unigrams = code_points << 42
    bigrams = unigrams[:-1] | code_points[1:] << 21
    trigrams = bigrams[:-1] | code_points[2:]
    keys = np.sort(
        np.concatenate(
            [
                unigrams[is_alpha],
                bigrams[is_alpha[:-1] | is_alpha[1:]],
                trigrams[is_alpha[1:-1]],
            ]
        )
    )
    offsets = run_offsets(keys)
    return keys[offsets[:-1]], np.diff(offsets)


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        texts_by_language = defaultdict(list)
        for language, text in zip(batch["lang"].to_pylist(), utf8_bytes(batch["text"])):
            texts_by_language[language].append(text)
        for language, texts in texts_by_language.items():
            keys, counts = _ngram_counts(b" ".join(texts))
            ngrams = (
                (keys[:, None] >> _SHIFTS & 0x1FFFFF)
                .astype(np.uint32)
                .view("U3")
                .ravel()
            )
            columns = [
                pa.repeat(language, len(keys)),
                pa.array(ngrams, pa.string()),
                counts,
            ]
            yield pa.record_batch(columns, names=["lang", "ngram", "n"])


def learn_profiles(labelled_df: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """Return the `size` most frequent n-grams of each language as `lang`, `ngram` and a zero-based `rank`.

    Ties are broken alphabetically. Rows with a null `lang` or `text` are ignored, and duplicate rows are all counted.
    """
    train_df = labelled_df.selectExpr("CAST(lang AS STRING) AS lang", "text").dropna()
    grouped = train_df.mapInArrow(
        _count_ngrams_by_language, "lang string, ngram string, n long"
    ).groupBy("lang", "ngram")
    rank_expr = "row_number() OVER (PARTITION BY lang ORDER BY n DESC, ngram) AS place"
    ranked_df = grouped.agg(F.sum("n").alias("n")).selectExpr(
        "lang", "ngram", rank_expr
    )
    return ranked_df.where(f"place <= {size}").selectExpr(
        "lang", "ngram", "place - 1 AS rank"
    )


def with_language(
    docs: DataFrame, profiles: DataFrame, size: int = DOCUMENT_PROFILE_SIZE
) -> DataFrame:
    """Add `lang_pred`, the language whose profile is nearest to the text's `size` most frequent n-grams, and `score`.

    An n-gram's out-of-place distance is the difference between its two ranks, or the length of the longest profile if
    the language's profile lacks it. The score ranges from 1 (zero distance) to 0 (maximum distance). Ties between
    languages are broken alphabetically. Texts that are null or contain no letters get `und` and 0, as do all texts if
    there are no profiles. All rows are preserved, including duplicates, and the prediction depends only on the text,
    which is never truncated. Existing columns with the output names are overwritten. Empty input gives empty output.
    """
    profiles = materialize(profiles.select("lang", "ngram", "rank"))
    if not fits_broadcast_threshold(profiles):
        raise ValueError("the language profiles exceed the broadcast limit")
    table = profiles.toArrow()
    languages, language_idx = np.unique(
        np.array(table["lang"].to_pylist(), object), return_inverse=True
    )
    code_points = (
        np.array(table["ngram"].to_pylist(), "U3").view(np.uint32).reshape(-1, 3)
    )
    profile_keys, ngram_idx = np.unique(
        (code_points.astype(np.int64) << _SHIFTS).sum(axis=1), return_inverse=True
    )
    ranks = np.full((len(profile_keys), len(languages)), -1, np.int32)
    ranks[ngram_idx, language_idx] = table["rank"].to_numpy()
    penalty = max(ranks.max(initial=0) + 1, size)

    def classify_text(text: bytes) -> tuple[str, float]:
        keys, counts = _ngram_counts(text)
        if not len(keys) or not len(profile_keys):
            return UNDETERMINED, 0.0
        top_keys = keys[np.argsort(-counts, kind="stable")[:size]]
        positions = np.minimum(
            np.searchsorted(profile_keys, top_keys), len(profile_keys) - 1
        )
        profile_ranks = ranks[positions]
        in_profile = (profile_keys[positions] == top_keys)[:, None] & (
            profile_ranks >= 0
        )
        distances = np.where(
            in_profile,
            np.abs(profile_ranks - np.arange(len(top_keys))[:, None]),
            penalty,
        ).sum(axis=0)
        return languages[distances.argmin()], 1 - distances.min() / (
            penalty * len(top_keys)
        )

    def predict(batch: pa.RecordBatch) -> tuple:
        return tuple(zip(*map(classify_text, utf8_bytes(batch["text"]))))

    return with_arrow_columns(docs, "lang_pred string, score double", predict)


def compute_min_scores(labelled_df: DataFrame, profiles: DataFrame) -> dict[str, float]:
    """Return the minimum score a text needs to be accepted as each language.

    Typical scores vary widely between scripts, so each threshold is calibrated on all correctly classified texts of
    that language. More than 99% of those texts meet it.
    """
    predictions = with_language(
        labelled_df.selectExpr("CAST(lang AS STRING) AS lang", "text").dropna(),
        profiles,
    )
    histogram = (
        predictions.where("lang = lang_pred")
        .groupBy("lang", F.expr("floor(score * 1000) / 1000D AS score"))
        .count()
    )
    cdf_expr = "sum(count) OVER (PARTITION BY lang ORDER BY score) / sum(count) OVER (PARTITION BY lang) AS share"
    thresholds = ", ".join(
        f"{margin}D * min(IF(share >= {q}D, score, NULL))"
        for q, margin in SCORE_MARGINS.items()
    )
    return dict(
        histogram.selectExpr("*", cdf_expr)
        .groupBy("lang")
        .agg(F.expr(f"least({thresholds})"))
        .collect()
    )


def filter_known_languages(docs: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Return the rows of `with_language` that meet the `compute_min_scores` threshold of their predicted language.

    Profiles and thresholds are learned from `labelled_df`. Texts that are null or contain no letters are dropped. If no
    profile can be learned, all other rows are kept and a warning is issued.
    """
    profiles = materialize(learn_profiles(labelled_df))
    predictions = with_language(docs, profiles)
    if profiles.isEmpty():
        warnings.warn(
            "no text has a language label, so none is rejected for its language",
            stacklevel=2,
        )
        return predictions.where(F.col("text").rlike(r"\p{L}"))
    thresholds = F.create_map(
        *(
            F.lit(x)
            for pair in compute_min_scores(labelled_df, profiles).items()
            for x in pair
        )
    )
    min_score = F.coalesce(
        thresholds.cast("map<string, double>")[F.col("lang_pred")], F.lit(0.0)
    )
    return predictions.where((F.col("score") > 0) & (F.col("score") >= min_score))
