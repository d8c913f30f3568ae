"""A hidden Markov language model trained with distributed Baum-Welch, plus a unigram baseline.

A text is tokenized into ASCII-lowercased words followed by one end token. Each state emits a symbol, and each symbol
emits a token in proportion to its smoothed count. The most frequent tokens get dedicated symbols; all others, including
out-of-vocabulary tokens, are hashed into shared symbols by prefix and suffix. This keeps the matrices at a fixed size,
while the token counts cover the whole vocabulary and stay in a DataFrame.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions import exprs
from brinkwatch.functions.numbers import double
from brinkwatch.llm.frames import (
    column_named,
    chunk_by_size,
    columns_except,
    slice_batches,
    with_arrow_columns,
)
from brinkwatch.llm.hmm import (
    SEGMENT_LENGTH,
    Hmm,
    expected_counts,
    log10_likelihoods,
    normalize_counts,
)
from brinkwatch.llm.words import TokenizedTexts, splitmix64, split_words
from brinkwatch.operators.distributed.joins import skew_aware_join
from brinkwatch.sources.scratch import materialize

END_TOKEN = "\n"
SMOOTHING = 0.1
SCORE_COLUMNS = ["n_tokens", "n_known", "base_score", "score"]
_MAX_TOKEN_BYTES = 64
_SLICE_BYTES = 4 << 20
_SLICE_TOKENS = 1 << 18


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Every iteration reads all texts in full. `segment_tokens` sets the segment length, which affects speed but not the
    counts. Up to `frequent_tokens` token counts are shipped to the tasks, which keeps hot keys out of the join that
    looks up the remaining tokens.
    """

    states: int = 8
    iterations: int = 6
    token_symbols: int = 4096
    spelling_symbols: int = 4096
    segment_tokens: int = SEGMENT_LENGTH
    frequent_tokens: int = 1 << 18
    seed: int = 0


class Alphabet(NamedTuple):
    """The frequent tokens with their counts, most frequent first, and the number of symbols of each kind."""

    tokens: pa.Array
    counts: np.ndarray
    token_symbols: int
    spelling_symbols: int

    @property
    def size(self) -> int:
        return self.token_symbols + self.spelling_symbols

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. The count is 0 for tokens that are not among the frequent ones."""
        ranks = pc.index_in(tokens, self.tokens).fill_null(len(self.tokens)).to_numpy()
        _, offsets_buffer, data = tokens.cast(pa.large_binary()).buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            tokens.offset : tokens.offset + len(tokens) + 1
        ]
        first = offsets[:-1]
        last = offsets[1:] - 1
        data = np.frombuffer(data, np.uint8)
        affix_idx = np.column_stack(
            [first, np.minimum(first + 1, last), np.maximum(last - 1, first), last]
        )
        affix_hashes = splitmix64(
            data.take(affix_idx, mode="clip").view(np.uint32).ravel().astype(np.uint64)
        )
        shared_symbols = self.token_symbols + (
            affix_hashes % self.spelling_symbols
        ).astype(np.int32)
        return (
            np.where(ranks < self.token_symbols, ranks, shared_symbols),
            np.append(self.counts, 0)[ranks],
        )


class LanguageModel(NamedTuple):
    """A trained language model.

    `counts` has one (token, n) row per distinct token, and `masses` holds each symbol's smoothed count. Very long
    tokens are stored as their prefix, a digest and their suffix.
    """

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    alphabet: Alphabet
    masses: np.ndarray
    hmm: Hmm


def _abbreviate_long_words(words: pa.Array) -> pa.Array:
    """Replace long words with short aliases, so that any frequent token is small enough to ship to the tasks.

    Aliases contain a space, so they cannot collide with real words.
    """
    is_long = pc.greater(pc.binary_length(words), _MAX_TOKEN_BYTES)
    long_words = words.filter(is_long).to_pylist()
    aliases = [
        f"{word[:2]} {xxhash.xxh3_128_hexdigest(word.encode())}{word[-2:]}"
        for word in long_words
    ]
    return (
        pc.replace_with_mask(words, is_long, pa.array(aliases, words.type))
        if aliases
        else words
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    vocabulary, codes, offsets = split_words(pc.ascii_lower(texts))
    vocab_with_end = pa.concat_arrays(
        [_abbreviate_long_words(vocabulary), pa.array([END_TOKEN], vocabulary.type)]
    )
    return TokenizedTexts(
        vocab_with_end,
        np.insert(codes, offsets[1:], len(vocabulary)),
        offsets + np.arange(len(offsets)),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokenized = (
        _tokenize(batch["text"])
        for batch in slice_batches(batches, "text", _SLICE_BYTES)
    )
    tables = (
        pa.table({"token": vocabulary, "n": np.bincount(codes)})
        for vocabulary, codes, _ in tokenized
    )
    for chunk in chunk_by_size(tables, 1 << 19):
        totals = (
            pa.concat_tables(chunk)
            .group_by("token", use_threads=False)
            .aggregate([("n", "sum")])
        )
        yield from pa.table({"token": totals["token"], "n": totals["n_sum"]}).filter(
            pc.field("n") > 0
        ).to_batches()


def _build_alphabet(counts: DataFrame, config: TrainingConfig) -> Alphabet:
    # The histogram is safe to collect: N tokens have fewer than sqrt(2 N) distinct counts.
    histogram = sorted(counts.groupBy("n").count().collect(), reverse=True)
    running_totals = accumulate(n_distinct for _, n_distinct in histogram)
    cutoff = next(
        (
            n
            for (n, _), total in zip(histogram, running_totals)
            if total > config.frequent_tokens
        ),
        0,
    )
    frequent = (
        counts.where(f"n > {cutoff}")
        .toArrow()
        .sort_by([("n", "descending"), ("token", "ascending")])
    )
    n_dedicated = min(config.token_symbols, frequent.num_rows)
    return Alphabet(
        frequent["token"].combine_chunks(),
        frequent["n"].to_numpy(),
        n_dedicated,
        config.spelling_symbols,
    )


def _sum_matrices(
    df: DataFrame, column: str, limit: int, matrix_fn, shape: tuple[int, int]
) -> np.ndarray:
    """Sum `matrix_fn` over all batch slices of `df`, first within each partition and then by matrix row in Spark."""
    value_cols = [f"c{i}" for i in range(shape[1])]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            map(matrix_fn, slice_batches(batches, column, limit)), np.zeros(shape)
        )
        nonzero_rows = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *total[nonzero_rows].T], names=["line", *value_cols]
        )

    partial_sums = df.mapInArrow(
        sum_partition,
        ", ".join(["line long", *(f"{name} double" for name in value_cols)]),
    )
    sums = partial_sums.groupBy("line").sum(*value_cols).toArrow()
    matrix = np.zeros(shape)
    matrix[sums["line"].to_numpy()] = np.column_stack(
        [values.to_numpy() for values in sums.columns[1:]]
    )
    return matrix


def _smoothed_symbol_counts(counts: DataFrame, alphabet: Alphabet) -> np.ndarray:
    """Sum the smoothed token counts per symbol, reserving mass for one unknown token in every shared symbol."""

    def sum_by_symbol(batch: pa.RecordBatch) -> np.ndarray:
        symbols, _ = alphabet.look_up(batch["token"])
        return np.bincount(symbols, batch["n"].to_numpy() + SMOOTHING, alphabet.size)[
            :, None
        ]

    known_masses = _sum_matrices(
        counts, "token", _SLICE_BYTES, sum_by_symbol, (alphabet.size, 1)
    ).ravel()
    return known_masses + SMOOTHING * (
        np.arange(alphabet.size) >= alphabet.token_symbols
    )


def _baum_welch(
    texts: DataFrame, alphabet: Alphabet, masses: np.ndarray, config: TrainingConfig
) -> Hmm:
    def encode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        vocabulary, codes, offsets = _tokenize(batch["text"])
        return [
            pa.ListArray.from_arrays(offsets, alphabet.look_up(vocabulary)[0][codes])
        ]

    dtype = "smallint" if alphabet.size <= 1 << 15 else "int"
    encoded_df = with_arrow_columns(
        texts,
        f"symbols array<{dtype}>",
        encode_batch,
        limit=_SLICE_BYTES,
        drop=["text"],
    )
    sequences = materialize(encoded_df)
    n_states = config.states
    symbol_probs = (masses / masses.sum())[:, None]
    # Start with high self-transition probabilities so that states capture languages and registers in a few iterations.
    noise = np.random.default_rng(config.seed).lognormal(
        sigma=0.5, size=(alphabet.size, n_states)
    )
    hmm = normalize_counts(
        Hmm(
            np.ones(n_states),
            1 + 50 * n_states * np.eye(n_states),
            symbol_probs * noise,
        )
    )

    def run_e_step(batch: pa.RecordBatch) -> np.ndarray:
        symbols = batch["symbols"].flatten().to_numpy()
        offsets = batch["symbols"].offsets.to_numpy()
        return np.vstack(
            expected_counts(hmm, symbols, offsets - offsets[0], config.segment_tokens)
        )

    for _ in range(config.iterations):
        sums = _sum_matrices(
            sequences,
            "symbols",
            _SLICE_TOKENS,
            run_e_step,
            (1 + n_states + alphabet.size, n_states),
        )
        prior = SMOOTHING / n_states + 1000 * symbol_probs
        hmm = normalize_counts(
            Hmm(sums[0] + 1, sums[1 : 1 + n_states] + 1, sums[1 + n_states :] + prior)
        )
    return hmm


def train(docs: DataFrame, config: TrainingConfig = TrainingConfig()) -> LanguageModel:
    """Train a model on the `text` column. Null texts are treated as empty, and duplicate rows are all counted."""
    texts = docs.select("text")
    partial_counts = texts.mapInArrow(_count_tokens, "token string, n long")
    counts = materialize(partial_counts.groupBy("token").agg(F.sum("n").alias("n")))
    n_tokens, n_distinct = counts.selectExpr("coalesce(sum(n), 0)", "count(*)").first()
    alphabet = _build_alphabet(counts, config)
    top_idx = np.arange(alphabet.token_symbols)
    trimmed_alphabet = alphabet._replace(
        tokens=alphabet.tokens.take(top_idx), counts=alphabet.counts[top_idx]
    )
    masses = _smoothed_symbol_counts(counts, trimmed_alphabet)
    hmm = _baum_welch(texts, trimmed_alphabet, masses, config)
    return LanguageModel(counts, n_tokens, n_distinct, alphabet, masses, hmm)


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace `text` with `n_tokens`, `n_known` (tokens seen in training), `base_score` and `score`.

    `score` is the exact log10 probability of the whole text under the HMM. `base_score` is the same under the unigram
    model (c + 0.1) / (N + 0.1 (V + 1)), so their difference measures the contribution of context. A null or empty text
    consists of the end token only. All rows are preserved and scored independently, regardless of id. A model trained
    on no data treats every token as unknown. Texts are never truncated, existing columns with the output names are
    overwritten, and empty input gives empty output.
    """
    alphabet = model.alphabet
    hmm = model.hmm
    log_masses = np.log10(model.masses)

    def score_batch(batch: pa.RecordBatch) -> tuple:
        vocabulary, codes, offsets = _tokenize(batch["text"])
        symbols, counts = alphabet.look_up(vocabulary)
        sequence = symbols[codes]
        rare_idx = np.flatnonzero((counts == 0)[codes])
        log_counts = np.add.reduceat(np.log10(counts + SMOOTHING)[codes], offsets[:-1])
        context = log10_likelihoods(hmm, sequence, offsets) - np.add.reduceat(
            log_masses[sequence], offsets[:-1]
        )
        rare_tokens = pa.ListArray.from_arrays(
            np.searchsorted(rare_idx, offsets), vocabulary.take(codes[rare_idx])
        )
        return np.diff(offsets), log_counts, context, rare_tokens

    passthrough_cols = columns_except(docs, ["text", *SCORE_COLUMNS])
    texts = docs.select(
        "text",
        *(
            column_named(name).alias(f"kept{i}")
            for i, name in enumerate(passthrough_cols)
        ),
    )
    stats_schema = (
        "n_tokens long, log_counts double, context double, rare array<string>"
    )
    stats_df = with_arrow_columns(
        texts, stats_schema, score_batch, limit=_SLICE_BYTES, drop=["text"]
    )
    indexed_df = materialize(
        stats_df.withColumn("row", F.monotonically_increasing_id())
    )

    # Rare tokens were scored as unknown above. Join in the counts of those seen in training to correct the scores.
    seen_df = skew_aware_join(
        indexed_df.selectExpr("row", "explode(rare) AS token"), model.counts, ["token"]
    )
    gains = seen_df.groupBy("row").agg(
        *exprs("count(*) AS n_seen", f"sum(log10(1 + n / {double(SMOOTHING)})) AS gain")
    )
    log_total = math.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1))
    return (
        indexed_df.withColumn("rare", F.size("rare"))
        .join(gains, "row", "left")
        .select(
            *(F.col(f"kept{i}").alias(name) for i, name in enumerate(passthrough_cols)),
            "n_tokens",
            F.expr("n_tokens - rare + coalesce(n_seen, 0) AS n_known"),
            F.expr(
                f"log_counts + coalesce(gain, 0) - n_tokens * {double(log_total)} AS base_score"
            ),
            F.expr("log_counts + coalesce(gain, 0) + context AS score"),
        )
    )
