"""Word tokenization and shingling for batches of texts, using flat arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. Text n consists of the words `vocabulary[codes[bounds[n]:bounds[n + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def names(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        hashes = [
            xxhash.xxh3_64_intdigest(word, seed) for word in utf8_bytes(self.vocabulary)
        ]
        return np.array(hashes, np.uint64)[self.codes]


def utf8_bytes(texts: pa.Array) -> np.ndarray:
    """Convert texts to `bytes` objects, mapping null to empty bytes."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive elements that are equal in all keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def _drop_empty_words(
    vocabulary: pa.Array, codes: np.ndarray, offsets: np.ndarray
) -> TokenizedTexts:
    is_non_empty = (pc.binary_length(vocabulary).to_numpy() > 0)[codes]
    return TokenizedTexts(
        vocabulary, codes[is_non_empty], sizes_to_offsets(is_non_empty)[offsets]
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace. A null text produces no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = word_lists.flatten().dictionary_encode()
    return _drop_empty_words(
        encoded.dictionary, encoded.indices.to_numpy(), word_lists.offsets.to_numpy()
    )


def lowercase_words(words: TokenizedTexts) -> TokenizedTexts:
    return words._replace(vocabulary=pc.utf8_lower(words.vocabulary))


def strip_punctuation(words: TokenizedTexts) -> TokenizedTexts:
    """Keep only the letters, marks and digits of each word, dropping words that become empty."""
    stripped = pc.replace_substring_regex(words.vocabulary, r"[^\p{L}\p{M}\p{N}]+", "")
    return _drop_empty_words(stripped, words.codes, words.bounds)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return splitmix64(left * GOLDEN_RATIO_64 + right)


def compute_ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of `length` word hashes, using prefix doubling."""
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_length += step
    return hashes


def shingles(words: TokenizedTexts, length: int) -> list[np.ndarray]:
    """Hash each text's `length`-word shingles. A shorter text produces one shingle; a text with no words, none."""
    n_words = np.diff(words.bounds)
    padding = np.where(n_words > 0, np.maximum(length - n_words, 0), 0)
    hashes = compute_ngram_hashes(
        np.insert(words.names(), np.repeat(words.bounds[1:], padding), 0), length
    )
    starts = sizes_to_offsets(n_words + padding)
    counts = np.maximum(n_words + padding - length + 1, 0)
    return [hashes[start : start + count] for start, count in zip(starts, counts)]
