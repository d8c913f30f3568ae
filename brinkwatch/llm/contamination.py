"""Detect benchmark contamination using size-partitioned MinHash containment search with exact verification.

An item contained in a document has a low Jaccard similarity to it, which decreases as the document gets longer.
As in LSH Ensemble (Zhu et al. 2016), items and documents are therefore partitioned by shingle count, here in powers
of two, and each pair of partitions uses the signature length required for its minimum possible similarity.
Signatures are one-permutation MinHashes (the minimum hash in each equal-width bin), so a single sort yields them at
every length. A match in any bin makes a candidate pair. Short items use shorter shingles, with one index per length.

Documents are searched in a single scan regardless of benchmark size. A small benchmark is indexed and broadcast. For
a large one, only a Bloom filter is broadcast, and the shingles that pass it are matched by `signature_join`.
"""

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions.numbers import double
from brinkwatch.llm import signature_join
from brinkwatch.llm.frames import select_id_and_text, slice_batches, with_arrow_columns
from brinkwatch.llm.words import (
    sizes_to_offsets,
    lowercase_words,
    concat_ranges,
    run_offsets,
    compute_ngram_hashes,
    split_words,
    strip_punctuation,
)
from brinkwatch.operators.distributed.joins import broadcast_if_small, skew_aware_join
from brinkwatch.sources.scratch import materialize

_SIZE_PARTITIONS = 32
_EPSILON = 1e-9
# Conventional word count at which a match is assumed not to be coincidental, regardless of word frequency.
MIN_SPECIFIC_WORDS = 13
CHANCE_MATCH_THRESHOLD = 0.01
_SHINGLE_SCHEMA = "shingle long, reach long, size long, partition int"


@dataclass(frozen=True)
class ContainmentConfig:
    """Containment search settings.

    A document leaks an item if it contains at least a `threshold` fraction of the item's shingles. `miss_rate` bounds
    the false negative rate. A benchmark of up to `broadcast_bytes` is broadcast as an index, and a larger one as a
    Bloom filter of that size.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6
    broadcast_bytes: int = 16 << 20

    def shingle_lengths(self, n_words: np.ndarray) -> np.ndarray:
        """Return each item's longest shingle length, up to `shingle_words`, that still matches after a one-word edit.

        Unigrams would match words scattered anywhere in a document, so an item too short even for bigrams falls back
        to the longest shingles that fit.
        """
        lengths = np.minimum(n_words, self.shingle_words)
        for length in range(2, self.shingle_words + 1):
            n_shingles = n_words - length + 1
            lengths[n_shingles - length >= self.threshold * n_shingles - _EPSILON] = (
                length
            )
        return lengths

    def bin_widths(self) -> np.ndarray:
        """Return the signature bin widths, indexed by document size partition and item size partition.

        With u shingles in the union and b bins, the probability that a shared shingle is not the minimum of its bin
        is below u / (u + b). A pair is missed only if this happens to all of its shared shingles.
        """
        min_sizes = 2.0 ** np.arange(_SIZE_PARTITIONS)
        max_union_sizes = 2 * (min_sizes[:, None] + min_sizes)
        n_bins = max_union_sizes * np.expm1(
            -math.log(self.miss_rate) / np.ceil(self.threshold * min_sizes)
        )
        return np.uint64(1) << (64 - np.clip(np.ceil(np.log2(n_bins)), 1, 64)).astype(
            np.uint64
        )


class _MinHashIndex(NamedTuple):
    """Concatenated item shingle sets, plus sorted MinHash values with the item and maximum bin width of each."""

    shingles: np.ndarray
    bounds: np.ndarray
    partitions: np.ndarray
    minima: np.ndarray
    owners: np.ndarray
    separations: np.ndarray
    items: np.ndarray
    length: int


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of normalized word hashes and the offsets of each text in it."""
    words = strip_punctuation(lowercase_words(split_words(texts)))
    return words.names(), words.bounds


def _build_shingle_sets(
    word_hashes: np.ndarray, offsets: np.ndarray, shingle_length: int
) -> list[np.ndarray]:
    """Return the sorted, deduplicated shingle hashes of each text."""
    ngram_hashes = compute_ngram_hashes(word_hashes, shingle_length)
    sorted_hashes = (
        np.sort(ngram_hashes[start : max(start, end - shingle_length + 1)])
        for start, end in pairwise(offsets.tolist())
    )
    return [hashes[run_offsets(hashes)[:-1]] for hashes in sorted_hashes]


def _size_partition(sizes):
    return np.frexp(np.maximum(sizes, 1))[1] - 1


def _max_bin_widths(hashes: np.ndarray) -> np.ndarray:
    """For each sorted hash, return the upper bound on bin widths at which it is the minimum of its bin."""
    return np.append(~np.uint64(0), hashes[1:] ^ hashes[:-1])[: len(hashes)]


def _build_index(
    shingle_sets: list[np.ndarray],
    items: np.ndarray,
    shingle_length: int,
    containment: ContainmentConfig,
) -> _MinHashIndex:
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    hashes, max_widths = np.concatenate(shingle_sets), np.concatenate(
        [_max_bin_widths(hashes) for hashes in shingle_sets]
    )
    item_indices = np.repeat(np.arange(len(shingle_sets), dtype=np.int32), sizes)
    partitions = _size_partition(sizes)
    selected = np.flatnonzero(
        max_widths >= containment.bin_widths()[-1][partitions[item_indices]]
    )
    selected = selected[np.argsort(hashes[selected])]
    return _MinHashIndex(
        hashes,
        sizes_to_offsets(sizes),
        partitions,
        hashes[selected],
        item_indices[selected],
        max_widths[selected],
        items,
        shingle_length,
    )


def _item_sets_by_length(
    texts: pa.Array, containment: ContainmentConfig
) -> Iterator[tuple[list[np.ndarray], np.ndarray, int]]:
    """Group items by shingle length and yield (shingle sets, row indices, shingle length) for each group."""
    word_hashes, offsets = _hash_words(texts)
    n_words = np.diff(offsets)
    lengths = containment.shingle_lengths(n_words)
    for length in np.unique(lengths[n_words > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        yield _build_shingle_sets(
            word_hashes[concat_ranges(offsets[rows], n_words[rows])],
            sizes_to_offsets(n_words[rows]),
            length,
        ), rows, length


def _find_candidate_items(
    index: _MinHashIndex,
    doc_hashes: np.ndarray,
    bin_widths: np.ndarray,
    min_width: np.uint64,
) -> np.ndarray:
    """Return the items whose signature matches the document's in any bin, using the widths for its size partition."""
    max_widths = _max_bin_widths(doc_hashes)
    signature_indices = np.flatnonzero(max_widths >= min_width)
    starts, ends = (
        np.searchsorted(index.minima, doc_hashes[signature_indices], side)
        for side in ("left", "right")
    )
    hits = np.flatnonzero(ends > starts)
    if not len(hits):
        return hits
    counts = ends[hits] - starts[hits]
    entries = concat_ranges(starts[hits], counts)
    item_indices = index.owners[entries]
    shared_widths = np.minimum(
        index.separations[entries],
        np.repeat(max_widths[signature_indices[hits]], counts),
    )
    return np.unique(
        item_indices[shared_widths >= bin_widths[index.partitions[item_indices]]]
    )


def _search_index(
    index: _MinHashIndex, shingle_sets: list[np.ndarray], containment: ContainmentConfig
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (document row, item row, shared shingle count, item shingle count) for each verified leak."""
    bin_widths = containment.bin_widths()
    min_widths = bin_widths[:, np.unique(index.partitions)].min(axis=1)
    for row, doc_hashes in enumerate(shingle_sets):
        partition = _size_partition(len(doc_hashes))
        candidates = _find_candidate_items(
            index, doc_hashes, bin_widths[partition], min_widths[partition]
        )
        if len(candidates):
            sizes = index.bounds[candidates + 1] - index.bounds[candidates]
            item_hashes = index.shingles[concat_ranges(index.bounds[candidates], sizes)]
            is_shared = (
                doc_hashes.take(np.searchsorted(doc_hashes, item_hashes), mode="clip")
                == item_hashes
            )
            n_common = np.add.reduceat(
                is_shared, sizes_to_offsets(sizes)[:-1], dtype=np.int64
            )
            for i in np.flatnonzero(
                n_common >= containment.threshold * sizes - _EPSILON
            ):
                yield row, index.items[candidates[i]], n_common[i], sizes[i]


def _find_leaks_by_broadcast(
    texts: DataFrame, items: DataFrame, containment: ContainmentConfig
) -> DataFrame:
    item_id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"doc_id long, text_hash long, item_id {item_id_type}, n_common long, n_item_shingles long"
    item_table = items.toArrow()
    if not item_table.num_rows:
        return texts.sparkSession.createDataFrame([], schema)
    length_groups = _item_sets_by_length(
        item_table["text"].combine_chunks(), containment
    )
    index_tuples = [tuple(_build_index(*group, containment)) for group in length_groups]
    index_broadcast = texts.sparkSession.sparkContext.broadcast(
        (item_table["item_id"].combine_chunks(), index_tuples)
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, indexes = index_broadcast.value
        for batch in slice_batches(batches, "text"):
            hashed_words = _hash_words(batch["text"])
            leaks = []
            for index in map(_MinHashIndex._make, indexes):
                leaks += _search_index(
                    index, _build_shingle_sets(*hashed_words, index.length), containment
                )
            if leaks:
                doc_rows, item_rows, n_common, item_sizes = np.array(leaks, np.int64).T
                columns = [
                    *batch.drop_columns("text").take(doc_rows).columns,
                    item_ids.take(item_rows),
                    n_common,
                    item_sizes,
                ]
                yield pa.record_batch(
                    columns,
                    names=[
                        "doc_id",
                        "text_hash",
                        "item_id",
                        "n_common",
                        "n_item_shingles",
                    ],
                )

    leaks = materialize(texts.mapInArrow(search_batches, schema))
    index_broadcast.destroy()
    return leaks


def _build_shingle_batch(
    key_batch: pa.RecordBatch,
    shingle_sets: list[np.ndarray],
    bloom_filter: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Explode `key_batch` to one row per shingle, keeping only shingles that pass `bloom_filter` if one is given."""
    shingles = np.concatenate(shingle_sets).view(np.int64)
    sizes = np.fromiter(map(len, shingle_sets), np.int64)
    max_widths = (
        np.concatenate([_max_bin_widths(hashes) for hashes in shingle_sets]) >> 1
    ).view(np.int64)
    selected = (
        slice(None)
        if bloom_filter is None
        else signature_join.might_contain(bloom_filter, shingles)
    )
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)[selected]
    columns = [
        *key_batch.take(rows).columns,
        shingles[selected],
        max_widths[selected],
        sizes[rows],
        _size_partition(sizes)[rows],
    ]
    return pa.record_batch(
        columns,
        names=[*key_batch.schema.names, "shingle", "reach", "size", "partition"],
    )


def _explode_item_shingles(
    items: DataFrame, containment: ContainmentConfig
) -> DataFrame:
    """Return one row per `item` and shingle, with the shingle `length` and the match count `needed` for a leak."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            for shingle_sets, rows, length in _item_sets_by_length(
                batch["text"], containment
            ):
                key_batch = (
                    batch.select(["item"])
                    .take(rows)
                    .append_column("length", pa.repeat(length, len(rows)))
                )
                yield _build_shingle_batch(key_batch, shingle_sets)

    item_shingles = (
        items.select("item", "text")
        .distinct()
        .mapInArrow(explode_batches, f"item binary, length long, {_SHINGLE_SCHEMA}")
    )
    return item_shingles.selectExpr(
        "*",
        f"ceil({double(containment.threshold)} * size - {double(_EPSILON)}) AS needed",
    )


def _find_shingle_hits(
    texts: DataFrame, item_shingles: DataFrame, filter_bytes: int
) -> DataFrame:
    """Return the shingles of each `doc` that pass the benchmark's Bloom filter, materialized in a single scan."""
    lengths = [
        row.length for row in item_shingles.select("length").distinct().collect()
    ]
    filter_broadcast = texts.sparkSession.sparkContext.broadcast(
        signature_join.build_bloom_filter(item_shingles, filter_bytes)
    )

    def filter_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            hashed_words = _hash_words(batch["text"])
            for length in lengths:
                yield _build_shingle_batch(
                    batch.drop_columns("text"),
                    _build_shingle_sets(*hashed_words, length),
                    filter_broadcast.value,
                )

    hits = materialize(
        texts.mapInArrow(
            filter_shingles, f"doc_id long, text_hash long, {_SHINGLE_SCHEMA}"
        ).drop("size")
    )
    filter_broadcast.destroy()
    return hits.selectExpr(
        "struct(doc_id, text_hash) AS doc", "shingle", "reach", "partition"
    )


def _find_leaks_by_join(
    texts: DataFrame, items: DataFrame, containment: ContainmentConfig
) -> DataFrame:
    keyed_items = items.withColumn("item", F.unhex(F.md5("text")))
    item_shingles = materialize(_explode_item_shingles(keyed_items, containment))
    hits = _find_shingle_hits(texts, item_shingles, containment.broadcast_bytes)
    # Only a fraction of the shared shingles is probed, so use narrower bins to maintain the target miss rate.
    probe_config = replace(
        containment,
        miss_rate=containment.miss_rate ** (1 / signature_join.PROBE_FRACTION),
    )
    pairs = materialize(
        signature_join.find_contained_pairs(
            hits, item_shingles, probe_config.bin_widths()
        )
    )
    leaks = skew_aware_join(pairs, materialize(keyed_items.drop("text")), ["item"])
    return materialize(leaks.select("doc.*", "item_id", "n_common", "n_item_shingles"))


def _find_leak_pairs(
    docs: DataFrame, benchmark: DataFrame, containment: ContainmentConfig
) -> DataFrame:
    items = benchmark.select("item_id", "text").where("text IS NOT NULL").distinct()
    estimated_bytes = items.selectExpr(
        "coalesce(sum(octet_length(text) + 64), 1)"
    ).first()[0]
    search_fn = (
        _find_leaks_by_broadcast
        if estimated_bytes <= containment.broadcast_bytes
        else _find_leaks_by_join
    )
    return search_fn(
        select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text")),
        items,
        containment,
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    containment: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return one row per document and leaked benchmark item: doc_id, item_id, n_common, n_item_shingles and containment.

    `benchmark` must have item_id and text columns. Case and punctuation are ignored. Shingle length is chosen per item,
    and even single-word items are searched. Texts that are null or have no words never match. Null ids are passed
    through, duplicate rows count once, and texts are never truncated. Other columns are ignored regardless of their
    names. If either input is empty, the result is empty.
    """
    pairs = _find_leak_pairs(docs, benchmark, containment).drop("text_hash").distinct()
    return pairs.withColumn("containment", F.expr("n_common / n_item_shingles"))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        word_hashes, counts = np.unique(
            _hash_words(batch["text"])[0], return_counts=True
        )
        yield pa.record_batch([word_hashes.view(np.int64), counts], names=["word", "n"])


def _word_hash_lists(batch: pa.RecordBatch) -> list[pa.Array]:
    word_hashes, offsets = _hash_words(batch["text"])
    return [pa.ListArray.from_arrays(offsets, word_hashes.view(np.int64))]


def find_generic_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find short items, such as "A." or "all of them", that could occur in the corpus by chance.

    Returns each such `text` with its `expected` number of occurrences under a unigram model of the corpus.
    """
    items = with_arrow_columns(
        benchmark.select("text").distinct(), "words array<long>", _word_hash_lists
    )
    short_items = materialize(
        items.where(f"size(words) BETWEEN 1 AND {MIN_SPECIFIC_WORDS - 1}")
    )
    if short_items.isEmpty():
        return short_items.selectExpr("text", "0D AS expected")
    partial_counts = select_id_and_text(docs).mapInArrow(
        _count_words, "word long, n long"
    )
    word_counts = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    total_words = word_counts.selectExpr("coalesce(sum(n), 1)").first()[0]
    item_word_counts = (
        short_items.selectExpr("text", "explode(words) AS word")
        .join(word_counts, "word", "left")
        .fillna({"n": 0})
    )
    expected_counts = item_word_counts.groupBy("text").agg(
        (total_words * F.product(F.col("n") / total_words)).alias("expected")
    )
    return materialize(
        expected_counts.where(F.col("expected") >= CHANCE_MATCH_THRESHOLD)
    )


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    containment: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Drop documents flagged by `find_leaks`, ignoring items from `find_generic_items`. All columns are preserved."""
    generic_items = find_generic_items(docs, benchmark)
    if n_ignored := generic_items.count():
        warnings.warn(
            f"{n_ignored} benchmark item(s) are too commonplace to show a leak",
            stacklevel=2,
        )
        benchmark = benchmark.join(generic_items, "text", "left_anti")
    contaminated_keys = broadcast_if_small(
        _find_leak_pairs(docs, benchmark, containment).selectExpr(
            "doc_id AS id", "text_hash"
        )
    )
    join_condition = docs["doc_id"].eqNullSafe(contaminated_keys["id"]) & (
        F.xxhash64(docs["text"]) == contaminated_keys["text_hash"]
    )
    return docs.join(contaminated_keys, join_condition, "left_anti")
