"""Substring deduplication: remove passages that already appear in an earlier document.

The documents are shuffled once into evenly sized partitions (the `home` column), which all three stages reuse.

1. Candidate generation: recompression assigns a core symbol to every window of words. A shuffle by core finds those
   that occur more than once in the corpus; no other window can be a duplicate.
2. Verification: a second shuffle compares 96-bit content hashes of the candidate windows and finds the earliest
   document that contains each one.
3. Removal: the duplicate windows are removed from every later document.

Tasks run a map-side combine before each shuffle and route already resolved (`settled`) records straight back to their
source partition. This prevents skew even if one passage, id or duplicate row makes up a third of the corpus.
"""

import math
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brinkwatch.functions import exprs
from brinkwatch.llm.frames import (
    column_named,
    chunk_by_size,
    columns_except,
    slice_batches,
)
from brinkwatch.llm.recompression import core_symbols
from brinkwatch.llm.words import (
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    compute_ngram_hashes,
    split_words,
    utf8_bytes,
)
from brinkwatch.operators.distributed.joins import skew_aware_join
from brinkwatch.sources.scratch import materialize

WINDOW_WORDS = 13
PARTITION_TEXT_BYTES = 16 << 20
_MIN_PARTITION_BYTES = 1 << 18
_MIN_ROW_BYTES = 64
_COMBINE_BATCH_RECORDS = 1 << 19

# `span` encodes a run of windows with the same core: its start in the high 32 bits and its length in the low 32 bits.
_CORE_DTYPE = np.dtype(
    [("key", "u8"), ("home", "i4"), ("seat", "i4"), ("span", "i8"), ("settled", "?")]
)
_CONTENT_DTYPE = np.dtype(
    [("key", "u8"), ("check", "u4"), ("home", "i4"), ("doc_id", "i8"), ("settled", "?")]
)
_MATCH_DTYPE = np.dtype([("owner", "i8"), ("value", "i8"), ("home", "i4")])
_PACK_DDL = "target int, pack binary"
_PACK_SCHEMA = pa.schema({"target": pa.int32(), "pack": pa.binary()})
_RESULT_DDL = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"
_WORD_WITH_SPACE_PATTERN = re.compile(rb"\S+\s*")

Batches = Iterator[pa.RecordBatch]


class _PartitionMatches(NamedTuple):
    """Matches for the rows of one partition, sorted by owner (row index or doc_id) and then by value."""

    owners: np.ndarray
    values: np.ndarray

    def of(self, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and count of each owner's values."""
        starts = np.searchsorted(self.owners, owners)
        return starts, np.searchsorted(self.owners, owners, "right") - starts


def _build_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    records = np.zeros(len(fields["home"]), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def _with_row_index(table: pa.Table) -> Batches:
    """Batch a partition's rows with a non-null doc_id, adding a row index (`seat`) stable across stages and retries."""
    table = table.select(["home", "doc_id", "text"])
    order = pc.sort_indices(table, [("doc_id", "ascending"), ("text", "ascending")])
    row_indices = np.arange(table.num_rows - table["doc_id"].null_count)
    return slice_batches(
        table.take(order[: len(row_indices)])
        .append_column("seat", [row_indices])
        .to_batches(),
        "text",
    )


def _build_core_records(batch: pa.RecordBatch, window: int) -> np.ndarray:
    words = split_words(batch["text"])
    weights = pc.binary_length(words.vocabulary).to_numpy()[words.codes]
    window_counts = np.maximum(np.diff(words.bounds) - window + 1, 0)
    starts = concat_ranges(words.bounds[:-1], window_counts)
    rows = np.repeat(np.arange(len(window_counts)), window_counts)
    cores = core_symbols(words.names(), weights, window)[starts]
    runs = run_offsets(cores, rows)
    run_starts = runs[:-1]
    spans = (starts[run_starts] - words.bounds[rows[run_starts]]) << 32 | np.diff(runs)
    partition_ids, row_indices = (
        batch[name].to_numpy()[rows[run_starts]] for name in ("home", "seat")
    )
    # Cores only select candidate windows, so a truncated hash is enough.
    return _build_records(
        _CORE_DTYPE,
        key=cores[run_starts] >> 16,
        home=partition_ids,
        seat=row_indices,
        span=spans,
    )


def _combine_cores(records: np.ndarray) -> np.ndarray:
    """Mark all but the first two occurrences of each core as settled, since two prove that it is shared."""
    records = records.take(np.argsort(records["key"], kind="stable"))
    records["settled"][2:] = records["key"][2:] == records["key"][:-2]
    records["key"][records["settled"]] = 0
    return records


def _find_shared_spans(records: np.ndarray) -> np.ndarray:
    records = records.take(np.argsort(records["key"]))
    key_counts = np.diff(run_offsets(records["key"]))
    shared = records.compress(
        records["settled"] | np.repeat(key_counts > 1, key_counts)
    )
    return _build_records(
        _MATCH_DTYPE, home=shared["home"], owner=shared["seat"], value=shared["span"]
    )


def _build_content_records(
    batch: pa.RecordBatch, shared: _PartitionMatches, window: int
) -> np.ndarray:
    words, (span_offsets, span_counts) = split_words(batch["text"]), shared.of(
        batch["seat"].to_numpy()
    )
    spans = shared.values[concat_ranges(span_offsets, span_counts)]
    rows = np.repeat(np.arange(batch.num_rows), span_counts)
    window_counts = spans & 0xFFFFFFFF
    starts = concat_ranges(words.bounds[rows] + (spans >> 32), window_counts)
    key_hashes, check_hashes = (
        compute_ngram_hashes(words.names(seed), window)[starts] for seed in (0, 1)
    )
    partition_ids, doc_ids = (
        np.repeat(batch[name].to_numpy()[rows], window_counts)
        for name in ("home", "doc_id")
    )
    return _build_records(
        _CONTENT_DTYPE,
        key=key_hashes,
        check=check_hashes >> 32,
        home=partition_ids,
        doc_id=doc_ids,
    )


def _combine_contents(records: np.ndarray) -> np.ndarray:
    """Mark windows seen in an earlier document as settled, and keep one earliest record per hash for later comparison."""
    settled = records.compress(records["settled"])
    records = records.compress(~records["settled"])
    records = records.take(np.argsort(records["key"]))
    runs = run_offsets(records["key"], records["check"])
    if len(runs) > len(run_offsets(records["key"])):
        records = records.take(np.lexsort([records["check"], records["key"]]))
        runs = run_offsets(records["key"], records["check"])
    earliest = records.take(runs[:-1])
    earliest["doc_id"] = np.minimum.reduceat(records["doc_id"], runs[:-1])
    duplicates = records.compress(
        records["doc_id"] > np.repeat(earliest["doc_id"], np.diff(runs))
    )
    duplicates["settled"], duplicates["check"] = True, 0
    return np.concatenate([earliest, duplicates, settled])


def _find_repeated_windows(records: np.ndarray) -> np.ndarray:
    records = _combine_contents(records)
    records = records.compress(records["settled"])
    return _build_records(
        _MATCH_DTYPE,
        home=records["home"],
        owner=records["doc_id"],
        value=records["key"].view(np.int64),
    )


def _pack_records(
    records: np.ndarray, targets: np.ndarray, num_partitions: int
) -> pa.RecordBatch:
    """Serialize records into one byte-transposed, compressed blob per target partition.

    There are several records for every ten words, too many to shuffle as individual rows.
    """
    targets = targets.astype(np.min_scalar_type(num_partitions))
    order = np.argsort(targets, kind="stable")
    runs = run_offsets(targets[order])
    compressor = zstandard.ZstdCompressor(level=1)
    byte_matrix = records.take(order).view(np.uint8).reshape(-1, records.itemsize)
    blobs = [
        compressor.compress(byte_matrix[start:end].T.tobytes())
        for start, end in pairwise(runs)
    ]
    return pa.record_batch(
        [targets[order[runs[:-1]]].astype(np.int32), blobs], schema=_PACK_SCHEMA
    )


def _unpack_records(batches: Iterable[pa.RecordBatch], dtype: np.dtype) -> np.ndarray:
    blobs = map(
        zstandard.ZstdDecompressor().decompress,
        (blob for b in batches for blob in utf8_bytes(b["pack"])),
    )
    byte_arrays = [
        np.frombuffer(blob, np.uint8).reshape(dtype.itemsize, -1).T.ravel()
        for blob in blobs
    ]
    return (
        np.concatenate(byte_arrays).view(dtype) if byte_arrays else np.zeros(0, dtype)
    )


def _combine_and_partition(
    record_arrays: Iterable[np.ndarray], combine_fn: Callable, num_partitions: int
) -> pa.Table:
    def combine_and_pack(chunk: list[np.ndarray]) -> pa.RecordBatch:
        records = combine_fn(np.concatenate(chunk))
        key_partitions = (records["key"] % num_partitions).astype(np.int32)
        return _pack_records(
            records,
            np.where(records["settled"], records["home"], key_partitions),
            num_partitions,
        )

    return pa.Table.from_batches(
        map(combine_and_pack, chunk_by_size(record_arrays, _COMBINE_BATCH_RECORDS)),
        _PACK_SCHEMA,
    )


def _reduce_by_key(
    packed_df: DataFrame, dtype: np.dtype, reduce_fn: Callable, num_partitions: int
) -> DataFrame:
    """Shuffle records by key, apply `reduce_fn`, and shuffle the resulting matches back to their source partitions."""

    def reduce_partition(batches: Batches) -> Batches:
        matches = reduce_fn(_unpack_records(batches, dtype))
        matches = matches.take(np.argsort(matches["owner"]))
        yield _pack_records(matches, matches["home"], num_partitions)

    return (
        packed_df.repartitionById(num_partitions, "target")
        .mapInArrow(reduce_partition, _PACK_DDL)
        .repartitionById(num_partitions, "target")
    )


def _unpack_matches(packed_matches: pa.Table) -> _PartitionMatches:
    matches = _unpack_records(packed_matches.to_batches(), _MATCH_DTYPE)
    order = np.argsort(matches["owner"])
    owners = matches["owner"][order]
    values = matches["value"][order]
    for start, end in pairwise(run_offsets(owners)):
        values[start:end].sort()
    return _PartitionMatches(owners, values)


def _remove_repeated_spans(
    batch: pa.RecordBatch, duplicates: _PartitionMatches, window: int
) -> list:
    words, (match_offsets, match_counts) = split_words(batch["text"]), duplicates.of(
        batch["doc_id"].fill_null(0).to_numpy()
    )
    hashes = compute_ngram_hashes(words.names(), window).view(np.int64)
    n_words = np.diff(words.bounds)
    texts = utf8_bytes(batch["text"])
    n_removed = np.zeros_like(n_words)
    spans = [np.zeros((0, 2), np.int64)]
    n_spans = np.zeros_like(n_words)
    id_is_null, text_is_null = (
        batch[name].is_null().to_numpy(zero_copy_only=False)
        for name in ("doc_id", "text")
    )
    for row in np.flatnonzero((match_counts > 0) & (n_words >= window) & ~id_is_null):
        row_hashes = hashes[words.bounds[row] : words.bounds[row + 1] - window + 1]
        duplicate_hashes = duplicates.values[
            match_offsets[row] : match_offsets[row] + match_counts[row]
        ]
        keep_mask = (
            np.convolve(
                duplicate_hashes.take(
                    np.searchsorted(duplicate_hashes, row_hashes), mode="clip"
                )
                == row_hashes,
                np.ones(window),
            )
            == 0
        )
        n_removed[row] = len(keep_mask) - keep_mask.sum()
        if n_removed[row]:
            texts[row] = b"".join(
                compress(
                    _WORD_WITH_SPACE_PATTERN.findall(texts[row]), keep_mask.tolist()
                )
            ).rstrip()
            spans.append(
                np.flatnonzero(np.diff(keep_mask, prepend=True, append=True)).reshape(
                    -1, 2
                )
            )
            n_spans[row] = len(spans[-1])
    deduplicated_texts = (
        pa.array(texts, pa.binary(), mask=text_is_null)
        .view(pa.string())
        .cast(batch["text"].type)
    )
    all_spans = pa.StructArray.from_arrays(
        list(np.concatenate(spans).T), ["start", "end"]
    )
    return [
        deduplicated_texts,
        n_words,
        n_removed,
        pa.ListArray.from_arrays(sizes_to_offsets(n_spans), all_spans),
    ]


def repartition_documents(df: DataFrame, partition_bytes: int) -> tuple[DataFrame, int]:
    """Repartition documents by an added partition id column, `home`, and return them with the partition count.

    The input must have doc_id and text columns, and no column names that need quoting. There are enough partitions
    for each to fit in one task, and otherwise `spark.sql.shuffle.partitions` unless that would make tasks tiny. Rows
    are hash-partitioned by id and text. Only duplicates that would skew a partition are salted by input position.
    """
    hashed_df = df.withColumn("lot", F.xxhash64("doc_id", "text"))
    size_expr = f"sum(greatest(octet_length(text), {_MIN_ROW_BYTES}))"
    aggregates = exprs(
        f"{size_expr} AS size",
        f"count(*) > 1 AND {size_expr} > {partition_bytes // 16} AS crowded",
    )
    key_stats_df = materialize(hashed_df.groupBy("lot").agg(*aggregates))
    total_bytes, has_skew = key_stats_df.selectExpr(
        "coalesce(sum(size), 0)", "any(crowded)"
    ).first()
    if has_skew:
        # Assign positions before the join, whose output order may differ on a retry.
        indexed_df = hashed_df.withColumn("place", F.monotonically_increasing_id())
        hashed_df = skew_aware_join(
            indexed_df,
            key_stats_df.where("crowded").select("lot", "crowded"),
            ["lot"],
            "left",
        )
        hashed_df = hashed_df.withColumn(
            "lot", F.expr("IF(crowded, xxhash64(place), lot)")
        )
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        math.ceil(total_bytes / partition_bytes),
        min(shuffle_partitions, total_bytes // _MIN_PARTITION_BYTES + 2),
    )
    return (
        hashed_df.selectExpr(
            *df.columns, f"int(pmod(lot, {num_partitions})) AS home"
        ).repartitionById(num_partitions, "home"),
        num_partitions,
    )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    partition_bytes: int = PARTITION_TEXT_BYTES,
) -> DataFrame:
    """Remove from `text` every run of `window` words that also appears in a document with a smaller doc_id.

    Words are split on ASCII whitespace and compared without normalization, always against the original input. Adds
    `n_words` (before removal), `n_removed` and `removed_spans`, the removed passages as zero-based [`start`, `end`)
    word offsets into the input. Remaining words keep their trailing whitespace. Null texts and texts with nothing to
    remove are unchanged, and no rows are dropped. Repeats within one doc_id, including across duplicate rows, are
    ignored, and rows with a null doc_id are excluded from matching. The input is read more than once, so pass a
    materialized table.

    Texts are searched in full regardless of length. Existing columns with the same names as the added ones are
    replaced, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    added_schema = StructType.fromDDL(_RESULT_DDL)
    passthrough_struct = F.struct(
        *map(column_named, columns_except(docs, added_schema.names))
    ).alias("row")
    partitioned_df, num_partitions = repartition_documents(
        docs.select(
            *exprs("CAST(doc_id AS BIGINT) AS doc_id", "CAST(text AS STRING) AS text"),
            passthrough_struct,
        ),
        partition_bytes,
    )

    def emit_core_records(table: pa.Table) -> pa.Table:
        return _combine_and_partition(
            map(partial(_build_core_records, window=window), _with_row_index(table)),
            _combine_cores,
            num_partitions,
        )

    def emit_content_records(table: pa.Table, packed_matches: pa.Table) -> pa.Table:
        content_records = map(
            partial(
                _build_content_records,
                shared=_unpack_matches(packed_matches),
                window=window,
            ),
            _with_row_index(table),
        )
        return _combine_and_partition(
            content_records, _combine_contents, num_partitions
        )

    def remove_duplicates(table: pa.Table, packed_matches: pa.Table) -> pa.Table:
        duplicates = _unpack_matches(packed_matches)
        batches = slice_batches(table.to_batches(), "text")
        results = [
            pa.table(
                [batch["row"], *_remove_repeated_spans(batch, duplicates, window)],
                result_schema.names,
            )
            for batch in batches
        ]
        return pa.concat_tables(results) if results else pa.table({})

    def cogroup_with_documents(
        matches_df: DataFrame, func: Callable, schema: StructType | str
    ) -> DataFrame:
        return (
            partitioned_df.groupBy("home")
            .cogroup(matches_df.groupBy("target"))
            .applyInArrow(func, schema)
        )

    result_schema = StructType([partitioned_df.schema["row"], *added_schema])
    candidates_df = _reduce_by_key(
        partitioned_df.groupBy("home").applyInArrow(emit_core_records, _PACK_DDL),
        _CORE_DTYPE,
        _find_shared_spans,
        num_partitions,
    )
    verified_df = _reduce_by_key(
        cogroup_with_documents(candidates_df, emit_content_records, _PACK_DDL),
        _CONTENT_DTYPE,
        _find_repeated_windows,
        num_partitions,
    )
    return cogroup_with_documents(verified_df, remove_duplicates, result_schema).select(
        "row.*", *added_schema.names
    )
