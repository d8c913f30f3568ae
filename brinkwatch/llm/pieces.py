"""SentencePiece encoding and decoding. Encoding tracks every piece's byte span in the original text.

Normalisation is done here so that source offsets can be tracked. The sentencepiece library only segments the normalised
words, once per distinct word in a batch, and the piece widths are then mapped back to source offsets.
"""

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from brinkwatch.llm.frames import with_arrow_columns
from brinkwatch.llm.piece_normalizer import SPACE_MARK, Normalizer, iter_protobuf_fields
from brinkwatch.llm.words import sizes_to_offsets, concat_ranges, utf8_bytes

DEFAULT_MODEL = "piece_bpe_32k.model"
_ENCODED_SCHEMA = "ids array<int>, starts array<int>, ends array<int>"
_SLICE_BYTES = 3 << 19

# Field numbers and enum values of sentencepiece_model.proto.
_PIECE, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_MODEL_TYPE, _WHITESPACE_AS_SUFFIX = 3, 24
_BPE, _USER_DEFINED, _BYTE = 2, 4, 6
# Appending this NormalizerSpec to a model overrides its own: no character map, no dummy prefix, whitespace preserved.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


def read_model(name: str = DEFAULT_MODEL, directory: str | None = None) -> bytes:
    """Read a model file from `directory`, which defaults to $TOKENIZER_DIR. Executors do not need a copy of the file."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes()


class PieceCodec:
    """A serialisable SentencePiece codec that encodes and decodes Arrow arrays on executors."""

    def __init__(self, model: bytes):
        fields = list(iter_protobuf_fields(model))
        pieces = [
            dict(iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECE
        ]
        trainer_spec = dict(
            iter_protobuf_fields(
                b"".join(value for number, value in fields if number == _TRAINER_SPEC)
            )
        )
        self._normalizer = Normalizer(
            b"".join(value for number, value in fields if number == _NORMALIZER_SPEC),
            [
                piece[_PIECE_TEXT]
                for piece in pieces
                if piece.get(_PIECE_TYPE) == _USER_DEFINED
            ],
            bool(trainer_spec.get(_WHITESPACE_AS_SUFFIX)),
        )
        piece_texts = [
            piece[_PIECE_TEXT].replace(SPACE_MARK.encode(), b" ") for piece in pieces
        ]
        is_byte = [piece.get(_PIECE_TYPE) == _BYTE for piece in pieces]
        self._widths = np.where(is_byte, 1, list(map(len, piece_texts))).astype(
            np.int32
        )
        # BPE merges cannot cross a word boundary unless some piece in the vocabulary does.
        has_multiword_piece = any(b" " in piece.lstrip(b" ") for piece in piece_texts)
        self._by_word = (
            trainer_spec.get(_MODEL_TYPE) == _BPE
            and b" " in piece_texts
            and not has_multiword_piece
        )
        self._segmenter = sentencepiece.SentencePieceProcessor(
            model_proto=model + _NO_NORMALIZATION
        )
        self._decoder = sentencepiece.SentencePieceProcessor(model_proto=model)

    def _segment(
        self, data: np.ndarray, text_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Segment concatenated normalised texts, returning the piece ids and each piece's width in bytes."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_space = data == ord(" ")
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_bounds] = True
        bounds = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        ).dictionary_encode()
        distinct_words = utf8_bytes(words.dictionary).tolist()
        encoded = (
            self._segmenter.encode(distinct_words, num_threads=1)
            if distinct_words
            else []
        )
        sizes = np.fromiter(map(len, encoded), np.int64)
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        offsets = sizes_to_offsets(sizes)
        widths = self._widths[ids]
        for word_index in np.unique(
            np.searchsorted(
                offsets, np.flatnonzero(ids == self._segmenter.unk_id()), "right"
            )
            - 1
        ):
            surfaces = self._segmenter.encode(
                distinct_words[word_index].decode(), out_type=str
            )
            widths[offsets[word_index] : offsets[word_index + 1]] = [
                len(s.replace(SPACE_MARK, " ").encode()) for s in surfaces
            ]
        word_indices = words.indices.to_numpy()
        piece_indices = concat_ranges(offsets[word_indices], sizes[word_indices])
        return ids[piece_indices], widths[piece_indices]

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's piece ids and their start and end offsets in UTF-8 bytes."""
        normalized, alignments = zip(
            *map(self._normalizer.normalize, utf8_bytes(texts))
        )
        text_bounds = sizes_to_offsets(list(map(len, normalized)))
        offsets = np.concatenate(alignments)
        ids, widths = self._segment(np.concatenate(normalized), text_bounds)
        piece_bounds = sizes_to_offsets(widths)
        row_bounds = np.searchsorted(piece_bounds, text_bounds)
        # Shift by the row index, since each alignment has one more entry than its normalised text has bytes.
        starts = piece_bounds[:-1] + np.repeat(
            np.arange(len(texts)), np.diff(row_bounds)
        )
        return [
            pa.ListArray.from_arrays(row_bounds, values)
            for values in (ids, offsets[starts], offsets[starts + widths])
        ]

    def decode(self, ids: pa.Array) -> list[str]:
        id_lists = (
            row.values.drop_null().to_numpy().tolist() if row.is_valid else []
            for row in ids
        )
        return [self._decoder.decode(row) if row else "" for row in id_lists]


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """Add `ids`, matching the library's output without BOS and EOS ids, and each piece's `starts` and `ends`.

    Spans are UTF-8 byte offsets into the original text. The dummy prefix has an empty span, and a character encoded as
    several byte pieces is attributed to the last one. Null or empty text yields no pieces. All rows are preserved.

    Texts are never truncated, and duplicate rows get identical results. Existing columns with the same names as the
    output columns are overwritten, and empty input yields empty output.
    """
    codec = PieceCodec(model)
    return with_arrow_columns(
        docs,
        _ENCODED_SCHEMA,
        lambda batch: codec.encode(batch["text"]),
        limit=_SLICE_BYTES,
    )


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Decode `ids` into a `decoded` column. A null list yields empty text, null ids are skipped, and all rows are preserved."""
    codec = PieceCodec(model)
    return with_arrow_columns(
        encoded,
        "decoded string",
        lambda batch: [codec.decode(batch["ids"])],
        reads=["ids"],
    )


def round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """Apply `encode` and then `decode` in a single pass."""
    codec = PieceCodec(model)

    def encode_and_decode(batch: pa.RecordBatch) -> list:
        encoded = codec.encode(batch["text"])
        return [*encoded, codec.decode(encoded[0])]

    return with_arrow_columns(
        docs,
        f"{_ENCODED_SCHEMA}, decoded string",
        encode_and_decode,
        limit=_SLICE_BYTES,
    )
