import hashlib
from functools import cache

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from brinkwatch.llm import pieces, queries
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_corpus,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_by_key, get_sample_dir

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "▁",
    "the",
    "Ａ",
    "ﬁ",
    "㍿",
    "é",
    "ｶﾞ",
    " ",
    "¨",
    "\x01",
    "<s>",
    "😀",
    "\U0010ffff",
    "한",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=12
).map("".join)


def encode_length_prefixed(tag: bytes, payload: bytes) -> bytes:
    size = len(payload)
    return tag + bytes([size & 127 | 128, size >> 7 & 127 | 128, size >> 14]) + payload


@cache
def codec_and_library(rule: str | None, squeeze: bool):
    """Return a PieceCodec and a reference SentencePiece processor for the public model.

    If `rule` is set, SentencePiece's precompiled character map for that rule replaces the model's empty one.
    """
    model = pieces.read_model()
    if rule:
        normalizer = sentencepiece.SentencePieceNormalizer(
            rule_name=rule,
            add_dummy_prefix=True,
            escape_whitespaces=True,
            remove_extra_whitespaces=squeeze,
        )
        model += encode_length_prefixed(
            b"\x1a", normalizer.serialized_normalizer_spec()
        )
    return pieces.PieceCodec(model), sentencepiece.SentencePieceProcessor(
        model_proto=model
    )


@pytest.mark.parametrize(
    ("rule", "squeeze"), [(None, False), ("nmt_nfkc", True), ("nfkc_cf", False)]
)
@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_token_ids_and_spans_match_sentencepiece(rule, squeeze, texts):
    codec, processor = codec_and_library(rule, squeeze)
    ids, starts, ends = (column.to_pylist() for column in codec.encode(pa.array(texts)))
    for index, text in enumerate(texts):
        expected = processor.encode_as_offset_mapping(text)
        assert ids[index] == expected["ids"]
        byte_spans = [
            (len(text[:start].encode()), len(text[:end].encode()))
            for start, end in expected["offsets"]
        ]
        assert list(zip(starts[index], ends[index])) == byte_spans


def test_round_trip_on_edge_case_rows(spark):
    model, (_, processor) = pieces.read_model(), codec_and_library(None, False)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 250_000),
        "x" * 50_000,
        (None, "twice"),
        (None, "twice"),
    ]
    rows = pieces.decode(
        pieces.encode(
            with_conflicting_columns(make_corpus(spark, texts), "ids", "decoded"), model
        ),
        model,
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text_bytes = (row.text or "").encode()
        assert row.ids == processor.encode(row.text or "")
        assert row.decoded == (row.text or "").replace("▁", " ")
        assert (
            b"".join(text_bytes[start:end] for start, end in zip(row.starts, row.ends))
            == text_bytes
        )


def test_handles_null_token_ids_and_empty_table(spark):
    model = pieces.read_model()
    encoded_df = spark.createDataFrame(
        [(None,), ([],), ([None, 264],)], "ids array<int>"
    )
    assert [row.decoded for row in pieces.decode(encoded_df, model).collect()] == [
        "",
        "",
        "a",
    ]
    assert pieces.round_trip(make_corpus(spark, []), model).collect() == []


def test_report_matches_sentencepiece(spark):
    sample_dir, (_, processor) = get_sample_dir("sf0.001"), codec_and_library(
        None, False
    )
    actual = collect_by_key(queries.document_pieces(spark, sample_dir), "doc_id")
    for doc in queries.read_table(spark, sample_dir, "documents").collect():
        ids = processor.encode(doc.text)
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), processor.decode(ids))
        ]
        assert actual[doc.doc_id] == (
            doc.doc_id,
            len(ids),
            *digests,
            len(doc.text.encode()),
        )
