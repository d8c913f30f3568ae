"""Near-duplicate clustering using SimHash (Charikar 2002) of word shingles and multi-index hashing."""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from brinkwatch.functions import exprs
from brinkwatch.llm.components import connected_components
from brinkwatch.llm.frames import chunk_by_size, select_id_and_text, with_arrow_columns
from brinkwatch.llm.multi_index import MAX_BUCKET_ROWS, RADIUS, find_pairs_within_radius
from brinkwatch.llm.words import utf8_bytes
from brinkwatch.operators.distributed.joins import skew_aware_join
from brinkwatch.sources.scratch import materialize

SHINGLE_WORDS = 3
SEED = 42
_VOTE_BATCH_SIZE = (1 << 16) - 1
_LINK_BATCH_SIZE = 1 << 20


def fingerprint_of(
    text: bytes, shingle_words: int = SHINGLE_WORDS, seed: int = SEED
) -> int:
    """Compute the SimHash of UTF-8 text as a signed long: the bitwise majority vote of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. Every occurrence of a shingle votes, and ties
    produce a 0 bit. A text shorter than a shingle is treated as one shingle, and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view("<i8")[0])


def with_shingle_fingerprint(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, seed: int = SEED
) -> DataFrame:
    """Replace `text` with its `fingerprint`, overwriting any column of that name. A null text is treated as empty."""
    fingerprint_fn = partial(fingerprint_of, shingle_words=shingle_words, seed=seed)
    return with_arrow_columns(
        docs,
        "fingerprint long",
        lambda batch: [list(map(fingerprint_fn, utf8_bytes(batch["text"])))],
        drop=["text"],
    )


def spanning_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to one from each non-root node to its component's minimum node, preserving connectivity."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    parents = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    has_parent = parents != np.arange(len(nodes))
    return nodes[has_parent], nodes[parents[has_parent]]


def _contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each task's edges to a local spanning forest, since near-duplicate clusters have far more edges than nodes."""
    for chunk in chunk_by_size(batches, _LINK_BATCH_SIZE):
        edges = pa.Table.from_batches(chunk)
        yield pa.record_batch(
            list(spanning_forest(*(column.to_numpy() for column in edges.columns))),
            ["node", "parent"],
        )


def fingerprint_components(
    fingerprints: DataFrame, radius: int = RADIUS, bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Label a materialized table of `doc_id` and `fingerprint` with the minimum doc_id of each connected component."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            *exprs("min(doc_id) AS first_id", "count(*) AS count")
        )
    )
    edges = find_pairs_within_radius(distinct, radius, bucket_rows).mapInArrow(
        _contract_links, "node long, parent long"
    )
    star_edges = connected_components(edges)
    components = star_edges.union(
        star_edges.selectExpr("parent", "parent").distinct()
    ).toDF("fingerprint", "component")
    duplicates = distinct.join(components, "fingerprint", "left").where(
        "count > 1 OR component IS NOT NULL"
    )
    members = materialize(
        duplicates.selectExpr(
            "fingerprint", "first_id", "coalesce(component, fingerprint) AS component"
        )
    )
    component_ids = materialize(
        members.groupBy("component").agg(*exprs("min(first_id) AS component_id"))
    )
    labeled = materialize(
        skew_aware_join(members, component_ids, ["component"]).select(
            "fingerprint", "component_id"
        )
    )
    return skew_aware_join(
        fingerprints, labeled, ["fingerprint"], "left", counts=distinct
    ).selectExpr(
        "doc_id", "fingerprint", "coalesce(component_id, doc_id) AS component_id"
    )


def simhash_components(
    docs: DataFrame, radius: int = RADIUS, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum doc_id in its connected component.

    Rows are connected if their fingerprints differ in at most `radius` bits. Texts are read once, in full, and never
    shuffled. Null, empty and blank texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved
    and share a component, while rows that share only an id are treated independently. A `component_id` is null only if
    all ids in the component are null. Other columns are ignored regardless of name, and empty input produces empty output.
    """
    return fingerprint_components(
        materialize(with_shingle_fingerprint(select_id_and_text(docs), shingle_words)),
        radius,
    )
