"""Cluster near-duplicate documents into classes using ProbMinHash LSH banding and exact verification.

Documents with identical shingles are collapsed to one representative. Representatives that share a band are
candidates. Candidate pairs are never materialized as rows: documents are grouped into cells of bounded size, and a task
verifies the pairs within each cell and emits only the edges that merge two classes.

1. Candidates are blocked by their anchor, the candidate partner with the smallest id. Verifying each block together
   with its anchor merges even a very large group of near-duplicates in linear time.
2. If an LSH bucket still spans several classes and blocks, its members outside the largest class are replicated to the
   bucket's other blocks. After that, every candidate pair has either been compared or is already connected.
3. Boilerplate can fill a bucket with documents that are similar but below the threshold, which would make replication
   quadratic. These are rebucketed by their rarest shingles instead (prefix filtering), which never separates a similar
   pair, and both steps are repeated on the new buckets.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions import exprs
from brinkwatch.llm.components import connected_components
from brinkwatch.llm.frames import select_id_and_text, with_arrow_columns
from brinkwatch.llm.prefix_filter import prefix_buckets
from brinkwatch.llm.probminhash import (
    WeightedSets,
    band_keys,
    probability_jaccard,
    build_weighted_sets,
)
from brinkwatch.llm.words import (
    sizes_to_offsets,
    lowercase_words,
    concat_ranges,
    shingles,
    split_words,
)
from brinkwatch.operators.distributed.joins import broadcast_if_small, skew_aware_join
from brinkwatch.sources.scratch import materialize

_EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, LSH parameters and block size limits for near-duplicate detection.

    A pair with similarity s is missed with probability (1 - s^rows)^bands: by default 1.5e-4 at 0.8, 2e-7 at 0.85 and
    2e-12 at 0.9. A block holds about `block_bytes` of text or `block_docs` documents, whichever limit is reached first.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 48
    rows: int = 8
    block_bytes: int = 1 << 20
    block_docs: int = 512

    def sets(self, texts: pa.Array) -> WeightedSets:
        return build_weighted_sets(
            shingles(lowercase_words(split_words(texts)), self.shingle_words)
        )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> tuple:
        sets = similarity.sets(batch["text"])
        slices = map(sets.part, range(batch.num_rows))
        # Round weights to float32 so digests match across machines whose logarithms differ in the last bit.
        payloads = (
            sets.elements[s].tobytes() + sets.weights[s].astype(np.float32).tobytes()
            for s in slices
        )
        keys = band_keys(sets, similarity.bands, similarity.rows).ravel()
        band_lists = pa.ListArray.from_arrays(
            np.arange(0, len(keys) + 1, similarity.bands), keys
        )
        return [xxhash.xxh3_128_digest(payload) for payload in payloads], band_lists

    load_expr = f"greatest(octet_length(text), {max(similarity.block_bytes // similarity.block_docs, 1)}) AS load"
    with_load = texts.selectExpr("*", load_expr, "text IS NOT NULL AS has_text")
    return with_arrow_columns(
        with_load, "digest binary, bands array<long>", sketch_batch, drop=["text"]
    )


def _merge_similar_classes(
    texts: pa.Array, classes: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Return each document's class id after merging all pairs that share a band and meet the similarity threshold."""
    sets = similarity.sets(texts)
    classes = classes.copy()
    threshold = similarity.threshold - _EPSILON
    keys = band_keys(sets, similarity.bands, similarity.rows)
    sizes = np.diff(sets.bounds)
    vocabulary, codes = np.unique(sets.elements, return_inverse=True)
    dense_weights = np.zeros(len(vocabulary))
    for doc in range(1, len(classes)):
        candidates = np.flatnonzero(
            (keys[:doc] == keys[doc]).any(axis=1) & (classes[:doc] != classes[doc])
        )
        if not len(candidates) or not sizes[doc]:
            continue
        dense_weights[codes[sets.part(doc)]] = sets.weights[sets.part(doc)]
        indices = concat_ranges(sets.bounds[candidates], sizes[candidates])
        offsets = sizes_to_offsets(sizes[candidates])
        doc_weights = dense_weights[codes[indices]]
        candidate_weights = np.where(doc_weights > 0, sets.weights[indices], 0)
        dense_weights[codes[sets.part(doc)]] = 0

        # If x and y are the two sets' total weights on shared elements, the similarity is at most xy / (x + y - xy).
        x = np.add.reduceat(doc_weights, offsets[:-1])
        y = np.add.reduceat(candidate_weights, offsets[:-1])
        for i in np.flatnonzero(x * y >= threshold * (x + y - x * y)):
            min_class, max_class = sorted([classes[doc], classes[candidates[i]]])
            if min_class != max_class:
                shared = offsets[i] + np.flatnonzero(
                    doc_weights[offsets[i] : offsets[i + 1]]
                )
                if (
                    probability_jaccard(doc_weights[shared], candidate_weights[shared])
                    >= threshold
                ):
                    classes[classes == max_class] = min_class
    return classes


def _find_verified_links(
    seats: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges between classes, given cell assignments (`block`, `lane`, doc_id, `class_id`) in `seats`."""

    def verify_cell(cell: pa.Table) -> pa.Table:
        old_ids = cell["class_id"].to_numpy()
        new_ids = _merge_similar_classes(
            cell["text"].combine_chunks(), old_ids, similarity
        )
        return pa.table(
            {"node": old_ids[new_ids != old_ids], "parent": new_ids[new_ids != old_ids]}
        )

    return (
        seats.join(texts, "doc_id")
        .groupBy("block", "lane")
        .applyInArrow(verify_cell, "node long, parent long")
    )


def _assign_blocks(members: DataFrame, anchor_expr: str, block_bytes: int) -> DataFrame:
    """Assign each candidate a `block`: the anchor chosen by the `anchor_expr` aggregate, plus a salt to limit size."""
    anchored = materialize(
        members.groupBy("doc_id").agg(
            *exprs(f"{anchor_expr} AS anchor", "max(load) AS load")
        )
    )
    part_counts = anchored.groupBy("anchor").agg(
        F.expr(f"ceil(sum(load) / {block_bytes}) AS parts")
    )
    return materialize(
        skew_aware_join(anchored, materialize(part_counts), ["anchor"]).selectExpr(
            "doc_id",
            "load",
            "struct(anchor, pmod(xxhash64(doc_id), parts) AS part) AS block",
        )
    )


def _assign_anchor_cells(doc_blocks: DataFrame) -> DataFrame:
    """Return cell assignments that group each block's documents with its anchor."""
    cells = doc_blocks.selectExpr(
        "block", "0L AS lane", "explode(array(doc_id, block.anchor)) AS doc_id"
    ).distinct()
    return cells.withColumn("class_id", F.col("doc_id"))


def _find_unresolved_members(
    members: DataFrame, doc_blocks: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of buckets that span several classes and blocks.

    `main` is the bucket's largest class, and `strays` is the number of members outside it.
    """
    labeled = doc_blocks.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labeled = labeled.selectExpr(
        *doc_blocks.columns, "coalesce(parent, doc_id) AS class_id"
    )
    labeled_members = materialize(
        members.select("bucket", "doc_id").join(labeled, "doc_id")
    )
    class_stats = labeled_members.groupBy("bucket", "class_id").agg(
        *exprs("count(*) AS n", "min(block) AS low", "max(block) AS high")
    )
    buckets = class_stats.groupBy("bucket").agg(
        F.expr("min_by(class_id, (-n, class_id)) AS main"),
        F.expr("sum(n) - max(n) AS strays"),
        F.expr("count(*) > 1 AND min(low) != max(high) AS open"),
    )
    return materialize(
        skew_aware_join(
            labeled_members, materialize(buckets.where("open").drop("open")), ["bucket"]
        )
    )


def _assign_cross_block_cells(unresolved: DataFrame, block_bytes: int) -> DataFrame:
    """Return cell assignments that co-locate every pair of bucket members that differ in both block and class."""
    targets = unresolved.groupBy("bucket", F.col("block").alias("target")).agg(
        F.expr("any(class_id = main) AS has_main")
    )
    # If both members of a pair are outside the largest class, only one needs to be replicated.
    routes = unresolved.where("class_id != main").join(materialize(targets), "bucket")
    routes = routes.where("target < block OR has_main AND target > block")
    replicas = materialize(
        routes.selectExpr("target AS block", "doc_id", "class_id", "load").distinct()
    )

    lane_counts = materialize(
        replicas.groupBy("block").agg(
            F.expr(f"ceil(sum(load) / {block_bytes}) AS lanes")
        )
    )
    columns = ["block", "doc_id", "class_id"]
    block_members = unresolved.select(*columns).distinct().join(lane_counts, "block")
    return block_members.selectExpr(
        *columns, "explode(sequence(0L, lanes - 1)) AS lane"
    ).unionByName(
        skew_aware_join(replicas, lane_counts, ["block"]).selectExpr(
            *columns, "pmod(xxhash64(doc_id, block), lanes) AS lane"
        )
    )


def _filter_by_doc_ids(doc_ids: DataFrame, df: DataFrame) -> DataFrame:
    return df.join(broadcast_if_small(doc_ids.select("doc_id")), "doc_id", "left_semi")


def _rebucket_by_prefix(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Rebucket the members of oversized buckets by their rarest shingles, dropping buckets with a single class."""
    docs = materialize(members.select("doc_id", "load", "class_id").distinct())
    rebucketed = prefix_buckets(
        materialize(_filter_by_doc_ids(docs, texts)),
        similarity.sets,
        similarity.threshold - _EPSILON,
    )
    labeled = skew_aware_join(rebucketed, docs, ["doc_id"])
    mixed_buckets = (
        labeled.groupBy("bucket")
        .agg(F.expr("min(class_id) < max(class_id) AS mixed"))
        .where("mixed")
    )
    return materialize(
        skew_aware_join(
            labeled, materialize(mixed_buckets.select("bucket")), ["bucket"]
        )
    )


def _cluster_representatives(
    representatives: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    block_bytes = similarity.block_bytes
    entries = representatives.selectExpr("doc_id", "load", "explode(bands) AS bucket")
    buckets = entries.groupBy("bucket").agg(
        *exprs("min(doc_id) AS leader", "count(*) AS count")
    )
    shared_buckets = materialize(buckets.where("count > 1"))
    members = materialize(
        skew_aware_join(
            entries, shared_buckets.drop("count"), ["bucket"], counts=shared_buckets
        )
    )
    doc_blocks = _assign_blocks(members, "min(leader)", block_bytes)
    candidate_texts = materialize(_filter_by_doc_ids(doc_blocks, texts).distinct())
    find_edges = partial(
        _find_verified_links, texts=candidate_texts, similarity=similarity
    )

    components = connected_components(find_edges(_assign_anchor_cells(doc_blocks)))
    unresolved = _find_unresolved_members(members, doc_blocks, components)
    is_oversized = F.col("strays") > similarity.block_docs
    edge_dfs = []
    if not unresolved.where(~is_oversized).isEmpty():
        edge_dfs.append(
            find_edges(
                _assign_cross_block_cells(unresolved.where(~is_oversized), block_bytes)
            )
        )
    if not unresolved.where(is_oversized).isEmpty():
        members = _rebucket_by_prefix(
            unresolved.where(is_oversized), candidate_texts, similarity
        )
        if not members.isEmpty():
            doc_blocks = _assign_blocks(
                members, "min_by(leader, (-bound, leader))", block_bytes
            )
            components = connected_components(
                components.unionByName(find_edges(_assign_anchor_cells(doc_blocks)))
            )
            edge_dfs.append(
                find_edges(
                    _assign_cross_block_cells(
                        _find_unresolved_members(members, doc_blocks, components),
                        block_bytes,
                    )
                )
            )
    return (
        connected_components(reduce(DataFrame.unionByName, edge_dfs, components))
        if edge_dfs
        else components
    )


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per doc_id with its `class_id`, the smallest doc_id in its connected component of similar pairs.

    Similarity is the probability Jaccard of weighted, lowercase word shingles. A text shorter than one shingle matches
    only its duplicates, all texts without words are duplicates of each other, and a null text forms a singleton class.
    Rows that share a doc_id are treated as one document, counted in `n_rows`, and get the smallest class id of their
    texts; rows with a null doc_id are excluded. Texts are compared in full regardless of length. Other columns are
    ignored, and empty input gives an empty result.
    """
    texts = select_id_and_text(docs).where("doc_id IS NOT NULL")
    sketches = materialize(_compute_sketches(texts, similarity))
    representatives = materialize(
        sketches.where("has_text")
        .groupBy("digest")
        .agg(
            *exprs(
                "min(doc_id) AS doc_id",
                "count(*) AS copies",
                "max(load) AS load",
                "first(bands) AS bands",
            )
        )
    )
    components = _cluster_representatives(
        representatives, texts.where("text IS NOT NULL"), similarity
    )
    duplicated = representatives.join(
        components, F.col("doc_id") == F.col("node"), "left"
    ).where("copies > 1 OR parent IS NOT NULL")
    class_by_digest = materialize(
        duplicated.selectExpr(
            "digest", "true AS has_text", "coalesce(parent, doc_id) AS class_id"
        )
    )
    labeled = skew_aware_join(
        sketches.select("doc_id", "digest", "has_text"),
        class_by_digest,
        ["digest", "has_text"],
        "left",
    )
    return labeled.groupBy("doc_id").agg(
        *exprs("min(coalesce(class_id, doc_id)) AS class_id", "count(*) AS n_rows")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest doc_id in each class and all of its columns.

    If several rows share that doc_id, one whose text sorts last is kept. All rows with a null doc_id are kept.
    """
    duplicates = materialize(
        near_duplicate_classes(docs, similarity).where(
            "class_id != doc_id OR n_rows > 1"
        )
    )
    unique_docs = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = duplicates.where("class_id = doc_id").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    versions = _filter_by_doc_ids(repeated_ids, docs).select(
        "doc_id", "text", F.struct("*").alias("row")
    )
    deduplicated = versions.groupBy("doc_id").agg(
        F.expr("max_by(row, struct(text)) AS row")
    )
    return unique_docs.unionByName(deduplicated.select("row.*"))
