"""Merkle manifest of a corpus: one root digest for all rows, and an inclusion proof for each row.

The rows of each source form the leaves of a subtree, and the subtree roots (subroots) form the leaves of a top-level
tree. Nodes are stored as rows that reference their parent. An audit is a recursive query that traverses from every
leaf to the root, appends the sibling digests at each level to the proof, and recomputes the root from those siblings
and the row's current digest.

The hash function is SHA-256. A node's digest is the hash of its children's digests, concatenated as lowercase hex.
Tables store digests as binary.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brinkwatch.functions import exprs
from brinkwatch.operators.distributed.joins import skew_aware_join
from brinkwatch.operators.distributed.ordered import with_row_number
from brinkwatch.sources.scratch import ParquetCheckpointer, materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 3
# Node id = position of the node's first leaf (or source) * _MAX_LEVELS + level.
_MAX_LEVELS = 256
_FIRST_TOP_LEVEL = 128
# Every path ends at the root, so the join key is salted: a node is replicated once per lane of this many leaves.
_LEAVES_PER_LANE = 256
_NODE_COLUMNS = [
    "node",
    "parent",
    "slot",
    "digest",
    "children",
    "first_leaf",
    "last_leaf",
]


def _folded(digest: str, slot: str) -> str:
    """Return SQL that recomputes a node's digest with the child at `slot` replaced by `digest`."""
    return f"unhex(sha2(lower(hex(overlay(children PLACING {digest} FROM 32 * {slot} + 1))), 256))"


def _sibling_digests_expr(slot: str) -> str:
    return f"overlay(children PLACING X'' FROM 32 * {slot} + 1 FOR 32)"


# Spark materializes every recursion step, so rows are kept narrow. Leaves in a run (a group of siblings) have the same
# path to the root and share a row, with one recomputed digest each. A row holds only the siblings for its own step.
_PATH_TO_ROOT_SQL = f"""
WITH RECURSIVE trail (run, lane, step, parent, slot, folded, siblings, subroot) MAX RECURSION LEVEL {_MAX_LEVELS} AS (
    SELECT run, lane, 0, parent, slot, folded, X'', CAST(NULL AS BINARY) FROM {{runs}}
    UNION ALL
    SELECT /*+ SHUFFLE_HASH(above) */ run, trail.lane, step + 1, above.parent, above.slot,
           transform(folded, digest -> {_folded("digest", "trail.slot")}), {_sibling_digests_expr("trail.slot")}, above.subroot
    FROM trail JOIN {{nodes}} AS above ON above.node = trail.parent AND above.lane = trail.lane
)
SELECT run,
       listagg(siblings) WITHIN GROUP (ORDER BY step) AS upper_siblings,
       first(subroot, true) AS upper_subroot,
       first(folded_roots, true) AS folded_roots
FROM (
    SELECT /*+ REPARTITION(run) */ run, step, siblings, subroot, IF(parent IS NULL, folded, NULL) AS folded_roots
    FROM (SELECT * FROM trail LIMIT ALL)
)
GROUP BY run
"""


@dataclass(frozen=True)
class Manifest:
    """Persisted Merkle tree of a corpus. `root` is the hex root digest, or None if the corpus is empty.

    `leaves` holds each row's zero-based position (`place`), `doc_id`, `source` and `digest`. `nodes` holds each
    internal `node` with its `digest`, the concatenated digests of its `children`, the positions of its `first_leaf` and
    `last_leaf`, and `is_subroot`. Both have a `parent` node id (null for the root) and a child index (`slot`).
    """

    leaves: DataFrame
    nodes: DataFrame
    root: str | None
    fields: Sequence[str] = FIELDS

    def where(self, condition: Column | str) -> "Manifest":
        """Filter the leaves by `doc_id` or `source`, keeping the same root, so a subset can be verified on its own."""
        return replace(self, leaves=self.leaves.where(condition))

    def write(self, path: str) -> None:
        """Write the manifest to a new directory. The header is written last, so a partial write cannot be read."""
        self.leaves.write.parquet(f"{path}/leaves")
        self.nodes.write.parquet(f"{path}/nodes")
        header = [
            F.lit(self.root).cast("string").alias("root"),
            F.lit(list(self.fields)).alias("fields"),
        ]
        self.leaves.sparkSession.range(1, numPartitions=1).select(
            *header
        ).write.parquet(f"{path}/header")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Manifest":
        header, leaves, nodes = (
            spark.read.parquet(f"{path}/{table}")
            for table in ("header", "leaves", "nodes")
        )
        return cls(leaves, nodes, *header.first())


def _stored(df: DataFrame) -> DataFrame:
    return ParquetCheckpointer().hand_on(df)


def _row_digests(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    values = (f"CAST(`{field}` AS STRING)" for field in fields)
    length_prefixed = (
        f"IF({value} IS NULL, '-', concat(octet_length({value}), ':')), {value}"
        for value in values
    )
    digest_expr = (
        f"unhex(sha2(concat_ws('', {', '.join(length_prefixed)}), 256)) AS digest"
    )
    return docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id",
        "CAST(source AS STRING) AS source",
        digest_expr,
    )


def _build_merkle_forest(
    level: DataFrame, height: int, max_width: int, fan_out: int
) -> tuple[DataFrame, DataFrame]:
    """Build a Merkle forest bottom-up and return its non-root nodes and its roots.

    Each row of `level` is the node at index `rank` out of `width` in its `tree`, identified by its start position.
    `height` is the level number. A run has at most `fan_out` nodes, so task size does not depend on tree size.
    """
    child_dfs, root_dfs, span = [], [], 1
    while True:
        height, span = height + 1, span * fan_out
        root_dfs.append(level.where("width = 1"))
        children = level.where("width > 1").selectExpr(
            "*",
            f"rank DIV {fan_out} AS run",
            f"(tree + run * {span}L) * {_MAX_LEVELS} + {height} AS parent",
            f"int(rank % {fan_out}) AS slot",
        )
        child_dfs.append(children.select(*_NODE_COLUMNS))
        if span // fan_out >= max_width:
            return reduce(DataFrame.union, child_dfs), reduce(
                DataFrame.unionByName, root_dfs
            )
        runs = children.groupBy("tree", "width", "run", "parent").agg(
            *exprs(
                "listagg(digest) WITHIN GROUP (ORDER BY slot) AS children",
                "min(first_leaf) AS first_leaf",
                "max(last_leaf) AS last_leaf",
            )
        )
        level = materialize(
            runs.selectExpr(
                "parent AS node",
                "unhex(sha2(lower(hex(children)), 256)) AS digest",
                "children",
                "first_leaf",
                "last_leaf",
                "tree",
                f"(width + {fan_out - 1}) DIV {fan_out} AS width",
                "run AS rank",
            )
        )


def _build_indexed_leaves(
    docs: DataFrame, fields: Sequence[str]
) -> tuple[DataFrame, int, int]:
    """Return the row digests with `place`, `tree` and `width`, the number of sources, and the maximum source width."""
    ordered = with_row_number(
        _stored(_row_digests(docs, fields)), ["source", "doc_id", "digest"], "position"
    )
    indexed = ordered.selectExpr(
        "* EXCEPT (position)", "position - 1 AS place", "array(source) AS source_key"
    )
    sources = materialize(
        indexed.groupBy("source_key").agg(
            *exprs("min(place) AS tree", "count(*) AS width")
        )
    )
    source_stats = sources.selectExpr("count(*)", "coalesce(max(width), 0)").first()
    leaves = skew_aware_join(
        indexed,
        sources,
        ["source_key"],
        counts=sources.withColumnRenamed("width", "count"),
    )
    return leaves.drop("source_key"), *source_stats


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = FIELDS, fan_out: int = FAN_OUT
) -> Manifest:
    """Build the Merkle manifest of a table with `doc_id` and `source`. Texts are read once, in full, and not shuffled.

    A leaf is the hash of its `fields`. A field is encoded as `-` if null, otherwise as its UTF-8 byte length, `:` and
    its value, so null and empty strings differ. Within a source, leaves are sorted by doc_id (nulls first), then by
    digest; duplicate rows each get a leaf. Consecutive groups of `fan_out` nodes, including a final partial group, are
    hashed into parents until only the subroot remains. The subroots, sorted by source (nulls first), are combined into
    the root in the same way. Other columns are ignored regardless of name. An empty table has no leaves and no root.
    """
    if fan_out < 2:
        raise ValueError("a node needs room for at least two children")
    indexed, n_sources, max_width = _build_indexed_leaves(docs, fields)
    leaf_level = indexed.selectExpr(
        f"place * {_MAX_LEVELS} AS node",
        "digest",
        "CAST(NULL AS BINARY) AS children",
        "place AS first_leaf",
        "place AS last_leaf",
        "tree",
        "width",
        "place - tree AS rank",
    )
    subtree_nodes, subroots = _build_merkle_forest(leaf_level, 0, max_width, fan_out)
    subroot_level = with_row_number(
        subroots.drop("tree", "width", "rank"), ["first_leaf"], "position"
    ).selectExpr(
        "* EXCEPT (position)",
        "0L AS tree",
        f"{n_sources}L AS width",
        "position - 1 AS rank",
    )
    top_children, root_node = _build_merkle_forest(
        subroot_level, _FIRST_TOP_LEVEL, n_sources, fan_out
    )
    top_nodes = top_children.unionByName(
        root_node.drop("tree", "width", "rank"), allowMissingColumns=True
    )
    top_nodes = _stored(
        top_nodes.selectExpr(
            "*", f"node % {_MAX_LEVELS} < {_FIRST_TOP_LEVEL} AS is_subroot"
        )
    )

    nodes = (
        subtree_nodes.selectExpr("*", "false AS is_subroot")
        .union(top_nodes)
        .where("children IS NOT NULL")
    )
    singleton_links = top_nodes.where("children IS NULL").selectExpr(
        "first_leaf AS place", "parent", "slot"
    )
    subtree_leaves = indexed.where("width > 1").selectExpr(
        "*",
        f"int((place - tree) % {fan_out}) AS slot",
        f"(place - slot) * {_MAX_LEVELS} + 1 AS parent",
    )
    leaves = subtree_leaves.unionByName(
        indexed.where("width = 1").join(singleton_links, "place")
    ).drop("tree", "width")
    root = (
        top_nodes.where("parent IS NULL")
        .selectExpr("max(lower(hex(digest)))")
        .first()[0]
    )
    return Manifest(_stored(leaves), _stored(nodes), root, fields)


def diff_manifest(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Return each `doc_id` whose rows differ from the manifest, with a `status` of 'added', 'removed' or 'changed'.

    `n_lost` counts leaves with no matching row and `n_new` counts rows with no matching leaf, so an extra duplicate of
    a row is an addition. Null ids are grouped as one id. Texts are hashed in full and not shuffled, and other columns
    are ignored. The result is empty if and only if the corpus is unchanged.
    """
    expected = manifest.leaves.selectExpr("doc_id", "digest", "-1 AS n")
    current = _row_digests(docs, manifest.fields).selectExpr("doc_id", "digest", "1")
    deltas = (
        expected.union(current)
        .groupBy("doc_id", "digest")
        .agg(F.sum("n").alias("n"))
        .where("n != 0")
    )
    by_id = deltas.groupBy("doc_id").agg(
        *exprs("sum(greatest(-n, 0)) AS n_lost", "sum(greatest(n, 0)) AS n_new")
    )
    status = "CASE WHEN n_lost = 0 THEN 'added' WHEN n_new = 0 THEN 'removed' ELSE 'changed' END AS status"
    return by_id.selectExpr("doc_id", status, "n_lost", "n_new")


def _join_current_digests(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Return each leaf with the digest of its corresponding current row as `claimed`."""
    expected = manifest.leaves.selectExpr(
        "array(doc_id) AS id", "digest", "true AS is_leaf"
    )
    current = _row_digests(docs, manifest.fields).selectExpr(
        "array(doc_id)", "digest", "false"
    )
    by_row = expected.union(current).groupBy("id", "digest")
    flagged = by_row.agg(
        *exprs("every(is_leaf) AS is_lost", "NOT any(is_leaf) AS is_new")
    )
    mismatches = _stored(flagged.where("is_lost OR is_new"))
    replacements = _stored(
        mismatches.where("is_new").groupBy("id").agg(F.min("digest").alias("stand_in"))
    )
    missing = _stored(
        skew_aware_join(mismatches.where("is_lost"), replacements, ["id"], "left").drop(
            "id", "is_new"
        )
    )
    joined = skew_aware_join(manifest.leaves, missing, ["digest"], "left")
    return joined.selectExpr(
        *manifest.leaves.columns, "IF(is_lost, stand_in, digest) AS claimed"
    )


def _hash_leaf_parents(manifest: Manifest, current_leaves: DataFrame) -> DataFrame:
    """Rehash each leaf's parent node (`run`) using the `claimed` digest, and add that node's `parent` and `slot`.

    A single-row corpus has no internal nodes.
    """
    leaves = current_leaves.withColumnsRenamed(
        {"parent": "node", "slot": "member", "digest": "leaf"}
    )
    return leaves.join(manifest.nodes.hint("shuffle_hash"), "node", "left").selectExpr(
        "doc_id",
        "source",
        "leaf",
        "coalesce(node, -1) AS run",
        "coalesce(member, 0) AS member",
        f"first_leaf DIV {_LEAVES_PER_LANE} AS lane",
        "parent",
        "slot",
        f"IF(node IS NULL, claimed, {_folded('claimed', 'member')}) AS folded",
        f"coalesce({_sibling_digests_expr('member')}, X'') AS siblings",
        "IF(is_subroot, digest, NULL) AS subroot",
    )


def audit(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Verify a corpus against its manifest. Returns one row per leaf, with digests in lowercase hex.

    `doc_id`, `source`, `leaf`, `subroot` and `root` come from the manifest. `proof` concatenates the sibling digests
    on the leaf's path, level by level and left to right. `folded_root` is the root recomputed from that proof and the
    row of `docs` with the same doc_id, and `verified` indicates whether it matches the manifest's root.

    If several rows share an id (including null), a leaf is matched to the identical row if there is one, otherwise to
    the changed row with the smallest digest. A leaf whose row was deleted has a null `folded_root` and fails
    verification. Rows without a leaf have no proof to verify; `diff_manifest` reports them.
    """
    lane_expr = f"explode(sequence(first_leaf DIV {_LEAVES_PER_LANE}, last_leaf DIV {_LEAVES_PER_LANE})) AS lane"
    nodes = manifest.nodes.selectExpr(
        "node",
        lane_expr,
        "parent",
        "slot",
        "children",
        "IF(is_subroot, digest, NULL) AS subroot",
    )
    leaves = _stored(
        _hash_leaf_parents(manifest, _join_current_digests(manifest, docs))
    )
    by_run = leaves.groupBy("run", "lane", "parent", "slot")
    runs = by_run.agg(
        F.expr("map_from_entries(collect_list(struct(member, folded))) AS members")
    ).selectExpr(
        "*",
        "transform(sequence(0, array_max(map_keys(members))), member -> members[member]) AS folded",
    )
    proofs = docs.sparkSession.sql(_PATH_TO_ROOT_SQL, runs=runs, nodes=nodes).join(
        leaves.hint("shuffle_hash"), "run"
    )
    return proofs.withColumn("root", F.lit(manifest.root).cast("string")).selectExpr(
        "doc_id",
        "source",
        "lower(hex(leaf)) AS leaf",
        "lower(hex(coalesce(upper_subroot, subroot, leaf))) AS subroot",
        "root",
        "lower(hex(concat(siblings, upper_siblings))) AS proof",
        "lower(hex(folded_roots[member])) AS folded_root",
        "folded_roots[member] <=> unhex(root) AS verified",
    )
