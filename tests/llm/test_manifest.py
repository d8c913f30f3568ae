import hashlib
from collections import Counter
from itertools import groupby

import pytest

from brinkwatch.llm.manifest import Manifest, audit, build_manifest, diff_manifest
from tests.llm.texts import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.support import configured, collect_by_key, get_query_plan

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(level: list[str], fan_out: int) -> list[list[str]]:
    if len(level) == 1:
        return [level]
    return [
        level,
        *build_merkle_tree(
            [
                sha256_hex(*level[n : n + fan_out])
                for n in range(0, len(level), fan_out)
            ],
            fan_out,
        ),
    ]


def compute_merkle_proof(
    tree: list[list[str]], index: int, node_hash: str, fan_out: int
) -> tuple[str, str]:
    proof = ""
    for level in tree[:-1]:
        group_start = index - index % fan_out
        left_siblings = level[group_start:index]
        right_siblings = level[index + 1 : group_start + fan_out]
        proof = proof + "".join(left_siblings + right_siblings)
        node_hash = sha256_hex(*left_siblings, node_hash, *right_siblings)
        index = index // fan_out
    return proof, node_hash


def brute_force_audit(
    rows: list[tuple], transform=lambda row: row, fan_out: int = 3
) -> Counter:
    """Return the expected audit report after applying `transform` to every row."""
    sorted_rows = sorted(
        rows,
        key=lambda r: (
            r[1] is not None,
            (r[1] or "").encode(),
            r[0] is not None,
            r[0],
            leaf_of(r),
        ),
    )
    source_groups = [
        list(source_rows) for _, source_rows in groupby(sorted_rows, lambda row: row[1])
    ]
    trees = [
        build_merkle_tree(list(map(leaf_of, source_rows)), fan_out)
        for source_rows in source_groups
    ]
    top_tree = build_merkle_tree([tree[-1][0] for tree in trees], fan_out)
    report = Counter()
    for source_index, (source_rows, tree) in enumerate(zip(source_groups, trees)):
        for leaf_index, row in enumerate(source_rows):
            source_proof, computed_root = compute_merkle_proof(
                tree, leaf_index, leaf_of(transform(row)), fan_out
            )
            top_proof, computed_root = compute_merkle_proof(
                top_tree, source_index, computed_root, fan_out
            )
            report[
                (
                    *row[:2],
                    leaf_of(row),
                    tree[-1][0],
                    top_tree[-1][0],
                    source_proof + top_proof,
                    computed_root,
                    computed_root == top_tree[-1][0],
                )
            ] += 1
    return report


def make_documents(source_sizes: dict[str | None, int]) -> list[tuple]:
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return [
        (n * 37 % 1009 - 50, source, "en", n, f"line\n{n}")
        for n, source in enumerate(sources)
    ]


def every_third(row: tuple) -> tuple:
    return (*row[:4], "changed for the test") if (row[0] or 0) % 3 == 0 else row


def run_audit(
    spark, rows: list[tuple], transform=lambda row: row, **options
) -> Counter:
    original_df, modified_df = (
        with_conflicting_columns(
            spark.createDataFrame(data, SCHEMA), "digest", "place", "root", "position"
        )
        for data in (rows, list(map(transform, rows)))
    )
    return Counter(
        map(tuple, audit(build_manifest(original_df, **options), modified_df).collect())
    )


def test_proofs_and_recomputed_roots_match_brute_force(spark, any_size):
    rows = make_documents(
        {"hot": 244, None: 4, "": 1, "Z": 2, "a": 3, "é": 9, "￿": 10, "😀": 1}
    )
    actual = run_audit(spark, rows, every_third)
    assert actual == brute_force_audit(rows, every_third)
    assert all(verified == (doc_id % 3 != 0) for doc_id, *_, verified in actual)


@pytest.mark.parametrize(
    ("sizes", "fan_out"), [({"a": 1}, 3), ({None: 4}, 3), ({"a": 1, "b": 1, "c": 5}, 2)]
)
def test_single_leaf_single_source_and_custom_fan_out(spark, sizes, fan_out):
    rows = make_documents(sizes)
    assert run_audit(spark, rows, every_third, fan_out=fan_out) == brute_force_audit(
        rows, every_third, fan_out
    )


def test_handles_nulls_long_texts_duplicate_rows_and_duplicate_ids(spark):
    rows = [
        (n, "a", None, None, text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, prose(1, 100_000)])
    ]
    rows += [
        rows[3],
        (4, "a", "de", -1, "same id"),
        (4, "b", "", 0, "-"),
        *[(None,) * 5] * 2,
    ]

    def modify_text(row: tuple) -> tuple:
        return (
            (*row[:4], "changed for the test") if row[4] in ("same id", "one") else row
        )

    actual = run_audit(spark, rows, modify_text)
    assert actual == brute_force_audit(rows, modify_text)
    assert sorted(
        doc_id for doc_id, *_, verified in actual.elements() if not verified
    ) == [3, 3, 4]


def test_saved_manifest_detects_missing_and_moved_rows_with_recursive_cte(
    spark, tmp_path
):
    docs_df = spark.createDataFrame(make_documents({"a": 5, "b": 2}), SCHEMA)
    build_manifest(docs_df).write(str(tmp_path / "manifest"))
    modified_df = docs_df.where("n_chars != 0").selectExpr(
        "* EXCEPT (source)", "IF(n_chars = 1, 'b', source) AS source"
    )
    with configured(
        spark,
        {
            "spark.sql.cteRecursionRowLimit": "5",
            "spark.sql.cteRecursionLevelLimit": "1",
        },
    ):
        report_df = audit(Manifest.read(spark, str(tmp_path / "manifest")), modified_df)
        failed_rows = collect_by_key(report_df.where("NOT verified"), "doc_id")
    assert "UnionLoop" in get_query_plan(report_df)
    assert {doc_id: row.folded_root is None for doc_id, row in failed_rows.items()} == {
        -50: True,
        -13: False,
    }


def test_diff_classifies_added_duplicated_removed_and_changed_rows(spark):
    rows = [(n, "a", None, None, text) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, None, "en", 0, "")
    ] * 2
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA))
    modified_rows = [
        (0, "a", None, None, ""),
        *rows[2:-1],
        rows[2],
        (99, "b", "en", 3, "new"),
    ]
    diff_df = diff_manifest(
        manifest,
        with_conflicting_columns(
            spark.createDataFrame(modified_rows, SCHEMA), "n", "status", "digest"
        ),
    )
    expected = {
        (0, "changed", 1, 1),
        (1, "removed", 1, 0),
        (2, "added", 0, 1),
        (99, "added", 0, 1),
    }
    assert set(map(tuple, diff_df.collect())) == expected | {(None, "removed", 1, 0)}
    assert diff_manifest(manifest, spark.createDataFrame(rows[::-1], SCHEMA)).isEmpty()


def test_subset_is_audited_against_full_manifest_root(spark):
    rows = make_documents({"a": 11, "b": 4})
    predicate = "doc_id % 4 = 0"
    subset_manifest = build_manifest(spark.createDataFrame(rows, SCHEMA)).where(
        predicate
    )
    subset_df = spark.createDataFrame(list(map(every_third, rows)), SCHEMA).where(
        predicate
    )
    expected = [
        entry for entry in brute_force_audit(rows, every_third) if entry[0] % 4 == 0
    ]
    assert sorted(map(tuple, audit(subset_manifest, subset_df).collect())) == sorted(
        expected
    )
    assert {verified for *_, verified in expected} == {True, False}


def test_empty_table_has_no_root(spark):
    docs_df = spark.createDataFrame([], SCHEMA)
    manifest = build_manifest(docs_df)
    assert (
        manifest.root is None
        and audit(manifest, docs_df).collect()
        == diff_manifest(manifest, docs_df).collect()
        == []
    )
