"""Test that manifests match a reference Merkle tree and that their proofs detect modified rows."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql.functions import lit, replace

from playweave.llm.manifest import Manifest, build_verification_report
from playweave.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    table,
    add_extra_columns,
)
from tests.support import assert_same_rows, collect_tuples


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row
    values = (doc_id, source, lang, n_chars, text)
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def reference_merkle_tree(
    nodes: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each node's proof: its left and right siblings at every level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
    root, parent_proofs = reference_merkle_tree(
        [sha256_hex(*group) for group in groups], arity
    )
    return root, [
        [("".join(group[:i]), "".join(group[i + 1 :])), *parent_proof]
        for group, parent_proof in zip(groups, parent_proofs)
        for i in range(len(group))
    ]


def reference_merkle_proofs(rows: list[tuple], arity: int = 3) -> list[tuple]:
    """Return each row with its leaf hash, subroot, root and proof."""

    def sort_key(row):
        source = row[3] and row[3].encode() or b""
        return (
            row[3] is not None,
            source,
            row[0] is not None,
            row[0] or 0,
            plain_leaf(row),
        )

    source_groups = [
        [*group] for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[3])
    ]
    trees = [
        reference_merkle_tree([*map(plain_leaf, group)], arity)
        for group in source_groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], arity
    )
    return [
        (row, plain_leaf(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            source_groups, trees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def reference_report(rows: list[tuple], modify_row) -> list[tuple]:
    report = []
    for row, leaf, subroot, root, proof in reference_merkle_proofs(rows):
        node = plain_leaf(modify_row(row))
        for left, right in proof:
            node = sha256_hex(left, node, right)
        digest = sha256_hex(*(left + right for left, right in proof))
        report.append((row[0], leaf, subroot, root, digest, node, node == root))
    return report


def make_edge_case_rows() -> list[tuple]:
    """Build sources with edge-case sizes. The non-ASCII names sort differently in UTF-8 and UTF-16."""
    source_sizes = {
        None: 2,
        "": 1,
        "hot": 28,
        "a": 3,
        "b": 4,
        "s～": 9,
        "s\U0001f3b5": 1,
    }
    rows = [
        (
            7 * i % 31 - 5 + 100 * source_index,
            EDGE_CASE_TEXTS[i % len(EDGE_CASE_TEXTS)],
            "en",
            source,
            i,
        )
        for source_index, (source, size) in enumerate(source_sizes.items())
        for i in range(size)
    ]
    return (
        rows
        + [(None, None, None, None, None)] * 2
        + [(9, text, "de", "c", 1) for text in "xyx"]
    )


@pytest.mark.parametrize("arity", [2, 5])
def test_proofs_match_reference_merkle_tree(spark, arity):
    docs = add_extra_columns(
        table(spark, make_edge_case_rows(), DOCUMENTS.ddl),
        "leaf",
        "tree",
        "index",
        "digest",
    )
    proofs = Manifest.build(docs, arity=arity).proofs()
    actual = [(*row[:-1], [*map(tuple, row.proof)]) for row in proofs.collect()]
    expected = [
        (row[0], row[3], *rest)
        for row, *rest in reference_merkle_proofs(make_edge_case_rows(), arity)
    ]
    assert_same_rows(actual, expected)


def test_modified_rows_fail_verification_with_broadcast_disabled(
    spark, large_data_paths
):
    def modify_row(row):
        return (row[0], row[1] and row[1].replace("again", ""), *row[2:])

    docs = table(spark, make_edge_case_rows(), DOCUMENTS.ddl)
    report = build_verification_report(
        docs, docs.withColumn("text", replace("text", lit("again")))
    )
    assert_same_rows(
        collect_tuples(report), reference_report(make_edge_case_rows(), modify_row)
    )
    assert report.filter("NOT verified").count() == 2
    assert_no_python_udfs(report)


def test_single_document_manifest_uses_leaf_as_root_and_detects_missing_and_unlisted_rows(
    spark, output
):
    docs = documents(spark, ["only"])
    manifest = Manifest.build(docs).save(spark, output)
    (intact,), (missing,) = (
        manifest.verify(df).collect() for df in (docs, docs.limit(0))
    )
    assert intact.leaf == intact.subroot == intact.folded_root == manifest.root
    assert (intact.proof, intact.verified) == ([], True)
    assert (missing.folded_root, missing.verified) == (None, False)
    extended_docs = documents(spark, ["only", "smuggled in"])
    assert collect_tuples(manifest.unlisted(extended_docs).select("doc_id")) == [(1,)]


def test_replacing_sources_matches_full_rebuild_and_reports_changes(spark, output):
    def make_docs(rows):
        return add_extra_columns(
            table(spark, rows, DOCUMENTS.ddl), "key", "gain", "own"
        )

    def collect_proofs(manifest):
        return [
            (*row[:-1], [*map(tuple, row.proof)]) for row in manifest.proofs().collect()
        ]

    stable_rows = [(doc_id, "as it was", "en", "steady", 9) for doc_id in range(10, 15)]
    unchanged_row = (1, "same", "en", None, 4)
    moved_doc = (3, "moves", "en")
    old_rows = [
        unchanged_row,
        (2, "", "en", None, 0),
        (*moved_doc, "gone", 5),
        (4, "x", "en", "", 1),
    ]
    new_rows = [
        unchanged_row,
        unchanged_row,
        (2, None, "en", None, 0),
        (*moved_doc, "new", 5),
        (None, "y", "de", "z", 1),
    ]
    old_manifest = Manifest.build(make_docs(stable_rows + old_rows)).save(spark, output)
    new_manifest = old_manifest.with_sources(
        make_docs(new_rows), dropped=["gone", ""]
    ).save(spark, output)

    expected = [
        (row[0], row[3], *rest)
        for row, *rest in reference_merkle_proofs(stable_rows + new_rows)
    ]
    assert_same_rows(collect_proofs(new_manifest), expected)
    added = [(1, None, "added"), (3, "new", "added"), (None, "z", "added")]
    altered_or_removed = [
        (2, None, "altered"),
        (3, "gone", "removed"),
        (4, "", "removed"),
    ]
    assert_same_rows(
        collect_tuples(new_manifest.changes_since(old_manifest)),
        added + altered_or_removed,
    )
    assert new_manifest.changes_since(new_manifest).isEmpty()

    single_source = new_manifest.with_sources(make_docs([]), dropped=[None, "new", "z"])
    assert_same_rows(
        collect_proofs(single_source),
        [
            (row[0], row[3], *rest)
            for row, *rest in reference_merkle_proofs(stable_rows)
        ],
    )
