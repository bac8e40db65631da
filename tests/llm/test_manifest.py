"""Tests for the Merkle manifest against reference trees built level by level in memory."""

from __future__ import annotations

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import assert_rows, rows
from treering.llm.corpus import read_documents
from treering.llm.hash_trees import TreeShape
from treering.llm.manifest import (
    DEFAULT_FIELDS,
    Manifest,
    build_manifest,
    compute_root_from_proof,
)
from treering.llm.queries import verify_copy_against_manifest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(record: dict) -> str:
    values = [record[field] for field in DEFAULT_FIELDS]
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def reference_merkle_tree(
    leaves: list[str], fanout: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's inclusion proof, given as left and right siblings per level."""
    level, proofs, leaves_per_node = leaves, [[] for _ in leaves], 1
    while len(level) > 1:
        for leaf_index, proof in enumerate(proofs):
            node_index = leaf_index // leaves_per_node
            start = node_index - node_index % fanout
            proof.append(
                (
                    "".join(level[start:node_index]),
                    "".join(level[node_index + 1 : start + fanout]),
                )
            )
        level, leaves_per_node = [
            digest(*level[start : start + fanout])
            for start in range(0, len(level), fanout)
        ], leaves_per_node * fanout
    return level[0], proofs


def reference_manifest(records: list[dict], fanout: int = 16) -> list[tuple]:
    """Return a (record, leaf, subroot, root, proof) tuple for each record."""

    def sort_key(record: dict) -> tuple:
        source = record["source"]
        doc_id = record["doc_id"]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id or 0,
            plain_leaf(record),
        )

    source_groups = [
        list(group)
        for _, group in groupby(
            sorted(records, key=sort_key), lambda record: record["source"]
        )
    ]
    trees = [
        reference_merkle_tree(list(map(plain_leaf, group)), fanout)
        for group in source_groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fanout
    )
    return [
        (record, plain_leaf(record), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            source_groups, trees, subroot_proofs
        )
        for record, proof in zip(group, proofs)
    ]


def make_source_records(*sizes: int) -> list[tuple]:
    return [
        (7 * row - 50, f"Text {row}", f"s{source_index}")
        for source_index, size in enumerate(sizes)
        for row in range(size)
    ]


@pytest.mark.parametrize(
    ("records", "shape"),
    [
        (
            [*EDGE_CASE_ROWS, (11, "x", ""), (12, "x", "\uffff"), (13, "x", "😀")],
            TreeShape(),
        ),
        (
            make_source_records(1, 2, 15, 16, 17, 255, 256, 257, 4097, *[1] * 8),
            TreeShape(),
        ),
        (
            make_source_records(*range(1, 12), 28, 82),
            TreeShape(fanout=3, storey_levels=3),
        ),
        (make_source_records(5), TreeShape(fanout=2, storey_levels=1)),
        (make_source_records(1), TreeShape()),
    ],
    ids=["odd rows", "full and ragged runs", "tall tiles", "one source", "one row"],
)
def test_proofs_match_reference_trees(spark, records, shape):
    docs = documents(spark, records)
    expected = reference_manifest(
        docs.select(*DEFAULT_FIELDS).toArrow().to_pylist(), shape.fanout
    )
    proofs = build_manifest(docs.repartition(5), shape=shape).proofs()
    assert_rows(
        proofs.select(
            "doc_id",
            "source",
            "leaf",
            "subroot",
            "root",
            compute_root_from_proof("leaf"),
            "proof",
        ),
        [
            (
                row["doc_id"],
                row["source"],
                leaf,
                subroot,
                root,
                root,
                [{"left": left, "right": right} for left, right in proof],
            )
            for row, leaf, subroot, root, proof in expected
        ],
    )


def test_saved_manifest_detects_changed_missing_and_added_rows(spark, tmp_path):
    build_manifest(documents(spark, EDGE_CASE_ROWS)).save(str(tmp_path / "manifest"))
    manifest = Manifest.load(spark, str(tmp_path / "manifest"))
    # Replace the null text with an empty string, delete id 2, update one of the two rows with id 5, and insert id 99.
    modified_docs = documents(
        spark,
        [
            (1, "", "a"),
            *EDGE_CASE_ROWS[2:8],
            (5, "other", "a"),
            *EDGE_CASE_ROWS[9:],
            (99, "new", "b"),
        ],
    )
    results = rows(
        manifest.verify(modified_docs).select(
            "doc_id", "verified", F.isnull("folded_root")
        )
    )
    assert len(results) == len(EDGE_CASE_ROWS)
    assert [row for row in results if not row[1]] == [
        (1, False, False),
        (2, False, True),
        (5, False, False),
    ]
    assert_rows(
        manifest.foreign_rows(modified_docs).select("doc_id"), [(1,), (5,), (99,)]
    )
    assert_rows(
        manifest.subroots().select("source"), {row[2:] for row in EDGE_CASE_ROWS}
    )


def test_corpus_verification_returns_digest_of_each_proof(spark, small_lake):
    docs = read_documents(spark, small_lake)
    expected = [
        (row["doc_id"], leaf, subroot, root, digest(*map("".join, proof)), root, True)
        for row, leaf, subroot, root, proof in reference_manifest(
            docs.toArrow().to_pylist()
        )
    ]
    assert_rows(verify_copy_against_manifest(docs, docs), expected)


def test_empty_table_has_no_root_or_proofs(spark):
    manifest = build_manifest(documents(spark, []))
    assert (
        manifest.root is None
        and manifest.verify(documents(spark, EDGE_CASE_ROWS[:2])).count() == 0
    )
