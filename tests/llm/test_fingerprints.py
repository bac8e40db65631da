"""Tests for fingerprints of original, edited and neighbouring texts, using a reference MinHash on Python integers."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, words
from tests.support import assert_rows
from treering.llm.block_naming import find_exact_duplicates
from treering.llm.minhash import MinHash
from treering.llm.neighbours import with_next_text
from treering.llm.queries import compare_fingerprints, with_comparison_context


def plain_signature(text: str) -> list[int]:
    word_hashes = [
        int.from_bytes(xxh3_64_digest(word.encode()), "little") for word in words(text)
    ]
    shingles = set()
    for start in range(max(len(word_hashes) - 5, 0) + 1):
        shingle_hash = 0
        for word_hash in word_hashes[start : start + 5]:
            shingle_hash = (shingle_hash * 0x9E3779B97F4A7C15 + word_hash) % 2**64
        shingles.add(shingle_hash >> 32)
    hash_params = zip(*np.random.PCG64(42).random_raw((2, 120)).tolist())
    return [
        min(((factor | 1) * shingle + offset) % 2**32 for shingle in shingles)
        for factor, offset in hash_params
    ]


def test_fingerprints_and_similarity_match_reference_minhash(spark):
    records = [
        (-9, None),
        (3, "😀É x"),
        (40, generate_text(1, 80)),
        (41, generate_text(1, 80) + " End"),
        (10**15, generate_text(2, 300)),
    ]
    docs = with_comparison_context(documents(spark, records)).withColumn(
        "edited_text", F.expr("left(text, 200)")
    )
    expected = []
    for index, (doc_id, text) in enumerate(records):
        text = text or ""
        neighbour_text = records[index - 1][1] or ""
        original_sig, edited_sig, neighbour_sig = map(
            plain_signature, (text, text[:200], neighbour_text)
        )
        fingerprints = [
            "".join(f"{value:08x}" for value in signature)
            for signature in (original_sig, edited_sig)
        ]
        similarities = [
            np.equal(original_sig, signature).mean().item()
            for signature in (edited_sig, neighbour_sig)
        ]
        digest = sha256(text[:200].encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(text),
                digest,
                *fingerprints,
                *similarities,
                40 if doc_id == 41 else doc_id,
            )
        )
    assert_rows(compare_fingerprints(docs), expected)


SPARSE_ID_ROWS = [
    (doc_id, f"text {doc_id}")
    for doc_id in [-(2**63), *random.Random(1).sample(range(2**62), 500), 2**63 - 1]
]


@pytest.mark.parametrize(
    "records",
    [
        SPARSE_ID_ROWS,
        EDGE_CASE_ROWS,
        SPARSE_ID_ROWS[:1],
        [(None, "a"), (None, "b")],
        [],
    ],
    ids=["sparse and shuffled", "odd", "single", "no ids", "empty"],
)
def test_with_next_text_adds_neighbour_text_and_annotations(spark, records):
    sorted_rows = sorted(
        ((row[0], row[1] or "") for row in records),
        key=lambda row: (row[0] is not None, row[0] or 0, row[1]),
    )
    marks_by_id = {row[0]: index for index, row in enumerate(records[::3])} | {77: 0}
    annotations_df = spark.createDataFrame(
        [*marks_by_id.items(), *((doc_id, 999) for doc_id in marks_by_id)],
        "doc_id long, mark int",
    )
    expected = [
        (doc_id, text, sorted_rows[index - 1][1], marks_by_id.get(doc_id))
        for index, (doc_id, text) in enumerate(sorted_rows)
    ]
    assert_rows(with_next_text(documents(spark, records), annotations_df), expected)


def test_preserves_columns_that_collide_with_internal_names(spark):
    docs = documents(spark, [(1, "a")]).withColumn("_signatures", F.lit("mine"))
    assert (
        MinHash().with_signatures(docs, {"signature": "text"}).first()["_signatures"]
        == "mine"
    )
    assert_rows(
        find_exact_duplicates(docs, carry=("name", "level")).select(
            "name", "level", "kept"
        ),
        [("extra", "extra", True)],
    )
