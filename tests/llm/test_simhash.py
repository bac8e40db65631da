"""Test SimHash fingerprints, the Gray-order index and near-duplicate grouping."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    edited,
    generate_text,
    read_rows,
    shingles,
    brute_force_component_ids,
    write_corpus,
)
from tests.support import assert_rows, rows
from treering.llm.gray_index import GrayIndex
from treering.llm.queries import simhash_groups
from treering.llm.simhash import (
    build_bucket_masks,
    link_similar_fingerprints,
    drop_near_duplicates,
)

ALL_BITS = 2**64 - 1


def reference_simhash(text: str | None) -> int:
    hashes = [
        xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles(text, 4)
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def generate_clustered_fingerprints(
    seed: int, cluster_count: int, size: int, max_bit_flips: int
) -> list[int]:
    """Generate distinct fingerprints by flipping bits of random cluster centres."""
    rng = random.Random(seed)
    centres = rng.choices([rng.getrandbits(64) for _ in range(cluster_count)], k=size)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, max_bit_flips)))
        for _ in centres
    ]
    return sorted({centre ^ mask for centre, mask in zip(centres, flip_masks)})


@pytest.mark.parametrize("corpus", ["sample", "odd", "empty"])
def test_simhash_groups_query_matches_brute_force(spark, small_lake, tmp_path, corpus):
    variants = [
        (100 + index, edited(generate_text(9, 300), index, 2), "a")
        for index in range(30)
    ]
    records = {
        "sample": read_rows(small_lake),
        "odd": EDGE_CASE_ROWS + variants,
        "empty": [],
    }[corpus]
    ids = [row[0] for row in records]
    fingerprints = [reference_simhash(row[1]) for row in records]
    component_ids = brute_force_component_ids(
        ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4
    )
    groups_df = simhash_groups(spark, write_corpus(tmp_path, records))
    assert groups_df.columns == ["doc_id", "fingerprint", "component_id"]
    assert_rows(
        groups_df, zip(ids, (f"{value:016x}" for value in fingerprints), component_ids)
    )


@settings(deadline=None, database=None, max_examples=30)
@given(st.integers(0, 1000), st.integers(1, 200), st.integers(1, 4), st.integers(0, 6))
def test_gray_index_finds_exactly_the_pairs_within_radius_per_group(
    seed, size, group_count, radius
):
    fingerprints = generate_clustered_fingerprints(seed, 3, size, 4)
    groups = np.unique(
        np.arange(len(fingerprints)) * group_count // len(fingerprints),
        return_inverse=True,
    )[1]
    array = np.array(fingerprints, dtype=np.uint64)
    indices = np.arange(len(fingerprints))
    pairs = [
        pair
        for batch in GrayIndex(array, groups).search(array, groups, indices, radius)
        for pair in zip(*batch)
    ]
    assert sorted(pairs) == [
        (i, j)
        for i, j in combinations(indices, 2)
        if groups[i] == groups[j]
        and (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


def test_gray_index_stores_shared_bits_only_in_parent_node():
    leaves, root = GrayIndex(
        np.array([0b1100, 0b1101, 0b1111], dtype=np.uint64), np.zeros(3, dtype=int)
    ).levels
    assert root.mask.tolist() == [ALL_BITS ^ 0b11] and root.pattern.tolist() == [0b1100]
    assert leaves.mask.tolist() == [0b11] * 3


@pytest.mark.parametrize("total", [0, 10**8, 10**11, 10**18])
def test_similar_fingerprints_share_a_bucket_at_every_scale(total):
    masks = build_bucket_masks(total, 4)
    rng = random.Random(total)
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & differing_bits == 0 for mask in masks)


def test_multi_page_buckets_preserve_connected_components(spark):
    hashes = (
        np.array(generate_clustered_fingerprints(1, 2, 700, 5), dtype=np.uint64)
        .view(np.int64)
        .tolist()
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in hashes], "fingerprint long"
    )
    edges = {
        frozenset(edge)
        for edge in rows(link_similar_fingerprints(fingerprints_df, 4, page_rows=16))
    }
    expected = brute_force_component_ids(
        hashes, lambda i, j: ((hashes[i] ^ hashes[j]) & ALL_BITS).bit_count() <= 4
    )
    assert (
        brute_force_component_ids(
            hashes, lambda i, j: frozenset([hashes[i], hashes[j]]) in edges
        )
        == expected
    )
    assert 10 < len(set(expected)) < len(hashes) - 100


def test_drop_near_duplicates_keeps_one_complete_row_per_group(spark):
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (11, generate_text(6, 30_000).upper().replace("É", "é") + " more", "b"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and set(
        rows(deduplicated_df)
    ) <= set(rows(docs_df))
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in [1, None, 4, 5, 5, -6, 7, 8, 9, 10]],
    )
