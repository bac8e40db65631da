"""Test Ball k-means product quantization against brute-force k-means over all subvector-centroid pairs."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256
from math import floor, inf, isfinite, nan

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import CONFLICTING_COLUMN_NAMES
from tests.support import assert_rows, read_records, rows
from treering.llm.ball_kmeans import CodebookGeometry
from treering.llm.queries import vector_codes
from treering.llm.vector_codes import QuantizationSettings, compress_vectors

SMALL_SETTINGS = QuantizationSettings(parts=2, entries=3, rounds=2)


def reference_vector_codes(
    records: list[tuple], config: QuantizationSettings
) -> tuple[list, list[tuple]]:
    """Return the codebooks and each valid record with its code and quantization error."""
    valid_rows = [
        row
        for row in records
        if row[1] is not None and all(x is not None and isfinite(x) for x in row[1])
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    subvector_dim = -(-max(len(row[1]) for row in valid_rows) // config.parts)
    padded = [
        [floor(config.scale * x) for x in row[1]] + [0] * subvector_dim * config.parts
        for row in valid_rows
    ]
    codebooks, assignments = [], []
    for subspace in range(config.parts):
        subvectors = [
            vector[subspace * subvector_dim : (subspace + 1) * subvector_dim]
            for vector in padded
        ]
        codebook = subvectors[: config.entries]
        for iteration in range(config.rounds + 1):
            nearest = [
                min(
                    (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), i)
                    for i, centroid in enumerate(codebook)
                )
                for subvector in subvectors
            ]
            for i in range(len(codebook) if iteration < config.rounds else 0):
                if members := [
                    subvector
                    for subvector, (_, cluster_id) in zip(subvectors, nearest)
                    if cluster_id == i
                ]:
                    codebook[i] = [
                        sum(values) // len(members) for values in zip(*members)
                    ]
        codebooks.append(codebook)
        assignments.append(nearest)
    return codebooks, [
        (
            row,
            bytes(i for _, i in row_assignments),
            sum(distance for distance, _ in row_assignments),
        )
        for row, row_assignments in zip(valid_rows, zip(*assignments))
    ]


def create_vectors_df(spark, records: list[tuple]):
    extra_cols = dict.fromkeys(
        [*CONFLICTING_COLUMN_NAMES, "vector", "code", "error", "totals"], F.lit("extra")
    )
    return (
        spark.createDataFrame(records, "vec_id long, embedding array<double>")
        .coalesce(3)
        .withColumns(extra_cols)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 9),
    st.integers(1, 3),
    st.sampled_from([2, 5, 1000]),
)
def test_reassign_finds_nearest_centroid_including_ties(
    seed, centroid_count, dim, spread
):
    rng = np.random.default_rng(seed)
    codebooks, subvectors = (
        rng.integers(-spread, spread, (*shape, dim))
        for shape in [(2, centroid_count), (40, 2)]
    )
    actual = CodebookGeometry(codebooks).reassign(
        subvectors, rng.integers(0, centroid_count, (40, 2))
    )
    distances = ((subvectors[:, :, None] - codebooks) ** 2).sum(axis=3)
    assert (actual.codes == distances.argmin(axis=2)).all() and (
        actual.distances == distances.min(axis=2)
    ).all()


def test_reassign_skips_stable_region_and_compares_only_annulus_neighbours():
    geometry = CodebookGeometry(np.array([[[0], [10], [-30], [1000]]]))
    initial_codes = np.zeros((1, 1), dtype=int)
    results = [
        geometry.reassign(np.array([[[value]]]), initial_codes)
        for value in (4, 5, 6, -14, -16, 600)
    ]
    expected = [(0, 0), (0, 1), (1, 1), (0, 1), (2, 2), (3, 3)]
    assert [(result.codes.item(), result.comparisons) for result in results] == expected


def test_vector_codes_query_matches_reference_kmeans(spark, lake):
    records = [tuple(record.values()) for record in read_records(lake, "embeddings")]
    codebooks, encoded_rows = reference_vector_codes(records, QuantizationSettings())
    digest = sha256(
        ",".join(
            str(x) for codebook in codebooks for centroid in codebook for x in centroid
        ).encode()
    ).hexdigest()
    error_by_label = Counter()
    for row, _, error in encoded_rows:
        error_by_label[row[2]] += error
    expected = [
        (row[0], code.hex(), error, error_by_label[row[2]], digest)
        for row, code, error in encoded_rows
    ]
    assert_rows(vector_codes(spark, lake), expected)


def _make_edge_case_vectors() -> list[tuple]:
    rng = random.Random(3)
    invalid_rows = [
        (-5, None),
        (-4, [1.0, None]),
        (-3, [nan]),
        (-2, [0.0, inf]),
        (-1, [-inf]),
    ]
    tied_rows = [
        (0, [0.5, 0.5, 0.0]),
        (0, [0.5, 0.5, 0.0]),
        (0, [-1e-9]),
        (None, []),
        (None, [0.25] * 5),
    ]
    return (
        invalid_rows
        + tied_rows
        + [(n, [rng.choice([-0.5, 0.0, 0.5]) for _ in range(4)]) for n in range(1, 60)]
    )


@pytest.mark.parametrize(
    "records",
    [
        _make_edge_case_vectors(),
        [(1, [0.1, -0.2]), (2, [0.3, 0.4])],
        [(n, [(-9.0) ** n, 1e5 * n]) for n in range(12)],
        [(1, []), (2, [])],
    ],
    ids=["odd rows", "fewer rows than entries", "huge components", "no components"],
)
def test_edge_case_vectors_match_reference_kmeans(spark, records):
    expected_codebooks, expected = reference_vector_codes(records, SMALL_SETTINGS)
    codebooks, encoded_df = compress_vectors(
        create_vectors_df(spark, records), SMALL_SETTINGS, carry=["row", "code"]
    )
    assert codebooks.entries.tolist() == expected_codebooks
    assert_rows(
        encoded_df,
        [
            (row[0], "extra", code, error if error < 2**63 else None)
            for row, code, error in expected
        ],
    )


def test_round_trip_is_lossless_with_enough_centroids(spark):
    records = [(n, [n % 3 / 4, -1.0, n % 2 / 8, 2.0]) for n in range(30)]
    codebooks, encoded_df = compress_vectors(
        create_vectors_df(spark, records), SMALL_SETTINGS
    )
    assert_rows(
        codebooks.decode(encoded_df).select("vec_id", "decoded", "error"),
        [(*row, 0) for row in records],
    )


@pytest.mark.parametrize("records", [[], [(1, None)]], ids=["empty", "nothing usable"])
def test_returns_empty_result_without_valid_vectors(spark, records):
    codebooks, encoded_df = compress_vectors(create_vectors_df(spark, records))
    assert codebooks.entries.size == 0 and rows(encoded_df) == []
