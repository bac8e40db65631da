"""Near-duplicate detection using SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints within Hamming distance k match exactly on some blocks of bits, so each fingerprint is assigned to one
*bucket* per combination of such blocks. Spark sorts the buckets by Gray rank and splits them into pages of bounded
size, and each page is indexed and searched by one task. A bucket that spans pages, regardless of its size, has one
*segment* per page. The bits shared within a segment form a top-level index node, and two segments are compared only if
their top-level nodes are close enough. The search has no false negatives.

Exact duplicates share a fingerprint, which is processed once. Tasks return spanning forests instead of all matching
pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from treering.functions.per_row import pages, with_row_udf_column
from treering.llm.arrays import union_components, find_run_starts
from treering.llm.corpus import (
    sanitize_utf8,
    row_key,
    select_rows_by_key,
    hash_shingles,
)
from treering.llm.gray_index import GrayIndex
from treering.operators.graphs.connected import connected_components
from treering.operators.joins import join_aggregated
from treering.schemas import LONG, build_schema
from treering.session import get_parallelism
from treering.shipping import ship_package
from treering.workspace import materialize, materialize_and_count

FINGERPRINT_BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
PAGE_ROWS = 32768
# Number of shingle hashes whose bits are unpacked and counted at a time.
SHINGLE_BATCH_SIZE = 32768
# Target bucket size, subject to a cap on the number of hash tables (each holds a copy of every fingerprint).
BUCKET_ROWS = 1024
MAX_HASH_TABLES = 64

_LINKS_SCHEMA = build_schema(("source target", LONG))
_SEGMENTS_SCHEMA = build_schema(
    ("table bucket segment mask pattern", LONG), ("members", ArrayType(LONG))
)
_PAGE_RESULT_SCHEMA = StructType([*_LINKS_SCHEMA, *_SEGMENTS_SCHEMA])


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's fingerprint as a signed integer. A bit is set if more than half of the shingle hashes set it.

    A text with fewer than ``shingle_words`` words is treated as one shingle. A text with no words has fingerprint zero.
    """
    hashes = hash_shingles(text, shingle_words).astype(">u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, dtype=np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bit_counts += (
            np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(0, np.uint16)
        )
    return int.from_bytes(np.packbits(bit_counts > len(hashes) // 2), signed=True)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    page_rows: int = PAGE_ROWS,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns ``doc_id``, ``fingerprint``, ``component_id`` (the group's smallest id, null only if all ids are null) and
    ``keeper`` (the row key of the document with that id, with ties broken by text digest). Null texts and texts with no
    words have fingerprint zero and are linked like any other. Long texts are not truncated. Every input row, including
    duplicates, produces one output row. Other columns are ignored.
    """
    fingerprint_fn = partial(simhash, shingle_words=shingle_words)
    keyed_docs = docs.select(row_key().alias("key"), "text")
    fingerprints = materialize(
        with_row_udf_column(
            keyed_docs, "fingerprint", fingerprint_fn, LONG, sanitize_utf8()
        ).drop("text")
    )
    components = connected_components(
        link_similar_fingerprints(
            fingerprints.select("fingerprint"), max_distance, page_rows
        )
    )
    members = fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    ).withColumn("component", F.coalesce("component", "fingerprint"))
    representatives = members.groupBy("component").agg(
        F.expr("min(struct(key.doc_id IS NULL, key)).key AS keeper")
    )
    return join_aggregated(members, representatives, ["component"]).selectExpr(
        "key.doc_id", "fingerprint", "keeper.doc_id AS component_id", "keeper"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_near_duplicates` group, preserving all columns."""
    groups = find_near_duplicates(docs, shingle_words, max_distance)
    return select_rows_by_key(
        docs,
        groups.where("doc_id <=> component_id").selectExpr("keeper AS key").distinct(),
    )


def link_similar_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    page_rows: int = PAGE_ROWS,
) -> DataFrame:
    """Return ``source``-``target`` edges with the same connected components as all pairs within ``max_distance``."""
    spark = fingerprints.sparkSession
    ship_package(spark)
    ranked, num_fingerprints = materialize_and_count(
        _with_gray_rank(fingerprints.distinct())
    )
    buckets = F.array(
        *[
            F.col("fingerprint").bitwiseAND(mask)
            for mask in build_bucket_masks(num_fingerprints, max_distance)
        ]
    )
    sort_cols = ["table", "bucket", "gray_rank"]
    page_results = materialize(
        ranked.select(
            F.posexplode(buckets).alias("table", "bucket"), "gray_rank", "fingerprint"
        )
        .repartitionByRange(get_parallelism(spark), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(
            partial(_search_pages, radius=max_distance, page_rows=page_rows),
            _PAGE_RESULT_SCHEMA,
        )
    )
    segment_pairs = _find_candidate_segment_pairs(
        page_results.where("members IS NOT NULL"), max_distance
    )
    cross_page_edges = segment_pairs.mapInArrow(
        partial(_search_segments, radius=max_distance), _LINKS_SCHEMA
    )
    return (
        page_results.where("source IS NOT NULL")
        .select(*_LINKS_SCHEMA.names)
        .unionByName(cross_page_edges)
    )


def build_bucket_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Build signed bit masks such that any two fingerprints within ``max_distance`` match under at least one mask.

    More fingerprints require longer masks, and therefore more masks. This affects only the cost, not the edges found.
    """
    masks: list[int] = []
    for num_matching_blocks in count(1):
        bit_ranges = np.array_split(
            range(FINGERPRINT_BITS), num_matching_blocks + max_distance
        )
        block_masks = [
            sum(1 << bit for bit in bit_range.tolist()) for bit_range in bit_ranges
        ]
        next_masks = [
            sum(combination)
            for combination in combinations(block_masks, num_matching_blocks)
        ]
        if masks and (
            num_fingerprints >> masks[-1].bit_count() <= BUCKET_ROWS
            or len(next_masks) > MAX_HASH_TABLES
        ):
            return np.array(masks, dtype=np.uint64).view(np.int64).tolist()
        masks = next_masks


def _with_gray_rank(fingerprints: DataFrame) -> DataFrame:
    """Add each fingerprint's rank in the reflected Gray code. The code is cyclic, so signed ordering is safe."""
    ranked = fingerprints.withColumn("gray_rank", F.col("fingerprint"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "gray_rank", F.expr(f"gray_rank ^ shiftrightunsigned(gray_rank, {shift})")
        )
    return ranked


def _find_candidate_segment_pairs(segments: DataFrame, radius: int) -> DataFrame:
    """Return ``members`` and ``others`` for same-bucket segment pairs whose shared bits are within ``radius``."""
    summaries = segments.select("table", "bucket", "segment", "mask", "pattern")
    distance_expr = "bit_count((pattern ^ other_pattern) & mask & other_mask)"
    pairs = summaries.join(
        summaries.toDF("table", "bucket", "other", "other_mask", "other_pattern"),
        ["table", "bucket"],
    )
    members = segments.select("table", "segment", "members")
    return (
        pairs.where(f"segment < other AND {distance_expr} <= {radius}")
        .join(members, ["table", "segment"])
        .repartition(get_parallelism(segments.sparkSession), "table", "other")
        .join(members.toDF("table", "other", "others"), ["table", "other"])
        .select("members", "others")
    )


def _search_pages(
    batches: Iterable[pa.RecordBatch], radius: int, page_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield the edges within each page and the segments of its first and last buckets, which may span other pages."""
    schema = to_arrow_schema(_PAGE_RESULT_SCHEMA)
    for page in pages(batches, page_rows):
        tables, buckets, signed = (
            page[name].to_numpy() for name in ("table", "bucket", "fingerprint")
        )
        bounds = np.append(find_run_starts(tables, buckets), len(signed))
        groups = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        unsigned = signed.view(np.uint64)
        positions = np.arange(len(signed))
        edges = _build_spanning_forest(
            signed,
            GrayIndex(unsigned, groups).search(unsigned, groups, positions, radius),
        )
        yield pa.record_batch(
            edges
            | {name: pa.nulls(len(edges["source"])) for name in _SEGMENTS_SCHEMA.names},
            schema,
        )
        boundary_ranges = {tuple(bounds[:2]), tuple(bounds[-2:])}
        segments = [
            {
                "table": tables[start],
                "bucket": buckets[start],
                **_summarize_segment(signed[start:end]),
            }
            for start, end in boundary_ranges
        ]
        yield pa.RecordBatch.from_pylist(segments, schema)


def _summarize_segment(members: np.ndarray) -> dict:
    """Build a segment record, identified by its first fingerprint, with the bits shared by all its members."""
    ones = np.bitwise_and.reduce(members)
    zeros = np.bitwise_and.reduce(~members)
    return {
        "segment": members[0],
        "mask": ones | zeros,
        "pattern": ones,
        "members": members,
    }


def _search_segments(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield the edges between the two segments in each row."""
    schema = to_arrow_schema(_LINKS_SCHEMA)
    for batch in batches:
        for row in zip(batch["members"], batch["others"]):
            queries, indexed = (
                segment.values.to_numpy().view(np.uint64) for segment in row
            )
            index = GrayIndex(indexed, np.zeros(len(indexed), dtype=int))
            matches = index.search(
                queries,
                np.zeros(len(queries), dtype=int),
                np.full(len(queries), -1),
                radius,
            )
            offset_matches = ((query, len(queries) + leaf) for query, leaf in matches)
            yield pa.record_batch(
                _build_spanning_forest(
                    np.concatenate([queries, indexed]).view(np.int64), offset_matches
                ),
                schema,
            )


def _build_spanning_forest(
    fingerprints: np.ndarray, matches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> dict:
    """Reduce matched index pairs to a spanning forest, preserving connectivity with fewer edges than fingerprints."""
    labels = np.arange(len(fingerprints))
    for left, right in matches:
        union_components(labels, left, right)
    component_min = fingerprints.copy()
    np.minimum.at(component_min, labels, fingerprints)
    is_non_root = component_min[labels] != fingerprints
    return {
        "source": fingerprints[is_non_root],
        "target": component_min[labels][is_non_root],
    }
