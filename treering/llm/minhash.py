"""MinHash signatures and near-duplicate clustering using LSH banding and exact Jaccard verification.

A signature holds the minimum of each of many universal hash functions over the word shingles of a text. Two texts are
a candidate pair if their signatures match in a whole band, and are linked if the Jaccard similarity of their shingle
sets meets the threshold. With 20 bands of 6 values, a pair at 0.8 is a candidate 99.8 % of the time, and a pair at
0.85 more than 99.99 %.

Candidate pairs are never materialized. Spark joins each band bucket to its *leader*, the member with the most band
collisions, and all texts with the same leader are verified together, skipping pairs that are already connected.

A group that is too large for one task is partitioned into tiles. Near duplicates of the leader connect to it within
their tile and need no further comparison with each other. Texts that only share boilerplate are pruned, as too many of
their shingles are unique in the group to meet the threshold. Only the rest are compared across tiles, so no link is
lost.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache, lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType
from xxhash import xxh3_64_digest

from treering.functions.per_row import unique_column_name, with_row_udf_column
from treering.llm.arrays import union_components, concat_ranges, find_run_starts
from treering.llm.corpus import text_or_empty
from treering.operators.bloom import BloomFilter
from treering.operators.graphs.connected import connected_components
from treering.operators.joins import join_aggregated
from treering.schemas import BINARY, BOOLEAN, LONG, build_schema
from treering.sources.published import empty_dataframe
from treering.workspace import materialize, materialize_and_count, scratch_scope

VALUE_BYTES = 4
# Number of shingles passed through all hash functions in one batch.
SHINGLE_BATCH_SIZE = 256
# Approximate size of a tile. Each text also adds a fixed overhead, which bounds the number of texts per tile.
TILE_BYTES = 4 * 2**20
TEXT_OVERHEAD_BYTES = 4096

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_VERIFICATION_SCHEMA = build_schema(
    ("leader source target bytes size", LONG),
    ("with_leader", BOOLEAN),
    ("novel", ArrayType(LONG)),
)


@dataclass(frozen=True)
class MinHash:
    """A family of ``bands * band_values`` hash functions over shingles of ``shingle_words`` words."""

    shingle_words: int = 5
    bands: int = 20
    band_values: int = 6
    seed: int = 42

    def shingles(self, text: bytes) -> np.ndarray:
        """Return a polynomial hash of each shingle's word hashes. A text with too few words yields one shingle."""
        word_hashes = np.frombuffer(
            b"".join(map(xxh3_64_digest, text.lower().split())), dtype="<u8"
        )
        hashes = np.zeros(
            max(len(word_hashes) - self.shingle_words, 0) + 1, dtype=np.uint64
        )
        for offset in range(min(self.shingle_words, len(word_hashes))):
            hashes = (
                hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + len(hashes)]
            )
        return hashes

    def with_signatures(self, df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
        """Add or replace binary signature columns. ``columns`` maps each output name to its input text column."""
        texts = map(_to_utf8_bytes, columns.values())
        temp_column = unique_column_name(df, "_signatures")
        signatures = with_row_udf_column(
            df, temp_column, partial(_signatures, self), ArrayType(BINARY), *texts
        )
        return signatures.withColumns(
            {name: F.col(temp_column)[i] for i, name in enumerate(columns)}
        ).drop(temp_column)

    def likeness(self, left: str, right: str) -> Column:
        """Estimate Jaccard similarity as the fraction of matching values in two signature columns."""
        num_hashes = self.bands * self.band_values
        starts = F.sequence(
            F.lit(1), F.lit(num_hashes * VALUE_BYTES), F.lit(VALUE_BYTES)
        )
        matches = F.filter(
            starts,
            lambda i: F.substring(left, i, VALUE_BYTES)
            == F.substring(right, i, VALUE_BYTES),
        )
        return F.size(matches) / num_hashes

    def band_keys(self, signature: str) -> Column:
        """Return one hash for each band of a signature column."""
        width = self.band_values * VALUE_BYTES
        bands = [
            F.substring(signature, band * width + 1, width)
            for band in range(self.bands)
        ]
        return F.array(*[F.xxhash64(F.lit(i), band) for i, band in enumerate(bands)])


def content_keys() -> list[Column]:
    """Return the ``digest`` and length in ``bytes`` of a row's text, which are stored alongside its signature."""
    return [
        F.unhex(F.sha2(_to_utf8_bytes("text"), 256)).alias("digest"),
        F.length(_to_utf8_bytes("text")).alias("bytes"),
    ]


def compute_signatures(docs: DataFrame, family: MinHash = MinHash()) -> DataFrame:
    """Return each ``doc_id`` with its :func:`content_keys` and the ``signature`` of its full, ASCII-lowercased text.

    Rows are hashed independently, so identical texts and duplicate rows get identical signatures, and empty input
    returns no rows. Null and empty texts get the signature of a text with no words. Other columns are ignored.
    """
    return family.with_signatures(
        docs.select("doc_id", *content_keys(), "text"), {"signature": "text"}
    ).drop("text")


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    family: MinHash = MinHash(),
    tile_bytes: int = TILE_BYTES,
    stored_signatures: DataFrame | None = None,
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id``, the smallest id in its connected component.

    ``class_id`` is null only if every id in the component is. Identical texts are linked, as are duplicate rows and all
    texts that are null or have no words. The threshold is inclusive, and long texts are not truncated. Other columns
    are ignored, and empty input returns no rows. Pass the output of :func:`compute_signatures` as
    ``stored_signatures`` to avoid recomputing it.
    """
    with scratch_scope() as retained:
        hashes = (
            compute_signatures(docs, family)
            if stored_signatures is None
            else stored_signatures
        )
        hashes = materialize(
            hashes.select(
                "doc_id",
                "digest",
                "bytes",
                family.band_keys("signature").alias("bands"),
            )
        )
        texts = materialize(
            hashes.drop("doc_id")
            .distinct()
            .withColumn("node", F.monotonically_increasing_id())
        )
        contents = docs.select(content_keys()[0], _to_utf8_bytes("text").alias("text"))
        verify = partial(
            _verify_cells,
            contents=contents,
            texts=texts,
            family=family,
            threshold=threshold,
        )
        intra_edges = verify(
            _build_intra_tile_cells(_group_by_band_leader(texts), tile_bytes)
        )
        tiled = intra_edges.filter(
            "novel IS NOT NULL AND source != leader"
        ).withColumnRenamed("source", "node")
        cross_edges = verify(
            _build_cross_tile_cells(
                _prune_unmatchable_members(tiled, threshold, tile_bytes), tile_bytes
            )
        )
        components = connected_components(
            intra_edges.unionByName(cross_edges).select("source", "target")
        )

        labels = texts.join(components, "node", "left").selectExpr(
            "digest", "coalesce(component, node) AS component"
        )
        retained.append(
            labelled := materialize(
                hashes.select("doc_id", "digest").join(labels, "digest").drop("digest")
            )
        )
    class_ids = labelled.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return join_aggregated(labelled, class_ids, ["component"]).drop("component")


def _to_utf8_bytes(column: str) -> Column:
    return text_or_empty(column).cast("binary")


@cache
def _hash_coefficients(family: MinHash) -> np.ndarray:
    """Return the column vectors a and b of the hash functions ``a * x + b`` modulo 2^32.

    With a odd, each is a permutation, and their leading bits are universal hashes (Dietzfelbinger et al., 1997).
    """
    multipliers, offsets = np.random.PCG64(family.seed).random_raw(
        (2, family.bands * family.band_values, 1)
    )
    return np.array([multipliers | 1, offsets]).astype(np.uint32)


@lru_cache(maxsize=4)
def signature(family: MinHash, text: bytes) -> bytes:
    """Compute a text's signature. Recent results are cached because adjacent rows and columns often repeat a text."""
    multipliers, offsets = _hash_coefficients(family)
    shingles = (family.shingles(text) >> 32).astype(np.uint32)
    min_hashes = np.full(len(multipliers), 2**32 - 1, dtype=np.uint32)
    for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
        hashes = multipliers * shingles[start : start + SHINGLE_BATCH_SIZE]
        hashes += offsets
        np.minimum(min_hashes, hashes.min(axis=1), out=min_hashes)
    return min_hashes.astype(">u4").tobytes()


def _signatures(family: MinHash, *texts: bytes) -> list[bytes]:
    return [signature(family, text) for text in texts]


def _group_by_band_leader(texts: DataFrame) -> DataFrame:
    """Pair each ``node`` and its ``bytes`` with the ``leader`` of every band it shares with another text."""
    node_bands = texts.select("node", "bytes", F.explode("bands").alias("band"))
    shared_bands, count = materialize_and_count(
        node_bands.groupBy("band").count().filter("count > 1")
    )
    collisions = (
        BloomFilter(shared_bands, ["band"], count)
        .candidates(node_bands)
        .join(shared_bands, "band")
    )
    scored = materialize(
        collisions.withColumn(
            "company", F.sum("count").over(Window.partitionBy("node"))
        )
    )
    leaders = scored.groupBy("band").agg(
        F.expr("max(struct(company, node)).node AS leader")
    )
    return (
        join_aggregated(scored, leaders, ["band"])
        .select("leader", "node", "bytes")
        .distinct()
    )


def _count_tiles(tile_bytes: int, condition: str = "true") -> Column:
    """Return the number of tiles needed for the texts that match ``condition``."""
    return F.ceil(
        F.expr(f"sum(bytes + {TEXT_OVERHEAD_BYTES}) FILTER (WHERE {condition})")
        / tile_bytes
    )


def _build_intra_tile_cells(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Build one verification cell per tile, replicating the leader to every cell of its group."""
    tile_counts = members.groupBy("leader").agg(
        F.least(_count_tiles(tile_bytes), F.count("*") - 1).alias("tiles")
    )
    cells = "explode(if(node = leader, sequence(0L, tiles - 1), array(pmod(xxhash64(node), tiles)))) AS cell"
    return join_aggregated(members, tile_counts, ["leader"]).selectExpr(
        "leader",
        "node",
        cells,
        "0L AS visitors",
        "true AS probe",
        "true AS host",
        "tiles > 1 AS unsettled",
    )


def _prune_unmatchable_members(
    members: DataFrame, threshold: float, tile_bytes: int
) -> DataFrame:
    """Drop members that cannot meet the threshold, in groups where those not connected to the leader exceed one tile.

    A text's similarity to any other in its group is at most the fraction of its shingles that occur in the others.
    """
    unmatched_tiles = members.groupBy("leader").agg(
        _count_tiles(tile_bytes, "NOT with_leader").alias("tiles")
    )
    unmatchable = (
        join_aggregated(
            members, unmatched_tiles.filter("tiles > 1"), ["leader"], "left_semi"
        )
        .select("leader", "node", "size", F.explode("novel").alias("shingle"))
        .groupBy("leader", "shingle")
        .agg(
            F.count("*").alias("holders"),
            F.min("node").alias("node"),
            F.min("size").alias("size"),
        )
        .filter("holders = 1")
        .groupBy("leader", "node", "size")
        .count()
        .filter(F.expr("(size - count) / size") < threshold)
    )
    return materialize(
        members.drop("novel").join(unmatchable, ["leader", "node"], "left_anti")
    )


def _build_cross_tile_cells(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Build cells that compare members not connected to their leader against every tile, in tile-sized batches."""
    tile_counts = members.groupBy("leader").agg(
        _count_tiles(tile_bytes).alias("tiles"),
        _count_tiles(tile_bytes, "NOT with_leader").alias("parties"),
    )
    with_counts = join_aggregated(
        members, tile_counts.filter("parties > 0"), ["leader"]
    )
    probe_side = with_counts.filter("NOT with_leader").selectExpr(
        "leader",
        "node",
        "explode(sequence(0L, tiles - 1)) AS cell",
        "pmod(xxhash64(node), parties) AS visitors",
    )
    build_side = with_counts.selectExpr(
        "leader",
        "node",
        "pmod(xxhash64(node), tiles) AS cell",
        "explode(sequence(0L, parties - 1)) AS visitors",
    )
    cells = probe_side.withColumn("probe", F.lit(True)).unionByName(
        build_side.withColumn("probe", F.lit(False))
    )
    return cells.selectExpr("*", "NOT probe AS host", "false AS unsettled")


def _verify_cells(
    cells: DataFrame,
    contents: DataFrame,
    texts: DataFrame,
    family: MinHash,
    threshold: float,
) -> DataFrame:
    """Join the texts to their cells, apply :func:`_verify_cell` to each cell and materialize the result."""
    cells, count = materialize_and_count(cells)
    if not count:
        return empty_dataframe(cells.sparkSession, _VERIFICATION_SCHEMA)
    candidate_nodes = BloomFilter(cells, ["node"], count).candidates(
        texts.select("node", "digest", "bands")
    )
    candidate_texts = (
        BloomFilter(candidate_nodes, ["digest"], count)
        .candidates(contents)
        .dropDuplicates(["digest"])
    )
    joined = (
        cells.join(candidate_nodes, "node")
        .join(candidate_texts, "digest")
        .drop("digest")
    )

    def verify(cell: pa.Table) -> pa.Table:
        return _verify_cell(cell, family, threshold)

    return materialize(
        joined.groupBy("leader", "cell", "visitors").applyInArrow(
            verify, _VERIFICATION_SCHEMA
        )
    )


def _verify_cell(cell: pa.Table, family: MinHash, threshold: float) -> pa.Table:
    """Return an edge from each text (``source``) to the smallest node in its component (``target``).

    Self-loops are kept only for ``unsettled`` texts. Their rows report whether the text is connected to the leader
    (``with_leader``), its number of distinct shingles (``size``) and the shingles that the leader lacks (``novel``).
    """
    cell = cell.append_column("leads", pc.equal(cell["node"], cell["leader"]))
    cell = cell.sort_by([(name, "descending") for name in ("leads", "probe", "node")])
    nodes, is_probe, is_build, pending = (
        cell[name].to_numpy() for name in ("node", "probe", "host", "unsettled")
    )
    bands = cell["bands"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    shingle_sets = [
        _deduplicate_shingles(family.shingles(text))
        for text in cell["text"].to_pylist()
    ]
    labels = _link_similar_texts(shingle_sets, bands, is_probe, is_build, threshold)

    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, labels, nodes)
    novel = [
        (
            np.setdiff1d(shingles, shingle_sets[0], assume_unique=True)
            if is_pending
            else None
        )
        for shingles, is_pending in zip(shingle_sets, pending)
    ]
    sizes = [
        pc.binary_length(cell["text"]).cast(pa.int64()),
        list(map(len, shingle_sets)),
    ]
    columns = [
        cell["leader"],
        nodes,
        min_nodes[labels],
        *sizes,
        labels == 0,
        pa.array(novel, pa.list_(pa.int64())),
    ]
    return pa.table(columns, _VERIFICATION_SCHEMA.names).filter(
        (min_nodes[labels] != nodes) | pending
    )


def _deduplicate_shingles(shingles: np.ndarray) -> np.ndarray:
    sorted_shingles = np.sort(shingles.view(np.int64))
    return sorted_shingles[find_run_starts(sorted_shingles)]


def _link_similar_texts(
    shingle_sets: list[np.ndarray],
    bands: np.ndarray,
    is_probe: np.ndarray,
    is_build: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Compare each probe text with the later build-side texts that share a band with it.

    Return each text's component label: the index of the first text in its component.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    starts = np.cumsum(sizes) - sizes
    vocabulary, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    labels = np.arange(len(shingle_sets))
    in_probe = np.zeros(len(vocabulary), dtype=bool)
    for probe in np.flatnonzero(is_probe):
        candidates = np.flatnonzero(is_build & (labels != labels[probe]))
        candidates = candidates[
            (candidates > probe) & (bands[candidates] == bands[probe]).any(axis=1)
        ]
        probe_shingles = shingle_ids[starts[probe] : starts[probe] + sizes[probe]]
        in_probe[probe_shingles] = True
        is_shared = in_probe[
            shingle_ids[concat_ranges(starts[candidates], sizes[candidates])]
        ]
        in_probe[probe_shingles] = False
        overlap = np.add.reduceat(
            is_shared, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
        )
        matches = candidates[
            overlap / (sizes[probe] + sizes[candidates] - overlap) >= threshold
        ]
        union_components(labels, np.full(len(matches), probe), matches)
    return labels
