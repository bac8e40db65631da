"""Product quantization of embeddings to one byte per subvector (Jégou, Douze and Schmid, 2011).

Vectors are scaled to integers and split into equal-length subvectors. Each subspace has its own codebook, trained on
all rows by :mod:`~treering.llm.ball_kmeans`. Integer sums make the result independent of partitioning and retries.

Each iteration is a single pass with no shuffle. It writes every row with its new code as input to the next iteration,
plus one row of partial sums per task. Only the codebooks are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from treering.functions.per_row import with_row_udf_column
from treering.llm.arrays import PackedStrings
from treering.llm.ball_kmeans import INT64_MAX, CodebookGeometry, widen_if_overflow
from treering.schemas import DOUBLE, LONG, build_schema
from treering.shipping import ship_package
from treering.workspace import materialize, release

MAX_CODEBOOK_ENTRIES = 256
MAX_COMPONENT = 2.0**62

_METRICS_SCHEMA = build_schema(("error", LONG), ("totals", ArrayType(DecimalType(38))))


@dataclass(frozen=True)
class QuantizationSettings:
    """Settings for ``parts`` codebooks of ``entries`` centroids each. A component x becomes ``floor(scale * x)``."""

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4096

    def __post_init__(self) -> None:
        if not 1 <= self.entries <= MAX_CODEBOOK_ENTRIES:
            raise ValueError(
                f"A codebook has from 1 to {MAX_CODEBOOK_ENTRIES} entries."
            )


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids (``entries``) of shape (subspaces, centroids, subvector dimension), and their ``scale``."""

    entries: np.ndarray
    scale: int

    def digest(self) -> str:
        """Return the SHA-256 of the comma-separated decimal components. Codes are comparable only if digests match."""
        return sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def decode(self, encoded_df: DataFrame, output_col: str = "decoded") -> DataFrame:
        """Add the vector reconstructed from each row's ``code``, including padding."""

        def reconstruct_vector(code: bytes) -> np.ndarray:
            return self.entries[range(len(code)), list(code)].ravel() / self.scale

        return with_row_udf_column(
            encoded_df, output_col, reconstruct_vector, ArrayType(DOUBLE), "code"
        )

    def recentred(self, totals: np.ndarray) -> Codebooks:
        """Update each non-empty cluster's centroid to its floored mean. ``totals`` holds the sums, then the count."""
        sums = totals[:, :, :-1]
        counts = totals[:, :, -1:]
        means = np.where(counts > 0, sums // np.maximum(counts, 1), self.entries)
        return Codebooks(means.astype(np.int64), self.scale)


class CompressionResult(NamedTuple):
    """The trained ``codebooks`` and the encoded ``rows``: ``vec_id``, passthrough columns, ``code`` and ``error``."""

    codebooks: Codebooks
    rows: DataFrame


def compress_vectors(
    vectors: DataFrame,
    settings: QuantizationSettings = QuantizationSettings(),
    carry: Sequence[str] = (),
) -> CompressionResult:
    """Encode each ``embedding`` as a ``code`` with its squared quantization ``error`` in scaled units.

    Rows whose vector is null or has a null or non-finite component are dropped. Codebooks are initialized from the rows
    with the smallest ``vec_id`` (nulls last, ties broken by vector) and are smaller if there are too few rows. Distance
    ties go to the lowest centroid index, empty clusters keep their centroid, and rows are not deduplicated.
    Vectors are zero-padded to the maximum length, rounded up to a multiple of ``settings.parts``. Scaled components are
    clipped at 2^62, and an error that overflows 64 bits is null. Other columns are dropped unless listed in ``carry``,
    and output columns take precedence on a name collision. Empty input gives no rows and empty codebooks.
    """
    # A null component makes arrays_overlap return null instead of false, so those rows are filtered out too.
    valid_df = vectors.select(
        F.struct("vec_id", *carry).alias("row"),
        F.col("embedding").cast("array<double>").alias("vector"),
    ).where(
        "NOT arrays_overlap(vector, array(double('nan'), double('inf'), double('-inf')))"
    )
    codebooks = _init_codebooks(valid_df, settings)
    state_df = valid_df.withColumn("code", F.lit(bytes(settings.parts)))
    assigned_df = _assign_codes(state_df, codebooks, settings.scale)
    for _ in range(settings.rounds if codebooks.entries.size else 0):
        codebooks = codebooks.recentred(
            _sum_task_totals(assigned_df).reshape(*codebooks.entries.shape[:2], -1)
        )
        assigned_df, previous_df = (
            _assign_codes(
                assigned_df.where("code IS NOT NULL").select(*state_df.columns),
                codebooks,
            ),
            assigned_df,
        )
        release(previous_df)
    columns = [
        F.col("row")[name].alias(name)
        for name in ("vec_id", *carry)
        if name not in ("code", "error")
    ]
    return CompressionResult(
        codebooks,
        assigned_df.where("code IS NOT NULL").select(*columns, "code", "error"),
    )


def _init_codebooks(valid_df: DataFrame, settings: QuantizationSettings) -> Codebooks:
    subvector_dim = -(
        -(valid_df.select(F.max(F.size("vector"))).first()[0] or 0) // settings.parts
    )
    seeds = (
        valid_df.orderBy(F.asc_nulls_last("row.vec_id"), "vector")
        .limit(settings.entries)
        .toArrow()["vector"]
    )
    subvectors = _to_subvectors(
        seeds.combine_chunks(), settings.parts, subvector_dim, settings.scale
    )
    return Codebooks(subvectors.swapaxes(0, 1), settings.scale)


def _to_subvectors(
    vectors: pa.ListArray, num_subspaces: int, subvector_dim: int, scale: int | None
) -> np.ndarray:
    """Convert vectors to a zero-padded integer array of shape (rows, num_subspaces, subvector_dim).

    Without a ``scale``, the vectors must already be integers.
    """
    values = vectors.flatten().to_numpy()
    if scale:
        values = np.floor(
            values.clip(-MAX_COMPONENT / scale, MAX_COMPONENT / scale) * scale
        )
    padded = np.zeros((len(vectors), num_subspaces * subvector_dim), dtype=np.int64)
    padded[
        np.arange(num_subspaces * subvector_dim)
        < vectors.value_lengths().to_numpy()[:, None]
    ] = values
    return padded.reshape(len(vectors), num_subspaces, subvector_dim)


def _assign_codes(
    state_df: DataFrame, codebooks: Codebooks, scale: int | None = None
) -> DataFrame:
    """Materialize each ``row`` with its integer ``vector``, new ``code`` and ``error``, plus per-task ``totals``."""
    ship_package(state_df.sparkSession)
    row_schema = state_df.select(
        "row", F.col("vector").cast("array<long>"), "code"
    ).schema
    output_schema = StructType([*row_schema, *_METRICS_SCHEMA]).toNullable()
    arrow_schema, (num_subspaces, num_centroids, subvector_dim) = (
        to_arrow_schema(output_schema),
        codebooks.entries.shape,
    )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        geometry = None
        totals = np.zeros(
            (num_subspaces, num_centroids, subvector_dim + 1), dtype=object
        )
        for batch in filter(len, batches):
            geometry = geometry or CodebookGeometry(codebooks.entries)
            subvectors = _to_subvectors(
                batch["vector"], num_subspaces, subvector_dim, scale
            )
            widened = widen_if_overflow(subvectors)
            codes, distances, _ = geometry.reassign(
                widened,
                PackedStrings.of(batch["code"]).content.reshape(-1, num_subspaces),
            )
            totals += _compute_cluster_stats(widened, codes, num_centroids)
            errors = distances.sum(axis=1)
            columns = [
                batch["row"],
                (
                    pa.FixedSizeListArray.from_arrays(
                        subvectors.ravel(), subvectors[0].size
                    )
                    if subvector_dim
                    else [[]] * len(batch)
                ),
                pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(num_subspaces),
                    len(batch),
                    [None, pa.py_buffer(codes.astype(np.uint8).tobytes())],
                ),
                pa.array(
                    np.minimum(errors, INT64_MAX).astype(np.int64),
                    mask=errors > INT64_MAX,
                ),
                pa.nulls(len(batch)),
            ]
            yield pa.record_batch(columns, arrow_schema.names).cast(arrow_schema)
        yield pa.RecordBatch.from_pylist(
            [{"totals": totals.ravel().tolist()}], arrow_schema
        )

    return materialize(state_df.mapInArrow(encode_partition, output_schema))


def _compute_cluster_stats(
    subvectors: np.ndarray, codes: np.ndarray, num_centroids: int
) -> np.ndarray:
    """Return the component sums of the assigned subvectors, followed by their count, per subspace and centroid."""
    _, num_subspaces, subvector_dim = subvectors.shape
    cluster_ids = (codes + np.arange(num_subspaces) * num_centroids).ravel()
    totals = np.zeros(
        (subvector_dim + 1, num_subspaces * num_centroids), dtype=subvectors.dtype
    )
    for total, values in zip(
        totals, [*subvectors.reshape(len(cluster_ids), subvector_dim).T, 1]
    ):
        np.add.at(total, cluster_ids, values)
    return totals.T.reshape(num_subspaces, num_centroids, subvector_dim + 1)


def _sum_task_totals(assigned_df: DataFrame) -> np.ndarray:
    """Sum the per-task ``totals`` element-wise and return them as Python integers."""
    sums_df = (
        assigned_df.where("totals IS NOT NULL")
        .select(F.posexplode("totals"))
        .groupBy("pos")
        .agg(F.sum("col"))
    )
    return np.array(
        [int(total) for _, total in sorted(sums_df.collect())], dtype=object
    )
