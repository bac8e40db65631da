"""File-level analysis.

A file's content rarely changes between commits, so text is processed once per blob. Only the results are joined to
the much larger table of tree entries.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treering.analysis.sizing import (
    estimate_tasks_for_blobs,
    estimate_tasks_for_entries,
)
from treering.functions import text
from treering.functions.paths import has_language, is_git_internal, language_of
from treering.operators.bloom import BloomFilter, semi_join
from treering.operators.joins import find_skewed_keys, salted_join
from treering.schemas import (
    BLOB_KEYS,
    FILE_KEYS,
    FILE_MEASURES,
    METHOD_MEASURES,
    SNAPSHOT_KEYS,
    SOURCE_KEYS,
)
from treering.workspace import materialize

_TEXT_METRICS = {
    "loc": text.line_count,
    "lloc": text.non_blank_line_count,
    "complexity_signal": text.complexity_signal,
    "fanout_signal": text.fanout_signal,
}


def classify_entries(
    entries: DataFrame, languages: Iterable[str] | None = None
) -> DataFrame:
    """Label tree entries with their language, excluding Git internals. Duplicates are preserved."""
    path = F.col("file_path")
    files = entries.filter(~is_git_internal(path)).select(
        *FILE_KEYS, "blob_id", language_of(path).alias("language")
    )
    return files if languages is None else files.filter(has_language(path, languages))


def get_tracked_files(
    entries: DataFrame, languages: Iterable[str] | None = None
) -> DataFrame:
    """Return the distinct files of each snapshot with their blob ID and language, excluding Git internals."""
    return (
        classify_entries(entries, languages)
        .repartition(estimate_tasks_for_entries(entries), *FILE_KEYS)
        .distinct()
    )


def get_sources_by_language(
    entries: DataFrame, blobs: DataFrame, languages: Iterable[str]
) -> DataFrame:
    """Return the content of files in the given languages, with one row per blob and language.

    Binary files and blobs of other languages are filtered out at scan time. The rest are shuffled only once, because
    deduplication runs after the join and reuses its partitioning.
    """
    referenced_keys = materialize(
        classify_entries(entries, languages).select(*SOURCE_KEYS).distinct()
    )
    candidate_blobs = (
        BloomFilter(referenced_keys, BLOB_KEYS)
        .candidates(blobs)
        .repartition(estimate_tasks_for_blobs(blobs), *BLOB_KEYS)
    )
    return candidate_blobs.join(referenced_keys, BLOB_KEYS).dropDuplicates(SOURCE_KEYS)


def expand_methods_to_snapshots(files: DataFrame, blob_methods: DataFrame) -> DataFrame:
    """Join each blob's methods to every file that references it, and qualify their names with the file path."""
    return salted_join(
        blob_methods, files, SOURCE_KEYS, find_skewed_keys(files, SOURCE_KEYS)
    ).selectExpr(
        *SNAPSHOT_KEYS,
        "concat_ws('.', file_path, class_simple_name) AS class_name",
        "concat_ws('.', file_path, class_simple_name, method_simple_name) AS method_name",
        *METHOD_MEASURES,
        "instance_vars",
    )


def compute_path_lifetimes(entries: DataFrame) -> DataFrame:
    """Return the language, snapshot count and version count of every path in a repository's history."""
    versions = (
        get_tracked_files(entries)
        .groupBy("repo", "file_path", "language", "blob_id")
        .count()
    )
    return versions.groupBy("repo", "file_path", "language").agg(
        F.sum("count").alias("snapshots"), F.count("*").alias("versions")
    )


def build_decoding_report(blobs: DataFrame) -> DataFrame:
    """Report whether each blob is valid UTF-8, along with statistics on its leniently decoded text."""
    decoded = blobs.select(
        *BLOB_KEYS,
        F.zeroifnull(F.octet_length("content")).cast("long").alias("size_bytes"),
        text.decode_lenient(F.col("content")).alias("text"),
    )
    dropped_bytes = F.col("size_bytes") - F.octet_length("text")
    return decoded.select(
        *BLOB_KEYS,
        "size_bytes",
        (dropped_bytes == 0).alias("valid_utf8"),
        F.length("text").cast("long").alias("text_chars"),
        dropped_bytes.alias("dropped_bytes"),
        F.sha2("text", 256).alias("text_sha256"),
    ).distinct()


def compute_blob_metrics(
    blobs: DataFrame, metrics: Iterable[str] = FILE_MEASURES
) -> DataFrame:
    """Compute line counts and signals per blob. Deduplication runs last to avoid shuffling blob content."""
    decoded = blobs.select(
        *BLOB_KEYS, text.decode_lenient(F.col("content")).alias("text")
    )
    return decoded.select(
        *BLOB_KEYS, *[_TEXT_METRICS[name]("text").alias(name) for name in metrics]
    ).distinct()


def attach_blob_metrics(entries: DataFrame, blob_metrics: DataFrame) -> DataFrame:
    """Join each file to its blob's metrics. A file whose blob is missing is treated as empty."""
    files = get_tracked_files(entries).join(blob_metrics, BLOB_KEYS, "left")
    return files.select(
        *FILE_KEYS, "language", *blob_metrics.drop(*BLOB_KEYS).columns
    ).fillna(0)


def file_metrics(entries: DataFrame, blobs: DataFrame) -> DataFrame:
    """Compute line count, non-blank line count, complexity signal and fan-out signal per file and snapshot."""
    return attach_blob_metrics(entries, compute_blob_metrics(blobs))


def prefilter_referenced_blobs(entries: DataFrame, blobs: DataFrame) -> DataFrame:
    """Select referenced blobs with a Bloom filter to avoid shuffling content. May include false positives."""
    return BloomFilter(entries, BLOB_KEYS).candidates(blobs)


def filter_trees_by_snapshots(
    entries: DataFrame, blobs: DataFrame, snapshots: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the tree entries of the given snapshots and the blobs prefiltered against those entries."""
    filtered_entries = semi_join(entries, snapshots, SNAPSHOT_KEYS)
    return filtered_entries, prefilter_referenced_blobs(filtered_entries, blobs)


def aggregate_language_metrics(files: DataFrame) -> DataFrame:
    """Count files and sum their metrics per snapshot and language."""
    return files.groupBy(*SNAPSHOT_KEYS, "language").agg(
        F.count("*").alias("files"),
        *[F.sum(metric).alias(metric) for metric in FILE_MEASURES],
    )
