"""Read the Parquet tables in a lake folder using their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from treering.schemas import INPUT_SCHEMAS, RESULT_SCHEMAS
from treering.workspace import exists

STREAM_BATCH_BYTES = 64 * 2**30
UNLIMITED_FILE_AGE = "36500d"

_EXPORT_TABLES = {
    "commits": "git_commits",
    "changes": "file_changes",
    "entries": "tree_entries",
    "blobs": "source_blobs",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a folder."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, batch_bytes: int = STREAM_BATCH_BYTES
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as a file stream, in micro-batches of bounded size."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # Disable the age limit so files copied in with old modification times are not skipped. The glob
    # makes the source accept a single file as well as a folder.
    return reader.option("maxFileAge", UNLIMITED_FILE_AGE).parquet(
        f"{folder}/{{{name}.parquet}}"
    )


def read_result_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Return the five result tables published by earlier runs, keyed by table name."""
    return {
        name: read_table(spark, folder, f"stored_{name}") for name in RESULT_SCHEMAS
    }


def read_trees(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the tree entries of every snapshot and the blobs they reference."""
    return read_table(spark, folder, "tree_entries"), read_table(
        spark, folder, "source_blobs"
    )


def read_history(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Return the tables from :func:`read_trees`, plus the commit log if the lake has one.

    The commit log is only an optimization and does not affect results.
    """
    has_log = exists(spark, f"{folder}/git_commits.parquet")
    return *read_trees(spark, folder), (
        read_table(spark, folder, "git_commits") if has_log else None
    )


@dataclass(frozen=True)
class SourceExport:
    """Tables exported from version control: branch logs, per-file changes, commit trees and file contents."""

    commits: DataFrame
    changes: DataFrame
    entries: DataFrame
    blobs: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> SourceExport:
        """Read the export tables from a lake folder."""
        return cls(
            **{
                field: read_table(spark, folder, name)
                for field, name in _EXPORT_TABLES.items()
            }
        )
