"""Metric tables updated incrementally from tree exports and raw commit documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treering.analysis.files import (
    prefilter_referenced_blobs,
    file_metrics,
    aggregate_language_metrics,
)
from treering.schemas import RAW_DOCUMENT_SCHEMA, RESULT_SCHEMAS, SNAPSHOT_KEYS
from treering.sources.landing import stream_lines
from treering.sources.tables import UNLIMITED_FILE_AGE, STREAM_BATCH_BYTES
from treering.streaming.keyed_table import KeyedTable
from treering.workspace import list_names


def build_footprint_table(
    entries: DataFrame, blobs: DataFrame, folder: str
) -> KeyedTable:
    """Build a table of file counts and file metrics per snapshot and language.

    Each micro-batch processes only the blobs that its snapshots reference.
    """

    def compute_footprint(batch_entries: DataFrame) -> DataFrame:
        return aggregate_language_metrics(
            file_metrics(
                batch_entries, prefilter_referenced_blobs(batch_entries, blobs)
            )
        )

    return KeyedTable(entries, SNAPSHOT_KEYS, compute_footprint, folder)


def ingest_waves(spark: SparkSession, landing_path: str, folder: str) -> DataFrame:
    """Append class rows from the documents in newly committed waves to a table in ``folder``, and return the table.

    The checkpoint tracks the waves read and the sink log tracks the files written, so each document is ingested exactly
    once across restarts. After an interruption, the first trigger only replays the uncommitted batch, so a second
    trigger is run.
    """
    document = F.from_json("line", RAW_DOCUMENT_SCHEMA, {"mode": "FAILFAST"})
    documents = (
        stream_lines(spark, landing_path)
        .select(document.alias("document"))
        .select("document.*")
    )
    planned, committed = (
        set(list_names(spark, f"{folder}/checkpoint/{log}/[0-9]*"))
        for log in ("offsets", "commits")
    )
    if planned - committed:
        _append_class_rows(documents, folder)
    return _append_class_rows(documents, folder)


def ingest_class_rows(spark: SparkSession, landing_path: str, folder: str) -> DataFrame:
    """Like :func:`ingest_waves`, for writers that produce no manifests. Each trigger lists the whole landing folder."""
    reader = spark.readStream.schema(RAW_DOCUMENT_SCHEMA).options(
        maxFileAge=UNLIMITED_FILE_AGE, maxBytesPerTrigger=STREAM_BATCH_BYTES
    )
    return _append_class_rows(
        reader.json(landing_path, recursiveFileLookup=True), folder
    )


def _append_class_rows(documents: DataFrame, folder: str) -> DataFrame:
    table_path = f"{folder}/class_metrics"
    writer = documents.select(F.inline("class_metrics")).writeStream
    query = writer.trigger(availableNow=True).start(
        table_path, "parquet", checkpointLocation=f"{folder}/checkpoint"
    )
    query.awaitTermination()
    return documents.sparkSession.read.schema(RESULT_SCHEMAS["class_metrics"]).parquet(
        table_path
    )
