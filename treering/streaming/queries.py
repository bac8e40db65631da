"""Streaming queries over the tables in a data lake folder. Each processes the available data, stops, and returns its result.

Reuse the same ``state_path`` to resume from the previous call. If it is omitted, state is written to a new scratch path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treering.sources.tables import read_table, stream_table
from treering.streaming import progress
from treering.streaming.metrics import build_footprint_table
from treering.workspace import new_scratch_path


def _get_log_stream_and_state_path(
    spark: SparkSession, folder: str, state_path: str | None
) -> tuple[DataFrame, str]:
    return stream_table(spark, folder, "progress_log"), state_path or new_scratch_path(
        spark, "stream"
    )


def stream_commit_durations(
    spark: SparkSession, folder: str, state_path: str | None = None
) -> DataFrame:
    """Return the duration of each commit analysis that completed within the one-hour limit."""
    return (
        progress.build_duration_table(
            *_get_log_stream_and_state_path(spark, folder, state_path)
        )
        .catch_up()
        .results()
    )


def stream_stall_alerts(
    spark: SparkSession, folder: str, state_path: str | None = None
) -> DataFrame:
    """Return an alert for each commit analysis that did not complete within one hour of starting."""
    return progress.filter_due_alerts(
        progress.build_alert_table(
            *_get_log_stream_and_state_path(spark, folder, state_path)
        ).catch_up()
    )


def stream_execution_status(
    spark: SparkSession, folder: str, state_path: str | None = None
) -> DataFrame:
    """Return one status row per execution, with counts of selected, started and completed commits."""
    return (
        progress.build_status_table(
            *_get_log_stream_and_state_path(spark, folder, state_path)
        )
        .catch_up()
        .results()
    )


def stream_hourly_throughput(
    spark: SparkSession, folder: str, state_path: str | None = None
) -> DataFrame:
    """Return commits started and completed, rows produced and time spent, aggregated by hour."""
    return (
        progress.build_throughput_table(
            *_get_log_stream_and_state_path(spark, folder, state_path)
        )
        .catch_up()
        .results()
    )


def stream_file_metrics(
    spark: SparkSession, folder: str, state_path: str | None = None
) -> DataFrame:
    """Return each commit's language footprint, updated incrementally as tree exports arrive."""
    entries = stream_table(spark, folder, "tree_entries")
    blobs = read_table(spark, folder, "source_blobs")
    return (
        build_footprint_table(
            entries, blobs, state_path or new_scratch_path(spark, "stream")
        )
        .catch_up()
        .results()
    )
