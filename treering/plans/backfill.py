"""Backfill file metrics for the full history in resumable batches.

Each batch writes its file metrics and its list of snapshots, and is committed only once both writes complete. A restart
skips the committed snapshots and reprocesses those from a partially written batch.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treering.analysis.files import file_metrics, filter_trees_by_snapshots
from treering.operators.ordering import with_row_number
from treering.schemas import FILE_MEASURES, INT, SNAPSHOT_KEYS, STRING, build_schema
from treering.sinks.batch_log import BatchLog
from treering.workspace import materialize

NUM_BATCHES = 16

_TABLE_SCHEMAS = {
    "file_metrics": build_schema(
        ("repo commit_hash file_path language", STRING), (" ".join(FILE_MEASURES), INT)
    ),
    "snapshots": build_schema(("repo commit_hash", STRING)),
}


class Backfill:
    """Maintains a file metrics table in a folder and tracks which snapshots have been processed."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._log = BatchLog(spark, folder, _TABLE_SCHEMAS)

    def file_metrics(self) -> DataFrame:
        """Return the file metrics of all committed snapshots."""
        return self._log.read("file_metrics").drop("batch")

    def run(
        self, entries: DataFrame, blobs: DataFrame, batches: int = NUM_BATCHES
    ) -> int:
        """Compute metrics for all unprocessed snapshots and return the number of batches written."""
        return sum(1 for _ in self.steps(entries, blobs, batches))

    def steps(
        self, entries: DataFrame, blobs: DataFrame, batches: int = NUM_BATCHES
    ) -> Iterator[str]:
        """Process the remaining snapshots in at most ``batches`` batches, yielding each batch name once committed."""
        unprocessed = (
            entries.select(*SNAPSHOT_KEYS)
            .distinct()
            .join(self._log.read("snapshots"), SNAPSHOT_KEYS, "left_anti")
        )
        numbered = with_row_number(unprocessed, [], SNAPSHOT_KEYS)
        pending = materialize(
            numbered.withColumn(
                "share", F.expr(f"(position - 1) * {batches} DIV group_size")
            )
        )
        repo_ranges = (
            pending.groupBy("share").agg(F.min("repo"), F.max("repo")).collect()
        )
        for batch_index, first_repo, last_repo in sorted(repo_ranges):
            # Each batch covers a range of repositories, so this filter is pushed down to both table scans.
            repo_filter = F.col("repo").between(first_repo, last_repo)
            snapshots = pending.filter(F.col("share") == batch_index)
            trees = filter_trees_by_snapshots(
                entries.filter(repo_filter), blobs.filter(repo_filter), snapshots
            )
            with self._log.batch() as batch:
                self._log.write("file_metrics", batch, file_metrics(*trees))
                self._log.write("snapshots", batch, snapshots)
            yield batch
