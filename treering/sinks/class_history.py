"""Persistent class history in which the latest analysis of each commit supersedes earlier ones.

Merges are append-only. Each merge records which runs analysed which commits, and appends the class rows of the new
analyses that are now the latest for their commit. Superseded rows are filtered out on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treering.operators.joins import join_null_safe
from treering.reports.runs import get_run_start_times
from treering.schemas import (
    BRANCH_KEYS,
    RESULT_SCHEMAS,
    RUN_KEYS,
    RUN_COMMIT_KEYS,
    STRING,
    build_schema,
)
from treering.sinks.batch_log import BatchLog
from treering.workspace import materialize_and_count

_TABLE_SCHEMAS = {
    "analyses": build_schema((" ".join([*RUN_COMMIT_KEYS, "run_started_at"]), STRING)),
    "class_metrics": RESULT_SCHEMAS["class_metrics"],
}


class ClassHistory:
    """A merge-on-read class history table stored in a folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._log = BatchLog(spark, folder, _TABLE_SCHEMAS)

    def read(self) -> DataFrame:
        """Return the class rows from each commit's latest run, with the commit's run count in ``runs_seen``."""
        class_metrics = self._log.read("class_metrics").drop("batch")
        return join_null_safe(
            class_metrics,
            _get_latest_analyses(self._log.read("analyses")),
            RUN_COMMIT_KEYS,
        )

    def merge(self, class_metrics: DataFrame) -> None:
        """Merge a batch of complete runs. Batches may arrive in any order, and replaying a batch is a no-op."""
        existing = self._log.read("analyses").drop("batch")
        incoming = join_null_safe(
            class_metrics.select(*RUN_COMMIT_KEYS).distinct(),
            get_run_start_times(class_metrics),
            RUN_KEYS,
        )
        new_analyses, new_count = materialize_and_count(
            join_null_safe(
                incoming,
                existing.select(*RUN_COMMIT_KEYS),
                RUN_COMMIT_KEYS,
                "left_anti",
            )
        )
        if new_count:
            latest = join_null_safe(
                new_analyses,
                _get_latest_analyses(existing.unionByName(new_analyses)),
                RUN_COMMIT_KEYS,
                "left_semi",
            )
            with self._log.batch() as batch:
                self._log.write(
                    "class_metrics",
                    batch,
                    join_null_safe(class_metrics, latest, RUN_COMMIT_KEYS, "left_semi"),
                )
                self._log.write("analyses", batch, new_analyses)


def _get_latest_analyses(analyses: DataFrame) -> DataFrame:
    return analyses.groupBy(*BRANCH_KEYS, "commit_hash").agg(
        F.expr(
            "max(struct(run_started_at, execution_id)).execution_id AS execution_id"
        ),
        F.count("*").alias("runs_seen"),
    )
