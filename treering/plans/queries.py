"""Jobs that write output from the tables in a lake folder, then read it back and return the result.

Without an ``output_root``, jobs write to scratch space that lasts until the application ends. When a root is reused,
in the same process or another, the job either overwrites its previous output or continues from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treering.analysis.files import filter_trees_by_snapshots
from treering.generations import GenerationStore
from treering.operators.joins import union_all
from treering.plans.backfill import Backfill
from treering.plans.drafts import measure_drafts
from treering.plans.promotion import PromotedRuns
from treering.reports.runs import filter_latest_runs, filter_superseded_runs
from treering.schemas import (
    FILE_KEYS,
    RESULT_SCHEMAS,
    RUN_KEYS,
    SNAPSHOT_KEYS,
    SUMMARY_MEASURES,
)
from treering.sinks.branch_table import BranchTable
from treering.sinks.class_history import ClassHistory
from treering.sources import working_trees
from treering.sources.published import load_processed, read_raw_documents
from treering.sources.tables import (
    SourceExport,
    read_result_tables,
    read_table,
    read_trees,
)
from treering.workspace import Workspace, new_scratch_path

NUM_RUN_BATCHES = 2


def _root(spark: SparkSession, output_root: str | None) -> str:
    return output_root or new_scratch_path(spark, "output")


def _split_into_run_batches(table: DataFrame) -> list[DataFrame]:
    """Split all rows into batches by hashing the run keys, so each run falls in exactly one batch."""
    batch_col = F.pmod(F.xxhash64(*RUN_KEYS), F.lit(NUM_RUN_BATCHES))
    return [table.filter(batch_col == batch_id) for batch_id in range(NUM_RUN_BATCHES)]


def measure_draft_commits(
    spark: SparkSession, folder: str, output_root: str | None = None
) -> DataFrame:
    """Compute draft commit metrics for review. Files that fail to parse get size metrics but no classes."""
    return measure_drafts(
        read_table(spark, folder, "draft_files"), _root(spark, output_root)
    )


def promote_current_outputs(
    spark: SparkSession, folder: str, output_root: str | None = None
) -> DataFrame:
    """Publish, audit and promote the stored runs in batches. Return an inventory with each run's status."""
    promoted_runs = PromotedRuns(spark, _root(spark, output_root))
    tables = read_result_tables(spark, folder)
    for batch_dfs in zip(*map(_split_into_run_batches, tables.values())):
        promoted_runs.publish(dict(zip(tables, batch_dfs)))
    return promoted_runs.inventory()


def resume_interrupted_analysis(
    spark: SparkSession, folder: str, output_root: str | None = None
) -> DataFrame:
    """Backfill file metrics, stopping after one batch and resuming in a new instance. Return totals per snapshot."""
    table = f"{_root(spark, output_root)}/backfill"
    trees = read_trees(spark, folder)
    next(Backfill(spark, table).steps(*trees, batches=2), None)
    resumed_backfill = Backfill(spark, table)
    resumed_backfill.run(*trees, batches=1)
    return (
        resumed_backfill.file_metrics()
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            F.count("*").alias("total_files"),
            F.sum("loc").alias("total_loc"),
            F.sum("lloc").alias("total_lloc"),
            F.sum("complexity_signal").alias("total_complexity"),
        )
    )


def merge_execution_history(
    spark: SparkSession, folder: str, output_root: str | None = None
) -> DataFrame:
    """Merge all runs into the class history in batches, replay the first to simulate a retry, and return the table."""
    history = ClassHistory(spark, f"{_root(spark, output_root)}/class_history")
    batch_dfs = _split_into_run_batches(
        read_table(spark, folder, "stored_class_metrics")
    )
    for batch_df in [*batch_dfs, batch_dfs[0]]:
        history.merge(batch_df)
    return history.read().drop("execution_started_at")


def replace_branch_outputs(
    spark: SparkSession, folder: str, output_root: str | None = None
) -> DataFrame:
    """Publish superseded runs, then overwrite them in batches with each branch's latest run. Return the final totals."""
    table = BranchTable(
        spark, f"{_root(spark, output_root)}/current_file_metrics", "file_metrics"
    )
    file_metrics_df = read_table(spark, folder, "stored_file_metrics")
    for batch_df in [
        filter_superseded_runs(file_metrics_df),
        *_split_into_run_batches(filter_latest_runs(file_metrics_df)),
    ]:
        table.publish(batch_df)
    return (
        table.read()
        .groupBy(*RUN_KEYS, "language")
        .agg(
            F.count_distinct("commit_hash").alias("commits"),
            F.count("*").alias("file_rows"),
            F.sum("lloc").alias("total_lloc"),
        )
    )
