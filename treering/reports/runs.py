"""Selection of stored runs: the latest execution overall and the latest run per branch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treering.operators.joins import join_null_safe
from treering.schemas import BRANCH_KEYS, RUN_KEYS


def get_latest_execution(commit_summary_df: DataFrame) -> DataFrame:
    """Return the ID and start time of the most recently started execution, or no rows if no run has an ID."""
    return (
        commit_summary_df.filter("execution_id IS NOT NULL")
        .select("execution_id", "execution_started_at")
        .orderBy(F.desc("execution_started_at"), F.desc("execution_id"))
        .limit(1)
    )


def filter_latest_execution(df: DataFrame, commit_summary_df: DataFrame) -> DataFrame:
    """Return the rows of the latest execution. The ID filter is pushed down to the scan, pruning other partitions."""
    return df.filter(
        F.col("execution_id")
        == get_latest_execution(commit_summary_df).select("execution_id").scalar()
    )


def get_run_start_times(df: DataFrame) -> DataFrame:
    """Return one row per run in ``df``, with its start time as ``run_started_at``."""
    return df.groupBy(*RUN_KEYS).agg(
        F.max("execution_started_at").alias("run_started_at")
    )


def get_latest_runs(df: DataFrame) -> DataFrame:
    """Return the latest run per branch, ordering by start time and then ID. Nulls sort as oldest."""
    latest_execution_id = F.expr(
        "max(struct(run_started_at, execution_id)).execution_id AS execution_id"
    )
    return get_run_start_times(df).groupBy(*BRANCH_KEYS).agg(latest_execution_id)


def filter_latest_runs(df: DataFrame) -> DataFrame:
    """Return the rows from each branch's latest run."""
    return join_null_safe(df, get_latest_runs(df), RUN_KEYS, "left_semi")


def filter_superseded_runs(df: DataFrame) -> DataFrame:
    """Return the rows superseded by a newer run of the same branch."""
    return join_null_safe(df, get_latest_runs(df), RUN_KEYS, "left_anti")
