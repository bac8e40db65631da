"""Changes in stored metrics across commits, by branch, class and author."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treering.functions.times import parse_instant
from treering.operators.joins import join_null_safe
from treering.operators.ordering import with_lag
from treering.reports.runs import filter_latest_runs
from treering.schemas import BRANCH_KEYS, RUN_KEYS, RUN_COMMIT_KEYS

_TRACKED_CLASS_METRICS = ["wmc", "fanin", "cbo"]


def branch_health(commit_summary_df: DataFrame) -> DataFrame:
    """Compute size and complexity growth between the first and last commits of each branch's latest run."""
    commit_struct = F.struct(
        "commit_date",
        "commit_hash",
        "total_loc",
        "total_classes",
        "avg_wmc",
        "python_files",
        "total_files",
    )
    runs_df = commit_summary_df.groupBy(*RUN_KEYS).agg(
        F.max("execution_started_at").alias("started_at"),
        F.count("*").alias("commits"),
        F.min(commit_struct).alias("oldest"),
        F.max(commit_struct).alias("newest"),
        F.max("max_cc").alias("peak_cc"),
    )
    run_struct = F.struct(
        "started_at", "execution_id", "commits", "oldest", "newest", "peak_cc"
    )
    latest_runs_df = (
        runs_df.groupBy(*BRANCH_KEYS)
        .agg(F.max(run_struct).alias("run"))
        .select(*BRANCH_KEYS, "run.*")
    )
    return latest_runs_df.selectExpr(
        *RUN_KEYS,
        "commits",
        "oldest.commit_hash AS first_commit",
        "newest.commit_hash AS last_commit",
        "bigint(newest.total_loc) - oldest.total_loc AS loc_growth",
        "bigint(newest.total_classes) - oldest.total_classes AS class_growth",
        "round(newest.avg_wmc - oldest.avg_wmc, 4) AS wmc_growth",
        "peak_cc",
        "try_divide(newest.python_files, newest.total_files) AS python_share",
    )


def _with_previous_commit(commits_df: DataFrame, column: str, alias: str) -> DataFrame:
    """Lag ``column`` by one commit per run, ordered by author time. Commits with unparseable timestamps are dropped."""
    timestamped_df = commits_df.withColumn(
        "instant", parse_instant(F.col("timestamp"))
    ).filter("instant IS NOT NULL")
    return with_lag(
        timestamped_df.drop("timestamp"),
        RUN_KEYS,
        ["instant", "commit_hash"],
        column,
        alias,
    )


def class_changes(commits_df: DataFrame, class_metrics_df: DataFrame) -> DataFrame:
    """Return the classes that each commit of a run added, removed or changed in complexity, fan-in or coupling.

    Each commit is paired with its predecessor. A class row has sign +1 in the pair where its commit is the newer one
    and -1 where it is the older one, so a single pass over the class table computes every delta.
    """
    commit_pairs_df = _with_previous_commit(
        commits_df.select(*RUN_COMMIT_KEYS, "timestamp"),
        "commit_hash",
        "previous_commit",
    )
    signed_commits_df = commit_pairs_df.filter(
        "previous_commit IS NOT NULL"
    ).selectExpr(
        *RUN_KEYS,
        "commit_hash AS new_commit",
        "previous_commit",
        "stack(2, commit_hash, 1L, previous_commit, -1L) AS (commit_hash, sign)",
    )
    class_snapshots_df = class_metrics_df.groupBy(*RUN_COMMIT_KEYS, "class_name").agg(
        *[F.max(metric).alias(metric) for metric in _TRACKED_CLASS_METRICS]
    )
    return (
        join_null_safe(class_snapshots_df, signed_commits_df, RUN_COMMIT_KEYS)
        .groupBy(
            *RUN_KEYS,
            F.col("new_commit").alias("commit_hash"),
            "class_name",
            "previous_commit",
        )
        .agg(
            F.expr(
                "CASE sum(sign) WHEN 1 THEN 'added' WHEN -1 THEN 'removed' ELSE 'changed' END AS change"
            ),
            *[
                F.expr(f"sum(sign * {metric}) AS {metric}_delta")
                for metric in _TRACKED_CLASS_METRICS
            ],
        )
        .filter(
            " OR ".join(
                [
                    "change != 'changed'",
                    *[f"{metric}_delta != 0" for metric in _TRACKED_CLASS_METRICS],
                ]
            )
        )
    )


def author_impact(commits_df: DataFrame, commit_summary_df: DataFrame) -> DataFrame:
    """Aggregate churn and the change in mean class complexity by author for each branch's latest run."""
    normalized_email = F.translate(
        F.trim("author_email"), string.ascii_uppercase, string.ascii_lowercase
    )
    author_commits_df = filter_latest_runs(commits_df).select(
        *RUN_COMMIT_KEYS,
        "timestamp",
        F.when(normalized_email != "", normalized_email)
        .otherwise("unknown")
        .alias("author_key"),
        F.expr("bigint(insertions) + deletions AS churn"),
    )
    commit_metrics_df = join_null_safe(
        author_commits_df,
        commit_summary_df.select(*RUN_COMMIT_KEYS, "avg_wmc"),
        RUN_COMMIT_KEYS,
    )
    wmc_delta = F.expr("coalesce(avg_wmc - previous_wmc, 0)")
    return (
        _with_previous_commit(commit_metrics_df, "avg_wmc", "previous_wmc")
        .groupBy(*BRANCH_KEYS, "author_key")
        .agg(
            F.count("*").alias("commits"),
            F.sum("churn").alias("churn"),
            F.count_if(wmc_delta > 0).alias("raising_commits"),
            F.count_if(wmc_delta < 0).alias("lowering_commits"),
            F.round(F.sum(wmc_delta), 4).alias("wmc_change"),
        )
    )
