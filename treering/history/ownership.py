"""Ownership of current files, based on the number of lines each author changed."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treering.analysis.files import get_tracked_files
from treering.history.commits import BRANCH_COMMIT, branch_heads, distinct_changes
from treering.operators.joins import join_aggregated
from treering.schemas import BRANCH_KEYS, SNAPSHOT_KEYS

UNKNOWN_AUTHOR = "unknown"

_BRANCH_FILE_KEY = [*BRANCH_KEYS, "file_path"]


def find_file_owners(
    commits: DataFrame, changes: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return the number of ``authors`` and the top author by churn for each file at the head of each branch.

    Authors are identified by email address. History is not followed across renames.
    """
    normalized_email = F.translate(
        F.trim("author_email"), ascii_uppercase, ascii_lowercase
    )
    commit_log = commits.withColumn(
        "owner",
        F.coalesce(F.nullif(normalized_email, F.lit("")), F.lit(UNKNOWN_AUTHOR)),
    )
    owners = (
        distinct_changes(changes)
        .join(commit_log.select(*BRANCH_COMMIT, "owner").distinct(), SNAPSHOT_KEYS)
        .groupBy(*_BRANCH_FILE_KEY, "owner")
        .agg(F.sum("churn").alias("weight"), F.count("*").alias("changes"))
        .groupBy(*_BRANCH_FILE_KEY)
        .agg(
            F.count("*").alias("authors"),
            F.expr("min(struct(-weight, -changes, owner)).owner AS owner"),
            F.expr("try_divide(max(weight), sum(weight)) AS owner_share"),
        )
    )
    heads = branch_heads(commits)
    head_files = (
        get_tracked_files(entries.join(heads, SNAPSHOT_KEYS, "left_semi"))
        .join(heads, SNAPSHOT_KEYS)
        .select(*_BRANCH_FILE_KEY)
    )
    last_activity = commit_log.groupBy("repo", "owner").agg(
        F.max("committed_at").alias("owner_last_active")
    )
    return head_files.join(
        join_aggregated(owners, last_activity, ["repo", "owner"]),
        _BRANCH_FILE_KEY,
        "left",
    ).fillna(0, ["authors"])
