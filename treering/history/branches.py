"""Branch divergence from the trunk: fork points, conflicting changes and the impact of a merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treering.analysis.files import (
    compute_blob_metrics,
    prefilter_referenced_blobs,
    get_tracked_files,
)
from treering.analysis.snapshots import code_totals
from treering.history.commits import BRANCH_COMMIT
from treering.operators.joins import join_aggregated
from treering.schemas import BLOB_KEYS, BRANCH_KEYS, SNAPSHOT_KEYS, SOURCE_KEYS
from treering.sources.tables import SourceExport
from treering.workspace import materialize

# Candidate trunk branch names, in order of preference.
TRUNK_NAMES = ["main", "master", "trunk"]


def find_fork_points(commits: DataFrame) -> DataFrame:
    """Return each non-trunk branch's latest common commit with the trunk, both heads, and ahead/behind counts.

    Branches that share no commits with the trunk are excluded.
    """
    commit_log = commits.select(
        *BRANCH_COMMIT, F.struct("log_position", "commit_hash").alias("place")
    ).distinct()
    heads = commit_log.groupBy(*BRANCH_KEYS).agg(
        F.count("*").alias("commits"), F.expr("max(place).commit_hash AS head")
    )
    trunk_rank = F.array_position(F.lit(TRUNK_NAMES), F.col("branch"))
    preferred_trunk = F.min_by(F.struct(*heads.columns), trunk_rank).alias("trunk")
    trunks = heads.filter(trunk_rank > 0).groupBy("repo").agg(preferred_trunk)
    trunk_log = join_aggregated(
        commit_log, trunks.select("trunk.*"), BRANCH_KEYS
    ).selectExpr(
        *SNAPSHOT_KEYS,
        "branch AS trunk",
        "place AS trunk_place",
        "commits AS trunk_commits",
        "head AS trunk_head",
    )
    merge_bases = (
        commit_log.join(trunk_log, SNAPSHOT_KEYS)
        .filter("branch != trunk")
        .groupBy(*BRANCH_KEYS, "trunk_commits", "trunk_head")
        .agg(
            F.count("*").alias("shared"),
            F.expr("max(trunk_place).commit_hash AS base_commit"),
        )
    )
    return merge_bases.join(heads, BRANCH_KEYS).selectExpr(
        *BRANCH_KEYS,
        "base_commit",
        "head",
        "trunk_head",
        "commits - shared AS ahead",
        "trunk_commits - shared AS behind",
    )


def compute_branch_divergence(export: SourceExport) -> DataFrame:
    """Compute changed and conflicting file counts, and LOC and method complexity deltas, for each non-trunk branch.

    Only the base and head versions of the files changed on a branch are read and parsed.
    """
    fork_points = materialize(find_fork_points(export.commits))
    role_columns = {"base": "base_commit", "ours": "head", "theirs": "trunk_head"}
    stack_args = ", ".join(
        f"'{role}', {commit_col}" for role, commit_col in role_columns.items()
    )
    role_commits = fork_points.selectExpr(
        *BRANCH_KEYS, f"stack(3, {stack_args}) AS (role, commit_hash)"
    )
    changed_files = materialize(
        get_tracked_files(export.entries.join(role_commits, SNAPSHOT_KEYS, "left_semi"))
        .join(role_commits, SNAPSHOT_KEYS)
        .groupBy(*BRANCH_KEYS, "file_path", "language")
        .agg(
            *[
                F.expr(f"max(blob_id) FILTER (WHERE role = '{role}') AS {role}")
                for role in role_columns
            ]
        )
        .filter("NOT base <=> ours")
    )
    file_counts = changed_files.groupBy(*BRANCH_KEYS).agg(
        F.count("*").alias("files_changed"),
        F.expr(
            "count_if(NOT theirs <=> base AND NOT theirs <=> ours) AS files_conflicting"
        ),
    )

    versions = changed_files.selectExpr(
        "*", "branch AS commit_hash", "stack(2, -1, base, 1, ours) AS (sign, blob_id)"
    )
    line_counts = compute_blob_metrics(
        prefilter_referenced_blobs(versions, export.blobs), ["loc"]
    )
    version_metrics = join_aggregated(
        versions.join(line_counts, BLOB_KEYS),
        code_totals(versions, export.blobs),
        SOURCE_KEYS,
        "left",
    )
    deltas = version_metrics.groupBy(*BRANCH_KEYS).agg(
        F.expr("sum(sign * loc) AS loc_change"), F.expr("sum(sign * wmc) AS cc_change")
    )
    return (
        fork_points.drop("head", "trunk_head")
        .join(file_counts, BRANCH_KEYS, "left")
        .join(deltas, BRANCH_KEYS, "left")
        .fillna(0)
    )
