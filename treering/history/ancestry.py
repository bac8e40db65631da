"""Commit graph analysis: generation numbers and complexity deltas against each commit's first parent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treering.history.commits import BRANCH_COMMIT
from treering.operators.graphs.depth import compute_depths
from treering.operators.joins import join_null_safe, join_aggregated
from treering.schemas import SNAPSHOT_KEYS
from treering.workspace import materialize


def compute_generation_numbers(commits: DataFrame) -> DataFrame:
    """Count the commits on each commit's longest chain of known ancestors.

    The generation is null for commits that are in a cycle or descend from one.
    """
    known_commits = commits.selectExpr(
        "repo", "commit_hash AS parent", "commit_hash AS known"
    ).distinct()
    nodes = materialize(
        join_aggregated(
            commits.withColumn("parent", F.explode_outer("parents")),
            known_commits,
            ["repo", "parent"],
            "left",
        )
        .groupBy("repo", F.col("commit_hash").alias("node"))
        .agg(
            F.collect_set("known").alias("parents"),
            F.expr(
                "size(collect_set(parent) FILTER (WHERE known IS NULL)) AS missing_parents"
            ),
            F.max("log_position").alias("log_position"),
        )
    )
    depths = compute_depths(nodes, ["repo"], ["log_position"])
    return nodes.join(depths, ["repo", "node"], "left").selectExpr(
        "repo",
        "node AS commit_hash",
        "size(parents) AS known_parents",
        "missing_parents",
        "depth AS generation",
    )


def compute_complexity_deltas(commits: DataFrame, file_metrics: DataFrame) -> DataFrame:
    """Compute the branching complexity each commit added and removed relative to its first parent.

    ``worst_file`` is the file with the largest increase. Root commits are compared with an empty tree. A commit is
    excluded if its own tree or its parent's tree has no files.
    """
    diff_keys = [*SNAPSHOT_KEYS, "parent_hash"]
    commit_log = commits.selectExpr(
        *BRANCH_COMMIT, "get(parents, 0) AS parent_hash"
    ).distinct()
    diff_sides = (
        commit_log.select(*diff_keys)
        .distinct()
        .selectExpr("*", "stack(2, commit_hash, 1L, parent_hash, -1L) AS (tree, sign)")
    )
    files = file_metrics.selectExpr(
        "repo", "commit_hash AS tree", "file_path", "complexity_signal"
    )
    file_deltas = (
        files.join(diff_sides, ["repo", "tree"])
        .groupBy(*diff_keys, "file_path")
        .agg(
            F.expr("sum(sign * complexity_signal) AS delta"),
            F.expr("bool_or(sign > 0) AS in_commit"),
            F.expr("bool_or(sign < 0) AS in_parent"),
        )
    )
    commit_deltas = file_deltas.groupBy(*diff_keys).agg(
        F.expr("sum(greatest(delta, 0)) AS complexity_added"),
        F.expr("sum(greatest(-delta, 0)) AS complexity_removed"),
        F.expr("count_if(delta > 0) AS files_raised"),
        F.expr("count_if(delta < 0) AS files_lowered"),
        F.expr(
            "min(if(delta > 0, struct(-delta, file_path), null)).file_path AS worst_file"
        ),
        F.expr(
            "bool_or(in_commit) AND (bool_or(in_parent) OR parent_hash IS NULL) AS comparable"
        ),
    )
    return join_null_safe(
        commit_log, commit_deltas.filter("comparable").drop("comparable"), diff_keys
    )
