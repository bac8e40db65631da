"""Change coupling and rename lineage, derived from the file change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treering.history.commits import distinct_changes
from treering.operators.cooccurrence import find_frequent_pairs
from treering.operators.graphs.connected import connected_components
from treering.operators.joins import join_aggregated, union_all
from treering.workspace import materialize

MIN_SHARED_COMMITS = 3


def compute_change_coupling(
    changes: DataFrame, min_shared: int = MIN_SHARED_COMMITS
) -> DataFrame:
    """Find pairs of files changed in the same commits. ``coupling`` is the Jaccard index of their commit sets."""
    basket_items = changes.selectExpr(
        "repo", "commit_hash AS basket", "file_path AS item"
    ).distinct()
    return find_frequent_pairs(basket_items, ["repo"], min_shared).selectExpr(
        "repo",
        "item_a AS file_a",
        "item_b AS file_b",
        "shared AS shared_commits",
        "baskets_a AS commits_a",
        "baskets_b AS commits_b",
        "shared / (baskets_a + baskets_b - shared) AS coupling",
    )


def compute_rename_lineages(changes: DataFrame) -> DataFrame:
    """Group paths connected by renames into lineages, and return each path with its lineage's commits and churn."""
    renames = changes.filter("change_type = 'rename' AND old_path IS NOT NULL")
    components = connected_components(
        renames.selectExpr("repo", "old_path AS source", "file_path AS target"),
        ["repo"],
    )
    lineage_keys = ["repo", "lineage_id"]
    lineage_changes = materialize(
        union_all(
            [
                distinct_changes(changes),
                renames.selectExpr("repo", "old_path AS file_path"),
            ]
        )
        .join(
            components.withColumnRenamed("node", "file_path"),
            ["repo", "file_path"],
            "left",
        )
        .selectExpr(
            "repo",
            "file_path",
            "commit_hash",
            "churn",
            "coalesce(component, file_path) AS lineage_id",
        )
    )
    totals = lineage_changes.groupBy(*lineage_keys).agg(
        F.count_distinct("file_path").alias("lineage_paths"),
        F.count_distinct("commit_hash").alias("lineage_commits"),
        F.zeroifnull(F.sum("churn")).alias("lineage_churn"),
    )
    paths = lineage_changes.select("repo", "file_path", "lineage_id").distinct()
    return join_aggregated(paths, totals, lineage_keys)
