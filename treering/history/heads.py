"""Metrics at the head of each branch: refactoring hotspots and directory rollups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treering.analysis.files import (
    attach_blob_metrics,
    compute_blob_metrics,
    filter_trees_by_snapshots,
)
from treering.functions.paths import enclosing_folders
from treering.history.commits import BRANCH_COMMIT, branch_heads, distinct_changes
from treering.operators.ordering import with_row_number
from treering.schemas import BRANCH_KEYS, SNAPSHOT_KEYS
from treering.sources.tables import SourceExport


def compute_head_file_metrics(
    export: SourceExport, metrics: Sequence[str]
) -> DataFrame:
    """Compute file metrics at the head of each branch, processing only the blobs those trees reference."""
    heads = branch_heads(export.commits)
    entries, blobs = filter_trees_by_snapshots(export.entries, export.blobs, heads)
    return attach_blob_metrics(entries, compute_blob_metrics(blobs, metrics)).join(
        heads, SNAPSHOT_KEYS
    )


def rank_churn_hotspots(export: SourceExport) -> DataFrame:
    """Rank each branch's current files by their change count on that branch multiplied by their complexity."""
    file_keys = [*BRANCH_KEYS, "file_path"]
    change_stats = (
        distinct_changes(export.changes)
        .join(export.commits.select(*BRANCH_COMMIT).distinct(), SNAPSHOT_KEYS)
        .groupBy(*file_keys)
        .agg(F.count("*").alias("change_count"), F.sum("churn").alias("churn"))
    )
    scored = (
        compute_head_file_metrics(export, ["loc", "complexity_signal"])
        .join(change_stats, file_keys, "left")
        .fillna(0, ["change_count", "churn"])
        .select(
            *file_keys, "language", "loc", "complexity_signal", "change_count", "churn"
        )
        .withColumn("hotspot_score", F.col("change_count") * F.col("complexity_signal"))
    )
    ranked = with_row_number(
        scored, BRANCH_KEYS, [F.desc("hotspot_score"), F.desc("churn"), "file_path"]
    )
    return ranked.selectExpr(*scored.columns, "int(position) AS place")


def aggregate_by_directory(export: SourceExport) -> DataFrame:
    """Roll up file metrics to every directory of each branch, along with the directory's main language by LOC."""
    directory_keys = [*BRANCH_KEYS, "directory", "depth"]
    metrics = ["loc", "lloc", "complexity_signal"]
    sum_exprs = [F.sum(metric).alias(metric) for metric in ("files", *metrics)]
    ancestor_dirs = F.posexplode(enclosing_folders(F.col("file_path"))).alias(
        "depth", "directory"
    )
    return (
        compute_head_file_metrics(export, metrics)
        .select("*", F.lit(1).alias("files"), ancestor_dirs)
        .filter("depth = 0 OR directory != ''")
        .groupBy(*directory_keys, "language")
        .agg(*sum_exprs)
        .groupBy(*directory_keys)
        .agg(
            *sum_exprs, F.expr("min(struct(-loc, language)).language AS main_language")
        )
    )
