"""Queries over the run requests and version history in a data lake directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treering.analysis.files import attach_blob_metrics, compute_blob_metrics
from treering.history import ancestry, branches, churn, heads, ownership
from treering.history.versions import VersionHistory
from treering.sources.tables import SourceExport, read_table, read_trees
from treering.workspace import new_scratch_path


def commit_generations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute generation numbers to order commits by ancestry, since merges and rebases make timestamps unreliable."""
    return ancestry.compute_generation_numbers(read_table(spark, folder, "git_commits"))


def commit_complexity_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Return the branching complexity each commit added or removed, and the file with the largest increase."""
    entries, blobs = read_trees(spark, folder)
    file_metrics = attach_blob_metrics(
        entries, compute_blob_metrics(blobs, ["complexity_signal"])
    )
    return ancestry.compute_complexity_deltas(
        read_table(spark, folder, "git_commits"), file_metrics
    )


def file_change_coupling(spark: SparkSession, folder: str) -> DataFrame:
    """Find files that frequently change together, revealing coupling that static analysis cannot detect."""
    return churn.compute_change_coupling(read_table(spark, folder, "file_changes"))


def file_rename_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's commit count and churn, aggregated across renames."""
    return churn.compute_rename_lineages(read_table(spark, folder, "file_changes"))


def churn_complexity_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each branch's current files by change frequency and complexity to identify refactoring candidates."""
    return heads.rank_churn_hotspots(SourceExport.read(spark, folder))


def directory_metrics_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up file metrics to every directory level at each branch head, to help locate large or complex modules."""
    return heads.aggregate_by_directory(SourceExport.read(spark, folder))


def branch_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each non-trunk branch's fork point, changed and conflicting file counts, and LOC and complexity deltas."""
    return branches.compute_branch_divergence(SourceExport.read(spark, folder))


def file_ownership(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ownership of each current file, to help identify files with a single author or an inactive owner."""
    export = SourceExport.read(spark, folder)
    return ownership.find_file_owners(export.commits, export.changes, export.entries)


def file_version_history(
    spark: SparkSession, folder: str, output_root: str | None = None
) -> DataFrame:
    """Write and return each branch's history as one row per file version, with the commit range it is valid for."""
    history = VersionHistory(spark, output_root or new_scratch_path(spark, "output"))
    return history.rebuild(SourceExport.read(spark, folder)).versions()
