"""Datasets for the dashboard charts. Every function expects tables already filtered to a single execution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from treering.operators.joins import union_all
from treering.schemas import BRANCH_KEYS


def _max_by_group(
    df: DataFrame, group_keys: Sequence[str], measures: Sequence[str], prefix: str = ""
) -> DataFrame:
    return df.groupBy(*group_keys).agg(
        *[F.max(measure).alias(prefix + measure) for measure in measures]
    )


def _with_shares(peaks_df: DataFrame, *measures: str) -> DataFrame:
    """Add each row's share of the ``peak_<measure>`` total, or null if the total is 0."""
    totals = {
        measure: peaks_df.select(F.sum(f"peak_{measure}")).scalar()
        for measure in measures
    }
    return peaks_df.withColumns(
        {
            f"{name}_share": F.try_divide(f"peak_{name}", total)
            for name, total in totals.items()
        }
    )


def repository_trends(commit_summary_df: DataFrame) -> DataFrame:
    """Aggregate complexity and size by commit date for the trend lines and the summary table."""
    return commit_summary_df.groupBy("commit_date").agg(
        F.avg("avg_wmc").alias("avg_wmc"),
        F.max("max_cc").alias("peak_cc"),
        F.sum("total_loc").alias("total_loc"),
        *[
            F.max(f"total_{measure}").alias(f"max_{measure}")
            for measure in ("classes", "methods", "files", "loc")
        ],
    )


def language_shares(
    file_metrics_df: DataFrame,
    class_metrics_df: DataFrame,
    method_metrics_df: DataFrame,
) -> DataFrame:
    """Compute each language's share of file LOC, class complexity and method LOC."""
    measures_df = union_all(
        [
            file_metrics_df.selectExpr(
                "'file_loc' AS measure", "language", "loc AS amount"
            ),
            class_metrics_df.selectExpr(
                "'class_wmc' AS measure", "language", "wmc AS amount"
            ),
            method_metrics_df.selectExpr(
                "'method_loc' AS measure", "language", "loc AS amount"
            ),
        ]
    )
    totals_df = measures_df.groupBy("measure", "language").agg(
        F.sum("amount").alias("total")
    )
    return totals_df.withColumn(
        "share",
        F.try_divide("total", F.sum("total").over(Window.partitionBy("measure"))),
    )


def class_points(class_metrics_df: DataFrame) -> DataFrame:
    """Select the scatter plot data for cohesion vs. coupling and complexity vs. fan-in."""
    return class_metrics_df.select(
        "commit_hash", "class_name", "lcom", "cbo", "wmc", "fanin"
    )


def class_peaks(class_metrics_df: DataFrame) -> DataFrame:
    """Compute each class's peak complexity, fan-in and response set size, and its share of total complexity."""
    return _with_shares(
        _max_by_group(
            class_metrics_df, ["class_name"], ["wmc", "fanin", "rfc"], "peak_"
        ),
        "wmc",
    )


def class_sizes(class_metrics_df: DataFrame, method_metrics_df: DataFrame) -> DataFrame:
    """Compute each class's peak LOC and share of the total. Class rows have no LOC, so it is summed from their methods."""
    class_keys = [*BRANCH_KEYS, "commit_hash", "class_name"]
    combined_df = union_all(
        [
            class_metrics_df.selectExpr(*class_keys, "0 AS loc", "true AS is_class"),
            method_metrics_df.selectExpr(*class_keys, "loc", "false AS is_class"),
        ]
    )
    sizes_df = combined_df.groupBy(*class_keys).agg(
        F.sum("loc").alias("loc"), F.bool_or("is_class").alias("is_class")
    )
    return _with_shares(
        _max_by_group(sizes_df.filter("is_class"), ["class_name"], ["loc"], "peak_"),
        "loc",
    )


def class_hotspots(class_metrics_df: DataFrame) -> DataFrame:
    """Return the maximum of each metric per class across all commits."""
    return _max_by_group(
        class_metrics_df,
        ["language", "class_name"],
        ["wmc", "fanin", "cbo", "rfc", "lcom"],
    )


def method_points(method_metrics_df: DataFrame) -> DataFrame:
    """Select the scatter plot data for complexity vs. size and fan-out vs. fan-in."""
    return method_metrics_df.select(
        "commit_hash", "method_name", "cc", "loc", "fanout", "fanin"
    )


def method_peaks(method_metrics_df: DataFrame) -> DataFrame:
    """Compute each method's peak parameter count, fan-in, complexity and LOC, and its shares of complexity and LOC."""
    peaks_df = _max_by_group(
        method_metrics_df,
        ["method_name"],
        ["parameters", "fanin", "cc", "loc"],
        "peak_",
    )
    return _with_shares(peaks_df, "cc", "loc")


def method_hotspots(method_metrics_df: DataFrame) -> DataFrame:
    """Return the maximum of each metric per method across all commits."""
    measures = ["cc", "loc", "fanin", "fanout", "parameters"]
    return _max_by_group(
        method_metrics_df, ["language", "class_name", "method_name"], measures
    )
