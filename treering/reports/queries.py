"""Reports, dashboard datasets and audits on the published tables in a lake folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treering.reports import audit, dashboard, distributions, evolution, runs
from treering.schemas import RUN_KEYS
from treering.sources.tables import read_result_tables, read_table


def _read_stored_tables(
    spark: SparkSession, folder: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, folder, f"stored_{name}") for name in table_names]


def _read_latest_execution_tables(
    spark: SparkSession, folder: str, *table_names: str
) -> list[DataFrame]:
    commit_summary_df, *table_dfs = _read_stored_tables(
        spark, folder, "commit_summary", *table_names
    )
    return [runs.filter_latest_execution(df, commit_summary_df) for df in table_dfs]


def latest_execution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest execution, which is the one shown on the dashboards."""
    return runs.get_latest_execution(
        *_read_stored_tables(spark, folder, "commit_summary")
    )


def portfolio_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per branch with the change in size and complexity across its latest run."""
    return evolution.branch_health(
        *_read_stored_tables(spark, folder, "commit_summary")
    )


def class_metric_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the classes that each commit added, removed or changed."""
    return evolution.class_changes(
        *_read_stored_tables(spark, folder, "commits", "class_metrics")
    )


def author_complexity_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return each author's churn and the change in mean class complexity after their commits."""
    return evolution.author_impact(
        *_read_stored_tables(spark, folder, "commits", "commit_summary")
    )


def stored_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows, repositories and executions in each published table as a post-deployment check."""
    return audit.row_counts(read_result_tables(spark, folder))


def audit_stored_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Find commits with incomplete uploads by reconciling the five result tables."""
    return audit.incomplete_uploads(read_result_tables(spark, folder))


def execution_metric_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find classes whose metrics differ between reruns of the same commit."""
    return audit.metric_drift(*_read_stored_tables(spark, folder, "class_metrics"))


def method_metric_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-language percentile thresholds for method complexity, size and coupling."""
    return distributions.metric_percentiles(
        *_read_stored_tables(spark, folder, "method_metrics")
    )


def distinct_code_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct classes and methods analysed per language and month."""
    return distributions.estimate_distinct_counts(
        *_read_stored_tables(spark, folder, "method_metrics")
    )


def dashboard_repository_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest execution's data for the trend charts and summary table."""
    return dashboard.repository_trends(
        *_read_latest_execution_tables(spark, folder, "commit_summary")
    )


def dashboard_language_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest execution's data for the three language charts."""
    return dashboard.language_shares(
        *_read_latest_execution_tables(
            spark, folder, "file_metrics", "class_metrics", "method_metrics"
        )
    )


def dashboard_class_scatter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest execution's data for the two class scatter plots."""
    return dashboard.class_points(
        *_read_latest_execution_tables(spark, folder, "class_metrics")
    )


def dashboard_class_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest execution's data for the class bar and share charts."""
    return dashboard.class_peaks(
        *_read_latest_execution_tables(spark, folder, "class_metrics")
    )


def dashboard_class_loc_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest execution's data for the class size chart."""
    return dashboard.class_sizes(
        *_read_latest_execution_tables(spark, folder, "class_metrics", "method_metrics")
    )


def dashboard_class_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest execution's data for the class hotspot table."""
    return dashboard.class_hotspots(
        *_read_latest_execution_tables(spark, folder, "class_metrics")
    )


def dashboard_method_scatter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest execution's data for the two method scatter plots."""
    return dashboard.method_points(
        *_read_latest_execution_tables(spark, folder, "method_metrics")
    )


def dashboard_method_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest execution's data for the method bar and share charts."""
    return dashboard.method_peaks(
        *_read_latest_execution_tables(spark, folder, "method_metrics")
    )


def dashboard_method_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest execution's data for the method hotspot table."""
    return dashboard.method_hotspots(
        *_read_latest_execution_tables(spark, folder, "method_metrics")
    )
