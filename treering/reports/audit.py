"""Data quality checks on published tables: row counts, cross-table reconciliation and metric drift between reruns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treering.operators.joins import union_all
from treering.schemas import RUN_COMMIT_KEYS

# Each row's contribution to its commit's reconciliation totals, by table. The four totals net to zero for a complete upload.
_RECONCILIATION_EXPRS = {
    "commits": ["1 AS commit_rows"],
    "commit_summary": [
        "1 AS summary_rows",
        "-bigint(total_files) AS file_count",
        "-bigint(total_classes) AS class_count",
        "-bigint(total_methods) AS method_count",
        "-bigint(total_loc) AS loc_total",
    ],
    "file_metrics": ["1 AS file_count", "loc AS loc_total"],
    "class_metrics": ["1 AS class_count"],
    "method_metrics": ["1 AS method_count"],
}
_TOTAL_COLUMNS = ["file_count", "class_count", "method_count", "loc_total"]
_DRIFT_MEASURES = ["wmc", "fanin", "cbo", "rfc"]


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, repositories and executions in each table. Empty tables report zeros."""
    return union_all(
        df.groupBy("repo", "execution_id")
        .agg(F.count("*").alias("run_rows"))
        .select(
            F.lit(name).alias("table_name"),
            F.expr("coalesce(sum(run_rows), 0) AS row_count"),
            F.expr("count(DISTINCT repo) AS repos"),
            F.expr("count(DISTINCT execution_id) AS executions"),
            F.expr(
                "coalesce(sum(if(execution_id IS NULL, run_rows, 0)), 0) AS rows_without_execution"
            ),
        )
        for name, df in tables.items()
    )


def incomplete_uploads(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Reconcile the five result tables and return one row per stored commit and failed check."""
    totals_df = (
        union_all(
            tables[name].selectExpr(*RUN_COMMIT_KEYS, *exprs)
            for name, exprs in _RECONCILIATION_EXPRS.items()
        )
        .groupBy(*RUN_COMMIT_KEYS)
        .agg(
            *[
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("commit_rows", "summary_rows", *_TOTAL_COLUMNS)
            ]
        )
    )
    differences_df = totals_df.selectExpr(
        *RUN_COMMIT_KEYS,
        "least(commit_rows - 1, 0) AS missing_commit",
        "least(summary_rows - 1, 0) AS missing_summary",
        *[f"if(summary_rows > 0, {name}, 0) AS {name}" for name in _TOTAL_COLUMNS],
    )
    return differences_df.unpivot(
        RUN_COMMIT_KEYS, None, "problem", "difference"
    ).filter("difference != 0")


def metric_drift(class_metrics_df: DataFrame) -> DataFrame:
    """Find classes whose metrics differ between executions that analysed the same commit."""
    class_keys = ["repo", "commit_hash", "class_name"]
    return (
        class_metrics_df.groupBy(*class_keys, "execution_id")
        .agg(*[F.max(measure).alias(measure) for measure in _DRIFT_MEASURES])
        .groupBy(*class_keys)
        .agg(
            F.count("*").alias("executions"),
            *[
                F.expr(f"bigint(max({measure})) - min({measure}) AS {measure}_spread")
                for measure in _DRIFT_MEASURES
            ],
        )
        .filter(" OR ".join(f"{measure}_spread > 0" for measure in _DRIFT_MEASURES))
    )
