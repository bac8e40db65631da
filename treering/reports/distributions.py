"""Distributions and distinct counts over all analysed methods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

THRESHOLD_METRICS = ["cc", "loc", "parameters", "fanin", "fanout"]
PERCENTILES = [50, 90, 99]
# 2^14 registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def metric_percentiles(method_metrics_df: DataFrame) -> DataFrame:
    """Compute the median, 90th and 99th percentiles of each method metric per language.

    The metrics are low-cardinality counts, so their histogram is small and gives exact nearest-rank percentiles.
    """
    metric_window = Window.partitionBy("language", "metric")
    histogram_df = (
        method_metrics_df.unpivot("language", THRESHOLD_METRICS, "metric", "value")
        .groupBy("language", "metric", "value")
        .count()
        .withColumns(
            {
                "so_far": F.sum("count").over(metric_window.orderBy("value")),
                "total": F.sum("count").over(metric_window),
            }
        )
    )
    return histogram_df.groupBy("language", "metric").agg(
        F.sum("count").alias("row_count"),
        F.max("value").alias("max_value"),
        *[
            F.expr(
                f"min(value) FILTER (WHERE so_far * 100 >= total * {percentile}) AS p{percentile}"
            )
            for percentile in PERCENTILES
        ],
    )


def estimate_distinct_counts(method_metrics_df: DataFrame) -> DataFrame:
    """Estimate distinct classes and methods per language and month. The ``all`` rows merge the monthly HLL sketches."""
    source_columns = {"classes": "class_name", "methods": "method_name"}
    monthly_sketches_df = method_metrics_df.groupBy(
        "language", F.substring("commit_date", 1, 7).alias("month")
    ).agg(
        F.count("*").alias("row_count"),
        *[
            F.hll_sketch_agg(F.xxhash64("repo", column), HLL_LG_CONFIG_K).alias(alias)
            for alias, column in source_columns.items()
        ],
    )
    return (
        monthly_sketches_df.withColumn(
            "commit_month", F.explode(F.array("month", F.lit("all")))
        )
        .groupBy("language", "commit_month")
        .agg(
            F.sum("row_count").alias("row_count"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(alias)).alias(alias)
                for alias in source_columns
            ],
        )
    )
