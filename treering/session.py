"""SparkSession setup for the CLI, and repartitioning helpers."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # A blob or class shared by most files is a hot join key; split skewed partitions even if that adds a shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Paths and hashes compress so well that a table's on-disk size greatly underestimates its broadcast size.
    "spark.sql.sources.fileCompressionFactor": "5",
    # An analysis compiles several hundred codegen classes and reuses them across loop iterations.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every column expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The configuration affects only performance, not job results."""
    builder = SparkSession.builder.appName("treering").config(
        map={**DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy stages, where size-based coalescing would eliminate parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` into :func:`get_parallelism` partitions. A later join or groupBy on them needs no shuffle."""
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def num_partitions_for_size(
    spark: SparkSession, total_size: int, target_size: int
) -> int:
    """Return the smallest multiple of the core count that keeps each partition at or below roughly ``target_size``."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(math.ceil(total_size / target_size / num_cores), 1)


def repartition_by_size(
    df: DataFrame, total_size: int, target_size: int, *keys: Column | str
) -> DataFrame:
    """Repartition like :func:`repartition_by_keys`, but into :func:`num_partitions_for_size` partitions."""
    return df.repartition(
        num_partitions_for_size(df.sparkSession, total_size, target_size), *keys
    )
