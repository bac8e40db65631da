"""Estimate task counts for tree analysis, so that a larger lake produces more tasks rather than larger ones.

Trees and sources compress so well that on-disk size is a poor estimate. Instead, each table is measured once and
its size is cached.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from treering.session import get_parallelism, num_partitions_for_size
from treering.workspace import session_settings

ENTRIES_PER_TASK = 250_000
CONTENT_BYTES_PER_TASK = 48 * 2**20

_sizes: WeakKeyDictionary[DataFrame, dict[str, int]] = WeakKeyDictionary()


def _tasks(df: DataFrame, size_expr: str, size_per_task: int) -> int:
    spark = df.sparkSession
    cached_sizes = _sizes.setdefault(df, {})
    if size_expr not in cached_sizes:
        cached_sizes[size_expr] = df.selectExpr(size_expr).first()[0] or 0
    return max(
        get_parallelism(spark),
        num_partitions_for_size(spark, cached_sizes[size_expr], size_per_task),
    )


def estimate_tasks_for_entries(entries: DataFrame) -> int:
    """Estimate the number of tasks for the tree entries from their row count."""
    return _tasks(entries, "count(*)", ENTRIES_PER_TASK)


def estimate_tasks_for_blobs(blobs: DataFrame) -> int:
    """Estimate the number of tasks for the blobs from their total content size."""
    return _tasks(blobs, "sum(octet_length(content))", CONTENT_BYTES_PER_TASK)


def scale_partitions_for(
    entries: DataFrame, blobs: DataFrame
) -> AbstractContextManager[None]:
    """Return a context manager that gives shuffles and bucketed tables enough partitions for the input size."""
    spark = entries.sparkSession
    num_tasks = max(
        estimate_tasks_for_entries(entries), estimate_tasks_for_blobs(blobs)
    )
    return session_settings(
        spark,
        (
            {"spark.sql.shuffle.partitions": str(num_tasks)}
            if num_tasks > get_parallelism(spark)
            else {}
        ),
    )
