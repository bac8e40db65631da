"""Order-dependent calculations that scale to groups of any size.

A window function processes each group in a single task. Here the rows are first range-partitioned into similarly sized
partitions, so a large group spans many of them. Windows run within each partition, and per-partition aggregates supply
the offsets for later partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treering.operators.joins import join_null_safe
from treering.workspace import materialize

SortOrder = Sequence[Column | str]


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima that include the current row, along with ``group_size``.

    ``order_by`` must define a total order within each group.
    """
    maxima = maxima or {}
    aggregates = [(name, F.sum, value) for name, value in sums.items()]
    aggregates += [(name, F.max, value) for name, value in maxima.items()]
    keys = [*group_cols, "_slice"]
    # Range boundaries are sampled, so materialize the partitions to keep both downstream plans consistent.
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )

    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*keys)
        .agg(
            F.count("*").alias("_rows"),
            *[agg_func(value).alias(name) for name, agg_func, value in aggregates],
        )
        .select(
            *keys,
            F.sum("_rows").over(group_window).alias("group_size"),
            *[
                agg_func(name).over(preceding_window).alias(f"_before_{name}")
                for name, agg_func, _ in aggregates
            ],
        )
    )

    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_totals = partitioned.withColumns(
        {
            name: agg_func(value).over(running_window)
            for name, agg_func, value in aggregates
        }
    )
    totals = {
        name: F.zeroifnull(name) + F.zeroifnull(f"_before_{name}") for name in sums
    }
    totals |= {name: F.greatest(name, f"_before_{name}") for name in maxima}
    return (
        join_null_safe(local_totals, offsets, keys)
        .withColumns(totals)
        .select(*df.columns, *totals, "group_size")
    )


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, and ``group_size``."""
    return with_running_aggregates(df, group_cols, order_by, {"position": F.lit(1)})


def assign_ordered_ids(df: DataFrame, order_by: SortOrder, id_col: str) -> DataFrame:
    """Materialize the rows with unique IDs that increase in the given total order and are consecutive per partition."""
    return materialize(
        df.orderBy(*order_by).withColumn(id_col, F.monotonically_increasing_id())
    )


def with_lag(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    column: str,
    alias: str,
) -> DataFrame:
    """Add the previous row's value of ``column`` as ``alias``, or null for the first row of each group."""
    numbered = with_row_number(df, group_cols, order_by)
    shifted = numbered.select(
        *group_cols,
        (F.col("position") + 1).alias("position"),
        F.col(column).alias(alias),
    )
    return join_null_safe(numbered, shifted, [*group_cols, "position"], "left").select(
        *df.columns, alias
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number as ``place``.

    For small ``n``, Spark applies the limit to each input partition before the shuffle, so large groups need no range
    partitioning.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)
