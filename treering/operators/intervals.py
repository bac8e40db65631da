"""Operations on tables whose rows are valid for an interval of steps, from ``first`` to ``last`` inclusive.

Steps are bucketed into *eras*, and no interval crosses an era boundary. With the era among their keys, the joins and
windows here process at most ``ERA_STEPS`` intervals per entity at once, regardless of history length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treering.operators.joins import join_aggregated

PAGE_STEPS = 64
ERA_STEPS = 16 * PAGE_STEPS
INTERVAL_COLUMNS = ["first", "last"]


def points_to_intervals(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse consecutive ``step`` values into maximal intervals per key and ``era``. Duplicate points are allowed.

    Each task first aggregates its points into one bitmask per key and page, so a long interval is shuffled as only a
    few rows.
    """
    pages = points.groupBy(*keys, F.expr(f"step DIV {PAGE_STEPS} AS page")).agg(
        F.expr(f"bit_or(shiftleft(1L, int(step % {PAGE_STEPS}))) AS bits")
    )
    runs = pages.selectExpr(
        *keys,
        f"page DIV {ERA_STEPS // PAGE_STEPS} AS era",
        "page",
        "bits",
        f"explode(sequence(0, {PAGE_STEPS - 1})) AS start",
    ).filter("getbit(bits & ~shiftleft(bits, 1), start) = 1")
    run_length = "instr(reverse(bin(shiftrightunsigned(bits, start))) || '0', '0') - 1"
    run_start = f"page * {PAGE_STEPS} + start"
    return merge_adjacent_intervals(
        runs.selectExpr(
            *keys,
            "era",
            f"{run_start} AS first",
            f"{run_start} + {run_length} - 1 AS last",
        ),
        [*keys, "era"],
    )


def merge_adjacent_intervals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge adjacent intervals for each key. The input intervals must not overlap."""
    window = Window.partitionBy(*keys).orderBy("first")
    # Gaps and islands: all intervals in a contiguous run have the same number of uncovered steps before them.
    island_id = F.col("last") - F.sum(F.expr("last - first + 1")).over(window)
    islands = df.withColumn("uncovered", island_id).groupBy(*keys, "uncovered")
    return islands.agg(F.min("first").alias("first"), F.max("last").alias("last")).drop(
        "uncovered"
    )


def find_exclusive_intervals(
    intervals: DataFrame, keys: Sequence[str], owner_col: str, weight: str = "1"
) -> DataFrame:
    """Return each key's maximal intervals where the total active weight is one, with the active row's ``owner_col``."""
    events = intervals.selectExpr(
        *keys,
        f"stack(2, first, {weight}, struct(last, {owner_col}), last + 1, -{weight}, null) AS (first, change, claim)",
    )
    window = Window.partitionBy(*keys).orderBy("first")
    segments = (
        events.groupBy(*keys, "first")
        .agg(F.sum("change").alias("change"), F.max("claim").alias("claim"))
        .select(
            *keys,
            "first",
            (F.lead("first").over(window) - 1).alias("last"),
            F.sum("change").over(window).alias("weight"),
            # When only one interval is active, it is the one with the latest end so far.
            F.max("claim").over(window)[owner_col].alias(owner_col),
        )
    )
    return merge_adjacent_intervals(segments.filter("weight = 1"), [*keys, owner_col])


def join_overlapping(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join rows with equal keys and overlapping intervals, returning the intersection of each pair."""
    joined = join_aggregated(
        left,
        right.withColumnsRenamed({"first": "other_first", "last": "other_last"}),
        keys,
    )
    intersection = {
        "first": F.greatest("first", "other_first"),
        "last": F.least("last", "other_last"),
    }
    return (
        joined.withColumns(intersection)
        .filter("first <= last")
        .drop("other_first", "other_last")
    )


def split_at_item_boundaries(df: DataFrame, items_col: str) -> DataFrame:
    """Split each row's interval where an item in ``items_col`` starts or ends. Each segment keeps its active items."""
    boundaries = f"sort_array(array_union(array(first, last + 1), {items_col}.first || transform({items_col}.last, at -> at + 1)))"
    other_cols = df.drop(*INTERVAL_COLUMNS).columns
    segments = df.withColumn("borders", F.expr(boundaries)).selectExpr(
        *other_cols,
        "inline(transform(slice(borders, 2, size(borders)), (at, n) -> (borders[n] AS first, at - 1 AS last)))",
    )

    def is_active(item: Column) -> Column:
        return F.col("first").between(item["first"], item["last"])

    return segments.withColumn(
        items_col,
        F.transform(
            F.filter(items_col, is_active),
            lambda item: item.dropFields(*INTERVAL_COLUMNS),
        ),
    )


def in_pages(df: DataFrame) -> DataFrame:
    """Explode each interval into one row per ``page`` it overlaps, with a ``bits`` mask of the steps it covers."""
    page_start = f"page * {PAGE_STEPS}"
    trailing_zeros = f"int(greatest(first - {page_start}, 0))"
    leading_zeros = f"int(greatest({page_start} + {PAGE_STEPS - 1} - last, 0))"
    pages = df.selectExpr(
        "*", f"explode(sequence(first DIV {PAGE_STEPS}, last DIV {PAGE_STEPS})) AS page"
    )
    return pages.withColumn(
        "bits",
        F.expr(
            f"shiftleft(-1L, {trailing_zeros}) & shiftrightunsigned(-1L, {leading_zeros})"
        ),
    ).drop(*INTERVAL_COLUMNS)
