"""Deduplicate file analysis across snapshots in which the inputs are identical.

A *variant* is a file path, its content and all the external context that its analysis depends on. Most commits leave
these unchanged, so there are far fewer variants than file rows, and work is done per variant wherever possible.

Joins between variants, such as caller to callee, run once per *page* of 64 snapshots. A paged row has a ``bits``
bitmask marking the snapshots of its page in which it is valid. Only results are expanded to one row per snapshot.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treering.analysis.timeline import LANE_KEY, PAGE_KEY, Timeline
from treering.concurrency import run_concurrently
from treering.operators import intervals
from treering.session import repartition_by_keys
from treering.workspace import materialize_bucketed

VARIANT_KEY = ["repo", "variant"]
VARIANT_CLASS_KEY = [*VARIANT_KEY, "file_path", "class_pos"]


def with_variant(files: DataFrame, *context_columns: str) -> DataFrame:
    """Add ``variant``, a hash of the file path and the given columns.

    The hash also includes ``era``, so a variant spans few pages and never becomes a hot key, even for long-lived files.
    """
    return files.withColumn(
        "variant",
        F.unhex(F.sha2(F.to_json(F.struct("era", "file_path", *context_columns)), 256)),
    )


def deduplicate_by_variant(versions: DataFrame) -> DataFrame:
    """Keep one arbitrary version per variant. All versions of a variant share the same ``LANE_KEY``."""
    return versions.dropDuplicates([*LANE_KEY, "variant"])


def deduplicate_per_page(paged_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate on the given columns within each page, merging the snapshot bitmasks with a bitwise OR."""
    return paged_df.groupBy(*PAGE_KEY, *columns).agg(F.bit_or("bits").alias("bits"))


@dataclass(frozen=True)
class ClassTable:
    """The ``classes`` of each variant with nested methods, and the ``placements`` that map variants to pages.

    Both are bucketed by ``VARIANT_KEY``, so joining them needs no shuffle.
    """

    timeline: Timeline
    placements: DataFrame
    classes: DataFrame

    @classmethod
    def build(
        cls, timeline: Timeline, versions: DataFrame, classes: DataFrame
    ) -> ClassTable:
        """Materialize each variant's placements (derived from its validity intervals) and classes as bucketed tables."""
        pages = intervals.in_pages(
            versions.select(*VARIANT_KEY, *intervals.INTERVAL_COLUMNS)
        )
        tables = (
            deduplicate_per_page(repartition_by_keys(pages, *VARIANT_KEY), "variant"),
            classes,
        )
        jobs = [partial(materialize_bucketed, table, VARIANT_KEY) for table in tables]
        return cls(timeline, *run_concurrently(versions.sparkSession, *jobs))

    def methods(self, *fields: str) -> DataFrame:
        """Explode the nested methods to one row per variant and method, reading only the given fields."""
        field_paths = ", ".join(f"methods.{field}" for field in fields)
        return self.classes.selectExpr(
            *VARIANT_CLASS_KEY,
            "class_name",
            "language",
            f"inline(arrays_zip({field_paths}))",
        )

    def in_pages(self, df: DataFrame) -> DataFrame:
        """Expand variant-level rows to one row per page that contains the variant."""
        return df.join(self.placements, VARIANT_KEY)

    def unpaged(self, paged_df: DataFrame, **derived_exprs: str) -> DataFrame:
        """Expand paged rows to one row per snapshot in which they are valid. See :meth:`Timeline.unpaged`."""
        return self.timeline.unpaged(paged_df, **derived_exprs)

    def in_snapshots(self, df: DataFrame) -> DataFrame:
        """Expand variant-level rows to one row per snapshot that contains the variant."""
        return self.unpaged(self.in_pages(df))
