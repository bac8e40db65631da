"""Order snapshots so that a file is stored as a few *versions* with validity intervals instead of one row per snapshot.

Results do not depend on the order. Commit log order produces the fewest versions, roughly one per change.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treering.analysis.files import classify_entries
from treering.concurrency import run_concurrently
from treering.operators.intervals import (
    ERA_STEPS,
    PAGE_STEPS,
    split_at_item_boundaries,
    in_pages,
    points_to_intervals,
)
from treering.operators.joins import find_skewed_keys, union_all
from treering.operators.ordering import assign_ordered_ids
from treering.schemas import SNAPSHOT_KEYS, SOURCE_KEYS
from treering.session import repartition_by_keys
from treering.workspace import materialize, materialize_bucketed

PAGE_KEY = ["repo", "page"]
ERA_KEY = ["repo", "era"]
# The bucketing key for versions and blob facts (``lane`` is the salt), and the unique key of a version.
LANE_KEY = [*SOURCE_KEYS, "lane"]
VERSION_KEY = [*LANE_KEY, "era", "file_path", "since"]
# Skew threshold: a blob with more tree entries than this is salted across several lanes.
ENTRIES_PER_LANE = 100_000


@dataclass(frozen=True)
class Timeline:
    """A materialized mapping from snapshot to ``step`` number. Steps within a repository are mostly consecutive."""

    steps: DataFrame

    @classmethod
    def of(cls, files: DataFrame, commits: DataFrame | None = None) -> Timeline:
        """Number the snapshots in ``files``, ordered by branch and log position where ``commits`` provides them."""
        snapshots = files.select(*SNAPSHOT_KEYS).distinct()
        sort_keys = SNAPSHOT_KEYS
        if commits is not None:
            inputs = [
                files.selectExpr(*SNAPSHOT_KEYS, "true AS used"),
                commits.select(*SNAPSHOT_KEYS, _commit_sort_key()),
            ]
            positions = (
                union_all(inputs)
                .groupBy(*SNAPSHOT_KEYS)
                .agg(F.max("used").alias("used"), F.min("place").alias("place"))
            )
            snapshots = positions.filter("used")
            sort_keys = ["repo", "place", "commit_hash"]
        return cls(
            assign_ordered_ids(snapshots, sort_keys, "step").select(
                *SNAPSHOT_KEYS, "step"
            )
        )

    def with_intervals(self, files: DataFrame) -> DataFrame:
        """Add the ``era`` and a validity interval covering only the row's own snapshot."""
        intervals = self.steps.selectExpr(
            *SNAPSHOT_KEYS,
            f"step DIV {ERA_STEPS} AS era",
            "step AS first",
            "step AS last",
        )
        return files.join(intervals, SNAPSHOT_KEYS)

    def versions(self, files: DataFrame, *content_columns: str) -> DataFrame:
        """Collapse rows with identical ``content_columns`` in consecutive snapshots into validity intervals."""
        return points_to_intervals(
            files.join(self.steps, SNAPSHOT_KEYS), ["repo", *content_columns]
        )

    def unpaged(self, paged_df: DataFrame, **derived_exprs: str) -> DataFrame:
        """Expand rows with a ``page`` and a ``bits`` bitmask to one row per snapshot in which they are valid.

        ``derived_exprs`` defines extra columns as SQL expressions, which can reference ``slot``, the snapshot's bit index.
        """
        pages = self.steps.selectExpr(
            *SNAPSHOT_KEYS,
            f"step DIV {PAGE_STEPS} AS page",
            f"int(step % {PAGE_STEPS}) AS slot",
        )
        expanded_df = paged_df.join(pages, PAGE_KEY).filter("getbit(bits, slot) = 1")
        derived_columns = [
            F.expr(expression).alias(name) for name, expression in derived_exprs.items()
        ]
        return expanded_df.select(
            *SNAPSHOT_KEYS, *paged_df.drop(*PAGE_KEY, "bits").columns, *derived_columns
        )

    def in_snapshots(self, df: DataFrame, *columns: str) -> DataFrame:
        """Expand each validity interval to one row per snapshot, keeping the given columns."""
        return self.unpaged(in_pages(df.select("repo", "first", "last", *columns)))


def _commit_sort_key() -> Column:
    """Pack the branch hash and log position into one sort key. A hash collision only interleaves the branches."""
    return F.expr(
        "shiftleft(bigint(hash(branch)), 32) + greatest(log_position, 0) AS place"
    )


@dataclass(frozen=True)
class SourceHistory:
    """The ``versions`` of the source files in selected languages, and the ``facts`` extracted from their blobs.

    Both are bucketed by ``LANE_KEY``, so joining them or grouping by ``VERSION_KEY`` needs no shuffle. Skewed blobs
    (those shared by many files) are salted: their versions are spread across lanes and their facts replicated to each.
    """

    timeline: Timeline
    versions: DataFrame
    facts: DataFrame

    @classmethod
    def of(
        cls,
        entries: DataFrame,
        commits: DataFrame | None,
        languages: Sequence[str],
        build_facts: Callable[[], DataFrame],
    ) -> SourceHistory:
        """Compute and materialize the file versions and blob facts concurrently."""
        files = classify_entries(entries, languages)
        num_salts = F.coalesce("lanes", F.lit(1))
        skewed_keys = F.broadcast(
            materialize(find_skewed_keys(files, SOURCE_KEYS, ENTRIES_PER_LANE))
        )

        def materialize_salted(df: DataFrame, salt: Column) -> DataFrame:
            salted_df = df.join(skewed_keys, SOURCE_KEYS, "left").withColumn(
                "lane", salt
            )
            return materialize_bucketed(salted_df.drop("lanes"), LANE_KEY)

        def materialize_versions() -> tuple[Timeline, DataFrame]:
            timeline = Timeline.of(files, commits)
            versions = timeline.versions(
                files, "file_path", "blob_id", "language"
            ).withColumn("since", F.col("first"))
            return timeline, materialize_salted(
                versions, F.pmod(F.xxhash64("file_path", "era"), num_salts)
            )

        timeline_and_versions, facts = run_concurrently(
            entries.sparkSession,
            materialize_versions,
            lambda: materialize_salted(
                build_facts(), F.explode(F.sequence(F.lit(0), num_salts - 1))
            ),
        )
        return cls(*timeline_and_versions, facts)

    def in_versions(self, *expressions: str) -> DataFrame:
        """Evaluate SQL expressions on the facts and join the result to every version of the same blob."""
        return self.versions.join(
            self.facts.selectExpr(*LANE_KEY, *expressions), LANE_KEY
        )


def attach_interval_items(
    versions: DataFrame, items_df: DataFrame, items_col: str
) -> DataFrame:
    """Collect each version's distinct ``items_col`` values into a sorted array, and split the version where they change.

    Each item is a struct whose interval lies within its version's interval. The result is partitioned by ``LANE_KEY``.
    """
    non_key_aggs = [
        F.first(name, ignorenulls=True).alias(name)
        for name in versions.drop(*VERSION_KEY).columns
    ]
    combined_df = repartition_by_keys(
        union_all([versions, items_df.select(*VERSION_KEY, items_col)]), *LANE_KEY
    )
    grouped_df = combined_df.groupBy(*VERSION_KEY).agg(
        *non_key_aggs, F.sort_array(F.collect_set(items_col)).alias(items_col)
    )
    return split_at_item_boundaries(grouped_df, items_col).withColumn(
        "since", F.col("first")
    )
