"""Branch history stored as one row per file version (SCD Type 2), for point-in-time lookups at any commit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treering.analysis.files import compute_blob_metrics, classify_entries
from treering.generations import GenerationStore
from treering.history.commits import BRANCH_COMMIT
from treering.operators.intervals import points_to_intervals, merge_adjacent_intervals
from treering.operators.joins import join_aggregated
from treering.operators.ordering import with_row_number
from treering.schemas import BLOB_KEYS, BRANCH_KEYS, SNAPSHOT_KEYS
from treering.sources.tables import SourceExport
from treering.workspace import materialize, scratch_scope

VERSION_METRICS = ["loc", "complexity_signal"]

_BRANCH_FILE_KEY = [*BRANCH_KEYS, "file_path"]


class VersionHistory:
    """Manages the ``versions`` and ``commits`` tables in the latest generation under a root.

    Commits are numbered from 1 in branch log order. A version is a maximal range of consecutive commits in which a
    path points to the same blob, so renaming a file ends a version and restoring earlier content starts a new one.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._generations = GenerationStore(spark, root, "versions")

    def rebuild(self, export: SourceExport) -> VersionHistory:
        """Write both tables, sorted by branch so that lookups can skip the data files of other branches."""
        commit_log = export.commits.select(*BRANCH_COMMIT, "log_position").distinct()
        with self._generations.writing() as generation, scratch_scope():
            ranked = with_row_number(
                commit_log, BRANCH_KEYS, ["log_position", "commit_hash"]
            )
            commits = materialize(
                ranked.selectExpr(
                    *BRANCH_COMMIT,
                    "position AS step",
                    "position = group_size AS is_head",
                )
            )
            tables = {
                "commits": commits.selectExpr(
                    *BRANCH_COMMIT, "int(step) AS commit_index"
                ).orderBy(*BRANCH_COMMIT),
                "versions": materialize(_build_versions(commits, export)).orderBy(
                    *_BRANCH_FILE_KEY, "from_index"
                ),
            }
            for name, df in tables.items():
                df.write.parquet(f"{generation.path}/{name}")
        return self

    def versions(self) -> DataFrame:
        """Return all versions with their commit range and status: ``current``, ``modified`` or ``removed``."""
        return self._read("versions")

    def files_as_of(self, repo: str, branch: str, commit_hash: str) -> DataFrame:
        """Return the file versions that are valid at the given commit of a branch."""
        branch_filter = (F.col("repo") == repo) & (F.col("branch") == branch)
        commit = (
            self._read("commits")
            .filter(branch_filter & (F.col("commit_hash") == commit_hash))
            .first()
        )
        if commit is None:
            raise LookupError(f"Branch {branch} of {repo} has no commit {commit_hash}.")
        return (
            self.versions()
            .filter(branch_filter)
            .filter(f"{commit.commit_index} BETWEEN from_index AND to_index")
        )

    def _read(self, table: str) -> DataFrame:
        if (current_path := self._generations.current()) is None:
            raise FileNotFoundError(
                f"No version history has been written to {self._generations.root}."
            )
        return self._spark.read.parquet(f"{current_path}/{table}")


def _build_versions(commits: DataFrame, export: SourceExport) -> DataFrame:
    version_keys = [*_BRANCH_FILE_KEY, "blob_id"]
    commit_files = classify_entries(export.entries).join(commits, SNAPSHOT_KEYS)
    intervals = materialize(
        merge_adjacent_intervals(
            points_to_intervals(commit_files, version_keys), version_keys
        )
    )
    successors = intervals.selectExpr(
        *_BRANCH_FILE_KEY, "first - 1 AS last", "true AS replaced"
    )
    version_ranges = (
        intervals.join(successors, [*_BRANCH_FILE_KEY, "last"], "left")
        .join(
            commits.selectExpr(
                *BRANCH_KEYS, "step AS first", "commit_hash AS from_commit"
            ),
            [*BRANCH_KEYS, "first"],
        )
        .join(
            commits.selectExpr(
                *BRANCH_KEYS, "step AS last", "commit_hash AS to_commit", "is_head"
            ),
            [*BRANCH_KEYS, "last"],
        )
    )
    return join_aggregated(
        version_ranges,
        compute_blob_metrics(export.blobs, VERSION_METRICS),
        BLOB_KEYS,
        "left",
    ).selectExpr(
        *_BRANCH_FILE_KEY,
        "int(first) AS from_index",
        "int(last) AS to_index",
        "from_commit",
        "to_commit",
        "blob_id",
        "CASE WHEN is_head THEN 'current' WHEN replaced THEN 'modified' ELSE 'removed' END AS end_reason",
        *[f"coalesce({metric}, 0) AS {metric}" for metric in VERSION_METRICS],
    )
