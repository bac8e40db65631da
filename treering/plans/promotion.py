"""Write-audit-publish: each run has its own folder, and external readers find the current one via a fixed pointer path.

Layout under the root::

    runs/<publication>/<run>/processed/<table>/                        Parquet with all columns
    runs/<publication>/<run>/raw/<repo>/<commit_hash>/raw_metrics.json
    ledger/<publication>/                                              published runs, their folders and audit results
    current/<repo>/<branch>/CURRENT                                    see :mod:`treering.sinks.pointers`

Runs are ordered by their maximum start time (compared as a string) and then by ID, nulls first. Only pointers are ever
overwritten and nothing is deleted, so multiple processes can publish to the same root.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from treering.concurrency import run_concurrently
from treering.functions.paths import folder_name
from treering.functions.per_row import with_row_udf_column
from treering.operators.joins import join_null_safe, union_all
from treering.operators.ordering import top_n_per_group
from treering.reports.audit import incomplete_uploads
from treering.schemas import (
    BOOLEAN,
    BRANCH_KEYS,
    LONG,
    RESULT_SCHEMAS,
    RUN_KEYS,
    SNAPSHOT_KEYS,
    STRING,
    STRINGS,
    build_schema,
)
from treering.session import repartition_by_keys
from treering.sinks import pointers
from treering.sinks.folders import PARQUET, write_files
from treering.sinks.raw import write_named_documents
from treering.sinks.tables import balanced
from treering.sources.folders import parquet_rows
from treering.sources.published import read_if_exists
from treering.task_files import files_below
from treering.workspace import Workspace, qualify_path, materialize

RAW_FILE = "raw_metrics.json"

_LEDGER_SCHEMA = build_schema(
    (" ".join([*RUN_KEYS, "folder"]), STRING), ("rank", STRINGS), ("sound", BOOLEAN)
)


class PromotedRuns:
    """Manages the runs published under a root path."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self.root = qualify_path(spark, root)

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Write the runs in the five result tables, audit the output, and promote each branch's latest valid run.

        A republished run is written to a new folder, which supersedes the previous one if it passes the audit.
        """
        publication = Workspace(
            self._spark, f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}", f"{self.root}/runs"
        )
        run_hash = F.left(F.sha2(F.to_json(F.struct(*RUN_KEYS)), 256), F.lit(32))
        document_path = F.concat_ws(
            "/",
            run_hash,
            F.lit("raw"),
            *map(folder_name, SNAPSHOT_KEYS),
            F.lit(RAW_FILE),
        )

        def write_table(name: str) -> DataFrame:
            sorted_df = (
                balanced(tables[name], RUN_KEYS)
                .sortWithinPartitions(*RUN_KEYS)
                .withColumn("run", run_hash)
            )
            write_files(
                sorted_df,
                publication.path,
                ["run"],
                lambda key: f"{key[0]}/processed/{name}",
                PARQUET,
            )
            folder_col = F.concat(F.lit(f"runs/{publication.name}/"), run_hash).alias(
                "folder"
            )
            return self._read_tables(
                tables[name].select(*RUN_KEYS).distinct().select(folder_col),
                [name],
                RESULT_SCHEMAS[name],
            )

        *written_dfs, _ = run_concurrently(
            self._spark,
            *[partial(write_table, name) for name in RESULT_SCHEMAS],
            lambda: write_named_documents(tables, publication.path, document_path),
        )
        ledger_path = f"{self.root}/ledger/{publication.name}"
        _audit_runs(dict(zip(RESULT_SCHEMAS, written_dfs))).write.parquet(ledger_path)
        pointers.promote_runs(
            read_if_exists(self._spark, ledger_path, _LEDGER_SCHEMA).filter("sound"),
            self.root,
        )

    def current_folder(self, repo: str, branch: str) -> str | None:
        """Return the folder of a branch's current run, or None if it has no current run."""
        branch_df = self._spark.range(1).select(
            F.lit(repo).alias("repo"), F.lit(branch).alias("branch")
        )
        relative_path = (
            pointers.with_current_folder(branch_df, self.root).collect()[0].current
        )
        return relative_path and f"{self.root}/{relative_path}"

    def folders(self) -> DataFrame:
        """Return each run folder with its ``status``: ``current``, ``expirable`` if older than current, else ``held``."""
        ledger_df = read_if_exists(self._spark, f"{self.root}/ledger/*", _LEDGER_SCHEMA)
        pointers_df = materialize(
            pointers.with_current_folder(
                ledger_df.select(*BRANCH_KEYS).distinct(), self.root
            )
        )
        current_df = pointers_df.join(
            ledger_df.selectExpr("folder AS current", "rank AS current_rank"), "current"
        )
        status_expr = "CASE WHEN folder = current THEN 'current' WHEN rank < current_rank THEN 'expirable' ELSE 'held' END"
        return ledger_df.join(current_df, BRANCH_KEYS, "left").selectExpr(
            *RUN_KEYS, "folder", f"{status_expr} AS status"
        )

    def expirable_folders(self) -> DataFrame:
        """Return the ``path`` of each folder that is safe to expire. Pointers only advance, so none can become current."""
        return (
            self.folders()
            .filter("status = 'expirable'")
            .select(F.concat(F.lit(f"{self.root}/"), "folder").alias("path"))
        )

    def inventory(self) -> DataFrame:
        """Return each run's status, raw document count and row count, using its current folder or else its latest."""
        runs_df = materialize(
            top_n_per_group(
                self.folders(),
                RUN_KEYS,
                [F.expr("status != 'current'"), F.desc("folder")],
                1,
            )
        )
        table_rows_df = self._read_tables(
            runs_df, RESULT_SCHEMAS, build_schema(("repo", STRING))
        )
        return (
            with_row_udf_column(
                repartition_by_keys(runs_df, "folder"),
                "raw_documents",
                partial(_count_documents, self.root),
                LONG,
                "folder",
            )
            .join(table_rows_df.groupBy("folder").count(), "folder", "left")
            .selectExpr(
                *RUN_KEYS, "status", "raw_documents", "coalesce(count, 0) AS table_rows"
            )
        )

    def _read_tables(
        self, runs_df: DataFrame, table_names: Iterable[str], read_schema: StructType
    ) -> DataFrame:
        """Read the ``read_schema`` columns of the given tables from each run's folder, adding a ``folder`` column."""
        tables_df = runs_df.select(
            "folder", F.explode(F.lit(list(table_names))).alias("name")
        )
        paths_df = repartition_by_keys(
            tables_df.selectExpr("folder || '/processed/' || name || '/' AS path"),
            "path",
        )
        output_schema = StructType([*read_schema, *build_schema(("folder", STRING))])
        return parquet_rows(
            paths_df,
            self.root,
            output_schema,
            lambda path: {"folder": path.partition("/processed/")[0]},
        )


def _audit_runs(tables: Mapping[str, DataFrame]) -> DataFrame:
    start_times_df = union_all(
        df.select(*RUN_KEYS, "folder", "execution_started_at") for df in tables.values()
    )
    runs_df = start_times_df.groupBy(*RUN_KEYS, "folder").agg(
        F.expr("array(max(execution_started_at), execution_id, folder) AS rank")
    )
    invalid_runs_df = (
        incomplete_uploads(tables).selectExpr(*RUN_KEYS, "false AS sound").distinct()
    )
    return join_null_safe(runs_df, invalid_runs_df, RUN_KEYS, "left").fillna(
        True, ["sound"]
    )


def _count_documents(root: str, folder: str) -> int:
    return sum(
        path.endswith(f"/{RAW_FILE}") for path in files_below(root, f"{folder}/raw")
    )
