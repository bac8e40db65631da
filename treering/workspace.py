"""Scratch space on shared storage, and lineage truncation that tolerates executor loss.

This is the only module in the library that deletes files, and it does so only inside uniquely named folders created by
the same process.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from treering.session import get_parallelism

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scratch_scope: ContextVar[list[DataFrame]] = ContextVar("scratch_scope")


def _resolve_hadoop_path(context: SparkContext, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(context._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that the driver, executors and catalog all resolve the same way."""
    return _resolve_hadoop_path(spark.sparkContext, path)[1].toString()


def list_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of the files and folders that match a glob pattern."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark.sparkContext, pattern)
    return [
        status.getPath().getName()
        for status in filesystem.globStatus(hadoop_path) or ()
    ]


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a glob pattern."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark.sparkContext, pattern)
    return bool(filesystem.globStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    filesystem.mkdirs(hadoop_path)


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    with closing(filesystem.create(hadoop_path, False)) as file:
        file.write(content)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Return the contents of a small file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    with closing(filesystem.open(hadoop_path)) as file:
        return bytes(file.readAllBytes())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Publish a fully written file or folder by renaming it to ``target``, which must not exist."""
    filesystem, target_path = _resolve_hadoop_path(spark.sparkContext, target)
    filesystem.mkdirs(target_path.getParent())
    if filesystem.exists(target_path) or not filesystem.rename(
        _resolve_hadoop_path(spark.sparkContext, source)[1], target_path
    ):
        raise OSError(f"Could not publish {source} as {target}")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file://{tempfile.gettempdir()}"


@cache
def _get_application_folder(context: SparkContext, parent: str) -> str:
    filesystem, hadoop_path = _resolve_hadoop_path(
        context, f"{parent}/treering-{uuid4().hex}"
    )
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return hadoop_path.toString()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage. Data written there is deleted when the application exits."""
    return f"{_get_application_folder(spark.sparkContext, get_shared_folder(spark))}/{label}_{uuid4().hex}"


class Workspace:
    """A new, uniquely named folder in which a job can write and delete files."""

    def __init__(
        self, spark: SparkSession, label: str, parent: str | None = None
    ) -> None:
        """Create a persistent folder under ``parent`` if given, otherwise a temporary one in the application's scratch space."""
        self._context = spark.sparkContext
        path = (
            f"{parent}/{label}_{uuid4().hex}"
            if parent
            else new_scratch_path(spark, label)
        )
        filesystem, hadoop_path = _resolve_hadoop_path(self._context, path)
        filesystem.mkdirs(hadoop_path)
        self.path: str = hadoop_path.toString()
        self.name: str = hadoop_path.getName()

    def matching(self, pattern: str) -> list[str]:
        """Return the workspace-relative paths that match a glob pattern."""
        filesystem, hadoop_path = _resolve_hadoop_path(
            self._context, f"{self.path}/{pattern}"
        )
        statuses = filesystem.globStatus(hadoop_path) or ()
        return [
            status.getPath().toString().removeprefix(f"{self.path}/")
            for status in statuses
        ]

    def remove(self, relative_path: str) -> None:
        """Recursively delete a file or folder inside this workspace."""
        filesystem, hadoop_path = _resolve_hadoop_path(
            self._context, f"{self.path}/{relative_path}"
        )
        if not hadoop_path.toString().rstrip("/").startswith(f"{self.path}/"):
            raise ValueError(f"{relative_path!r} is not inside {self.path}")
        filesystem.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads from it.

    Unlike a checkpoint, the table supports nested schema pruning and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return _register_scratch_table(spark.read.schema(rows.schema).parquet(path), path)


def materialize_bucketed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize ``rows`` bucketed by ``keys``, so joins and aggregations on exactly those keys avoid a shuffle.

    The keys must not be skewed, since a bucket is never split. Spark reads bucketing metadata only from the catalog, so
    the data is registered as an external table and then immediately dropped, which leaves its files in place.
    """
    spark = rows.sparkSession
    table_name = f"treering_scratch_{uuid4().hex}"
    path = new_scratch_path(spark, "table")
    num_buckets = get_parallelism(spark)
    rows.repartition(num_buckets, *keys).write.bucketBy(num_buckets, *keys).saveAsTable(
        table_name, "parquet", path=path
    )
    try:
        return _register_scratch_table(spark.table(table_name).hint("merge"), path)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _register_scratch_table(table: DataFrame, path: str) -> DataFrame:
    _scratch_tables[table] = path
    _scratch_scope.get([]).append(table)
    return table


def materialize_and_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count those that match a SQL condition in the same pass."""
    observation = Observation()
    table = materialize(
        rows.observe(observation, F.expr(f"count_if({condition}) AS matches"))
    )
    return table, observation.get["matches"]


def release(*tables: DataFrame) -> None:
    """Delete scratch tables that will not be read again. DataFrames not returned by :func:`materialize` or its variants are ignored."""
    for table in tables:
        if path := _scratch_tables.pop(table, None):
            filesystem, hadoop_path = _resolve_hadoop_path(
                table.sparkSession.sparkContext, path
            )
            filesystem.delete(hadoop_path, True)


@contextmanager
def scratch_scope() -> Iterator[list[DataFrame]]:
    """On exit, release the scratch tables created in the block, except those added to the yielded list."""
    created_tables, retained_tables = [], []
    token = _scratch_scope.set(created_tables)
    try:
        yield retained_tables
    finally:
        _scratch_scope.reset(token)
        _scratch_scope.get([]).extend(retained_tables)
        release(*(table for table in created_tables if table not in retained_tables))


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup at the end of each job, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)
