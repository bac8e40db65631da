"""Working trees on shared storage, one per ``<root>/repo=<name>/commit=<hash>`` folder.

Spark's built-in file sources skip empty files and names that start with a dot or an underscore. These are all common
in source trees, so this module provides a custom data source.
"""

from __future__ import annotations

import errno
import json
from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial
from urllib.parse import unquote_plus

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from treering.functions.per_row import with_row_udf_column
from treering.schemas import BINARY, BLOB_KEYS, BOOLEAN, FILE_KEYS, STRING, build_schema
from treering.session import get_parallelism
from treering.shipping import ship_package
from treering.task_files import open_root, read_bytes, write_bytes
from treering.workspace import Workspace, qualify_path, materialize

LISTING_BUDGET = 100_000
SPLIT_BYTES = 64 * 2**20
# Estimates for split planning, in bytes: the cost of opening a file and the size of an unlisted folder.
OPEN_COST_BYTES = 2**14
FOLDER_BYTES = 2**22
BATCH_BYTES = 2**21

_FILES_SCHEMA = build_schema((" ".join(FILE_KEYS), STRING), ("content", BINARY))
_FOLDER_PREFIXES = ["repo=", "commit="]
_INVALID_PATH_ERRNOS = {errno.ENAMETOOLONG, errno.ENOTDIR, errno.EISDIR, errno.EEXIST}
_UNSAFE_PATH_PATTERN = r"(?:\A|/)\.{0,2}(?:/|\z)|\x00"


def _write_file(root: str, path: str | None, content: bytes | None) -> bool:
    if path is None:
        return False
    try:
        write_bytes(root, path, content or b"")
    except OSError as error:
        if error.errno not in _INVALID_PATH_ERRNOS:
            raise
        return False
    return True


class WorkingTreeDataSource(DataSource):
    """Python data source used by :func:`scan`."""

    def schema(self) -> StructType:
        return _FILES_SCHEMA

    def reader(self, schema: StructType) -> TreeReader:
        return TreeReader(*json.loads(self.options["scan"]))


class TreeReader(DataSourceReader):
    """Plans similarly sized splits from a bounded listing. Any remaining folders are listed by the tasks."""

    def __init__(
        self,
        root: str,
        listing_budget: int,
        num_tasks: int,
        partition_filters: Sequence[list[str] | None] = (None, None),
    ) -> None:
        self._root = root
        self._budget = listing_budget
        self._tasks = num_tasks
        self._wanted = partition_filters

    def partitions(self) -> list[InputPartition]:
        folders, files = deque([("", None)]), []
        while folders and len(folders) + len(files) <= self._budget:
            for path, size in self._entries(folders.popleft()[0]):
                (folders if size is None else files).append((path, size))
        costs = {
            entry: FOLDER_BYTES if entry[1] is None else entry[1] + OPEN_COST_BYTES
            for entry in [*files, *folders]
        }
        splits = [[]]
        current_bytes = 0
        max_split_bytes = min(sum(costs.values()) / self._tasks, SPLIT_BYTES)
        for entry, cost in costs.items():
            if current_bytes and current_bytes + cost > max_split_bytes:
                splits.append([])
                current_bytes = 0
            splits[-1].append(entry)
            current_bytes += cost
        return list(map(InputPartition, splits))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        pending = list(partition.value)
        rows = []
        buffered_bytes = 0
        while pending:
            path, size = pending.pop()
            if size is None:
                pending += self._entries(path)
            else:
                *snapshot, file_path = path.split("/", 2)
                rows.append(
                    (
                        *map(_parse_partition_value, snapshot),
                        file_path,
                        read_bytes(self._root, path),
                    )
                )
                buffered_bytes += size + len(path)
            if rows and (buffered_bytes >= BATCH_BYTES or not pending):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, to_arrow_type(_FILES_SCHEMA))
                )
                rows, buffered_bytes = [], 0

    def _entries(self, folder: str) -> Iterator[tuple[str, int | None]]:
        """Yield ``(path, size)`` for each direct child that matches the filters. The size is None for folders."""
        filesystem, base = open_root(self._root)
        for entry in filesystem.get_file_info(
            fs.FileSelector(f"{base}/{folder}".rstrip("/"))
        ):
            path = entry.path[len(base) + 1 :]
            name = entry.base_name
            if (depth := path.count("/")) < len(_FOLDER_PREFIXES):
                matches_filter = (
                    self._wanted[depth] is None
                    or _parse_partition_value(name) in self._wanted[depth]
                )
                if (
                    matches_filter
                    and name.startswith(_FOLDER_PREFIXES[depth])
                    and entry.type == fs.FileType.Directory
                ):
                    yield path, None
            elif name != ".git" and entry.type in (
                fs.FileType.File,
                fs.FileType.Directory,
            ):
                yield path, entry.size


def _parse_partition_value(name: str) -> str:
    return unquote_plus(name.partition("=")[2])


def check_out(entries: DataFrame, blobs: DataFrame, checkouts: Workspace) -> DataFrame:
    """Write the snapshots out as working trees. Task retries are idempotent.

    Returns the rejected files: those whose paths would escape the checkout or are invalid on the file system.
    """
    path = F.expr(
        "concat('repo=', url_encode(repo), '/commit=', url_encode(commit_hash), '/', file_path)"
    )
    safe_path = F.when(~F.col("file_path").rlike(_UNSAFE_PATH_PATTERN), path)
    files = entries.distinct().join(blobs.dropDuplicates(BLOB_KEYS), BLOB_KEYS, "left")
    write_results = with_row_udf_column(
        files,
        "written",
        partial(_write_file, checkouts.path),
        BOOLEAN,
        safe_path,
        "content",
    )
    return materialize(write_results.where("NOT written").select(*FILE_KEYS))


def scan(
    spark: SparkSession,
    root: str,
    repos: list[str] | None = None,
    commits: list[str] | None = None,
    listing_budget: int = LISTING_BUDGET,
) -> DataFrame:
    """Read the path and ``content`` of every file in every working tree, excluding ``.git``.

    ``repos`` and ``commits`` prune partitions, so other folders are never opened. They are arguments rather than
    pushed-down filters because Spark 4.1 retains a Python source's pushed filters for later queries on the same
    DataFrame. Planning stops listing folders once it exceeds ``listing_budget`` entries.
    """
    ship_package(spark)
    spark.dataSource.register(WorkingTreeDataSource)
    reader_args = [
        qualify_path(spark, root),
        listing_budget,
        get_parallelism(spark),
        [repos, commits],
    ]
    return spark.read.load(
        format=WorkingTreeDataSource.name(),
        schema=_FILES_SCHEMA,
        scan=json.dumps(reader_args),
    )


def to_entries_and_blobs(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split files with inline content into tree entries and one blob per file. Null content is hashed as empty."""
    hashed = files.withColumn("blob_id", F.sha2(F.coalesce("content", F.lit(b"")), 256))
    return hashed.select(*FILE_KEYS, "blob_id"), hashed.select(*BLOB_KEYS, "content")


def to_lake_tables(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split scanned files into the lake's tree entries and deduplicated blobs."""
    entries, blobs = to_entries_and_blobs(files)
    return entries, blobs.dropDuplicates(BLOB_KEYS)
