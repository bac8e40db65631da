"""Streaming source that discovers new files through manifests instead of listing the landing folder.

A writer puts a *wave* (a batch of JSON Lines files) in a new folder, then commits it by adding the next numbered
manifest, which names that folder. The stream offset is simply the number of manifests read. Each trigger checks for new
manifests and lists only their waves, so its cost does not grow with the landing folder and incomplete waves are never
read.
"""

from __future__ import annotations

import io
import json
import sys
from collections.abc import Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from treering.generations import MARKER_NAME_FORMAT, GenerationStore
from treering.task_files import open_root
from treering.workspace import Workspace, qualify_path

WAVE_LABEL = "wave"
SPLIT_BYTES = 32 * 2**20
# Estimated cost of opening a file, expressed in bytes read.
OPEN_COST_BYTES = 2**18
# Documents repeat their keys and field names in every row, so the compression ratio is high.
GZIP_RATIO = 20
BATCH_BYTES = 2**21

# Unwrap the cache so the function can be pickled by value.
_open_root_uncached = open_root.__wrapped__


def create_wave(
    spark: SparkSession, landing_path: str
) -> AbstractContextManager[Workspace]:
    """Return a context manager for a new wave folder, which is committed if the block exits without an error."""
    return GenerationStore(spark, landing_path, WAVE_LABEL).writing()


def stream_lines(spark: SparkSession, landing_path: str) -> DataFrame:
    """Return a streaming DataFrame with one row per ``line`` of every committed wave."""
    # The stream planner process does not receive shipped packages, so pickle the source by value to avoid imports.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(WaveDataSource)
    return (
        spark.readStream.format(WaveDataSource.name())
        .option("root", qualify_path(spark, landing_path))
        .load()
    )


class WaveDataSource(DataSource):
    """Python data source used by :func:`stream_lines`."""

    def schema(self) -> str:
        return "line string"

    def streamReader(self, schema: StructType) -> WaveReader:
        return WaveReader(self.options["root"])


class WaveReader(DataSourceStreamReader):
    """Stream reader whose offset is the manifest count. Packs files into partitions of about ``SPLIT_BYTES``."""

    def __init__(self, root: str) -> None:
        self._root, self._waves = root, 0

    def initialOffset(self) -> dict:
        return {"waves": 0}

    def latestOffset(self) -> dict:
        (filesystem, base), stride = _open_root_uncached(self._root), 1
        while stride:
            found = filesystem.get_file_info(
                f"{base}/{_manifest_path(self._waves + stride)}"
            ).is_file
            self._waves, stride = (
                (self._waves + stride, stride * 2)
                if found
                else (self._waves, stride // 2)
            )
        return {"waves": self._waves}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        (filesystem, base), splits, total_bytes = (
            _open_root_uncached(self._root),
            {0: []},
            0,
        )
        for wave_number in range(start["waves"] + 1, end["waves"] + 1):
            with filesystem.open_input_file(
                f"{base}/{_manifest_path(wave_number)}"
            ) as manifest:
                (wave_folder,) = json.load(manifest)
            for entry in filesystem.get_file_info(
                fs.FileSelector(f"{base}/{wave_folder}", recursive=True)
            ):
                if entry.is_file and not entry.base_name.startswith((".", "_")):
                    splits.setdefault(total_bytes // SPLIT_BYTES, []).append(entry.path)
                    total_bytes += (
                        entry.size * (GZIP_RATIO if entry.extension == "gz" else 1)
                        + OPEN_COST_BYTES
                    )
        return list(map(InputPartition, splits.values()))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = _open_root_uncached(self._root)
        for path in partition.value:
            with io.BufferedReader(filesystem.open_input_stream(path)) as file:
                while lines := file.readlines(BATCH_BYTES):
                    yield pa.record_batch(
                        {"line": pa.array(filter(bytes.strip, lines), pa.string())}
                    )


def _manifest_path(wave_number: int) -> str:
    return f"_{WAVE_LABEL}/{MARKER_NAME_FORMAT.format(wave_number)}"
