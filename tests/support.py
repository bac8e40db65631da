"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import hashlib
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from pathlib import Path
from textwrap import dedent
from threading import Event, Thread

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from treering.schemas import INPUT_SCHEMAS


def build_arrow_table(table_name: str, records: Iterable[dict]) -> pa.Table:
    """Build an Arrow input table from records, filling missing fields with null."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(INPUT_SCHEMAS[table_name])
    )


def table(spark: SparkSession, table_name: str, records: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        build_arrow_table(table_name, records), INPUT_SCHEMAS[table_name]
    )


def write_lake(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            build_arrow_table(table_name, tables.get(table_name, ())),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_records(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def build_tree_records(
    snapshots: Mapping[str, Mapping[str, str | bytes]], repo: str = "repo"
) -> dict[str, list[dict]]:
    """Build tree entry and blob records from ``{commit: {path: source}}``. String sources are dedented."""
    entries, blobs = [], []
    for commit, files in snapshots.items():
        for path, source in files.items():
            content = (
                source
                if isinstance(source, bytes)
                else dedent(source).lstrip("\n").encode()
            )
            blob_key = {"repo": repo, "blob_id": hashlib.sha1(content).hexdigest()}
            entries.append({**blob_key, "commit_hash": commit, "file_path": path})
            blobs.append({**blob_key, "content": content})
    return {"tree_entries": entries, "source_blobs": blobs}


def trees(
    spark: SparkSession, snapshots: Mapping[str, Mapping[str, str | bytes]]
) -> list[DataFrame]:
    return [
        table(spark, table_name, records)
        for table_name, records in build_tree_records(snapshots).items()
    ]


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in a data lake directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{folder}/{table_name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows into a sorted list of tuples."""
    columns = (result.toArrow() if isinstance(result, DataFrame) else result).columns
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    non_float_values = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_values), [
        round(value, 7) for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    both_floats = isinstance(left, float) and isinstance(right, float)
    return (
        math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        if both_floats
        else left == right
    )


def assert_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows match as multisets, with a tolerance for floating-point summation order."""
    actual_rows = rows(actual)
    expected_rows = (
        rows(expected)
        if isinstance(expected, (DataFrame, pa.Table))
        else sorted(expected, key=_sort_key)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"extra: {actual_rows[len(expected_rows):][:3]}, missing: {expected_rows[len(actual_rows):][:3]}"


@dataclass
class ResourceUsage:
    shuffled_bytes: int = 0
    stored_rows: int = 0


@contextmanager
def footprint(spark: SparkSession) -> Iterator[ResourceUsage]:
    """Measure the shuffle bytes written by a block and the row count of the scratch tables it leaves behind."""
    # SPARK_LOCAL_DIRS takes precedence over spark.local.dir.
    local_dirs = (
        os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir")
    ).split(",")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for folder in local_dirs
            for file in Path(folder).glob("*/*/shuffle_*.data")
        }

    existing_paths = {*list_shuffle_files(), *checkpoint_dir.glob("*/table_*")}
    sizes = {}
    usage = ResourceUsage()
    stop_event = Event()

    def poll_shuffle_files() -> None:
        """Poll shuffle file sizes throughout the block, since Spark may delete them on any garbage collection."""
        while True:
            should_stop = stop_event.wait(0.2)
            for file in list_shuffle_files() - existing_paths:
                with suppress(FileNotFoundError):
                    sizes[file] = file.stat().st_size
            if should_stop:
                return

    polling_thread = Thread(target=poll_shuffle_files)
    polling_thread.start()
    try:
        yield usage
    finally:
        stop_event.set()
        polling_thread.join()
    files = [
        file
        for table_dir in set(checkpoint_dir.glob("*/table_*")) - existing_paths
        for file in table_dir.glob("*.parquet")
    ]
    usage.shuffled_bytes, usage.stored_rows = sum(sizes.values()), sum(
        pq.read_metadata(file).num_rows for file in files
    )
