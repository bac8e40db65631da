"""Read sink output, always with an explicit schema: inference would parse a hash like 12e4 as a number."""

from __future__ import annotations

from functools import partial
from itertools import accumulate

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from treering.functions.paths import partition_values
from treering.functions.per_row import with_row_udf_column
from treering.schemas import LONG, RAW_DOCUMENT_SCHEMA, RESULT_SCHEMAS, STRINGS
from treering.session import repartition_by_keys
from treering.sources import folders
from treering.task_files import open_root, reachable
from treering.workspace import qualify_path, exists

# Processed table formats in order of precedence, with the options needed to round-trip arbitrary text.
FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "multiLine": "true",
        "quoteAll": "true",
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"ignoreNullFields": "false"},
    "parquet": {},
}
# Partitioned tables are distributed across tasks by repository, then by commit, then by file.
_TABLE_STRIDES = (1, 3, 2)
# Raw documents are distributed by repository, then by commit.
_DOCUMENT_STRIDES = (1, 1)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def read_if_exists(
    spark: SparkSession,
    path: str | None,
    schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a folder with partition discovery, or return an empty DataFrame if it does not exist."""
    if path is None or not exists(spark, path):
        return empty_dataframe(spark, schema)
    return spark.read.load(
        path, file_format, schema, **FORMAT_OPTIONS[file_format]
    ).select(*schema.names)


def detect_format(spark: SparkSession, folder: str) -> str | None:
    """Return the first format that has data in a table folder, if any."""
    return next(
        (name for name in FORMAT_OPTIONS if exists(spark, f"{folder}/{name}/[^_.]*")),
        None,
    )


def load_processed(
    spark: SparkSession,
    folder: str,
    table_name: str,
    file_format: str | None = None,
    full_scan: bool = False,
) -> DataFrame:
    """Load a result table, preferring CSV, then JSON, then Parquet. Return an empty DataFrame if there is no data.

    With ``full_scan``, tasks list and read the Parquet partitions directly. This is much faster per file, but filters
    on the result no longer prune any files.
    """
    file_format = file_format or detect_format(spark, folder) or "parquet"
    path = f"{folder}/{file_format}"
    schema = RESULT_SCHEMAS[table_name]
    if (
        full_scan
        and file_format == "parquet"
        and reachable(root := qualify_path(spark, path))
    ):
        return folders.parquet_rows(
            folders.dealt_out(spark, root, _TABLE_STRIDES),
            root,
            schema,
            partition_values,
        )
    return read_if_exists(spark, path, schema, file_format)


def count_processed_rows(tables: DataFrame, root: str) -> DataFrame:
    """Return the ``row_count`` that :func:`load_processed` would read from each ``path`` under ``root``.

    Paths with no data files are omitted.
    """
    listings = with_row_udf_column(
        repartition_by_keys(tables, "path"),
        "files",
        partial(_list_data_files, root),
        STRINGS,
        "path",
    )
    files = repartition_by_keys(
        listings.select("path", F.explode("files").alias("file")), "file"
    )
    row_counts = with_row_udf_column(
        files, "row_count", partial(_count_rows, root), LONG, "path", "file"
    )
    return row_counts.groupBy("path").agg(F.sum("row_count").alias("row_count"))


def _list_data_files(root: str, folder: str) -> list[str]:
    return next(
        filter(
            None,
            (
                list(folders.descend(root, f"{folder}/{name}/"))
                for name in FORMAT_OPTIONS
            ),
        ),
        [],
    )


def _count_rows(root: str, folder: str, path: str) -> int:
    if path.startswith(f"{folder}/parquet/"):
        filesystem, base = open_root(root)
        with filesystem.open_input_file(f"{base}/{path}") as file:
            return pq.ParquetFile(file).metadata.num_rows
    lines = (line for line in folders.lines_of(root, path) if not line.isspace())
    if path.startswith(f"{folder}/json/"):
        return sum(1 for _ in lines)
    # A newline ends a CSV record unless it is inside a quoted field. The first record is the header.
    return max(
        sum(
            quotes % 2 == 0 for quotes in accumulate(line.count(b'"') for line in lines)
        )
        - 1,
        0,
    )


def read_raw_documents(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the raw commit documents under a folder."""
    if not reachable(root := qualify_path(spark, path)):
        return spark.read.json(
            path, RAW_DOCUMENT_SCHEMA, recursiveFileLookup=True, mode="FAILFAST"
        )
    lines = folders.text_lines(folders.dealt_out(spark, root, _DOCUMENT_STRIDES), root)
    return lines.select(
        F.inline_outer(
            F.array(F.from_json("line", RAW_DOCUMENT_SCHEMA, {"mode": "FAILFAST"}))
        )
    )
