"""Compute metrics for reviewing draft commits. All files get file metrics; only those that parse get the others.

Each call writes a new generation under the output root, containing the Parquet tables ``file_metrics``,
``class_metrics`` and ``method_metrics``. Files that fail to parse are listed with their errors in ``quarantine/files``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treering.analysis.files import file_metrics
from treering.analysis.snapshots import PARSED_LANGUAGES, CodeAnalysis
from treering.concurrency import run_concurrently
from treering.generations import GenerationStore
from treering.schemas import FILE_KEYS
from treering.sources.working_trees import to_entries_and_blobs
from treering.workspace import materialize, scratch_scope

DRAFTS_LABEL = "drafts"


def measure_drafts(files: DataFrame, output_root: str) -> DataFrame:
    """Compute metrics for files with inline ``content``, treating each commit's files as one snapshot.

    Returns each file's size, totals and ``status``: ``parsed``, ``invalid``, or ``file_only`` for unparsed languages.
    """
    spark, (entries, blobs) = files.sparkSession, to_entries_and_blobs(files)
    with GenerationStore(
        spark, output_root, DRAFTS_LABEL
    ).writing() as generation, scratch_scope():

        def write_and_reload(name: str, df: DataFrame) -> DataFrame:
            df.write.parquet(f"{generation.path}/{name}")
            return spark.read.schema(df.schema).parquet(f"{generation.path}/{name}")

        entries = materialize(entries)
        analysis = CodeAnalysis(entries, blobs, validate=True)
        tables = {
            "file_metrics": file_metrics(entries, blobs),
            "class_metrics": analysis.class_metrics(FILE_KEYS),
            "method_metrics": analysis.method_metrics(FILE_KEYS),
            "quarantine/files": analysis.invalid_files(),
        }
        return _build_file_report(
            *run_concurrently(
                spark, *[partial(write_and_reload, *table) for table in tables.items()]
            )
        )


def _build_file_report(
    files: DataFrame, classes: DataFrame, methods: DataFrame, invalid_files: DataFrame
) -> DataFrame:
    method_aggs = (
        F.count("*").alias("methods"),
        F.sum("cc").alias("total_cc"),
        F.sum("fanout").alias("total_fanout"),
    )
    status = F.when(F.isnotnull("problem"), "invalid").when(
        F.col("language").isin(*PARSED_LANGUAGES), "parsed"
    )
    return (
        files.join(invalid_files.select(*FILE_KEYS, "problem"), FILE_KEYS, "left")
        .select(
            *FILE_KEYS,
            "language",
            status.otherwise("file_only").alias("status"),
            "loc",
            "complexity_signal",
        )
        .join(
            classes.groupBy(*FILE_KEYS).agg(F.count("*").alias("classes")),
            FILE_KEYS,
            "left",
        )
        .join(methods.groupBy(*FILE_KEYS).agg(*method_aggs), FILE_KEYS, "left")
        .fillna(0)
    )
