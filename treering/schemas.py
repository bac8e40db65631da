"""Key columns and schemas for the input tables and the five result tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SNAPSHOT_KEYS = ["repo", "commit_hash"]
FILE_KEYS = [*SNAPSHOT_KEYS, "file_path"]
CLASS_ENTRY_KEYS = [*FILE_KEYS, "class_pos"]
BLOB_KEYS = ["repo", "blob_id"]
SOURCE_KEYS = [*BLOB_KEYS, "language"]
BRANCH_KEYS = ["repo", "branch"]
RUN_KEYS = [*BRANCH_KEYS, "execution_id"]
RUN_COMMIT_KEYS = [*RUN_KEYS, "commit_hash"]
PARTITION_KEYS = [*RUN_COMMIT_KEYS, "commit_date"]

FILE_MEASURES = ["loc", "lloc", "complexity_signal", "fanout_signal"]
METHOD_MEASURES = ["cc", "loc", "lloc", "parameters", "fanout"]
METHOD_METRICS = ["cc", "loc", "lloc", "parameters", "fanin", "fanout"]
CLASS_METRICS = ["wmc", "fanin", "fanout", "cbo", "rfc", "lcom"]

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
TIMESTAMP = TimestampType()
STRINGS = ArrayType(STRING)
INTS = ArrayType(INT)


def build_schema(*field_groups: tuple[str, DataType]) -> StructType:
    """Build a schema from ``("name other_name", type)`` groups, in order."""
    return StructType(
        [
            StructField(name, data_type)
            for names, data_type in field_groups
            for name in names.split()
        ]
    )


def records(*field_groups: tuple[str, DataType]) -> ArrayType:
    """Build an array-of-structs type whose element schema comes from :func:`build_schema`."""
    return ArrayType(build_schema(*field_groups))


_RUN_COLUMNS = (" ".join([*PARTITION_KEYS, "execution_started_at"]), STRING)

RESULT_SCHEMAS = {
    "commits": build_schema(
        _RUN_COLUMNS,
        ("timestamp author author_email message", STRING),
        ("files_changed insertions deletions", INT),
    ),
    "class_metrics": build_schema(
        _RUN_COLUMNS,
        ("class_name language", STRING),
        ("wmc fanin fanout cbo rfc", INT),
        ("lcom", DOUBLE),
    ),
    "method_metrics": build_schema(
        _RUN_COLUMNS,
        ("class_name method_name language", STRING),
        ("cc loc lloc parameters fanin fanout", INT),
    ),
    "file_metrics": build_schema(
        _RUN_COLUMNS,
        ("file_path language", STRING),
        ("loc lloc complexity_signal fanout_signal", INT),
    ),
    "commit_summary": build_schema(
        _RUN_COLUMNS,
        ("total_classes total_methods", INT),
        ("avg_wmc avg_lcom", DOUBLE),
        ("max_cc total_loc total_files python_files non_python_files", INT),
    ),
}

INPUT_SCHEMAS = {
    "run_requests": build_schema(
        ("request_id", LONG),
        ("submitted_at", TIMESTAMP),
        ("project environment region database_name bucket repo_url branch", STRING),
        ("max_commits", INT),
        ("since_time until_time from_commit to_commit", STRING),
        ("write_json write_csv write_parquet", BOOLEAN),
        ("execution_mode execution_id execution_started_at", STRING),
    ),
    "git_commits": build_schema(
        ("repo branch commit_hash", STRING),
        ("log_position", INT),
        ("parents", STRINGS),
        ("author author_email authored_at", STRING),
        ("committed_at", TIMESTAMP),
        ("message", STRING),
    ),
    "file_changes": build_schema(
        ("repo commit_hash file_path old_path change_type", STRING),
        ("insertions deletions", INT),
    ),
    "tree_entries": build_schema(("repo commit_hash file_path blob_id", STRING)),
    "source_blobs": build_schema(("repo blob_id", STRING), ("content", BINARY)),
    "draft_files": build_schema(
        ("repo commit_hash file_path", STRING), ("content", BINARY)
    ),
    "parser_outputs": build_schema(("repo commit_hash file_path payload", STRING)),
    "progress_log": build_schema(
        ("line_id", LONG),
        ("log_stream", STRING),
        ("logged_at ingested_at", TIMESTAMP),
        ("line", STRING),
    ),
    **{f"stored_{name}": schema for name, schema in RESULT_SCHEMAS.items()},
}

SUMMARY_MEASURES = [
    field.name for field in RESULT_SCHEMAS["commit_summary"] if field.dataType != STRING
]
# Maps each detail table (many rows per commit) to the commit_summary column that holds its row count.
DETAIL_COUNT_COLUMNS = {
    "class_metrics": "total_classes",
    "method_metrics": "total_methods",
    "file_metrics": "total_files",
}

RAW_DOCUMENT_SCHEMA = build_schema(
    ("execution_id execution_started_at", STRING),
    ("commit", RESULT_SCHEMAS["commits"]),
    *[(name, ArrayType(RESULT_SCHEMAS[name])) for name in DETAIL_COUNT_COLUMNS],
    ("commit_summary", RESULT_SCHEMAS["commit_summary"]),
)
