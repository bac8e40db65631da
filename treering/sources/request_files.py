"""Read run requests from JSON configuration files, one request per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treering.operators.ordering import with_row_number
from treering.schemas import INPUT_SCHEMAS

# Maps each request column to its JSON path in the configuration file.
CONFIG_FIELDS = {
    "project": "project",
    "environment": "environment",
    "region": "aws_region",
    "database_name": "athena_database",
    "bucket": "storage.s3_bucket",
    "repo_url": "repo.url",
    "branch": "repo.branch",
    "max_commits": "repo.max_commits",
    "since_time": "repo.since",
    "until_time": "repo.until",
    "from_commit": "repo.from_commit",
    "to_commit": "repo.to_commit",
    "write_json": "storage.write_local_json",
    "write_csv": "storage.write_local_csv",
    "write_parquet": "storage.write_local_parquet",
    "execution_mode": "runtime.execution_mode",
    "execution_id": "runtime.execution_id",
    "execution_started_at": "runtime.execution_started_at",
}


def read_request_files(spark: SparkSession, path: str) -> DataFrame:
    """Read requests from a file, folder or glob, using each file's modification time as ``submitted_at``.

    A file with invalid JSON produces a request with null fields, which validation later rejects.
    """
    files = spark.read.text(path, wholetext=True).selectExpr(
        "value",
        "_metadata.file_modification_time AS submitted_at",
        "_metadata.file_path",
    )
    types = {
        field.name: field.dataType.simpleString()
        for field in INPUT_SCHEMAS["run_requests"]
    }
    fields = [
        f"try_variant_get(config, '$.{json_path}', '{types[name]}') AS {name}"
        for name, json_path in CONFIG_FIELDS.items()
    ]
    return (
        with_row_number(files, [], ["submitted_at", "file_path"])
        .selectExpr(
            "position AS request_id", "submitted_at", "try_parse_json(value) AS config"
        )
        .selectExpr("request_id", "submitted_at", *fields)
    )


def read_prefixes(spark: SparkSession, path: str) -> dict[str, str]:
    """Return the output prefixes set in the request files. They apply to the whole run, so the files must agree."""
    prefixes_schema = "struct<raw string, processed string, curated string>"
    prefixes_expr = f"try_variant_get(try_parse_json(value), '$.storage.prefixes', '{prefixes_schema}')"
    files = spark.read.text(path, wholetext=True).selectExpr(
        f"{prefixes_expr} AS prefixes"
    )
    distinct_rows = files.dropna().distinct().take(2)
    if len(distinct_rows) > 1:
        raise ValueError(
            f"The requests in {path} set different prefixes; run them separately."
        )
    return {
        layer: prefix
        for row in distinct_rows
        for layer, prefix in row.prefixes.asDict().items()
        if prefix is not None
    }
