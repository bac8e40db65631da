"""Parse each Python blob once and derive per-file results: module names, parse status and method facts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from treering.analysis.files import (
    expand_methods_to_snapshots,
    get_sources_by_language,
    get_tracked_files,
)
from treering.analysis.python.syntax import read_module
from treering.functions.paths import module_name
from treering.functions.per_row import with_row_udf_column
from treering.functions.text import decode_strict, normalize_newlines
from treering.schemas import (
    BOOLEAN,
    FILE_KEYS,
    INT,
    SOURCE_KEYS,
    STRING,
    STRINGS,
    build_schema,
    records,
)

PYTHON = ["python"]

_STEP_REF_SCHEMA = build_schema(("level index", INT))
_PROGRAM_SCHEMA = build_schema(
    (
        "levels",
        ArrayType(
            records(
                ("operation name expression", STRING),
                ("source other", _STEP_REF_SCHEMA),
            )
        ),
    ),
    ("calls", ArrayType(_STEP_REF_SCHEMA)),
    ("bindings", records(("variable", STRING), ("step", _STEP_REF_SCHEMA))),
)
_ANNOTATIONS_SCHEMA = records(("name expression", STRING))
_METHODS_SCHEMA = records(
    ("name", STRING),
    ("standing", BOOLEAN),
    ("annotations", _ANNOTATIONS_SCHEMA),
    ("cc loc lloc parameters fanout", INT),
    ("instance_vars", STRINGS),
    ("program", _PROGRAM_SCHEMA),
)
_CLASSES_SCHEMA = records(
    ("name", STRING),
    ("bases", STRINGS),
    ("indexed_methods", INT),
    ("constructor", _PROGRAM_SCHEMA),
    ("methods", _METHODS_SCHEMA),
)
_INDEX_SCHEMA = records(
    ("simple_name", STRING),
    ("definitions", INT),
    ("method_names bases", STRINGS),
    ("returns", _ANNOTATIONS_SCHEMA),
)
_MODULE_SCHEMA = build_schema(
    ("status", STRING),
    ("imports", records(("alias module name", STRING), ("level", INT))),
    ("functions", records(("name returns", STRING), ("imports_above", INT))),
    ("index", _INDEX_SCHEMA),
    ("classes", _CLASSES_SCHEMA),
    ("expressions", STRINGS),
    ("demands", records(("kind origin method", STRING))),
)


def parse_blobs(
    entries: DataFrame, blobs: DataFrame, with_bodies: bool = True
) -> DataFrame:
    """Parse each Python blob and return its status, imports, functions and classes.

    ``index`` covers all class definitions; ``classes`` covers those at top level or nested only in other classes.
    ``standing`` is false for a method redefined later in its class body. If ``with_bodies`` is false, methods have no
    metrics or program.
    """
    sources = get_sources_by_language(entries, blobs, PYTHON).withColumn(
        "text", normalize_newlines(decode_strict(F.col("content")))
    )
    parsed = with_row_udf_column(
        sources,
        "parsed",
        partial(read_module, with_bodies=with_bodies),
        _MODULE_SCHEMA,
        "text",
    )
    return parsed.select(*SOURCE_KEYS, "parsed.*")


def join_parsed_modules(
    files: DataFrame, parsed: DataFrame, join_keys: Sequence[str] = SOURCE_KEYS
) -> DataFrame:
    """Join Python files to parsed blobs and add module names. A missing blob is treated as a valid, empty module."""
    return files.join(parsed, list(join_keys), "left").withColumns(
        {
            "module": module_name(F.col("file_path")),
            "status": F.coalesce("status", F.lit("ok")),
        }
    )


def get_module_statuses(entries: DataFrame, blobs: DataFrame) -> DataFrame:
    """Return each Python file's module name and parse status: ``ok``, ``bad_encoding`` or ``syntax_error``."""
    modules = join_parsed_modules(
        get_tracked_files(entries, PYTHON),
        parse_blobs(entries, blobs, with_bodies=False),
    )
    return modules.select(*FILE_KEYS, "module", "status")


def get_measured_classes(
    parsed: DataFrame, key_columns: Sequence[str] = SOURCE_KEYS
) -> DataFrame:
    """Return each blob's classes that are eligible for metrics, excluding shadowed method definitions."""
    classes = parsed.select(*key_columns, F.inline("classes"))
    return classes.selectExpr(
        *key_columns,
        "name AS class_simple_name",
        "filter(methods, m -> m.standing) AS methods",
    )


def method_facts(entries: DataFrame, blobs: DataFrame) -> DataFrame:
    """Return complexity, size, parameter count, call count and instance variables per method and snapshot."""
    methods = get_measured_classes(parse_blobs(entries, blobs)).select(
        *SOURCE_KEYS, "class_simple_name", F.inline("methods")
    )
    return expand_methods_to_snapshots(
        get_tracked_files(entries, PYTHON),
        methods.withColumnRenamed("name", "method_simple_name"),
    )
