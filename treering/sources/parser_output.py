"""Read the JSON that external parsers emit for each source file."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treering.analysis.timeline import Timeline
from treering.analysis.variants import (
    VARIANT_KEY,
    VARIANT_CLASS_KEY,
    ClassTable,
    with_variant,
)
from treering.functions.documents import parse_json_strict
from treering.functions.per_row import evaluated_once
from treering.functions.text import NON_WHITESPACE
from treering.schemas import FILE_KEYS, INT, METHOD_MEASURES, STRING, STRINGS, records
from treering.session import repartition_by_keys

_CONTENT_KEYS = ["repo", "file_path", "digest"]
_SET_FIELDS = ["instance_vars", "direct_calls", "class_refs"]
_METHODS_SCHEMA = records(
    ("class_name method_name method_simple_name language", STRING),
    (" ".join(METHOD_MEASURES), INT),
    (" ".join(_SET_FIELDS), STRINGS),
)
PAYLOAD_SCHEMA = records(("class_name language", STRING), ("methods", _METHODS_SCHEMA))


def read_payloads(outputs: DataFrame) -> tuple[ClassTable, DataFrame]:
    """Return the classes from valid payloads, and the snapshot, path and ``rejection`` reason of each invalid one.

    An invalid payload is rejected in full, as ``not_a_json_array`` or ``missing_field``. Blank payloads have no classes.
    """
    timeline = Timeline.of(outputs)
    hashed = outputs.withColumn("digest", F.expr("sha2(coalesce(payload, ''), 256)"))
    files = with_variant(timeline.with_intervals(hashed.drop("payload")), "digest")
    # Payloads are small but expensive to process, so repartition explicitly to prevent size-based coalescing.
    payloads = repartition_by_keys(
        hashed.select(*_CONTENT_KEYS, "payload").dropDuplicates(_CONTENT_KEYS),
        *_CONTENT_KEYS,
    )
    variants = payloads.join(
        files.select(*_CONTENT_KEYS, "variant").distinct(), _CONTENT_KEYS
    )
    parsed = ClassTable.build(timeline, files, _parse_payloads(variants))
    rejected = parsed.in_snapshots(
        parsed.classes.filter("rejection IS NOT NULL")
    ).select(*FILE_KEYS, "rejection")
    return (
        replace(
            parsed,
            classes=parsed.classes.filter("class_pos IS NOT NULL").drop("rejection"),
        ),
        rejected,
    )


def _parse_payloads(outputs: DataFrame) -> DataFrame:
    """Parse payloads into one row per class, deduplicating and sorting each method's arrays.

    A payload with no classes still produces one row.
    """
    payload = F.when(
        F.col("payload").rlike(NON_WHITESPACE), F.col("payload")
    ).otherwise("[]")
    class_has_null = " OR ".join(
        f"class.{field} IS NULL" for field in PAYLOAD_SCHEMA.elementType.names
    )
    method_has_null = " OR ".join(
        f"method.{field} IS NULL" for field in _METHODS_SCHEMA.elementType.names
    )
    rejection_expr = f"""CASE
        WHEN classes IS NULL THEN 'not_a_json_array'
        WHEN exists(classes, class -> {class_has_null} OR exists(class.methods, method -> {method_has_null})) THEN 'missing_field'
    END"""
    fields = [
        f"method.{field}"
        for field in ("method_name", "method_simple_name", *METHOD_MEASURES)
    ]
    fields += [
        f"sort_array(array_except(method.{field}, array(null))) AS {field}"
        for field in _SET_FIELDS
    ]
    return (
        outputs.select(
            *VARIANT_KEY,
            "file_path",
            parse_json_strict(payload, PAYLOAD_SCHEMA).alias("classes"),
        )
        .transform(evaluated_once, "classes")
        .withColumn("rejection", F.expr(rejection_expr))
        .selectExpr(
            "*",
            "posexplode_outer(if(rejection IS NULL, classes, null)) AS (index, class)",
        )
        .withColumn("class_pos", F.col("index") + 1)
        .selectExpr(
            *VARIANT_CLASS_KEY,
            "rejection",
            "class.class_name",
            "class.language",
            f"transform(class.methods, method -> struct({', '.join(fields)})) AS methods",
        )
    )
