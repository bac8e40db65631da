"""Strict JSON parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from treering.schemas import BOOLEAN, build_schema

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_strict(text: Column, schema: DataType) -> Column:
    """Parse text containing exactly one JSON value that matches the schema. Return null for anything else.

    ``from_json`` alone ignores trailing text, partially parses truncated values and coerces an object to a one-element
    array. Wrapping the text in an envelope detects all three, because the envelope's last field then fails to parse.
    """
    envelope = F.from_json(
        F.concat(F.lit('{"values":['), text, F.lit('],"complete":true}')),
        build_schema(("values", ArrayType(schema)), ("complete", BOOLEAN)),
        _STRICT_JSON_OPTIONS,
    )
    valid_envelopes = F.filter(
        F.array(envelope),
        lambda parsed: parsed["complete"] & (F.size(parsed["values"]) == 1),
    )
    return F.get(F.get(valid_envelopes, 0)["values"], 0)
