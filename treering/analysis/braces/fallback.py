"""Approximate method metrics for unparseable source, using only signature patterns and brace matching."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treering.analysis.braces.facts import get_brace_sources
from treering.analysis.files import expand_methods_to_snapshots, get_tracked_files
from treering.functions import text
from treering.functions.per_row import with_row_udf_column
from treering.functions.text import ASCII_IDENTIFIER, WHITESPACE, WORD_START
from treering.schemas import SOURCE_KEYS, STRING, records

CLASS_PATTERN = re.compile(r"\bclass\s+([A-Za-z_]\w*)")


class SignaturePattern(NamedTuple):
    """Patterns for a method signature: a ``head`` ending in the method name, then parameters and an opening brace.

    ``reach`` matches backwards from the opening parenthesis to bound the part of the head that determines the name.
    """

    head: re.Pattern[str]
    reach: re.Pattern[str]
    result_type: bool


JAVA_SIGNATURE = SignaturePattern(
    re.compile(
        r"(?:public|protected|private|static|final|synchronized|abstract|\s)+"
        r"(?:[A-Za-z_<>\[\],?]+\s+)?([A-Za-z_]\w*)\Z"
    ),
    re.compile(r"\s*+(\w++(?:(?<=[A-Za-z_])\s++[A-Za-z_<>\[\],?]*+\s?)?)"),
    result_type=False,
)
SCRIPT_SIGNATURE = SignaturePattern(
    re.compile(
        r"(?:public|protected|private|static|async|get|set|readonly|override|abstract)*([A-Za-z_]\w*)\Z"
    ),
    re.compile(r"\s*+(\w++)"),
    result_type=True,
)
SIGNATURES = {
    "java": JAVA_SIGNATURE,
    "javascript": SCRIPT_SIGNATURE,
    "typescript": SCRIPT_SIGNATURE,
}

_METHOD_PARTS_SCHEMA = records(
    ("class_simple_name method_simple_name parameters body", STRING)
)


def find_signatures(
    source: str, pattern: SignaturePattern
) -> Iterator[tuple[str, str, int]]:
    """Yield the name, parameters and body offset of each leftmost, non-overlapping signature, in linear time.

    The search starts from closing parentheses that precede a body, which avoids rescanning long identifiers.
    """
    reversed_source = source[::-1]
    last_end = 0
    terminator = None
    for closing in re.finditer(
        r"\)\s*+(\{|:(?=[^{=]))" if pattern.result_type else r"\)\s*+(\{)", source
    ):
        if terminator is None or terminator.start() < closing.start(1):
            terminator = re.compile(r"[{=]|\Z").search(source, closing.start(1))
        if terminator[0] != "{" or closing.start() < last_end:
            continue
        opening = max(source.rfind(")", last_end, closing.start()), last_end - 1)
        while (opening := source.find("(", opening + 1, closing.start())) >= 0:
            bounds = pattern.reach.match(
                reversed_source, len(source) - opening, len(source) - last_end
            )
            if head := bounds and pattern.head.search(
                source, len(source) - bounds.end(1), len(source) - bounds.start(1)
            ):
                yield head[1], source[opening + 1 : closing.start()], (
                    last_end := terminator.end()
                )
                break


def method_pieces(source: str, language: str) -> list[tuple[str, str, str, str]]:
    """Return the class name, method name, parameters and body of each method in a class with balanced braces."""
    block_ends, open_blocks = {}, []
    for brace in re.finditer("[{}]", source):
        if brace.group() == "{":
            open_blocks.append(brace.end())
        elif open_blocks:
            block_ends[open_blocks.pop()] = brace.start()

    class_starts = [
        (match[1], source.find("{", match.end()) + 1)
        for match in CLASS_PATTERN.finditer(source)
    ]
    return [
        (
            class_name,
            name,
            parameters,
            source[start + body_offset : block_ends[start + body_offset]],
        )
        for class_name, start in class_starts
        if start in block_ends
        for name, parameters, body_offset in find_signatures(
            source[start : block_ends[start]], SIGNATURES[language]
        )
    ]


def extract_fallback_methods(entries: DataFrame, blobs: DataFrame) -> DataFrame:
    """Extract candidate methods and their metrics from the raw text of Java, JavaScript and TypeScript classes."""
    languages = list(SIGNATURES)
    extracted = with_row_udf_column(
        get_brace_sources(entries, blobs, languages),
        "pieces",
        method_pieces,
        _METHOD_PARTS_SCHEMA,
        "text",
        "language",
    )
    statements = F.filter(
        text.non_blank_lines("body"),
        lambda line: ~line.rlike(rf"\A[{{}}]{WHITESPACE}*\z"),
    )
    fields = F.regexp_extract_all(
        "body", F.lit(rf"(?=t){WORD_START}this\.({ASCII_IDENTIFIER})")
    )
    methods = extracted.select(*SOURCE_KEYS, F.inline("pieces")).withColumns(
        {
            "cc": text.complexity_signal("body"),
            "loc": text.count_matches("body", "\n") + 2,
            "lloc": F.greatest(F.size(statements), F.lit(1)),
            "parameters": text.listed_item_count("parameters"),
            "fanout": text.count_matches(
                "body", rf"(?=\w){WORD_START}{ASCII_IDENTIFIER}{WHITESPACE}*+\("
            ),
            "instance_vars": F.sort_array(F.array_distinct(fields)),
        }
    )
    return expand_methods_to_snapshots(get_tracked_files(entries, languages), methods)
