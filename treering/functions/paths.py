"""Path and URL helpers for deriving languages, repository names, module names and parent directories."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case-sensitive file extensions of each recognised language.
LANGUAGE_SUFFIXES = {
    "python": ["py"],
    "java": ["java"],
    "javascript": ["js", "jsx"],
    "typescript": ["ts", "tsx"],
    "html": ["html", "htm"],
    "css": ["css"],
    "scss": ["scss"],
    "sass": ["sass"],
    "json": ["json"],
    "yaml": ["yml", "yaml"],
    "shell": ["sh"],
    "go": ["go"],
    "ruby": ["rb"],
    "php": ["php"],
    "csharp": ["cs"],
    "cpp": ["cpp", "hpp"],
    "c": ["c", "h"],
    "rust": ["rs"],
    "kotlin": ["kt"],
    "swift": ["swift"],
}
MAX_NAME_LENGTH = 150
# The directory name for a null partition value, and the characters that are escaped as %XX in partition paths.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_PATTERN = r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]"""


def language_of(path: Column) -> Column:
    """Return the language for a path's file extension, or ``other`` if it is not recognised."""
    map_entries = ",".join(
        f"{suffix}:{name}"
        for name, suffixes in LANGUAGE_SUFFIXES.items()
        for suffix in suffixes
    )
    suffix = F.when(path.contains("."), simple_name(path))
    return F.coalesce(
        F.try_element_at(F.str_to_map(F.lit(map_entries)), suffix), F.lit("other")
    )


def has_language(path: Column, languages: Iterable[str]) -> Column:
    """Check whether :func:`language_of` returns one of ``languages``. Recognised languages need only a suffix check."""
    predicates = []
    for name in languages:
        predicates += [
            path.endswith(f".{suffix}") for suffix in LANGUAGE_SUFFIXES.get(name, ())
        ] or [language_of(path) == name]
    return reduce(or_, predicates, F.lit(False))


def is_git_internal(path: Column) -> Column:
    """Check whether any path segment is exactly ``.git``."""
    return F.concat(F.lit("/"), path, F.lit("/")).contains("/.git/")


def simple_name(name: Column | str) -> Column:
    """Return the last segment of a dotted name."""
    return F.substring_index(name, ".", -1)


def qualified_name(qualifier: Column | str, name: Column | str) -> Column:
    """Build ``qualifier.name``, the format of all class and method keys. Return null if either part is null."""
    return F.concat(qualifier, F.lit("."), name)


def repository_name(url: Column) -> Column:
    """Return the last path segment of a clone URL without ``.git``, or ``repository`` if that is empty."""
    path = F.regexp_replace(url, r"(?s)^(?:[^/:?#]*:)?(?://[^/?#]*)?|[?#].*", "")
    name = F.regexp_replace(F.substring_index(path, "/", -1), r"\.git\z", "")
    return F.when(name == "", "repository").otherwise(name)


def module_name(path: Column) -> Column:
    """Convert a Python file path to its dotted module name. An ``__init__.py`` maps to its package name."""
    return F.translate(
        F.regexp_replace(path, r"(?:(?:^|/)__init__)?\.py\z", ""), "/", "."
    )


def resolve_relative_module(path: Column, level: Column, module: Column) -> Column:
    """Return the absolute name of ``module`` when the file at ``path`` imports it with ``level`` leading dots."""
    segments = F.split(path, "/")
    package = F.slice(segments, 1, F.greatest(F.size(segments) - level, F.lit(0)))
    return F.concat_ws(".", package, module)


def enclosing_folders(path: Column) -> Column:
    """Return all ancestor directories of the path, starting from the root (the empty string)."""
    return F.transform(
        F.split(path, "/"),
        lambda _, depth: F.call_function("substring_index", path, F.lit("/"), depth),
    )


def folder_name(text: Column | str) -> Column:
    """Encode text as a collision-free directory name that is valid on any storage and never treated as hidden.

    The text is URL-encoded, then prefixed with ``%`` unless it starts with a letter or digit. Names longer than
    ``MAX_NAME_LENGTH`` are truncated and suffixed with ``~`` and the SHA-256 hash of the text.
    """
    encoded = F.regexp_replace(
        F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A")),
        r"\A(?![A-Za-z0-9])",
        "%",
    )
    truncated = F.concat(
        F.left(encoded, F.lit(MAX_NAME_LENGTH)), F.lit("~"), F.sha2(text, 256)
    )
    return F.when(F.length(encoded) > MAX_NAME_LENGTH, truncated).otherwise(encoded)


def partition_path_column(keys: Sequence[str]) -> Column:
    """Build the Hive-style ``key=value`` partition path that a partitioned write uses for each row."""

    def escape_char(character: Column) -> Column:
        encoded = F.format_string("%%%02X", F.ascii(character))
        return F.when(character.rlike(_PARTITION_ESCAPE_PATTERN), encoded).otherwise(
            character
        )

    def build_segment(key: str) -> Column:
        text = F.nullif(F.col(key).cast("string"), F.lit(""))
        escaped = F.when(
            text.rlike(_PARTITION_ESCAPE_PATTERN),
            F.array_join(F.transform(F.split(text, ""), escape_char), ""),
        )
        return F.concat(
            F.lit(f"{key}="), F.coalesce(escaped, text, F.lit(NULL_PARTITION))
        )

    return F.concat_ws("/", *map(build_segment, keys))


def partition_path(keys: Sequence[str], values: Sequence[str | int | None]) -> str:
    """Build the same partition path as :func:`partition_path_column` from Python values."""

    def escape_value(value: str | int | None) -> str:
        text = "" if value is None else str(value)
        return (
            re.sub(
                _PARTITION_ESCAPE_PATTERN, lambda match: f"%{ord(match[0]):02X}", text
            )
            or NULL_PARTITION
        )

    return "/".join(f"{key}={escape_value(value)}" for key, value in zip(keys, values))


def partition_values(path: str) -> dict[str, str | None]:
    """Parse the partition keys and values from a file path."""
    pairs = (
        segment.split("=", 1) for segment in path.split("/")[:-1] if "=" in segment
    )
    return {
        key: None if value == NULL_PARTITION else unquote(value) for key, value in pairs
    }
