"""Column expressions for decoding source text and computing text metrics. Patterns use Java regex syntax."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line terminators: LF, VT, FF, CR, the file, group and record separators, NEL, LS and PS.
# Java matches individually listed Latin-1 characters with a single lookup, several times faster than ranges.
_LINE_BREAK_CHARS = r"\n\x0b\f\r\x1c\x1d\x1e\x85\x{2028}-\x{2029}"
# Unicode White_Space and the four information separators.
_WHITESPACE_CHARS = r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

WHITESPACE = f"[{_WHITESPACE_CHARS}]"
NON_WHITESPACE = f"[^{_WHITESPACE_CHARS}]"
# The literal non-BMP letter makes Java lookbehinds step by code point rather than by UTF-16 code unit.
WORD_CHARACTER = "[\\p{L}\\p{N}_\U00020000]"
WORD_START = f"(?<!{WORD_CHARACTER})"
WORD_END = f"(?!{WORD_CHARACTER})"
ASCII_IDENTIFIER = f"[A-Za-z_]{WORD_CHARACTER}*+"

# Tokens counted by the complexity signal.
BRANCH_KEYWORDS = ["if", "for", "while", "case", "catch", "switch"]
BOOLEAN_OPERATORS = r"&&|\|\|"

_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
_NON_BLANK_LINE = f"{NON_WHITESPACE}[^{_LINE_BREAK_CHARS}]*+"


def count_matches(text: Column | str, pattern: str) -> Column:
    """Count the non-overlapping matches of a pattern."""
    return F.regexp_count(text, F.lit(pattern))


def _substitute(text: Column, *replacements: tuple[str, str]) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def decode_lenient(content: Column) -> Column:
    """Decode bytes as UTF-8, dropping invalid byte sequences. Null input returns an empty string."""
    text = F.coalesce(content.cast("string"), F.lit(""))
    # Spark replaces invalid bytes with U+FFFD, so escape existing U+FFFD characters before stripping the replacements.
    escaped = _substitute(text, ("~", "~t"), (_REPLACEMENT_CHAR, "~r"))
    repaired = _substitute(
        F.make_valid_utf8(escaped),
        (_REPLACEMENT_CHAR, ""),
        ("~r", _REPLACEMENT_CHAR),
        ("~t", "~"),
    )
    return F.when(F.is_valid_utf8(text), text).otherwise(repaired)


def decode_strict(content: Column) -> Column:
    """Decode bytes as UTF-8, returning null if any byte sequence is invalid. Null input returns an empty string."""
    return F.try_validate_utf8(F.coalesce(content.cast("string"), F.lit("")))


def normalize_newlines(text: Column) -> Column:
    """Convert CRLF and CR line endings to LF."""
    return F.regexp_replace(text, r"\r\n?", "\n")


def line_count(text: Column | str) -> Column:
    """Count physical lines. A trailing line terminator does not add an extra line."""
    return count_matches(
        text,
        rf"[^{_LINE_BREAK_CHARS}]++(?:\r\n|[{_LINE_BREAK_CHARS}])?|\r\n|[{_LINE_BREAK_CHARS}]",
    )


def non_blank_lines(text: Column | str) -> Column:
    """Extract the non-blank lines, stripped of leading whitespace."""
    return F.regexp_extract_all(text, F.lit(_NON_BLANK_LINE), 0)


def non_blank_line_count(text: Column | str) -> Column:
    """Count the lines that contain non-whitespace characters."""
    return count_matches(text, rf"{_NON_BLANK_LINE}[\r\n\t ]*+")


def complexity_signal(text: Column | str) -> Column:
    """Return one plus the number of branch keywords and boolean operators anywhere in the text, or 0 if it is blank."""
    first_chars = "".join(keyword[0] for keyword in BRANCH_KEYWORDS)
    keyword_pattern = f"{WORD_START}(?:{'|'.join(BRANCH_KEYWORDS)}){WORD_END}"
    branch_count = count_matches(
        text, f"(?=[{first_chars}&|])(?:{keyword_pattern}|{BOOLEAN_OPERATORS})"
    )
    return F.when(F.rlike(text, F.lit(NON_WHITESPACE)), branch_count + 1).otherwise(0)


def fanout_signal(text: Column | str) -> Column:
    """Count words followed by an opening parenthesis. The text is reversed so that only parentheses start a match."""
    return count_matches(F.reverse(text), rf"\({WHITESPACE}*+{WORD_CHARACTER}")


def listed_item_count(text: Column | str) -> Column:
    """Count the non-blank items in a comma-separated list."""
    return count_matches(text, f"[^,{_WHITESPACE_CHARS}][^,]*+")
