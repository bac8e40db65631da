"""Bracket matching for masked code, so that parsers can skip groups of any nesting depth."""

from __future__ import annotations

import re

from treering.analysis.braces.layouts import COLLAPSED_CHAR
from treering.analysis.braces.masking import SourceSyntaxError

_BRACKET = re.compile(r"[(){}\[\]]")
_OPENING_BRACKET = re.compile(r"[({\[]")
_GENERIC_CALL = re.compile(r">\s*\(")
_CLOSING_BRACKETS = {"(": ")", "{": "}", "[": "]"}


def match_brackets(code: str) -> dict[int, int]:
    """Map the offset of each opening bracket to the offset of its closing bracket."""
    bracket_pairs, stack = {}, []
    for offset in map(re.Match.start, _BRACKET.finditer(code)):
        if (bracket := code[offset]) in _CLOSING_BRACKETS:
            stack.append(offset)
        elif stack and _CLOSING_BRACKETS[code[open_offset := stack.pop()]] == bracket:
            bracket_pairs[open_offset] = offset
        else:
            raise SourceSyntaxError("unexpected_bracket", offset)
    if stack:
        raise SourceSyntaxError("unclosed_bracket", stack[-1])
    return bracket_pairs


def match_angle_brackets(
    code: str, bracket_pairs: dict[int, int], type_pattern: str
) -> dict[int, int]:
    """Map the offset of each opening angle bracket to the offset of its closing bracket.

    To exclude comparison operators, a pair may enclose only bracketed groups and text matching ``type_pattern``.
    """
    type_regex = re.compile(type_pattern)
    angle_pairs = {}
    for start in reversed([match.start() for match in re.finditer("<", code)]):
        position = start
        while (
            position := type_regex.match(code, position + 1).end()
        ) in bracket_pairs or position in angle_pairs:
            position = bracket_pairs.get(position) or angle_pairs[position]
            if _GENERIC_CALL.match(code, position):
                break
        else:
            if code.startswith(">", position):
                angle_pairs[start] = position
    return angle_pairs


def collapse_brackets(
    code: str, bracket_pairs: dict[int, int], start: int, end: int
) -> str:
    """Return ``code[start:end]`` with every character inside brackets replaced by ``COLLAPSED_CHAR``."""
    segments = []
    while match := _OPENING_BRACKET.search(code, start, end):
        close_offset = bracket_pairs[match.start()]
        segments.append(
            code[start : match.end()].ljust(close_offset - start, COLLAPSED_CHAR)
        )
        start = close_offset
    return "".join(segments) + code[start:end]


def collapse_angle_brackets(header: str) -> str:
    """Replace every character inside angle brackets in a declaration fragment with ``COLLAPSED_CHAR``."""
    segments, cursor = [], 0
    for start, end in sorted(
        match_angle_brackets(header, {}, "(?:[-=]>|[^<>])*+").items()
    ):
        if start >= cursor:
            segments.append(
                header[cursor : start + 1].ljust(end - cursor, COLLAPSED_CHAR)
            )
            cursor = end
    return "".join(segments) + header[cursor:]
