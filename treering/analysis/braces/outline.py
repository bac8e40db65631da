"""Split a source file into classes and methods.

Regular expressions cannot handle nested literals and brackets, so this step runs in Python. It only splits and
annotates text; all metrics are computed from the resulting fragments by Spark expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from treering.analysis.braces.brackets import (
    collapse_brackets,
    collapse_angle_brackets,
    match_brackets,
)
from treering.analysis.braces.layouts import LAYOUTS, LOOKBEHIND_CHARS, RUST
from treering.analysis.braces.marks import ANNOTATORS
from treering.analysis.braces.masking import SourceSyntaxError, mask

_HEADER_PART = re.compile(r"[-=]>|[<>({\[;})]")
_INDENTATION = re.compile(r"\n\s+")
_IMPORT = re.compile(r'import(?<![\w.$]import)\b[^;"(]*')
_CONFLICT_MARKER = re.compile(r"^(?:<{7}|>{7}) |^={7}$", re.MULTILINE)
# An exclamation mark is a negation after one of these keywords, and a macro invocation after any other word.
_RUST_TOKEN_TREE = re.compile(
    r"(?:\b(?!(?:if|while|match|return|break|in|mut)\b)\w++\s*+!(?:\s*+\w++)?+|#\s*+!?)\s*+(?=[({\[])"
)


def _mask_and_match_brackets(text: str, language: str) -> tuple[str, dict[int, int]]:
    """Return masked code and its bracket pairs, using the language's first mode that produces balanced brackets."""
    layout = LAYOUTS[language]
    for mode in layout.modes:
        try:
            code = mask(text, mode)
            if "=======" in code and (marker := _CONFLICT_MARKER.search(code)):
                raise SourceSyntaxError("conflict_marker", marker.start())
            bracket_pairs = match_brackets(code)
            return (
                _mask_token_trees(code, bracket_pairs)
                if layout is RUST
                else (code, bracket_pairs)
            )
        except SourceSyntaxError as error:
            last_error = error
    raise last_error


def _mask_token_trees(
    code: str, bracket_pairs: dict[int, int]
) -> tuple[str, dict[int, int]]:
    """Mask the arguments of Rust macros and attributes so they are not analyzed as code."""
    segments, position = [], 0
    while match := _RUST_TOKEN_TREE.search(code, position):
        closing = bracket_pairs[match.end()]
        segments.append(code[position : match.end() + 1].ljust(closing - position))
        position = closing
    code = "".join(segments) + code[position:]
    return code, {
        start: end for start, end in bracket_pairs.items() if code[start] != " "
    }


class _MaskedSource:
    """A source file with its comments and literals masked and its brackets matched."""

    def __init__(self, text: str, language: str) -> None:
        self.text, self.layout = text, LAYOUTS[language]
        self.code, self.partner = _mask_and_match_brackets(text, language)
        self.marker = ANNOTATORS[language](self.code, self.partner)

    def block_after(self, position: int) -> int | None:
        """Return the offset of the opening brace that ends the declaration header at ``position``, if any."""
        angle_depth = 0
        while (
            match := _HEADER_PART.search(self.code, position)
        ) and match.group() not in ";})":
            if match.group() == "{" and angle_depth <= 0:
                return match.start()
            angle_depth += {"<": 1, ">": -1}.get(match.group(), 0)
            position = self.partner.get(match.start(), match.end() - 1) + 1
        return None

    def matches(
        self, pattern: str, prefilter: str, start: int, end: int
    ) -> Iterator[re.Match[str]]:
        """Yield the matches of ``pattern`` in a span, using the much cheaper ``prefilter`` to skip to candidates."""
        search = re.compile(pattern).search
        find_candidate = re.compile(prefilter).search
        while candidate := find_candidate(self.code, start, end):
            start += max(
                len(self.code[start : candidate.start()].rstrip()) - LOOKBEHIND_CHARS, 0
            )
            if not (match := search(self.code, start, end)):
                return
            yield match
            start = max(match.end(), match.start() + 1)

    def blocks(
        self, pattern: str, prefilter: str, start: int, end: int
    ) -> Iterator[tuple[re.Match[str], int]]:
        """Yield each declaration matching ``pattern`` in a span, with the offset of its opening brace."""
        for match in self.matches(pattern, prefilter, start, end):
            if (
                match["name"] is not None
                and (opening := self.block_after(match.end())) is not None
            ):
                yield match, opening

    def methods(self, start: int, end: int) -> Iterator[dict]:
        """Yield the methods declared at the top level of a span."""
        collapsed = collapse_brackets(self.code, self.partner, start, end)
        text = self.text[start:end]
        code = self.code[start:end]
        for match in re.finditer(self.layout.members, collapsed):
            if match["name"] is None:
                continue
            spans = {
                group: slice(*match.span(group))
                for group, value in match.groupdict().items()
                if value is not None
            }
            member = spans["member"]
            body = spans.get("body", slice(member.stop, member.stop))
            parameter_span = spans.get("parameters") or spans["parameter"]
            parameters = collapse_brackets(
                self.code,
                self.partner,
                start + parameter_span.start,
                start + parameter_span.stop,
            )
            annotated = self.marker.marked[start + body.start : start + body.stop]
            yield {
                "offset": start + member.start,
                "name": text[spans["name"]].strip("'\""),
                "receiver": code[spans["receiver"]] if "receiver" in spans else None,
                "parameters": (
                    collapse_angle_brackets(parameters)
                    if self.marker.type_text and "<" in parameters
                    else parameters
                ),
                "head": text[member.start : body.start],
                "body": text[body],
                "tail": text[body.stop : member.stop],
                "head_code": code[member.start : body.start],
                "code": _INDENTATION.sub(
                    "\n", self._without_outermost(annotated, collapsed[body])
                ),
            }

    def _without_outermost(self, annotated: list[str], collapsed: str) -> str:
        """Return the body, replacing the character of any excluded outermost operation with one the metrics ignore."""
        if match := self.layout.before_outermost and re.match(
            self.layout.before_outermost, collapsed
        ):
            annotated[match.end()] = "+"
        return "".join(annotated)

    def declared_classes(self) -> Iterator[tuple[str, list[dict]]]:
        """Yield the type name and methods per class body, or per method in languages without class bodies."""
        layout = self.layout
        if layout.classes is None:
            for method in self.methods(0, len(self.code)):
                owner = re.match(layout.owner, method["receiver"])
                yield owner["name"], [method | {"receiver": owner["receiver"]}]
            return
        for match, opening in self.blocks(
            layout.classes, layout.class_cue, 0, len(self.code)
        ):
            name, body_span = match["name"], (opening + 1, self.partner[opening])
            if layout.owner:
                header = self.code[match.end() : opening]
                name = header[
                    slice(
                        *re.match(layout.owner, collapse_angle_brackets(header)).span(
                            "name"
                        )
                    )
                ]
            methods = list(self.methods(*body_span))
            all_found = layout.method_word and self.code.count(
                layout.method_word, *body_span
            ) == len(methods)
            if layout.inner_blocks and not all_found:
                for block_start in {
                    offset
                    for _, offset in self.blocks(
                        layout.inner_blocks, layout.inner_cue, *body_span
                    )
                }:
                    methods += self.methods(block_start + 1, self.partner[block_start])
            yield name, methods

    def classes(self) -> list[dict]:
        """Return the file's classes. Methods declared outside their type are grouped by type name."""
        classes = list(self.declared_classes())
        if self.layout.owner:
            methods_by_type: dict[str, list[dict]] = {}
            for name, methods in classes:
                methods_by_type.setdefault(name, []).extend(methods)
            classes = [
                (name, methods) for name, methods in methods_by_type.items() if methods
            ]
        return [
            {
                "name": name,
                "methods": sorted(class_methods, key=lambda method: method["offset"]),
            }
            for name, class_methods in classes
        ]


def outline(text: str, language: str) -> dict:
    """Return the ``imports`` and ``classes`` of a file with LF line endings. An unparseable file has neither."""
    try:
        source = _MaskedSource(text, language)
    except SourceSyntaxError:
        return {"classes": []}
    return {
        "imports": ";".join(_IMPORT.findall(source.code)),
        "classes": source.classes(),
    }


def mask_source(text: str, language: str) -> dict:
    """Return a file's masked ``code``, or the error reason (``problem``) and ``offset`` if it cannot be parsed."""
    try:
        return {"code": _mask_and_match_brackets(text, language)[0]}
    except SourceSyntaxError as error:
        return {"problem": error.reason, "offset": error.offset}
