"""Annotate masked code with markers that expose bracket structure to regular expressions.

The markers let the patterns for local variables and referenced types avoid matching across nested groups:

* A type, or a list of type arguments, is wrapped in ``«`` and ``»``. Markers do not nest.
* A ``¬`` right after an opening parenthesis means the expression continues after the closing one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from treering.analysis.braces.brackets import match_angle_brackets

TYPE_START, TYPE_END = "«", "»"
CONTINUATION_MARK = "¬"
MARKS = TYPE_START + TYPE_END + CONTINUATION_MARK

_NAME = r"[\w$]++"


class CodeAnnotator:
    """Adds markers to one file's code, stored as a list with one entry per source character."""

    # Pattern for the text allowed between angle brackets in a type, excluding nested groups.
    type_text: str | None = None
    # Pattern for the text that continues an expression after a closing parenthesis.
    sequel: str | None = None

    def __init__(self, code: str, bracket_pairs: dict[int, int]) -> None:
        self.code = code
        self.partner = bracket_pairs
        self.marked = list(code)
        self.angles = (
            match_angle_brackets(code, bracket_pairs, self.type_text)
            if self.type_text
            else {}
        )
        self.groups = bracket_pairs | self.angles
        self.mark()
        if self.sequel:
            opening_offsets = {end: start for start, end in bracket_pairs.items()}
            for closing in self.find(rf"\)(?={self.sequel})"):
                self.marked[opening_offsets[closing.start()]] += CONTINUATION_MARK
        last_end = 0
        for start, end in sorted(self.types(), key=lambda span: (span[0], -span[1])):
            if last_end <= start < end:
                self.marked[start] = TYPE_START + self.marked[start]
                self.marked[end - 1] += TYPE_END
                last_end = end

    def mark(self) -> None:
        """Apply language-specific rewrites."""

    def types(self) -> Iterator[tuple[int, int]]:
        """Return the spans to wrap in type markers."""
        return ((start, end + 1) for start, end in self.angles.items())

    def find(self, pattern: str) -> Iterator[re.Match[str]]:
        return re.finditer(pattern, self.code)

    def after_group(self, position: int) -> int:
        """Return the offset after the group that opens at ``position``, or ``position`` if none opens there."""
        return self.groups.get(position, position - 1) + 1

    def skip_to(self, position: int, stop_pattern: str) -> int:
        """Return the offset of the next ``stop_pattern`` match outside nested groups, or the enclosing group's end."""
        scanner = re.compile(rf"(?P<stop>{stop_pattern}|[)\]}}]|\Z)|[(\[{{<]")
        while (match := scanner.search(self.code, position))["stop"] is None:
            position = self.groups.get(match.start(), match.start()) + 1
        return match.start()


class JavaAnnotator(CodeAnnotator):
    type_text = rf"(?:(?<=[<,])\s*+\?|{_NAME}(?!\s*[({{])|[\s,.@]|&(?!&))*+"
    sequel = r"\s*\."

    def mark(self) -> None:
        """Split declarations such as ``T a = f(), b;`` into one declaration per variable."""
        keywords = r"(?:case|return|else|assert|yield|throw|do|new)\b"
        for declaration in self.find(
            rf"[;{{}}(:]\s*+(?:final\s++)?+(?!{keywords})({_NAME})\s++{_NAME}\s*+(?=[=,])"
        ):
            delimiters = [self.skip_to(declaration.end(), "[,;]")]
            while self.code.startswith(",", delimiters[-1]):
                delimiters.append(self.skip_to(delimiters[-1] + 1, "[,;]"))
            for comma in (
                delimiters[:-1] if self.code.startswith(";", delimiters[-1]) else ()
            ):
                self.marked[comma] = f"; {declaration[1]} "


class CSharpAnnotator(CodeAnnotator):
    type_text = r"(?:\w++(?!\s*[({])|[\s,.@*]|::|\?(?=\s*[,>\[]))*+"


class ScriptAnnotator(CodeAnnotator):
    sequel = r"\s*[.?|&]|\[| as "


class TypeScriptAnnotator(ScriptAnnotator):
    type_text = (
        r"(?:extends\b(?:[^?<>;(){}\[\]]*+\?)?|(?:keyof|readonly|new)\b"
        rf'|{_NAME}(?!\s*[({{])|[\s,.:"]|=>|[|&](?![|&]))*+'
    )


class RustAnnotator(CodeAnnotator):
    type_text = r"""(?:->|\w++(?!\s*\{)|[\s,:'+*?!&="])*+"""

    def types(self) -> Iterator[tuple[int, int]]:
        """Yield the spans of types in binding and closure annotations, paths, signatures and casts."""
        # Each keyword precedes its word-boundary lookbehind so the regex engine can scan for the literal prefix.
        annotation_lookahead = r"(?=\s+(?:mut\s+)?\w+\s*:[^:])"
        for keyword in self.find(
            rf"let(?<!\wlet)\b|const(?<!\wconst){annotation_lookahead}|static(?<!\wstatic){annotation_lookahead}"
        ):
            yield self._annotation(keyword.end(), r"(?<!\.)=|;")
        closure_pattern = r"(?:[(,={;:\[]|=>|\b(?:move|return|async|mut))\s*+\|(?![|=])"
        for closure in (
            self.find(closure_pattern)
            if re.search(r"\|(?<!\|\|)(?![|=])", self.code)
            else ()
        ):
            yield (span := self._annotation(closure.end(), "[,|;]|=>"))
            while self.code.startswith(",", span[1]):
                yield (span := self._annotation(span[1] + 1, "[,|;]|=>"))
        for turbofish in self.find(r"::\s*(?=<)"):
            yield turbofish.end(), self.after_group(turbofish.end())
        for function in self.find(r"fn(?<!\wfn)\s+\w+\s*"):
            yield function.end(), self.after_group(self.skip_to(function.end(), r"\("))
        for type_match in self.find(
            r"(?:as(?<!\was)\b|->)((?:[&*\s]|'\w+|(?:mut|const|dyn|impl)\b)*+[\w:]*+)"
        ):
            at_block = self.code.startswith("{", type_match.end())
            yield type_match.start(1), (
                type_match.end() if at_block else self.after_group(type_match.end())
            )

    def _annotation(self, start: int, stop_pattern: str) -> tuple[int, int]:
        """Return the span of a binding pattern's type annotation, or an empty span at its end if it has none."""
        end = self.skip_to(start, rf"{stop_pattern}|(?<!:):(?!:)")
        return end, (
            self.skip_to(end, stop_pattern) if self.code.startswith(":", end) else end
        )


ANNOTATORS = {
    "java": JavaAnnotator,
    "csharp": CSharpAnnotator,
    "javascript": ScriptAnnotator,
    "typescript": TypeScriptAnnotator,
    "rust": RustAnnotator,
    "go": CodeAnnotator,
}
