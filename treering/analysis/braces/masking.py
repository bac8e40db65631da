"""Mask comments and literals so that patterns only match code.

The masked text has the same length as the source: comments become spaces and literals become runs of ``"``. Code
interpolated in a literal is preserved and wrapped in square brackets.
"""

from __future__ import annotations

import re
from functools import cache
from itertools import dropwhile, islice
from typing import NamedTuple

CODE, COMMENT, LITERAL, HOLE_START, HOLE_END = range(5)
POP_MODE = "back"


class SourceSyntaxError(Exception):
    """Raised when a file cannot be parsed, with the reason and offset of the error."""

    def __init__(self, reason: str, offset: int) -> None:
        super().__init__(reason)
        self.reason, self.offset = reason, offset


class TokenRule(NamedTuple):
    """A token pattern, how its match is masked, and the lexer modes it pushes or, with ``POP_MODE``, pops."""

    pattern: str
    kind: int
    moves: tuple[str, ...] = ()


def _build_embedded_modes(
    mode: str, tokens: list[TokenRule], end_pattern: str = r"\}"
) -> dict[str, tuple[int, list[TokenRule]]]:
    """Build lexer modes for interpolated code, which ends at the first ``end_pattern`` outside nested brackets."""
    opening = TokenRule(r"[{(\[]", CODE, (f"{mode} block",))
    return {
        mode: (CODE, [*tokens, opening, TokenRule(end_pattern, HOLE_END, (POP_MODE,))]),
        f"{mode} block": (
            CODE,
            [*tokens, opening, TokenRule(r"[})\]]", CODE, (POP_MODE,))],
        ),
    }


_LINE_COMMENT = TokenRule(r"//.*", COMMENT)
_COMMENTS = [_LINE_COMMENT, TokenRule(r"/\*", COMMENT, ("comment",))]
_QUOTED_LITERALS = [
    TokenRule(r'"(?:[^"\\\n]|\\[\s\S])*+"', LITERAL),
    TokenRule(r"'(?:[^'\\\n]|\\[\s\S])*+'", LITERAL),
    *[TokenRule(quote, LITERAL, ("unclosed",)) for quote in "\"'`"],
]
# In a C# raw string, the number of leading dollar signs sets how many braces open an interpolation.
_RAW_INTERPOLATIONS = [
    f"raw interpolation {dollar_count}" for dollar_count in (1, 2, 3)
]
_CSHARP_TOKENS = [
    *_COMMENTS,
    TokenRule(r"#(?<![^\s\N{BYTE ORDER MARK}]#).*", COMMENT),
    *[
        TokenRule(rf'\$(?<!\$\$)\${{{extra_dollars}}}"""(?!")', LITERAL, (mode,))
        for extra_dollars, mode in enumerate(_RAW_INTERPOLATIONS)
    ],
    TokenRule(r'\$@"|@\$"', LITERAL, ("verbatim interpolation",)),
    TokenRule(r'\$"(?!"")', LITERAL, ("interpolation",)),
    TokenRule(r'@"(?:[^"]|"")*+"', LITERAL),
    TokenRule(r'"(?P<fence>""++)[\s\S]*?"(?P=fence)', LITERAL),
    *_QUOTED_LITERALS,
]
_CSHARP_INTERPOLATION_START = TokenRule(r"\{", HOLE_START, ("interpolated code",))
# A slash starts a regex literal, and an angle bracket starts JSX, only where an operand is expected.
_OPERAND_EXPECTED = re.compile(
    r"(?:\A|[(,=:\[&|?{};*/%~^<>]|(?<![\w)\]])!|(?<![+-])[+-]|\.\.\."
    r"|(?<![\w$.#])(?:return|typeof|instanceof|in|of|case|default|do|else|void|delete|throw|yield|await))\Z"
)
_CONDITION_KEYWORD = re.compile(r"(?<![\w$.#])(?:if|while|for|with)\Z")
_REGEX_LITERAL = TokenRule(
    r"/(?:[^/\\\[\n]|\\.|\[(?:[^\]\\\n]|\\.)*+\])++/[a-z]*", LITERAL
)
_JSX_START = TokenRule(
    r"<(?<!<<)(?=[A-Za-z>])(?!\w+(?:,| extends\b|>\(\w*[:)]))",
    LITERAL,
    ("element", "tag"),
)
_SCRIPT_TOKENS = [
    *_COMMENTS,
    TokenRule(r"#!.*", COMMENT),
    TokenRule("`", LITERAL, ("template",)),
    *_QUOTED_LITERALS,
    _REGEX_LITERAL,
]
_JSX_EXPRESSION_START = TokenRule(r"\{", HOLE_START, ("substitution",))

# Maps each mode to the mask kind for text between tokens, and to its token rules.
LEXER_MODES = {
    "java": (
        CODE,
        [
            *_COMMENTS,
            TokenRule(r'"""(?:[^\\]|\\[\s\S])*?"""', LITERAL),
            *_QUOTED_LITERALS,
        ],
    ),
    "go": (CODE, [*_COMMENTS, TokenRule(r"`[^`]*`", LITERAL), *_QUOTED_LITERALS]),
    "rust": (
        CODE,
        [
            _LINE_COMMENT,
            TokenRule(r"/\*", COMMENT, ("nested comment",)),
            TokenRule(r'r(?P<fence>#*)"[\s\S]*?"(?P=fence)', LITERAL),
            TokenRule(r'"(?:[^"\\]|\\[\s\S])*+"', LITERAL),
            TokenRule(r"'(?:[^'\\\n]|\\.[^'\n]*)'", LITERAL),
            TokenRule('"', LITERAL, ("unclosed",)),
        ],
    ),
    "csharp": (CODE, _CSHARP_TOKENS),
    "interpolation": (
        LITERAL,
        [
            TokenRule(r"\\.|\{\{", LITERAL),
            _CSHARP_INTERPOLATION_START,
            TokenRule('"', LITERAL, (POP_MODE,)),
        ],
    ),
    "verbatim interpolation": (
        LITERAL,
        [
            TokenRule(r'""|\{\{', LITERAL),
            _CSHARP_INTERPOLATION_START,
            TokenRule('"', LITERAL, (POP_MODE,)),
        ],
    ),
    **{
        mode: (
            LITERAL,
            [
                _CSHARP_INTERPOLATION_START._replace(
                    pattern=r"\{" * brace_count + r"(?!\{)"
                ),
                TokenRule('"""', LITERAL, (POP_MODE,)),
            ],
        )
        for brace_count, mode in enumerate(_RAW_INTERPOLATIONS, 1)
    },
    # A single colon starts a format specifier.
    **_build_embedded_modes(
        "interpolated code", _CSHARP_TOKENS, r"\}|:(?<!::)(?!:)[^}]*+\}"
    ),
    "script": (CODE, _SCRIPT_TOKENS),
    "script with markup": (CODE, [*_SCRIPT_TOKENS, _JSX_START]),
    "template": (
        LITERAL,
        [
            TokenRule(r"\\[\s\S]", LITERAL),
            TokenRule(r"\$\{", HOLE_START, ("substitution",)),
            TokenRule("`", LITERAL, (POP_MODE,)),
        ],
    ),
    "tag": (
        LITERAL,
        [
            TokenRule(r""""[^"]*"|'[^']*'""", LITERAL),
            _JSX_EXPRESSION_START,
            TokenRule("/>", LITERAL, (POP_MODE, POP_MODE)),
            TokenRule(">", LITERAL, (POP_MODE,)),
        ],
    ),
    "element": (
        LITERAL,
        [
            _JSX_EXPRESSION_START,
            TokenRule(r"</[^>]*>", LITERAL, (POP_MODE,)),
            TokenRule("<", LITERAL, ("element", "tag")),
        ],
    ),
    **_build_embedded_modes("substitution", [*_SCRIPT_TOKENS, _JSX_START]),
    "unclosed": (LITERAL, [TokenRule("(?!)", LITERAL)]),
    "comment": (COMMENT, [TokenRule(r"\*/", COMMENT, (POP_MODE,))]),
    "nested comment": (
        COMMENT,
        [
            TokenRule(r"/\*", COMMENT, ("nested comment",)),
            TokenRule(r"\*/", COMMENT, (POP_MODE,)),
        ],
    ),
}


@cache
def _compile_scanner(mode: str) -> re.Pattern[str]:
    """Compile a mode's token rules into one pattern. An empty group after each rule identifies which one matched."""
    return re.compile(
        "|".join(
            f"(?:{token.pattern})(?P<_{index}>)"
            for index, token in enumerate(LEXER_MODES[mode][1])
        )
    )


def _mask_text(segment: str, kind: int) -> str:
    if kind == CODE:
        return segment
    if kind == COMMENT:
        return "\n".join(" " * len(line) for line in segment.split("\n"))
    return {LITERAL: "", HOLE_START: "[", HOLE_END: "]"}[kind].rjust(len(segment), '"')


def _ends_with_condition(segments: list[str]) -> bool:
    """Return whether masked code ends with an ``if`` or loop condition, after which a new statement starts."""
    reversed_chars = (
        character for segment in reversed(segments) for character in reversed(segment)
    )
    depth = 0
    for character in dropwhile(str.isspace, reversed_chars):
        depth += (character == ")") - (character == "(")
        if depth == 0:
            preceding_text = "".join(islice(dropwhile(str.isspace, reversed_chars), 6))[
                ::-1
            ]
            return character == "(" and bool(_CONDITION_KEYWORD.search(preceding_text))
    return False


def mask(text: str, mode: str) -> str:
    """Mask a file's comments and literals, starting in the given code mode."""
    segments: list[str] = []
    mode_stack = [(mode, 0)]
    position, last_code = 0, ""
    while match := _compile_scanner(mode_stack[-1][0]).search(text, position):
        default_kind, tokens = LEXER_MODES[mode_stack[-1][0]]
        token = tokens[int(match.lastgroup[1:])]
        lexeme = match.group()
        segments.append(_mask_text(text[position : match.start()], default_kind))
        last_code = segments[-1].rstrip()[-12:] or last_code
        if token in (_REGEX_LITERAL, _JSX_START) and not (
            _OPERAND_EXPECTED.search(last_code) or _ends_with_condition(segments)
        ):
            token = TokenRule(lexeme[0], CODE)
            lexeme = lexeme[0]
        segments.append(_mask_text(lexeme, token.kind))
        last_code = segments[-1].rstrip()[-1:] or last_code
        position = match.start() + len(lexeme)
        for transition in token.moves:
            if transition == POP_MODE:
                mode_stack.pop()
            else:
                mode_stack.append((transition, match.start()))
    if len(mode_stack) > 1:
        unclosed_mode, offset = mode_stack[1]
        raise SourceSyntaxError(
            (
                "unclosed_comment"
                if LEXER_MODES[unclosed_mode][0] == COMMENT
                else "unclosed_literal"
            ),
            offset,
        )
    return "".join(segments) + text[position:]
