"""Patterns that locate classes and methods in each language, in Python's regular-expression dialect.

Member patterns run on a *collapsed* block: masked code in which everything between brackets is replaced by ``·``, so
that ``int add(int a) { return f(a); }`` becomes ``int add(·····) {··············}``. If a pattern has a second
alternative, it consumes members that are not methods.
"""

from __future__ import annotations

from dataclasses import dataclass

COLLAPSED_CHAR = "·"
LOOKBEHIND_CHARS = len("extends")

_NAME = r"(?:[^\W\d]|\$)[\w$]*+"
_PARENS = r"\(·*+\)"
_SQUARE = r"\[·*+\]"
_BLOCK = r"\{·*+\}"
_PARAMETERS = r"\((?P<parameters>·*+)\)"


@dataclass(frozen=True)
class LanguageLayout:
    """Masking modes and declaration patterns for one language."""

    # Masking modes to try, in order, until one produces balanced brackets.
    modes: tuple[str, ...]
    # Matches the start of a class. Matches that do not capture `name` are false positives and are skipped.
    classes: str | None
    # Matches one member at a time. Matches that capture `name` are methods.
    members: str
    # Matches nested blocks whose methods are also attributed to the enclosing class.
    inner_blocks: str | None = None
    # Prefilters present in every `classes` / `inner_blocks` match, after at most `LOOKBEHIND_CHARS` characters plus whitespace.
    class_cue: str = "class"
    inner_cue: str | None = None
    # A keyword present in every method declaration.
    method_word: str | None = None
    # For methods declared outside their type: captures the type's `name` from a block header or a receiver.
    owner: str | None = None
    # Matches up to the outermost operation of an expression body, for languages that exclude it from the metrics.
    before_outermost: str | None = None


_JAVA_ANNOTATION = rf"@\s*[\w$.]++(?:\s*{_PARENS})?+"
JAVA = LanguageLayout(
    modes=("java",),
    class_cue="class|interface",
    classes=rf"[.@]\s*(?:class|interface)\b|\b(?:class|interface)\s+(?P<name>{_NAME})",
    members=rf"""(?x) \s*+ (?:
        (?P<member> (?: {_JAVA_ANNOTATION} | (?!record\s+\w) [\w$]++ | {_SQUARE} | [\s<>,.?&] )*?
            (?P<name>{_NAME}) \s* {_PARAMETERS} [^;{{=]*+ (?: (?P<body>{_BLOCK}) | ; ) )
      | [^;{{=]*+ (?: {_BLOCK} | [^;]*+ ;? ) )""",
)

# Modifiers that can precede the return type of a C# method, and keywords that identify non-method members.
_CSHARP_MODIFIERS = (
    "public|protected|private|internal|file|static|sealed|abstract|virtual|override|async|extern|unsafe|new|partial"
    "|readonly|ref"
)
_CSHARP_NON_METHOD_KEYWORDS = (
    "class|struct|interface|record|enum|delegate|event|operator|this|base|where"
)
CSHARP = LanguageLayout(
    modes=("csharp",),
    classes=rf"(?:[:,@]\s*|\brecord\s+)class\b|\bclass\s+(?P<name>@?{_NAME})",
    members=rf"""(?x) \s*+ (?:
        (?P<member> (?:{_SQUARE}\s*)*+ (?:(?:{_CSHARP_MODIFIERS})\s+)*+
            (?: (?!(?:{_CSHARP_NON_METHOD_KEYWORDS})\b) @?\w++ | {_PARENS} | {_SQUARE} | [\s<>,.?*:] )+?
            (?!(?:{_CSHARP_NON_METHOD_KEYWORDS})\b) (?P<name>@?{_NAME}) \s* (?:<[^<>(){{;]*>\s*)? {_PARAMETERS}
            \s* (?:where\b[^;{{=]*+)? (?P<body> {_BLOCK} | =>(?:\s*+[^;\s]++)*+ ) (?:(?<!\}})\s*;|;)? )
      | (?:[^;{{=]*\boperator\b[^(]*)? [^;{{=]*+ (?: {_BLOCK} | [^;]*+ ;? ) )""",
    inner_blocks=rf"[:,]\s*(?:class|struct)\b|\b(?:record\s+)?(?:class|struct|interface|record)\s+(?P<name>{_NAME})"
    r"(?=\s*(?:[{<(:]|where\b))",
    inner_cue="class|struct|interface|record",
)

GO = LanguageLayout(
    modes=("go",),
    classes=None,
    members=rf"""(?x) (?P<member> \bfunc \s* \((?P<receiver>·*+)\) \s* (?!func\b) (?P<name>{_NAME}) \s* {_PARAMETERS}
        (?: \b(?:interface|struct)\s*{_BLOCK} | [^\n{{] )*+ (?P<body>{_BLOCK}) )""",
    owner=rf"\s*(?:(?P<receiver>{_NAME})(?=\s*[*(\w]))?[\s*(]*(?P<name>[\w.]*(?:\[[^\]]*\])?)",
)

RUST = LanguageLayout(
    modes=("rust",),
    classes=r"(?:\A|[;{}\]]|\bunsafe|\N{BYTE ORDER MARK})\s*+impl\b(?P<name>)",
    members=rf"""(?x) \b (?P<member>
        (?: (?: pub(?:\s*{_PARENS})? | default | const | async | unsafe | extern(?:\s*"+)? ) \s+ )*+
        fn \s+ (?P<name>(?:r\#)?{_NAME}) \s* (?: < (?:->|[^;{{])*? (?<!-)> \s* )? {_PARAMETERS}
        [^;{{]*+ (?P<body>{_BLOCK}) )""",
    inner_blocks=r"(?=\{)(?P<name>)",
    class_cue="impl",
    inner_cue=r"\{",
    method_word="fn",
    owner=r"(?s)\s*(?:<·*>\s*)?+(?:(?:(?!\bwhere\b).)*?\bfor\s+(?!<))?(?P<name>.*?)\s*(?:\bwhere\b|\Z)",
)

# Semicolons are optional in JavaScript and TypeScript: a newline ends a member unless it is adjacent to an operator.
_EXPRESSION_CONTINUATION = r"\s++(?=[-+.?:|&,=<>/%^])|[^\S\n]++(?=[^;\s])"
_EXPRESSION = (
    rf"(?:\+\+|--|(?:=>|[-+*.?:|&,=</%^])\s*+|[^;\s]|{_EXPRESSION_CONTINUATION})*+"
)
_TYPE_PART = rf"(?>(?:=>|[.?:|&,<]|\b(?:extends|is|keyof|readonly)\b)\s*+(?:{_BLOCK})?|[^;\s={{]|{_EXPRESSION_CONTINUATION})"
_DECORATORS = rf"(?:@[\w$.]*+(?:{_PARENS})*+\s*+)*+"
_PROPERTY_KEY = rf'\#?[\w$]++|"++|{_SQUARE}'
_TYPE_PARAMETERS = r"(?:<(?:=>|[^;])*?(?<!=)>\s*(?=\())?+"
_CLASS_EXPRESSION = r"(?:[=(,:?\[&|!.]|=>|\b(?:return|new|extends|yield))\s*class\b"
_SCRIPT_CLASSES = (
    rf"{_CLASS_EXPRESSION}|\bclass\s+(?!(?:extends|implements)\b)(?P<name>{_NAME})"
)


def _build_script_member_pattern(modifiers: str) -> str:
    """Build a pattern for methods and arrow-function fields preceded only by decorators and the given modifiers."""
    annotation = rf"(?:(?=:){_TYPE_PART}*+)?"
    name = rf'(?:(?:{modifiers})\b\s*+(?=[\w$\#"\[*]))*+ (?:\*\s*)? (?P<name>{_PROPERTY_KEY}) [?!]? \s*+'
    arrow = rf"(?P<arrow> {annotation} = \s*+ (?:async\b\s*+)? )?"
    # Only an arrow function may omit the parentheses around its parameter or the braces around its body.
    parameters = rf"{_TYPE_PARAMETERS} (?: {_PARAMETERS} | (?(arrow)(?P<parameter>{_NAME})|(?!)) ) \s*+"
    return_type = rf"(?(arrow) (?:(?=:){_TYPE_PART}*?)? => | {annotation} ) \s*+"
    body = rf"(?P<body> {_BLOCK} | (?(arrow){_EXPRESSION}|(?!)) ) (?(arrow)(?:\s*;)?)"
    accessor_or_static_block = rf'[\w$\#" \t]++ (?:{_SQUARE})? (?: {_PARENS} \s*+ {annotation} )? \s*+ {_BLOCK}'
    return rf"""(?x) [\s;]*+ (?:
        (?P<member> {_DECORATORS} {name} {arrow} {parameters} {return_type} {body} )
      | {_DECORATORS} (?: {accessor_or_static_block} | {_EXPRESSION} ) )"""


JAVASCRIPT = LanguageLayout(
    modes=("script with markup", "script"),
    classes=_SCRIPT_CLASSES,
    members=_build_script_member_pattern("static|async|get|set"),
)

_OPERAND = rf'(?:new\s+)?(?:[\w$\#"!]|{_PARENS}|{_SQUARE}|<[^()]*>(?=\()|\s*\??\.\s*)'
TYPESCRIPT = LanguageLayout(
    modes=("script with markup", "script"),
    classes=_SCRIPT_CLASSES,
    members=_build_script_member_pattern(
        "public|protected|private|static|readonly|override|abstract|accessor|async"
    ),
    # Stop at a ternary's question mark, a final call's parenthesis, or a bare identifier or field access.
    before_outermost=rf"""(?x) (?: [^=?] | [=!<>]=++ | (?<=[!<>])=++ | \?[?.] )*+ (?=\?)
      | {_OPERAND}+? (?={_PARENS}\Z)
      | (?= (?:this\s*\??\.\s*)? \#?[\w$]+ \Z )""",
)

LAYOUTS = {
    "java": JAVA,
    "javascript": JAVASCRIPT,
    "typescript": TYPESCRIPT,
    "go": GO,
    "rust": RUST,
    "csharp": CSHARP,
}
