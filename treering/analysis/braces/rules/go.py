"""Code metric rules for Go."""

from treering.analysis.braces.rules.common import (
    CAPITALIZED_NAME,
    IDENTIFIER_CHAR,
    NAME,
    SELF,
    SOME_TYPE,
    START,
    LanguageRules,
    declaration_pattern,
    either,
    follows_callee,
    words,
)
from treering.analysis.braces.tokens import is_in
from treering.functions.text import WHITESPACE, WORD_END

_STATEMENT_KEYWORDS = (
    "if else for range switch select go defer return break continue goto var const type"
)
_OTHER_KEYWORDS = (
    "case default fallthrough func map chan struct interface import package nil"
)
_TYPE = rf"(?:{NAME}[ \t]*+\.\s*+)?{NAME}"
_BRANCH_KEYWORDS = "if for switch select"

# Excludes function result lists, conversions to unnamed types, and declared names followed by a parenthesized type.
_IS_CALL = f"""CASE prev1 WHEN ')' THEN earlier1 != 'func' WHEN ']' THEN prev2 != '[' AND earlier1 != 'map'
    WHEN '}}' THEN NOT {is_in("earlier1", "interface struct")}
    ELSE {follows_callee(f"{_STATEMENT_KEYWORDS} {_OTHER_KEYWORDS}")} AND NOT {is_in("prev2", "var type chan")} END"""

_NON_PARAMETER_PATTERN = either(
    # Leading names in a grouped parameter declaration, such as `a` in `a, b int`.
    rf"(?<![^,])(?:\s*+{NAME}\s*+,)++(?=\s*+(?!{words('chan func map struct interface')}){NAME}(?:\s++[^,]|\*|\[\]))",
    r"[^,]*\.\.\.[^,]*",
)

_TYPE_PREFIX = either(
    rf"(?<=[\w)])[ \t]++(?!{words(_STATEMENT_KEYWORDS)})",  # var v T, func() T
    r"(?<=\]|\bmap\[|\bnew\(|\bmake\(|\.\(|chan<- )",
)
_TYPE_REGIONS = either(
    rf"{_TYPE_PREFIX}(?:\.\.\.)?\**+{_TYPE}",
    rf"{START}{_TYPE}(?:\[[\w\s,.*]*+\])?(?=\{{)",  # T{}
    rf"(?<=[^&]&|:= ){_TYPE}(?=\s*+\{{)",  # &T {}
    rf"{START}case\s[\w\s,.*\[\]]*+(?=:[^=])",  # case *T, U:
    r"(?<=\)) \([\w\s,.*\[\]]*+\)(?=\s*+\{)",  # func() (T, error) {
)

GO = LanguageRules(
    declaration=f"{declaration_pattern('type')}{WHITESPACE}++struct{WORD_END}",
    reserved=f"{_STATEMENT_KEYWORDS} {_OTHER_KEYWORDS}",
    landmarks=_BRANCH_KEYWORDS,
    branch=is_in("token", _BRANCH_KEYWORDS),
    call=_IS_CALL,
    inert=is_in("prev1", "func interface struct"),
    shorthands=(
        (
            rf'(?=\s)(?<={IDENTIFIER_CHAR}|[")\]}}])[ \t]*+\n',
            ";",
        ),  # automatic semicolon insertion
        (
            rf"(\[\s*+\][\s*]*+|\]\s*+){_TYPE}(?<!func)(?=\s*+\()",
            f"$1{SOME_TYPE}",
        ),  # []byte(text)
    ),
    not_parameters=_NON_PARAMETER_PATTERN,
    fields=rf"\.\s++{SELF}|(?<![\w.]){SELF}\s*+\.\s*+(?<name>{NAME})",
    weak_locals=rf"{START}(?<variable>{NAME})\s*+:=\s*+&?(?<type>{CAPITALIZED_NAME})\s*+\{{",
    strong_locals=rf"{START}var\s++(?<variable>{NAME})\s++\*?(?<type>{CAPITALIZED_NAME})",
    locals_in_raw_text=True,
    type_regions=r"(?!(?<=\w)\w)"
    + either(
        rf"{START}{words(_STATEMENT_KEYWORDS)}[ \t]*+", f"(?<types>{_TYPE_REGIONS})"
    ),
    type_name=rf"{START}{NAME}(?!\.)",
)
