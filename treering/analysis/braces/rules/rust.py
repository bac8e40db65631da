"""Code metric rules for Rust."""

from treering.analysis.braces.rules.common import (
    TYPE_ARGUMENTS,
    ANY_TOKEN,
    CAPITALIZED_NAME,
    END,
    NAME,
    START,
    LanguageRules,
    declaration_pattern,
    ends_operand,
    is_name,
    words,
)
from treering.analysis.braces.tokens import is_in

_STATEMENT_KEYWORDS = (
    "if else while match return break in as mut ref move dyn impl where pub"
)
_OTHER_KEYWORDS = (
    "for loop let const static fn struct enum trait type use mod crate super self"
)
_NON_OPERAND_KEYWORDS = f"{_STATEMENT_KEYWORDS} for loop let fn unsafe async const"
_DELIMITERS = ", ; = => let for in if while match enum"

# An `if` after an operand is a match guard. A closing brace ends a statement or arm, unless it closes a struct pattern.
_DELIMITER_SQL = f"""CASE WHEN token = 'if' AND prev1 != '}}' AND {ends_operand("prev1", _NON_OPERAND_KEYWORDS)} THEN 'guard'
    WHEN {is_in("token", _DELIMITERS)} OR token = '}}' AND NOT {is_in("next1", "=> | if in")} THEN token END"""
_IS_PATTERN = f"""{is_in("head", "let enum")} OR head = 'for' AND tail = 'in'
    OR {is_in("tail", "=> guard")} AND NOT {is_in("head", "if guard")} AND prev1 != '=>'
    OR token = '{{' AND then1 = 'if' AND {is_in("head", "{ , }")} AND {is_name("prev1", _NON_OPERAND_KEYWORDS)}
        AND NOT {is_in("prev2", "impl mod trait")}"""
_IS_BRANCH = f"""CASE token WHEN 'if' THEN divider = 'if' AND tail != '=>' WHEN 'for' THEN tail = 'in'
    ELSE {is_in("token", "while loop match")} END"""
_IS_CALL = f"""{is_in("prev1", ") ] ?")} AND earlier1 != 'pub'
    OR ({is_in("prev2", ". ::")} OR {is_name("prev1", _NON_OPERAND_KEYWORDS)} AND prev2 != 'struct')
        AND {ends_operand("prev1", "Fn FnMut FnOnce")}"""

RUST = LanguageRules(
    declaration=declaration_pattern("struct"),
    reserved=f"{_STATEMENT_KEYWORDS} {_OTHER_KEYWORDS}",
    landmarks=f"{_DELIMITERS} loop",
    branch=_IS_BRANCH,
    call=_IS_CALL,
    names_target="prev2 != '::'",
    inert=_IS_PATTERN,
    divider=_DELIMITER_SQL,
    shorthands=(
        (r"#[\s!]*+\[\s*+\]", " "),
        (
            rf"([(,={{;:\[]|=>|(?=[mra]){START}{words('move return async mut')})\s*+\|(?:[^|=]|=(?!>))*+\|",
            "$1 ||",
        ),
    ),
    token=rf"{TYPE_ARGUMENTS}|(?:\x27|r#){NAME}|\?|{ANY_TOKEN}",
    not_parameters=rf"\A\s*+&?\s*+(?:\x27\w++\s++)?(?:mut\s++)?self{END}[^,]*+",
    own_object="self",
    weak_locals=rf"{START}let\s++(?:mut\s++)?(?<variable>{NAME})\s*+=\s*+(?<type>{CAPITALIZED_NAME})::",
    strong_locals=rf"{START}let\s++(?:mut\s++)?(?<variable>{NAME})\s*+:\s*+&?(?<type>{CAPITALIZED_NAME})",
    locals_in_raw_text=True,
    calls_on_classes=False,
    type_regions=rf"(?<types>{TYPE_ARGUMENTS}|(?=[A-Z]){START}{CAPITALIZED_NAME}(?=\s*+\{{))",
    type_name=rf"(?<![\w\x27]){NAME}(?!::)",
)
