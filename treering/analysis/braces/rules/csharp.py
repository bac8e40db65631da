"""Code metric rules for C#."""

from treering.analysis.braces.rules.common import (
    TYPE_ARGUMENTS,
    ANY_TOKEN,
    CAPITALIZED_NAME,
    CLASS_DECLARATION,
    NAME,
    SOME_TYPE,
    START,
    LanguageRules,
    ends_operand,
    follows_callee,
    is_name,
    keyword_pattern,
    words,
)
from treering.analysis.braces.tokens import is_in

_CONDITION_KEYWORDS = "if for foreach while lock using fixed"
_STATEMENT_KEYWORDS = (
    f"{_CONDITION_KEYWORDS} else in do switch case catch throw return checked unchecked typeof sizeof default is as out ref "
    "delegate static"
)
_OTHER_KEYWORDS = (
    "try finally break continue goto class struct const new this base null true false "
    "var void object string bool byte char short int long float double decimal"
)
# Contextual keywords: they are keywords only after an operand, and are also valid method names.
_INFIX_KEYWORDS = "when and or where select orderby group by on equals"
_NON_CALLEE_KEYWORDS = f"{_STATEMENT_KEYWORDS} new await async var stackalloc"
_NON_OPERAND_KEYWORDS = f"{_NON_CALLEE_KEYWORDS} {_INFIX_KEYWORDS}"
_BRANCH_KEYWORDS = "if for foreach while switch catch"
_PATTERN_KEYWORDS = "is case not and or"
_DELIMITERS = ", ; = => ? : is case return"

_GENERIC_NAME = rf"@?{NAME}(?:\s*+{TYPE_ARGUMENTS})?+"
_TYPE = rf"{_GENERIC_NAME}(?:\s*+(?:\.|::)\s*+{_GENERIC_NAME})*+"

# A closing brace ends a statement, unless it belongs to the pattern of a switch arm.
_DELIMITER_SQL = f"""CASE
    WHEN {is_in("token", _DELIMITERS)} OR token = 'when' AND {ends_operand("prev1", _NON_OPERAND_KEYWORDS)} THEN token
    WHEN token = '}}' AND (next1 = 'catch' OR NOT ({is_in("next1", "=> when and or")} OR {is_in("next2", "=> when")}))
        THEN token END"""
_IS_PATTERN = f"""{is_in("head", "{ , ; }")} AND {is_in("tail", "=> when")}
    OR {is_in("head", "is case")} AND ({is_in("prev1", _PATTERN_KEYWORDS)} OR token = '{{' AND prev1 = ')')"""
_IS_DECLARATION = f"""then1 = '{{' OR {is_name("prev2", _NON_OPERAND_KEYWORDS)} OR prev2 = '?' AND then1 = '=>'
    OR then1 = 'where' AND head != '=' AND tail = ':'"""
_IS_INFIX = f"{is_in('prev1', _INFIX_KEYWORDS)} AND {ends_operand('prev2', _NON_OPERAND_KEYWORDS)} AND prev2 != '}}'"
_IS_CAST = f"prev2 = '{SOME_TYPE}' AND prev3 = '(' AND earlier1 != ']' AND NOT {is_name('earlier1', _NON_OPERAND_KEYWORDS)}"

CSHARP = LanguageRules(
    declaration=CLASS_DECLARATION,
    reserved=f"{_STATEMENT_KEYWORDS} {_OTHER_KEYWORDS}",
    landmarks=f"{_BRANCH_KEYWORDS} {_DELIMITERS} when",
    branch=is_in("token", _BRANCH_KEYWORDS),
    call=f"""CASE prev1 WHEN ')' THEN NOT ({is_in("earlier1", _CONDITION_KEYWORDS)} OR {_IS_CAST}) WHEN ']' THEN then1 != '=>'
        ELSE {follows_callee(_NON_CALLEE_KEYWORDS)} AND NOT ({_IS_DECLARATION} OR {_IS_INFIX} OR prev2 = 'catch') END""",
    names_target=f"(prev2 = '.' AND prev3 != '?' OR NOT ({is_in('prev2', '. ?. ::')} OR contains(prev1, '<')))",
    inert=_IS_PATTERN,
    divider=_DELIMITER_SQL,
    shorthands=(
        (rf"{keyword_pattern('new')}\s*+{_TYPE}", "new"),
        (
            rf"(?=[icnao]){START}({words(_PATTERN_KEYWORDS)})\s*+{_TYPE}(?=\s*+[({{])",
            "$1",
        ),
        (rf"\(\s*+{_TYPE}(?:[\s?*]|\[[\s,]*+\])*+\)(?=\s*+\()", f"({SOME_TYPE})"),
        (r"!(?=\s*+\()", " "),
    ),
    token=rf"@?{NAME}(?:\s*+{TYPE_ARGUMENTS}(?=\s*+\())?|{ANY_TOKEN}",
    weak_locals=rf"{START}(?<type>{CAPITALIZED_NAME})\s++(?<variable>{NAME})\s*+=\s*+new\s++\k<type>\s*+\(",
    strong_locals=rf"{START}var\s++(?<variable>{NAME})\s*+=\s*+new\s++(?<type>{CAPITALIZED_NAME})\s*+\(",
    locals_in_raw_text=True,
)
