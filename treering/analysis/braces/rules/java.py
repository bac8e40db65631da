"""Code metric rules for Java."""

from treering.analysis.braces.marks import CONTINUATION_MARK, TYPE_END, TYPE_START
from treering.analysis.braces.rules.common import (
    TYPE_ARGUMENTS,
    CLASS_DECLARATION,
    DOTTED_NAME,
    NAME,
    NEVER_MATCH,
    QUALIFIERS,
    SELF,
    SOME_TYPE,
    START,
    TOKEN_START,
    LanguageRules,
    either,
    follows_callee,
    is_name,
    keyword_pattern,
    words,
)
from treering.analysis.braces.tokens import is_in
from treering.functions.text import BOOLEAN_OPERATORS

_STATEMENT_KEYWORDS = (
    "if else for while do switch try catch throw return assert yield synchronized"
)
_MODIFIERS = "public protected private static final abstract native strictfp transient volatile default"
_OTHER_KEYWORDS = (
    "case finally break continue class interface enum extends implements throws instanceof new this super "
    "null true false var void boolean byte char short int long float double"
)

_BRANCH_KEYWORDS = "if for while case catch"

_IS_BRANCH = f"""CASE token WHEN '?' THEN NOT {is_in("prev1", "< ,")}
    WHEN 'default' THEN {is_in("next1", ": ->")} AND prev1 != ',' ELSE {is_in("token", _BRANCH_KEYWORDS)} END"""
# Matches declarations, this()/super() constructor invocations, case guards and enum constants.
_IS_NON_CALL = f"""{is_name("prev2", f"{_STATEMENT_KEYWORDS} when")} OR prev2 = ']' OR {is_in("then1", "{ throws")}
    OR endswith(prev2, '{TYPE_END}') AND enclosing = '{{' AND then1 = ';'
    OR {is_in("prev1", "this super")}
    OR prev1 = 'when' AND head = 'case' AND prev2 != '.'
    OR heading = 'enum' AND head = '{{'"""

# Captures plain types. For a generic type, array type or preceding declarator, only the last character is matched.
_DECLARED_TYPE = either(
    rf"{START}(?<!\.)(?!{words(_STATEMENT_KEYWORDS)})(?<type>{DOTTED_NAME})\s++",
    rf"[{TYPE_END}\],]\s*+",
)
_VARIABLE = rf"(?<variable>{NAME})\s*+"
_CONSTRUCTOR_CALL = rf"=\s*+new\s++{QUALIFIERS}(?<constructed>{NAME})\s*+(?:{TYPE_ARGUMENTS}\s*+)?\((?!{CONTINUATION_MARK})"
_LOCAL_DECLARATIONS = either(
    rf"{START}(?:instanceof|case)\s++{DOTTED_NAME}",  # pattern variables are not locals
    _DECLARED_TYPE + _VARIABLE + either(_CONSTRUCTOR_CALL, "=(?!=)", "[;:]"),
)

_TYPE_OR_NAME = either(
    rf"(?:new|instanceof|throws|extends|implements|super)\s++{DOTTED_NAME}",
    rf"{DOTTED_NAME}(?=[<>{TYPE_START}]|\[\]|::|\.\.\.|\s++(?!instanceof\s){NAME})",  # Map.Entry entry
    rf"{NAME}(?!\s*+\()",
)
_DECLARED_NAME = rf"(?:\s++(?!(?:instanceof|extends|implements)\s){NAME})?"
_TYPE_REGIONS = either(
    rf"@\s*+{DOTTED_NAME}",
    rf"(?:\.|::)\s*+{NAME}",
    START
    + either(
        words(f"{_STATEMENT_KEYWORDS} {_MODIFIERS} case this"),
        f"(?<types>{_TYPE_OR_NAME}){_DECLARED_NAME}",
    ),
)

JAVA = LanguageRules(
    declaration=CLASS_DECLARATION,
    reserved=f"{_STATEMENT_KEYWORDS} {_MODIFIERS} {_OTHER_KEYWORDS}",
    landmarks=f"{_BRANCH_KEYWORDS} default enum ? ; : ->",
    branch=_IS_BRANCH,
    call=f"{follows_callee(_STATEMENT_KEYWORDS)} AND NOT ({_IS_NON_CALL})",
    inert=is_in("prev1", "case instanceof"),
    divider=f"if({is_in('token', 'case ; : ->')}, token, null)",
    shorthands=(
        (
            rf"(?=[@n])(?:@|{keyword_pattern('new')})\s*+{DOTTED_NAME}(?:\s*+{TYPE_ARGUMENTS})?",
            SOME_TYPE,
        ),
        (
            rf"(?=[ci]){START}({words('case instanceof')})\s*+{DOTTED_NAME}(?:\s*+{TYPE_ARGUMENTS})?+(?=\s*+\()",
            "$1",
        ),
        (rf"\.\s*+{TYPE_ARGUMENTS}", "."),
    ),
    code_branches=BOOLEAN_OPERATORS,
    raw_branches=NEVER_MATCH,
    counts_signature=True,
    not_parameters=r"\A[^,]*\bthis\b",
    fields=rf"{START}{SELF}\s*+\.\s*+(?!new\s)(?<name>{NAME})(?!\s*+\()",
    weak_locals=TOKEN_START + _LOCAL_DECLARATIONS,
    method_imports=rf"import\s++static\s++(?:{NAME}\.(?={NAME}\.))*+(?<imported>{NAME})\.(?<local>{NAME})",
    type_regions=TOKEN_START + _TYPE_REGIONS,
)
