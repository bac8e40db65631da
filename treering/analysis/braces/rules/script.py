"""Code metric rules for JavaScript and TypeScript."""

from treering.analysis.braces.marks import CONTINUATION_MARK
from treering.analysis.braces.rules.common import (
    TYPE_ARGUMENTS,
    ANY_TOKEN,
    CLASS_DECLARATION,
    DECLARED,
    DOT_OPERATORS,
    DOTTED_NAME,
    NAME,
    QUALIFIERS,
    SELF,
    SOME_TYPE,
    START,
    LanguageRules,
    either,
    ends_operand,
    follows_callee,
    is_word,
    keyword_pattern,
    words,
)
from treering.analysis.braces.tokens import is_in

_STATEMENT_KEYWORDS = "if else for while do switch case catch with throw return yield await typeof void delete in instanceof extends"
_OTHER_KEYWORDS = "default try finally break continue class function const let var new this super import export null true false"
_NON_OPERAND_KEYWORDS = f"{_STATEMENT_KEYWORDS} function new default"
_MODIFIERS = "abstract declare override public protected private static"
_ANCHOR_TOKENS = "if for while catch function new extends ? , ;"
# A keyword after a dot is an ordinary property name, as in promise.catch().
_KEYWORD_START = r"(?<![\w$.#])"
_IS_PROPERTY = is_in("prev1", DOT_OPERATORS)

# Only function expressions can be immediately invoked.
_DELIMITER_SQL = f"""CASE WHEN {_IS_PROPERTY} THEN null WHEN {is_in("token", "extends case ? , ;")} THEN token
    WHEN token = 'new' AND prev1 = 'new' THEN token
    WHEN token = 'function' AND NOT {is_in("if(prev1 = 'async', prev2, prev1)", "; { }")} THEN token
    WHEN token = '}}' AND {is_word("next1")} THEN token END"""
_IS_STATEMENT_BRANCH = f"""NOT {_IS_PROPERTY} AND {is_in("token", "if for while")} AND {is_in("next1", "( await")}
        AND NOT (prev1 = ',' OR prev1 = '{{' AND {is_in("prev2", "= ( [ , return")})
    OR token = 'catch' AND prev1 = '}}'"""
_IS_SWITCH_LABEL = f"""NOT {_IS_PROPERTY} AND prev1 != ',' AND (prev1 != '{{' OR prev2 = ')')
    AND (token = 'case' AND next1 != ':' OR token = 'default' AND next1 = ':')"""
_IS_CONDITION = f"""{is_in("earlier1", "if for while with")} AND NOT {is_in("earlier2", DOT_OPERATORS)}
    OR earlier1 = 'await' AND earlier2 = 'for'"""
_IS_NESTED_NEW = f"earlier1 = '{SOME_TYPE}' AND head = 'new'"
_IS_DEFINITION = "then1 = '=>' OR then1 = '{' AND head != 'extends'"


def _build_call_predicate(infix_keywords: str, non_callee_keywords: str) -> str:
    """Build the SQL predicate for calls. Infix keywords are names unless after an operand, as in ``for (x of (y))``."""
    is_infix = f"{is_in('prev1', infix_keywords)} AND {ends_operand('prev2', _NON_OPERAND_KEYWORDS)}"
    return f"""NOT ({_IS_DEFINITION}) AND CASE prev1
        WHEN ')' THEN NOT ({_IS_CONDITION} OR earlier1 = 'new' OR {_IS_NESTED_NEW})
        WHEN ']' THEN earlier2 != 'new' WHEN '}}' THEN head = 'function'
        ELSE startswith(prev1, '"')
            OR {follows_callee(non_callee_keywords)} AND NOT ({is_infix} AND (prev1 != 'of' OR enclosing = '(')) END"""


# Type assertions, type aliases, and variable or parameter annotations all start a type clause.
_TYPE_DELIMITER_SQL = f"""CASE WHEN {is_in("token", "as satisfies")} AND {ends_operand("prev1", _NON_OPERAND_KEYWORDS)}
        OR token = '=' AND (prev2 = 'type' AND NOT {is_in("prev3", DOT_OPERATORS)} OR prev3 = 'type' AND contains(prev1, '<'))
        OR token = ':' AND {is_in("prev2", "const let var (")} AND prev1 != ')' THEN 'type'
    WHEN token = '=' OR token = 'interface' AND NOT {_IS_PROPERTY} AND {is_word("next1")} THEN token
    WHEN token = '?' AND next1 = ':' OR token = 'extends' AND 'interface' IN (prev2, prev3) THEN null
    ELSE {_DELIMITER_SQL} END"""
_IS_TYPE_CONTEXT = f"""head = 'interface' OR head = 'type' AND {is_in("prev1", "as satisfies = | & keyof import")}
    OR head = 'type' AND prev1 = ':' AND {is_in("prev3", "const let var (")} AND prev2 != ')'"""
# No statement or list item starts with a call followed by a colon, so treat that as a signature with a return type.
_IS_SIGNATURE = f"""prev2 = 'function' OR prev3 = 'function' AND prev2 = '*' OR then1 = '[' AND then2 = ']'
    OR then1 = ':' AND ({is_in("head", "( [ { } , ;")} OR prev1 = 'async'
        OR {is_word("prev1")} AND {ends_operand("prev2", _NON_OPERAND_KEYWORDS)})"""
# Conditional types, optional properties or parameters, and optional methods (whose parentheses cannot be an expression).
_IS_NON_TERNARY = f"""head = 'extends' OR {is_in("next1", ": , ; = ) ] }")}
    OR {is_in("prev2", f"{{ }} , ; {_MODIFIERS}")} AND next1 = '(' AND enclosing = '{{'
        AND ({is_in("next2", ") ...")} AND next3 != '=>' OR next3 = ':')"""

_DECLARATOR = rf"(?:{_KEYWORD_START}(?:const|let|var)\s++|,\s*+(?={NAME}\s*+=\s*+new\s))(?<variable>{NAME})"
# These three patterns match only when they span the entire initializer or annotation.
_CONSTRUCTOR_CALL = rf"new\s++{QUALIFIERS}(?<constructed>{NAME})(?!\s*+(?:{TYPE_ARGUMENTS})?+(?:\s*+\({CONTINUATION_MARK}|\s*+[.?|&]|\[| as ))"
_SIMPLE_NAME = rf"(?<type>{NAME})(?![ \t]*+[^,;)}}\s]|\s*+[.?|&+])"
_SIMPLE_TYPE = rf"(?<type>{NAME})(?:{TYPE_ARGUMENTS})?+(?![ \t]*+[.\[|&])"

_NEW_EXPRESSION_REWRITE = (
    rf"{keyword_pattern('new')}\s*+(?!{words('class function new')}){DOTTED_NAME}({DECLARED}?)(?:\s*+{TYPE_ARGUMENTS})?",
    f"$1 new {SOME_TYPE}",
)

_SHARED_RULES = {
    "declaration": CLASS_DECLARATION,
    "reserved": f"{_STATEMENT_KEYWORDS} {_OTHER_KEYWORDS}",
    "fields": rf"{START}{SELF}\s*+\??\.\s*+(?<name>#?{NAME})",
    "token": f"#{NAME}|{ANY_TOKEN}",
    "class_imports": either(
        rf"\*\s*+as\s++{NAME}",
        words("import type from"),
        rf"(?=(?<imported>{NAME}))(?:{NAME}\s++as\s++)?(?<local>{NAME})",
    ),
}

JAVASCRIPT = LanguageRules(
    **_SHARED_RULES,
    landmarks=f"{_ANCHOR_TOKENS} case default",
    branch=f"token = '?' OR {_IS_STATEMENT_BRANCH} OR {_IS_SWITCH_LABEL}",
    call=_build_call_predicate("of", _NON_OPERAND_KEYWORDS),
    names_target=f"({is_in('prev2', DOT_OPERATORS)} OR NOT {is_in('prev1', 'super import')})",
    divider=_DELIMITER_SQL,
    shorthands=(_NEW_EXPRESSION_REWRITE, (r"\?\.(?=\s*+\()", "")),
    ordered_locals=rf"{_DECLARATOR}\s*+=\s*+{either(_CONSTRUCTOR_CALL, _SIMPLE_NAME)}",
)

TYPESCRIPT = LanguageRules(
    **_SHARED_RULES,
    landmarks=f"{_ANCHOR_TOKENS} case do as satisfies interface = :",
    branch=f"token = '?' AND NOT ({_IS_NON_TERNARY}) OR {_IS_STATEMENT_BRANCH}",
    # The `while` of a do-while loop does not count towards complexity.
    discount=f"token = 'do' AND NOT ({_IS_PROPERTY} OR {is_in('next1', ': ( ?')})",
    call=f"NOT ({_IS_SIGNATURE}) AND {_build_call_predicate('of as satisfies is', f'{_NON_OPERAND_KEYWORDS} keyof')}",
    names_target=f"({is_in('prev2', DOT_OPERATORS)} OR prev1 != 'import')",
    inert=_IS_TYPE_CONTEXT,
    divider=_TYPE_DELIMITER_SQL,
    # Strip optional chaining, type arguments and non-null assertions between a callee and its opening parenthesis.
    shorthands=(
        _NEW_EXPRESSION_REWRITE,
        (
            rf"(?:\?\.|{TYPE_ARGUMENTS}|!(?<!\n!))(?=\s*+(?:{TYPE_ARGUMENTS}\s*+)?\()",
            " ",
        ),
    ),
    weak_locals=rf"{_DECLARATOR}!?\s*+(?::\s*+(?:{_SIMPLE_TYPE}|[^=;\n]*+))?(?:\s*+=\s*+{_CONSTRUCTOR_CALL})?",
)
