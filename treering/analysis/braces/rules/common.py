"""The per-language rule definition, plus shared helpers for building its regex patterns and SQL predicates."""

from __future__ import annotations

from dataclasses import dataclass

from treering.analysis.braces.marks import (
    MARKS,
    CONTINUATION_MARK,
    TYPE_END,
    TYPE_START,
)
from treering.analysis.braces.tokens import is_in
from treering.functions.text import (
    ASCII_IDENTIFIER,
    BOOLEAN_OPERATORS,
    WHITESPACE,
    WORD_CHARACTER,
)

NEVER_MATCH = r"\A(?!)"
# Placeholder in field patterns for the method's receiver name, such as `this` or `self`.
SELF = "<self>"
# Sentinel tokens that occur in no language: DECLARED follows each ordered local declaration, SOME_TYPE replaces a type.
DECLARED, SOME_TYPE = "¤", TYPE_START + TYPE_END
DOT_OPERATORS = ". ?."

# In code, any character other than whitespace, punctuation or a marker is part of an identifier.
IDENTIFIER_CHAR = (
    rf'[^\t\n\x0b\f\xa0 !"#%&\x27()*+,\-./:;<=>?@\[\\\]^`{{|}}~{MARKS}{DECLARED}]'
)
START = f"(?<!{IDENTIFIER_CHAR})"
END = f"(?!{IDENTIFIER_CHAR})"
NAME = rf"(?!\d){IDENTIFIER_CHAR}++"
# Fails fast where no identifier or bracket starts. Like the other leading lookaheads, this is only an optimization.
TOKEN_START = rf'(?![ \n"=+*0123456789])(?!(?<={IDENTIFIER_CHAR}){IDENTIFIER_CHAR})'
# Java's regex engine recurses on each repetition of a group that can backtrack, so these quantifiers are possessive.
QUALIFIERS = rf"(?:{NAME}\s*+\.\s*+)*+"
DOTTED_NAME = rf"{NAME}(?:\s*+\.\s*+{NAME})*+"


def either(*alternatives: str) -> str:
    """Build a non-capturing regex group that tries the alternatives in order."""
    return f"(?:{'|'.join(alternatives)})"


def words(keywords: str) -> str:
    """Build a regex matching any of the space-separated keywords, followed by an identifier boundary."""
    return either(*keywords.split()) + END


def keyword_pattern(keyword: str) -> str:
    """Build a regex matching a whole keyword. The literal comes first so the engine can use a fast prefix search."""
    return f"{keyword}(?<!{IDENTIFIER_CHAR}{keyword}){END}"


def declaration_pattern(keyword: str) -> str:
    """Build a regex matching a whole keyword and the following ``name`` in raw text, literal first for speed."""
    return f"{keyword}(?<!{WORD_CHARACTER}{keyword}){WHITESPACE}++(?<name>{ASCII_IDENTIFIER})"


# A type or type argument list enclosed in type markers.
TYPE_ARGUMENTS = f"{TYPE_START}[^{TYPE_END}]*+{TYPE_END}"
CAPITALIZED_NAME = f"[A-Z]{IDENTIFIER_CHAR}*+"
CLASS_DECLARATION = declaration_pattern("class")
# Comparisons can be mistaken for type brackets, so a marked span containing a parenthesis is not a single token.
ANY_TOKEN = either(
    f"{IDENTIFIER_CHAR}++",
    rf'"++|{TYPE_START}[^({TYPE_END}]*+{TYPE_END}',
    r"\?\?|\?\.(?!\d)|\.\.[.=]?|::|[-=]>|[=!<>]=++",
    rf"[^\s\xa0{CONTINUATION_MARK}]",
)


def is_word(column: str) -> str:
    """Build a SQL predicate that checks whether a token is an identifier or a keyword."""
    return rf"{column} RLIKE r'\A[#@]?{NAME}'"


def is_name(column: str, keywords: str) -> str:
    """Build a SQL predicate that checks whether a token is an identifier, excluding the given keywords."""
    return f"(NOT {is_in(column, keywords)} AND {is_word(column)})"


def ends_operand(column: str, keywords: str) -> str:
    """Build a SQL predicate that checks whether a token is an identifier, literal, type or closing bracket."""
    return rf"""(NOT {is_in(column, keywords)} AND {column} RLIKE r'(?:{IDENTIFIER_CHAR}|[")\]}}{TYPE_END}])\z')"""


def follows_callee(keywords: str) -> str:
    """Build a SQL predicate that checks whether the previous token is an identifier, or a keyword after a dot."""
    return f"((NOT {is_in('prev1', keywords)} OR {is_in('prev2', DOT_OPERATORS)}) AND {is_word('prev1')})"


@dataclass(frozen=True)
class LanguageRules:
    """Regex patterns and SQL expressions used to compute code metrics for one language."""

    # Regex capturing the `name` of a class or struct declaration in raw text.
    declaration: str
    # Reserved keywords, which are never identifiers.
    reserved: str

    # Anchor tokens that get a row in the token table, in addition to brackets.
    landmarks: str
    # SQL predicates on a token row: whether it increments complexity, and whether a parenthesis starts a call.
    branch: str
    call: str
    # Whether a token decrements complexity, a callee name counts as a call target, and a bracket holds no executable code.
    discount: str = "false"
    names_target: str = "true"
    inert: str = "false"
    divider: str = "string(null)"
    # Regex replacements applied before tokenization, so the context a rule needs fits in the neighbouring tokens.
    shorthands: tuple[tuple[str, str], ...] = ()
    token: str = ANY_TOKEN

    # Boolean operators counted in code only, and those counted anywhere in the raw body, including comments.
    code_branches: str = NEVER_MATCH
    raw_branches: str = BOOLEAN_OPERATORS
    # Whether the signature counts towards non-blank lines and referenced types.
    counts_signature: bool = False
    # Regex for text to strip from a collapsed parameter list before counting parameters.
    not_parameters: str = NEVER_MATCH
    own_object: str = "this"
    fields: str = rf"{START}{SELF}\s*+\.\s*+(?<name>{IDENTIFIER_CHAR}++)"
    # Declarations that bind a `variable` to a `type` or a `constructed` class. Strong matches override weak ones.
    weak_locals: str = NEVER_MATCH
    strong_locals: str = NEVER_MATCH
    locals_in_raw_text: bool = False
    # Declarations that are visible only to subsequent calls.
    ordered_locals: str = NEVER_MATCH
    # Whether `Name.m()` can be a static call on the class Name.
    calls_on_classes: bool = True
    # Imports that bind a `local` name to an `imported` class, or to one of its methods.
    class_imports: str = NEVER_MATCH
    method_imports: str = NEVER_MATCH
    # Code regions that contain `types`, and the type names to extract from them.
    type_regions: str = "(?s)(?<types>.+)"
    type_name: str = f"{START}{NAME}"
