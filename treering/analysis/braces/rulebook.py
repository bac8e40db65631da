"""Translate the per-language rules into SQL, so that one expression handles rows of all languages."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from treering.analysis.braces.rules import RULES
from treering.analysis.braces.rules.common import LanguageRules
from treering.analysis.braces.tokens import is_in


def case_by_language(expressions: Mapping[str, str]) -> str:
    """Build SQL that selects an expression by the row's ``language``. The last distinct expression is the default."""
    *branches, default = dict.fromkeys(expressions.values())
    languages_by_sql = {
        sql: " ".join(language for language, expr in expressions.items() if expr == sql)
        for sql in branches
    }
    cases = " ".join(
        f"WHEN {is_in('language', languages)} THEN {sql}"
        for sql, languages in languages_by_sql.items()
    )
    return f"CASE {cases} ELSE {default} END" if cases else f"({default})"


class RuleSqlBuilder:
    """Builds SQL expressions that apply the rules for each row's ``language``."""

    def __init__(self, languages: Sequence[str]) -> None:
        self._languages = languages

    def choose(self, to_sql: Callable[[LanguageRules], str]) -> str:
        """Apply ``to_sql`` to each language's rules and return SQL that dispatches on the row's language."""
        return case_by_language(
            {language: to_sql(RULES[language]) for language in self._languages}
        )

    def __getitem__(self, rule: str) -> str:
        """Return SQL for the rule's pattern, word list or boolean flag."""

        def to_sql_literal(rules: LanguageRules) -> str:
            value = getattr(rules, rule)
            return str(value) if isinstance(value, bool) else f"r'{value}'"

        return self.choose(to_sql_literal)

    def _group(self, rule: str, name: str) -> str:
        """Return SQL for a named group's index, or null if the pattern lacks it. Spark only accepts group indexes."""

        def to_group_index(rules: LanguageRules) -> str:
            names = re.findall(r"\(\?<(\w+)>", getattr(rules, rule))
            return str(names.index(name) + 1) if name in names else "int(null)"

        return self.choose(to_group_index)

    def find(self, text_sql: str, rule: str, group: str | None = None) -> str:
        """Return SQL that extracts all matches of the rule, or the given capture group from each match."""
        return f"regexp_extract_all({text_sql}, {self[rule]}, {self._group(rule, group) if group else 0})"

    def parts(self, match: str, rule: str, *groups: str) -> str:
        """Return SQL struct fields for the capture groups of one match. Unmatched groups are empty or null."""
        anchored = self.choose(lambda rules: f"r'\\A(?:{getattr(rules, rule)})'")
        return ", ".join(
            f"regexp_extract({match}, {anchored}, {self._group(rule, name)}) AS {name}"
            for name in groups
        )
