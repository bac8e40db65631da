"""Classify each parenthesis, question mark and branch keyword of a method from its row in the token table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treering.analysis.braces.rulebook import RuleSqlBuilder
from treering.analysis.braces.rules.common import (
    DECLARED,
    DOT_OPERATORS,
    NEVER_MATCH,
    LanguageRules,
    is_word,
)
from treering.analysis.braces.tokens import (
    OPENING,
    FRAGMENT_KEY,
    is_in,
    fragment_window_sql,
    labelled,
    build_token_table,
)


def count_branches_and_calls(
    methods: DataFrame, sql_builder: RuleSqlBuilder
) -> DataFrame:
    """Replace each method's annotated ``code`` with its ``branches`` and ``calls`` counts and its ``named_calls``.

    A named call has a ``name``, the preceding ``dot`` and simple ``receiver`` (empty strings if absent), and a
    ``position``: the number of ordered local declarations before it. Tokens inside types and patterns are ignored.
    """
    payload_columns = ", ".join(
        column for column in methods.columns if column not in (*FRAGMENT_KEY, "code")
    )
    fragments = methods.selectExpr(
        *FRAGMENT_KEY,
        f"{sql_builder.choose(_tokenize_sql)} AS tokens",
        f"struct({payload_columns}) AS payload",
    )
    is_candidate = sql_builder.choose(
        lambda rules: is_in("token", f"{rules.landmarks} {DECLARED}")
    )
    role = sql_builder.choose(
        lambda rules: f"""CASE
            WHEN NOT {is_in("token", OPENING)} THEN
                CASE WHEN {rules.branch} THEN 'branch' WHEN {rules.discount} THEN 'discount' END
            WHEN {rules.inert} THEN 'inert'
            WHEN token != '(' THEN null
            WHEN {rules.call} THEN if({is_word("prev1")} AND {rules.names_target}, 'named call', 'call') END"""
    )
    is_member_access = is_in("prev2", DOT_OPERATORS)
    receiver = f"if({is_member_access} AND {is_word('prev3')} AND NOT {is_in('prev4', f'{DOT_OPERATORS} ::')}, prev3, '')"
    call_site = f"struct(declarations AS position, {receiver} AS receiver, if({is_member_access}, prev2, '') AS dot, prev1 AS name)"
    return (
        build_token_table(
            fragments, is_candidate, sql_builder.choose(lambda rules: rules.divider)
        )
        .transform(labelled, "role", f"if(token = '{DECLARED}', 'declared', {role})")
        .selectExpr(
            "*",
            f"max(if(role = 'inert', closed_at, -1)) {fragment_window_sql(running=True)} AS inert_until",
            f"count_if(role = 'declared') {fragment_window_sql(running=True)} AS declarations",
        )
        .filter("position > inert_until")
        .groupBy("high", "low", "language")
        .agg(
            F.first("payload", ignorenulls=True).alias("payload"),
            F.expr(
                "int(count_if(role = 'branch') - count_if(role = 'discount')) AS branches"
            ),
            F.expr("int(count_if(endswith(role, 'call'))) AS calls"),
            F.expr(
                f"sort_array(collect_set(if(role = 'named call', {call_site}, null))) AS named_calls"
            ),
        )
        .select(*FRAGMENT_KEY, "payload.*", "branches", "calls", "named_calls")
    )


def _tokenize_sql(rules: LanguageRules) -> str:
    code = "concat(' ', coalesce(code, ''))"
    declaration_rewrite = (rules.ordered_locals, f"$0{DECLARED}")
    for pattern, replacement in [declaration_rewrite] * (
        rules.ordered_locals != NEVER_MATCH
    ) + [*rules.shorthands]:
        code = f"regexp_replace({code}, r'{pattern}', r'{replacement}')"
    return rf"regexp_extract_all({code}, r'\A|{rules.token}', 0)"
