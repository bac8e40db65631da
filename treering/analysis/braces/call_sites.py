"""Extract call sites and their candidate target classes from brace-language methods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treering.analysis.braces.marks import MARKS
from treering.analysis.braces.rulebook import RuleSqlBuilder

IMPORT_COLUMNS = ("class_imports", "method_imports")
# Declared types of a call site's receiver, in priority order. A constructor call determines the variable's class
# even if that class cannot be resolved, so lower-priority types are dropped.
_LOCAL_TYPES = """aggregate(
    filter(locals, declared -> declared.position < site.position AND declared.variable = site.receiver),
    struct(cast(array() AS array<string>) AS types, false AS settled),
    (seen, declared) -> if(seen.settled, seen, (array_append(seen.types, declared.type) AS types, declared.settled)),
    seen -> seen.types)"""


def add_call_sites(methods: DataFrame, rules: RuleSqlBuilder) -> DataFrame:
    """Add each method's distinct ``call_sites``; drop ``named_calls``, ``own_object``, ``locals`` and ``IMPORT_COLUMNS``.

    The set of known classes varies by snapshot, so each site lists its candidate ``owners`` in priority order. If
    none resolves, the call targets the method's own class when ``own`` is set, and stays unqualified otherwise.
    """
    owners_sql = f"""CASE
        WHEN site.dot = '' THEN filter(method_imports, entry -> entry.local = site.name).imported
        WHEN site.receiver IN ('', own_object) THEN array()
        ELSE array_distinct(concat(
            {_LOCAL_TYPES},
            filter(class_imports, entry -> entry.local = site.receiver).imported,
            if({rules["calls_on_classes"]}, array(site.receiver), array()))) END"""
    call_sites_sql = f"""array_distinct(transform(named_calls, site -> struct(
        translate(site.name, '{MARKS}', '') AS name,
        site.receiver = own_object OR site.dot = '' AND site.name != 'super' AS own,
        {owners_sql} AS owners)))"""
    return methods.withColumn("call_sites", F.expr(call_sites_sql)).drop(
        "named_calls", "own_object", "locals", *IMPORT_COLUMNS
    )


def build_import_lists_sql(rules: RuleSqlBuilder, statements: str) -> list[str]:
    """Build a SQL expression for each of ``IMPORT_COLUMNS`` that lists a file's imports in reverse source order."""
    entries = {
        kind: f"struct({rules.parts('found', kind, 'local', 'imported')})"
        for kind in IMPORT_COLUMNS
    }
    return [
        f"reverse(transform({rules.find(statements, kind)}, found -> {entries[kind]})) AS {kind}"
        for kind in IMPORT_COLUMNS
    ]


def extract_local_declarations(rules: RuleSqlBuilder) -> Column:
    """Extract typed ``locals`` in priority order. Declarations at position -1 apply to the whole method."""

    def build_declarations_sql(kind: str, matches: str, position: str) -> str:
        fields_sql = rules.parts("found", kind, "variable", "type", "constructed")
        return f"transform({matches}, (found, index) -> struct({position} AS position, {fields_sql}))"

    text_sql = f"if({rules['locals_in_raw_text']}, body, code)"
    declarations = [
        build_declarations_sql(
            "ordered_locals", rules.find("code", "ordered_locals"), "index"
        )
    ]
    declarations += [
        build_declarations_sql(kind, rules.find(text_sql, kind), "-1")
        for kind in ("weak_locals", "strong_locals")
    ]
    typed_sql = f"filter(concat({', '.join(declarations)}), declared -> declared.type != '' OR declared.constructed != '')"
    prioritized_sql = f"""transform(reverse({typed_sql}), declared -> struct(
        declared.position,
        declared.variable,
        if(declared.constructed != '', declared.constructed, declared.type) AS type,
        (declared.constructed != '') IS TRUE AS settled))"""
    return F.expr(prioritized_sql).alias("locals")
