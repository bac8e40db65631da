"""Call graph and metrics for the brace languages, computed from classes read from parser output or source.

Calls are matched against all methods in a snapshot, across files and languages. They are resolved one page of snapshots
at a time, as described in :mod:`treering.analysis.variants`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from treering.analysis.cohesion import method_total, with_cohesion
from treering.analysis.fanin import with_fanin
from treering.analysis.timeline import PAGE_KEY
from treering.analysis.variants import (
    VARIANT_KEY,
    VARIANT_CLASS_KEY,
    ClassTable,
    deduplicate_per_page,
)
from treering.operators.joins import join_aggregated
from treering.schemas import CLASS_ENTRY_KEYS, CLASS_METRICS, METHOD_METRICS
from treering.session import repartition_by_keys

# Rules in order of precedence, each mapped to the method name column that the call text is matched against.
RESOLUTION_RULES = {
    "full_name": "method_name",
    "own_class": "method_simple_name",
    "unique_name": "method_simple_name",
}
MIN_FREQUENT_SHARE = 0.01


def _explode_variant_methods(table: ClassTable) -> DataFrame:
    class_columns = [*VARIANT_CLASS_KEY, "class_name", "language"]
    methods = table.classes.selectExpr(
        *class_columns, "posexplode_outer(methods) AS (index, method)"
    )
    return methods.selectExpr(
        *VARIANT_CLASS_KEY,
        "coalesce(index + 1, 0) AS method_pos",
        "class_name",
        "language",
        "method.*",
    )


def method_facts(table: ClassTable) -> DataFrame:
    """Return one row per method per snapshot. A class without methods gets one row with ``method_pos`` 0."""
    return table.in_snapshots(_explode_variant_methods(table)).drop("variant")


def match_calls(table: ClassTable) -> DataFrame:
    """Return each method's calls per page, with the first matching ``rule`` and its target, or nulls if unresolved.

    A call text can match a ``full_name``, a method of the caller's ``own_class``, or a ``unique_name`` in the snapshot.
    """
    call_sites = table.methods("method_name", "direct_calls").selectExpr(
        *VARIANT_KEY,
        "class_pos",
        "language",
        "class_name AS caller_class",
        "method_name AS caller_method",
        "explode(direct_calls) AS call_text",
    )
    paged_calls = table.in_pages(call_sites)
    for scope, join_keys, rules in [
        ("in_class", [*PAGE_KEY, "call_text", "caller_class"], ["own_class"]),
        ("in_pool", [*PAGE_KEY, "call_text"], ["full_name", "unique_name"]),
    ]:
        target_lookup = _build_target_lookup(table, join_keys, rules).withColumnRenamed(
            "answers", scope
        )
        paged_calls = join_aggregated(paged_calls, target_lookup, join_keys, "left")

    # Append a null row as the fallback for snapshots in which no rule matches.
    matches_sql = "inline(concat(coalesce(in_class, array()), coalesce(in_pool, array()), array(null)))"
    snapshot_mask_sql = """bits & CASE rule
        WHEN 'full_name' THEN found
        WHEN 'own_class' THEN found & ~full_name
        WHEN 'unique_name' THEN found & ~(full_name | own_class)
        ELSE ~(full_name | own_class | unique_name) END"""
    return (
        paged_calls.fillna(0, list(RESOLUTION_RULES))
        .selectExpr("*", matches_sql)
        .selectExpr(
            "page",
            f"{snapshot_mask_sql} AS bits",
            *call_sites.columns,
            "rule",
            "target.*",
        )
        .filter("bits != 0")
    )


def _build_target_lookup(
    table: ClassTable, join_keys: Sequence[str], rules: Sequence[str]
) -> DataFrame:
    """Build a lookup table with each key's matches in ``answers``, plus one bitmask of matched snapshots per rule.

    Each match holds a ``rule``, a ``target`` and the snapshot bitmask ``found``. A rule resolves at most one target per
    snapshot, so it has at most 64 matches per key.
    """
    stack_args = ", ".join(f"'{rule}', {RESOLUTION_RULES[rule]}" for rule in rules)
    candidates = table.methods("method_name", "method_simple_name").selectExpr(
        *VARIANT_KEY,
        "class_name AS caller_class",
        "struct(class_name AS target_class, method_name AS target_method) AS target",
        f"stack({len(rules)}, {stack_args}) AS (rule, call_text)",
    )
    # Most methods with the same name also share a snapshot bitmask, so pre-aggregate them before applying the window.
    grouped = table.in_pages(candidates).groupBy(*join_keys, "rule", "bits")
    rule_window = Window.partitionBy(*join_keys, "rule")
    preceding_window = rule_window.orderBy("target", "bits").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        repartition_by_keys(
            grouped.agg(
                F.min("target").alias("target"), F.count("*").alias("namesakes")
            ),
            *join_keys,
        )
        .withColumn("taken", F.zeroifnull(F.bit_or("bits").over(preceding_window)))
        .withColumn(
            "ambiguous",
            F.expr("bit_or(if(namesakes > 1, bits, bits & taken))").over(rule_window),
        )
        .withColumn(
            "found", F.expr("bits & ~if(rule = 'unique_name', ambiguous, taken)")
        )
        .filter("found != 0")
        .groupBy(*join_keys)
        .agg(
            F.expr("collect_list(struct(rule, target, found)) AS answers"),
            *[
                F.expr(f"bit_or(found) FILTER (WHERE rule = '{rule}') AS {rule}")
                for rule in rules
            ],
        )
    )


def get_resolved_calls(table: ClassTable) -> DataFrame:
    """Return the paged calls that resolve to a different method, once per calling overload."""
    return match_calls(table).filter("target_method != caller_method")


def build_call_graph(table: ClassTable) -> DataFrame:
    """Build the call graph, with one edge per snapshot, caller and call text."""
    edge_columns = [
        "caller_class",
        "caller_method",
        "call_text",
        "rule",
        "target_class",
        "target_method",
    ]
    return table.unpaged(deduplicate_per_page(get_resolved_calls(table), *edge_columns))


def find_frequent_unresolved_calls(
    table: ClassTable, min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Return the call texts that make up at least ``min_share`` of a language's unresolved calls. Counts are exact."""
    unresolved = match_calls(table).filter("rule IS NULL")
    counts = unresolved.groupBy("language", "call_text").agg(
        F.sum(F.bit_count("bits")).alias("count")
    )
    totals = counts.groupBy("language").agg(F.sum("count").alias("unresolved_total"))
    frequent = join_aggregated(counts, totals, ["language"]).filter(
        F.col("count") / F.col("unresolved_total") >= min_share
    )
    return frequent.selectExpr(
        "language", "call_text", "unresolved_total", "count AS estimated_count"
    )


def method_metrics(table: ClassTable, calls: DataFrame) -> DataFrame:
    """Return per-method metrics, with fan-in from the resolved calls. Overloads get separate rows but share a fan-in."""
    methods = with_fanin(
        table,
        table.in_pages(_explode_variant_methods(table).filter("method_pos > 0")),
        calls,
        "method",
    )
    return methods.select(
        *CLASS_ENTRY_KEYS,
        "method_pos",
        "class_name",
        "method_name",
        "language",
        *METHOD_METRICS,
    )


def compute_class_cohesion(table: ClassTable) -> DataFrame:
    """Compute each class's lack of cohesion (LCOM) and the underlying method pair counts."""
    return table.in_snapshots(with_cohesion(table.classes)).selectExpr(
        *CLASS_ENTRY_KEYS,
        "class_name",
        "method_count AS methods",
        "sharing_pairs",
        "disjoint_pairs",
        "lcom",
    )


def class_metrics(table: ClassTable, calls: DataFrame) -> DataFrame:
    """Compute complexity, coupling, response set and cohesion per class. Intra-class calls count towards fan-in."""
    rfc_sql = "size(array_distinct(methods.method_simple_name)) + size(array_distinct(flatten(methods.direct_calls)))"
    base_metrics = with_cohesion(table.classes).withColumns(
        {
            "wmc": method_total("cc"),
            "fanout": method_total("fanout"),
            "rfc": F.expr(rfc_sql),
            "mentioned": F.expr("array_distinct(flatten(methods.class_refs))"),
        }
    )
    join_keys = [*PAGE_KEY, "variant", "class_pos"]
    targets = deduplicate_per_page(calls, "variant", "class_pos", "target_class")
    callees = targets.groupBy(*join_keys).agg(
        F.expr("collect_list(struct(target_class, bits)) AS called")
    )
    snapshot_callees_sql = (
        "filter(called, target -> getbit(target.bits, slot) = 1).target_class"
    )
    cbo_sql = f"size(array_remove(array_union(mentioned, coalesce({snapshot_callees_sql}, array())), class_name))"
    classes = with_fanin(
        table,
        table.in_pages(base_metrics).join(callees, join_keys, "left"),
        calls,
        "class",
        cbo=cbo_sql,
    )
    return classes.select(*CLASS_ENTRY_KEYS, "class_name", "language", *CLASS_METRICS)
