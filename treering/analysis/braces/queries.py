"""Queries on the Java, JavaScript, TypeScript, Go, Rust and C# sources in a data lake folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treering.analysis.braces import facts, fallback, targets
from treering.analysis.calls import build_call_graph
from treering.sources.tables import read_history, read_table, read_trees
from treering.sources.working_trees import to_entries_and_blobs


def known_class_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the class and struct names declared in each snapshot, and whether each is unambiguous."""
    return targets.get_known_class_names(*read_trees(spark, folder))


def fallback_brace_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Return methods found using only patterns and brace matching, as a fallback when no parser can be used."""
    return fallback.extract_fallback_methods(*read_trees(spark, folder))


def java_method_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return metrics for every constructor and method of Java classes and interfaces."""
    return facts.method_facts(*read_trees(spark, folder), ["java"])


def javascript_method_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return metrics for every JavaScript class member, including accessors, arrow fields and private methods."""
    return facts.method_facts(*read_trees(spark, folder), ["javascript"])


def typescript_method_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return metrics for every TypeScript constructor, method and arrow property."""
    return facts.method_facts(*read_trees(spark, folder), ["typescript"])


def go_method_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return metrics for every Go method, attributed to its receiver type."""
    return facts.method_facts(*read_trees(spark, folder), ["go"])


def rust_method_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return metrics for every function in a Rust ``impl`` block, attributed to the implementing type."""
    return facts.method_facts(*read_trees(spark, folder), ["rust"])


def csharp_method_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return metrics for every C# method, once per enclosing class."""
    return facts.method_facts(*read_trees(spark, folder), ["csharp"])


def _resolve_call_targets(
    spark: SparkSession, folder: str, *languages: str
) -> DataFrame:
    entries, blobs, commits = read_history(spark, folder)
    return targets.call_targets(entries, blobs, languages, commits)


def java_call_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each Java method's calls and references using local types and static imports."""
    return _resolve_call_targets(spark, folder, "java")


def js_ts_call_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each JavaScript and TypeScript method's calls and references using local types and import aliases."""
    return _resolve_call_targets(spark, folder, "javascript", "typescript")


def go_call_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each Go method's calls and references using receiver names and local types."""
    return _resolve_call_targets(spark, folder, "go")


def rust_call_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each Rust method's calls and references using the types of ``let`` bindings."""
    return _resolve_call_targets(spark, folder, "rust")


def csharp_call_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each C# method's calls and references using the types of constructor-initialized locals."""
    return _resolve_call_targets(spark, folder, "csharp")


def brace_call_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Build the call graph used for brace-language fan-in, resolved from source across files and languages."""
    return build_call_graph(targets.build_source_classes(*read_history(spark, folder)))
