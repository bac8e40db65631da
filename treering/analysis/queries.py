"""Queries over the trees, blobs and parser output in a data lake directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treering.analysis import calls, dependencies, files
from treering.analysis.variants import ClassTable
from treering.sources.parser_output import read_payloads
from treering.sources.tables import read_history, read_table, read_trees
from treering.workspace import materialize, new_scratch_path


def decode_source_text(spark: SparkSession, lake_path: str) -> DataFrame:
    """Report whether each source blob is valid UTF-8, along with the result of lenient decoding."""
    return files.build_decoding_report(read_table(spark, lake_path, "source_blobs"))


def file_language(spark: SparkSession, lake_path: str) -> DataFrame:
    """Return the language, lifetime and version count of each file path."""
    return files.compute_path_lifetimes(read_table(spark, lake_path, "tree_entries"))


def file_metrics(spark: SparkSession, lake_path: str) -> DataFrame:
    """Build the file metrics table: line counts and signals per file and commit."""
    return files.file_metrics(*read_trees(spark, lake_path))


def _load_parsed_classes(spark: SparkSession, lake_path: str) -> ClassTable:
    classes, _ = read_payloads(read_table(spark, lake_path, "parser_outputs"))
    return classes


def resolve_parser_calls(spark: SparkSession, lake_path: str) -> DataFrame:
    """Build the call graph for curly-brace languages from the raw call expressions in parser output."""
    return calls.build_call_graph(_load_parsed_classes(spark, lake_path))


def frequent_unresolved_calls(spark: SparkSession, lake_path: str) -> DataFrame:
    """Find the most frequently unresolved call names, which show where fan-in and coupling are understated."""
    return calls.find_frequent_unresolved_calls(_load_parsed_classes(spark, lake_path))


def parsed_method_metrics(spark: SparkSession, lake_path: str) -> DataFrame:
    """Build the method metrics table from parser output."""
    classes = _load_parsed_classes(spark, lake_path)
    return calls.method_metrics(classes, calls.get_resolved_calls(classes))


def parsed_class_metrics(spark: SparkSession, lake_path: str) -> DataFrame:
    """Build the class metrics table from parser output."""
    classes = _load_parsed_classes(spark, lake_path)
    return calls.class_metrics(classes, materialize(calls.get_resolved_calls(classes)))


def class_cohesion(spark: SparkSession, lake_path: str) -> DataFrame:
    """Compute lack of cohesion (LCOM) and the underlying pair counts for each class in parser output."""
    return calls.compute_class_cohesion(_load_parsed_classes(spark, lake_path))


def class_coupling_edges(spark: SparkSession, lake_path: str) -> DataFrame:
    """Return the class-to-class dependency edges behind the coupling metric, weighted by usage."""
    return dependencies.build_coupling_edges(_load_parsed_classes(spark, lake_path))


def class_dependency_cycles(spark: SparkSession, lake_path: str) -> DataFrame:
    """Find groups of classes with circular dependencies at each commit."""
    return dependencies.find_dependency_cycles(
        dependencies.build_class_graph(_load_parsed_classes(spark, lake_path))
    )


def class_change_impact(spark: SparkSession, lake_path: str) -> DataFrame:
    """Count the classes that a change to each class could affect, directly or transitively."""
    return dependencies.compute_change_impact(
        dependencies.build_class_graph(_load_parsed_classes(spark, lake_path))
    )


def class_centrality_rank(spark: SparkSession, lake_path: str) -> DataFrame:
    """Compute each class's centrality in its dependency graph, a hotspot metric that goes beyond direct fan-in."""
    return dependencies.compute_centrality(
        dependencies.build_class_graph(_load_parsed_classes(spark, lake_path))
    )
