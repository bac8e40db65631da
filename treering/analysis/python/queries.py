"""Queries over the Python sources in a data lake directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treering.analysis.python import modules
from treering.analysis.python.symbols import PythonSymbols
from treering.analysis.variants import ClassTable
from treering.sources.tables import read_history, read_trees


def _load_declarations(spark: SparkSession, lake_path: str) -> PythonSymbols:
    return PythonSymbols(*read_history(spark, lake_path), with_bodies=False)


def python_modules(spark: SparkSession, lake_path: str) -> DataFrame:
    """Return the module name and parse status of each Python file."""
    return modules.get_module_statuses(*read_trees(spark, lake_path))


def python_method_facts(spark: SparkSession, lake_path: str) -> DataFrame:
    """Return each Python method's complexity, size, parameter count, call count and instance variables."""
    return modules.method_facts(*read_trees(spark, lake_path))


def python_class_index(spark: SparkSession, lake_path: str) -> DataFrame:
    """Return each snapshot's Python classes and their methods, the symbol table for cross-file resolution."""
    return _load_declarations(spark, lake_path).class_index()


def python_import_bindings(spark: SparkSession, lake_path: str) -> DataFrame:
    """Resolve imports, including aliased and relative ones, to modules and classes in the same snapshot."""
    return _load_declarations(spark, lake_path).import_bindings()


def python_base_classes(spark: SparkSession, lake_path: str) -> DataFrame:
    """Return inheritance edges, resolved across files."""
    return _load_declarations(spark, lake_path).base_classes()


def python_annotation_types(spark: SparkSession, lake_path: str) -> DataFrame:
    """Resolve parameter and return annotations to classes in the same snapshot."""
    return _load_declarations(spark, lake_path).annotation_types()


def python_inherited_methods(spark: SparkSession, lake_path: str) -> DataFrame:
    """Return the defining class of each declared or inherited method, at any inheritance depth."""
    return _load_declarations(spark, lake_path).inherited_methods()
