"""Finding the ready-made queries: the public functions of each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

QUERY_PACKAGES = [
    "plans",
    "history",
    "analysis",
    "analysis.python",
    "analysis.braces",
    "reports",
    "monitoring",
    "streaming",
    "models",
]


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every query that takes a session and a lake folder, by name."""
    modules = [
        import_module(f"treering.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
