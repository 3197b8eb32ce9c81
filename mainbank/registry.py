"""Registry of named queries. Each query is a function that takes a SparkSession and a source table directory."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "jobs",
    "plans",
    "library",
    "quality",
    "history",
    "reports",
    "learning",
    "streaming",
)


def discover_queries(*packages: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in each package's ``queries`` module by name. Defaults to all query packages."""
    modules = [
        importlib.import_module(f"mainbank.{package}.queries")
        for package in packages or QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
