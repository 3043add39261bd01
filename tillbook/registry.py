"""Query registry, built from the public functions of each package's `queries` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "sources",
    "sales",
    "quality",
    "mart",
    "items",
    "reports",
    "streaming",
    "models",
)


def get_all_queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a session and a directory of `<table>.parquet` tables."""
    modules = [import_module(f"tillbook.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
