"""Discover the built-in queries: public functions that take ``(spark, data_dir)`` and return a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

PACKAGES = ("jobs", "plans", "streaming", "models")

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    queries = {}
    for package in (importlib.import_module(f"tillbook.{name}") for name in PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                parameters = list(inspect.signature(function).parameters)
                is_query = (
                    parameters[:2] == ["spark", "data_dir"]
                    and function.__annotations__["return"] is DataFrame
                )
                if is_query and function.__module__ == module_info.name:
                    queries[name] = function
    return queries
