"""Catalog of the library's standalone queries, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("plans", "mobility", "zones", "social", "streaming", "learning")


def get_package_queries(package: str) -> dict[str, Query]:
    """Return the public functions in a package's ``queries`` module. Each takes a session and a data directory."""
    module = import_module(f"geotrail.{package}.queries")
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: query
        for name, query in functions
        if query.__module__ == module.__name__ and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all ``PACKAGES``, keyed by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
