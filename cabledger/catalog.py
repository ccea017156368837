"""Catalog of the named queries that can be run against a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_MODULES = (
    "cabledger.sources.queries",
    "cabledger.plans.queries",
    "cabledger.plans.steps",
    "cabledger.quality.queries",
    "cabledger.reports.queries",
    "cabledger.models.queries",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name.

    Each query takes a SparkSession and a data directory.
    """
    return {
        name: function
        for module in map(import_module, QUERY_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
