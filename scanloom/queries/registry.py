"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scanloom.queries import (
    archive,
    images,
    inbox,
    languages,
    pages,
    profiles,
    route_log,
    streams,
)

MODULES = (
    inbox,
    pages,
    images,
    languages,
    profiles,
    archive,
    route_log,
    streams,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in `MODULES`, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
