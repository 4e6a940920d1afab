"""Registry for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from modsift.plans import (
    audits,
    catalogue,
    encoding,
    evaluation,
    examples,
    exports,
    selection,
)

QUERY_MODULES = (
    catalogue,
    selection,
    audits,
    exports,
    examples,
    encoding,
    evaluation,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
