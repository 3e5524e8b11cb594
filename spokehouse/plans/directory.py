"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from spokehouse.plans import (
    changes,
    documents,
    exchange,
    governance,
    history,
    loading,
    predictions,
    providers,
    rides,
    stations,
    streams,
    tables,
    usage,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    loading,
    exchange,
    tables,
    history,
    changes,
    streams,
    documents,
    governance,
    rides,
    stations,
    providers,
    usage,
    predictions,
)


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    return discover_queries(*_MODULES)
