"""Registry of the queries that run directly on a directory of input feeds."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from callstrata.layers import queries as layers
from callstrata.models import queries as models
from callstrata.plans import queries as plans
from callstrata.reports import queries as reports
from callstrata.standins import queries as standins
from callstrata.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a ``queries`` module, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: query
        for name, query in functions
        if query.__module__ == module.__name__ and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all packages, keyed by name."""
    modules = (plans, layers, reports, standins, streaming, models)
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }
