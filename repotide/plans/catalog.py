"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from repotide.plans import (
    audits,
    learning,
    loading,
    metrics,
    people,
    reports,
    repos,
    responses,
    reviewing,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    responses,
    loading,
    audits,
    reports,
    metrics,
    repos,
    reviewing,
    people,
    streams,
    learning,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
