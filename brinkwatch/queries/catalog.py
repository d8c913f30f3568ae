"""Registry for looking up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from brinkwatch.queries import altman, jobs, learning, loading, scoring, stress

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all public functions of the query modules, keyed by name in definition order."""
    return {
        name: member
        for module in (loading, altman, scoring, stress, learning, jobs)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
