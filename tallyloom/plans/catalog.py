"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans import (
    anagrams,
    articles,
    clustering,
    coding,
    diaries,
    inputs,
    pictures,
    posts,
    questions,
    routes,
    sequences,
    spatial,
    streams,
)
from tallyloom.storage.tables import write_table

_QUERY_MODULES = (
    inputs,
    articles,
    coding,
    anagrams,
    questions,
    diaries,
    posts,
    sequences,
    clustering,
    pictures,
    spatial,
    routes,
    streams,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def run_query(spark: SparkSession, source: str, output: str, query: str) -> DataFrame:
    """Run a named query on a data directory and write the result to a table of the same name."""
    return write_table(named_queries()[query](spark, source), output, query)
