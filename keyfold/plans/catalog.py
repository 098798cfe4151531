"""Registry of the predefined queries by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keyfold.plans import (
    aggregates,
    estimates,
    joins,
    network,
    products,
    rankings,
    reports,
    rows,
    series,
    streams,
    text_files,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    reports,
    text_files,
    updates,
    rows,
    joins,
    aggregates,
    rankings,
    products,
    series,
    streams,
    estimates,
    network,
)

QUERIES: dict[str, Query] = {
    name: value
    for module in MODULES
    for name, value in vars(module).items()
    if inspect.isfunction(value)
    and value.__module__ == module.__name__
    and name[0] != "_"
}


def get_reference_sql(name: str) -> str | None:
    """Return the equivalent DuckDB statement for a query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
