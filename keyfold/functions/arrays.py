"""Array expressions with no built-in Spark equivalent."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    get,
    lit,
    sort_array,
    struct,
    transform,
)


def span(values: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Split an array into ``prefix`` and ``rest`` at the first element that fails the predicate.

    A null predicate result is treated as false. Later elements stay in ``rest`` even if they match.
    """
    matches = transform(values, lambda value: predicate(value).eqNullSafe(True))
    split_position = array_position(array_append(matches, False), False).cast("int")
    return struct(
        F.slice(values, 1, split_position - 1).alias("prefix"),
        F.slice(values, split_position, array_size(values)).alias("rest"),
    )


def first_or_default(values: Column | str, default: Any) -> Column:
    """Return the first element, or ``default`` if it is missing or null."""
    return coalesce(get(values, 0), lit(default))


def top_n_distinct(values: Column | str, n: int) -> Column:
    """Return the ``n`` largest distinct elements in descending order."""
    return F.slice(sort_array(array_distinct(values), asc=False), 1, n)


def sum_of(values: Column | str) -> Column:
    """Return the sum of an integer array as a bigint, or 0 for an empty array."""
    return aggregate(values, lit(0).cast("bigint"), lambda total, value: total + value)
