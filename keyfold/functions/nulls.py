"""Null-check predicates."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col


def all_not_null(*columns: str) -> Column:
    """Check that all given columns are non-null. Supports predicate pushdown, unlike ``dropna``."""
    return reduce(and_, (col(name).isNotNull() for name in columns))
