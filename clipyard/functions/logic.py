"""Helpers for SQL three-valued logic."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, lit


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false, so it is safe to negate."""
    return condition.eqNullSafe(True)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, list(conditions) or [lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, list(conditions) or [lit(True)])


def all_not_null(*columns: str) -> Column:
    """Return true if no column is null. Unlike ``dropna``, supports Parquet predicate pushdown."""
    return all_of(map(isnotnull, columns))
