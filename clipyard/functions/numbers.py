"""Integer parsing, and product and mean aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    count,
    exp,
    lit,
    product,
    try_divide,
    when,
)
from pyspark.sql.types import DataType

# The largest integer x for which exp(x) fits in a double.
_MAX_EXPONENT = 709


def parse_integer(text: Column, integer_type: DataType | str = "bigint") -> Column:
    """Parse a signed, optionally space-padded integer. Return null if invalid or out of range."""
    return when(text.rlike(r"\A *+[+-]?\d++ *+\z"), text.try_cast(integer_type))


def product_from_logs(log_sum: Column) -> Column:
    """Return ``exp(log_sum)`` rounded to the nearest integer, or null if it is too large."""
    return when(log_sum <= _MAX_EXPONENT, F.round(exp(log_sum)))


def signed_product(factor: Column) -> Column:
    """Aggregate non-null integers into their product as a double, or 1 if there are none.

    Zero is handled separately because the running product may already have overflowed to
    infinity, and because negative factors must not produce negative zero.
    """
    return when(bool_or(factor == 0), 0.0).otherwise(
        coalesce(product(factor), lit(1.0))
    )


def exact_mean(value: Column) -> Column:
    """Aggregate integers into their mean as a double, using an exact, order-independent sum."""
    return try_divide(F.sum(value.cast("decimal(28, 0)")).cast("double"), count(value))
