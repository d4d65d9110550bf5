"""Conversions between typed values and their text representation in database dumps."""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    TimestampNTZType,
)

from clipyard.functions.numbers import parse_integer

_DATE_PATTERN = r"[+-]?\d{4,6}-\d\d-\d\d"


def to_text(value: Column, data_type: DataType) -> Column:
    """Format a value as dump text, with booleans as 0 or 1 and timestamps truncated to seconds."""
    if isinstance(data_type, BooleanType):
        return value.cast("int").cast("string")
    if isinstance(data_type, TimestampNTZType):
        return substring_index(value.cast("string"), ".", 1)
    return value.cast("string")


def from_text(text: Column, data_type: DataType) -> Column:
    """Parse dump text as ``data_type``, returning null if it does not convert exactly.

    This is stricter than a cast, which would accept ``2019`` as a timestamp. For booleans, any
    nonzero integer is true.
    """
    if isinstance(data_type, BooleanType):
        return parse_integer(text) != 0
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type)
    if isinstance(data_type, TimestampNTZType):
        return when(
            text.rlike(rf"\A{_DATE_PATTERN} \d\d:\d\d:\d\d\z"), text.try_cast(data_type)
        )
    if isinstance(data_type, DateType):
        return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast(data_type))
    return text.try_cast(data_type)
