"""String comparison helpers and predicates."""

import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    char_length,
    collate,
    lit,
    lower,
    octet_length,
    translate,
    trim,
)
from pyspark.sql.types import DataType, StringType

# A custom collation, supported alongside Spark's, that is case-insensitive for A to Z only.
IGNORE_ASCII_CASE = "ASCII_LCASE"

# The default Unicode collation at primary strength. Spaces, punctuation and emoji are significant.
IGNORE_CASE_AND_ACCENTS = "UNICODE_CI_AI"


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only, so other letters (such as the Kelvin sign) never map to ASCII."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def collated(text: Column, collation: str | None) -> Column:
    """Apply a collation for comparison, or return the text unchanged if none is given."""
    if collation == IGNORE_ASCII_CASE:
        return ascii_lower(text)
    return collate(text, collation) if collation else text


def is_collated(data_type: DataType) -> bool:
    """Return whether the type is a collated string, where equal values can differ in bytes and hash."""
    return isinstance(data_type, StringType) and data_type != StringType()


def normalize_unique_key(text: Column, collation: str | None = None) -> Column:
    """Normalize text for uniqueness checks using the collation, or Unicode lowercase by default."""
    return collated(text, collation) if collation else lower(text)


def is_longer_than(text: Column | str, limit: int) -> Column:
    """Return whether text exceeds ``limit`` code points, short-circuiting on byte length."""
    return (octet_length(text) > limit) & (char_length(text) > limit)


def is_blank(text: Column) -> Column:
    """Return whether text is empty or contains only spaces. Null is not blank."""
    return trim(text).eqNullSafe("")


def is_one_of(text: Column, words: Iterable[str]) -> Column:
    """Return whether the entire text matches one of the words, ignoring ASCII case."""
    choices = [re.escape(word) for word in words]
    return text.rlike(rf"(?i)\A(?:{'|'.join(choices)})\z") if choices else lit(False)
