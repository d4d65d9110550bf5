"""Word tokenization and URL host extraction shared by the corpus operators."""

from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    lit,
    lower,
    regexp_extract,
    replace,
    rtrim,
    size,
    split,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def words(text: Column) -> Column:
    """Split a text into words; null yields an empty array."""
    # Splitting on a single literal character takes a third of the time of matching WORD_PATTERN.
    text = coalesce(text, lit(""))
    for whitespace in "\t\n\v\f\r":
        text = replace(text, lit(whitespace), lit(" "))
    return array_remove(split(text, " "), "")


def word_count(text: Column) -> Column:
    return size(words(text)).cast("bigint")


def encode_utf8(text: Column) -> Column:
    """Encode a text as UTF-8; null yields empty bytes."""
    return coalesce(text, lit("")).cast("binary")


def tokenize_lowercase(texts) -> Iterator[list[bytes]]:
    """Split each text in an Arrow array of ``encode_utf8`` values into ASCII-lowercased words."""
    return (text.as_py().lower().split() for text in texts)


def host_of(url: Column) -> Column:
    """Extract the lowercase host from a URL, or an empty string if it has none."""
    host = lower(regexp_extract(url, _HOST_PATTERN, 1))
    return coalesce(rtrim(host, lit(".")), lit(""))
