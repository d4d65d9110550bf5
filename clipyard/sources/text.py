r"""Read and write delimited text files in which every value is a quoted string.

A record is one line of comma-separated, double-quoted values, with inner quotes doubled. Null is
``\N``, booleans are 0 or 1 and timestamps look like ``2019-03-07 09:05:00``. Backslashes, line
breaks and NUL are escaped as ``\\``, ``\n``, ``\r`` and ``\0``. Because no record spans lines,
Spark can split a large file across tasks, which it cannot do with multi-line CSV.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    lit,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from clipyard.functions.casts import to_text

# Corrupt record column: the raw line if it has the wrong number of fields, otherwise null.
MALFORMED_LINE = "malformed_line"

_NULL_MARKER = r"\N"
_ESCAPES = {"\n": r"\n", "\r": r"\r", "\0": r"\0"}
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _escape(text: Column) -> Column:
    for character, escaped in {"\\": r"\\", **_ESCAPES}.items():
        text = replace(text, lit(character), lit(escaped))
    return coalesce(text, lit(_NULL_MARKER))


def _restore_characters(text: Column) -> Column:
    for character, escaped in _ESCAPES.items():
        text = replace(text, lit(escaped), lit(character))
    return text


def _unescape(text: Column) -> Column:
    # Split on doubled backslashes first so that an escaped backslash followed by "n" is not
    # decoded as a newline.
    segments = transform(split(text, r"\\\\"), _restore_characters)
    return when(~text.contains("\\"), text).when(
        text != _NULL_MARKER, array_join(segments, "\\")
    )


def write_delimited(df: DataFrame, path: str) -> None:
    """Write a DataFrame of scalar columns to a new folder, truncating timestamps to seconds."""
    escaped_columns = [
        _escape(to_text(col(f.name), f.dataType)).alias(f.name) for f in df.schema
    ]
    df.select(escaped_columns).write.csv(path, quoteAll=True, **_DIALECT)


def read_delimited(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read ``columns`` by position as strings, followed by the ``MALFORMED_LINE`` column."""
    schema = StructType(
        [StructField(name, StringType()) for name in [*columns, MALFORMED_LINE]]
    )
    raw_df = spark.read.csv(
        path, schema, columnNameOfCorruptRecord=MALFORMED_LINE, **_DIALECT
    )
    # The CSV reader converts empty strings to null; actual nulls use the null marker.
    return raw_df.withColumns(
        {name: _unescape(coalesce(name, lit(""))) for name in columns}
    )
