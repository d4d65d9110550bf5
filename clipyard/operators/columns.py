"""ALTER TABLE as transformations. Unlike the Spark equivalents, these fail on unknown columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.types import DataType

# Converts a value to another type, returning null on failure.
Converter = Callable[[Column], Column]


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise ``ValueError`` if ``df`` is missing any of the given columns."""
    if missing := [name for name in names if name not in df.columns]:
        raise ValueError(
            f"Unknown column {', '.join(missing)}; found {', '.join(df.columns)}"
        )


def _require_column_absent(df: DataFrame, name: str) -> None:
    if name in df.columns:
        raise ValueError(f"Column {name} already exists")


def add_column(df: DataFrame, name: str, value: Column, after: str) -> DataFrame:
    """Insert a new column immediately after an existing one."""
    require_columns(df, after)
    _require_column_absent(df, name)
    index = df.columns.index(after) + 1
    return df.select(*df.columns[:index], value.alias(name), *df.columns[index:])


def drop_column(df: DataFrame, name: str) -> DataFrame:
    require_columns(df, name)
    return df.drop(name)


def change_column(
    df: DataFrame, old_name: str, new_name: str, data_type: DataType | str | None = None
) -> DataFrame:
    """Rename and optionally cast a column, preserving its position."""
    require_columns(df, old_name)
    if new_name != old_name:
        _require_column_absent(df, new_name)
    if data_type is not None:
        df = df.withColumn(old_name, col(old_name).cast(data_type))
    return df.withColumnRenamed(old_name, new_name)


def convert_column(df: DataFrame, name: str, convert: Converter) -> DataFrame:
    """Apply ``convert`` to a column, preserving its name and position."""
    temp_name = f"_{name}_converted"
    converted = add_column(df, temp_name, convert(col(name)), after=name)
    return change_column(drop_column(converted, name), temp_name, name)


def fails_to_convert(name: str, convert: Converter) -> Column:
    """Return a predicate that is true where a non-null value converts to null. Never null."""
    return isnotnull(name) & convert(col(name)).isNull()
