"""Checks for rows that violate an existing table's declared constraints."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    char_length,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from clipyard.functions.json import is_valid_json
from clipyard.functions.logic import all_not_null, any_of
from clipyard.functions.text import normalize_unique_key, is_longer_than
from clipyard.operators.lookups import count_by_key
from clipyard.operators.skew import splittable_join
from clipyard.schema.spec import Field, Table


def _report_violations(
    df: DataFrame, table: Table, checks: list[tuple[Column, Column]]
) -> DataFrame:
    """Return the table name, row id and struct fields for each matching ``(condition, struct)``.

    Uses a single scan that filters out valid rows first.
    """
    violations = array_compact(
        array([when(condition, details) for condition, details in checks])
    )
    invalid_rows = df.filter(any_of(condition for condition, _ in checks))
    return invalid_rows.select(lit(table.name), table.row_id, inline(violations))


def find_missing_values(df: DataFrame, table: Table) -> DataFrame:
    """Return ``table_name``, ``row_id`` and ``column_name`` for each null in a required column."""
    checks = [(isnull(name), struct(lit(name))) for name in table.required_columns]
    return _report_violations(df, table, checks).toDF(
        "table_name", "row_id", "column_name"
    )


def _value_checks(
    field: Field, check_json: bool
) -> Iterator[tuple[str, Column, Column]]:
    """Yield the violation name, failure condition and measured value for each field constraint."""
    name = field.name
    if field.max_length is not None:
        yield "too_long", is_longer_than(name, field.max_length), char_length(name)
    if field.minimum is not None:
        yield "out_of_range", col(name) < field.minimum, col(name)
    if field.maximum is not None:
        yield "out_of_range", col(name) > field.maximum, col(name)
    if field.holds_json and check_json:
        yield "malformed_json", ~is_valid_json(col(name)), char_length(name)


def find_invalid_values(
    df: DataFrame, table: Table, check_json: bool = False
) -> DataFrame:
    """Find values that are ``too_long``, ``out_of_range`` or, optionally, ``malformed_json``.

    ``measured`` is the numeric value, or the string length in code points.
    """
    checks = [
        (condition, struct(lit(field.name), lit(violation), measured.cast("bigint")))
        for field in table.fields
        for violation, condition, measured in _value_checks(field, check_json)
    ]
    violations = _report_violations(df, table, checks)
    return violations.toDF(
        "table_name", "row_id", "column_name", "violation", "measured"
    )


def find_primary_key_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return primary keys with a ``null_key`` or ``duplicate`` violation, and their ``n_rows``."""
    violation = when(~all_not_null(*table.primary_key), "null_key").when(
        col("n_rows") > 1, "duplicate"
    )
    return (
        df.groupBy(*table.primary_key)
        .agg(count("*").alias("n_rows"))
        .withColumn("violation", violation)
        .filter(isnotnull("violation"))
    )


def find_duplicate_values(
    df: DataFrame, column: str, collation: str | None = None
) -> DataFrame:
    """Return rows that duplicate a lower ``id``'s value, adding the lowest id as ``first_id``."""
    keyed = df.withColumn("_value", normalize_unique_key(col(column), collation))
    duplicate_keys = (
        keyed.groupBy("_value")
        .agg(F.min("id").alias("first_id"), count("*").alias("_rows"))
        .filter(col("_rows") > 1)
    )
    duplicates = splittable_join(keyed, duplicate_keys, "_value")
    return duplicates.filter(col("id") != col("first_id")).drop("_value", "_rows")


def find_missing_parents(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Return ``missing_id`` and ``n_references`` for orphaned keys in a scalar or array column."""
    is_array = isinstance(df.schema[column].dataType, ArrayType)
    references = df.select((explode(column) if is_array else col(column)).alias("id"))
    # Avoid an anti join: Spark may push it below the aggregation and shuffle every reference.
    return (
        count_by_key(references.filter(all_not_null("id")), "id", "n_references")
        .join(parents.select("id", lit(True).alias("_known")), "id", "left")
        .filter(isnull("_known"))
        .drop("_known")
        .withColumnRenamed("id", "missing_id")
    )
