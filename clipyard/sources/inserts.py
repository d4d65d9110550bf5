"""Helpers to create and insert into catalog tables that enforce defaults and length limits.

The constraints are part of the table definition, so they apply to every writer, including SQL run
outside this library. Each insert is a single Spark job that commits all of its files or none.
Unlike a named ``TableStore`` step, an insert is not idempotent: rerunning it duplicates its rows.
"""

import re
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, rtrim

from clipyard.errors import SQLSTATE_STRING_TOO_LONG, ConstraintError
from clipyard.functions.logic import any_of, is_true
from clipyard.functions.text import is_longer_than
from clipyard.schema.spec import Default, Field, Table
from clipyard.sources import catalog
from clipyard.sources.store import quarantine_table_name

# Metadata key holding the declared CHAR/VARCHAR type of a column that Spark reads as a string.
_DECLARED_TYPE = "__CHAR_VARCHAR_TYPE_STRING"

_TOO_LONG_ERROR = {"error_code": SQLSTATE_STRING_TOO_LONG, "error_message": "too_long"}


def _column_definition(field: Field, as_of: datetime | None) -> str:
    sql_type = (
        f"varchar({field.max_length})"
        if field.max_length
        else field.type.simpleString()
    )
    if field.default is Default.NOW:
        now_sql = "cast(date_format(localtimestamp(), 'yyyy-MM-dd HH:mm:ss') AS timestamp_ntz)"
        default = f"TIMESTAMP_NTZ '{as_of.isoformat(' ')}'" if as_of else now_sql
    elif isinstance(field.default, str):
        default = catalog.quote_literal(field.default)
    else:
        default = "NULL" if field.default is None else str(field.default)
    return f"`{field.name}` {sql_type} DEFAULT {default}"


def create_strict_table(
    spark: SparkSession,
    name: str,
    table: Table,
    location: str,
    as_of: datetime | None = None,
) -> None:
    """Create or replace a table with its defaults and length limits, plus its quarantine table.

    ``Default.NOW`` columns default to ``as_of`` if given, otherwise to the insert time truncated to
    seconds. Spark cannot enforce required columns, key uniqueness or foreign keys;
    ``operators.rules`` handles those.
    """
    columns_ddl = ", ".join(_column_definition(field, as_of) for field in table.fields)
    catalog.create_table(spark, name, columns_ddl, location)
    quarantine_schema = table.schema
    for error_column in _TOO_LONG_ERROR:
        quarantine_schema = quarantine_schema.add(error_column, "string")
    catalog.create_table(
        spark,
        quarantine_table_name(name),
        quarantine_schema,
        quarantine_table_name(location),
    )


def length_limits(spark: SparkSession, name: str) -> dict[str, int]:
    """Return the maximum length, in code points, of each VARCHAR column in a catalog table."""
    declared_types = {
        f.name: f.metadata.get(_DECLARED_TYPE, "") for f in spark.table(name).schema
    }
    matches = {
        column: re.fullmatch(r"varchar\((\d+)\)", sql_type)
        for column, sql_type in declared_types.items()
    }
    return {column: int(match[1]) for column, match in matches.items() if match}


def insert_into(name: str, df: DataFrame) -> None:
    """Insert rows by column name. Omitted columns get their defaults; explicit nulls are preserved.

    Trailing spaces beyond a column's length limit are truncated. Any other overflow raises
    ``ConstraintError`` and leaves the table unchanged.
    """
    statement = f"INSERT INTO {catalog.validate_identifier(name)} BY NAME SELECT * FROM {{rows}}"
    try:
        df.sparkSession.sql(statement, rows=df)
    except (PySparkException, Py4JJavaError) as error:
        if "[EXCEED_LIMIT_LENGTH]" not in str(error):
            raise
        raise ConstraintError(
            SQLSTATE_STRING_TOO_LONG, f"A text is too long for {name}"
        ) from error


def insert_or_quarantine(name: str, df: DataFrame) -> None:
    """Insert rows as ``insert_into`` does, but quarantine those that exceed a length limit."""
    input_columns = {column.lower() for column in df.columns}
    exceeds_limit = any_of(
        is_true(is_longer_than(rtrim(column), limit))
        for column, limit in length_limits(df.sparkSession, name).items()
        if column.lower() in input_columns
    )
    error_columns = {column: lit(value) for column, value in _TOO_LONG_ERROR.items()}
    insert_into(
        quarantine_table_name(name), df.filter(exceeds_limit).withColumns(error_columns)
    )
    insert_into(name, df.filter(~exceeds_limit))
