"""Helpers for managing namespaces, tables, views and functions in the Spark catalog.

All tables created here are external: the catalog only stores their metadata, so dropping or
replacing a table never deletes data.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import count
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clipyard.sources import files
from clipyard.sources.days import DatePartitionSpec, parse_partition_date

if TYPE_CHECKING:
    from clipyard.sources.store import TableStore


def validate_identifier(name: str) -> str:
    """Return ``name`` if it is safe to interpolate into SQL, otherwise raise ``ValueError``."""
    if not re.fullmatch(r"\w+(\.\w+)*", name, re.ASCII):
        raise ValueError(f"Not a plain or dotted name: {name!r}")
    return name


def quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _drop_table_or_view(spark: SparkSession, name: str) -> None:
    if spark.catalog.tableExists(name):
        is_view = spark.catalog.getTable(name).tableType == "VIEW"
        (drop_view if is_view else drop_table)(spark, name)


def _raise_if_managed_table(spark: SparkSession, name: str) -> None:
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType == "MANAGED"
    ):
        raise ValueError(
            f"{name} is a managed table, and dropping it would delete its files"
        )


def reset_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Drop all tables and views in a namespace, creating it at ``location`` if it does not exist.

    Raises ``ValueError`` before dropping anything if the namespace contains a managed table.
    """
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {validate_identifier(namespace)} LOCATION {quote_literal(location)}"
    )
    tables = spark.sql(f"SHOW TABLES IN {namespace}").collect()
    table_names = [
        f"{namespace}.{row.tableName}" for row in tables if not row.isTemporary
    ]
    for name in table_names:
        _raise_if_managed_table(spark, name)
    for name in table_names:
        _drop_table_or_view(spark, name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop an external table if it exists, leaving its data files in place."""
    _raise_if_managed_table(spark, name)
    spark.sql(f"DROP TABLE IF EXISTS {validate_identifier(name)}")


def create_table(
    spark: SparkSession, name: str, schema: StructType | str, location: str
) -> None:
    """Create or replace an external Parquet table at ``location`` from a schema or DDL string."""
    _drop_table_or_view(spark, validate_identifier(name))
    columns_ddl = schema if isinstance(schema, str) else schema.toNullable().toDDL()
    location = files.qualify_path(spark, location)
    spark.sql(
        f"CREATE TABLE {name} ({columns_ddl}) USING parquet LOCATION {quote_literal(location)}"
    )


def create_partitioned_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    paths: Sequence[str],
    date_spec: DatePartitionSpec | None = None,
    clustering: str = "",
    location: str | None = None,
) -> None:
    """Create a table with one partition per path, keyed by date (if any) and index ``_part``."""
    date_columns = [f"{validate_identifier(date_spec.name)} date"] if date_spec else []
    spark.sql(
        f"CREATE TABLE {validate_identifier(name)} ({schema.toNullable().toDDL()}) USING parquet"
        f" PARTITIONED BY ({', '.join([*date_columns, '_part int'])}) {clustering}"
        f" LOCATION {quote_literal(location or paths[0])}"
    )

    def build_partition_clause(index: int, path: str) -> str:
        date = date_spec and parse_partition_date(path)
        date_clause = (
            f"{date_spec.name} = {quote_literal(date) if date else 'null'}, "
            if date_spec
            else ""
        )
        return (
            f"PARTITION ({date_clause}_part = {index}) LOCATION {quote_literal(path)}"
        )

    if paths:
        spark.sql(
            f"ALTER TABLE {name} ADD {' '.join(map(build_partition_clause, count(), paths))}"
        )


def publish_table(store: TableStore, table: str, name: str) -> None:
    """Register the current snapshot of a stored table in the catalog as ``name``.

    No files are copied. A table spanning several directories becomes a view over ``<name>_parts``,
    which has one partition per directory. A date-partitioned table exposes its date as the last
    column, and filtering on that column prunes partitions.
    """
    spark = store.spark
    schema = store.schema(table)
    paths = store.folders(table)
    date_spec = store.days(table)
    if len(paths) == 1 and not date_spec:
        create_table(spark, name, schema, paths[0])
        return
    backing_table = f"{validate_identifier(name)}_parts"
    for stale_name in (name, backing_table):
        _drop_table_or_view(spark, stale_name)
    create_partitioned_table(
        spark, backing_table, schema, paths, date_spec, location=f"{store.root}/{table}"
    )
    create_view(spark, name, f"SELECT * EXCEPT (_part) FROM {backing_table}")


def publish_tables(
    store: TableStore, namespace: str, table_names: Sequence[str]
) -> None:
    """Reset a namespace and publish the given stored tables in it."""
    reset_namespace(store.spark, namespace, f"{store.root}/{namespace}.db")
    for name in table_names:
        publish_table(store, name, f"{namespace}.{name}")


def create_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a persistent view over catalog tables."""
    spark.sql(f"CREATE OR REPLACE VIEW {validate_identifier(name)} AS {query}")


def create_session_view(name: str, df: DataFrame) -> DataFrame:
    """Create or replace a session-scoped temporary view and return it as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def drop_view(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP VIEW IF EXISTS {validate_identifier(name)}")


def _function_keyword(name: str) -> str:
    return "FUNCTION" if "." in validate_identifier(name) else "TEMPORARY FUNCTION"


def create_function(
    spark: SparkSession, name: str, parameters: str, return_type: str, body: str
) -> None:
    """Create or replace a SQL function. Spark inlines its body at each call site.

    A namespace-qualified name persists the function in the catalog, so persistent views and later
    sessions can call it. An unqualified name creates a session-scoped temporary function.
    """
    spark.sql(
        f"CREATE OR REPLACE {_function_keyword(name)} {name}({parameters}) RETURNS {return_type} RETURN {body}"
    )


def drop_function(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP {_function_keyword(name)} IF EXISTS {name}")
