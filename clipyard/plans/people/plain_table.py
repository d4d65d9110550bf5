"""A users catalog table for writers that access it only by name, such as plain SQL."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clipyard.schema.tables import USERS
from clipyard.sources.catalog import reset_namespace
from clipyard.sources.inserts import create_strict_table
from clipyard.sources.scratch import make_unique_path
from clipyard.sources.store import quarantine_table_name

ACCOUNTS = USERS.without("birthday_at", "month_of_birth")


def publish_users_table(
    spark: SparkSession,
    namespace: str,
    out_dir: str | None = None,
    as_of: datetime | None = None,
) -> str:
    """Reset the namespace, create an empty ``users`` table and return its qualified name.

    Inserts use default values for omitted columns and fail on strings over the length limit.
    ``created_at`` defaults to ``as_of`` if given, otherwise to the time of the insert.
    """
    base_path = make_unique_path(spark, "accounts", parent=out_dir)
    table_name = f"{namespace}.{ACCOUNTS.name}"
    reset_namespace(spark, namespace, f"{base_path}/{namespace}.db")
    create_strict_table(
        spark, table_name, ACCOUNTS, f"{base_path}/{ACCOUNTS.name}", as_of
    )
    return table_name


def read_users_with_quarantine(spark: SparkSession, table_name: str) -> DataFrame:
    """Return the table's users plus the ``id`` and ``error_code`` of its quarantined rows."""
    quarantined = spark.table(quarantine_table_name(table_name)).select(
        "id", "error_code"
    )
    return quarantined.unionByName(spark.table(table_name), allowMissingColumns=True)
