"""Data quality reports, one per constraint type. All checks include soft-deleted rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from clipyard.functions.json import is_valid_json
from clipyard.functions.logic import all_not_null
from clipyard.operators import violations
from clipyard.operators.sets import union_all
from clipyard.schema.spec import Table
from clipyard.schema.tables import (
    CATEGORIES,
    CHANNEL_SUBSCRIPTIONS,
    CHANNELS,
    COMMENT_LIKES,
    FRIEND_REQUESTS,
    LIKE_CALLS,
    MESSAGES,
    PRODUCTS,
    USER_DATA,
    USERS,
    VIDEO_COMMENTS,
    VIDEOS,
)
from clipyard.sources.raw import read_table, read_tables

# Entity tables have their own id column; link tables associate two other tables.
_ENTITY_TABLES = (USERS, CHANNELS, VIDEOS, VIDEO_COMMENTS, PRODUCTS)
_LINK_TABLES = (LIKE_CALLS, COMMENT_LIKES, CHANNEL_SUBSCRIPTIONS)


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every null in a required column. A like call delivered twice is reported once."""
    reports = {
        table: violations.find_missing_values(df, table)
        for table, df in read_tables(
            spark, data_dir, [*_ENTITY_TABLES, LIKE_CALLS]
        ).items()
    }
    reports[LIKE_CALLS] = reports[LIKE_CALLS].distinct()
    return union_all(reports.values())


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate values in the primary keys that the source does not generate.

    Products with a null id are skipped because their id has not been assigned yet.
    """
    tables = read_tables(spark, data_dir, [*_LINK_TABLES, PRODUCTS])
    tables[PRODUCTS] = tables[PRODUCTS].filter(all_not_null("id"))
    reports = (
        violations.find_primary_key_violations(df, table)
        .withColumnsRenamed(dict(zip(table.primary_key, ("key_1", "key_2"))))
        .withColumn("table_name", lit(table.name))
        for table, df in tables.items()
    )
    return union_all(reports, fill_missing=True).select(
        "table_name", "key_1", "key_2", "n_rows", "violation"
    )


def check_unique_values(
    spark: SparkSession, data_dir: str, collation: str | None = None
) -> DataFrame:
    """Find emails and channel names that duplicate those of a lower id, ignoring case.

    Pass a Spark ``collation`` to use it for the comparison instead.
    """
    return union_all(
        violations.find_duplicate_values(df, column, collation).select(
            lit(table.name).alias("table_name"),
            col("id").alias("row_id"),
            col(column).alias("stored_value"),
            "first_id",
        )
        for table, df in read_tables(spark, data_dir, [USERS, CHANNELS]).items()
        for column in table.unique_columns
    )


def _find_all_missing_parents(tables: Mapping[Table, DataFrame]) -> DataFrame:
    dfs_by_name = {table.name: df for table, df in tables.items()}
    return union_all(
        violations.find_missing_parents(df, column, dfs_by_name[parent])
        .select(lit(table.name), lit(column), "*")
        .toDF("table_name", "column_name", "missing_id", "n_references")
        for table, df in tables.items()
        for column, parent in table.foreign_keys.items()
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values in the site and shop tables that have no matching parent row."""
    tables = [*_ENTITY_TABLES, *_LINK_TABLES, USER_DATA, CATEGORIES]
    return _find_all_missing_parents(read_tables(spark, data_dir, tables))


def check_social_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sender and recipient ids in messages and friend requests that have no matching user."""
    return _find_all_missing_parents(
        read_tables(spark, data_dir, [USERS, MESSAGES, FRIEND_REQUESTS])
    )


def check_value_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings longer than their declared length and numbers outside their declared range."""
    tables = read_tables(spark, data_dir, [*_ENTITY_TABLES, USER_DATA])
    return union_all(
        violations.find_invalid_values(df, table) for table, df in tables.items()
    )


def check_metadata_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each video's metadata JSON as ``valid``, ``invalid`` or ``absent``."""
    metadata = col("metadata")
    state = when(metadata.isNull(), "absent").when(is_valid_json(metadata), "valid")
    videos = read_table(spark, data_dir, VIDEOS)
    return videos.select("id", state.otherwise("invalid").alias("json_state"))
