"""Hard-delete soft-deleted rows and cascade the deletes to dependent rows.

Both jobs write each affected table without the deleted rows and return ``n_before``, ``n_deleted``
and ``n_after`` per table. The input is not modified.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clipyard.operators.cascades import cascade_delete
from clipyard.operators.sets import count_by_table
from clipyard.schema.spec import Table
from clipyard.schema.tables import (
    CATEGORIES,
    CHANNEL_SUBSCRIPTIONS,
    CHANNELS,
    COMMENT_LIKES,
    LIKE_CALLS,
    LOADED_VIDEOS,
    USER_DATA,
    USERS,
    VIDEO_CATEGORY_LINKS,
    VIDEO_COMMENTS,
)
from clipyard.sources.raw import read_tables
from clipyard.sources.runs import resumable
from clipyard.sources.store import TableStore

_CONTENT_TABLES = (CHANNELS, LOADED_VIDEOS, VIDEO_COMMENTS)
_DEPENDENT_TABLES = (
    USER_DATA,
    VIDEO_CATEGORY_LINKS,
    LIKE_CALLS,
    CHANNEL_SUBSCRIPTIONS,
    COMMENT_LIKES,
)


def _erase_users(
    store: TableStore, data_dir: str, root_tables: Sequence[Table]
) -> DataFrame:
    raw_dfs = read_tables(
        store.spark, data_dir, [*root_tables, *_CONTENT_TABLES, *_DEPENDENT_TABLES]
    )
    step_name = "-".join(["erase", *(table.name for table in root_tables)])
    if not store.has_run(step_name):
        remaining = cascade_delete(
            raw_dfs, dict.fromkeys(root_tables, col("is_deleted"))
        )
        store.save(step_name, {table.name: df for table, df in remaining.items()})
    before = [(table.name, "n_before", df) for table, df in raw_dfs.items()]
    after = [(table.name, "n_after", store.read(table.name)) for table in raw_dfs]
    return count_by_table(before + after).selectExpr(
        "table_name", "n_before", "n_before - n_after AS n_deleted", "n_after"
    )


@resumable
def users_cascade_delete(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Purge soft-deleted users and all their dependent rows from the video site tables."""
    return _erase_users(TableStore(spark, out_dir), data_dir, [USERS])


@resumable
def soft_deleted_purge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Purge every soft-deleted user, channel, video, comment and category, with its dependents."""
    return _erase_users(
        TableStore(spark, out_dir), data_dir, [USERS, CATEGORIES, *_CONTENT_TABLES]
    )
