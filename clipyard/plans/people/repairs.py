"""Data fixes for the users table. Each writes the whole table as ``users``, with no shuffle."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lower, trim

from clipyard.clock import SNAPSHOT_TIME, moment
from clipyard.operators.changes import update_all, update_where, would_change
from clipyard.operators.columns import convert_column, fails_to_convert
from clipyard.plans.people.birthdays import parse_birthday
from clipyard.schema.tables import USERS
from clipyard.sources.raw import read_table
from clipyard.sources.runs import resumable
from clipyard.sources.store import TableStore


@resumable
def users_backfill_timestamps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = SNAPSHOT_TIME,
    overwrite: bool = False,
) -> DataFrame:
    """Backfill null audit timestamps with ``as_of``; with ``overwrite``, replace all values."""
    now = moment(as_of)
    updates = {
        name: now if overwrite else coalesce(name, now)
        for name in ("created_at", "updated_at")
    }
    store = TableStore(spark, out_dir)
    store.save(
        "backfill",
        {USERS.name: update_all(read_table(spark, data_dir, USERS), updates)},
    )
    return store.read(USERS.name).select("id", *updates)


@resumable
def users_migrate_birthday(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert ``birthday_at`` from string to timestamp, keeping its name and column position.

    Unparseable values become null. The originals are saved to ``unparsed_birthdays`` for manual
    correction, and their users are flagged ``unparsed`` in the result.
    """
    users = read_table(spark, data_dir, USERS).withColumn(
        "unparsed", fails_to_convert("birthday_at", parse_birthday)
    )
    migrated = convert_column(users, "birthday_at", parse_birthday)
    TableStore(spark, out_dir).save(
        "migrate-birthday",
        {
            USERS.name: migrated.drop("unparsed"),
            "unparsed_birthdays": users.filter("unparsed").select("id", "birthday_at"),
        },
    )
    return migrated.select("id", "username", "birthday_at", "unparsed")


@resumable
def users_update_touch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Lowercase and trim active users' emails, setting ``updated_at`` only on rows that change."""
    is_active = ~col("is_deleted")
    email_update = {"email": lower(trim("email"))}
    users = read_table(spark, data_dir, USERS).withColumn(
        "changed", would_change(is_active, email_update)
    )
    updated = update_where(users, is_active, email_update, touch_at=as_of)
    TableStore(spark, out_dir).save(
        "tidy-emails", {USERS.name: updated.drop("changed")}
    )
    return updated.select("id", "email", "changed", "updated_at")
