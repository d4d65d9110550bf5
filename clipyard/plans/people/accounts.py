"""Move, rekey and merge accounts, along with the rows that reference them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from clipyard.functions.logic import all_not_null
from clipyard.operators.cascades import cascade_rekey, remap_foreign_keys
from clipyard.operators.changes import move_rows
from clipyard.operators.lookups import attach_counts, count_tables_by_key
from clipyard.operators.sets import union_all
from clipyard.operators.violations import find_duplicate_values
from clipyard.schema.tables import (
    CHANNEL_SUBSCRIPTIONS,
    CHANNELS,
    COMMENT_LIKES,
    LIKE_CALLS,
    USER_DATA,
    USERS,
    VIDEO_COMMENTS,
)
from clipyard.sources.catalog import publish_table, reset_namespace
from clipyard.sources.raw import read_table, read_tables
from clipyard.sources.runs import resumable
from clipyard.sources.store import TableStore

# Maps each table with a user_id to the output column for its per-user row count.
_DEPENDENT_COUNT_COLUMNS = {
    USER_DATA: "n_profiles",
    CHANNELS: "n_channels",
    LIKE_CALLS: "n_calls",
    VIDEO_COMMENTS: "n_comments",
    CHANNEL_SUBSCRIPTIONS: "n_subscriptions",
    COMMENT_LIKES: "n_comment_likes",
}


def move_users(
    store: TableStore,
    step_name: str,
    source: str,
    destination: str,
    user_ids: DataFrame,
) -> None:
    """Atomically move the rows whose ``id`` is in ``user_ids`` from one stored table to another.

    Raises ``ConstraintError``, before any write, if the destination already has one of the ids.
    """
    if not store.has_run(step_name):
        source_df, destination_df = move_rows(
            store.read(source), store.read(destination), user_ids
        )
        store.save(step_name, {source: source_df, destination: destination_df})


@resumable
def users_move(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source_namespace: str = "open_accounts",
    destination_namespace: str = "closed_accounts",
) -> DataFrame:
    """Move the soft-deleted users from one namespace's ``users`` table to another's.

    The source is seeded with the id and name of every user. Returns the union of both tables, with
    each user's ``location``.
    """
    users = read_table(spark, data_dir, USERS)
    user_names = users.select("id", col("username").alias("name"))
    source = f"{source_namespace}.users"
    destination = f"{destination_namespace}.users"
    store = TableStore(spark, out_dir)
    store.save("open-accounts", {source: user_names, destination: user_names.limit(0)})
    move_users(
        store, "move", source, destination, users.filter("is_deleted").select("id")
    )
    for namespace, table in (
        (source_namespace, source),
        (destination_namespace, destination),
    ):
        reset_namespace(spark, namespace, f"{store.root}/{namespace}.db")
        publish_table(store, table, table)
    return union_all(
        spark.table(table).withColumn("location", lit(location))
        for location, table in (("source", source), ("destination", destination))
    )


@resumable
def rekey_users(
    spark: SparkSession, data_dir: str, key_map: DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Remap user ids from ``old_id`` to ``new_id`` and cascade the change to foreign keys.

    Raises ``ConstraintError`` if two users would get the same id. Writes all seven tables and
    returns each user's new id with their row count in each dependent table as written.
    """
    store = TableStore(spark, out_dir)
    if not store.has_run("rekey"):
        raw_dfs = read_tables(spark, data_dir, [USERS, *_DEPENDENT_COUNT_COLUMNS])
        rekeyed = cascade_rekey(raw_dfs, USERS, key_map)
        store.save("rekey", {table.name: df for table, df in rekeyed.items()})
    users = store.read(USERS.name).select(col("id").alias("user_id"), "username")
    dependents = {
        alias: store.read(table.name)
        for table, alias in _DEPENDENT_COUNT_COLUMNS.items()
    }
    counts = count_tables_by_key("user_id", **dependents)
    return attach_counts(users, "user_id", counts).withColumnRenamed("user_id", "id")


@resumable
def merge_duplicate_accounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the accounts that share an email, ignoring case, into the one with the lowest id.

    Channels, comments and subscriptions are reassigned to the surviving account. Writes those
    tables, ``users`` and the ``merged_accounts`` id mapping, and returns the dependent row counts
    for each surviving account.
    """
    users = read_table(spark, data_dir, USERS)
    store = TableStore(spark, out_dir)
    duplicates = find_duplicate_values(users, "email").select(
        col("id").alias("old_id"), col("first_id").alias("new_id")
    )
    store.save("find-duplicates", {"merged_accounts": duplicates})

    key_map = store.read("merged_accounts")
    dependents = read_tables(
        spark, data_dir, [CHANNELS, VIDEO_COMMENTS, CHANNEL_SUBSCRIPTIONS]
    )
    merged = remap_foreign_keys(dependents, USERS, key_map)
    merged[USERS] = users.join(key_map, col("id") == col("old_id"), "anti")
    store.save("merge", {table.name: df for table, df in merged.items()})
    return _count_survivor_dependents(store)


def _count_survivor_dependents(store: TableStore) -> DataFrame:
    account_counts = (
        store.read("merged_accounts")
        .groupBy(col("new_id").alias("user_id"))
        .agg((count("*") + 1).alias("n_accounts"))
    )
    emails = store.read(USERS.name).select(col("id").alias("user_id"), "email")
    subscriptions = (
        store.read(CHANNEL_SUBSCRIPTIONS.name)
        .filter(all_not_null("channel_id"))
        .select("user_id", "channel_id")
        .distinct()
    )
    counts = count_tables_by_key(
        "user_id",
        n_channels=store.read(CHANNELS.name),
        n_comments=store.read(VIDEO_COMMENTS.name),
        n_subscriptions=subscriptions,
    )
    return attach_counts(emails.join(account_counts, "user_id"), "user_id", counts)
