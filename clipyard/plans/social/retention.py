"""Retention and redaction for the date-partitioned messages table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    input_file_name,
    lit,
    xxhash64,
    zeroifnull,
)

from clipyard.clock import moment
from clipyard.operators.days import PartitionChange, apply_partition_change
from clipyard.operators.lookups import flag_matched
from clipyard.operators.sets import union_all
from clipyard.schema.tables import MESSAGES, USERS
from clipyard.sources.catalog import publish_tables
from clipyard.sources.days import DatePartitionSpec
from clipyard.sources.raw import read_table
from clipyard.sources.runs import resumable
from clipyard.sources.scratch import materialize
from clipyard.sources.store import TableStore

MESSAGE_PARTITIONING = DatePartitionSpec("created_at", "message_date")

# RETENTION_LOG has one row per partition changed by a retention step. FIRST_DAYS has one row per
# partition as of the initial load.
RETENTION_LOG = "retention_log"
FIRST_DAYS = "first_days"


def apply_retention(
    store: TableStore,
    step_name: str,
    users: DataFrame,
    expire_before: datetime,
    redact_from: datetime,
) -> None:
    """Delete expired messages and redact the bodies of recent ones from soft-deleted senders.

    Messages with a null timestamp are unchanged, and partitions between the two cutoffs are not
    read. All partitions are committed in one atomic step, so an interruption changes none of them.
    """
    if store.has_run(step_name):
        return
    deleted_users = materialize(users.filter("is_deleted").select("id").distinct())
    sent_at = col(MESSAGE_PARTITIONING.time)
    day = col(MESSAGE_PARTITIONING.name)
    expire_cutoff = moment(expire_before)
    redact_cutoff = moment(redact_from)
    change = PartitionChange(
        delete_where=sent_at < expire_cutoff,
        update_where=(sent_at >= redact_cutoff) & col("_sender_gone"),
        assignments={"body": lit(None)},
        prepare=lambda df: flag_matched(
            df, "from_user_id", deleted_users, "_sender_gone", unique=True
        ),
        on_days=(day <= expire_cutoff.cast("date"))
        | (day >= redact_cutoff.cast("date")),
    )
    with store.step(step_name) as step:
        change_counts = apply_partition_change(step, MESSAGES.name, change)
        step.append(
            RETENTION_LOG, change_counts.withColumnRenamed("n_updated", "n_cleared")
        )


def _summarize_partitions(messages: DataFrame) -> DataFrame:
    """Return each partition's message count, non-null body count and checksum of file paths."""
    return (
        messages.select(
            MESSAGE_PARTITIONING.date(), input_file_name().alias("file"), "body"
        )
        .groupBy(MESSAGE_PARTITIONING.name, "file")
        .agg(count("*").alias("n_messages"), count("body").alias("n_bodies"))
        .groupBy(MESSAGE_PARTITIONING.name)
        .agg(
            F.sum("n_messages").alias("n_messages"),
            F.sum("n_bodies").alias("n_bodies"),
            bit_xor(xxhash64("file")).alias("files"),
        )
    )


@resumable
def messages_day_rewrite(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    expire_before: datetime = datetime(2019, 2, 1, 12),
    redact_from: datetime = datetime(2019, 9, 1),
    namespace: str = "mailbox",
) -> DataFrame:
    """Partition messages by date, then expire and redact them, rewriting only affected partitions.

    Publishes ``<namespace>.messages``, which supports partition pruning on ``message_date``.
    Returns one row per date (null for messages with no timestamp) with before and after counts and
    whether its files changed. ``TableStore.unused_folders`` lists the files that still contain the
    deleted or redacted text.
    """
    partition_col = MESSAGE_PARTITIONING.name
    store = TableStore(spark, out_dir)
    if not store.has_run("store-messages"):
        with store.step("store-messages") as step:
            messages = MESSAGE_PARTITIONING.cluster(
                read_table(spark, data_dir, MESSAGES)
            )
            step.append_by_day(MESSAGES.name, messages, MESSAGE_PARTITIONING)
            step.replace(
                FIRST_DAYS,
                _summarize_partitions(step.read(MESSAGES.name)).drop("n_bodies"),
            )
    users = read_table(spark, data_dir, USERS)
    apply_retention(store, "apply-retention", users, expire_before, redact_from)
    publish_tables(store, namespace, [MESSAGES.name])

    partition_stats = [
        store.read(FIRST_DAYS).toDF(partition_col, "n_before", "first_files"),
        store.read_appended(RETENTION_LOG, "apply-retention"),
        _summarize_partitions(spark.table(f"{namespace}.{MESSAGES.name}")),
    ]
    count_cols = ("n_before", "n_deleted", "n_cleared", "n_after", "n_bodies")
    return (
        union_all(partition_stats, fill_missing=True)
        .withColumnRenamed("n_messages", "n_after")
        .groupBy(partition_col)
        .agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in count_cols),
            (~F.max("files").eqNullSafe(F.max("first_files"))).alias("files_changed"),
        )
    )
