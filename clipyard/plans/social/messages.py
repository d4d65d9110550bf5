"""Reports on the messages between users."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, desc, hour, row_number

from clipyard.functions.logic import all_not_null
from clipyard.operators.lookups import filter_matched
from clipyard.operators.numbering import top_n_per_group
from clipyard.operators.skew import splittable_join
from clipyard.plans import routines
from clipyard.plans.relations import friend_lists
from clipyard.schema.tables import FRIEND_REQUESTS, MESSAGES, USERS
from clipyard.sources.raw import read_table


def count_messages_per_sender(messages: DataFrame) -> DataFrame:
    """Count messages as ``n_messages`` per recipient (``user_id``) and sender (``friend_id``)."""
    return (
        messages.filter(all_not_null("to_user_id", "from_user_id"))
        .groupBy(
            col("to_user_id").alias("user_id"), col("from_user_id").alias("friend_id")
        )
        .agg(count("*").alias("n_messages"))
    )


def most_active_senders(counts: DataFrame) -> DataFrame:
    """Return each recipient's top sender by message count, breaking ties by lowest sender id."""
    return top_n_per_group(
        counts, "user_id", [desc("n_messages"), "friend_id"], 1
    ).drop("position")


def top_correspondent(
    spark: SparkSession, data_dir: str, user_id: int | None = None
) -> DataFrame:
    """Find the friend who sent each user the most messages, optionally filtered to one user.

    Friends missing from the users table are ignored. Users with no messages from friends are
    omitted.
    """
    users = read_table(spark, data_dir, USERS)
    friends = friend_lists(read_table(spark, data_dir, FRIEND_REQUESTS))
    counts = count_messages_per_sender(read_table(spark, data_dir, MESSAGES))
    if user_id is not None:
        counts = counts.filter(col("user_id") == user_id)
    from_friends = counts.join(friends, ["user_id", "friend_id"], "semi")
    top_senders = most_active_senders(filter_matched(from_friends, "friend_id", users))
    friend_details = users.select(
        col("id").alias("friend_id"), "firstname", "lastname", "email"
    )
    return splittable_join(top_senders, friend_details, "friend_id")


def busiest_senders(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Rank the top senders by message count, among users who sent more than one message.

    Each task keeps only its local top N, so the unpartitioned window sees at most ``limit`` rows.
    """
    sort_order = [desc("n_messages"), col("user_id")]
    return (
        read_table(spark, data_dir, MESSAGES)
        .filter(all_not_null("from_user_id"))
        .groupBy(col("from_user_id").alias("user_id"))
        .agg(
            count("*").alias("n_messages"),
            count("body").alias("n_bodies"),
            F.max("created_at").alias("last_sent_at"),
        )
        .filter(col("n_messages") > 1)
        .orderBy(sort_order)
        .limit(limit)
        .withColumn(
            "position", row_number().over(Window.orderBy(sort_order)).cast("bigint")
        )
    )


def greeting_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL function ``greeting`` and apply it to each message's timestamp."""
    routines.register_greeting(spark)
    return read_table(spark, data_dir, MESSAGES).select(
        "id",
        hour("created_at").alias("hour_of_day"),
        call_function(routines.GREETING, "created_at").alias("greeting"),
    )


def message_full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL function ``full_name_of`` and look up sender and recipient names with it."""
    routines.register_full_name(read_table(spark, data_dir, USERS))
    return read_table(spark, data_dir, MESSAGES).select(
        "id",
        call_function(routines.FULL_NAME_OF, "from_user_id").alias("from_name"),
        call_function(routines.FULL_NAME_OF, "to_user_id").alias("to_name"),
    )
