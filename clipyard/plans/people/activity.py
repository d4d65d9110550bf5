"""Reports with one row per user."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from clipyard.operators.lookups import lookup_unique_match
from clipyard.operators.sets import union_all
from clipyard.plans.relations import active_subscriptions
from clipyard.schema.tables import (
    CHANNEL_SUBSCRIPTIONS,
    CHANNELS,
    LIKE_CALLS,
    MESSAGES,
    USERS,
    VIDEO_COMMENTS,
)
from clipyard.sources.raw import read_table

_MEASURES = ("n_reacted", "n_comments", "n_subscriptions", "n_sent", "n_received")


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's reactions, comments, active subscriptions and messages.

    ``last_active_at`` is the time of their latest like call, comment or sent message. All
    sources are unioned into one aggregation, so users are joined only once.
    """
    one = lit(1)
    active_at = col("created_at").alias("active_at")
    messages = read_table(spark, data_dir, MESSAGES)
    subscriptions = active_subscriptions(
        read_table(spark, data_dir, CHANNEL_SUBSCRIPTIONS)
    )
    comments = read_table(spark, data_dir, VIDEO_COMMENTS)
    reactions = (
        read_table(spark, data_dir, LIKE_CALLS)
        .groupBy("user_id", "video_id")
        .agg(F.max("called_at").alias("active_at"))
        .select(
            "user_id", "active_at", isnotnull("video_id").cast("int").alias("n_reacted")
        )
    )
    events = [
        reactions,
        comments.select("user_id", active_at, one.alias("n_comments")),
        subscriptions.select("user_id", one.alias("n_subscriptions")),
        messages.select(
            col("from_user_id").alias("user_id"), active_at, one.alias("n_sent")
        ),
        messages.select(col("to_user_id").alias("user_id"), one.alias("n_received")),
    ]
    totals = (
        union_all(events, fill_missing=True)
        .groupBy("user_id")
        .agg(
            *(F.sum(m).alias(m) for m in _MEASURES),
            F.max("active_at").alias("last_active_at")
        )
    )
    users = read_table(spark, data_dir, USERS).select(col("id").alias("user_id"))
    return users.join(totals, "user_id", "left").fillna(0, _MEASURES)


def sole_channel_lookup(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Look up each user's single channel, distinguishing missing from ambiguous matches.

    With ``strict``, the query fails if any user owns multiple channels.
    """
    users = read_table(spark, data_dir, USERS).select(col("id").alias("user_id"))
    channels = read_table(spark, data_dir, CHANNELS)
    n_matches = col("n_matches")
    state = (
        when(n_matches == 0, "none").when(n_matches == 1, "one").otherwise("ambiguous")
    )
    matches = lookup_unique_match(
        users, channels, "user_id", "channel_name", strict, key_is_unique=True
    )
    return matches.select(
        "user_id", "n_matches", state.alias("lookup_state"), "channel_name"
    )
