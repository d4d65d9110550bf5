"""Reports with one row per channel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, theta_sketch_agg, theta_sketch_estimate

from clipyard.functions.logic import all_not_null
from clipyard.functions.text import ascii_lower
from clipyard.operators.lookups import count_tables_by_key, count_by_key, translate
from clipyard.operators.skew import splittable_join
from clipyard.plans.relations import first_calls, active_subscriptions
from clipyard.schema.tables import (
    CHANNEL_SUBSCRIPTIONS,
    CHANNELS,
    LIKE_CALLS,
    VIDEO_COMMENTS,
    VIDEOS,
)
from clipyard.sources.raw import create_local_dataframe, read_table

# Supported language codes and their display names.
LANGUAGES = (
    ("en", "English"),
    ("ru", "Русский"),
    ("it", "Italiano"),
    ("pl", "Polski"),
    ("ja", "日本語"),
)

# A theta sketch keeps 2^13 hashes: exact below that cardinality, 1.1% standard error above it.
_SKETCH_BITS = 13


def channel_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each channel's videos, views, active subscribers, comments and reactions.

    Each source is aggregated before it is joined, so join fan-out cannot inflate the measures.
    """
    engagement = count_tables_by_key(
        "video_id",
        n_comments=read_table(spark, data_dir, VIDEO_COMMENTS),
        n_reactions=first_calls(read_table(spark, data_dir, LIKE_CALLS)),
    )
    videos = read_table(spark, data_dir, VIDEOS).withColumnRenamed("id", "video_id")
    video_metrics = videos.join(engagement, "video_id", "left")
    channel_metrics = video_metrics.groupBy("channel_id").agg(
        count("*").alias("n_videos"),
        F.sum("viewcount").alias("total_views"),
        F.sum("n_comments").alias("n_comments"),
        F.sum("n_reactions").alias("n_reactions"),
        F.max("created_at").alias("last_upload_at"),
    )
    subscriptions = active_subscriptions(
        read_table(spark, data_dir, CHANNEL_SUBSCRIPTIONS)
    )
    measures = ["n_videos", "total_views", "n_subscribers", "n_comments", "n_reactions"]
    return (
        read_table(spark, data_dir, CHANNELS)
        .withColumnRenamed("id", "channel_id")
        .join(channel_metrics, "channel_id", "left")
        .join(
            count_by_key(subscriptions, "channel_id", "n_subscribers"),
            "channel_id",
            "left",
        )
        .select("channel_id", "channel_name", *measures, "last_upload_at")
        .fillna(0, measures)
    )


def with_language_names(
    channels: DataFrame, languages: Sequence[tuple[str, str]]
) -> DataFrame:
    """Add ``language_name`` from (code, name) pairs, ignoring ASCII case when matching codes.

    An unmatched code yields null, and a duplicate code in the lookup fails the query.
    """
    lookup = create_local_dataframe(
        channels.sparkSession, languages, "label string, name string"
    )
    return translate(
        channels.withColumn("language", ascii_lower(col("primary_language"))),
        lookup.withColumn("label", ascii_lower(col("label"))),
        "label",
        "name",
        {"language": "language_name"},
    ).drop("language")


def channels_language_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each channel's language code to its display name."""
    channels = with_language_names(read_table(spark, data_dir, CHANNELS), LANGUAGES)
    return channels.select("id", "primary_language", "language_name")


def approx_channel_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who reacted to or commented on each channel's videos.

    A theta sketch uses little memory for the many small channels and is bounded for large ones.
    Its estimate depends only on the set of users, not on duplicates or row order.
    """
    calls, comments = (
        read_table(spark, data_dir, table).select("video_id", "user_id")
        for table in (LIKE_CALLS, VIDEO_COMMENTS)
    )
    videos = (
        read_table(spark, data_dir, VIDEOS)
        .filter(all_not_null("channel_id"))
        .select(col("id").alias("video_id"), "channel_id")
    )
    approx_user_count = theta_sketch_estimate(theta_sketch_agg("user_id", _SKETCH_BITS))
    return (
        splittable_join(
            calls.union(comments).filter(all_not_null("user_id")), videos, "video_id"
        )
        .groupBy("channel_id")
        .agg(approx_user_count.alias("n_users"))
    )
