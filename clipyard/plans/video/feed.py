"""Subscription feeds: the videos from each user's subscribed channels, newest first."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last

from clipyard.operators.lookups import count_by_key
from clipyard.operators.numbering import number_groups, top_n_per_group
from clipyard.operators.skew import fan_out_join, find_hot_keys, splittable_join
from clipyard.plans.relations import active_subscriptions
from clipyard.schema.tables import CHANNEL_SUBSCRIPTIONS, CHANNELS, VIDEOS
from clipyard.session import run_actions_concurrently
from clipyard.sources.raw import read_table
from clipyard.sources.scratch import materialize


def build_feed_entries(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Inner join videos to channels and select the feed columns. ``videos`` may be a stream."""
    channel_names = channels.select(col("id").alias("channel_id"), "channel_name")
    return splittable_join(videos, channel_names, "channel_id").select(
        "channel_id",
        col("id").alias("video_id"),
        "video_name",
        "channel_name",
        "created_at",
    )


def build_feeds(
    subscriptions: DataFrame,
    channels: DataFrame,
    videos: DataFrame,
    length: int | None = None,
) -> DataFrame:
    """Build each subscriber's feed, ranked by ``position`` and optionally limited to ``length``.

    The join fans out to subscribers times videos per channel, far more rows than its inputs. The
    output size is therefore computed from counts first, and skewed channels and users are split
    across tasks. If ``length`` is set, each channel is limited to that many videos before the join.
    """
    newest_first = [desc_nulls_last("created_at"), "video_id"]
    subscribers = materialize(
        active_subscriptions(subscriptions).select("user_id", "channel_id")
    )
    entries = build_feed_entries(videos, channels)
    if length is not None:
        latest_entries = top_n_per_group(
            entries, "channel_id", newest_first, length
        ).drop("position")
        feeds = fan_out_join(subscribers, latest_entries, "channel_id")
        return top_n_per_group(
            feeds.drop("channel_id"), "user_id", newest_first, length
        )

    video_counts = splittable_join(
        subscribers, count_by_key(videos, "channel_id", "n_videos"), "channel_id"
    )
    feeds, hot_user_keys = run_actions_concurrently(
        videos.sparkSession,
        lambda: fan_out_join(subscribers, entries, "channel_id"),
        lambda: find_hot_keys(video_counts, "user_id", col("n_videos")),
    )
    return number_groups(
        feeds.drop("channel_id"), "user_id", newest_first, hot_user_keys
    )


def subscription_feed(
    spark: SparkSession,
    data_dir: str,
    user_id: int | None = None,
    length: int | None = None,
) -> DataFrame:
    """Build feeds from active subscriptions, newest video first, for one user or all users.

    Includes soft-deleted videos and videos that predate the subscription.
    """
    subscriptions = read_table(spark, data_dir, CHANNEL_SUBSCRIPTIONS)
    if user_id is not None:
        subscriptions = subscriptions.filter(col("user_id") == user_id)
    channels = read_table(spark, data_dir, CHANNELS)
    videos = read_table(spark, data_dir, VIDEOS)
    return build_feeds(subscriptions, channels, videos, length)
