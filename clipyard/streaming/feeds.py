"""Fan out new videos to subscriber feeds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.streaming import StreamingQuery

from clipyard.operators.lookups import count_by_key
from clipyard.operators.skew import ROWS_PER_TASK, fan_out_join, splittable_join
from clipyard.plans.relations import active_subscriptions
from clipyard.plans.video.feed import build_feed_entries
from clipyard.session import run_actions_concurrently
from clipyard.sources.buckets import BucketedDataset, materialize_bucketed
from clipyard.sources.scratch import materialized_for
from clipyard.sources.store import Step, TableStore
from clipyard.streaming.sinks import apply_to_store

DELIVERED_VIDEOS = "delivered_videos"


def _n_slices() -> Column:
    return ceil(col("n_followers") / ROWS_PER_TASK)


def _build_follower_buckets(
    channels: DataFrame, subscriptions: DataFrame
) -> list[BucketedDataset]:
    """Build two bucketed datasets: followed channels (name and ``n_followers``) and followers.

    Each channel's followers are salted into slices of bounded size to avoid bucket skew.
    """
    spark = channels.sparkSession
    with materialized_for(spark, active_subscriptions(subscriptions)) as followers:
        follower_counts = count_by_key(followers, "channel_id", "n_followers")
        followed_channels = follower_counts.join(
            channels.selectExpr("id AS channel_id", "channel_name"), "channel_id"
        )
        salted_followers = splittable_join(
            followers, follower_counts, "channel_id"
        ).select(
            *followers.columns, pmod(xxhash64("user_id"), _n_slices()).alias("slice")
        )
        return run_actions_concurrently(
            spark,
            lambda: materialize_bucketed(followed_channels, ["channel_id"]),
            lambda: materialize_bucketed(salted_followers, ["channel_id", "slice"]),
        )


def start_feed_delivery(
    videos: DataFrame,
    channels: DataFrame,
    subscriptions: DataFrame,
    out_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Deliver each incoming video to active subscribers who had subscribed by its creation time.

    Subscribers and their counts are computed once at startup, and each micro-batch looks up only
    its own channels. A channel whose fan-out (subscribers times new videos) is too large for one
    task is split across several. Only small output folders are compacted.
    """
    channel_buckets, follower_buckets = _build_follower_buckets(channels, subscriptions)

    def write_deliveries(
        step: Step, batch: DataFrame, followed_channels: DataFrame
    ) -> None:
        entries = build_feed_entries(
            batch, followed_channels.withColumnRenamed("channel_id", "id")
        )
        follower_counts = followed_channels.select("channel_id", "n_followers")
        lookup_keys = follower_counts.withColumn(
            "slice", explode(sequence(lit(0), _n_slices() - 1))
        )
        with follower_buckets.matching(lookup_keys) as followers:
            deliveries = (
                fan_out_join(
                    followers, entries, "channel_id", left_sizes=follower_counts
                )
                .filter(col("since") <= col("created_at"))
                .select(
                    "user_id", "video_id", "video_name", "channel_name", "created_at"
                )
            )
            step.merge(DELIVERED_VIDEOS, deliveries)

    def process_batch(step: Step, batch: DataFrame) -> None:
        projected_videos = batch.select("id", "channel_id", "video_name", "created_at")
        with (
            materialized_for(step.spark, projected_videos) as new_videos,
            channel_buckets.matching(new_videos) as matched_channels,
            materialized_for(step.spark, matched_channels) as followed_channels,
        ):
            write_deliveries(step, new_videos, followed_channels)

    return apply_to_store(videos, out_dir, process_batch, every)


def read_delivered_videos(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the feed entries delivered so far, one row per user and video."""
    return TableStore(spark, out_dir).read(DELIVERED_VIDEOS)
