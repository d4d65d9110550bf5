"""End-to-end build of the video site's tables, reports and views."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clipyard.clock import SNAPSHOT_TIME
from clipyard.operators.changes import count_children, update_all
from clipyard.operators.lookups import attach_counts
from clipyard.operators.skew import splittable_join
from clipyard.plans.likes.intake import VIDEO_LIKES, apply_like_calls, like_counters
from clipyard.plans.people.profiles import publish_profile_views
from clipyard.plans.routines import create_persistent_functions
from clipyard.plans.video.feed import build_feeds
from clipyard.plans.video.load import load_tables
from clipyard.schema.tables import (
    CHANNEL_SUBSCRIPTIONS,
    CHANNELS,
    LIKE_CALLS,
    LOADED_VIDEOS,
    USER_DATA,
    USERS,
    VIDEO_COMMENTS,
    VIDEOS,
)
from clipyard.sources.catalog import publish_tables
from clipyard.sources.raw import read_table
from clipyard.sources.runs import resumable
from clipyard.sources.store import TableStore

FEEDS = "subscription_feed"
VIDEO_REPORT = "video_report"

# The site keeps the full subscription history, so subscriptions load without a primary key.
_SUBSCRIPTION_HISTORY = replace(CHANNEL_SUBSCRIPTIONS, primary_key=())
_TABLES = (
    USERS,
    USER_DATA,
    CHANNELS,
    LOADED_VIDEOS,
    VIDEO_COMMENTS,
    _SUBSCRIPTION_HISTORY,
)


def _apply_likes(store: TableStore, calls: DataFrame, as_of: datetime) -> None:
    """Store the reactions, then recompute each video's ``likes_count`` from scratch."""
    videos = store.read(VIDEOS.name)
    apply_like_calls(store, "add-likes", calls, store.read(USERS.name), videos)
    counters = like_counters(store).withColumnRenamed("video_id", "id")
    reset_videos = attach_counts(
        videos.withColumn("likes_count", lit(0)), "id", counters
    )
    updated_videos = update_all(
        reset_videos, {"likes_count": col("n_reactions")}, touch_at=as_of
    )
    store.save("count-likes", {VIDEOS.name: updated_videos.drop("n_reactions")})


def _write_reports(store: TableStore) -> None:
    if store.has_run("report"):
        return
    videos = store.read(VIDEOS.name)
    channels = store.read(CHANNELS.name)
    channel_names = channels.select(col("id").alias("channel_id"), "channel_name")
    video_metrics = count_children(
        videos, store.read(VIDEO_COMMENTS.name), "video_id", "comment_count"
    )
    report = splittable_join(video_metrics, channel_names, "channel_id").select(
        col("id").alias("video_id"),
        "video_name",
        "channel_name",
        "viewcount",
        "likes_count",
        "comment_count",
    )
    feeds = build_feeds(store.read(CHANNEL_SUBSCRIPTIONS.name), channels, videos)
    store.save("report", {VIDEO_REPORT: report, FEEDS: feeds})


@resumable
def video_site_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = SNAPSHOT_TIME,
    namespace: str = "video_site",
) -> DataFrame:
    """Load the site's tables, apply like calls, write both reports and publish the views.

    All objects, including the persistent functions, are published to ``namespace``. Returns view,
    like and comment counts per video. If interrupted, a rerun with the same ``out_dir`` resumes
    after the last completed step.
    """
    store = TableStore(spark, out_dir)
    load_tables(store, data_dir, _TABLES)
    _apply_likes(store, read_table(spark, data_dir, LIKE_CALLS), as_of)
    _write_reports(store)
    publish_tables(
        store, namespace, [*(t.name for t in _TABLES), VIDEO_LIKES, FEEDS, VIDEO_REPORT]
    )
    create_persistent_functions(spark, namespace)
    publish_profile_views(spark, namespace)
    return store.read(VIDEO_REPORT)
