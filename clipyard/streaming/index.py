"""Registry of streaming jobs and their input tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clipyard.schema.spec import Table
from clipyard.schema.tables import (
    CATEGORIES,
    CHANNEL_SUBSCRIPTIONS,
    CHANNELS,
    FRIEND_REQUESTS,
    LIKE_CALLS,
    MESSAGES,
    PRODUCTS,
    USERS,
    VIDEOS,
)
from clipyard.sources.raw import read_inbox_stream, read_table
from clipyard.streaming import counts, feeds, likes, messages, shop


@dataclass(frozen=True)
class StreamingJob:
    """A job's start function, output reader and input tables (in argument order)."""

    start: Callable[..., StreamingQuery]
    read: Callable[[SparkSession, str], DataFrame]
    streamed: tuple[Table, ...]
    static: tuple[Table, ...] = ()

    def watch(
        self,
        spark: SparkSession,
        inbox_dir: str,
        data_dir: str,
        out_dir: str,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start the job with streams from ``inbox_dir`` and static tables from ``data_dir``."""
        streams = [
            read_inbox_stream(spark, inbox_dir, table) for table in self.streamed
        ]
        static_tables = [read_table(spark, data_dir, table) for table in self.static]
        return self.start(*streams, *static_tables, out_dir, every)


STREAMING_JOBS = {
    "audit_log": StreamingJob(
        shop.start_audit_log, shop.read_audit_log, (USERS, CATEGORIES, PRODUCTS)
    ),
    "validate_products": StreamingJob(
        shop.start_product_validation,
        shop.read_validated_products,
        (PRODUCTS,),
        (CATEGORIES,),
    ),
    "add_likes": StreamingJob(
        likes.start_likes_table, likes.read_likes_table, (LIKE_CALLS,), (USERS, VIDEOS)
    ),
    "like_counts": StreamingJob(
        counts.start_like_counts,
        counts.read_like_counts,
        (LIKE_CALLS,),
        (USERS, VIDEOS),
    ),
    "like_counts_bounded": StreamingJob(
        counts.start_bounded_like_counts, counts.read_like_counts, (LIKE_CALLS,)
    ),
    "daily_calls": StreamingJob(
        counts.start_daily_calls, counts.read_daily_calls, (LIKE_CALLS,), (VIDEOS,)
    ),
    "feed_delivery": StreamingJob(
        feeds.start_feed_delivery,
        feeds.read_delivered_videos,
        (VIDEOS,),
        (CHANNELS, CHANNEL_SUBSCRIPTIONS),
    ),
    "top_correspondent": StreamingJob(
        messages.start_top_correspondents,
        messages.read_top_correspondents,
        (MESSAGES,),
        (FRIEND_REQUESTS,),
    ),
}
