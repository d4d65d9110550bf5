"""Reports on reactions. A reaction is a user's first call for a video."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, isnull, lit, nvl2

from clipyard.clock import SNAPSHOT_TIME, moment
from clipyard.functions.dates import completed_years
from clipyard.functions.logic import all_not_null
from clipyard.operators.lookups import count_by_key, filter_matched
from clipyard.operators.numbering import top_n_per_group
from clipyard.plans.relations import first_calls, is_like, known_user_reactions
from clipyard.schema.tables import CHANNELS, LIKE_CALLS, USER_DATA, USERS, VIDEOS
from clipyard.sources.raw import read_table


def likes_received_under_ten(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME, age: int = 10
) -> DataFrame:
    """Count the likes on videos whose channel belongs to a user younger than ``age``."""
    young_users = (
        read_table(spark, data_dir, USER_DATA)
        .filter(completed_years(col("birthday"), moment(as_of)) < age)
        .select(col("user_id").alias("id"))
    )
    channels = filter_matched(
        read_table(spark, data_dir, CHANNELS), "user_id", young_users
    )
    videos = filter_matched(read_table(spark, data_dir, VIDEOS), "channel_id", channels)
    calls = filter_matched(read_table(spark, data_dir, LIKE_CALLS), "video_id", videos)
    return first_calls(calls).agg(count_if(is_like()).alias("n_likes"))


def count_likes_per_gender(likes: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the likes given per ``gender`` as ``n_likes``; ``is_top`` flags the highest counts."""
    totals = (
        count_by_key(likes, "user_id", "n_given")
        .join(profiles, "user_id")
        .groupBy("gender")
        .agg(F.sum(nvl2("gender", "n_given", lit(0))).alias("n_likes"))
    )
    max_likes = totals.agg(F.max("n_likes")).scalar()
    return totals.withColumn(
        "is_top", (col("n_likes") == max_likes) & (col("n_likes") > 0)
    )


def likes_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the likes given by each gender and flag the highest count.

    Users with a null gender get their own row, but their likes are not counted.
    """
    likes = first_calls(read_table(spark, data_dir, LIKE_CALLS)).filter(is_like())
    return count_likes_per_gender(likes, read_table(spark, data_dir, USER_DATA))


def video_reaction_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each video's likes, dislikes and unflagged reactions from known users."""
    calls, users, videos = (
        read_table(spark, data_dir, t) for t in (LIKE_CALLS, USERS, VIDEOS)
    )
    return (
        known_user_reactions(calls, users)
        .groupBy("video_id")
        .agg(
            count_if(is_like()).alias("n_likes"),
            count_if("is_dislike").alias("n_dislikes"),
            count_if(isnull("is_dislike")).alias("n_unflagged"),
        )
        .join(videos.select(col("id").alias("video_id")), "video_id", "semi")
    )


def daily_top_videos(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Rank the most liked videos for each day, based on the date of the like call."""
    calls, users, videos = (
        read_table(spark, data_dir, t) for t in (LIKE_CALLS, USERS, VIDEOS)
    )
    daily_likes = (
        known_user_reactions(calls, users)
        .filter(is_like())
        .groupBy(col("called_at").cast("date").alias("like_date"), "video_id")
        .agg(count("*").alias("n_likes"))
        .join(videos.select(col("id").alias("video_id"), "video_name"), "video_id")
        .select("like_date", "video_id", "video_name", "n_likes")
    )
    return top_n_per_group(
        daily_likes, "like_date", [desc("n_likes"), "video_id"], limit
    )


def approx_frequent_videos(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find videos that receive at least ``min_share`` of all like calls, including duplicates.

    The counts are exact. Each task emits one partial count per video, so the final aggregation is
    distributed across the cluster, whereas sketches would all have to be merged in a single task.
    """
    calls = read_table(spark, data_dir, LIKE_CALLS).filter(all_not_null("video_id"))
    counts = count_by_key(calls, "video_id", "n_rows")
    return counts.filter(
        col("n_rows") / counts.agg(F.sum("n_rows")).scalar() >= min_share
    )
