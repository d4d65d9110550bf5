"""Reports on videos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    lit,
    percentile_approx,
)

from clipyard.functions.logic import all_not_null
from clipyard.operators.cascades import filter_soft_deleted
from clipyard.operators.changes import count_children
from clipyard.operators.lookups import attach_counts
from clipyard.operators.sets import union_all
from clipyard.operators.skew import splittable_join
from clipyard.schema.tables import CATEGORIES, CHANNELS, USERS, VIDEO_COMMENTS, VIDEOS
from clipyard.sources.raw import read_table, read_tables

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def video_stats(
    spark: SparkSession,
    data_dir: str,
    video_id: int | None = None,
    include_uncommented: bool = False,
) -> DataFrame:
    """Report view, like and comment counts for one video or all videos.

    Videos with no comments are omitted unless ``include_uncommented`` is set.
    """
    videos = read_table(spark, data_dir, VIDEOS)
    if video_id is not None:
        videos = videos.filter(col("id") == video_id)
    comments = read_table(spark, data_dir, VIDEO_COMMENTS)
    stats = count_children(videos, comments, "video_id", "comment_count").select(
        col("id").alias("video_id"),
        "video_name",
        "viewcount",
        "likes_count",
        "comment_count",
    )
    return stats if include_uncommented else stats.filter(col("comment_count") > 0)


def videos_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate videos and views by category, counting a video fully in each of its categories."""
    totals = (
        read_table(spark, data_dir, VIDEOS)
        .select(
            explode(array_distinct("category_ids")).alias("category_id"), "viewcount"
        )
        .groupBy("category_id")
        .agg(count("*").alias("n_videos"), F.sum("viewcount").alias("total_views"))
    )
    categories = read_table(spark, data_dir, CATEGORIES).select(
        col("id").alias("category_id"), "category_name"
    )
    return attach_counts(categories, "category_id", totals)


def approx_view_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 2000
) -> DataFrame:
    """Estimate the median and upper percentiles of video views per channel language.

    Each task computes a partial aggregate, so no language needs a full sort, however large. The
    rank error is at most ``1 / accuracy`` of the language's video count.
    """
    videos = read_table(spark, data_dir, VIDEOS).filter(all_not_null("viewcount"))
    languages = read_table(spark, data_dir, CHANNELS).select(
        col("id").alias("channel_id"), "primary_language"
    )
    estimates = percentile_approx("viewcount", list(_PERCENTILES.values()), accuracy)
    return (
        splittable_join(videos, languages, "channel_id")
        .groupBy("primary_language")
        .agg(
            count("*").alias("n_videos"),
            *(estimates[index].alias(name) for index, name in enumerate(_PERCENTILES)),
        )
    )


def visible_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users, channels, videos and comments still visible after cascading soft deletes."""
    tables = read_tables(spark, data_dir, [USERS, CHANNELS, VIDEOS, VIDEO_COMMENTS])
    return union_all(
        df.select(lit(table.name).alias("table_name"), "id")
        for table, df in filter_soft_deleted(tables).items()
    )
