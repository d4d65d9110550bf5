"""Comment and thread jobs. ``parent_comment`` references may be missing or form a cycle."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from clipyard.clock import moment
from clipyard.operators.changes import count_children, delete_where
from clipyard.operators.lookups import flag_matched
from clipyard.operators.numbering import top_n_per_group
from clipyard.operators.trees import count_descendants, nearest_marked_ancestor
from clipyard.plans.likes.comments import comment_reaction_tally
from clipyard.schema.tables import VIDEO_COMMENTS
from clipyard.sources.raw import read_table
from clipyard.sources.runs import resumable
from clipyard.sources.store import TableStore


def top_comments_per_video(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """Return each video's top comments, ranked by users who liked minus users who disliked."""
    reaction_counts = comment_reaction_tally(spark, data_dir).select(
        "video_id", "comment_id", "n_likes", "n_dislikes"
    )
    sort_order = [col("n_dislikes") - col("n_likes"), "comment_id"]
    return top_n_per_group(reaction_counts, "video_id", sort_order, limit)


def comment_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the thread root and depth of every comment.

    A comment with no existing parent is a root. Comments in or descended from a cycle get nulls.
    """
    comments = read_table(spark, data_dir, VIDEO_COMMENTS).select(
        "id", "parent_comment"
    )
    flagged = flag_matched(
        comments, "parent_comment", comments, "has_parent", unique=True
    )
    roots = nearest_marked_ancestor(
        flagged, "parent_comment", marked=~col("has_parent")
    )
    return comments.join(roots, "id", "left").select(
        "id",
        col("ancestor_id").alias("root_id"),
        col("hops").cast("int").alias("depth"),
    )


def comment_reply_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each comment's direct replies and all descendants; both are null within a cycle."""
    comments = read_table(spark, data_dir, VIDEO_COMMENTS)
    totals = count_descendants(comments, "parent_comment")
    return count_children(totals, comments, "parent_comment", "n_replies").select(
        "id",
        when(isnotnull("n_descendants"), col("n_replies")).alias("n_direct"),
        col("n_descendants").alias("n_total"),
    )


@resumable
def comments_delete_where(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    updated_before: datetime = datetime(2019, 7, 1),
) -> DataFrame:
    """Purge soft-deleted comments last updated before the cutoff and return the remaining ones.

    Comments with a null ``is_deleted`` or ``updated_at`` are kept. Deletes do not cascade to
    replies.
    """
    is_expired = col("is_deleted") & (col("updated_at") < moment(updated_before))
    remaining = delete_where(read_table(spark, data_dir, VIDEO_COMMENTS), is_expired)
    store = TableStore(spark, out_dir)
    store.save("purge-comments", {VIDEO_COMMENTS.name: remaining})
    return store.read(VIDEO_COMMENTS.name).select(
        "id", "user_id", "video_id", "parent_comment", "updated_at", "is_deleted"
    )


@resumable
def comments_delete_subtrees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove soft-deleted comments and all their descendants.

    Writes the remaining comments. Returns the removed ones, each with its nearest soft-deleted
    ancestor (possibly itself) and the number of hops to that ancestor.
    """
    store = TableStore(spark, out_dir)
    if not store.has_run("remove-subtrees"):
        comments = read_table(spark, data_dir, VIDEO_COMMENTS)
        removed = nearest_marked_ancestor(
            comments, "parent_comment", col("is_deleted")
        ).select(
            "id",
            col("ancestor_id").alias("cause_id"),
            col("hops").cast("int").alias("n_hops"),
        )
        remaining = comments.join(removed, "id", "anti")
        store.save(
            "remove-subtrees",
            {VIDEO_COMMENTS.name: remaining, "removed_comments": removed},
        )
    return store.read("removed_comments")
