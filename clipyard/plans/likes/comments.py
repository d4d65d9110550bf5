"""Comment reactions. They follow the same rules as video reactions, but have no counter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, count, count_if

from clipyard.functions.logic import all_not_null
from clipyard.operators import rules
from clipyard.operators.lookups import attach_counts
from clipyard.plans.likes.intake import validate_calls, build_responses
from clipyard.plans.relations import is_like
from clipyard.schema.tables import (
    COMMENT_LIKE_CALLS,
    COMMENT_LIKES,
    USERS,
    VIDEO_COMMENTS,
)
from clipyard.sources.raw import read_table
from clipyard.sources.runs import resumable
from clipyard.sources.store import TableStore


def apply_comment_calls(
    store: TableStore,
    step_name: str,
    calls: DataFrame,
    users: DataFrame,
    comments: DataFrame,
) -> None:
    """Append a batch's new reactions to the ``comment_likes`` table in one atomic step.

    Reactions have no call id, so accepted calls are also stored alongside the quarantined ones.
    """
    if store.has_run(step_name):
        return
    parents = {USERS.name: users, VIDEO_COMMENTS.name: comments}
    table_name = COMMENT_LIKES.name
    primary_key = COMMENT_LIKES.primary_key
    validated = validate_calls(calls, COMMENT_LIKE_CALLS, parents)
    with store.step(step_name) as step:
        with rules.rejecting_stored(
            step, table_name, primary_key, calls, validated
        ) as validated:
            accepted = rules.validate_and_append(
                step, COMMENT_LIKE_CALLS.name, validated
            )
        step.append(table_name, accepted.select(COMMENT_LIKES.columns))
        step.keys(table_name, primary_key)


@resumable
def add_comment_likes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply all comment like calls to the stored reactions and return each with its response."""
    existing_likes, calls, users, comments = (
        read_table(spark, data_dir, table)
        for table in (COMMENT_LIKES, COMMENT_LIKE_CALLS, USERS, VIDEO_COMMENTS)
    )
    store = TableStore(spark, out_dir)
    store.save("open-comment-likes", {COMMENT_LIKES.name: existing_likes})
    apply_comment_calls(store, "add-comment-likes", calls, users, comments)
    return build_responses(rules.read_with_quarantine(store, COMMENT_LIKE_CALLS.name))


def comment_reaction_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct users who liked, disliked or had any reaction to each comment.

    Stored reactions have no ordering, so a user with both a like and a dislike counts toward both.
    """
    reaction_counts = (
        read_table(spark, data_dir, COMMENT_LIKES)
        .filter(all_not_null("user_id", "comment_id"))
        .groupBy("comment_id", "user_id")
        .agg(bool_or(is_like()).alias("likes"), bool_or("is_dislike").alias("dislikes"))
        .groupBy("comment_id")
        .agg(
            count_if("likes").alias("n_likes"),
            count_if("dislikes").alias("n_dislikes"),
            count("*").alias("n_users"),
        )
    )
    comments = read_table(spark, data_dir, VIDEO_COMMENTS)
    return attach_counts(
        comments.selectExpr("id AS comment_id", "video_id"),
        "comment_id",
        reaction_counts,
    )
