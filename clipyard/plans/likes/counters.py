"""Keep ``videos.likes_count`` in sync with the reactions it counts, including dislikes."""

from contextlib import ExitStack
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null

from clipyard.clock import SNAPSHOT_TIME, moment
from clipyard.operators.changes import count_children, increment_counter, update_all
from clipyard.operators.lookups import filter_matched
from clipyard.plans.likes.intake import VIDEO_LIKES
from clipyard.plans.relations import known_user_reactions
from clipyard.schema.tables import LIKE_CALLS, USERS, VIDEOS
from clipyard.sources.raw import read_table
from clipyard.sources.runs import resumable
from clipyard.sources.scratch import materialized_for
from clipyard.sources.store import TableStore

# The source counters are expected to include all reactions before this time.
COUNTER_CUTOFF = datetime(2019, 7, 1)


def update_video_counters(
    store: TableStore,
    step_name: str,
    reactions: DataFrame,
    videos: DataFrame,
    counted_before: datetime,
    as_of: datetime,
) -> None:
    """Increment the stored video counters for reactions at or after ``counted_before``.

    ``videos`` seeds the table if the store does not have it yet. All reactions are recorded in the
    same step, so replaying them is idempotent, even in a different batch.
    """
    if store.has_run(step_name):
        return
    if VIDEOS.name in store:
        videos = store.read(VIDEOS.name)
    primary_key = list(LIKE_CALLS.primary_key)
    reactions = filter_matched(reactions, "video_id", videos)
    with store.step(step_name) as step, ExitStack() as stack:
        if VIDEO_LIKES in step:
            reactions = stack.enter_context(materialized_for(store.spark, reactions))
            seen_keys = stack.enter_context(
                step.keys(VIDEO_LIKES, primary_key).matching(reactions)
            )
            reactions = reactions.join(seen_keys, primary_key, "anti")
        appended = step.append(VIDEO_LIKES, reactions.select(LIKE_CALLS.columns))
        new_reactions = appended.filter(col("called_at") >= moment(counted_before))
        step.replace(
            VIDEOS.name,
            increment_counter(videos, "likes_count", new_reactions, "video_id", as_of),
        )


@resumable
def add_likes_counters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = SNAPSHOT_TIME,
    counted_before: datetime = COUNTER_CUTOFF,
) -> DataFrame:
    """Update each video's like counter, setting ``updated_at`` only on rows that change.

    ``added`` is the number of new reactions. A null counter stays null and its row keeps the same
    ``updated_at``.
    """
    store = TableStore(spark, out_dir)
    calls, users, videos = (
        read_table(spark, data_dir, t) for t in (LIKE_CALLS, USERS, VIDEOS)
    )
    reactions = known_user_reactions(calls, users)
    update_video_counters(
        store, "raise-counters", reactions, videos, counted_before, as_of
    )
    new_reactions = store.read(VIDEO_LIKES).filter(
        col("called_at") >= moment(counted_before)
    )
    return count_children(
        store.read(VIDEOS.name), new_reactions, "video_id", "added"
    ).select("id", "added", "likes_count", "updated_at")


def _with_actual_counts(
    spark: SparkSession, data_dir: str, counted_before: datetime
) -> DataFrame:
    """Return videos with ``actual_count``, the number of reactions the counter should include."""
    calls, users, videos = (
        read_table(spark, data_dir, t) for t in (LIKE_CALLS, USERS, VIDEOS)
    )
    reactions = known_user_reactions(calls, users).filter(
        col("called_at") < moment(counted_before)
    )
    return count_children(videos, reactions, "video_id", "actual_count")


def likes_counter_reconcile(
    spark: SparkSession, data_dir: str, counted_before: datetime = COUNTER_CUTOFF
) -> DataFrame:
    """Find videos whose like counter is null or differs from the pre-cutoff reaction count."""
    return (
        _with_actual_counts(spark, data_dir, counted_before)
        .select("id", col("likes_count").alias("stored_count"), "actual_count")
        .withColumn("drift", col("stored_count") - col("actual_count"))
        .filter(~equal_null("stored_count", "actual_count"))
    )


@resumable
def likes_counter_repair(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = SNAPSHOT_TIME,
    counted_before: datetime = COUNTER_CUTOFF,
) -> DataFrame:
    """Write videos with null or drifted counters fixed, setting ``updated_at`` only on those."""
    videos = _with_actual_counts(spark, data_dir, counted_before)
    repaired = update_all(videos, {"likes_count": col("actual_count")}, touch_at=as_of)
    store = TableStore(spark, out_dir)
    store.save("repair-counters", {VIDEOS.name: repaired.select(VIDEOS.columns)})
    return store.read(VIDEOS.name).select("id", "likes_count", "updated_at")
