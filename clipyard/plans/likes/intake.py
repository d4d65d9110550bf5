"""Apply like calls to the stored likes and their per-video counters.

Calls are applied in ``call_id`` order and succeed or fail independently. Only a user's first
reaction to a video is kept, so a later dislike never overwrites a like. Every stored reaction,
including a dislike, increments its video's counter.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, struct, when

from clipyard.errors import SQLSTATE_INTEGRITY_VIOLATION
from clipyard.operators import rules
from clipyard.operators.lookups import count_by_key
from clipyard.operators.skew import hint_sort_merge_if_large, splittable_join
from clipyard.schema.spec import Table
from clipyard.schema.tables import LIKE_CALLS, USERS, VIDEOS
from clipyard.session import run_actions_concurrently
from clipyard.sources.raw import read_table
from clipyard.sources.runs import resumable
from clipyard.sources.scratch import materialize
from clipyard.sources.store import Step, TableStore

VIDEO_LIKES = "video_likes"
LIKE_COUNTERS = "like_counters"

# Response messages. Clients match on the exact text, so do not correct the spelling.
_SUCCESS_MESSAGE = "ok"
_FAILURE_TEMPLATE = "Error occured. Code: %s. Text: %s"


def validate_calls(
    calls: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Deduplicate calls and flag ``not_null``, foreign key and ``duplicate`` violations.

    One narrow aggregation finds the duplicate primary keys and the first call for each. Only rows
    with those keys can be exact duplicates or later calls, so only those rows are shuffled.
    """
    key = struct(*table.primary_key).alias("_pair")
    key_stats = calls.groupBy(key).agg(
        F.min("call_id").alias("_first"), count("*").alias("_rows")
    )
    duplicate_keys = hint_sort_merge_if_large(
        materialize(key_stats.filter("_rows > 1").drop("_rows"))
    )
    validated = rules.reject_orphans(calls, table, parents).select("*", key)
    unique_calls = splittable_join(validated, duplicate_keys, "_pair", "anti").drop(
        "_pair"
    )
    conflicts = (
        splittable_join(validated, duplicate_keys, "_pair").drop("_pair").distinct()
    )
    duplicate_rule = rules.Rule(
        SQLSTATE_INTEGRITY_VIOLATION, "duplicate", col("call_id") > col("_first")
    )
    return unique_calls.unionByName(
        rules.reject_where(conflicts, duplicate_rule).drop("_first")
    )


def build_responses(validated: DataFrame) -> DataFrame:
    """Return each validated call's arguments and its client response as ``tran_result``."""
    failure_message = format_string(_FAILURE_TEMPLATE, *rules.ERROR_COLUMNS)
    response = when(rules.is_valid(), _SUCCESS_MESSAGE).otherwise(failure_message)
    return validated.withColumn("tran_result", response).drop(
        "called_at", *rules.ERROR_COLUMNS
    )


def _sum_counters(counters: DataFrame) -> DataFrame:
    return counters.groupBy("video_id").agg(F.sum("n_reactions").alias("n_reactions"))


def count_reactions_per_video(reactions: DataFrame) -> DataFrame:
    return count_by_key(reactions, "video_id", "n_reactions")


def increment_like_counters(step: Step, increments: DataFrame) -> None:
    """Add the ``n_reactions`` of each ``video_id`` to its stored counter, which starts at 0."""
    step.merge(LIKE_COUNTERS, increments, _sum_counters)


def like_counters(store: TableStore) -> DataFrame:
    """Return ``video_id`` and ``n_reactions`` for every video whose counter is above 0."""
    return store.read(LIKE_COUNTERS, _sum_counters)


def apply_like_calls(
    store: TableStore,
    step_name: str,
    calls: DataFrame,
    users: DataFrame,
    videos: DataFrame,
) -> None:
    """Append a batch's new reactions, increment their counters and quarantine the failed calls.

    The writes form one atomic step, so an interruption leaves likes and counters consistent and
    the batch is safe to retry. Batches must arrive in ascending ``call_id`` ranges.

    Existing keys are stored in a bucketed index alongside the likes. A small batch reads only the
    buckets for its own keys, and the existing keys are never shuffled.
    """
    if store.has_run(step_name):
        return
    primary_key = LIKE_CALLS.primary_key
    validated = validate_calls(
        calls, LIKE_CALLS, {USERS.name: users, VIDEOS.name: videos}
    )
    with store.step(step_name) as step:
        with rules.rejecting_stored(
            step, VIDEO_LIKES, primary_key, calls, validated
        ) as validated:
            accepted = rules.validate_and_append(step, VIDEO_LIKES, validated)
        run_actions_concurrently(
            store.spark,
            lambda: increment_like_counters(step, count_reactions_per_video(accepted)),
            lambda: step.keys(VIDEO_LIKES, primary_key),
        )


def read_likes_with_totals(store: TableStore) -> DataFrame:
    """Return every stored reaction with its video's stored counter as ``video_total``."""
    totals = like_counters(store).withColumnRenamed("n_reactions", "video_total")
    return splittable_join(store.read(VIDEO_LIKES), totals, "video_id", "left").select(
        "user_id", "video_id", "call_id", "is_dislike", "video_total"
    )


@resumable
def add_likes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply all like calls to an empty likes table and return each call with its response."""
    store = TableStore(spark, out_dir)
    calls, users, videos = (
        read_table(spark, data_dir, t) for t in (LIKE_CALLS, USERS, VIDEOS)
    )
    apply_like_calls(store, "add-likes", calls, users, videos)
    return build_responses(rules.read_with_quarantine(store, VIDEO_LIKES))
