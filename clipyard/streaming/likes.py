"""Maintain the likes table from a stream of like calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clipyard.operators import rules
from clipyard.plans.likes.intake import VIDEO_LIKES
from clipyard.plans.relations import first_calls
from clipyard.schema.tables import LIKE_CALLS
from clipyard.session import run_actions_concurrently
from clipyard.sources.scratch import materialized_for
from clipyard.sources.store import Step, TableStore, quarantine_table_name
from clipyard.streaming.sinks import apply_to_store

REJECTED_CALLS = quarantine_table_name(VIDEO_LIKES)


def _validate_references(
    calls: DataFrame, users: DataFrame, videos: DataFrame
) -> DataFrame:
    """Flag invalid calls as ``not_null``, ``unknown_user`` or ``unknown_video``, in that order."""
    validated = rules.reject_where(calls, rules.not_null(*LIKE_CALLS.required_columns))
    validated = rules.reject_unknown_references(validated, "user_id", users)
    return rules.reject_unknown_references(validated, "video_id", videos)


def _deduplicate_calls(calls: DataFrame) -> DataFrame:
    return calls.distinct()


def start_likes_table(
    calls: DataFrame,
    users: DataFrame,
    videos: DataFrame,
    out_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Keep the earliest call per user and video, even when calls arrive out of order.

    Calls with a null or unknown id are quarantined with the rejection reason.
    """

    def upsert_likes(step: Step, batch: DataFrame) -> None:
        with materialized_for(
            step.spark, _validate_references(batch, users, videos)
        ) as validated:
            accepted = validated.filter(rules.is_valid()).select(LIKE_CALLS.columns)
            run_actions_concurrently(
                step.spark,
                lambda: step.merge(VIDEO_LIKES, accepted, first_calls),
                lambda: step.merge(
                    REJECTED_CALLS,
                    validated.filter(~rules.is_valid()),
                    _deduplicate_calls,
                ),
            )

    return apply_to_store(calls, out_dir, upsert_likes, every)


def read_likes_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the earliest call seen so far for each user and video."""
    likes = TableStore(spark, out_dir).read(VIDEO_LIKES, first_calls)
    return likes.select("user_id", "video_id", "call_id", "called_at", "is_dislike")


def read_rejected_calls(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the distinct calls rejected so far."""
    return TableStore(spark, out_dir).read(REJECTED_CALLS, _deduplicate_calls)
