"""Deduplicated running counts over a stream of like calls.

The jobs differ in how they detect duplicates. None uses a watermark, which would drop late calls,
or streaming ``dropDuplicates``, which shuffles all copies of a row to one task before dropping any.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from clipyard.clock import moment
from clipyard.functions.logic import all_not_null
from clipyard.operators.lookups import filter_matched
from clipyard.operators.skew import splittable_join
from clipyard.plans.likes.intake import (
    like_counters,
    increment_like_counters,
    count_reactions_per_video,
)
from clipyard.session import run_actions_concurrently
from clipyard.sources.raw import create_local_dataframe
from clipyard.sources.scratch import materialized_for
from clipyard.sources.store import Step, TableStore
from clipyard.streaming.sinks import apply_to_store

RECENT_PAIRS = "recent_pairs"
EVENT_CLOCK = "event_clock"
COUNTED_CALLS = "counted_calls"
DAILY_CALLS = "daily_calls"

_PAIR_KEY = ["user_id", "video_id"]


def start_like_counts(
    calls: DataFrame,
    users: DataFrame,
    videos: DataFrame,
    out_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Count the distinct known users who react to each known video. State never expires.

    A call may duplicate any earlier (user, video) pair, so the pairs are kept in Spark's state
    store, where each micro-batch looks up only its own keys.
    """

    def update_counts(step: Step, batch: DataFrame) -> None:
        # Adaptive query execution is disabled for stateful queries. Run the joins in the caller's
        # session so that it can still split partitions skewed by a hot user.
        with materialized_for(step.spark, batch) as pairs:
            increments = count_reactions_per_video(
                filter_matched(pairs, "user_id", users)
            )
            increment_like_counters(
                step, filter_matched(increments, "video_id", videos)
            )

    # In a stream, current_timestamp() is the micro-batch timestamp, even on replay. A pair is
    # therefore new if and only if its minimum and maximum seen_at are equal.
    new_pairs = (
        calls.filter(all_not_null(*_PAIR_KEY))
        .withColumn("seen_at", current_timestamp())
        .groupBy(_PAIR_KEY)
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        .filter("is_new")
        .select(_PAIR_KEY)
    )
    return apply_to_store(
        new_pairs, out_dir, update_counts, every, output_mode="update"
    )


def _advance_clock(step: Step, batch: DataFrame) -> datetime | None:
    """Update and return a conservative estimate of event time, or None if there is none yet.

    Each micro-batch contributes its median ``called_at``, and the estimate is the earlier of the
    last two distinct medians. A far-future outlier therefore cannot advance the clock, even if it
    is alone in its batch and is redelivered.
    """
    (median_time,) = batch.agg(percentile_approx("called_at", 0.5)).first()
    previous, latest = (
        step.read(EVENT_CLOCK).first() if EVENT_CLOCK in step else (None, None)
    )
    if median_time not in (None, latest):
        previous, latest = latest, median_time
        schema = "previous timestamp_ntz, latest timestamp_ntz"
        step.replace(
            EVENT_CLOCK,
            create_local_dataframe(step.spark, [(previous, latest)], schema),
        )
    return previous and min(previous, latest)


def start_bounded_like_counts(
    calls: DataFrame,
    out_dir: str,
    every: str | None = None,
    remember: timedelta = timedelta(days=7),
) -> StreamingQuery:
    """Count reactions per video, bounding state with a TTL on counted (user, video) pairs.

    A pair expires once the stream's event time (``called_at``) has advanced by more than
    ``remember`` since it was counted. Its next call then counts again. Calls are never dropped for
    being late.
    """

    def update_counts(step: Step, batch: DataFrame) -> None:
        event_time = _advance_clock(step, batch)

        def drop_expired(pairs: DataFrame) -> DataFrame:
            return (
                pairs.filter(col("counted_at") + remember >= moment(event_time))
                if event_time
                else pairs
            )

        pairs = batch.groupBy(_PAIR_KEY).agg(F.max("called_at").alias("counted_at"))
        if RECENT_PAIRS in step:
            pairs = pairs.join(step.read(RECENT_PAIRS, drop_expired), _PAIR_KEY, "anti")
        with materialized_for(step.spark, pairs) as new_pairs:
            run_actions_concurrently(
                step.spark,
                lambda: increment_like_counters(
                    step, count_reactions_per_video(new_pairs)
                ),
                lambda: step.merge(RECENT_PAIRS, new_pairs, drop_expired),
            )

    valid_calls = calls.filter(all_not_null(*_PAIR_KEY)).select(*_PAIR_KEY, "called_at")
    return apply_to_store(valid_calls, out_dir, update_counts, every)


def read_like_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the current ``n_reactions`` per ``video_id`` from either like count job."""
    return like_counters(TableStore(spark, out_dir))


def _sum_daily_calls(days: DataFrame) -> DataFrame:
    return days.groupBy("channel_id", "call_date").agg(
        F.sum("n_calls").alias("n_calls"), F.sum("n_dislikes").alias("n_dislikes")
    )


def _deduplicate_new_calls(step: Step, batch: DataFrame) -> DataFrame:
    """Deduplicate calls by ``call_id``, within the batch and against earlier batches.

    Call ids increase in arrival order, so Parquet min/max statistics let the scan skip older data.
    """
    calls = batch.dropDuplicates(["call_id"])
    if COUNTED_CALLS not in step:
        return calls
    min_id, max_id = batch.agg(F.min("call_id"), F.max("call_id")).first()
    counted_calls = step.read(COUNTED_CALLS).filter(
        col("call_id").between(min_id, max_id)
    )
    return calls.join(counted_calls, "call_id", "anti")


def start_daily_calls(
    calls: DataFrame, videos: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Count calls and dislikes per channel and event date.

    A call counts toward its event date however late it arrives. Redelivered calls are ignored.
    """
    video_channels = videos.filter(all_not_null("channel_id")).selectExpr(
        "id AS video_id", "channel_id"
    )

    def update_counts(step: Step, batch: DataFrame) -> None:
        with materialized_for(
            step.spark, _deduplicate_new_calls(step, batch)
        ) as new_calls:
            increments = splittable_join(
                new_calls, video_channels, "video_id"
            ).selectExpr(
                "channel_id",
                "call_date",
                "1L AS n_calls",
                "if(is_dislike, 1L, 0L) AS n_dislikes",
            )
            run_actions_concurrently(
                step.spark,
                lambda: step.merge(DAILY_CALLS, increments, _sum_daily_calls),
                lambda: step.merge(COUNTED_CALLS, new_calls.select("call_id")),
            )

    dated_calls = calls.selectExpr(
        "call_id", "video_id", "is_dislike", "date(called_at) AS call_date"
    )
    return apply_to_store(dated_calls, out_dir, update_counts, every)


def read_daily_calls(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the current ``n_calls`` and ``n_dislikes`` per ``channel_id`` and ``call_date``."""
    return TableStore(spark, out_dir).read(DAILY_CALLS, _sum_daily_calls)
