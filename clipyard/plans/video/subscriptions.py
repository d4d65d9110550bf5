"""Subscription jobs. The raw table has one row for each time a user subscribed."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from clipyard.clock import SNAPSHOT_TIME, moment
from clipyard.functions.dates import completed_years, month_start
from clipyard.functions.logic import all_not_null
from clipyard.operators import rules
from clipyard.operators.batches import split_by_range
from clipyard.operators.similarity import find_similar_sets
from clipyard.operators.skew import splittable_join
from clipyard.plans.relations import active_subscriptions
from clipyard.schema.tables import CHANNEL_SUBSCRIPTIONS, USER_DATA
from clipyard.session import run_actions_concurrently
from clipyard.sources.raw import read_table
from clipyard.sources.runs import resumable
from clipyard.sources.store import TableStore, quarantine_table_name

CURRENT_SUBSCRIPTIONS = "current_subscriptions"


def _get_latest_records(subscriptions: DataFrame) -> DataFrame:
    # Structs compare field by field with nulls first, which matches the merge precedence.
    latest = F.max(struct("created_at", "is_unsubbed", "unsubbed_at"))
    return (
        subscriptions.groupBy("user_id", "channel_id")
        .agg(latest.alias("latest"))
        .select("user_id", "channel_id", "latest.*")
    )


def merge_subscriptions(store: TableStore, step_name: str, batch_df: DataFrame) -> None:
    """Upsert raw rows into the current subscriptions, quarantining rows with a null key.

    The row with the latest ``created_at`` is kept. Ties prefer unsubscribed rows over active ones,
    then the latest ``unsubbed_at``. Batches can therefore arrive in any order, and late-arriving
    data never overwrites a newer record.
    """
    if store.has_run(step_name):
        return
    key_rule = rules.not_null(*CHANNEL_SUBSCRIPTIONS.primary_key)
    rejected_df = rules.reject_where(batch_df.filter(key_rule.broken), key_rule)
    with store.step(step_name) as step:
        run_actions_concurrently(
            store.spark,
            lambda: step.merge(
                CURRENT_SUBSCRIPTIONS,
                batch_df.filter(~key_rule.broken),
                _get_latest_records,
            ),
            lambda: step.append(
                quarantine_table_name(CURRENT_SUBSCRIPTIONS), rejected_df
            ),
        )


def read_current_subscriptions(store: TableStore) -> DataFrame:
    """Return the latest merged record for each user and channel."""
    return store.read(CURRENT_SUBSCRIPTIONS, _get_latest_records)


@resumable
def subscriptions_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge the raw subscription rows into a table with one current row per user and channel."""
    store = TableStore(spark, out_dir)
    subscriptions = read_table(spark, data_dir, CHANNEL_SUBSCRIPTIONS)
    batch_dfs = split_by_range(subscriptions, "created_at", batches)
    for batch_number, batch_df in enumerate(batch_dfs, start=1):
        merge_subscriptions(
            store, f"subscriptions-{batch_number}-of-{batches}", batch_df
        )
    return read_current_subscriptions(store)


def channel_subscriber_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's monthly subscription gains, losses and running total.

    An unsubscribe is counted at ``unsubbed_at``, falling back to ``created_at`` if ``unsubbed_at``
    is null or precedes it.
    """

    def build_event(event_time: Column, is_gain: bool) -> Column:
        return struct(
            month_start(event_time).alias("month_start"), lit(is_gain).alias("is_gain")
        )

    ended_at = when(col("is_unsubbed"), greatest("created_at", "unsubbed_at"))
    events = array(
        build_event(col("created_at"), is_gain=True),
        build_event(ended_at, is_gain=False),
    )
    cumulative_window = Window.partitionBy("channel_id").orderBy("month_start")
    return (
        read_table(spark, data_dir, CHANNEL_SUBSCRIPTIONS)
        .filter(all_not_null("user_id", "channel_id", "created_at"))
        .distinct()
        .select("channel_id", inline(events))
        .filter(all_not_null("month_start"))
        .groupBy("channel_id", "month_start")
        .agg(
            count_if("is_gain").alias("n_gained"),
            count_if(~col("is_gain")).alias("n_lost"),
        )
        .withColumn(
            "n_held", F.sum(col("n_gained") - col("n_lost")).over(cumulative_window)
        )
    )


def channel_audience_profile(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Break down each channel's active subscribers by gender and age decade.

    The decade is null for a missing or future birthday. Both are null for users with no profile.
    """
    birthday, now = col("birthday"), moment(as_of)
    age = when(birthday <= now.cast("date"), completed_years(birthday, now))
    profiles = read_table(spark, data_dir, USER_DATA).select(
        "user_id", "gender", (age - age % 10).alias("age_decade")
    )
    subscribers = active_subscriptions(
        read_table(spark, data_dir, CHANNEL_SUBSCRIPTIONS)
    )
    total_subscribers = F.sum("n_subscribers").over(Window.partitionBy("channel_id"))
    return (
        splittable_join(subscribers, profiles, "user_id", "left")
        .groupBy("channel_id", "gender", "age_decade")
        .agg(count("*").alias("n_subscribers"))
        .withColumn("audience_share", col("n_subscribers") / total_subscribers)
    )


def approx_similar_channels(
    spark: SparkSession,
    data_dir: str,
    min_similarity: float = 0.2,
    min_subscribers: int = 5,
) -> DataFrame:
    """Find pairs of similar channels by the Jaccard similarity of their subscriber sets.

    Results are exact, with no false negatives. At such a low threshold, locality-sensitive hashing
    would put most of a very active subscriber's channels into one bucket, whereas prefix filtering
    keeps that subscriber out of the join.
    """
    subscribers = active_subscriptions(
        read_table(spark, data_dir, CHANNEL_SUBSCRIPTIONS)
    )
    memberships = subscribers.select("channel_id", "user_id").toDF("set_id", "member")
    pairs = find_similar_sets(memberships, min_similarity, min_subscribers)
    return pairs.toDF("channel_id", "other_channel_id", "similarity")
