"""Track each user's most active friend from a stream of messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clipyard.plans.relations import friend_lists
from clipyard.plans.social.messages import (
    count_messages_per_sender,
    most_active_senders,
)
from clipyard.sources.buckets import materialize_bucketed
from clipyard.sources.scratch import materialized_for
from clipyard.sources.store import Step, TableStore
from clipyard.streaming.sinks import apply_to_store

FRIEND_COUNTS = "friend_counts"
TOP_CORRESPONDENTS = "top_correspondents"

_PAIR_KEY = ["user_id", "friend_id"]


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(_PAIR_KEY).agg(F.sum("n_messages").alias("n_messages"))


def start_top_correspondents(
    messages: DataFrame, requests: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Track the friend who has sent each user the most messages.

    Each micro-batch is pre-aggregated by pair to avoid skew in the join with friendships. Only
    counts between friends are stored, so state is bounded by the number of friendships. Counts
    never decrease, so a new top sender is always among the updated pairs.

    Friendships and counts are bucketed by pair because a recipient may be a hot key. A small
    micro-batch reads only the matching buckets of both tables, and a large one shuffles neither.
    """
    friends = materialize_bucketed(friend_lists(requests), _PAIR_KEY)

    def update_top_correspondents(step: Step, batch: DataFrame) -> None:
        with materialized_for(step.spark, count_messages_per_sender(batch)) as counts:
            with friends.matching(counts) as matched_friends:
                step.merge(
                    FRIEND_COUNTS,
                    counts.join(matched_friends, _PAIR_KEY),
                    _sum_counts,
                    key=_PAIR_KEY,
                )
            with step.by_key(FRIEND_COUNTS).matching(counts) as updated_counts:
                step.merge(
                    TOP_CORRESPONDENTS, _sum_counts(updated_counts), most_active_senders
                )

    message_pairs = messages.select("from_user_id", "to_user_id")
    return apply_to_store(message_pairs, out_dir, update_top_correspondents, every)


def read_top_correspondents(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the current top ``friend_id`` and that friend's ``n_messages`` for each ``user_id``."""
    return TableStore(spark, out_dir).read(TOP_CORRESPONDENTS, most_active_senders)
