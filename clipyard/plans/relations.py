"""Shared definitions of reactions, subscriptions and friendships, used by all jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by

from clipyard.functions.logic import all_not_null
from clipyard.operators.graphs import to_directed_edges, undirected_edges
from clipyard.operators.lookups import filter_matched


def first_calls(calls: DataFrame) -> DataFrame:
    """Deduplicate calls into reactions, keeping the lowest ``call_id`` per non-null user and video.

    Uses an aggregation instead of a window, so duplicates are combined before the shuffle.
    """
    return (
        calls.filter(all_not_null("user_id", "video_id"))
        .groupBy("user_id", "video_id")
        .agg(
            F.min("call_id").alias("call_id"),
            min_by("called_at", "call_id").alias("called_at"),
            min_by("is_dislike", "call_id").alias("is_dislike"),
        )
    )


def known_user_reactions(calls: DataFrame, users: DataFrame) -> DataFrame:
    """Return the reactions of existing users. Videos are cheaper to validate after aggregation."""
    return filter_matched(first_calls(calls), "user_id", users)


def is_like() -> Column:
    """Return whether a reaction is a like. A null flag is neither a like nor a dislike."""
    return ~col("is_dislike")


def active_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Return each active ``user_id`` and ``channel_id`` pair, with its earliest start as ``since``.

    Relies only on ``is_unsubbed``, because ``unsubbed_at`` is also set on active rows.
    """
    return (
        subscriptions.filter(
            all_not_null("user_id", "channel_id") & ~col("is_unsubbed")
        )
        .groupBy("user_id", "channel_id")
        .agg(F.min("created_at").alias("since"))
    )


def friendships(requests: DataFrame) -> DataFrame:
    """Return approved requests as undirected edges ``a < b``. No other status revokes approval."""
    approved = requests.filter(col("status") == "approved")
    return undirected_edges(approved, "initiator_user_id", "target_user_id")


def friend_lists(requests: DataFrame) -> DataFrame:
    """Return ``user_id`` and ``friend_id`` pairs, with one row per friendship in each direction."""
    return to_directed_edges(friendships(requests)).toDF("user_id", "friend_id")
