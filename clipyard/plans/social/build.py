"""End-to-end build of the social network tables: members, friendships, messages, media, likes."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from clipyard.clock import SNAPSHOT_TIME, moment
from clipyard.functions.dates import completed_years
from clipyard.functions.logic import is_true
from clipyard.operators.lookups import attach_counts, count_tables_by_key, count_by_key
from clipyard.operators.skew import (
    hint_sort_merge,
    hint_sort_merge_if_large,
    splittable_join,
)
from clipyard.plans.likes.intake import VIDEO_LIKES, apply_like_calls
from clipyard.plans.likes.reports import count_likes_per_gender
from clipyard.plans.relations import friend_lists, is_like
from clipyard.plans.social.messages import (
    count_messages_per_sender,
    most_active_senders,
)
from clipyard.plans.video.load import load_tables
from clipyard.schema.spec import Table
from clipyard.schema.tables import (
    CHANNELS,
    FRIEND_REQUESTS,
    LIKE_CALLS,
    LOADED_VIDEOS,
    MESSAGES,
    USER_DATA,
    USERS,
    VIDEOS,
)
from clipyard.sources.catalog import publish_tables
from clipyard.sources.raw import read_table
from clipyard.sources.runs import resumable
from clipyard.sources.store import Step, TableStore

FRIENDS = "friends"
MEDIA = "media"
LIKES = "likes"
TOP_CORRESPONDENTS = "top_correspondents"
MEMBERS = "members"
LIKES_UNDER_TEN = "likes_received_under_ten"
LIKES_BY_GENDER = "likes_by_gender"


def _with_foreign_keys_only(table: Table) -> Table:
    """Return the table spec with non-null foreign keys as its only constraints."""
    fields = (
        replace(f, required=bool(f.references), unique=False) for f in table.fields
    )
    return replace(table, fields=tuple(fields), primary_key=())


_SOURCE_TABLES = [
    _with_foreign_keys_only(table)
    for table in (USERS, USER_DATA, FRIEND_REQUESTS, MESSAGES, CHANNELS, LOADED_VIDEOS)
]


def _write_relationships(store: TableStore) -> None:
    """Write the friends, media (video ownership) and likes tables."""
    owners = store.read(CHANNELS.name).selectExpr("id AS channel_id", "user_id")
    media = splittable_join(
        store.read(VIDEOS.name), hint_sort_merge_if_large(owners), "channel_id"
    )
    relationships = {
        FRIENDS: friend_lists(store.read(FRIEND_REQUESTS.name)),
        MEDIA: media.select("id", "user_id", "video_name", "created_at"),
        LIKES: store.read(VIDEO_LIKES)
        .filter(is_like())
        .selectExpr(
            "call_id AS id",
            "user_id",
            "video_id AS media_id",
            "called_at AS created_at",
        ),
    }
    store.save("relate", relationships)


def _build_members(step: Step, is_under_ten: Column) -> DataFrame:
    """Build one row per user, pre-aggregating likes so popular videos do not skew the join.

    Both sides of each join scale with the number of users or videos, so neither is broadcast.
    """
    profiles = step.read(USER_DATA.name).select("user_id", "gender", "birthday")
    top_senders = step.read(TOP_CORRESPONDENTS).withColumnRenamed(
        "friend_id", "top_friend_id"
    )
    user_counts = count_tables_by_key(
        "user_id", n_friends=step.read(FRIENDS), n_likes_given=step.read(LIKES)
    )
    likes_received = (
        count_by_key(step.read(LIKES), "media_id", "n_likes")
        .join(
            hint_sort_merge(step.read(MEDIA).selectExpr("id AS media_id", "user_id")),
            "media_id",
        )
        .groupBy("user_id")
        .agg(F.sum("n_likes").alias("n_likes_received"))
    )
    members = step.read(USERS.name).selectExpr("id AS user_id")
    for details in (profiles, top_senders):
        members = members.join(hint_sort_merge(details), "user_id", "left")
    for counts in (user_counts, likes_received):
        members = attach_counts(members, "user_id", hint_sort_merge(counts))
    return members.select(
        "user_id",
        "gender",
        is_true(is_under_ten).alias("under_ten"),
        "n_friends",
        "top_friend_id",
        zeroifnull("n_messages").alias("n_messages"),
        "n_likes_given",
        "n_likes_received",
    )


def _write_reports(step: Step, as_of: datetime) -> None:
    counts = count_messages_per_sender(step.read(MESSAGES.name))
    # Friend pairs are unique, so an inner join adds no duplicates. Unlike a semi join, it is never
    # pushed below the aggregation.
    from_friends = counts.join(
        hint_sort_merge(step.read(FRIENDS)), ["user_id", "friend_id"]
    )
    step.replace(TOP_CORRESPONDENTS, most_active_senders(from_friends))
    is_under_ten = completed_years(col("birthday"), moment(as_of)) < 10
    members_under_ten = step.replace(
        MEMBERS, _build_members(step, is_under_ten)
    ).filter("under_ten")
    total_likes = zeroifnull(F.sum("n_likes_received"))
    step.replace(LIKES_UNDER_TEN, members_under_ten.agg(total_likes.alias("n_likes")))
    profiles = hint_sort_merge(step.read(USER_DATA.name))
    step.replace(LIKES_BY_GENDER, count_likes_per_gender(step.read(LIKES), profiles))


@resumable
def social_network_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = SNAPSHOT_TIME,
    namespace: str = "social_network",
) -> DataFrame:
    """Load the social network tables, apply like calls, write reports and publish the results.

    Rows with a null or orphaned foreign key are quarantined. Returns one row per user with their
    friend count, the friend who sent them the most messages, and their likes given and received.
    """
    store = TableStore(spark, out_dir)
    load_tables(store, data_dir, _SOURCE_TABLES)
    calls = read_table(spark, data_dir, LIKE_CALLS)
    apply_like_calls(
        store, "add-likes", calls, store.read(USERS.name), store.read(VIDEOS.name)
    )
    _write_relationships(store)
    if not store.has_run("report"):
        with store.step("report") as step:
            _write_reports(step, as_of)
    derived = [
        FRIENDS,
        MEDIA,
        LIKES,
        TOP_CORRESPONDENTS,
        MEMBERS,
        LIKES_UNDER_TEN,
        LIKES_BY_GENDER,
    ]
    publish_tables(
        store, namespace, [*(table.name for table in _SOURCE_TABLES), *derived]
    )
    return store.read(MEMBERS)
