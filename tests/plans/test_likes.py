from collections import Counter
from datetime import date, datetime

import pytest

from clipyard.operators.batches import split_by_range
from clipyard.plans import likes
from clipyard.plans.index import expected_sql
from clipyard.plans.likes.comments import apply_comment_calls
from clipyard.plans.likes.counters import COUNTER_CUTOFF, update_video_counters
from clipyard.plans.likes.intake import (
    apply_like_calls,
    like_counters,
    read_likes_with_totals,
)
from clipyard.plans.relations import known_user_reactions
from clipyard.schema.tables import (
    COMMENT_LIKE_CALLS,
    LIKE_CALLS,
    USERS,
    VIDEO_COMMENTS,
    VIDEOS,
)
from clipyard.session import temporary_settings
from clipyard.sources.raw import read_table
from clipyard.sources.store import TableStore
from tests.support import (
    connect_duckdb,
    sort_rows,
    make_records,
    collect_sorted,
    get_file_scans,
    stopping_at,
    watching_actions,
)


def test_like_reports_match_expected_counts(spark, make_data):
    """User n owns video n. User 3 is under ten and gets a like from all three users."""
    pairs = [(1, 2), (1, 3), (2, 1), (2, 3), (3, 1), (3, 2), (3, 3)]
    data_dir = make_data(
        user_data=make_records(
            "user_id gender birthday",
            (1, "m", date(1990, 12, 17)),
            (2, "m", date(1995, 12, 17)),
            (3, "f", date(2017, 12, 17)),
        ),
        channels=[{"id": n, "user_id": n} for n in (1, 2, 3)],
        videos=[{"id": n, "channel_id": n} for n in (1, 2, 3)],
        like_calls=make_records(
            "call_id user_id video_id is_dislike",
            *((n, *p, False) for n, p in enumerate(pairs)),
        ),
    )
    assert collect_sorted(likes.likes_by_gender(spark, data_dir)) == [
        ("f", 3, False),
        ("m", 4, True),
    ]
    assert collect_sorted(likes.likes_received_under_ten(spark, data_dir)) == [(3,)]
    assert collect_sorted(
        likes.likes_received_under_ten(spark, data_dir, datetime(2027, 12, 17))
    ) == [(0,)]


def test_incremental_batches_match_single_run_after_failure_and_replay(
    spark, odd_dir, store
):
    calls_df, users_df, videos_df = (
        read_table(spark, odd_dir, t) for t in (LIKE_CALLS, USERS, VIDEOS)
    )
    first_df, second_df = split_by_range(calls_df, "call_id", 2)
    apply_like_calls(store, "first", first_df, users_df, videos_df)
    with stopping_at("like_counters"):
        apply_like_calls(store, "second", second_df, users_df, videos_df)

    store = TableStore(spark, store.root)
    stored_counts = Counter(
        video_id
        for (video_id,) in collect_sorted(store.read("video_likes"), "video_id")
    )
    assert dict(collect_sorted(like_counters(store))) == stored_counts

    for name, batch_df in (
        ("first", first_df),
        ("second", second_df),
        ("all-again", calls_df),
    ):
        apply_like_calls(store, name, batch_df, users_df, videos_df)
    responses = connect_duckdb(odd_dir).sql(expected_sql(likes.add_likes)).fetchall()
    accepted = [
        (user_id, video_id, call_id, is_dislike)
        for call_id, user_id, video_id, is_dislike, response in responses
        if response == "ok"
    ]
    totals = Counter(row[1] for row in accepted)
    assert collect_sorted(read_likes_with_totals(store)) == sort_rows(
        (*row, totals[row[1]]) for row in accepted
    )


def test_video_counter_updates_are_idempotent(spark, odd_dir, out_dir):
    calls_df, users_df, videos_df = (
        read_table(spark, odd_dir, t) for t in (LIKE_CALLS, USERS, VIDEOS)
    )
    likes.add_likes_counters(spark, odd_dir, out_dir)
    store = TableStore(spark, out_dir)
    first_run_df = store.read("videos")
    updated_cols = ("likes_count", "updated_at")
    assert first_run_df.columns == videos_df.columns
    assert collect_sorted(first_run_df.drop(*updated_cols)) == collect_sorted(
        videos_df.drop(*updated_cols)
    )

    reactions_df = known_user_reactions(calls_df, users_df)
    update_video_counters(
        store, "again", reactions_df, videos_df, COUNTER_CUTOFF, datetime(2020, 1, 1)
    )
    assert collect_sorted(store.read("videos")) == collect_sorted(first_run_df)


def test_keeps_first_reaction_per_user_and_comment(spark, make_data, out_dir):
    calls = {
        (1, 1, 5, True): "duplicate",
        (2, 2, 5, None): None,
        (3, 2, 5, False): "duplicate",
        (4, None, 9, False): "not_null",
        (5, 9, 9, False): "unknown_user",
        (6, 1, 9, False): "unknown_comment",
    }
    existing_likes = [(None, 5, True), (1, 5, False), (1, 5, False)]
    data_dir = make_data(
        users=make_records("id", (1,), (2,)),
        video_comments=[{"id": 5}],
        comment_likes=make_records("user_id comment_id is_dislike", *existing_likes),
        comment_like_calls=make_records(
            "call_id user_id comment_id is_dislike", *calls, *calls
        ),
    )
    with stopping_at("comment_likes", skip=1):
        likes.add_comment_likes(spark, data_dir, out_dir)
    assert collect_sorted(likes.add_comment_likes(spark, data_dir, out_dir)) == [
        (*call, f"Error occured. Code: 23000. Text: {reason}" if reason else "ok")
        for call, reason in calls.items()
    ]
    store = TableStore(spark, out_dir)
    replay_dfs = (
        read_table(spark, data_dir, t)
        for t in (COMMENT_LIKE_CALLS, USERS, VIDEO_COMMENTS)
    )
    apply_comment_calls(store, "again", *replay_dfs)
    assert collect_sorted(store.read("comment_likes")) == [
        *existing_likes,
        (2, 5, None),
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_duplicate_parent_ids_do_not_duplicate_likes(
    spark, frame, store, broadcast_limit
):
    calls_df = frame(LIKE_CALLS.schema, (1, None, 1, 1, False), (2, None, 2, 1, False))
    parents_df = frame("id bigint", (1,), (1,), (None,))
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        apply_like_calls(store, "batch", calls_df, parents_df, parents_df)
    assert collect_sorted(read_likes_with_totals(store)) == [(1, 1, 1, False, 1)]
    assert collect_sorted(store.read("video_likes_quarantine"), "error_message") == [
        ("unknown_user",)
    ]


def test_batch_scans_only_matching_like_buckets_without_shuffle(spark, store):
    def apply_batch(name, start, stop):
        """Apply a batch and return (file count, is_shuffled) for each scan of the stored keys."""
        calls_df = spark.range(start, stop).selectExpr(
            *("id AS call_id", "timestamp_ntz '2019-01-01' AS called_at"),
            *("id AS user_id", "id % 2 AS video_id", "false AS is_dislike"),
        )
        scans = []
        with watching_actions(lambda df: scans.extend(get_file_scans(df))):
            apply_like_calls(store, name, calls_df, spark.range(9000), spark.range(2))
        scan_stats = [
            (paths[0], len(paths), is_shuffled) for paths, is_shuffled in scans if paths
        ]
        assert not [
            p for p, *_ in scan_stats if "/video_likes/" in p and f"/{name}/" not in p
        ]
        return [scan[1:] for scan in scan_stats if "/video_likes_by_" in scan[0]]

    apply_batch("load", 0, 5000)
    assert apply_batch("one-call", 17, 18) == [(1, False)]
    assert apply_batch("many-calls", 4000, 9000) == [(8, False)]
    assert collect_sorted(like_counters(store)) == [(0, 4500), (1, 4500)]
