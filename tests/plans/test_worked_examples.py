"""Test jobs on a small, dirty dataset against results calculated by hand, independently of SQL.

Users 1 to 3 exist and user 9 does not. All names, emails and password hashes are synthetic.
"""

from datetime import date, datetime
from itertools import permutations

import numpy as np
import pytest

from clipyard.clock import SNAPSHOT_TIME
from clipyard.plans import social, video
from clipyard.plans.index import batch_jobs
from clipyard.plans.video.subscriptions import (
    read_current_subscriptions,
    merge_subscriptions,
)
from clipyard.schema.tables import CHANNEL_SUBSCRIPTIONS
from clipyard.sources.store import TableStore
from tests.support import (
    sort_rows,
    make_records,
    collect_sorted,
    stopping_at,
    write_tables,
)

JAN, FEB, MAR, JUL = (datetime(2019, month, 1) for month in (1, 2, 3, 7))

SUBSCRIPTIONS = [
    (1, 20, JAN, True, FEB),
    (1, 20, MAR, False, JAN),
    (1, 20, MAR, False, JAN),
    (2, 10, FEB, True, JAN),
    (2, 10, FEB, False, MAR),
    (3, 10, None, False, None),
    (9, 10, JAN, None, None),
    (None, 40, JAN, False, None),
]

SITE_TABLES = {
    "users": make_records(
        "id username email password_hash is_deleted",
        (1, "ann", "a@x.example", "made-up", False),
        (2, "NULL", None, "", True),
        (3, None, "c@x.example", None, None),
    ),
    "user_data": make_records(
        "user_id gender birthday",
        (1, "f", date(2009, 10, 2)),
        (2, "m", date(2009, 10, 1)),
        (9, "m", None),
    ),
    "channels": make_records(
        "id user_id channel_name is_deleted",
        (10, 1, "ten", False),
        (20, 2, "twenty", False),
        (30, 9, None, False),
    ),
    "videos": [
        {**video, "uniq_id": "token", "video_length": 1, "is_deleted": False}
        for video in make_records(
            "id channel_id video_name viewcount likes_count category_ids created_at",
            (100, 10, "first", 7, 2, [1, 1, 2], JAN),
            (101, 10, "second", None, None, [1, None, 8, 8], FEB),
            (102, 20, "third", -2, 5, [2], None),
        )
    ],
    "categories": make_records("id category_name", (1, "same"), (2, "same"), (3, None)),
    "like_calls": make_records(
        "call_id called_at user_id video_id is_dislike",
        (1, FEB, 1, 100, False),
        (1, FEB, 1, 100, False),
        (2, JAN, 1, 100, True),
        (3, FEB, 2, 100, True),
        (4, FEB, 2, 102, False),
        (5, FEB, 1, 102, False),
        (6, JUL, 3, 100, None),
        (7, FEB, 9, 100, False),
        (8, MAR, 1, 999, False),
        (9, FEB, None, 101, False),
        (9, FEB, None, 101, False),
    ),
    "video_comments": make_records(
        "id user_id video_id created_at is_deleted",
        (1, 1, 100, JAN, False),
        (2, 2, 100, MAR, False),
        (3, 1, 100, None, True),
        (4, 1, 100, JAN, False),
        (5, 1, 102, JAN, False),
        (6, 1, None, JAN, False),
    ),
    "comment_likes": make_records(
        "user_id comment_id is_dislike",
        (1, 1, True),
        (1, 2, True),
        (1, 2, False),
        (2, 2, None),
        (9, 4, False),
        (9, 4, False),
        (None, 3, False),
        (1, 77, False),
    ),
    "channel_subscriptions": make_records(
        " ".join(CHANNEL_SUBSCRIPTIONS.columns), *SUBSCRIPTIONS
    ),
    "friend_requests": make_records(
        "initiator_user_id target_user_id status",
        (1, 2, "approved"),
        (2, 1, "approved"),
        (2, 1, "unfriended"),
        (3, 1, "approved"),
        (2, 3, "Approved"),
        (3, 3, "approved"),
        (2, 9, "approved"),
        (None, 1, "approved"),
    ),
    "messages": make_records(
        "id from_user_id to_user_id created_at",
        (1, 3, 1, JAN),
        (2, 2, 1, None),
        (3, 1, 1, JUL),
        (4, 9, 2, JUL),
        (5, 3, 2, JAN),
    ),
    "products": make_records(
        "seq id name price category_id stock_value",
        (1, 5, "fan", " 10", 1, 9),
        (2, 5, None, None, 2, 3),
        (3, None, "lost", "1", 8, -3),
        (4, None, "loose", "1", None, None),
    ),
    "customer": make_records("c_custkey c_name", (1, "ten"), (2, None), (3, "none")),
    "orders": make_records(
        "o_orderkey o_custkey", *enumerate([1] * 10 + [2] * 11 + [9, None])
    ),
}

EXPECTED_RESULTS = {
    "user_activity": [
        (1, 3, 5, 1, 1, 3, JUL),
        (2, 2, 1, 1, 1, 2, MAR),
        (3, 1, 0, 1, 2, 0, JUL),
    ],
    "friend_pairs": [(1, 2), (2, 1), (1, 3), (3, 1), (2, 9), (9, 2)],
    "frequent_buyers": [(2, None, 11)],
    "users_with_orders": [(1, "ten"), (2, None)],
    "orders_checked_insert": [
        *((n, 1 if n < 10 else 2, True, None) for n in range(21)),
        (21, 9, False, "unknown_buyer"),
        (22, None, False, "not_null"),
    ],
    "products_with_category": [(1, "fan", " 10", "same"), (2, None, None, "same")],
    "stock_above_mean": [(1, "fan", 9, 3.0)],
    "channel_audience_profile": [
        (10, "m", 10, 1, 0.5),
        (10, None, None, 1, 0.5),
        (20, "f", 0, 1, 1.0),
    ],
    "channel_overview": [
        (10, "ten", 2, 7, 2, 4, 4, FEB),
        (20, "twenty", 1, -2, 1, 1, 2, None),
        (30, None, 0, 0, 0, 0, 0, None),
    ],
    "channel_subscriber_history": [
        (10, JAN.date(), 1, 0, 1),
        (10, FEB.date(), 2, 1, 2),
        (20, JAN.date(), 1, 0, 1),
        (20, FEB.date(), 0, 1, 0),
        (20, MAR.date(), 1, 0, 1),
    ],
    "subscriptions_merge": [
        (1, 20, MAR, False, JAN),
        (2, 10, FEB, True, JAN),
        (3, 10, None, False, None),
        (9, 10, JAN, None, None),
    ],
    "top_comments_per_video": [
        (100, 4, 1, 0, 1),
        (100, 2, 1, 1, 2),
        (100, 3, 0, 0, 3),
        (102, 5, 0, 0, 1),
    ],
    "comment_reaction_tally": [
        (1, 100, 0, 1, 1),
        (2, 100, 1, 1, 2),
        (3, 100, 0, 0, 0),
        (4, 100, 1, 0, 1),
        (5, 102, 0, 0, 0),
        (6, None, 0, 0, 0),
    ],
    "videos_by_category": [(1, "same", 2, 7), (2, "same", 2, 5), (3, None, 0, 0)],
    "visible_rows": [
        ("users", 1),
        ("channels", 10),
        ("videos", 100),
        ("videos", 101),
        ("video_comments", 1),
        ("video_comments", 4),
    ],
    "approx_frequent_videos": [(100, 6), (101, 2), (102, 2), (999, 1)],
    "daily_top_videos": [
        (FEB.date(), 102, "third", 2, 1),
        (FEB.date(), 100, "first", 1, 2),
    ],
    "likes_counter_reconcile": [(101, None, 0, None), (102, 5, 2, 3)],
    "likes_counter_repair": [
        (100, 2, None),
        (101, 0, SNAPSHOT_TIME),
        (102, 2, SNAPSHOT_TIME),
    ],
    "video_reaction_tally": [(100, 1, 1, 1), (102, 2, 0, 0)],
    "check_foreign_keys": [
        ("user_data", "user_id", 9, 1),
        ("channels", "user_id", 9, 1),
        ("videos", "category_ids", 8, 2),
        ("like_calls", "user_id", 9, 1),
        ("like_calls", "video_id", 999, 1),
        ("channel_subscriptions", "user_id", 9, 1),
        ("channel_subscriptions", "channel_id", 40, 1),
        ("comment_likes", "user_id", 9, 2),
        ("comment_likes", "comment_id", 77, 1),
        ("products", "category_id", 8, 1),
    ],
    "check_primary_keys": [
        ("like_calls", 1, 100, 3, "duplicate"),
        ("like_calls", None, 101, 2, "null_key"),
        ("comment_likes", 1, 2, 2, "duplicate"),
        ("comment_likes", 9, 4, 2, "duplicate"),
        ("comment_likes", None, 3, 1, "null_key"),
        ("channel_subscriptions", 1, 20, 3, "duplicate"),
        ("channel_subscriptions", 2, 10, 2, "duplicate"),
        ("channel_subscriptions", None, 40, 1, "null_key"),
        ("products", 5, None, 2, "duplicate"),
    ],
    "check_required_columns": [
        ("users", 2, "email"),
        ("users", 3, "username"),
        ("users", 3, "password_hash"),
        ("channels", 30, "channel_name"),
        ("videos", 101, "viewcount"),
        ("video_comments", 6, "video_id"),
        ("like_calls", 9, "user_id"),
        ("products", 4, "category_id"),
    ],
    "check_social_references": [
        ("friend_requests", "target_user_id", 9, 1),
        ("messages", "from_user_id", 9, 1),
    ],
}


@pytest.fixture(scope="module")
def site(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("site"), **SITE_TABLES)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_matches_expected_results(spark, site, name):
    assert collect_sorted(batch_jobs()[name](spark, site)) == sort_rows(
        EXPECTED_RESULTS[name]
    )


@pytest.mark.parametrize("order", list(permutations(range(3)))[1::2])
def test_subscription_merge_is_independent_of_batch_order(frame, store, order):
    for batch_index in order:
        batch_df = frame(CHANNEL_SUBSCRIPTIONS.schema, *SUBSCRIPTIONS[batch_index::3])
        merge_subscriptions(store, f"batch-{batch_index}", batch_df)
    assert (
        collect_sorted(read_current_subscriptions(store))
        == EXPECTED_RESULTS["subscriptions_merge"]
    )
    rejected_rows = collect_sorted(store.read("current_subscriptions_quarantine"))
    assert rejected_rows == [(*SUBSCRIPTIONS[-1], "23000", "not_null")]


def test_resumed_social_network_build_does_not_double_count(spark, site, out_dir):
    for table in ("like_counters", "likes_by_gender"):
        with stopping_at(table):
            social.social_network_build(spark, site, out_dir)
    assert collect_sorted(social.social_network_build(spark, site, out_dir)) == [
        (1, "f", True, 2, 2, 1, 2, 1),
        (2, "m", False, 1, None, 0, 1, 2),
        (3, None, False, 1, None, 0, 0, 0),
    ]
    assert collect_sorted(spark.table("social_network.top_correspondents")) == [
        (1, 2, 1)
    ]
    assert collect_sorted(spark.table("social_network.likes_received_under_ten")) == [
        (1,)
    ]
    likes_by_gender = collect_sorted(spark.table("social_network.likes_by_gender"))
    assert likes_by_gender == [("f", 2, True), ("m", 1, False)]
    rejected_df = TableStore(spark, out_dir).read("friend_requests_quarantine")
    assert collect_sorted(rejected_df, "error_message") == [
        ("not_null",),
        ("unknown_target_user",),
    ]
