"""Test jobs on a small, uniform dataset whose expected results can be calculated by hand.

There are 10 users and 50 videos. User u owns channel u and subscribes to it and the next channel.
The last digit of a video's ID determines its channel and category. The channel owner likes the
video, comments on it and likes that comment. All users, emails and password hashes are synthetic.
"""

from datetime import datetime

import pytest

from clipyard.clock import SNAPSHOT_TIME
from clipyard.errors import ConstraintError
from clipyard.operators import skew
from clipyard.plans import people, video
from clipyard.plans.index import expected_sql
from clipyard.plans.video.rekey import rekey_content
from clipyard.schema.tables import VIDEO_COMMENTS
from clipyard.sources.store import TableStore
from tests.support import (
    assert_matches_sql,
    read_parquet_bytes,
    make_records,
    collect_sorted,
    stopping_at,
)


def _make_uniform_site_tables():
    user_ids = range(1, 11)
    owner_by_video = {n: (n - 1) % 10 + 1 for n in range(1, 51)}
    user_defaults = {"password_hash": "made-up", "username": "someone"}
    video_defaults = {
        "video_name": "clip",
        "uniq_id": "token",
        "viewcount": 1,
        "video_length": 1,
    }
    return {
        "users": [
            {**user_defaults, "id": u, "email": f"{u}@x.example", "is_deleted": u == 1}
            for u in user_ids
        ],
        "user_data": [
            {"user_id": u, "gender": "m" if u <= 4 else "f"} for u in user_ids
        ],
        "categories": [{"id": u} for u in user_ids],
        "channels": [
            {"id": u, "user_id": u, "channel_name": f"channel {u}"} for u in user_ids
        ],
        "videos": [
            dict(
                video_defaults,
                id=n,
                channel_id=u,
                category_ids=[u],
                created_at=datetime(1960 + n, 1, 1),
            )
            for n, u in owner_by_video.items()
        ],
        "like_calls": [
            {"call_id": n, "user_id": u, "video_id": n}
            for n, u in owner_by_video.items()
        ],
        "video_comments": [
            {"id": n, "user_id": u, "video_id": n} for n, u in owner_by_video.items()
        ],
        "comment_likes": [
            {"user_id": u, "comment_id": n} for n, u in owner_by_video.items()
        ],
        "channel_subscriptions": [
            {"user_id": u, "channel_id": channel_id, "is_unsubbed": False}
            for u in user_ids
            for channel_id in (u, u % 10 + 1)
        ],
    }


@pytest.fixture
def site(make_data):
    return make_data(**_make_uniform_site_tables())


def test_subscription_feed_for_single_user(spark, site):
    feed_rows = collect_sorted(
        video.subscription_feed(spark, site, user_id=1), "position", "video_id"
    )
    assert feed_rows == list(enumerate([42, 41, 32, 31, 22, 21, 12, 11, 2, 1], start=1))


@pytest.mark.parametrize("length", [None, 4])
def test_feeds_are_unchanged_when_skewed_channel_and_user_keys_are_split(
    spark, odd_dir, monkeypatch, length
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20)
    sql = f"FROM ({expected_sql(video.subscription_feed)}) WHERE position <= {length or 10**9}"
    assert_matches_sql(
        video.subscription_feed(spark, odd_dir, length=length), sql, odd_dir
    )


def test_video_stats_filters_by_id_and_optionally_includes_uncommented(
    spark, make_data
):
    tables = _make_uniform_site_tables()
    data = make_data(
        videos=tables["videos"][:2], video_comments=tables["video_comments"][:1]
    )
    assert collect_sorted(video.video_stats(spark, data)) == [(1, "clip", 1, None, 1)]
    assert collect_sorted(video.video_stats(spark, data, video_id=2)) == []
    stats_df = video.video_stats(spark, data, video_id=2, include_uncommented=True)
    assert collect_sorted(stats_df) == [(2, "clip", 1, None, 0)]


def test_user_delete_cascades_to_dependent_rows(spark, site):
    assert dict(
        collect_sorted(
            people.users_cascade_delete(spark, site), "table_name", "n_deleted"
        )
    ) == {
        "users": 1,
        "user_data": 1,
        "channels": 1,
        "channel_subscriptions": 3,
        "videos": 5,
        "like_calls": 5,
        "video_comments": 5,
        "comment_likes": 5,
        "video_categories_relations": 5,
    }


def test_interrupted_load_resumes_and_records_rejection_reasons(
    spark, make_data, out_dir
):
    tables = _make_uniform_site_tables()
    tables["users"][9]["email"] = "1@X.example"
    tables["videos"][0].update(metadata="{", viewcount=-5)
    tables["videos"][1].update(uniq_id=None, metadata="{")
    tables["comment_likes"].append(tables["comment_likes"][0])
    data = make_data(**tables)
    with stopping_at("video_comments"):
        video.video_db_load(spark, data, out_dir)
    video.video_db_load(spark, data, out_dir)

    store = TableStore(spark, out_dir)

    def count_rejections_by_reason(table):
        return dict(
            store.read(f"{table}_quarantine").groupBy("error_message").count().collect()
        )

    assert count_rejections_by_reason("users") == {"duplicate_email": 1}
    assert count_rejections_by_reason("videos") == {"not_null": 1, "unknown_channel": 5}
    assert count_rejections_by_reason("comment_likes") == {
        "unknown_user": 5,
        "unknown_comment": 1,
        "duplicate": 1,
    }
    assert collect_sorted(store.read("value_warnings")) == [
        ("videos", 1, "metadata", "malformed_json", 1),
        ("videos", 1, "viewcount", "out_of_range", -5),
    ]
    assert spark.table("video_db.video_categories_relations").count() == 44


def test_resumed_site_build_applies_changes_exactly_once(spark, site, out_dir):
    for table in ("like_counters", "video_report"):
        with stopping_at(table):
            video.video_site_build(spark, site, out_dir)
    report_df = video.video_site_build(spark, site, out_dir)

    assert collect_sorted(report_df, "likes_count", "comment_count") == [(1, 1)] * 50
    assert collect_sorted(spark.table("video_site.gender_aggregate_info")) == [
        ("f", 6),
        ("m", 4),
    ]
    assert (
        collect_sorted(spark.table("video_site.full_user_info"), "fullname")
        == [('"someone"',)] * 10
    )
    assert spark.table("video_site.subscription_feed").count() == 100
    assert spark.table("video_site.video_likes").count() == 50


def test_subtree_delete_does_not_orphan_comments(spark, odd_dir, out_dir):
    deleted_ids = {
        row.id
        for row in video.comments_delete_subtrees(spark, odd_dir, out_dir).collect()
    }
    remaining_df = TableStore(spark, out_dir).read("video_comments")
    assert remaining_df.columns == VIDEO_COMMENTS.columns
    edges = collect_sorted(remaining_df, "id", "parent_comment")
    assert len(edges) + len(deleted_ids) == 160
    assert deleted_ids.isdisjoint(comment_id for edge in edges for comment_id in edge)


@pytest.mark.parametrize(("follow_replies", "parent"), [(False, 1), (True, 2)])
def test_rekey_content_cascades_to_foreign_keys(
    spark, make_data, frame, out_dir, follow_replies, parent
):
    data = make_data(
        channels=make_records("id channel_name", (1, "a"), (3, "still")),
        videos=make_records(
            "id video_name channel_id category_ids", (1, "b", 1, [1, 1, 2])
        ),
        video_comments=make_records(
            "id video_id parent_comment", (1, 1, None), (2, 9, 1)
        ),
        categories=make_records("id category_name", (1, "c")),
        channel_subscriptions=make_records("channel_id", (1,), (1,), (None,)),
        like_calls=make_records("call_id video_id", (1, 1), (2, 9)),
        comment_likes=make_records("comment_id", (2,)),
    )
    key_maps = {
        name: frame("old_id bigint, new_id bigint", *pairs)
        for name, *pairs in [
            ("channels", (1, 10), (3, 3)),
            ("videos", (1, 20), (9, 21)),
            ("video_comments", (1, 2), (2, 1)),
            ("categories", (1, 30)),
        ]
    }
    report_df = rekey_content(
        spark, data, key_maps, out_dir, follow_replies=follow_replies
    )
    assert collect_sorted(report_df) == [
        ("categories", 30, "c", None, 2, 0),
        ("channels", 3, "still", None, 0, 0),
        ("channels", 10, "a", None, 0, 2),
        ("video_comments", 1, None, 9, 0, 1),
        ("video_comments", 2, None, 20, 0, 0),
        ("videos", 20, "b", 10, 3, 1),
    ]
    store = TableStore(spark, out_dir)
    assert collect_sorted(store.read("channels"), "id", "updated_at") == [
        (3, None),
        (10, SNAPSHOT_TIME),
    ]
    assert collect_sorted(store.read("video_comments"), "id", "parent_comment") == [
        (1, parent),
        (2, None),
    ]


def test_rekey_content_writes_nothing_on_video_id_conflict(spark, site, frame, out_dir):
    valid_map_df, conflicting_map_df = (
        frame("old_id bigint, new_id bigint", (1, new_id)) for new_id in (99, 2)
    )
    with pytest.raises(ConstraintError, match="Two rows would get id 2"):
        rekey_content(
            spark,
            site,
            {"channels": valid_map_df, "videos": conflicting_map_df},
            out_dir,
        )
    assert read_parquet_bytes(out_dir) == {}
