"""Compare each streaming job with a plain Python computation over the full input.

The edge-case tables are delivered in randomly ordered batches. The job restarts for each batch
and must replay one micro-batch whose output was written but whose checkpoint commit was lost.
"""

import random
import re
import shutil
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clipyard.clock import SNAPSHOT_TIME
from clipyard.schema.tables import LIKE_CALLS, MESSAGES, PRODUCTS, VIDEOS
from clipyard.session import temporary_settings
from clipyard.sources.store import TableStore
from clipyard.streaming import likes
from clipyard.streaming.index import STREAMING_JOBS
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    sort_rows,
    plan_of,
    make_records,
    collect_sorted,
    get_file_scans,
    stopping_at,
    watching_actions,
    write_rows,
)

ROWS = generate_edge_case_tables(seed=1)
USER_IDS = {user["id"] for user in ROWS["users"]}
CHANNEL_BY_VIDEO = {video["id"]: video["channel_id"] for video in ROWS["videos"]}
CALLS = [
    call for _, call in sorted({c["call_id"]: c for c in ROWS["like_calls"]}.items())
]
KNOWN_CALLS = [
    c for c in CALLS if c["user_id"] in USER_IDS and c["video_id"] in CHANNEL_BY_VIDEO
]


class StreamingJobHarness:
    """Write input files for a streaming job and run it until all available input is processed."""

    def __init__(self, spark, name, data_dir, base_dir):
        self.spark = spark
        self.job = STREAMING_JOBS[name]
        self.data_dir = data_dir
        self.inbox = base_dir / "inbox"
        self.out_dir = str(base_dir / "out")
        self.deliveries = 0

    def deliver(self, table, rows):
        self.deliveries += 1
        write_rows(self.inbox / table.name / f"{self.deliveries}.parquet", table, rows)

    def run(self):
        self.job.watch(
            self.spark, str(self.inbox), self.data_dir, self.out_dir
        ).awaitTermination()

    def replay_odd_tables(self):
        for batch_id in (0, 1):
            for table in self.job.streamed:
                rows = random.Random(6).sample(ROWS[table.name], len(ROWS[table.name]))
                self.deliver(table, rows[batch_id::2])
            self.run()
            if batch_id == 0:
                shutil.rmtree(Path(self.out_dir) / "_checkpoint" / "commits")
        return self.output()

    def output(self):
        return self.job.read(self.spark, self.out_dir)


@pytest.fixture
def harness(spark, odd_dir, tmp_path):
    return lambda name: StreamingJobHarness(spark, name, odd_dir, tmp_path)


def test_audit_log(harness):
    expected = [
        (table, row[id_col], row[name_col], row[time_col] or SNAPSHOT_TIME)
        for table, id_col, name_col, time_col in (
            ("users", "id", "username", "created_at"),
            ("categories", "id", "category_name", "created_at"),
            ("products", "seq", "name", "received_at"),
        )
        for row in ROWS[table]
    ]
    assert collect_sorted(harness("audit_log").replay_odd_tables()) == sort_rows(
        expected
    )


def test_validate_products(harness):
    def get_expected_outcome(product):
        if product["name"] is None and product["description"] is None:
            return "rejected", "45000"
        if product["category_id"] not in {
            category["id"] for category in ROWS["categories"]
        }:
            return "rejected", "23000"
        return "accepted", None

    expected = [
        (*map(row.get, PRODUCTS.columns), *get_expected_outcome(row))
        for row in ROWS["products"]
    ]
    output_df = harness("validate_products").replay_odd_tables()
    assert collect_sorted(
        output_df, *PRODUCTS.columns, "outcome", "error_code"
    ) == sort_rows(expected)


def test_add_likes(harness):
    first_calls = {}
    for call in KNOWN_CALLS:
        first_calls.setdefault((call["user_id"], call["video_id"]), call)
    stream = harness("add_likes")
    output_df = stream.replay_odd_tables()
    assert collect_sorted(output_df) == sort_rows(
        map(call.get, output_df.columns) for call in first_calls.values()
    )
    rejected_df = likes.read_rejected_calls(stream.spark, stream.out_dir)
    assert rejected_df.filter("error_message IS NOT NULL").count() == len(CALLS) - len(
        KNOWN_CALLS
    )


def test_like_counts(harness):
    pairs = {(call["user_id"], call["video_id"]) for call in KNOWN_CALLS}
    expected = Counter(video_id for _, video_id in pairs)
    assert collect_sorted(harness("like_counts").replay_odd_tables()) == sorted(
        expected.items()
    )


def test_daily_calls(harness):
    dislike_flags = defaultdict(list)
    for call in CALLS:
        if (channel_id := CHANNEL_BY_VIDEO.get(call["video_id"])) is not None:
            dislike_flags[channel_id, call["called_at"].date()].append(
                call["is_dislike"]
            )
    expected = [
        (*key, len(flags), flags.count(True)) for key, flags in dislike_flags.items()
    ]
    assert collect_sorted(harness("daily_calls").replay_odd_tables()) == sort_rows(
        expected
    )


def test_feed_delivery(harness):
    channel_names = {
        channel["id"]: channel["channel_name"] for channel in ROWS["channels"]
    }
    expected = {
        (
            row["user_id"],
            video["id"],
            video["video_name"],
            channel_names[channel_id],
            video["created_at"],
        )
        for video in ROWS["videos"]
        if (channel_id := video["channel_id"]) in channel_names and video["created_at"]
        for row in ROWS["channel_subscriptions"]
        if row["channel_id"] == channel_id and row["user_id"] is not None
        if row["is_unsubbed"] is False
        if row["created_at"] and row["created_at"] <= video["created_at"]
    }
    assert collect_sorted(harness("feed_delivery").replay_odd_tables()) == sort_rows(
        expected
    )


def test_feed_delivery_distributes_skewed_channel_across_tasks(
    spark, make_data, tmp_path
):
    base_row = {
        "channel_id": 1,
        "is_unsubbed": False,
        "created_at": datetime(2018, 1, 1),
    }
    subscriptions = [{**base_row, "user_id": n} for n in range(4000)]
    data_dir = make_data(channels=[{"id": 1}], channel_subscriptions=subscriptions)
    stream = StreamingJobHarness(spark, "feed_delivery", data_dir, tmp_path)
    stream.deliver(VIDEOS, [{**base_row, "id": n} for n in range(500)])
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        stream.run()
    rows_per_file = [
        pq.read_metadata(path).num_rows
        for path in Path(stream.out_dir).rglob("*.parquet")
    ]
    assert sum(rows_per_file) == 4000 * 500 and max(rows_per_file) <= 0.4 * sum(
        rows_per_file
    )


def test_top_correspondent(harness):
    friendships = {
        frozenset((request["initiator_user_id"], request["target_user_id"])) - {None}
        for request in ROWS["friend_requests"]
        if request["status"] == "approved"
    }
    counts = Counter(
        (row["to_user_id"], row["from_user_id"]) for row in ROWS["messages"]
    )
    ranked = sorted(
        (-n, b, a) for (a, b), n in counts.items() if a != b and {a, b} in friendships
    )
    top_by_user = {user: (user, friend, -n) for n, friend, user in reversed(ranked)}
    stream = harness("top_correspondent")
    assert collect_sorted(stream.replay_odd_tables()) == sorted(top_by_user.values())

    friend_counts_df = TableStore(stream.spark, stream.out_dir).read("friend_counts")
    friend_pairs = {(user, friend) for _, friend, user in ranked}
    assert (
        set(collect_sorted(friend_counts_df, "user_id", "friend_id"))
        == friend_pairs
        < set(counts)
    )


def _make_calls_on_days(*user_days):
    """Build like calls for video 1 from (user ID, day offset) pairs."""
    start = datetime(2019, 3, 5)
    return make_records(
        "user_id video_id called_at",
        *((u, 1, start + timedelta(d)) for u, d in user_days),
    )


def test_bounded_counts_evict_deduplication_state_after_one_week(harness):
    stream = harness("like_counts_bounded")

    def run_and_count(*user_days):
        stream.deliver(LIKE_CALLS, _make_calls_on_days(*user_days))
        stream.run()
        n_state_rows = (
            TableStore(stream.spark, stream.out_dir).read("recent_pairs").count()
        )
        return stream.output().first().n_reactions, n_state_rows

    assert run_and_count((1, 0), (1, 0), (None, 0), (2, -20_000))[0] == 2
    assert run_and_count((1, 7), (3, 40))[0] == 3
    # A single call on day 40 cannot advance the watermark that far, so user 1 is still in state.
    assert run_and_count((3, 41)) == (3, 2)
    assert run_and_count((1, 42)) == (4, 2)
    assert run_and_count((3, 2), (4, 2))[0] == 5


def test_far_future_call_does_not_evict_bounded_count_state(harness):
    stream = harness("like_counts_bounded")
    recent, future = (1, 0), (2, 29_000)
    for calls in (
        [recent],
        [future],
        [future],
        [recent],
        [future, (1, 0.04)],
        [(1, 0.05)],
    ):
        stream.deliver(LIKE_CALLS, _make_calls_on_days(*calls))
        stream.run()
    assert collect_sorted(stream.output()) == [(1, 2)]


def test_like_counts_recover_from_write_failure_without_data_loss(harness):
    stream = harness("like_counts")
    stream.deliver(LIKE_CALLS, _make_calls_on_days((1, 0), (2, 0)))
    with stopping_at("like_counters"):
        stream.run()
    stream.deliver(LIKE_CALLS, _make_calls_on_days((1, 1), (3, 1)))
    stream.run()
    assert collect_sorted(stream.output()) == [(1, 3)]
    assert (
        stream.spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
        is None
    )


def _count_bucket_files_read(stream) -> list[int]:
    """Run a job and return the maximum number of files read per folder for each bucketed lookup."""
    scans = []

    def record_scans(df):
        if not df.isStreaming and "clipyard_buckets" in plan_of(df):
            scans.extend(get_file_scans(df))

    with watching_actions(record_scans):
        stream.run()
    lookups = [
        scan for scan in scans if scan[0] and re.search(r"_\d{5}\.c", scan[0][0])
    ]
    assert not any(is_shuffled for _, is_shuffled in lookups)
    return [
        max(Counter(Path(path).parent for path in paths).values())
        for paths, _ in lookups
    ]


def test_single_message_scans_one_bucket_of_friends_and_counts(
    spark, make_data, tmp_path
):
    requests = [(1, friend_id, "approved") for friend_id in range(2, 200)]
    data_dir = make_data(
        friend_requests=make_records(
            "initiator_user_id target_user_id status", *requests
        )
    )
    stream = StreamingJobHarness(spark, "top_correspondent", data_dir, tmp_path)
    stream.deliver(
        MESSAGES, make_records("to_user_id from_user_id", *((1, n) for n in range(300)))
    )
    assert set(_count_bucket_files_read(stream)) == {8}
    stream.deliver(MESSAGES, make_records("to_user_id from_user_id", (1, 77)))
    assert set(_count_bucket_files_read(stream)) == {1}
    assert collect_sorted(stream.output()) == [(1, 77, 2)]


def test_single_video_scans_one_follower_bucket_without_rewriting_large_folders(
    spark, make_data, tmp_path, monkeypatch
):
    monkeypatch.setattr("clipyard.sources.store.SMALL_FOLDER_BYTES", 100)
    monkeypatch.setattr("clipyard.streaming.feeds.ROWS_PER_TASK", 10)
    rows = [
        {"id": n, "user_id": n, "channel_id": min(n, 99), "created_at": SNAPSHOT_TIME}
        for n in range(150)
    ]
    subscriptions = [{**row, "is_unsubbed": False} for row in rows]
    data_dir = make_data(channels=rows, channel_subscriptions=subscriptions)
    stream = StreamingJobHarness(spark, "feed_delivery", data_dir, tmp_path)
    stream.deliver(VIDEOS, rows[:100])
    stream.run()
    folders_before = TableStore(spark, stream.out_dir).folders("delivered_videos")
    stream.deliver(VIDEOS, [{**rows[5], "id": 1000}])
    assert set(_count_bucket_files_read(stream)) == {1}
    assert (
        TableStore(spark, stream.out_dir).folders("delivered_videos")[:-1]
        == folders_before
    )
    assert stream.output().count() == 151
