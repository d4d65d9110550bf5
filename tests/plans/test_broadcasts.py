"""Test broadcast behavior for tables with high row counts but small file sizes."""

from collections.abc import Iterator

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from clipyard.operators.skew import hint_sort_merge
from clipyard.operators.violations import find_missing_parents
from clipyard.plans import social
from clipyard.plans.index import expected_sql
from clipyard.plans.likes.intake import validate_calls
from clipyard.schema.tables import LIKE_CALLS, USERS, VIDEOS
from clipyard.sources.raw import read_table
from tests.support import (
    assert_matches_sql,
    plan_of,
    make_records,
    collect_sorted,
    watching_actions,
)

LARGE_ROW_COUNT = 260_000


def _broadcast_source_row_counts(df: DataFrame) -> Iterator[int]:
    """Return the row count of each table scanned under a broadcast exchange in the plan."""

    def walk_plan(node, is_broadcast: bool) -> Iterator[int]:
        node_type = node.getClass().getSimpleName()
        if is_broadcast and node_type == "FileSourceScanExec":
            paths = node.relation().location().inputFiles()
            yield sum(pq.read_metadata(path).num_rows for path in paths)
        is_broadcast = is_broadcast or node_type == "BroadcastExchangeExec"
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index), is_broadcast)

    plan = df._jdf.queryExecution().executedPlan()
    return walk_plan(
        plan.initialPlan() if "Adaptive" in plan.nodeName() else plan, False
    )


def test_social_network_build_does_not_broadcast_large_tables(spark, make_data):
    ids = range(LARGE_ROW_COUNT)
    data_dir = make_data(
        users=[{"id": n} for n in ids],
        user_data=[{"user_id": n, "gender": "fm"[n % 2]} for n in ids],
        friend_requests=[
            {"initiator_user_id": n, "target_user_id": n + 1, "status": "approved"}
            for n in ids
        ],
        messages=[{"id": n, "from_user_id": n, "to_user_id": n + 1} for n in ids],
        channels=[{"id": n, "user_id": n + 1} for n in ids],
        videos=[{"id": n, "channel_id": n} for n in ids],
        like_calls=[
            {"call_id": n, "user_id": n, "video_id": n, "is_dislike": False}
            for n in ids
        ],
    )
    row_counts = []
    with watching_actions(
        lambda df: row_counts.extend(_broadcast_source_row_counts(df))
    ):
        members_df = social.social_network_build(spark, data_dir)
    # Only orphaned foreign key values are broadcast, and each column has at most one.
    assert max(row_counts) == 1
    assert_matches_sql(members_df, expected_sql(social.social_network_build), data_dir)


def test_large_sets_of_orphaned_keys_and_duplicate_calls_are_not_broadcast(
    spark, make_data
):
    data_dir = make_data(
        users=[{"id": 0}],
        videos=[{"id": 0}],
        like_calls=[
            {"call_id": n, "user_id": n // 2, "video_id": 0}
            for n in range(2 * LARGE_ROW_COUNT)
        ],
    )
    parent_dfs = {
        table.name: read_table(spark, data_dir, table) for table in (USERS, VIDEOS)
    }
    validated_df = validate_calls(
        read_table(spark, data_dir, LIKE_CALLS), LIKE_CALLS, parent_dfs
    )
    assert max(_broadcast_source_row_counts(validated_df)) == 1
    assert collect_sorted(validated_df.groupBy("error_message").count()) == [
        (None, 1),
        ("duplicate", 1),
        ("unknown_user", 2 * LARGE_ROW_COUNT - 2),
    ]


def test_find_missing_parents_aggregates_before_sort_merge_join(spark, make_data):
    data_dir = make_data(
        users=make_records("id", (1,), (1,), (None,)),
        like_calls=make_records("user_id", (1,), (2,), (2,), (None,)),
    )
    calls_df, users_df = (
        read_table(spark, data_dir, table) for table in (LIKE_CALLS, USERS)
    )
    missing_df = find_missing_parents(calls_df, "user_id", hint_sort_merge(users_df))
    plan = plan_of(missing_df)
    assert plan.index("SortMergeJoin") < plan.index("HashAggregate")
    assert collect_sorted(missing_df) == [(2, 2)]
