"""Test load shuffles when parent tables are too large to broadcast and few rows are invalid."""

import pytest

from clipyard.operators.rules import enforce_constraints
from clipyard.plans import likes, video
from clipyard.plans.index import expected_sql
from clipyard.plans.likes.intake import validate_calls
from clipyard.schema.tables import COMMENT_LIKES, LIKE_CALLS, USERS, VIDEO_COMMENTS
from clipyard.session import temporary_settings
from clipyard.sources.raw import read_table
from tests.support import assert_matches_sql, plan_of, write_tables

N_ROWS = 30_000


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    """Write tables where row n references ID n, with one orphaned ID and one duplicate row."""
    columns = ("id", "call_id", "user_id", "video_id", "comment_id")
    rows = [dict.fromkeys(columns, n) for n in range(N_ROWS + 1)]
    return write_tables(
        tmp_path_factory.mktemp("shuffles"),
        users=rows[:-1],
        video_comments=rows,
        comment_likes=[*rows, rows[0]],
        like_calls=[*rows, {**rows[0], "call_id": -1}],
    )


@pytest.mark.parametrize(
    ("table", "n_shuffles", "n_rejected"),
    [(LIKE_CALLS, 1, 2), (COMMENT_LIKES, 2, 2), (VIDEO_COMMENTS, 0, 1)],
)
def test_only_rows_with_duplicate_keys_are_shuffled(
    spark, data, table, n_shuffles, n_rejected
):
    input_df = read_table(spark, data, table)
    parent_df = read_table(spark, data, USERS)
    parents = dict.fromkeys(table.foreign_keys.values(), parent_df)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        if table == LIKE_CALLS:
            validated_df = validate_calls(input_df, table, parents)
        else:
            validated_df = enforce_constraints(input_df, table, parents)
        plan = plan_of(validated_df)
    assert "users.parquet" not in plan
    assert plan.count("Exchange hashpartitioning") == n_shuffles
    assert validated_df.filter("error_code IS NOT NULL").count() == n_rejected
    assert validated_df.count() == input_df.count()


@pytest.mark.parametrize(
    "job", [likes.add_likes, likes.add_comment_likes, video.video_db_load]
)
def test_results_are_unchanged_with_auto_broadcast_disabled(spark, odd_dir, job):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(job(spark, odd_dir), expected_sql(job), odd_dir)
