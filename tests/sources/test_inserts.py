"""Tests for tables with column defaults and length constraints. All accounts are synthetic."""

from datetime import datetime, timedelta

import pytest

from clipyard.errors import ConstraintError
from clipyard.plans.people.plain_table import (
    publish_users_table,
    read_users_with_quarantine,
)
from clipyard.schema.spec import Field, Table
from clipyard.schema.tables import BIGINT, TEXT
from clipyard.sources.inserts import (
    create_strict_table,
    insert_into,
    insert_or_quarantine,
)
from clipyard.sources.scratch import materialize
from tests.support import read_parquet_bytes, collect_sorted

# This timestamp does not exist in the session time zone (DST gap).
AS_OF = datetime(2019, 3, 10, 2, 30)


@pytest.fixture
def users(spark, out_dir):
    return publish_users_table(spark, "strict", out_dir, AS_OF)


def test_sql_insert_from_another_session_applies_defaults_and_preserves_nulls(
    spark, users
):
    other_session = spark.newSession()
    other_session.sql(f"INSERT INTO {users} (id, username) VALUES (1, 'ann')")
    other_session.sql(
        f"INSERT INTO {users} (id, created_at, is_deleted) VALUES (2, NULL, NULL)"
    )
    other_session.sql(
        f"INSERT INTO {users} (id, created_at, is_deleted) VALUES (3, DEFAULT, true)"
    )
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        other_session.sql(
            f"INSERT INTO {users} (id, email) VALUES (4, 'a'), (5, repeat('é', 201))"
        )
    assert collect_sorted(
        other_session.table(users), "id", "username", "created_at", "is_deleted"
    ) == [
        (1, "ann", AS_OF, False),
        (2, None, None, None),
        (3, None, AS_OF, True),
    ]


def test_length_violation_fails_insert_without_committing_files(
    spark, frame, users, out_dir
):
    insert_into(users, frame("email string, id int", ("kept", 1)))
    files_before = read_parquet_bytes(out_dir)
    df = frame("id int, email string", *((n, "x" * n) for n in range(150, 202)))
    with pytest.raises(ConstraintError) as exc_info:
        insert_into(users, materialize(df.repartition(4)))
    assert exc_info.value.code == "22001"
    assert collect_sorted(spark.table(users), "id", "email") == [(1, "kept")]
    assert [
        path for path in read_parquet_bytes(out_dir) if "_temporary" not in path
    ] == list(files_before)


def test_truncates_excess_trailing_spaces_and_quarantines_only_invalid_rows(
    spark, frame, users
):
    at_limit = "🙂" * 200
    texts = [
        None,
        "",
        "a  ",
        at_limit,
        at_limit + " ",
        at_limit + "\t",
        at_limit + "\xa0",
        at_limit + " x",
        " " * 300,
    ]
    insert_or_quarantine(users, frame("id int, LastName string", *enumerate(texts)))
    expected = [None, "", "a  ", at_limit, at_limit, None, None, None, " " * 200]
    assert collect_sorted(
        read_users_with_quarantine(spark, users), "id", "lastname", "error_code"
    ) == [
        (n, text, "22001" if n in (5, 6, 7) else None)
        for n, text in enumerate(expected)
    ]
    assert (
        collect_sorted(spark.table(f"{users}_quarantine"), "id", "lastname")
        == [*enumerate(texts)][5:8]
    )


def test_created_at_defaults_to_insert_time_without_as_of(spark, frame, out_dir):
    users = publish_users_table(spark, "strict", out_dir)
    insert_into(users, frame("id int", (1,)))
    created_at, now = (
        spark.table(users).selectExpr("created_at", "localtimestamp()").first()
    )
    assert created_at.microsecond == 0 and abs(now - created_at) < timedelta(hours=2)


def test_create_strict_table_supports_custom_table_spec(spark, frame, out_dir):
    fields = (
        Field("id", BIGINT, default=-1),
        Field("from", TEXT, max_length=6, default="it's\\"),
    )
    create_strict_table(spark, "strict_notes", Table("notes", fields), out_dir)
    insert_or_quarantine("strict_notes", frame("id int", (1,)))
    insert_or_quarantine("strict_notes", frame("`from` string", ("me",), ("nobody!",)))
    assert collect_sorted(spark.table("strict_notes")) == [(-1, "me"), (1, "it's\\")]
