from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from clipyard.clock import SNAPSHOT_TIME
from clipyard.errors import ConstraintError
from clipyard.plans import people
from clipyard.plans.people.accounts import move_users, rekey_users
from clipyard.plans.people.signups import append_users
from clipyard.schema.tables import USERS
from clipyard.sources.raw import read_table
from clipyard.sources.store import TableStore
from tests.support import read_parquet_bytes, make_records, collect_sorted, stopping_at

PAST_TIMESTAMP = datetime(2015, 1, 1)

# All users, emails and password hashes in this module are synthetic test data.
THREE_USERS = make_records(
    "id username birthday_at month_of_birth created_at is_deleted",
    (1, "john", "20.05.2017 8:10", "may", None, True),
    (2, "jack", "20.08.1995 8:10", "august", PAST_TIMESTAMP, False),
    (3, "jim", "20.10.1983 8:10", "october", None, None),
)


def test_birthday_reports_match_expected_results(spark, make_data):
    data = make_data(users=THREE_USERS)
    assert collect_sorted(people.users_born_in_months(spark, data), "username") == [
        ("jack",),
        ("john",),
    ]
    assert collect_sorted(
        people.users_born_in_months(spark, data, ["October"]), "id"
    ) == [(3,)]
    assert collect_sorted(people.average_age(spark, data)) == [(3, 1998, 61 / 3)]
    weekdays = collect_sorted(people.birthdays_by_weekday(spark, data))
    assert weekdays == [("Monday", 1), ("Sunday", 1), ("Tuesday", 1)]


@pytest.mark.parametrize(
    ("overwrite", "kept"), [(False, PAST_TIMESTAMP), (True, SNAPSHOT_TIME)]
)
def test_backfill_writes_full_table(spark, make_data, out_dir, overwrite, kept):
    data = make_data(users=THREE_USERS)
    people.users_backfill_timestamps(spark, data, out_dir, overwrite=overwrite)
    written_df = TableStore(spark, out_dir).read("users")
    timestamp_cols = ("created_at", "updated_at")
    assert collect_sorted(written_df.filter("id = 2"), *timestamp_cols) == [
        (kept, SNAPSHOT_TIME)
    ]
    assert collect_sorted(written_df.drop(*timestamp_cols)) == collect_sorted(
        read_table(spark, data, USERS).drop(*timestamp_cols)
    )


def test_birthday_migration_preserves_column_order_and_unparsed_values(
    spark, make_data, out_dir
):
    data = make_data(
        users=[THREE_USERS[0], {"id": 4, "birthday_at": "7/3/1988"}, {"id": 5}]
    )
    people.users_migrate_birthday(spark, data, out_dir)
    store = TableStore(spark, out_dir)
    written_df = spark.read.parquet(*store.folders("users"))
    assert written_df.columns == USERS.columns
    assert collect_sorted(written_df, "birthday_at") == [
        (None,),
        (None,),
        (datetime(2017, 5, 20, 8, 10),),
    ]
    assert collect_sorted(store.read("unparsed_birthdays")) == [(4, "7/3/1988")]


def test_email_normalization_is_idempotent(spark, odd_dir, make_data, out_dir):
    assert (
        not people.users_update_touch(spark, odd_dir, out_dir)
        .filter("changed")
        .isEmpty()
    )
    normalized_users = [
        row.asDict() for row in TableStore(spark, out_dir).read("users").collect()
    ]
    assert (
        people.users_update_touch(spark, make_data(users=normalized_users))
        .filter("changed")
        .isEmpty()
    )


def test_user_move_resumes_after_failure_between_writes(spark, make_data, out_dir):
    data = make_data(users=THREE_USERS)
    with stopping_at("open_accounts.users", skip=1):
        people.users_move(spark, data, out_dir)
    assert TableStore(spark, out_dir).read("closed_accounts.users").isEmpty()

    people.users_move(spark, data, out_dir)
    assert collect_sorted(spark.table("open_accounts.users")) == [
        (2, "jack"),
        (3, "jim"),
    ]
    assert collect_sorted(spark.table("closed_accounts.users")) == [(1, "john")]


def test_user_move_writes_nothing_on_id_conflict(store, frame):
    store.save(
        "open", {"here": frame("id int", (1,), (2,)), "there": frame("id int", (2,))}
    )
    files_before = read_parquet_bytes(store.root)
    with pytest.raises(ConstraintError):
        move_users(store, "move", "here", "there", store.read("here"))
    assert read_parquet_bytes(store.root) == files_before


@pytest.mark.parametrize(
    ("mode", "ids"), [("quarantine", [1, 4]), ("reject_batch", [1])]
)
def test_signups_are_validated_against_table_and_within_batch(
    spark, make_data, store, mode, ids
):
    rows = make_records(
        "id username email password_hash",
        (1, "old", "Taken@mail.example", "x"),
        (2, "n" * 201, "taken@mail.example", None),
        (3, None, "new@mail.example", "x"),
        (4, "🙂" * 200, "NEW@mail.example", "x"),
        (5, "late", "new@mail.example", "x"),
    )
    users_df = read_table(spark, make_data(users=rows), USERS)
    append_users(store, "first", users_df.filter("id = 1"))
    validation_df = append_users(store, "second", users_df.filter("id > 1"), mode)
    assert collect_sorted(validation_df) == [
        (2, "not_null,too_long,email_exists", False),
        (3, "not_null", False),
        (4, "", True) if 4 in ids else (4, "rolled_back", False),
        (5, "email_repeated", False),
    ]
    assert collect_sorted(store.read("users"), "id") == list(zip(ids))
    assert collect_sorted(store.read("users_quarantine"), "id") == sorted(
        zip({2, 3, 4, 5} - {*ids})
    )


def test_rekey_users_cascades_to_child_rows(spark, make_data, frame, out_dir):
    channels = make_records(
        "id user_id channel_name", (10, 1, "a"), (11, 1, "b"), (12, 9, "c")
    )
    data = make_data(
        users=THREE_USERS[:2], channels=channels, comment_likes=[{"user_id": 2}] * 3
    )
    key_map_df = frame("old_id bigint, new_id bigint", (1, 2), (2, 1))
    child_counts_df = rekey_users(spark, data, key_map_df, out_dir)
    assert collect_sorted(child_counts_df) == [
        (1, "jack", 0, 0, 0, 0, 0, 3),
        (2, "john", 0, 2, 0, 0, 0, 0),
    ]
    written_df = TableStore(spark, out_dir).read("channels")
    assert [row[:3] for row in collect_sorted(written_df)] == [
        (10, 2, "a"),
        (11, 2, "b"),
        (12, 9, "c"),
    ]


def test_account_merge_removes_duplicates_and_reassigns_child_rows(
    spark, make_data, out_dir
):
    users = make_records(
        "id email", (1, "A@x.example"), (2, "a@x.example"), (3, None), (4, None)
    )
    data = make_data(users=users, channels=make_records("id user_id", (10, 2), (11, 3)))
    people.merge_duplicate_accounts(spark, data, out_dir)
    store = TableStore(spark, out_dir)
    assert collect_sorted(store.read("merged_accounts")) == [(2, 1)]
    assert collect_sorted(store.read("users"), "id") == [(1,), (3,), (4,)]
    assert collect_sorted(store.read("channels"), "id", "user_id") == [(10, 1), (11, 3)]


def test_strict_channel_lookup_raises_on_multiple_matches(spark, make_data):
    data = make_data(
        users=THREE_USERS, channels=make_records("id user_id", (10, 1), (11, 1))
    )
    with pytest.raises(SparkRuntimeException, match="user_id = 1 matches 2 rows"):
        people.sole_channel_lookup(spark, data, strict=True).count()
