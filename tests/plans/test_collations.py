"""Test collation-aware unique constraints on insert. All accounts are synthetic."""

import random
import unicodedata
from datetime import datetime

import pytest

from clipyard.operators.serials import insert_in_order
from clipyard.plans import video
from clipyard.plans.people.signups import COLLATED_USERS, append_users, create_accounts
from clipyard.plans.video.load import load_tables
from clipyard.schema.spec import Field, Table
from clipyard.schema.tables import BIGINT, CHANNELS, TEXT, USERS
from clipyard.session import temporary_settings
from clipyard.sources.raw import read_table
from clipyard.sources.store import TableStore
from tests.support import (
    read_parquet_bytes,
    make_records,
    collect_sorted,
    get_file_scans,
    stopping_at,
    watching_actions,
)

SIGNUP_SCHEMA = "seq bigint, email string, channel_name string, username string, password_hash string"


def make_accounts(*emails):
    rows = [(user_id, email, "name", "hash") for user_id, email in enumerate(emails, 1)]
    return make_records("id email username password_hash", *rows)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_load_rejects_accent_variants_only_with_collation(
    spark, make_data, store, broadcast_limit
):
    data_dir = make_data(
        users=make_accounts("e@x", "é@x", "E@x", "é@X", "e@x ", "e.@x")
    )
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        load_tables(store, data_dir, [COLLATED_USERS])
        load_tables(default_store := TableStore(spark), data_dir, [USERS])
    assert collect_sorted(store.read("users_quarantine"), "id") == [(2,), (3,), (4,)]
    assert collect_sorted(default_store.read("users_quarantine"), "id") == [(3,)]
    assert store.schema("users") == default_store.schema("users")


def test_video_db_load_and_append_users_respect_collation(spark, make_data, store):
    data_dir = make_data(users=make_accounts("ёж@x", "Еж@x", "zoë@x", "ZOE@x"))
    counts_df = video.video_db_load(
        spark, data_dir, namespace="collated", collation="UNICODE_CI_AI"
    )
    assert ("users", 4, 2, 2) in collect_sorted(counts_df)
    users_df = read_table(spark, data_dir, USERS)
    store.save("open", {"users": users_df.filter("id = 1")})
    result_df = append_users(
        store, "more", users_df.filter("id > 1"), table=COLLATED_USERS
    )
    assert collect_sorted(result_df.drop("accepted")) == [
        (2, "email_exists"),
        (3, ""),
        (4, "email_repeated"),
    ]


def test_small_append_scans_only_matching_email_buckets(spark, make_data, store):
    emails = [
        *(f"Ёж{number}@x" for number in range(200)),
        "new@x",
        "ёЖ7@X",
        None,
        "NEW@x",
        "еж7@x",
    ]
    users_df = read_table(spark, make_data(users=make_accounts(*emails)), USERS)
    append_users(store, "backlog", users_df.filter("id <= 200"))
    second_df = append_users(store, "second", users_df.filter("id BETWEEN 201 AND 203"))
    assert collect_sorted(second_df.drop("accepted")) == [
        (201, ""),
        (202, "email_exists"),
        (203, "not_null"),
    ]
    third_df = append_users(store, "third", users_df.filter("id = 204"))
    assert collect_sorted(third_df) == [(204, "email_exists", False)]

    scanned_paths = set()
    with watching_actions(
        lambda df: scanned_paths.update(*(paths for paths, _ in get_file_scans(df)))
    ):
        last_df = append_users(store, "last", users_df.filter("id = 205"))
    assert collect_sorted(last_df) == [(205, "", True)]
    assert not [path for path in scanned_paths if "/users/" in path]
    assert (
        len([path for path in scanned_paths if "/users_by_lowered_email/" in path]) == 1
    )


def test_create_accounts_is_idempotent_after_failure_and_replay(
    spark, make_data, frame, store
):
    existing_users = [(7, "RENE@x", True), (4, "rene@x", True), (9, None, None)]
    data_dir = make_data(
        users=make_records("id email is_deleted", *existing_users),
        channels=make_records("id channel_name", (-5, "Café")),
    )
    store.save(
        "open",
        {table.name: read_table(spark, data_dir, table) for table in (USERS, CHANNELS)},
    )
    files_before = read_parquet_bytes(store.root)
    expected = {
        (1, "rené@x", "Tea"): ("duplicate", None, 4, None),
        (2, None, "Tea"): ("not_null", None, None, None),
        (3, "rene@x ", "CAFE"): ("ok", "duplicate", 10, -5),
        (4, "", "téa"): ("ok", "ok", 11, 1),
        (5, "", "Free"): ("duplicate", None, 11, None),
        (6, "a🙂@x", "TEA"): ("ok", "duplicate", 12, 1),
        (7, "a🙃@x", None): ("ok", None, 13, None),
        (8, "Á🙃@x", "Free"): ("duplicate", None, 13, None),
        (9, "b@x", "Free"): ("ok", "ok", 14, 2),
    }
    signups_df = frame(SIGNUP_SCHEMA, *((*row, "name", "hash") for row in expected))
    create_accounts(store, "first", signups_df.filter("seq < 5"))
    with stopping_at("channels"):
        create_accounts(store, "second", signups_df.filter("seq >= 5"))
    for step_name, batch_filter in (("first", "seq < 5"), ("second", "seq >= 5")):
        create_accounts(store, step_name, signups_df.filter(batch_filter))

    assert collect_sorted(store.read("signups")) == [
        (row[0], *result) for row, result in expected.items()
    ]
    assert collect_sorted(
        store.read("channels").filter("id > 0"), "id", "user_id", "channel_name"
    ) == [
        (1, 11, "téa"),
        (2, 14, "Free"),
    ]
    assert (
        store.read("users").count() == 8
        and files_before.items() < read_parquet_bytes(store.root).items()
    )
    assert collect_sorted(store.read("users_quarantine"), "seq", "error_code") == [
        (seq, "23000") for seq in (1, 2, 5, 8)
    ]


def test_batch_insert_matches_row_by_row_insert(spark, frame, store):
    tags_table = Table("tags", (Field("id", BIGINT), Field("tag", TEXT, unique=True)))
    rng = random.Random(4)
    tags = [
        rng.choice([None, "hot", "".join(rng.choices("aAáeÉ ", k=3))])
        for _ in range(300)
    ]
    ids, expected = {}, []
    for seq, tag in enumerate(tags):
        normalized = tag and unicodedata.normalize("NFD", tag.lower()).replace("́", "")
        error = "duplicate" if normalized in ids else None
        expected.append((seq, ids.setdefault(normalized or seq, len(ids) + 1), error))

    df = frame("seq int, tag string", *enumerate(tags)).repartition(3)
    actual = []
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for step_name, batch_filter in (("first", "seq < 60"), ("second", "seq >= 60")):
            with store.step(step_name) as step:
                table, as_of = tags_table.unique_under("UNICODE_CI_AI"), datetime(
                    2020, 1, 1
                )
                result_df = insert_in_order(
                    step, table, df.filter(batch_filter), "seq", as_of
                )
            actual += collect_sorted(result_df.drop("error_code"))
    assert actual == expected and store.read("tags").count() == len(ids)
