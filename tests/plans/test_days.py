"""Test the date-partitioned messages and audit log tables. All messages are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, expr, lit

from clipyard.operators.days import PartitionChange, apply_partition_change
from clipyard.plans import shop, social
from clipyard.plans.social.retention import MESSAGE_PARTITIONING, apply_retention
from clipyard.schema.tables import MESSAGES, USERS
from clipyard.sources.days import parse_partition_date
from clipyard.sources.raw import read_table
from clipyard.sources.store import TableStore
from tests.support import (
    read_parquet_bytes,
    plan_of,
    make_records,
    collect_sorted,
    get_file_scans,
    stopping_at,
    watching_actions,
)

EXPECTED_REPORT = [
    (None, 1, 0, 0, 1, 1, False),
    (date(2019, 1, 31), 1, 1, 0, 0, 0, True),
    (date(2019, 2, 1), 2, 1, 0, 1, 1, True),
    (date(2019, 8, 31), 1, 0, 0, 1, 1, False),
    (date(2019, 9, 1), 3, 0, 1, 3, 2, True),
    (date(2019, 9, 2), 3, 0, 0, 3, 2, False),
]


@pytest.fixture
def data(make_data):
    return make_data(
        users=make_records("id is_deleted", (1, True), (2, False), (3, None)),
        messages=make_records(
            "id from_user_id body created_at",
            (1, 1, "undated", None),
            (2, 2, "old", datetime(2019, 1, 31, 23, 59, 59)),
            (3, 2, "just too old", datetime(2019, 2, 1, 11, 59, 59)),
            (4, 1, "just young enough", datetime(2019, 2, 1, 12)),
            (5, 1, "before the redaction", datetime(2019, 8, 31, 23, 59, 59)),
            (6, 1, "", datetime(2019, 9, 1)),
            (7, 2, "live sender", datetime(2019, 9, 1)),
            (8, 3, "no flag", datetime(2019, 9, 1)),
            (9, 1, None, datetime(2019, 9, 2)),
            (10, 99, "unknown sender", datetime(2019, 9, 2)),
            (11, None, "no sender", datetime(2019, 9, 2)),
        ),
    )


def get_scanned_dates(df) -> set:
    paths = [
        path for paths, _ in get_file_scans(df) for path in paths if "_date=" in path
    ]
    return {parse_partition_date(path.rpartition("/")[0]) for path in paths}


def test_only_changed_partitions_are_rewritten(spark, data, out_dir):
    with stopping_at("retention_log"):
        social.messages_day_rewrite(spark, data, out_dir)
    interrupted_store = TableStore(spark, out_dir)
    assert collect_sorted(interrupted_store.read("messages")) == collect_sorted(
        read_table(spark, data, MESSAGES)
    )
    files_before = {
        parse_partition_date(f): read_parquet_bytes(f)
        for f in interrupted_store.folders("messages")
    }
    scanned_dates = set()

    with watching_actions(lambda df: scanned_dates.update(get_scanned_dates(df))):
        report_df = social.messages_day_rewrite(spark, data, out_dir)
    assert collect_sorted(report_df) == EXPECTED_REPORT
    assert scanned_dates == {"2019-01-31", "2019-02-01", "2019-09-01", "2019-09-02"}
    store = TableStore(spark, out_dir)
    files_after = {
        parse_partition_date(folder): read_parquet_bytes(folder)
        for folder in store.folders("messages")
    }
    changed_dates = {"2019-01-31", "2019-02-01", "2019-09-01"}
    assert {
        day for day in files_before if files_before[day] != files_after.get(day)
    } == changed_dates
    assert {
        parse_partition_date(folder)
        for folder in store.unused_folders()
        if "=" in folder
    } == changed_dates

    users_df = read_table(spark, data, USERS)
    apply_retention(
        store, "again", users_df, datetime(2019, 2, 1, 12), datetime(2019, 9, 1)
    )
    assert {
        parse_partition_date(folder): read_parquet_bytes(folder)
        for folder in store.folders("messages")
    } == files_after
    assert (
        collect_sorted(social.messages_day_rewrite(spark, data, out_dir))
        == EXPECTED_REPORT
    )

    for day, ids in (("2019-09-01", [6, 7, 8]), (None, [1])):
        partition_df = spark.sql(
            "SELECT id FROM mailbox.messages WHERE message_date <=> date(?)", [day]
        )
        assert get_scanned_dates(partition_df) == {day} and collect_sorted(
            partition_df
        ) == list(zip(ids))


def test_update_moves_row_between_partitions_and_delete_drops_all_partitions(
    spark, data, store
):
    assignments = {"created_at": expr("created_at + INTERVAL 1 SECOND")}
    change = PartitionChange(update_where=col("id") == 5, assignments=assignments)
    with store.step("move") as step:
        step.append_by_day(
            "messages", read_table(spark, data, MESSAGES), MESSAGE_PARTITIONING
        )
        change_counts_df = apply_partition_change(step, "messages", change)
    assert collect_sorted(change_counts_df) == [(date(2019, 8, 31), 0, 1)]
    assert "2019-08-31" not in store.stored_days("messages")
    assert collect_sorted(store.read_days("messages", ["2019-09-01"]), "id") == [
        (5,),
        (6,),
        (7,),
        (8,),
    ]
    with store.step("empty") as step:
        apply_partition_change(
            step, "messages", PartitionChange(delete_where=lit(True))
        )
    assert store.read("messages").count() == 0 and not store.stored_days("messages")


def test_date_filter_prunes_partitions_of_audit_log_catalog_table(
    spark, make_data, out_dir
):
    timestamps = [
        datetime(2019, 8, 3),
        datetime(2019, 9, 16, 1),
        datetime(2019, 9, 16, 23),
        None,
    ]
    data_dir = make_data(users=make_records("id created_at", *enumerate(timestamps)))
    shop.audit_log_report(spark, data_dir, out_dir, namespace="daily_audit")
    partition_df = spark.table("daily_audit.audit_log").filter(
        "added_date = '2019-09-16'"
    )
    assert "PartitionFilters: [isnotnull(added_date" in plan_of(partition_df)
    assert get_scanned_dates(partition_df) == {"2019-09-16"} and collect_sorted(
        partition_df, "row_id"
    ) == [(1,), (2,)]
