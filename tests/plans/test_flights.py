"""Test the cities and flights tables, whose foreign keys reference a non-unique text column."""

import pytest
from pyspark.sql.functions import col, lit

from clipyard.errors import ConstraintError
from clipyard.operators.cascades import cascade_delete
from clipyard.operators.restrictions import delete_unreferenced, update_unreferenced
from clipyard.plans import flights
from clipyard.schema.tables import CITIES, FLIGHTS, USERS, VIDEO_COMMENTS
from clipyard.session import temporary_settings
from clipyard.sources.raw import read_tables
from clipyard.sources.store import TableStore
from tests.support import read_parquet_bytes, make_records, collect_sorted, stopping_at


@pytest.fixture
def data(make_data):
    return make_data(
        cities=make_records(
            "seq label name is_deleted",
            (1, "tver", "Тверь", True),
            (2, "Tula", "Тула", True),
            (3, "TULA", "Тула", False),
            (4, "", None, True),
            (5, None, "Нигде", True),
            (6, "tver ", "Тверь", True),
            (7, "perm", "П" * 100 + " ", None),
        ),
        flights=make_records(
            "id from_label to_label",
            (1, "TVER", "tver"),
            (2, "tver", "tula"),
            (3, None, ""),
            (4, "perm", "tvér"),
            (5, "Tver", "perm"),
        ),
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_resumed_build_lists_each_flight_once(spark, data, out_dir, broadcast_limit):
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        with stopping_at("flights"):
            flights.flights_build(spark, data, out_dir)
        assert collect_sorted(flights.flights_build(spark, data, out_dir)) == [
            (1, 1, 1, "listed", "Тверь", "Тверь"),
            (2, 1, 2, "ambiguous", None, None),
            (3, 0, 1, "listed", None, None),
            (4, 0, 0, "unknown_from", None, None),
            (5, 1, 0, "unknown_to", None, None),
        ]
    assert collect_sorted(spark.table("airline.flights"), "id") == [(1,), (2,), (3,)]
    quarantine_df = TableStore(spark, out_dir).read("cities_quarantine")
    assert collect_sorted(quarantine_df, "seq", "error_code", "error_message") == [
        (7, "22001", "too_long")
    ]


def test_origin_or_destination_reference_blocks_city_delete(spark, data, out_dir):
    assert collect_sorted(
        flights.cities_restrict_delete(spark, data, out_dir).drop("label")
    ) == [
        (1, 3, 1, 3, False, "23000"),
        (2, 0, 1, 1, False, "23000"),
        (3, 0, 1, 1, False, None),
        (4, 0, 1, 1, False, "23000"),
        (5, 0, 0, 0, True, None),
        (6, 0, 0, 0, True, None),
        (7, 1, 1, 2, False, None),
    ]
    store = TableStore(spark, out_dir)
    assert dict(
        store.read("cities_refused_deletes").select("seq", "blocked_by").collect()
    ) == {
        1: {"flights.from_label": 3, "flights.to_label": 1},
        2: {"flights.to_label": 1},
        4: {"flights.to_label": 1},
    }
    arrivals_df = store.read("cities_blockers").filter("column_name = 'to_label'")
    assert collect_sorted(arrivals_df, "row_id", "value") == [
        (1, "tver"),
        (2, "tula"),
        (3, ""),
    ]

    files_before = read_parquet_bytes(f"{out_dir}/cities")
    with store.step("again") as step:
        delete_unreferenced(
            step, CITIES, col("is_deleted"), read_tables(spark, data, [FLIGHTS])
        )
    assert (
        read_parquet_bytes(f"{out_dir}/cities") == files_before
        and store.read("cities").count() == 5
    )


def test_restrict_violation_aborts_delete_in_fail_and_reject_batch_modes(
    spark, data, store
):
    tables = read_tables(spark, data, [CITIES, FLIGHTS])
    store.save("open", {"cities": tables.pop(CITIES)})
    with pytest.raises(ConstraintError, match="restricted"), store.step("fail") as step:
        delete_unreferenced(step, CITIES, col("seq").isin(2, 6), tables, "fail")
    with store.step("reject") as step:
        delete_unreferenced(step, CITIES, col("seq").isin(2, 6), tables, "reject_batch")
    rejections = collect_sorted(
        store.read("cities_refused_deletes"), "seq", "error_message"
    )
    assert (
        rejections == [(2, "restricted"), (6, "rolled_back")]
        and store.read("cities").count() == 7
    )


def test_deletes_respect_foreign_key_on_delete_action(spark, data, store):
    tables = read_tables(spark, data, [CITIES, FLIGHTS, USERS, VIDEO_COMMENTS])
    with pytest.raises(ConstraintError, match="flights.to_label still refers to tula"):
        cascade_delete(tables, {CITIES: col("seq") == 3})
    remaining = cascade_delete(tables, {CITIES: col("seq") == 6})
    assert (remaining[CITIES].count(), remaining[FLIGHTS].count()) == (6, 5)
    store.save("open", {"users": tables[USERS]})
    with pytest.raises(ValueError, match="restricting"), store.step("delete") as step:
        delete_unreferenced(step, USERS, lit(True), tables)


def test_label_is_normalized_unless_it_would_orphan_a_flight(spark, make_data, out_dir):
    labels = ["tver", "TULA", "Perm ", "perm ", " omsk", None, " "]
    routes = [(1, "tula", "PERM "), (2, "perm ", "perm "), (3, "omsk", None)]
    data_dir = make_data(
        cities=make_records("seq label", *enumerate(labels, 1)),
        flights=make_records("id from_label to_label", *routes),
    )
    with stopping_at("cities", skip=1):
        flights.cities_restrict_relabel(spark, data_dir, out_dir)
    assert "cities_refused_updates" not in TableStore(spark, out_dir)
    assert collect_sorted(
        flights.cities_restrict_relabel(spark, data_dir, out_dir)
    ) == [
        (1, "tver", "tver", None, None),
        (2, "TULA", "tula", None, None),
        (3, "Perm ", "Perm ", "23000", 3),
        (4, "perm ", "perm ", "23000", 3),
        (5, " omsk", "omsk", None, None),
        (6, None, None, None, None),
        (7, " ", "", None, None),
    ]
    blocking_refs = collect_sorted(
        TableStore(spark, out_dir).read("cities_blockers"), "row_id", "column_name"
    )
    assert blocking_refs == [(1, "to_label"), (2, "from_label"), (2, "to_label")]


def test_update_enforces_constraints_on_changed_columns(spark, data, store):
    tables = read_tables(spark, data, [CITIES, FLIGHTS])
    store.save("open", {"cities": tables.pop(CITIES)})

    def update_and_get_rejections(
        step_name, target_seqs, on_violation="quarantine", **assignments
    ):
        with store.step(step_name) as step:
            condition = col("seq").isin(target_seqs)
            update_unreferenced(
                step, CITIES, condition, assignments, tables, on_violation
            )
        return collect_sorted(
            store.read("cities_refused_updates"), "seq", "error_message"
        )

    folders_before = store.folders("cities")
    with pytest.raises(ConstraintError, match="restricted"):
        update_and_get_rejections("fail", [2, 6], "fail", label=lit("new"))
    with pytest.raises(ValueError, match="cannot be updated"):
        update_unreferenced(None, USERS, lit(True), {"id": lit(1)}, tables)
    rejections = update_and_get_rejections(
        "reject", [2, 6], "reject_batch", label=lit(None)
    )
    assert rejections == [(2, "restricted"), (6, "rolled_back")]
    assert update_and_get_rejections("long", [5], label=lit("x" * 101)) == [
        (5, "too_long")
    ]
    assert store.folders("cities") == folders_before

    assert update_and_get_rejections("rename", [1], name=lit("Калинин")) == []
    assert update_and_get_rejections(
        "both", [2, 5], label=lit("ufa"), name=lit(None)
    ) == [(2, "restricted")]
    assert collect_sorted(
        store.read("cities").filter("seq IN (1, 2, 5)"), "seq", "label", "name"
    ) == [
        (1, "tver", "Калинин"),
        (2, "Tula", "Тула"),
        (5, "ufa", None),
    ]
    assert store.read("cities").count() == 7
