from datetime import date, datetime

import pytest
from pyspark.sql.functions import isnull

from clipyard.clock import SNAPSHOT_TIME
from clipyard.errors import ConstraintError
from clipyard.plans import shop
from clipyard.plans.flights.names import resolve_city_names
from clipyard.plans.index import expected_sql
from clipyard.plans.shop.audit import NAME_COLUMNS, insert_and_log
from clipyard.plans.shop.categories import rekey_categories
from clipyard.plans.shop.upsert import (
    read_current_products,
    read_rejected_versions,
    upsert_products,
)
from clipyard.schema.tables import PRODUCTS
from clipyard.session import temporary_settings
from clipyard.sources.raw import read_table, read_tables
from clipyard.sources.store import TableStore
from tests.support import (
    assert_matches_sql,
    read_parquet_bytes,
    make_records,
    collect_sorted,
    stopping_at,
    write_tables,
)


def test_stock_reports_match_expected_results(spark, make_data):
    stock = [(1, 1, 1), (2, 30, 2), (3, 500, 3), (4, 2500, 4), (5, 0, 5), (6, 0, None)]
    columns = "category_id seq stock_value value_for_multiplication"
    data = make_data(products=make_records(columns, *((row[0], *row) for row in stock)))
    zero_last_rows = collect_sorted(
        shop.stock_zero_last(spark, data), "position", "stock_value"
    )
    assert [value for _, value in zero_last_rows] == [1, 30, 500, 2500, 0, 0]
    custom_order_rows = collect_sorted(
        shop.products_in_listed_order(spark, data), "position", "seq"
    )
    assert custom_order_rows == [(1, 5), (2, 1), (3, 2)]
    assert shop.stock_log_product(spark, data).first().product == 120


def test_resolves_origin_and_destination_from_same_lookup_table(frame):
    cities_df = frame(
        "label string, name string", ("moscow", "Москва"), ("omsk", "Омск")
    )
    flights_df = frame(
        "id int, from string, to string", (1, "moscow", "omsk"), (2, "oz", "moscow")
    )
    resolved_rows = collect_sorted(resolve_city_names(flights_df, cities_df))
    assert resolved_rows == [(1, "Москва", "Омск"), (2, None, "Москва")]


def test_product_requires_name_or_description(spark, make_data, out_dir):
    rows = [
        (1, "prod1", "desc1"),
        (2, "prod2", None),
        (3, None, "desc3"),
        (4, None, None),
    ]
    data = make_data(products=make_records("seq name description", *rows))
    with pytest.raises(
        ConstraintError, match="Both name and desc can't be null.*45000"
    ):
        shop.products_validated_insert(spark, data, out_dir, strict=True)
    assert read_parquet_bytes(out_dir) == {}

    shop.products_validated_insert(spark, data, out_dir)
    store = TableStore(spark, out_dir)
    assert (
        collect_sorted(store.read("products"), "seq", "name", "description") == rows[:3]
    )
    assert collect_sorted(store.read("products_quarantine"), "seq", "error_code") == [
        (4, "45000")
    ]


def test_all_rows_of_failed_statement_are_quarantined(spark, make_data, out_dir):
    rows = [(1, 1, "a", 1), (2, 1, "b", 9), (3, 2, "c", 1)]
    products = make_records("seq statement_id name category_id", *rows)
    data = make_data(products=products, categories=[{"id": 1}])
    shop.products_statement_rollback(spark, data, out_dir)
    store = TableStore(spark, out_dir)
    assert collect_sorted(store.read("products"), "seq") == [(3,)]
    rejected_rows = collect_sorted(
        store.read("products_quarantine"), "seq", "error_message"
    )
    assert rejected_rows == [(1, "rolled_back"), (2, "unknown_category")]


def test_prices_are_converted_in_place(spark, make_data, out_dir):
    data = make_data(products=make_records("seq price", (1, " 120"), (2, "1,50")))
    shop.products_alter_price(spark, data, out_dir)
    store = TableStore(spark, out_dir)
    assert store.read("products").columns == PRODUCTS.columns
    assert collect_sorted(store.read("products"), "seq", "price") == [
        (1, 120),
        (2, None),
    ]
    assert collect_sorted(store.read("unparsed_prices")) == [(2, "1,50")]


def test_rejected_updates_are_reported_and_not_applied(spark, make_data, out_dir):
    data = make_data(
        products=make_records("seq name description", (1, " ", "x"), (2, "", None))
    )
    shop.products_guarded_update(spark, data, out_dir)
    store = TableStore(spark, out_dir)
    assert collect_sorted(store.read("products"), "seq", "name") == [(1, None), (2, "")]
    assert collect_sorted(store.read("refused_updates"), "seq", "error_code") == [
        (2, "45000")
    ]


def test_restrict_allows_unreferenced_category_delete_and_blocks_referenced_rekey(
    spark, make_data, frame, out_dir
):
    categories = make_records("id is_deleted", (1, False), (2, True))
    data = make_data(
        categories=categories, products=make_records("seq category_id", (7, 1))
    )
    assert collect_sorted(shop.categories_restrict_delete(spark, data, out_dir)) == [
        (2, 0, False, True)
    ]

    store = TableStore(spark, out_dir)
    key_map_df = frame("old_id bigint, new_id bigint", (1, 5))
    rekey_categories(store, "renumber", key_map_df, read_table(spark, data, PRODUCTS))
    assert collect_sorted(store.read("categories"), "id") == [(1,)]
    assert collect_sorted(store.read("blocking_products"), "seq") == [(7,)]


def test_order_archiving_is_idempotent_and_leaves_source_unchanged(
    spark, odd_dir, out_dir
):
    files_before = read_parquet_bytes(odd_dir)
    first_run_rows = collect_sorted(shop.orders_insert_select(spark, odd_dir, out_dir))
    shop.orders_insert_select(spark, odd_dir, out_dir)
    assert collect_sorted(spark.table("shop_archive.orders")) == first_run_rows
    assert read_parquet_bytes(odd_dir) == files_before


@pytest.mark.parametrize("batches", [1, 3])
def test_upsert_is_independent_of_batching_partitioning_and_replays(
    spark, odd_dir, out_dir, batches
):
    products_df = read_table(spark, odd_dir, PRODUCTS)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        shop.products_upsert(spark, odd_dir, out_dir, batches)
    store = TableStore(spark, out_dir)
    upsert_products(store, "replay", products_df.filter("seq > 500"))
    assert_matches_sql(
        read_current_products(store), expected_sql(shop.products_upsert), odd_dir
    )
    assert collect_sorted(store.read("products_without_id")) == collect_sorted(
        products_df.filter(isnull("id"))
    )


def test_upsert_quarantines_unapplied_out_of_order_rows(spark, make_data, store):
    data = make_data(
        products=make_records("seq id", (1, 10), (2, 20), (3, None), (4, 40), (5, 50))
    )
    products_df = read_table(spark, data, PRODUCTS)
    for step, condition in enumerate(["seq IN (2, 4)", "seq <= 2", "true"]):
        upsert_products(store, f"batch-{step}", products_df.filter(condition))
    assert collect_sorted(read_current_products(store), "id") == [(20,), (40,), (50,)]
    rejected_rows = collect_sorted(
        read_rejected_versions(store), "seq", "error_message"
    )
    assert rejected_rows == [(1, "out_of_order"), (3, "out_of_order")]


def test_each_key_map_is_applied_atomically(spark, make_data, out_dir):
    changes = [
        (1, 1, 1, 11, 0, "changed", 11),
        (2, 1, 9, 12, 1, "skipped", None),
        (3, 1, 2, 2, 0, "skipped", 2),
        (4, 2, 2, 12, 0, "rolled_back", 2),
        (5, 2, 3, 13, 2, "blocked", 3),
        (6, 3, 4, None, 0, "not_null", 4),
        (7, 4, 4, 14, 0, "conflict", 4),
        (8, 5, 5, 12, 0, "conflict", 5),
        (9, 6, 6, 1, 0, "conflict", 6),
        (10, 7, 1, 17, 0, "conflict", 11),
        (11, 8, None, None, 0, "skipped", None),
    ]
    data = make_data(
        categories=[{"id": n, "category_name": f"was {n}"} for n in range(1, 7)],
        products=make_records("seq category_id", (1, 3), (2, 3), (3, 9), (4, None)),
        category_id_changes=make_records(
            "seq statement_id old_id new_id", *(c[:4] for c in changes)
        ),
    )
    outcomes_df = shop.categories_restrict_rekey(spark, data, out_dir)
    assert collect_sorted(outcomes_df) == changes
    assert_matches_sql(outcomes_df, expected_sql(shop.categories_restrict_rekey), data)
    store = TableStore(spark, out_dir)
    assert collect_sorted(store.read("categories"), "id", "category_name")[-1] == (
        11,
        "was 1",
    )
    assert collect_sorted(store.read("blocking_products"), "seq") == [(1,), (2,)]


def test_only_buyers_without_remaining_orders_are_deleted(spark, make_data, out_dir):
    before_cutoff = datetime(2000, 12, 31, 23, 59, 59)
    cutoff = datetime(2001, 1, 1)
    orders = [
        (1, 1, before_cutoff),
        (2, 2, before_cutoff),
        (3, 2, cutoff),
        (4, 3, None),
        (5, None, cutoff),
        (6, 9, cutoff),
    ]
    data = make_data(
        customer=make_records("c_custkey", (1,), (2,), (3,), (4,)),
        orders=make_records("o_orderkey o_custkey o_orderdate", *orders),
    )
    assert collect_sorted(shop.buyers_restrict_delete(spark, data, out_dir)) == [
        (1, 1, 0, True, None),
        (2, 1, 1, False, "23000"),
        (3, 0, 1, False, "23000"),
        (4, 0, 0, True, None),
    ]
    store = TableStore(spark, out_dir)
    assert collect_sorted(store.read("orders"), "o_orderkey") == [
        (3,),
        (4,),
        (5,),
        (6,),
    ]
    assert collect_sorted(store.read("customer"), "c_custkey") == [(2,), (3,)]


def test_audit_report_reads_full_log_by_table_name_after_each_batch(
    spark, make_data, out_dir
):
    received_at = datetime(2019, 9, 16, 12)
    data = make_data(
        users=make_records(
            "id username created_at", (1, "", datetime(2019, 8, 31)), (2, None, None)
        ),
        products=make_records(
            "seq name received_at", (7, "fan", received_at), (8, None, received_at)
        ),
    )
    with stopping_at("audit_report", skip=1):
        shop.audit_log_report(spark, data, out_dir)
    files_before = read_parquet_bytes(f"{out_dir}/audit_log")
    assert collect_sorted(shop.audit_log_report(spark, data, out_dir)) == [
        (1, "users", date(2019, 8, 31), 1, 1),
        (2, "users", date(2019, 8, 31), 1, 1),
        (3, "products", date(2019, 9, 16), 2, 1),
        (3, "users", date(2019, 8, 31), 1, 1),
        (3, "users", date(2019, 10, 1), 1, 0),
    ]
    assert collect_sorted(spark.sql("SELECT row_id FROM audit.audit_log")) == [
        (1,),
        (2,),
        (7,),
        (8,),
    ]
    assert files_before.items() < read_parquet_bytes(f"{out_dir}/audit_log").items()


def test_resumed_shop_build_loads_and_logs_each_row_exactly_once(
    spark, make_data, out_dir
):
    products = [
        (1, 5, "dear", "1,50", 1),
        (2, 5, "fan", " -7 ", 1),
        (3, 5, "again", None, 1),
        (4, None, "", None, 1),
        (5, 90, None, "1", 1),
        (6, 91, "lost", "1", 9),
    ]
    data = make_data(
        customer=make_records("c_custkey c_name", (1, "jack"), (2, None)),
        orders=make_records("o_orderkey o_custkey", (1, 1), (2, 1), (3, 7), (4, None)),
        categories=make_records("id category_name", (1, "parts"), (2, "unused")),
        products=make_records("seq id name price category_id", *products),
    )
    for table in ("audit_log", "buyers_with_orders"):
        with stopping_at(table):
            shop.shop_build(spark, data, out_dir)
    assert collect_sorted(shop.shop_build(spark, data, out_dir)) == [
        ("buyers", 1, "jack", None, None, 2, 1),
        ("buyers", 2, None, None, None, 0, 1),
        ("categories", 1, "parts", None, None, 2, 1),
        ("categories", 2, "unused", None, None, 0, 1),
        ("products", 5, "fan", -7, "parts", 0, 1),
        ("products", 6, "", None, "parts", 0, 1),
    ]
    store = TableStore(spark, out_dir)
    rejected_rows = collect_sorted(
        store.read("products_quarantine"), "seq", "error_code"
    )
    assert rejected_rows == [(1, "22018"), (3, "23000"), (5, "45000"), (6, "23000")]
    assert collect_sorted(store.read("orders_quarantine"), "o_orderkey") == [(3,), (4,)]
    assert collect_sorted(spark.table("online_shop.buyers_with_orders")) == [
        (1, "jack")
    ]


def test_audit_log_appends_one_entry_per_inserted_row(spark, store, tmp_path):
    def make_batch(name, **tables):
        return read_tables(spark, write_tables(tmp_path / name, **tables), NAME_COLUMNS)

    columns = "seq id name category_id"
    second_batch_time = datetime(2019, 10, 2)
    first_batch = make_batch(
        "first",
        users=make_records("id username", (2, "jim"), (1, "john")),
        categories=make_records("id category_name", (1, "CPUs")),
        products=make_records(columns, (1, None, "Intel i7", 1), (2, 50, "lost", 9)),
    )
    new_products = make_records(columns, (3, 1, "taken", 1), (4, None, "DDR4 8GB", 1))
    second_batch = make_batch("second", products=new_products)
    insert_and_log(store, "first", first_batch, SNAPSHOT_TIME)
    files_before = read_parquet_bytes(f"{store.root}/audit_log")
    with stopping_at("audit_log"):
        insert_and_log(store, "second", second_batch, second_batch_time)
    for _ in range(2):
        insert_and_log(store, "second", second_batch, second_batch_time)

    assert collect_sorted(store.read("audit_log")) == [
        (1, SNAPSHOT_TIME, "users", 1, "john"),
        (2, SNAPSHOT_TIME, "users", 2, "jim"),
        (3, SNAPSHOT_TIME, "categories", 1, "CPUs"),
        (4, SNAPSHOT_TIME, "products", 1, "Intel i7"),
        (5, second_batch_time, "products", 2, "DDR4 8GB"),
    ]
    assert collect_sorted(store.read("products_quarantine"), "name") == [
        ("lost",),
        ("taken",),
    ]
    assert files_before.items() < read_parquet_bytes(f"{store.root}/audit_log").items()
    assert all(name.endswith(".zstd.parquet") for name in files_before)


def test_duplicate_category_does_not_duplicate_products(spark, store, make_data):
    data = make_data(
        categories=[{"id": 1}] * 2, products=make_records("seq category_id", (1, 1))
    )
    insert_and_log(
        store, "insert", read_tables(spark, data, NAME_COLUMNS), SNAPSHOT_TIME
    )
    assert collect_sorted(store.read("products"), "seq", "id") == [(1, 1)]
