import pytest

from clipyard.sources import catalog
from clipyard.sources.store import TableStore
from tests.support import read_parquet_bytes, collect_sorted


def test_reset_namespace_drops_tables_and_views_but_keeps_files(
    spark, store, frame, tmp_path
):
    store.save("open", {"numbers": frame("n int", (1,), (2,))})
    catalog.reset_namespace(spark, "trial", str(tmp_path / "it's here"))
    catalog.publish_table(store, "numbers", "trial.numbers")
    catalog.create_view(spark, "trial.large", "SELECT n FROM trial.numbers WHERE n > 1")
    assert collect_sorted(spark.table("trial.large")) == [(2,)]

    files_before = read_parquet_bytes(store.root)
    catalog.reset_namespace(spark, "trial", str(tmp_path / "unused"))
    assert not spark.catalog.tableExists("trial.numbers")
    assert not spark.catalog.tableExists("trial.large")
    assert read_parquet_bytes(store.root) == files_before


def test_managed_table_is_never_dropped(spark, frame, tmp_path):
    df = frame("n int", (1,))
    catalog.reset_namespace(spark, "guarded", str(tmp_path / "namespace"))
    df.write.saveAsTable("guarded.precious")
    with pytest.raises(ValueError, match="managed"):
        catalog.reset_namespace(spark, "guarded", str(tmp_path / "namespace"))
    with pytest.raises(ValueError, match="managed"):
        catalog.create_table(
            spark, "guarded.precious", df.schema, str(tmp_path / "other")
        )
    assert collect_sorted(spark.table("guarded.precious")) == [(1,)]


def test_rejects_sql_injection_in_identifier(spark):
    with pytest.raises(ValueError, match="name"):
        catalog.drop_view(spark, "a; SELECT 1")


def test_republished_table_reflects_appends_and_replacements(spark, frame, tmp_path):
    store = TableStore(spark, str(tmp_path / "it's a store"))
    catalog.reset_namespace(spark, "growing", str(tmp_path / "namespace"))
    for batch_id, expected in enumerate([[0], [0, 1], [0, 1, 2], [3]]):
        with store.step(f"batch-{batch_id}") as step:
            write = step.append if batch_id < 3 else step.replace
            write("numbers", frame("n int", (batch_id,)))
        catalog.publish_table(store, "numbers", "growing.numbers")
        assert collect_sorted(spark.table("growing.numbers")) == list(zip(expected))
