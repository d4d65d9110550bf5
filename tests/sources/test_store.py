from contextlib import nullcontext

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clipyard.sources import files
from clipyard.sources.store import TableStore
from tests.support import read_parquet_bytes, collect_sorted, stopping_at


def _sum_by_key(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_failure_between_writes_leaves_both_tables_unchanged(spark, store, frame):
    store.save("open", {"a": frame("n int", (1,)), "b": frame("n int", (1,))})
    with stopping_at("b"), store.step("both") as step:
        step.append("a", frame("n int", (2,)))
        step.replace("b", frame("n int", (2,)))

    for reader in (store, TableStore(spark, store.root)):
        assert not reader.has_run("both")
        assert (
            collect_sorted(reader.read("a"))
            == collect_sorted(reader.read("b"))
            == [(1,)]
        )


def test_committed_step_is_not_rerun(spark, store, frame):
    store.save("open", {"a": frame("n int", (1,))})
    reopened = TableStore(spark, store.root)
    reopened.save("open", {"a": frame("n int", (2,))})
    assert collect_sorted(reopened.read("a")) == [(1,)]
    with pytest.raises(ValueError, match="already run"), reopened.step("open"):
        pass


def test_stale_writer_cannot_overwrite_concurrent_commit(spark, store, frame):
    TableStore(spark, store.root).save("theirs", {"a": frame("n int", (1,))})
    with pytest.raises(RuntimeError, match="Another writer"):
        store.save("ours", {"b": frame("n int", (2,))})
    assert "a" in TableStore(spark, store.root)


@pytest.mark.parametrize("completed", [False, True])
def test_interrupted_commit_takes_effect_only_if_commit_record_exists(
    spark, store, frame, monkeypatch, completed
):
    original_rename = files.rename
    df = frame("n int", (1,))

    def interrupt_rename(*args):
        if completed:
            original_rename(*args)
        raise InterruptedError

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(files, "rename", interrupt_rename)
        TableStore(spark, store.root).save("theirs", {"a": df})
    with (
        pytest.raises(RuntimeError, match="Another writer")
        if completed
        else nullcontext()
    ):
        store.save("ours", {"b": df})
    reopened = TableStore(spark, store.root)
    assert ("a" in reopened, "b" in reopened) == (completed, not completed)


def test_existing_files_are_immutable(store, frame):
    store.save("open", {"a": frame("n int", (1,))})
    files_before = read_parquet_bytes(store.root)
    with store.step("more") as step:
        step.append("a", frame("n int", (2,)))
    assert collect_sorted(store.read_appended("a", "more")) == [(2,)]
    store.save("double", {"a": store.read("a").select((col("n") * 2).alias("n"))})

    assert collect_sorted(store.read("a")) == [(2,), (4,)]
    assert files_before.items() < read_parquet_bytes(store.root).items()


def test_replaced_and_uncommitted_folders_are_listed_as_unused(store, frame):
    df = frame("n int", (1,), (2,))
    store.save("open", {"a": df})
    replaced_folders = store.folders("a")
    with stopping_at("b"), store.step("stopped") as step:
        step.replace("a", df)
        uncommitted_folders = step.folders("a")
        step.replace("b", df)
    with store.step("last") as step:
        step.replace("a", df)
        step.route("b", df, df.n > 1, notes=[])
    assert store.unused_folders() == replaced_folders + uncommitted_folders


def test_append_rejects_schema_mismatch(store, frame):
    store.save("open", {"a": frame("n int", (1,))})
    with pytest.raises(ValueError, match="struct<n:int>"), store.step("more") as step:
        step.append("a", frame("n string", ("2",)))


def test_rejects_path_traversal_in_step_name(store):
    with pytest.raises(ValueError, match="step name"), store.step("../elsewhere"):
        pass


def test_route_writes_error_columns_only_to_quarantine(store, frame):
    for step_name, rows in (
        ("mixed", [(1, None), (2, "bad")]),
        ("clean", [(3, None)]),
        ("none", []),
    ):
        with store.step(step_name) as step:
            step.route(
                "a", frame("n int, why string", *rows), col("why") == "bad", ["why"]
            )
    assert collect_sorted(store.read("a")) == [(1,), (3,)]
    assert collect_sorted(store.read("a_quarantine")) == [(2, "bad")]


def test_merge_compacts_folders_and_preserves_totals(store, frame):
    for batch_id in range(1, 8):
        with store.step(f"batch-{batch_id}") as step:
            step.merge(
                "totals", frame("key int, n bigint", (0, 1), (batch_id, 1)), _sum_by_key
            )
        assert len(store.folders("totals")) == batch_id.bit_count()
    assert collect_sorted(store.read("totals", _sum_by_key)) == [
        (0, 7),
        *((n, 1) for n in range(1, 8)),
    ]


def _merge_range(store, step_name, start, n_rows, fold):
    df = store.spark.range(start, start + n_rows, 1, 1).selectExpr(
        "xxhash64(id) AS key", "1L AS n"
    )
    with store.step(step_name) as step:
        step.merge("totals", df, fold)


@pytest.mark.parametrize("fold", [None, _sum_by_key])
def test_large_folder_is_compacted_only_when_aggregating_with_comparable_volume(
    store, monkeypatch, fold
):
    monkeypatch.setattr("clipyard.sources.store.SMALL_FOLDER_BYTES", 20_000)
    _merge_range(store, "load", 0, 10_000, fold)
    (large_folder,) = store.folders("totals")
    for batch_id in range(4):
        _merge_range(store, f"small-{batch_id}", batch_id, 5, fold)
    assert large_folder in store.folders("totals") and len(store.folders("totals")) == 2

    _merge_range(store, "as-much", 5_000, 12_000, fold)
    _merge_range(store, "last", 0, 5, fold)
    assert (large_folder in store.folders("totals")) == (fold is None)
    assert store.read("totals", fold).agg(F.sum("n")).first()[0] == 22_025
