"""Tests for bucketed lookups: matched rows, bucket pruning and shuffle avoidance."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate

from clipyard.sources.buckets import materialize_bucketed
from clipyard.sources.store import TableStore
from tests.support import plan_of, collect_sorted, get_file_scans

KEY = ["a", "b"]


def make_pairs_df(spark, start, stop):
    return spark.range(start, stop).selectExpr(
        "id % 3 AS a", "string(id) AS b", "id AS n"
    )


@pytest.fixture
def stored(spark, store):
    for batch_id in range(3):
        with store.step(f"batch-{batch_id}") as step:
            step.merge(
                "pairs",
                make_pairs_df(spark, 1000 * batch_id, 1000 * batch_id + 1000),
                key=KEY,
            )
    return TableStore(spark, store.root).by_key("pairs")


def test_lookup_prunes_buckets_without_shuffling_stored_rows(spark, stored, frame):
    def count_scanned_files(df):
        ((paths, is_shuffled),) = get_file_scans(df)
        assert not is_shuffled and "Sort" not in plan_of(df)
        return len(paths)

    small_df = frame("a int, b string", (1, "7"), (1, "7"), (None, "8"), (2, None))
    with stored.matching(small_df) as matched_df:
        assert count_scanned_files(matched_df) == len(stored.folders) == 2
        assert collect_sorted(matched_df) == [(1, "7", 7)]
    with stored.matching(make_pairs_df(spark, 1500, 9000)) as matched_df:
        assert count_scanned_files(matched_df) == 2 * stored.buckets.n_buckets
        assert collect_sorted(matched_df) == collect_sorted(
            make_pairs_df(spark, 1500, 3000)
        )
    with stored.matching(small_df.limit(0)) as matched_df:
        assert matched_df.count() == 0
    assert not [
        table for table in spark.catalog.listTables() if "buckets" in table.name
    ]


def test_lookup_handles_hash_collisions(frame):
    df = frame("a bigint, b bigint", (1, 2), (2, 1), (3, 3))
    with pytest.MonkeyPatch.context() as patcher:
        patcher.setattr(F, "xxhash64", lambda a, b: col(a) + col(b))
        with materialize_bucketed(df, KEY).matching(df.filter("a = 2")) as matched_df:
            assert collect_sorted(matched_df) == [(2, 1)]


def test_bucket_count_grows_with_table_size(spark, store, monkeypatch):
    monkeypatch.setattr("clipyard.sources.store.BUCKET_BYTES", 3000)
    for batch_id in range(2):
        with store.step(f"batch-{batch_id}") as step:
            step.merge(
                "pairs",
                make_pairs_df(spark, 3000 * batch_id, 3000 * batch_id + 3000),
                key=KEY,
            )
    assert store.by_key("pairs").buckets.n_buckets > 8
    with store.by_key("pairs").matching(make_pairs_df(spark, 2998, 3002)) as matched_df:
        assert collect_sorted(matched_df, "n") == [(2998,), (2999,), (3000,), (3001,)]


def test_key_index_reflects_unindexed_appends_and_replacements(spark, store):
    def lookup_keys(name):
        with store.step(name) as step, step.keys("t", ["n"]).matching(
            make_pairs_df(spark, 0, 9)
        ) as matched_df:
            return [n for (n,) in collect_sorted(matched_df)]

    store.save("open", {"t": make_pairs_df(spark, 0, 2)})
    assert lookup_keys("first") == [0, 1]
    with store.step("more") as step:
        step.append("t", make_pairs_df(spark, 5, 6))
    assert lookup_keys("second") == [0, 1, 5]
    store.save("delete", {"t": store.read("t").filter("n > 0")})
    assert lookup_keys("third") == [1, 5]


def test_rejects_collated_keys_and_mixed_layouts(spark, store):
    with pytest.raises(ValueError, match="Collated"):
        materialize_bucketed(
            make_pairs_df(spark, 0, 1).withColumn("b", collate("b", "UNICODE_CI")), KEY
        )
    with pytest.raises(ValueError, match="another layout"), store.step("both") as step:
        step.merge("pairs", make_pairs_df(spark, 0, 1), key=KEY)
        step.append("pairs", make_pairs_df(spark, 1, 2))
