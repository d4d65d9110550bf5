import random
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from clipyard.operators import skew
from clipyard.operators.skew import (
    fan_out_join,
    flag_duplicates,
    find_hot_keys,
    splittable_join,
)
from clipyard.session import temporary_settings
from tests.support import sort_rows, collect_sorted

# Makes Spark plan small tables as it would plan large ones.
SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.shuffle.partitions": "32",
}


def _largest_partition_fraction(df):
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 60_000, 1, 16).withColumn(
        "key", expr("if(id % 3 = 0, 0, id)")
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_splittable_join_matches_regular_join(frame, how):
    left = frame("key int, x int", (0, 1), (0, 1), (1, 2), (None, 3), (9, 4))
    right = frame("key int, y int", (0, 5), (1, 6), (1, 7), (None, 8))
    expected_df = left.join(right, "key", how)
    assert collect_sorted(splittable_join(left, right, "key", how)) == collect_sorted(
        expected_df
    )


def test_hot_key_is_split_when_joined_to_its_own_aggregate(spark, skewed):
    totals_df = skewed.groupBy("key").agg(F.sum("id").alias("total"))

    def uses_skew_join(joined_df):
        result_df = joined_df.groupBy("key").agg(F.sum(col("total") - col("id")))
        result_df.collect()
        return "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()

    with temporary_settings(spark, SKEW_JOIN_SETTINGS):
        assert uses_skew_join(splittable_join(skewed, totals_df, "key"))
        assert not uses_skew_join(skewed.join(totals_df, "key"))


def test_find_hot_keys_is_capped_at_partition_count(frame):
    df = frame("key int, weight int", (None, 900), *((n, n) for n in range(20)))
    assert find_hot_keys(df, "key", df.weight * skew.ROWS_PER_TASK / 17) == [19, 18]
    assert find_hot_keys(df, "key", df.weight * skew.ROWS_PER_TASK) == list(
        range(19, 11, -1)
    )


@pytest.mark.parametrize("rows_per_task", [3, 10**6])
def test_fan_out_join_matches_regular_join(frame, monkeypatch, rows_per_task):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", rows_per_task)
    left = frame(
        "key int, x int", *((n % 3 or None, n) for n in range(60)), (7, 0), (8, 0)
    )
    right = frame(
        "key int, y int",
        *((1, n) for n in range(15)),
        (1, 1),
        (2, 3),
        (8, 3),
        (None, 4),
    )
    assert collect_sorted(fan_out_join(left, right, "key")) == collect_sorted(
        left.join(right, "key")
    )


@pytest.mark.parametrize("sizes", [(30_000, 2), (2, 30_000), (300, 300)])
def test_fan_out_join_balances_partitions_with_skew_on_either_side(
    spark, frame, monkeypatch, sizes
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1000)
    left, right = (
        frame(f"key int, {name} int", *((0, n) for n in range(size)))
        for name, size in zip("xy", sizes)
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert _largest_partition_fraction(fan_out_join(left, right, "key")) < 0.2


def test_fan_out_join_salts_unmatched_hot_key(frame, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(skew, "_grid", grid_spy := Mock(wraps=skew._grid))
    left = frame("key int, x int", *((0, n) for n in range(50)), (1, 0))
    assert collect_sorted(
        fan_out_join(left, frame("key int, y int", (1, 7)), "key")
    ) == [(1, 0, 7)]
    grid_spy.assert_called_once_with(50, 1, 8)


def test_flag_duplicates_flags_eligible_rows_after_the_first_per_key(frame):
    rng = random.Random(3)
    keys = (0, 0, 1, 2, None)
    flags = (True, True, False, None)
    rows = [(rng.choice(keys), rng.randrange(5), rng.choice(flags)) for _ in range(300)]
    expected, seen = [], set()
    for key, rank, is_eligible in sort_rows(rows):
        expected.append((key, rank, is_eligible, bool(is_eligible) and key in seen))
        if is_eligible:
            seen.add(key)

    df = frame("key int, rank int, competes boolean", *rows).repartition(5)
    flagged_df = flag_duplicates(df, ["key"], ["rank"], "repeat", among=col("competes"))
    assert Counter(collect_sorted(flagged_df)) == Counter(expected)
