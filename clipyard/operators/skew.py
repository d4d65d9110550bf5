"""Skew-resistant joins and deduplication for data where one key holds a large share of the rows."""

import math
from collections.abc import Hashable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructType

from clipyard.functions.logic import is_true
from clipyard.session import get_shuffle_partitions
from clipyard.sources.raw import create_local_dataframe

# A group up to this size is cheaper to process in one task than to split.
ROWS_PER_TASK = 100_000

# Salt grid cells are hash partitioned, so the load only balances if each task gets several.
_CELLS_PER_TASK = 4

# A broadcast hash table takes about 60 bytes per row or more, regardless of file compression.
MAX_BROADCAST_ROWS = 250_000


def splittable_join(
    rows: DataFrame, other: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join like ``rows.join(other, key, how)``, but let Spark split hot keys in ``rows``.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle and nothing downstream relies on its partitioning. A plain join does not qualify when
    ``other`` was just grouped by the key, or the result is about to be. Joining on
    ``greatest(key, key)`` compares the same values, but the planner treats it as a different
    partitioning. Only a consecutive ``splittable_join`` on the same key would still rely on it.
    """
    other = other.filter(isnotnull(key)).withColumnRenamed(key, "_other_key")
    if how in ("inner", "semi"):
        rows = rows.filter(isnotnull(key))
    join_condition = expr(
        f"greatest(`{key}`, `{key}`) = greatest(_other_key, _other_key)"
    )
    return rows.join(other, join_condition, how).drop("_other_key")


def will_be_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the auto-broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the row count is low enough to broadcast.

    Spark's size estimate is based on compressed file size, so millions of ids can appear small.
    Counting stored rows does not read any columns.
    """
    return rows.count() <= MAX_BROADCAST_ROWS


def hint_sort_merge(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which can spill to disk and broadcasts neither side."""
    return rows.hint("merge")


def hint_sort_merge_if_large(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join unless the stored rows pass ``is_broadcastable``."""
    return rows if is_broadcastable(rows) else hint_sort_merge(rows)


def _collect_heavy_keys(key_stats: DataFrame, weight: Column) -> list[Row]:
    """Collect the keys whose ``weight`` exceeds ``ROWS_PER_TASK``.

    With p shuffle partitions, at most the top p keys are collected. Any other key accounts for at
    most 1/p of the total weight, which is the average load per task.
    """
    heavy_keys = key_stats.filter(weight > ROWS_PER_TASK).orderBy(weight.desc())
    return heavy_keys.take(get_shuffle_partitions(key_stats.sparkSession))


def find_hot_keys(rows: DataFrame, key: str, weight: Column) -> list[Hashable]:
    """Return the non-null keys whose total ``weight`` is too large for one task."""
    totals = (
        rows.filter(isnotnull(key)).groupBy(key).agg(F.sum(weight).alias("_weight"))
    )
    return [row[key] for row in _collect_heavy_keys(totals, col("_weight"))]


def _grid(n_left: int, n_right: int, n_tasks: int) -> tuple[int, int]:
    """Return a key's left and right salt bucket counts, keeping the grid cells roughly square."""
    n_cells = min(
        _CELLS_PER_TASK * n_tasks, math.ceil(n_left * n_right / ROWS_PER_TASK)
    )
    n_left_buckets = min(n_cells, math.ceil(math.sqrt(n_cells * n_left / n_right)))
    return n_left_buckets, math.ceil(n_cells / n_left_buckets)


def fan_out_join(
    left: DataFrame, right: DataFrame, key: str, left_sizes: DataFrame | None = None
) -> DataFrame:
    """Run a many-to-many inner join of distinct rows, salting hot keys to spread their output.

    AQE only sees the input size of a join, so it misses keys with moderate counts on each side but
    a huge product. This counts both sides first and splits each hot key's output into a grid: every
    row is salted into one bucket of its own side and replicated to all buckets of the other.
    ``left_sizes`` optionally provides precomputed row counts per key for the left side.
    """
    spark = left.sparkSession
    n_partitions = get_shuffle_partitions(spark)
    left, right = (df.filter(isnotnull(key)) for df in (left, right))
    left_sizes = left.groupBy(key).count() if left_sizes is None else left_sizes
    right_sizes = right.groupBy(key).count()
    # A key missing from one side produces no output, but its rows still have to be shuffled.
    sizes = left_sizes.join(right_sizes, key, "full").toDF(key, "n_left", "n_right")
    hot_keys = _collect_heavy_keys(
        sizes.fillna(1, ["n_left", "n_right"]), expr("double(n_left) * n_right")
    )
    if not hot_keys:
        return left.join(right, key)

    grid_shapes = [
        (value, *_grid(n_left, n_right, n_partitions))
        for value, n_left, n_right in hot_keys
    ]
    schema = (
        StructType([left.schema[key]]).add("_left", "integer").add("_right", "integer")
    )
    salt_grids = broadcast(create_local_dataframe(spark, grid_shapes, schema))

    def salt_and_replicate(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        return (
            df.join(salt_grids, key, "left")
            .fillna(1, [salt_col, other_salt_col])
            .withColumn(salt_col, pmod(F.hash(*df.columns), salt_col))
            .withColumn(
                other_salt_col, explode(sequence(lit(0), col(other_salt_col) - 1))
            )
            .repartition(n_partitions, key, "_left", "_right")
        )

    left, right = salt_and_replicate(left, "_left", "_right"), salt_and_replicate(
        right, "_right", "_left"
    )
    return left.join(right, [key, "_left", "_right"]).drop("_left", "_right")


def flag_duplicates(
    rows: DataFrame,
    key: Sequence[Column | str],
    order: Sequence[Column | str],
    flag_col: str,
    among: Column,
) -> DataFrame:
    """Flag all but the first row per key, considering only rows where ``among`` is true.

    A single window over the key would send all duplicates of a hot key to one task. Instead, rows
    are ranked within each input partition, and only the top rows are compared in a second window.
    """
    global_partition_id = -1
    rank = row_number().over(
        Window.partitionBy(*key, "_entered", "_heat").orderBy(*order)
    )
    return (
        rows.withColumns({"_entered": is_true(among), "_heat": spark_partition_id()})
        .withColumn("_won", col("_entered") & (rank == 1))
        .withColumn(
            "_heat", when(col("_won"), global_partition_id).otherwise(col("_heat"))
        )
        .withColumn(flag_col, col("_entered") & ~(col("_won") & (rank == 1)))
        .drop("_entered", "_heat", "_won")
    )
