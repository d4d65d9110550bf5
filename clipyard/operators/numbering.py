"""Consecutive row numbers and top-k, without sorting a whole table or a hot key in one task."""

from collections.abc import Collection, Hashable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from clipyard.functions.logic import is_true
from clipyard.operators.skew import splittable_join
from clipyard.sources.raw import create_local_dataframe
from clipyard.sources.scratch import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row index in the low bits and the partition id above them.
_INDEX_BITS = 33


def number_rows(
    df: DataFrame, order_by: Order, output_col: str = "position", start: int = 1
) -> DataFrame:
    """Add consecutive row numbers in the given sort order, which should have no ties.

    Rows are range-partitioned and sorted, and each partition is offset by the row count of the
    preceding ones. The sorted rows are materialized because range bounds are sampled and would
    differ between evaluations. Only one count per partition is collected and broadcast.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_place", monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_partition", shiftright("_place", _INDEX_BITS))
    partition_sizes = dict(sorted(sorted_df.groupBy("_partition").count().collect()))
    offsets = zip(partition_sizes, accumulate(partition_sizes.values(), initial=start))
    offsets_df = create_local_dataframe(
        df.sparkSession, offsets, "_partition bigint, _first bigint"
    )
    row_index = col("_place").bitwiseAND(2**_INDEX_BITS - 1)
    joined_df = sorted_df.join(broadcast(offsets_df), "_partition")
    return joined_df.withColumn(output_col, col("_first") + row_index).drop(
        "_partition", "_place", "_first"
    )


def number_large_groups(df: DataFrame, key: str, order_by: Order) -> DataFrame:
    """Add a 1-based ``position`` within each non-null key, for groups of any size."""
    numbered_df = number_rows(df, [key, *order_by], "_number")
    group_offsets = numbered_df.groupBy(key).agg(F.min("_number").alias("_start"))
    position = col("_number") - col("_start") + 1
    numbered_df = splittable_join(numbered_df, group_offsets, key).withColumn(
        "position", position
    )
    return numbered_df.drop("_number", "_start")


def number_groups(
    df: DataFrame, key: str, order_by: Order, hot_keys: Collection[Hashable]
) -> DataFrame:
    """Add a 1-based ``position`` per key. Only ``hot_keys`` use the costlier range partitioning."""
    position = (
        row_number().over(Window.partitionBy(key).orderBy(*order_by)).cast("bigint")
    )
    if not hot_keys:
        return df.withColumn("position", position)
    is_hot_key = col(key).isin(list(hot_keys))
    non_skewed_df = df.filter(~is_true(is_hot_key)).withColumn("position", position)
    return non_skewed_df.unionByName(
        number_large_groups(df.filter(is_hot_key), key, order_by)
    )


def top_n_per_group(df: DataFrame, key: str, order_by: Order, limit: int) -> DataFrame:
    """Return the first ``limit`` rows of each non-null key, with their ``position``.

    Up to ``windowGroupLimitThreshold``, Spark applies the limit in every task before the shuffle, so
    few rows are shuffled even for a hot key. Larger limits use range-partitioned numbering instead.
    """
    df = df.filter(isnotnull(key))
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return number_large_groups(df, key, order_by).filter(col("position") <= limit)
    return (
        df.withColumn(
            "position", row_number().over(Window.partitionBy(key).orderBy(*order_by))
        )
        .filter(col("position") <= limit)
        .withColumn("position", col("position").cast("bigint"))
    )
