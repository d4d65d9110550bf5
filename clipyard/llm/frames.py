"""Shared DataFrame helpers for corpus operators. None of them run Python on executors."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
    transform,
)

from clipyard.sources.scratch import materialize

# monotonically_increasing_id stores the row index in its low bits and the partition ID above them.
_INDEX_BITS = 33

_PASSTHROUGH_PREFIX = "row:"


def stash_columns(df: DataFrame, /, **working_cols: Column) -> DataFrame:
    """Add working columns and prefix the input columns to avoid name collisions.

    Unlike struct fields, unused stashed columns are pruned before a shuffle.
    """
    aliased_cols = [column.alias(name) for name, column in working_cols.items()]
    return df.select("*", *aliased_cols).toDF(
        *(_PASSTHROUGH_PREFIX + name for name in df.columns), *working_cols
    )


def stashed_column(name: str) -> Column:
    """Reference an input column that was prefixed by ``stash_columns``."""
    return col(f"`{_PASSTHROUGH_PREFIX}{name.replace('`', '``')}`")


def restore_columns(df: DataFrame, *result_cols: Column | str) -> DataFrame:
    """Restore stashed columns and append ``result_cols``, which replace any with the same name."""
    result_names = {name.lower() for name in df.select(*result_cols).columns}
    original_names = (
        name.removeprefix(_PASSTHROUGH_PREFIX)
        for name in df.columns
        if name.startswith(_PASSTHROUGH_PREFIX)
    )
    restored_cols = [
        stashed_column(name).alias(name)
        for name in original_names
        if name.lower() not in result_names
    ]
    return df.select(*restored_cols, *result_cols)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    The optimizer may inline a named column into an array function's lambda, re-evaluating it for
    every element. Binding the value to a lambda argument prevents this.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def with_exclusive_prefix_sum(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    weight_col: str | None = None,
) -> DataFrame:
    """Add a zero-based ``position`` and ``output_col``, the sum of ``weight_col`` over prior rows.

    Weights default to 1. Rows are range-partitioned by ``order_by`` and materialized, because range
    boundaries are sampled and would differ between evaluations. Only the per-partition totals are
    processed in a single task and broadcast.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_place", monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_range", shiftright("_place", _INDEX_BITS))
    local_index = local_sum = col("_place").bitwiseAND(2**_INDEX_BITS - 1)
    if weight_col:
        local_sum = F.sum(weight_col).over(
            Window.partitionBy("_range").orderBy("_place")
        ) - col(weight_col)

    def sum_prior_partitions(total_col: str) -> Column:
        return (F.sum(total_col).over(Window.orderBy("_range")) - col(total_col)).alias(
            total_col
        )

    partition_totals = sorted_df.groupBy("_range").agg(
        count("*").alias("_rows"), F.sum(weight_col or lit(1)).alias("_weight")
    )
    partition_offsets = partition_totals.select(
        "_range", sum_prior_partitions("_rows"), sum_prior_partitions("_weight")
    )
    return (
        sorted_df.join(broadcast(partition_offsets), "_range")
        .withColumns(
            {
                "position": col("_rows") + local_index,
                output_col: col("_weight") + local_sum,
            }
        )
        .drop("_range", "_place", "_rows", "_weight")
    )
