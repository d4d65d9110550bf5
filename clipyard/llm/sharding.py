"""Hilbert curve sharding, which enables file skipping for filters on any of several columns.

Each dimension is bucketed by its exact quantiles. Rows are sorted by the Hilbert index of their
grid cell and split into contiguous ranges. A contiguous range of the curve is a compact region, so
every shard covers a narrow range in every dimension.
"""

from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from clipyard.llm.frames import (
    stash_columns,
    restore_columns,
    with_exclusive_prefix_sum,
)
from clipyard.session import run_concurrently
from clipyard.sources.scratch import materialize_with_metrics


def hilbert_index(coords: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each column of ``coords`` (Skilling, 2004)."""
    axes = coords.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            in_upper_half = (axis >> level & 1).astype(bool)
            swap_mask = np.where(in_upper_half, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(in_upper_half, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits form a Gray code; decode it with a running XOR.
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    key: str = "doc_id",
    size: Column | None = None,
    bits: int = 6,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, a gapless zero-based row number per shard.

    Shard row counts differ by at most one. If ``size`` is given, each shard's total size is instead
    within one row's size of the mean; a size that is null or below 1 is treated as 1.

    A dimension is a column of any orderable type, sorted nulls first into ``2**bits`` buckets.
    Rows within a grid cell are ordered by ``key``, so even a heavily skewed cell is spread across
    tasks and shards. Rows with null or duplicate keys still get distinct slots.
    """
    if not 0 < len(dimensions) * bits < 64:
        raise ValueError("The dimensions must have between 1 and 63 bits in all")

    @arrow_udf("bigint")
    def compute_curve_index(*coords: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(np.stack([axis.to_numpy() for axis in coords]), bits)
        )

    buckets = run_concurrently(
        df.sparkSession, lambda name: _quantile_bucket(df, name, bits), dimensions
    )
    weight = lit(1) if size is None else greatest(size, lit(1))
    indexed = stash_columns(
        df,
        curve_index=compute_curve_index(*buckets),
        key=col(key),
        weight=weight.cast("long"),
    )
    # Break ties by content hash so that only exact duplicates depend on read order.
    content_hash = xxhash64(struct("*").cast("string"))
    indexed = indexed.withColumns(
        {"content": content_hash, "copy": monotonically_increasing_id()}
    )
    sort_keys = ["curve_index", "key", "content", "copy"]
    ranked = with_exclusive_prefix_sum(
        indexed, sort_keys, "before", None if size is None else "weight"
    )

    total_weight = ranked.agg(F.sum("weight")).first()[0] or 1
    twice_midpoint = "CAST(2 * before + weight AS DECIMAL(20))"
    ranked = ranked.withColumn(
        "shard", expr(f"int({twice_midpoint} * {n_shards} DIV {2 * total_weight})")
    )
    shard_starts = ranked.groupBy("shard").agg(F.min("position").alias("first"))
    slot = (col("position") - col("first")).alias("slot")
    return restore_columns(
        ranked.join(broadcast(shard_starts), "shard"), "curve_index", "shard", slot
    )


def write_shards(
    sharded_df: DataFrame, dimensions: Sequence[str], path: str
) -> DataFrame:
    """Write the rows partitioned by shard along with a manifest, and return the manifest.

    It lists each ``shard`` with its ``n_rows`` and its ``lowest`` and ``highest`` dimension values.
    """
    spark = sharded_df.sparkSession
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(f"{path}/rows")
    written_df = spark.read.schema(sharded_df.schema).parquet(f"{path}/rows")
    written_df.groupBy("shard").agg(
        count("*").alias("n_rows"),
        struct(*(F.min(name).alias(name) for name in dimensions)).alias("lowest"),
        struct(*(F.max(name).alias(name) for name in dimensions)).alias("highest"),
    ).write.parquet(f"{path}/manifest")
    sharded_df.limit(0).write.parquet(f"{path}/schema")
    return spark.read.parquet(f"{path}/manifest")


def read_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple[Any, Any]]
) -> DataFrame:
    """Read rows within the inclusive dimension ``ranges``, using the manifest to prune shards."""
    manifest = spark.read.parquet(f"{path}/manifest")
    df = spark.read.schema(spark.read.parquet(f"{path}/schema").schema).parquet(
        f"{path}/rows"
    )
    for name, (low, high) in ranges.items():
        manifest = manifest.filter(
            (col("lowest")[name] <= high) & (col("highest")[name] >= low)
        )
        df = df.filter(col(name).between(low, high))
    return df.filter(
        col("shard").isin([shard for (shard,) in manifest.select("shard").collect()])
    )


def _quantile_bucket(df: DataFrame, dimension: str, bits: int) -> Column:
    """Assign each value to one of ``2**bits`` equal-frequency buckets based on its mid-rank.

    Only the minimum value of each bucket is collected to the driver.
    """
    counts = df.groupBy(col(dimension).alias("value")).agg(count("*").alias("n"))
    counts, stats = materialize_with_metrics(counts, total=F.sum("n"))
    quantile = (col("before") + col("n") / 2) / (stats["total"] or 1)
    lower_bounds = (
        with_exclusive_prefix_sum(counts, ["value"], "before", "n")
        .filter(isnotnull("value"))
        .groupBy(floor(quantile * 2**bits))
        .agg(F.min("value"))
    )

    def build_binary_search(buckets: list) -> Column:
        if len(buckets) == 1:
            return lit(buckets[0][0])
        mid = len(buckets) // 2
        bound = lit(buckets[mid][1]).cast(counts.schema["value"].dataType)
        upper_branch = when(col(dimension) >= bound, build_binary_search(buckets[mid:]))
        return upper_branch.otherwise(build_binary_search(buckets[:mid]))

    return build_binary_search([(0, None), *sorted(lower_bounds.collect())])
