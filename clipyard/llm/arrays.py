"""Conversions between task-local NumPy arrays and Spark rows."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, lit, pmod

CELL_SCHEMA = "cell bigint, value double"

# For steps that expand a batch to several times its size, since workers retain their peak memory.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

# 2^64 divided by the golden ratio, the Fibonacci hashing multiplier.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def hash_to_buckets(keys: np.ndarray, bits: int) -> np.ndarray:
    """Hash each unsigned 64-bit key to a bucket index below ``2**bits``."""
    return ((keys * _GOLDEN_RATIO_64) >> np.uint64(64 - bits)).view(np.int64)


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit keys with SplitMix64, a bijective mixer with full avalanche."""
    keys = keys + _GOLDEN_RATIO_64
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)


def rows_to_list_array(rows: Sequence[np.ndarray]) -> pa.Array:
    """Convert variable-length rows of 64-bit integers to an Arrow list array."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, np.int64), *rows])
    )


def list_array_to_rows(lists: pa.Array) -> list[np.ndarray]:
    """Split an Arrow list array into one NumPy array per row."""
    return np.split(
        lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
    )[:-1]


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index repeated by its count, and the matching offsets from 0 to count - 1."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def to_sparse_cells(array: np.ndarray) -> pa.RecordBatch:
    """Return the nonzero entries of an array as ``CELL_SCHEMA`` rows."""
    indices = np.flatnonzero(array)
    return pa.record_batch(
        {"cell": indices, "value": array.ravel()[indices].astype(np.float64)}
    )


def sum_cells(cells_df: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum ``CELL_SCHEMA`` rows in Spark into a dense array. ``shape`` bounds the collected size."""
    sums = cells_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total


def aggregate_to_array(
    df: DataFrame,
    shape: tuple[int, ...],
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Aggregate a DataFrame into a fixed-shape array. ``accumulate`` adds each batch in place."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            accumulate(total, batch)
        yield to_sparse_cells(total)

    return sum_cells(df.mapInArrow(aggregate_partition, CELL_SCHEMA), shape)


def might_contain(value: Column, hashes_df: DataFrame, max_bits: int = 27) -> Column:
    """Test whether a 64-bit hash is in ``hashes_df``, with false positives but no false negatives.

    Use as a join prefilter to avoid shuffling wide rows that will not match. The hashes are
    broadcast as a bitmap of at most ``2**max_bits`` bits; false positives increase as it saturates.
    """
    n_bits = 2 ** min(max_bits, (64 * hashes_df.count()).bit_length() + 1)
    bit = pmod(hashes_df.columns[0], lit(n_bits)).alias("bit")
    words = hashes_df.select(bit).groupBy(expr("bit div 64 AS word"))
    words = words.agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")).toArrow()
    bitmap = np.zeros(n_bits // 64 + 1, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    bitmap = hashes_df.sparkSession.sparkContext.broadcast(bitmap)

    @arrow_udf("boolean")
    def is_set(values: pa.Array) -> pa.Array:
        word_index, bit_offset = np.divmod(values.to_numpy() % n_bits, 64)
        return pa.array(bitmap.value[word_index] >> bit_offset & 1 == 1)

    return is_set(value)
