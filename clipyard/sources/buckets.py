"""Hash-bucketed storage for looking up a batch of keys in a large dataset.

Built on Spark's bucketed tables. A small batch uses bucket pruning to read only the buckets for its
keys. A large batch is shuffled to match the bucket layout, so stored rows are never shuffled. Spark
can only prune buckets on a single column, so the key hash is stored and used as the bucket column.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64
from pyspark.sql.types import StructType

from clipyard.functions.logic import all_not_null
from clipyard.functions.text import is_collated
from clipyard.session import get_fixed_partition_count
from clipyard.sources import catalog
from clipyard.sources.scratch import create_scratch_folder

_HASH = "_key_hash"

# At this many keys per bucket, only 2% of buckets can be skipped, so pruning no longer helps.
_MAX_PRUNING_KEYS = 4

# Up to this many keys per bucket, use a shuffled hash join: each task holds its partition of the
# batch in memory, which avoids sorting the stored rows.
_MAX_HASHED_KEYS = 2_000_000


class BucketSpec(NamedTuple):
    """The key columns and bucket count of a bucketed dataset."""

    key: Sequence[str]
    n_buckets: int

    def write(self, rows: DataFrame, path: str) -> None:
        """Write a new directory with at most one file per bucket. Keys should not be skewed."""
        if any(is_collated(rows.schema[column].dataType) for column in self.key):
            raise ValueError(
                "Collated text cannot be bucketed, as equal values hash differently"
            )
        hashed_df = rows.withColumn(_HASH, xxhash64(*self.key)).repartition(
            self.n_buckets, _HASH
        )
        with _temporary_table_name(rows.sparkSession) as table_name:
            writer = hashed_df.write.bucketBy(self.n_buckets, _HASH).sortBy(_HASH)
            writer.saveAsTable(table_name, "parquet", path=path, compression="zstd")


@dataclass(frozen=True)
class BucketedDataset:
    """A dataset stored in directories that were written with the same ``BucketSpec``."""

    spark: SparkSession
    schema: StructType
    buckets: BucketSpec
    folders: Sequence[str]

    @contextmanager
    def matching(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the rows whose key occurs in ``batch_df``, valid only within the ``with`` block.

        Keys containing a null never match. At most four hashes per bucket are collected to the
        driver.
        """
        key, n_buckets = self.buckets
        cast_key_columns = (
            col(column).cast(self.schema[column].dataType).alias(column)
            for column in key
        )
        keys_df = (
            batch_df.filter(all_not_null(*key)).select(*cast_key_columns).distinct()
        )
        keys_df = keys_df.select(
            xxhash64(*key).alias("_hash"), struct(*key).alias("_wanted")
        )
        n_keys = keys_df.count()
        with _temporary_table_name(self.spark) as table_name:
            stored_df = self._as_table(table_name)
            if n_keys <= _MAX_PRUNING_KEYS * n_buckets:
                hashes = ", ".join(
                    f"{row[0]}L" for row in keys_df.select("_hash").collect()
                )
                stored_df = stored_df.filter(
                    f"{_HASH} IN ({hashes})" if hashes else "false"
                )
            if n_keys <= _MAX_HASHED_KEYS * n_buckets:
                keys_df = keys_df.hint("shuffle_hash")
            # Use BETWEEN because an equality would add a second join key and shuffle both sides.
            is_same_key = struct(*key).between(col("_wanted"), col("_wanted"))
            matched_df = stored_df.join(
                keys_df, (col(_HASH) == col("_hash")) & is_same_key, "semi"
            )
            yield matched_df.select(self.schema.names)

    def _as_table(self, table_name: str) -> DataFrame:
        catalog.create_partitioned_table(
            self.spark,
            table_name,
            StructType([*self.schema]).add(_HASH, "long"),
            self.folders,
            clustering=f"CLUSTERED BY ({_HASH}) INTO {self.buckets.n_buckets} BUCKETS",
        )
        return self.spark.table(table_name)


def materialize_bucketed(rows: DataFrame, key: Sequence[str]) -> BucketedDataset:
    """Eagerly materialize ``rows`` as a bucketed dataset that lasts until the application ends."""
    spark = rows.sparkSession
    bucket_spec = BucketSpec(key, get_fixed_partition_count(spark))
    path = f"{create_scratch_folder(spark).path}/rows"
    bucket_spec.write(rows, path)
    return BucketedDataset(spark, rows.schema, bucket_spec, [path])


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit.

    A table is required because bucketing can only be declared in the catalog.
    """
    table_name = f"clipyard_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
