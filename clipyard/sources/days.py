"""Date partitioning on a timestamp column, with one directory per date."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, spark_partition_id

from clipyard.session import get_fixed_partition_count

# The placeholder Spark uses for a null partition value in directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class DatePartitionSpec(NamedTuple):
    """The source ``timestamp_ntz`` column and the name of the derived date partition column.

    Rows with a null timestamp go to a separate partition.
    """

    time: str
    name: str

    def date(self) -> Column:
        return col(self.time).cast("date").alias(self.name)

    def cluster(self, rows: DataFrame) -> DataFrame:
        """Range-partition rows to limit files per date while splitting large dates across tasks."""
        n_partitions = get_fixed_partition_count(rows.sparkSession)
        return rows.repartitionByRange(n_partitions, self.time, spark_partition_id())

    def write(self, rows: DataFrame, path: str) -> None:
        rows.select("*", self.date()).write.parquet(
            path, partitionBy=self.name, compression="zstd"
        )


def parse_partition_date(partition_path: str) -> str | None:
    """Return the date in a partition path (e.g. 2019-02-01), or ``None`` for the null partition."""
    partition_value = partition_path.rpartition("=")[2]
    return None if partition_value == _NULL_PARTITION else partition_value
