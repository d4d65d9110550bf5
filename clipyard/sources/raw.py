"""Readers for raw tables. Schemas are always explicit, never inferred."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clipyard.schema.spec import Table
from clipyard.schema.tables import RAW_TABLES, VIDEO_CATEGORY_LINKS, VIDEOS
from clipyard.sources import files


def table_path(data_dir: str, table: Table) -> str:
    """Return the path of a raw table, which may be a Parquet file or a directory of them."""
    return f"{data_dir}/{table.name}.parquet"


def list_raw_tables(spark: SparkSession, data_dir: str) -> list[Table]:
    """Return the raw tables present in ``data_dir``."""
    file_names = files.list_names(spark, data_dir)
    return [table for table in RAW_TABLES if f"{table.name}.parquet" in file_names]


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a raw table. Category links have no source files and are exploded from videos."""
    if table == VIDEO_CATEGORY_LINKS:
        return read_table(spark, data_dir, VIDEOS).select(
            col("id").alias("video_id"), explode("category_ids").alias("category_id")
        )
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def read_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[Table]
) -> dict[Table, DataFrame]:
    """Read several raw tables into a dict keyed by table definition."""
    return {table: read_table(spark, data_dir, table) for table in tables}


def read_inbox_stream(
    spark: SparkSession, inbox_dir: str, table: Table, max_batch_bytes: int = 16 * 2**30
) -> DataFrame:
    """Stream the Parquet files that arrive anywhere under ``<inbox_dir>/<table name>``.

    A backlog is processed in micro-batches of about ``max_batch_bytes``. This bounds the data a
    skewed key can send to a single task, regardless of stream lag.
    """
    return (
        spark.readStream.schema(table.schema)
        .option("recursiveFileLookup", True)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(f"{inbox_dir}/{table.name}")
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows.

    Converting through Arrow produces a local relation of known size that can be read without a
    Python worker.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
