"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Lineage is cut by writing Parquet there. The files outlive any executor, and unlike a checkpointed
RDD they give the optimizer a true size, so a small result can be broadcast and a large one is not.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from clipyard.sources.files import OwnedFolder, qualify_path


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach"
    )


def make_unique_path(spark: SparkSession, label: str, parent: str | None = None) -> str:
    """Return a unique path under ``parent``, which defaults to the shared folder."""
    return f"{parent or get_shared_folder(spark)}/clipyard-{label}-{uuid.uuid4().hex}"


def _write_and_read(
    spark: SparkSession, rows: DataFrame, folder: OwnedFolder
) -> DataFrame:
    path = f"{folder.path}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def create_scratch_folder(spark: SparkSession) -> OwnedFolder:
    """Create a scratch folder that is deleted when the application exits."""
    folder = OwnedFolder(spark, qualify_path(spark, make_unique_path(spark, "scratch")))
    folder.remove_on_exit()
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. The files last until the application exits."""
    return _write_and_read(
        rows.sparkSession, rows, create_scratch_folder(rows.sparkSession)
    )


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


@contextmanager
def materialized_for(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` and yield them in the ``spark`` session, deleting the files on exit."""
    folder = OwnedFolder(spark, make_unique_path(spark, "scratch"))
    try:
        yield _write_and_read(spark, rows, folder)
    finally:
        folder.remove()
