"""DELETE and UPDATE on a date-partitioned table, rewriting only the affected partitions."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit

from clipyard.functions.logic import is_true
from clipyard.operators.changes import delete_where, update_where, would_change
from clipyard.sources.raw import create_local_dataframe
from clipyard.sources.store import Step


@dataclass(frozen=True)
class PartitionChange:
    """A delete followed by an update of the remaining rows.

    ``prepare`` may add columns used by the conditions and must return one row per input row.
    ``on_days`` is a partition filter that may only reference the date. Partitions that do not match
    it are neither read nor changed.
    """

    delete_where: Column = field(default_factory=partial(lit, False))
    update_where: Column = field(default_factory=partial(lit, True))
    assignments: Mapping[str, Column] = field(default_factory=dict)
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df
    on_days: Column = field(default_factory=partial(lit, True))


def apply_partition_change(
    step: Step, table: str, change: PartitionChange
) -> DataFrame:
    """Apply a change and return the ``n_deleted`` and ``n_updated`` counts per affected partition.

    A first pass reads only the columns the change references and collects one row per partition
    with actual changes. Only those partitions are rewritten. A fully deleted partition is dropped
    without a second read, and a row whose timestamp is updated moves to its new partition.
    """
    partitioning = step.days(table)
    stored_days = create_local_dataframe(
        step.spark, zip(step.stored_days(table)), "_day string"
    )
    partitions = stored_days.withColumn(partitioning.name, col("_day").cast("date"))
    candidate_days = [
        row[0] for row in partitions.filter(change.on_days).select("_day").collect()
    ]

    is_deleted = is_true(change.delete_where)
    is_updated = ~is_deleted & would_change(change.update_where, change.assignments)
    counts_df = (
        change.prepare(step.read_days(table, candidate_days))
        .groupBy(partitioning.date().cast("string").alias("day"))
        .agg(
            count_if(is_deleted).alias("n_deleted"),
            count_if(is_updated).alias("n_updated"),
            count_if(~is_deleted).alias("n_left"),
        )
        .filter("n_deleted + n_updated > 0")
    )
    counts = counts_df.collect()
    if counts:
        df = change.prepare(
            step.read_days(table, [row.day for row in counts if row.n_left])
        )
        df = update_where(
            delete_where(df, is_deleted), change.update_where, change.assignments
        )
        step.drop_days(table, [row.day for row in counts])
        step.append_by_day(
            table,
            partitioning.cluster(df.select(step.schema(table).names)),
            partitioning,
        )
    return create_local_dataframe(step.spark, counts, counts_df.schema).select(
        col("day").cast("date").alias(partitioning.name), "n_deleted", "n_updated"
    )
