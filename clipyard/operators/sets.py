"""Helpers for combining DataFrames row-wise."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from clipyard.sources.raw import create_local_dataframe


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union one or more DataFrames by column name, optionally filling missing columns with null."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def count_by_table(inputs: Iterable[tuple[str, str, DataFrame]]) -> DataFrame:
    """Count the rows of DataFrames given as ``(table name, measure, DataFrame)`` tuples.

    Returns one row per ``table_name``, including empty tables, with a column per measure.
    """
    table_names, measures, dfs = zip(*inputs)
    tagged_dfs = (df.select(lit(index)).toDF("part") for index, df in enumerate(dfs))
    counts = union_all(tagged_dfs).groupBy("part").count()
    labels = create_local_dataframe(
        counts.sparkSession,
        zip(range(len(dfs)), table_names, measures),
        "part int, table_name string, measure string",
    )
    return (
        labels.join(counts, "part", "left")
        .groupBy("table_name")
        .pivot("measure", list(dict.fromkeys(measures)))
        .sum("count")
        .fillna(0)
    )
