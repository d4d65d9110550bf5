"""Lookup joins that never duplicate input rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    count,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    when,
)

from clipyard.functions.text import collated
from clipyard.operators.sets import union_all
from clipyard.operators.skew import splittable_join
from clipyard.schema.spec import Field


def child_key(reference: Field) -> Column:
    """Return the child-side join key of a foreign key, with its collation applied."""
    return collated(col(reference.name), reference.collation)


def parent_key(reference: Field) -> Column:
    """Return the parent-side join key of a foreign key, with its collation applied."""
    return collated(col(reference.parent_column), reference.collation)


def filter_matched(df: DataFrame, column: str, parent_df: DataFrame) -> DataFrame:
    """Return the rows whose ``column`` matches a parent ``id``."""
    return splittable_join(df, parent_df.select("id").toDF(column), column, "semi")


def filter_unmatched(df: DataFrame, column: str, parent_df: DataFrame) -> DataFrame:
    """Return the rows whose ``column`` is null or does not match any parent ``id``."""
    return splittable_join(df, parent_df.select("id").toDF(column), column, "anti")


def flag_matched(
    df: DataFrame,
    column: str,
    parent_df: DataFrame,
    flag_col: str,
    unique: bool = False,
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether ``column`` matches a parent ``id``.

    Parent ids may contain duplicates. If they are known not to, set ``unique`` to skip deduplication.
    """
    ids = parent_df.select("id") if unique else parent_df.select("id").distinct()
    ids = ids.select("id", lit(True)).toDF(column, flag_col)
    return splittable_join(df, ids, column, "left").withColumn(
        flag_col, isnotnull(flag_col)
    )


def count_by_key(df: DataFrame, key: str, count_col: str) -> DataFrame:
    """Return each ``key`` with its row count in ``count_col``."""
    return df.groupBy(key).agg(count("*").alias(count_col))


def count_tables_by_key(key: str, **tables: DataFrame) -> DataFrame:
    """Count rows per ``key`` in a single aggregation, with one count column per named table."""
    tagged_dfs = (
        df.select(key, lit(index)).toDF(key, "_table")
        for index, df in enumerate(tables.values())
    )
    count_exprs = [expr(f"count_if(_table = {index})") for index in range(len(tables))]
    return union_all(tagged_dfs).groupBy(key).agg(*count_exprs).toDF(key, *tables)


def attach_counts(df: DataFrame, key: str, counts: DataFrame) -> DataFrame:
    """Join per-key counts or sums to ``df``, which has one row per key, defaulting to 0."""
    measures = [name for name in counts.columns if name != key]
    return (
        df.join(counts, key, "left").select(*df.columns, *measures).fillna(0, measures)
    )


def lookup_unique_match(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    value_col: str,
    strict: bool = False,
    key_is_unique: bool = False,
) -> DataFrame:
    """Look up ``key``, adding ``n_matches`` and ``value_col`` (null unless exactly one row matches).

    With ``strict``, an ambiguous match fails the query instead. Duplicate lookup keys that ``df``
    never references are ignored. If keys are unique in ``df``, the join cannot be skewed, and
    setting ``key_is_unique`` saves a shuffle.
    """
    matches = lookup_df.groupBy(key).agg(
        count("*").alias("n_matches"), F.max(value_col).alias(value_col)
    )
    join_fn = type(df).join if key_is_unique else splittable_join
    joined_df = join_fn(df, matches, key, "left").fillna(0, ["n_matches"])
    n_matches = col("n_matches")
    if strict:
        # Assert in a filter so the check runs even if the value column is never read.
        error_message = format_string(
            f"The lookup of {key} = %s matches %s rows", key, n_matches
        )
        joined_df = joined_df.filter(isnull(assert_true(n_matches <= 1, error_message)))
    return joined_df.withColumn(value_col, when(n_matches == 1, col(value_col)))


def translate(
    df: DataFrame,
    lookup_df: DataFrame,
    key_col: str,
    value_col: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Map columns through a lookup table from ``key_col`` to ``value_col``.

    For each ``source: target`` in ``columns``, looks up ``source`` and adds the result as ``target``.
    This behaves like a scalar subquery: no match gives null, and multiple matches are an error.
    """
    for source, target in columns.items():
        mapping_df = lookup_df.select(
            col(key_col).alias(source), col(value_col).alias(target)
        )
        df = lookup_unique_match(df, mapping_df, source, target, strict=True).drop(
            "n_matches"
        )
    return df
