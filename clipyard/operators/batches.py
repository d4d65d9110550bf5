"""Split a backlog into batches so that an interrupted run loses at most one batch of work."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clipyard.clock import moment


def split_by_range(df: DataFrame, column: str, n_batches: int) -> list[DataFrame]:
    """Split ``df`` into ``n_batches`` ascending, equal-width ranges of an integer or time column.

    Nulls go to the first batch. Each batch is a simple range filter, which allows pruning with
    Parquet statistics. The split is deterministic.
    """
    if n_batches < 1:
        raise ValueError("There must be at least one batch")
    value = col(column)
    min_val, max_val = df.agg(F.min(value), F.max(value)).first()
    if min_val is None:
        return [df, *[df.limit(0)] * (n_batches - 1)]
    to_literal = moment if isinstance(min_val, datetime) else lit
    bounds = [
        to_literal(min_val + (max_val - min_val) * n // n_batches)
        for n in range(1, n_batches + 1)
    ]
    first = df.filter(value.isNull() | (value <= bounds[0]))
    return [
        first,
        *(
            df.filter((value > lo) & (value <= hi))
            for lo, hi in zip(bounds, bounds[1:])
        ),
    ]
