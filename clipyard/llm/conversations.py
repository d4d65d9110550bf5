"""Shared helpers for conversation operators: ordering turns and hashing large groups."""

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from clipyard.operators.numbering import Order, number_large_groups
from clipyard.operators.skew import splittable_join
from clipyard.sources.scratch import materialize, materialize_with_metrics

EMPTY_SHA256 = hashlib.sha256().hexdigest()


class NumberedTurns(NamedTuple):
    """Turns with a zero-based ``position`` and their conversation's ``n_turns``.

    ``long`` holds any conversations above the block size, and ``longest`` is their maximum length.
    """

    short: DataFrame
    long: DataFrame | None = None
    longest: int = 0

    def all(self) -> DataFrame:
        return self.short if self.long is None else self.short.unionByName(self.long)


def normalize_turns(turns: DataFrame) -> DataFrame:
    """Select the standard turn columns and replace null roles and texts with empty strings."""
    return turns.select("conv_id", "turn", "role", "text").fillna("", ["role", "text"])


def number_turns(
    turns: DataFrame, order_by: Order, block_turns: int = 4096
) -> NumberedTurns:
    """Number the turns within each ``conv_id``, treating null IDs as one conversation.

    Conversations with more than ``block_turns`` rows are range-partitioned and sorted across tasks.
    """
    keyed_turns = turns.withColumn("conversation", struct("conv_id"))
    turn_counts = keyed_turns.groupBy("conversation").agg(count("*").alias("n_turns"))
    long_conversations, metrics = materialize_with_metrics(
        turn_counts.filter(col("n_turns") > block_turns), longest=F.max("n_turns")
    )
    conversation_window = Window.partitionBy("conv_id")
    numbering_cols = {
        "position": row_number()
        .over(conversation_window.orderBy(*order_by))
        .cast("bigint")
        - 1,
        "n_turns": count("*").over(conversation_window),
    }
    if not metrics["longest"]:
        return NumberedTurns(turns.withColumns(numbering_cols))
    short_df = splittable_join(
        keyed_turns, long_conversations, "conversation", "anti"
    ).withColumns(numbering_cols)
    # Break ties by source partition ID so range partitioning can split even duplicate rows.
    long_df = number_large_groups(
        materialize(splittable_join(keyed_turns, long_conversations, "conversation")),
        "conversation",
        [*order_by, spark_partition_id()],
    ).withColumn("position", col("position") - 1)
    return NumberedTurns(
        short_df.drop("conversation"), long_df.drop("conversation"), metrics["longest"]
    )


def with_running_sha256(
    df: DataFrame, key_col: str, order_col: str, separator: str
) -> DataFrame:
    """Replace ``piece`` with ``sha256``, a running hash of each key's non-null pieces joined in order.

    SHA-256 is sequential, so one task reads all pieces for a key, holding one batch at a time.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = hasher = None
        for batch in batches:
            digests = []
            for row_key, piece in zip(
                batch[key_col].to_pylist(), batch["piece"].to_pylist()
            ):
                if hasher is None or row_key != current_key:
                    current_key = row_key
                    hasher = hashlib.sha256()
                    prefix = b""
                if piece is not None:
                    hasher.update(prefix + piece)
                    prefix = separator.encode()
                digests.append(hasher.hexdigest())
            yield batch.drop_columns("piece").append_column(
                "sha256", pa.array(digests, pa.utf8())
            )

    encoded_df = df.withColumn("piece", col("piece").cast("binary"))
    schema = df.drop("piece").withColumn("sha256", lit("")).schema.toNullable()
    return (
        encoded_df.repartition(key_col)
        .sortWithinPartitions(key_col, order_col)
        .mapInArrow(compute_digests, schema)
    )
