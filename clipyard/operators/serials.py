"""Batch inserts with row-by-row semantics for tables with an auto-increment id and a unique column."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from clipyard.errors import SQLSTATE_INTEGRITY_VIOLATION
from clipyard.functions.text import normalize_unique_key
from clipyard.operators import rules
from clipyard.operators.changes import assign_ids, with_defaults
from clipyard.operators.skew import splittable_join
from clipyard.schema.spec import Table
from clipyard.sources.scratch import materialize
from clipyard.sources.store import Step


def insert_in_order(
    step: Step, table: Table, batch: DataFrame, order_col: str, as_of: datetime
) -> DataFrame:
    """Append a batch ordered by ``order_col`` (no ties), assigning sequential ids to accepted rows.

    A row is quarantined as ``not_null`` if it lacks a required value, and as ``duplicate`` if its
    unique key, under that field's collation, matches an existing row or an earlier accepted row.
    Nulls never conflict, rejected rows do not consume ids, and omitted columns take their defaults.

    Returns each row's ``order_col``, error columns and ``id``: the assigned id, or the lowest
    conflicting id for a duplicate. Keys are deduplicated before they are joined to the existing rows
    and numbered, so a heavily duplicated value does not become a hot key.
    """
    unique_fields = [field for field in table.fields if field.unique]
    if len(unique_fields) != 1 or "id" in batch.columns:
        raise ValueError(
            "The table needs exactly one unique column, and the batch no ids"
        )
    unique_key = normalize_unique_key(
        col(unique_fields[0].name), unique_fields[0].collation
    )
    df = with_defaults(batch, table, as_of, keep=[order_col]).drop("id")
    validated_df = rules.reject_where(df, rules.not_null(*table.required_columns))

    # Group rows by unique key. Nulls never conflict, so each row with a null key gets its own group.
    null_key_group = when(rules.is_valid() & unique_key.isNull(), col(order_col))
    validated_df = validated_df.withColumns(
        {"_value": when(rules.is_valid(), unique_key), "_alone": null_key_group}
    )
    batch_keys = validated_df.filter(rules.is_valid()).groupBy("_value", "_alone")
    batch_keys = materialize(batch_keys.agg(F.min(order_col).alias("_first_turn")))
    existing_df = step.read(table.name) if table.name in step else None
    batch_keys = assign_ids(
        materialize(_with_existing_ids(batch_keys, existing_df, unique_key)),
        ["_first_turn"],
        existing_df,
    )

    ids_by_key = batch_keys.select("_value", "_first_turn", "_taken", "id")
    null_key_ids = batch_keys.select("_alone", col("id").alias("_own_id"))
    validated_df = splittable_join(validated_df, ids_by_key, "_value", "left")
    if not unique_fields[0].required:
        validated_df = splittable_join(validated_df, null_key_ids, "_alone", "left")
        validated_df = validated_df.withColumn("id", coalesce("id", "_own_id"))
    is_duplicate = col("_taken") | (col(order_col) > col("_first_turn"))
    validated_df = rules.reject_where(
        validated_df,
        rules.Rule(SQLSTATE_INTEGRITY_VIOLATION, "duplicate", is_duplicate),
    )
    validated_df = materialize(
        validated_df.select(*table.columns, order_col, *rules.ERROR_COLUMNS)
    )

    output_df = validated_df.withColumn("id", when(rules.is_valid(), col("id")))
    step.route(
        table.name,
        output_df,
        ~rules.is_valid(),
        notes=[order_col, *rules.ERROR_COLUMNS],
    )
    return validated_df.select(order_col, "id", *rules.ERROR_COLUMNS)


def _with_existing_ids(
    batch_keys: DataFrame, existing_df: DataFrame | None, unique_key: Column
) -> DataFrame:
    """Add ``_taken`` (whether the key already exists) and the lowest existing ``id`` for each key."""
    if existing_df is None:
        return batch_keys.withColumns(
            {"id": lit(None).cast("bigint"), "_taken": lit(False)}
        )
    matched_df = splittable_join(
        existing_df.select(unique_key.alias("_value"), "id"),
        batch_keys,
        "_value",
        "semi",
    )
    existing_ids = matched_df.groupBy("_value").agg(
        F.min("id").alias("id"), count("*").alias("_holders")
    )
    batch_keys = splittable_join(batch_keys, existing_ids, "_value", "left")
    return batch_keys.withColumn("_taken", isnotnull("_holders")).drop("_holders")
