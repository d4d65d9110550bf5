"""Validate incoming rows against rules and append only the valid ones.

Validated rows have ``error_code`` and ``error_message`` columns, both null for a valid row. The
``reject_*`` functions can be chained: each applies only to rows that are still valid, so the first
violation is the one reported.

Full rows are expensive to shuffle and violations are rare, so the violating keys are found first by
aggregating only the key columns, and then materialized. This gives Spark accurate size statistics,
so it can broadcast the keys in the usual case where there are few.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from clipyard.errors import (
    SQLSTATE_BUSINESS_RULE_VIOLATION,
    SQLSTATE_INTEGRITY_VIOLATION,
    SQLSTATE_TRANSACTION_ROLLBACK,
    SQLSTATE_STRING_TOO_LONG,
    ConstraintError,
)
from clipyard.functions.logic import all_of, all_not_null, any_of
from clipyard.functions.text import normalize_unique_key, is_collated, is_longer_than
from clipyard.operators.changes import update_where
from clipyard.operators.lookups import (
    child_key,
    flag_matched,
    filter_matched,
    parent_key,
)
from clipyard.operators.numbering import Order
from clipyard.operators.skew import (
    is_broadcastable,
    flag_duplicates,
    hint_sort_merge,
    hint_sort_merge_if_large,
    splittable_join,
    will_be_broadcast,
)
from clipyard.operators.violations import find_missing_parents
from clipyard.schema.spec import Field, Table
from clipyard.sources.scratch import materialize, materialized_for
from clipyard.sources.store import Step, TableStore, quarantine_table_name

ERROR_COLUMNS = ("error_code", "error_message")

# How to handle a batch with invalid rows. quarantine: reject only the invalid rows. reject_batch:
# append nothing, and also quarantine the valid rows as rolled_back. fail: raise an error before
# anything is written.
OnViolation = Literal["quarantine", "reject_batch", "fail"]


@dataclass(frozen=True)
class Rule:
    """A condition that rejects a row when true, with the error code and message to report."""

    code: str
    message: str
    broken: Column


def not_null(*columns: str) -> Rule:
    return Rule(SQLSTATE_INTEGRITY_VIOLATION, "not_null", ~all_not_null(*columns))


def not_all_null(columns: Sequence[str], message: str) -> Rule:
    return Rule(
        SQLSTATE_BUSINESS_RULE_VIOLATION,
        message,
        all_of(isnull(name) for name in columns),
    )


def within_lengths(max_lengths: Mapping[str, int]) -> Rule:
    is_too_long = any_of(
        is_longer_than(name, limit) for name, limit in max_lengths.items()
    )
    return Rule(SQLSTATE_STRING_TOO_LONG, "too_long", is_too_long)


def is_valid() -> Column:
    """Return a predicate that is true for validated rows with no violation."""
    return isnull("error_code")


def violation_messages(*rules: Rule) -> Column:
    """Return an array with the message of every rule a row violates, in the order given."""
    return array_compact(array([when(rule.broken, rule.message) for rule in rules]))


def reject_where(df: DataFrame, *rules: Rule) -> DataFrame:
    """Apply row-level rules, recording each row's first violation in the error columns."""
    if "error_code" not in df.columns:
        df = df.withColumns({name: lit(None).cast("string") for name in ERROR_COLUMNS})
    codes = [when(rule.broken, rule.code) for rule in rules]
    messages = [when(rule.broken, rule.message) for rule in rules]
    return df.withColumns(
        {
            "error_code": coalesce("error_code", *codes),
            "error_message": coalesce("error_message", *messages),
        }
    )


def _foreign_key_rule(
    column: str, is_violated: Column, parent_column: str = "id"
) -> Rule:
    return Rule(
        SQLSTATE_INTEGRITY_VIOLATION,
        f"unknown_{column.removesuffix(f'_{parent_column}')}",
        is_violated,
    )


def reject_unknown_references(
    df: DataFrame, column: str, parent_df: DataFrame
) -> DataFrame:
    """Reject non-null references matching no parent id, e.g. as ``unknown_user`` for ``user_id``."""
    rule = _foreign_key_rule(column, isnotnull(column) & ~col("_known"))
    return reject_where(flag_matched(df, column, parent_df, "_known"), rule).drop(
        "_known"
    )


def reject_orphans(
    df: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Validate raw rows against a table's not-null constraints, then each of its foreign keys.

    Parent keys may contain duplicates. Parent size affects only the query plan: small parents are
    joined directly to the rows, while for large parents the missing keys are computed first.
    """
    validated_df = reject_where(df, not_null(*table.required_columns))
    for field in map(table.field, table.foreign_keys):
        parent_keys = parents[field.references].select(parent_key(field).alias("id"))
        validated_df = validated_df.withColumn("_value", child_key(field))
        if will_be_broadcast(parent_keys) and is_broadcastable(parent_keys):
            validated_df = flag_matched(validated_df, "_value", parent_keys, "_found")
            is_orphan = isnotnull("_value") & ~col("_found")
        else:
            child_keys = df.select(child_key(field).alias("id"))
            missing_keys = find_missing_parents(
                child_keys, "id", hint_sort_merge(parent_keys)
            )
            missing_keys = hint_sort_merge_if_large(
                materialize(missing_keys.selectExpr("missing_id AS id"))
            )
            validated_df = flag_matched(
                validated_df, "_value", missing_keys, "_found", unique=True
            )
            is_orphan = col("_found")
        rule = _foreign_key_rule(field.name, is_orphan, field.parent_column)
        validated_df = reject_where(validated_df, rule).drop("_value", "_found")
    return validated_df


def _compact_key(df: DataFrame, key: Sequence[Column]) -> Column:
    """Return the key's hash, or the key itself if collated, as equal keys may then differ in bytes."""
    if any(is_collated(field.dataType) for field in df.select(*key).schema):
        return key[0] if len(key) == 1 else struct(*key)
    return xxhash64(*key)


def find_duplicate_keys(df: DataFrame, key: Sequence[Column]) -> DataFrame:
    """Return the keys that occur more than once, in compact form for ``reject_duplicates``."""
    non_null_df = df.filter(all_of(column.isNotNull() for column in key))
    counts = non_null_df.groupBy(_compact_key(df, key).alias("_key")).count()
    return materialize(counts.filter(col("count") > 1).select("_key"))


def reject_duplicates(
    df: DataFrame,
    key: Sequence[Column],
    order_by: Order,
    message: str = "duplicate",
    contested: DataFrame | None = None,
) -> DataFrame:
    """Reject all but the first valid row per key. Keys containing a null are never duplicates.

    Pass the result of ``find_duplicate_keys`` as ``contested`` to shuffle only the rows with those
    keys, at the cost of reading all rows twice.
    """
    df = reject_where(df)
    if contested is not None:
        keyed_df = df.withColumn("_key", _compact_key(df, key))
        unique_df, duplicates_df = (
            splittable_join(keyed_df, contested, "_key", how)
            for how in ("anti", "semi")
        )
        return unique_df.unionByName(
            reject_duplicates(duplicates_df, key, order_by, message)
        ).drop("_key")
    is_candidate = is_valid() & all_of(column.isNotNull() for column in key)
    flagged_df = flag_duplicates(df, key, order_by, "_repeat", among=is_candidate)
    rule = Rule(SQLSTATE_INTEGRITY_VIOLATION, message, col("_repeat"))
    return reject_where(flagged_df, rule).drop("_repeat")


def find_existing_keys(
    df: DataFrame, key: Sequence[str], existing_df: DataFrame
) -> DataFrame:
    """Return the distinct keys of ``df`` that are also in ``existing_df``.

    A small batch is broadcast, so the large table is scanned without being shuffled.
    """
    key_struct = struct(*key).alias("id")
    existing_keys, batch_keys = (
        side.filter(all_not_null(*key)).select(key_struct) for side in (existing_df, df)
    )
    return (
        filter_matched(existing_keys, "id", batch_keys.distinct())
        .select("id.*")
        .distinct()
    )


def reject_conflicting_keys(df: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Reject rows as ``duplicate`` if their key is in ``existing_keys``, which must be distinct."""
    key = struct(*existing_keys.columns)
    keyed_df = df.withColumn("_key", key)
    flagged_df = flag_matched(
        keyed_df, "_key", existing_keys.select(key.alias("id")), "_taken", unique=True
    )
    rule = Rule(SQLSTATE_INTEGRITY_VIOLATION, "duplicate", col("_taken"))
    return reject_where(flagged_df, rule).drop("_key", "_taken")


def reject_existing_rows(
    df: DataFrame, key: Sequence[str], existing_df: DataFrame
) -> DataFrame:
    """Reject rows as ``duplicate`` if their key is already in ``existing_df``."""
    return reject_conflicting_keys(df, find_existing_keys(df, key, existing_df))


@contextmanager
def rejecting_stored(
    step: Step, table: str, key: Sequence[str], batch: DataFrame, judged: DataFrame
) -> Iterator[DataFrame]:
    """Yield a batch's validated rows (``judged``), rejecting those whose key is already stored.

    Like ``reject_existing_rows``, but for a table that receives many batches. The batch is looked up
    in the table's bucketed keys, so the table itself is not read. Use the result only inside the
    ``with`` block.
    """
    if table not in step:
        yield judged
        return
    with (
        step.keys(table, key).matching(batch) as matched_keys,
        materialized_for(step.spark, matched_keys.distinct()) as existing_keys,
    ):
        yield reject_conflicting_keys(judged, existing_keys)


@contextmanager
def taken_values(
    step: Step, table: str, field: Field, batch: DataFrame
) -> Iterator[DataFrame]:
    """Yield the batch's values for a unique text column that already exist in a stored table.

    Values are normalized for comparison and looked up in the table's bucketed keys. Collated columns
    cannot be bucketed, so they are scanned instead. Use the result only inside the ``with`` block.
    """
    normalized_value = normalize_unique_key(col(field.name), field.collation).alias(
        field.name
    )
    batch_values = batch.select(normalized_value)
    if table not in step:
        yield batch_values.limit(0)
    elif field.collation:
        existing_values = step.read(table).select(normalized_value)
        yield filter_matched(
            existing_values, field.name, batch_values.toDF("id").distinct()
        )
    else:
        with (
            step.keys(table, [field.name], lowered=True).matching(
                batch_values
            ) as matched_values,
            materialized_for(step.spark, matched_values) as conflicting_values,
        ):
            yield conflicting_values


def enforce_constraints(
    df: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Validate raw rows against a table's not-null, foreign key, unique and primary key constraints.

    Unique columns are compared under their field's collation, and the row with the lowest row id is
    kept. A table without row ids is deduplicated on its primary key, keeping the row that sorts
    highest across all columns: the latest, if the column after the key is a timestamp.
    """
    if table.row_id:
        order_by = [col(table.row_id)]
    else:
        order_by = [desc(name) for name in table.columns]
    unique_keys = {
        f"duplicate_{name}": [
            normalize_unique_key(col(name), table.field(name).collation)
        ]
        for name in table.unique_columns
    }
    if table.primary_key and not table.row_id:
        unique_keys["duplicate"] = [col(name) for name in table.primary_key]
    validated_df = reject_orphans(df, table, parents)
    for message, key in unique_keys.items():
        # Skip the extra pass for small tables, where it would cost more than it saves.
        duplicate_keys = None if will_be_broadcast(df) else find_duplicate_keys(df, key)
        validated_df = reject_duplicates(
            validated_df, key, order_by, message, duplicate_keys
        )
    return validated_df


def validate_and_update(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column], *rules: Rule
) -> DataFrame:
    """Update the matching rows and validate the result. Rejected rows keep their old values."""
    before_update = struct(condition.alias("_matched"), *assignments)
    updated_df = update_where(
        df.withColumn("_before", before_update), condition, assignments
    )
    scoped_rules = [
        replace(rule, broken=col("_before._matched") & rule.broken) for rule in rules
    ]
    old_values = {name: col("_before")[name] for name in assignments}
    return update_where(
        reject_where(updated_df, *scoped_rules), ~is_valid(), old_values
    ).drop("_before")


def apply_violation_policy(judged: DataFrame, on_violation: OnViolation) -> DataFrame:
    """Apply the ``on_violation`` policy to a validated batch and return the resulting rows."""
    if on_violation not in get_args(OnViolation):
        raise ValueError(f"on_violation must be one of {get_args(OnViolation)}")
    if on_violation != "quarantine":
        invalid_df = judged.filter(~is_valid())
        if violation := invalid_df.select(*ERROR_COLUMNS).first():
            if on_violation == "fail":
                raise ConstraintError(*violation)
            return reject_where(
                judged, Rule(SQLSTATE_TRANSACTION_ROLLBACK, "rolled_back", lit(True))
            )
    return judged


def validate_and_append(
    step: Step, table: str, judged: DataFrame, on_violation: OnViolation = "quarantine"
) -> DataFrame:
    """Append valid rows to a stored table, quarantine the rest, and return the appended rows."""
    validated_df = apply_violation_policy(judged, on_violation)
    return step.route(table, validated_df, rejected=~is_valid(), notes=ERROR_COLUMNS)


def read_with_quarantine(store: TableStore, table: str) -> DataFrame:
    """Return the union of a stored table and its quarantine table, including the error columns."""
    return store.read(table).unionByName(
        store.read(quarantine_table_name(table)), allowMissingColumns=True
    )
