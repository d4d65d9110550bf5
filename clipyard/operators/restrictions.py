"""Deletes and updates on parent tables that enforce all RESTRICT foreign keys referencing them.

A foreign key may reference any parent column, including a non-unique one. A parent row is blocked
by any matching child row, even if another parent row with the same value would remain.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    lit,
    map_filter,
    map_from_arrays,
    size,
    struct,
    when,
)

from clipyard.errors import SQLSTATE_INTEGRITY_VIOLATION
from clipyard.functions.text import collated
from clipyard.operators import rules
from clipyard.operators.cascades import Tables
from clipyard.operators.changes import delete_where, update_where
from clipyard.operators.lookups import child_key, filter_matched, parent_key
from clipyard.operators.sets import union_all
from clipyard.operators.skew import splittable_join
from clipyard.schema.spec import Field, OnDelete, Table
from clipyard.session import run_actions_concurrently
from clipyard.sources.scratch import materialized_for
from clipyard.sources.store import Step

# Maps a foreign key to the parent key value that a change removes, or null if none is removed.
LostValue = Callable[[Field], Column]


def rejected_deletes_table_name(table_name: str) -> str:
    """Return the name of the table holding the rows rejected by the latest delete."""
    return f"{table_name}_refused_deletes"


def rejected_updates_table_name(table_name: str) -> str:
    """Return the name of the table holding the rows rejected by the latest update."""
    return f"{table_name}_refused_updates"


def blocking_references_table_name(table_name: str) -> str:
    """Return the name of the table holding the references that blocked the latest change."""
    return f"{table_name}_blockers"


def _get_restricting_foreign_keys(
    parent: Table, children: Tables
) -> list[tuple[Table, Field]]:
    foreign_keys = [
        (t, f) for t in children for f in t.fields if f.references == parent.name
    ]
    if not foreign_keys or any(
        field.on_delete is not OnDelete.RESTRICT for _, field in foreign_keys
    ):
        raise ValueError(
            f"The children must refer to {parent.name}, and only by restricting keys"
        )
    return foreign_keys


def reject_referenced(
    target_df: DataFrame,
    parent: Table,
    children: Tables,
    get_removed_key: LostValue = parent_key,
) -> DataFrame:
    """Reject target rows as ``restricted`` if the change would remove a value a child references.

    ``blocked_by`` maps each blocking foreign key (``table.column``) to its reference count. Child
    rows are pre-aggregated by value, so a heavily referenced parent still produces only one row.
    """
    count_cols = {}
    for index, (child, field) in enumerate(
        _get_restricting_foreign_keys(parent, children)
    ):
        count_col = count_cols[f"{child.name}.{field.name}"] = f"_references_{index}"
        reference_counts = (
            children[child].groupBy(child_key(field).alias("_value")).count()
        )
        keyed_df = target_df.withColumn("_value", get_removed_key(field))
        target_df = splittable_join(
            keyed_df, reference_counts.toDF("_value", count_col), "_value", "left"
        )
    counts_by_key = map_from_arrays(lit(list(count_cols)), array(*count_cols.values()))
    blocked_by = map_filter(
        counts_by_key, lambda _, n_references: n_references.isNotNull()
    )
    target_df = target_df.withColumn("blocked_by", blocked_by).drop(
        "_value", *count_cols.values()
    )
    rule = rules.Rule(
        SQLSTATE_INTEGRITY_VIOLATION, "restricted", size("blocked_by") > 0
    )
    return rules.reject_where(target_df, rule)


def find_blocking_references(
    target_df: DataFrame,
    parent: Table,
    children: Tables,
    get_removed_key: LostValue = parent_key,
) -> DataFrame:
    """Return ``table_name``, ``column_name``, ``row_id`` and ``value`` per blocking reference."""
    return union_all(
        filter_matched(
            children[child].withColumn("_value", child_key(field)),
            "_value",
            target_df.select(get_removed_key(field).alias("id")).distinct(),
        ).select(
            lit(child.name).alias("table_name"),
            lit(field.name).alias("column_name"),
            (col(child.row_id) if child.row_id else lit(None))
            .cast("bigint")
            .alias("row_id"),
            col(field.name).cast("string").alias("value"),
        )
        for child, field in _get_restricting_foreign_keys(parent, children)
    )


def delete_unreferenced(
    step: Step,
    parent: Table,
    condition: Column,
    children: Tables,
    on_violation: rules.OnViolation = "quarantine",
) -> None:
    """Delete the matching rows of a stored table, except those referenced by ``children``.

    Rejected rows and their blocking references are written to side tables. By default each row is
    deleted independently; ``reject_batch`` and ``fail`` make the delete all-or-nothing.
    """
    existing_df = step.read(parent.name)
    target_df = existing_df.filter(condition)
    validated_df = rules.apply_violation_policy(
        reject_referenced(target_df, parent, children), on_violation
    )
    rejected_df, _ = run_actions_concurrently(
        step.spark,
        lambda: step.replace(
            rejected_deletes_table_name(parent.name),
            validated_df.filter(~rules.is_valid()),
        ),
        lambda: step.replace(
            blocking_references_table_name(parent.name),
            find_blocking_references(target_df, parent, children),
        ),
    )
    if rejected_df.count() < target_df.count():
        step.replace(
            parent.name,
            delete_where(existing_df, condition).union(
                rejected_df.select(existing_df.columns)
            ),
        )


def update_unreferenced(
    step: Step,
    parent: Table,
    condition: Column,
    assignments: Mapping[str, Column],
    children: Tables,
    on_violation: rules.OnViolation = "quarantine",
) -> None:
    """Update matching rows of a stored table, rejecting changes to values ``children`` reference.

    A foreign key allows a new value that equals the old one under its collation, since no child is
    orphaned. New values must also satisfy not-null and length constraints. Primary key, unique and
    foreign key columns depend on other rows and cannot be assigned here.

    Rejected rows, with their ``proposed`` values, and their blocking references are written to side
    tables. By default each row is updated independently; ``reject_batch`` and ``fail`` make the
    update all-or-nothing. If no row changes, the table's files are not rewritten.
    """
    fields = [parent.field(name) for name in assignments]
    if any(f.unique or f.references or f.name in parent.primary_key for f in fields):
        raise ValueError(
            "Ids, unique values and references cannot be updated under restrictions"
        )

    def get_removed_key(foreign_key: Field) -> Column:
        name = foreign_key.parent_column
        new_value = collated(
            col(f"proposed.{name}" if name in assignments else name),
            foreign_key.collation,
        )
        return when(
            ~parent_key(foreign_key).eqNullSafe(new_value), parent_key(foreign_key)
        )

    existing_df = step.read(parent.name)
    proposed = struct(*(assignments[f.name].cast(f.type).alias(f.name) for f in fields))
    is_target = condition & (proposed != struct(*assignments))
    target_df = existing_df.filter(is_target).withColumn("proposed", proposed)
    validated_df = rules.reject_where(
        target_df,
        rules.not_null(*(f"proposed.{f.name}" for f in fields if f.required)),
        rules.within_lengths(
            {f"proposed.{f.name}": f.max_length for f in fields if f.max_length}
        ),
    )
    with materialized_for(
        step.spark, reject_referenced(validated_df, parent, children, get_removed_key)
    ) as validated_df:
        validated_df = rules.apply_violation_policy(validated_df, on_violation)
        blocking_references = find_blocking_references(
            validated_df, parent, children, get_removed_key
        )
        run_actions_concurrently(
            step.spark,
            lambda: step.replace(
                rejected_updates_table_name(parent.name),
                validated_df.filter(~rules.is_valid()),
            ),
            lambda: step.replace(
                blocking_references_table_name(parent.name), blocking_references
            ),
        )
        if not validated_df.filter(rules.is_valid()).isEmpty():
            new_values = {name: col("proposed")[name] for name in assignments}
            updated_df = update_where(
                validated_df, rules.is_valid(), new_values
            ).select(existing_df.columns)
            step.replace(
                parent.name, delete_where(existing_df, is_target).union(updated_df)
            )
