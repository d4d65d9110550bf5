"""Foreign key actions (CASCADE and RESTRICT) for parent deletes and id updates.

A key map is a DataFrame with ``old_id`` and ``new_id`` columns.
"""

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, format_string, lit

from clipyard.errors import SQLSTATE_INTEGRITY_VIOLATION, ConstraintError
from clipyard.functions.logic import all_not_null
from clipyard.operators.changes import delete_where, update_all
from clipyard.operators.lookups import (
    child_key,
    filter_unmatched,
    filter_matched,
    parent_key,
)
from clipyard.operators.sets import union_all
from clipyard.operators.skew import splittable_join
from clipyard.schema.spec import Field, OnDelete, Table, sort_topologically
from clipyard.sources.scratch import materialize

Tables = Mapping[Table, DataFrame]


def cascade_delete(
    tables: Tables, conditions: Mapping[Table, Column]
) -> dict[Table, DataFrame]:
    """Delete the rows matching ``conditions``, cascade to their dependents, and return all tables.

    Each table is visited once, in topological order. Deleted parent ids are materialized to avoid
    recomputing them for tables reachable by multiple paths. Existing dangling references are left
    unchanged. Raises ``ConstraintError`` if a remaining row references a deleted row through a
    RESTRICT foreign key.
    """
    fk_fields = [
        table.field(column) for table in tables for column in table.foreign_keys
    ]
    deleted: dict[str, DataFrame] = {}
    remaining = dict(tables)
    for table in sort_topologically(tables):
        to_delete = []
        if table in conditions:
            to_delete.append(tables[table].filter(conditions[table]))
            remaining[table] = delete_where(remaining[table], conditions[table])
        affected_fields = [
            field for field in table.fields if field.references in deleted
        ]
        for field in affected_fields:
            if field.on_delete is OnDelete.CASCADE:
                deleted_parents = deleted[field.references]
                to_delete.append(
                    filter_matched(tables[table], field.name, deleted_parents)
                )
                remaining[table] = filter_unmatched(
                    remaining[table], field.name, deleted_parents
                )
        for field in affected_fields:
            if field.on_delete is OnDelete.RESTRICT:
                _raise_if_referenced(
                    deleted[field.references], table, field, remaining[table]
                )
        key_columns = {
            field.parent_column for field in fk_fields if field.references == table.name
        }
        if to_delete and key_columns:
            deleted[table.name] = materialize(union_all(to_delete).select(*key_columns))
    return remaining


def _raise_if_referenced(
    parents: DataFrame, table: Table, field: Field, df: DataFrame
) -> None:
    values = df.select(child_key(field).alias("value"))
    if violation := filter_matched(
        values, "value", parents.select(parent_key(field).alias("id"))
    ).first():
        message = f"{table.name}.{field.name} still refers to {violation.value} in {field.references}"
        raise ConstraintError(SQLSTATE_INTEGRITY_VIOLATION, message)


def filter_soft_deleted(tables: Tables) -> dict[Table, DataFrame]:
    """Filter each table to rows where ``is_deleted`` is false for the row and all its ancestors.

    Rows with a null flag, or a null or missing parent, are also excluded. Only parent tables
    included in ``tables`` are checked.
    """
    visible: dict[str, DataFrame] = {}
    for table in sort_topologically(tables):
        df = tables[table].filter(~col("is_deleted"))
        for field in table.fields:
            if field.references in visible:
                parent_ids = visible[field.references].select(
                    parent_key(field).alias("id")
                )
                keyed = df.withColumn("_value", child_key(field))
                df = filter_matched(keyed, "_value", parent_ids).drop("_value")
        visible[table.name] = df
    return {table: visible[table.name] for table in tables}


def remap_ids(
    df: DataFrame, column: str, key_map: DataFrame, touch_at: datetime | None = None
) -> DataFrame:
    """Apply a key map to a column. All ids are replaced at once, so two ids can be swapped.

    If ``touch_at`` is given, it is written to ``updated_at`` on the changed rows.
    """
    mapping = key_map.select(
        col("old_id").alias(column), col("new_id").alias("_new_id")
    )
    joined = splittable_join(df, mapping, column, "left")
    return update_all(joined, {column: coalesce("_new_id", column)}, touch_at).drop(
        "_new_id"
    )


def remap_foreign_keys(
    tables: Tables, parent: Table, key_map: DataFrame
) -> dict[Table, DataFrame]:
    """Return all tables with the key map applied to every foreign key to ``parent``'s id."""
    remapped = dict(tables)
    for table in tables:
        for column, target in table.foreign_keys.items():
            if target == parent.name and table.field(column).parent_column == "id":
                remapped[table] = remap_ids(remapped[table], column, key_map)
    return remapped


def rekey(
    df: DataFrame, key_map: DataFrame, touch_at: datetime | None = None
) -> DataFrame:
    """Apply a key map to ``id``. Raises ``ConstraintError`` on an invalid map or id collision."""

    def find_duplicates(ids: DataFrame, column: str, message_format: str) -> DataFrame:
        duplicates = ids.groupBy(column).count().filter(col("count") > 1)
        return duplicates.select(format_string(message_format, column).alias("problem"))

    rekeyed = remap_ids(df, "id", key_map, touch_at)
    null_mappings = key_map.filter(~all_not_null("old_id", "new_id"))
    violations = [
        null_mappings.select(lit("The key map holds a null id").alias("problem")),
        find_duplicates(key_map, "old_id", "The key map names id %s more than once"),
        find_duplicates(rekeyed, "id", "Two rows would get id %s"),
    ]
    if violation := union_all(violations).first():
        raise ConstraintError(SQLSTATE_INTEGRITY_VIOLATION, violation.problem)
    return rekeyed


def cascade_rekey(
    tables: Tables, root: Table, key_map: DataFrame, touch_at: datetime | None = None
) -> dict[Table, DataFrame]:
    """Remap the ids in ``root``, cascade to the referencing foreign keys, and return all tables.

    Mappings for ids not in ``root`` are ignored, so dangling references are left unchanged.
    """
    key_map = materialize(filter_matched(key_map, "old_id", tables[root]))
    rekeyed = rekey(tables[root], key_map, touch_at)
    return remap_foreign_keys({**tables, root: rekeyed}, root, key_map)


class RestrictResult(NamedTuple):
    """The resulting parent rows and blocking child rows of a change under a RESTRICT foreign key.

    If there are any blockers, the parents are unchanged.
    """

    parents: DataFrame
    blockers: DataFrame


def restrict_delete(
    parents: DataFrame, condition: Column, children: DataFrame, fk_column: str
) -> RestrictResult:
    """Delete all matching parents, or none if a child references any of them."""
    blockers = filter_matched(children, fk_column, parents.filter(condition))
    return RestrictResult(
        delete_where(parents, condition) if blockers.isEmpty() else parents, blockers
    )


def restrict_rekey(
    parents: DataFrame, key_map: DataFrame, children: DataFrame, fk_column: str
) -> RestrictResult:
    """Update all mapped ids, or none if a child references an id that would change."""
    id_changes = key_map.filter(col("old_id") != col("new_id"))
    affected_parents = parents.join(
        id_changes.select(col("old_id").alias("id")), "id", "semi"
    )
    blockers = filter_matched(children, fk_column, affected_parents)
    return RestrictResult(
        rekey(parents, key_map) if blockers.isEmpty() else parents, blockers
    )
