"""UPDATE, DELETE and INSERT as DataFrame transformations that return the resulting table."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, isnull, lit, when

from clipyard.clock import moment
from clipyard.errors import SQLSTATE_INTEGRITY_VIOLATION, ConstraintError
from clipyard.functions.logic import any_of, is_true
from clipyard.operators.columns import require_columns
from clipyard.operators.lookups import attach_counts, count_by_key
from clipyard.operators.numbering import Order, number_rows
from clipyard.schema.spec import Default, Field, Table


def would_change(condition: Column, assignments: Mapping[str, Column]) -> Column:
    """Return a non-null predicate that is true where the update would change a row's values."""
    differs = any_of(
        ~col(name).eqNullSafe(value) for name, value in assignments.items()
    )
    return is_true(condition) & differs


def update_where(
    df: DataFrame,
    condition: Column,
    assignments: Mapping[str, Column],
    touch_at: datetime | None = None,
) -> DataFrame:
    """Apply ``assignments`` to rows matching ``condition``. All expressions read pre-update values.

    If ``touch_at`` is given, it is written to ``updated_at`` on rows whose values actually change,
    unless that column is assigned explicitly.
    """
    new_values = {
        name: when(condition, value).otherwise(col(name))
        for name, value in assignments.items()
    }
    if touch_at is not None:
        updated_at = when(would_change(condition, assignments), moment(touch_at))
        new_values.setdefault("updated_at", updated_at.otherwise(col("updated_at")))
    require_columns(df, *new_values)
    return df.withColumns(new_values)


def update_all(
    df: DataFrame, assignments: Mapping[str, Column], touch_at: datetime | None = None
) -> DataFrame:
    """Apply ``assignments`` to every row. See ``update_where``."""
    return update_where(df, lit(True), assignments, touch_at)


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Delete rows where ``condition`` is true. Rows where it is null are kept."""
    return df.filter(~is_true(condition))


def move_rows(
    source: DataFrame, destination: DataFrame, keys_to_move: DataFrame, key: str = "id"
) -> tuple[DataFrame, DataFrame]:
    """Move rows matching ``keys_to_move`` and return the updated source and destination.

    Raises ``ConstraintError`` if a moved row's key already exists in the destination.
    """
    moved = source.join(keys_to_move, key, "semi")
    if conflict := moved.join(destination, key, "semi").select(key).first():
        message = f"The destination already has {key} {conflict[key]}"
        raise ConstraintError(SQLSTATE_INTEGRITY_VIOLATION, message)
    remaining = source.join(keys_to_move, key, "anti").select(source.columns)
    return remaining, destination.unionByName(moved)


def with_defaults(
    batch: DataFrame, table: Table, as_of: datetime, keep: Sequence[str] = ()
) -> DataFrame:
    """Conform a batch to the table schema by name, filling missing columns with defaults or null.

    Explicit nulls are preserved. Extra columns raise ``ValueError`` unless listed in ``keep``.
    """
    if unknown := [
        name for name in batch.columns if name not in (*table.columns, *keep)
    ]:
        raise ValueError(f"Table {table.name} has no column {', '.join(unknown)}")

    def resolve_column(field: Field) -> Column:
        if field.name in batch.columns:
            return col(field.name)
        return moment(as_of) if field.default is Default.NOW else lit(field.default)

    return batch.select(
        *(resolve_column(f).cast(f.type).alias(f.name) for f in table.fields), *keep
    )


def assign_ids(
    batch: DataFrame, order: Order, existing: DataFrame | None = None
) -> DataFrame:
    """Assign consecutive ids, in ``order``, to rows with a null ``id``.

    New ids start after the maximum id in ``batch`` and ``existing``, or at 1 if none is positive.
    """
    ids = (
        batch.select("id")
        if existing is None
        else batch.select("id").union(existing.select("id"))
    )
    max_id = ids.agg(greatest(F.max("id"), lit(0))).first()[0]
    unnumbered = batch.filter(isnull("id")).drop("id")
    numbered = number_rows(unnumbered, order, "id", start=max_id + 1)
    return batch.filter(isnotnull("id")).unionByName(numbered)


def count_children(
    parents: DataFrame, children: DataFrame, fk_column: str, name: str
) -> DataFrame:
    """Add a column ``name`` counting the children whose ``fk_column`` equals the parent ``id``."""
    counts = count_by_key(children.select(col(fk_column).alias("id")), "id", name)
    return attach_counts(parents, "id", counts)


def increment_counter(
    parents: DataFrame,
    counter: str,
    children: DataFrame,
    fk_column: str,
    touch_at: datetime,
) -> DataFrame:
    """Increment each parent's counter by its number of new children. A null counter stays null."""
    counted = count_children(parents, children, fk_column, "_added")
    return update_all(counted, {counter: col(counter) + col("_added")}, touch_at).drop(
        "_added"
    )
