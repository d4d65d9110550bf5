"""Types for defining table schemas and constraints.

Parquet enforces none of these constraints. Validation checks, loads and cascades all read them
from here, so each rule is defined once and applied by every job.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from enum import Enum
from graphlib import TopologicalSorter

from pyspark.sql.types import DataType, StructField, StructType


class Default(Enum):
    """Column defaults that are not constants."""

    NOW = "the as-of time of the job"


class OnDelete(Enum):
    """The referential action applied when a foreign key's parent row is deleted."""

    CASCADE = "the child is deleted too"
    RESTRICT = "the delete is refused"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    ``references`` declares a foreign key to the named table's ``parent_column``, which need not be
    unique. For arrays it applies to each element. Foreign key and ``unique`` checks both use
    ``collation``. Without one, foreign keys match exactly and ``unique`` text is case-insensitive.
    """

    name: str
    type: DataType
    required: bool = False
    unique: bool = False
    references: str | None = None
    max_length: int | None = None
    minimum: int | None = None
    maximum: int | None = None
    holds_json: bool = False
    default: bool | int | str | Default | None = None
    collation: str | None = None
    parent_column: str = "id"
    on_delete: OnDelete = OnDelete.CASCADE

    def __post_init__(self) -> None:
        is_plain_id = self.parent_column == "id" and not self.collation
        if self.references and self.on_delete is OnDelete.CASCADE and not is_plain_id:
            raise ValueError(
                f"{self.name} cannot cascade, as it does not refer to a plain id"
            )


@dataclass(frozen=True)
class Table:
    """A table's expected schema and constraints.

    Raw rows may violate ``primary_key``. ``row_id`` names the source-assigned row identifier
    column, if there is one; reports use it to identify rows.
    """

    name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...] = ("id",)
    row_id: str | None = "id"

    @property
    def schema(self) -> StructType:
        """The Spark schema. All columns are nullable, as raw rows may violate any constraint."""
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def unique_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.unique]

    @property
    def length_limits(self) -> dict[str, int]:
        return {
            field.name: field.max_length for field in self.fields if field.max_length
        }

    @property
    def foreign_keys(self) -> dict[str, str]:
        """A mapping from each foreign key column to its parent table name."""
        return {
            field.name: field.references for field in self.fields if field.references
        }

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def unique_under(self, collation: str | None) -> Table:
        """Return the table with ``collation``, if given, applied to its unique columns."""
        fields = (
            replace(f, collation=collation) if f.unique else f for f in self.fields
        )
        return replace(self, fields=tuple(fields)) if collation else self

    def without(self, *columns: str) -> Table:
        """Return a copy of the table without the given columns."""
        return replace(
            self, fields=tuple(f for f in self.fields if f.name not in columns)
        )


def group_by_dependency_level(tables: Iterable[Table]) -> list[list[Table]]:
    """Group tables into dependency levels, placing each after all of its parents in ``tables``.

    Raises ``graphlib.CycleError`` if the foreign keys form a cycle.
    """
    by_name = {table.name: table for table in tables}
    sorter = TopologicalSorter(
        {
            name: by_name.keys() & table.foreign_keys.values()
            for name, table in by_name.items()
        }
    )
    sorter.prepare()
    levels = []
    while ready := sorter.get_ready():
        levels.append([by_name[name] for name in sorted(ready)])
        sorter.done(*ready)
    return levels


def sort_topologically(tables: Iterable[Table]) -> list[Table]:
    """Sort tables so that parents come before their children."""
    return [table for level in group_by_dependency_level(tables) for table in level]
