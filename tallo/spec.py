"""Declarative table specifications that drive loading and validation."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class ColumnSpec:
    """One declared column.

    ``max_length`` is the character limit of a bounded text column; ``default``
    is the value an absent column takes (None means NULL).
    """

    name: str
    dtype: T.DataType
    nullable: bool = True
    max_length: int | None = None
    default: object = None


@dataclass(frozen=True)
class ForeignKey:
    """``column`` of the child refers to ``parent_key`` of table ``parent``."""

    column: str
    parent: str
    parent_key: str


@dataclass(frozen=True)
class TableSpec:
    """A table: its columns in declared order, identity key and relationships.

    The first column is the identity and primary key.  A foreign key whose
    parent is the table itself is a self reference (a tree), checked with the
    rule that a parent must be the row itself or an accepted row with a
    smaller key.
    """

    name: str
    columns: tuple[ColumnSpec, ...]
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)
    # Column the stored table is bucketed by when a load asks for buckets (tables joined on it co-locate).
    bucket_by: str | None = None

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def value_columns(self) -> tuple[ColumnSpec, ...]:
        """Columns an insert supplies: all but the identity."""
        return self.columns[1:]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    @property
    def limits(self) -> dict[str, int]:
        return {c.name: c.max_length for c in self.columns if c.max_length is not None}

    @property
    def parent_keys(self) -> tuple[ForeignKey, ...]:
        return tuple(fk for fk in self.foreign_keys if fk.parent != self.name)

    @property
    def self_reference(self) -> ForeignKey | None:
        for fk in self.foreign_keys:
            if fk.parent == self.name:
                return fk
        return None

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, c.nullable) for c in self.columns])

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


def dependency_order(specs: list[TableSpec]) -> list[TableSpec]:
    """Parents before children (self references ignored); stable for ties."""
    by_name = {s.name: s for s in specs}
    done: list[str] = []
    visiting: set[str] = set()

    def visit(name: str) -> None:
        if name in done:
            return
        if name in visiting:
            raise ValueError(f"foreign keys form a cycle through {name}")
        visiting.add(name)
        for fk in by_name[name].parent_keys:
            if fk.parent not in by_name:
                raise ValueError(f"{name}.{fk.column} refers to undeclared table {fk.parent}")
            visit(fk.parent)
        visiting.discard(name)
        done.append(name)

    for s in specs:
        visit(s.name)
    return [by_name[n] for n in done]
