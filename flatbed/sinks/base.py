"""Warehouse and table interfaces used by the loader."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Protocol

from pyspark.sql import DataFrame

from flatbed.functions.sql_text import column
from flatbed.functions.value_types import TEXT_TYPE
from flatbed.operators.evolution import (
    ColumnTypes,
    conform_to_schema,
    to_warehouse_columns,
    new_columns,
    enforce_max_string_bytes,
)
from flatbed.operators.validation import TableLimits


class Table(ABC):
    """An append-only table. Columns are nullable and can be added, but never altered or dropped."""

    @abstractmethod
    def columns(self) -> dict[str, str]:
        """Map column names, in their stored case, to warehouse types. Empty if no table exists."""

    @abstractmethod
    def insert(self, df: DataFrame) -> None:
        """Atomically insert rows whose columns exactly match the table's."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all rows of the table."""

    @abstractmethod
    def _create(self, columns: ColumnTypes) -> None: ...

    @abstractmethod
    def _add_columns(self, columns: ColumnTypes) -> None: ...

    def limits(self) -> TableLimits:
        """Return the table's limits. Files that would exceed them fail to load."""
        return TableLimits()

    def evolve(self, required_columns: ColumnTypes) -> dict[str, str]:
        """Create the table or add any missing ``required_columns``, and return all columns."""
        existing = self.columns()
        missing = new_columns(existing, required_columns)
        if missing and existing:
            self._add_columns(missing)
        elif missing:
            self._create(missing)
        return existing | missing

    def append(
        self, batch_df: DataFrame, max_text_bytes: int | None = None
    ) -> list[str]:
        """Append a flat batch with schema evolution and return the names of the added columns.

        A rejected batch must leave the table unchanged, so values that could fail a cast or exceed
        the size limit are validated in an extra pass before any column is added.
        """
        existing = self.columns()
        incoming = to_warehouse_columns(batch_df.schema)
        missing = new_columns(existing, incoming)
        conformed_df = conform_to_schema(batch_df, columns := existing | missing)
        if max_text_bytes is not None:
            conformed_df = enforce_max_string_bytes(conformed_df, max_text_bytes)

        def needs_validation(name: str, sql_type: str) -> bool:
            if sql_type == TEXT_TYPE:
                return max_text_bytes is not None
            return incoming.get(name.lower(), sql_type) != sql_type

        to_validate = [
            name
            for name, sql_type in columns.items()
            if needs_validation(name, sql_type)
        ]
        if missing and to_validate:
            conformed_df.select(*map(column, to_validate)).write.format("noop").mode(
                "append"
            ).save()
        self.evolve(missing)
        self.insert(conformed_df)
        return list(missing)


class Warehouse(Protocol):
    def table(self, name: str, database: str = "prod", schema: str = "etl") -> Table:
        """Return a handle to a table, which may not exist yet."""
