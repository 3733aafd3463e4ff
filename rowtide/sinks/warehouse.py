"""The storage interface that jobs use for append-only tables."""

from typing import Protocol

from pyspark.sql import DataFrame


class Warehouse(Protocol):
    def append(self, table: str, rows: DataFrame, load: str) -> None:
        """Append rows to a table, creating it if needed. A duplicate ``load`` is ignored."""

    def has(self, table: str) -> bool:
        """Return whether the table exists."""

    def read(self, table: str) -> DataFrame:
        """Read the table as stored."""
