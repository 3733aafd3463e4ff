"""Parquet sinks for idempotent appends and dynamic partition overwrites."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from rowtide.storage import Folder

log = logging.getLogger(__name__)

_LOAD_COLUMN = "rowtide_load"
_GENERATION_PREFIX = "generation-"


class ParquetWarehouse:
    """Tables laid out as ``<root>/<table>/generation-<n>/rowtide_load=<load>/``.

    Loads are atomic and idempotent. The latest generation holds the current table as a plain
    partitioned Parquet folder that any tool can read.
    """

    def __init__(self, root: Folder):
        self.root = root
        self._current: dict[str, Folder] = {}

    def generation(self, table: str) -> int:
        """Return the current generation, i.e. the number of times the table has been replaced."""
        folder = self.root / table
        non_empty = (
            name
            for name in folder.names(_GENERATION_PREFIX)
            if any((folder / name).names(_LOAD_COLUMN))
        )
        return max(
            (int(name.removeprefix(_GENERATION_PREFIX)) for name in non_empty),
            default=0,
        )

    def location(self, table: str) -> Folder:
        """Return the folder of the table's current generation."""
        if table not in self._current:
            self._current[table] = self._generation_folder(
                table, self.generation(table)
            )
        return self._current[table]

    def has(self, table: str, load: str | None = None) -> bool:
        """Return whether the table contains the given load, or any load if none is specified."""
        folder = self.location(table)
        return (
            any(folder.names(_LOAD_COLUMN))
            if load is None
            else (folder / f"{_LOAD_COLUMN}={load}").exists()
        )

    def _generation_folder(self, table: str, generation: int) -> Folder:
        return self.root / table / f"{_GENERATION_PREFIX}{generation:06d}"

    def append(
        self, table: str, rows: DataFrame, load: str, partition_by: Sequence[str] = ()
    ) -> None:
        (self.location(table).create() / f"{_LOAD_COLUMN}={load}").publish(
            rows, partition_by
        )

    def read(
        self,
        table: str,
        *,
        load: str | None = None,
        schema: str | None = None,
        merge_schema: bool = False,
    ) -> DataFrame:
        """Read the table or a single load. Use ``merge_schema`` if columns are added over time."""
        folder = (
            self.location(table)
            if load is None
            else self.location(table) / f"{_LOAD_COLUMN}={load}"
        )
        df = self.root.spark.read.load(
            folder.path, "parquet", schema, mergeSchema=merge_schema
        )
        return df.drop(_LOAD_COLUMN)

    def replace(self, table: str, rows: DataFrame) -> None:
        """Replace the table with ``rows``, which may be derived from it. Stop other writers first.

        The previous generation is deleted only if this instance created it. Pre-existing files
        are never deleted; their folder is logged for manual cleanup.
        """
        old_folder = self.location(table)
        new_folder = self._generation_folder(table, self.generation(table) + 1).create()
        (new_folder / f"{_LOAD_COLUMN}=rewrite").publish(rows)
        self._current[table] = new_folder
        if not old_folder.discard() and old_folder.exists():
            log.warning(
                "%s is superseded but still holds its rows; delete it", old_folder.path
            )

    def compact(self, table: str) -> None:
        """Compact a table's small loads into one. The job writing it must have stopped cleanly."""
        self.replace(table, self.read(table, merge_schema=True).hint("rebalance"))


def overwrite_partitions(rows: DataFrame, table: Folder, partition_col: str) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    writer = rows.hint("rebalance", partition_col).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(table.path, mode="overwrite", partitionBy=partition_col)
