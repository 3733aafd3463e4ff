"""Source table replicas, updated incrementally from CDC batches.

Changes may be late, out of order or duplicated. Each table therefore stores the log position of
each row's latest change and retains deleted keys as tombstones, so an older change can neither
overwrite a newer one nor restore a deleted row.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.catalog import CapturedTable, envelope_schema
from rowtide.functions.times import epoch_ms, millis_to_timestamp
from rowtide.operators.envelopes import image_columns, is_delete, keyed_field
from rowtide.operators.relational import latest_per_key
from rowtide.operators.state import (
    CHANGE_ORDER,
    LOG_POSITION,
    TOPIC_POSITION,
    extract_change_rows,
)
from rowtide.sinks.merge_table import MergeTable
from rowtide.storage import Folder
from rowtide.streaming.flow import BatchHandler
from rowtide.streaming.quarantine import FrameValidator


def with_text_columns(schema: str, fields: Sequence[str]) -> str:
    return ", ".join([schema, *(f"`{field}` string" for field in fields)])


def _order_columns_schema(position: Sequence[str]) -> str:
    return ", ".join(f"{name} bigint" for name in ("ts_ms", *position))


def change_rows_schema(
    fields: Sequence[str], position: Sequence[str] = LOG_POSITION
) -> str:
    """Return the output schema of ``state.extract_change_rows`` as a DDL string."""
    return with_text_columns(
        f"row_key string, {_order_columns_schema(position)}, op string", fields
    )


def open_latest_change_table(
    folder: Folder,
    fields: Sequence[str],
    position: Sequence[str] = LOG_POSITION,
    indexed_by: str | None = "row_key",
) -> MergeTable:
    """Open a table that keeps the latest ``state.extract_change_rows`` row for each key."""
    keep_latest = partial(latest_per_key, keys=["row_key"], order=["ts_ms", *position])
    schema = change_rows_schema(fields, position)
    return MergeTable(folder, schema, ["row_key"], keep_latest, indexed_by=indexed_by)


def to_change_log(decoded: DataFrame, table: CapturedTable) -> DataFrame:
    """Convert a table's decoded records to a change log sequenced by ``TOPIC_POSITION``."""
    position = [F.col(name).cast("bigint") for name in TOPIC_POSITION]
    key = keyed_field(table.key).alias("row_key")
    table_records = decoded.filter(F.col("topic") == table.topic)
    return table_records.select(key, *position, "op", "ts_ms", "after").dropna(
        subset="row_key"
    )


def make_topic_handler(
    validator: FrameValidator, table: CapturedTable, apply_changes: BatchHandler
) -> BatchHandler:
    """Build a handler that applies raw records to a replica opened with ``TOPIC_POSITION``."""
    schema = envelope_schema(table.fields, before=[table.key])

    def handle_batch(records: DataFrame, load: str) -> None:
        with validator.decode(records, schema, load) as decoded:
            apply_changes(to_change_log(decoded, table), load)

    return handle_batch


class Mirror:
    """A replica of a table's current, non-deleted rows."""

    def __init__(
        self,
        folder: Folder,
        fields: Sequence[str],
        position: Sequence[str] = LOG_POSITION,
    ):
        self._fields = list(fields)
        self._position = list(position)
        self._table = open_latest_change_table(
            folder, fields, position, indexed_by=None
        )

    def apply(self, change_log: DataFrame, load: str) -> None:
        self._table.merge(
            extract_change_rows(change_log, self._fields, self._position), load
        )

    def read(self) -> DataFrame:
        live_rows = self._table.read().filter(~is_delete())
        return live_rows.select(
            "row_key", *self._fields, millis_to_timestamp("ts_ms").alias("changed_at")
        )


class SoftDeleteTable:
    """A replica with one row per key seen. Deleted rows are flagged and keep their last values."""

    def __init__(
        self,
        folder: Folder,
        fields: Sequence[str],
        position: Sequence[str] = LOG_POSITION,
    ):
        self._fields = list(fields)
        self._position = list(position)
        order_schema = _order_columns_schema(position)
        schema = (
            f"row_key string, first_ms bigint, last_change struct<{order_schema}, op string>, "
            f"last_image struct<{with_text_columns(order_schema, fields)}>"
        )
        self._table = MergeTable(folder, schema, ["row_key"], self._combine)

    @staticmethod
    def _combine(rows: DataFrame) -> DataFrame:
        latest = [F.max(name).alias(name) for name in ("last_change", "last_image")]
        return rows.groupBy("row_key").agg(F.min("first_ms").alias("first_ms"), *latest)

    def apply(self, change_log: DataFrame, load: str) -> None:
        order_columns = ["ts_ms", *self._position]
        rows = extract_change_rows(change_log, self._fields, self._position).select(
            "row_key",
            F.col("ts_ms").alias("first_ms"),
            F.struct(*order_columns, "op").alias("last_change"),
            F.when(~is_delete(), F.struct(*order_columns, *self._fields)).alias(
                "last_image"
            ),
        )
        self._table.merge(rows, load)

    def read(self) -> DataFrame:
        return self._table.read().select(
            "row_key",
            *image_columns("last_image", self._fields),
            (F.col("last_change.op") == "d").alias("is_deleted"),
            millis_to_timestamp("first_ms").alias("first_seen_at"),
            millis_to_timestamp("last_change.ts_ms").alias("changed_at"),
        )


class DumpReplica:
    """A replica bootstrapped from a dump and updated with changes at or after ``dumped_at``."""

    _DUMPED = "dumped"

    def __init__(self, folder: Folder, fields: Sequence[str], dumped_at: datetime):
        self._fields = list(fields)
        self._dump_ms = epoch_ms(dumped_at)
        schema = f"{change_rows_schema(fields)}, in_dump boolean"
        self._table = MergeTable(folder, schema, ["row_key"], self._combine)

    def _combine(self, rows: DataFrame) -> DataFrame:
        latest = F.max(F.struct(*CHANGE_ORDER, "op", *self._fields)).alias("latest")
        merged = rows.groupBy("row_key").agg(latest, F.max("in_dump").alias("in_dump"))
        return merged.select("row_key", "latest.*", "in_dump")

    def load_dump(self, dump: DataFrame) -> None:
        """Load the dump's rows, timestamped to sort just before all applicable changes."""
        rows = dump.select(
            F.col("id").alias("row_key"),
            F.lit(self._dump_ms - 1).cast("bigint").alias("ts_ms"),
            F.lit(0).cast("bigint").alias("change_id"),
            F.lit(self._DUMPED).alias("op"),
            *self._fields,
            F.lit(True).alias("in_dump"),
        )
        self._table.merge(rows, "dump")

    def apply(self, change_log: DataFrame, load: str) -> None:
        changes_since_dump = extract_change_rows(change_log, self._fields).filter(
            F.col("ts_ms") >= self._dump_ms
        )
        self._table.merge(changes_since_dump.withColumn("in_dump", F.lit(False)), load)

    def read(self) -> DataFrame:
        """Return live rows with their ``origin``: kept from the dump, updated, or inserted."""
        origin = (
            F.when(F.col("op") == self._DUMPED, "kept")
            .when(F.col("in_dump"), "updated")
            .otherwise("inserted")
        )
        live_rows = self._table.read().filter(~is_delete())
        return live_rows.select(
            F.col("row_key").alias("id"), *self._fields, origin.alias("origin")
        )
