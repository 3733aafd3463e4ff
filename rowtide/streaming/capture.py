"""Ingest raw CDC topics into append-only audit tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.catalog import CapturedTable, envelope_schema
from rowtide.functions import frames
from rowtide.functions.times import millis_to_timestamp
from rowtide.operators.decode import (
    validate_frame_headers,
    decode_frames,
    image_fields,
    filter_valid_frames,
)
from rowtide.operators.envelopes import flatten, flatten_keyed, is_delete
from rowtide.operators.topics import get_records_before, start_offsets
from rowtide.sinks.merge_table import MergeTable
from rowtide.sinks.warehouse import Warehouse
from rowtide.sources.registry import SchemaRegistry
from rowtide.storage import Folder, stored
from rowtide.streaming.event_time import deduplicate_stream
from rowtide.streaming.flow import BatchHandler, Flow
from rowtide.streaming.quarantine import FrameValidator

UNIQUE_CHANGES = "unique_changes"

_COUNT_COLUMNS = ("records", "written", "quarantined", "deletes")


@dataclass(frozen=True)
class AuditWriter:
    """Appends each table's records to its audit table, one flattened row per valid record.

    ``keep`` lists additional record columns to write, such as the partition and offset. If
    ``ledger`` is set, each batch's metrics are merged into it (see ``open_capture_metrics``).
    """

    tables: Sequence[CapturedTable]
    gate: FrameValidator
    target: Warehouse
    keep: Sequence[str] = ()
    ledger: MergeTable | None = None

    @property
    def topics(self) -> list[str]:
        return [table.topic for table in self.tables]

    def __call__(self, records: DataFrame, load: str) -> None:
        fields = sorted({field for table in self.tables for field in table.fields})
        # Other topics, such as that of a captured audit table, are counted but never decoded.
        captured_value = F.when(F.col("topic").isin(self.topics), F.col("msg_value"))
        records = records.withColumn("msg_value", captured_value)
        with self.gate.decode(records, envelope_schema(fields), load) as decoded:
            for table in self.tables:
                rows = filter_valid_frames(decoded).filter(
                    F.col("topic") == table.topic
                )
                self.target.append(
                    table.audit_table, flatten(rows, table.fields, self.keep), load
                )
            if self.ledger:
                self.ledger.merge(self._account_for(decoded), load)

    def _account_for(self, decoded: DataFrame) -> DataFrame:
        target = audit_table_for_topic(self.tables)
        is_invalid = F.col("reason").isNotNull()
        conditions = (
            F.lit(True),
            target.isNotNull() & ~is_invalid,
            is_invalid,
            is_delete(),
        )
        return decoded.select(
            "topic",
            target.alias("target_table"),
            *[
                F.when(cond, 1).otherwise(0).alias(name)
                for name, cond in zip(_COUNT_COLUMNS, conditions)
            ],
            millis_to_timestamp("ts_ms").alias("last_ts"),
        )


def audit_table_for_topic(tables: Sequence[CapturedTable]) -> Column:
    """Map a row's ``topic`` to its audit table name, or null if the topic is not captured."""
    pairs = [
        F.lit(name) for table in tables for name in (table.topic, table.audit_table)
    ]
    return F.try_element_at(F.create_map(*pairs), F.col("topic"))


def open_capture_metrics(folder: Folder) -> MergeTable:
    """Open the table of cumulative capture metrics per topic.

    Tracks records read, written and quarantined, deletes, and the latest timestamp.
    """
    keys = ["topic", "target_table"]
    counts_ddl = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)

    def aggregate_metrics(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
        return df.groupBy(*keys).agg(*sums, F.max("last_ts").alias("last_ts"))

    schema = f"topic string, target_table string, {counts_ddl}, last_ts timestamp"
    return MergeTable(folder, schema, keys, aggregate_metrics)


def loaded_by(load_mode: str, handler: BatchHandler) -> BatchHandler:
    """Wrap ``handler`` to add a ``loaded_by`` column set to ``load_mode`` to each batch."""
    return lambda records, load: handler(
        records.withColumn("loaded_by", F.lit(load_mode)), load
    )


def backfill(
    history: DataFrame,
    handover_at: datetime | None,
    handler: BatchHandler,
    state_dir: Folder,
) -> DataFrame:
    """Bulk load ``history`` up to ``handover_at`` and return the stream's starting offsets.

    The handover is one offset per partition, since broker timestamps may be out of order. It is
    persisted in ``state_dir``, so a rerun reuses the offsets and does not repeat the bulk load.
    """
    handover_offsets = stored(
        start_offsets(history, handover_at), state_dir / "handover"
    )
    done_marker = state_dir / "done"
    if not done_marker.exists():
        backfill_records = get_records_before(history, handover_offsets)
        loaded_by("backfill", handler)(
            backfill_records, f"backfill-{state_dir.token()}"
        )
        done_marker.create()
    return handover_offsets


@dataclass(frozen=True)
class EvolvingAuditTable:
    """An audit table with schema evolution: one string column per source field ever seen.

    Each load is written with the columns of its own writer schemas; columns added later are null
    in older rows. A field whose name collides with a metadata column is prefixed with ``after_``.
    """

    OWN_COLUMNS = ("partition_no", "offset_no", "schema_id", "op")

    table: CapturedTable
    gate: FrameValidator

    def apply(self, records: DataFrame, load: str) -> None:
        self.gate.learn_schemas(validate_frame_headers(records, self.gate.registry))
        fields = sorted(
            {*self.table.fields, *self._fields_in(records, self.gate.registry)}
        )
        columns = [
            F.col("after")[field].alias(
                f"after_{field}" if field in self.OWN_COLUMNS else field
            )
            for field in fields
        ]
        with self.gate.decode(records, envelope_schema(fields), load) as decoded:
            rows = decoded.filter(F.col("after").isNotNull()).select(
                *self.OWN_COLUMNS, *columns
            )
            self.gate.files.append(self.table.audit_table, rows, load)

    def read(self, fields: Sequence[str] | None = None) -> DataFrame:
        """Read the table with all source fields, or only ``fields``. Missing fields are null."""
        df = self.gate.files.read(self.table.audit_table, merge_schema=True)
        if fields is None:
            return df
        missing = {
            name: F.lit(None).cast("string")
            for name in fields
            if name not in df.columns
        }
        return df.withColumns(missing).select(*self.OWN_COLUMNS, *fields)

    @staticmethod
    def _fields_in(records: DataFrame, registry: SchemaRegistry) -> list[str]:
        """Collect the field names in the batch's writer schemas (bounded by the registry size)."""
        ids = records.select(
            frames.schema_id(F.col("msg_value")).alias("schema_id")
        ).distinct()
        schemas = registry.listing.join(ids, "schema_id", "left_semi")
        names = schemas.select(
            F.explode(image_fields("schema_json", "after")["name"])
        ).distinct()
        return [name for (name,) in names.collect()]


def unique_changes(
    records: DataFrame, registry: SchemaRegistry, target: Warehouse
) -> Flow:
    """Build a flow that deduplicates a topic's valid messages and appends them to ``target``.

    Duplicates can arrive arbitrarily late, so each message's SHA-256 digest stays in state forever.
    """
    messages = records.filter(F.col("msg_value").isNotNull())
    decoded = filter_valid_frames(
        decode_frames(messages, registry, envelope_schema(["id"], before=["id"]))
    )
    hashed = decoded.withColumn("digest", F.unhex(F.sha2("msg_value", 256)))
    deduplicated = deduplicate_stream(
        flatten_keyed(hashed, ["id"], keep=["topic", "digest"])
    )
    return Flow(
        deduplicated.drop("digest"), partial(target.append, UNIQUE_CHANGES), "update"
    )
