"""Quarantine unreadable frames for a later retry, or raise an error in strict mode."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.catalog import envelope_schema
from rowtide.errors import UnreadableFrameError
from rowtide.functions.frames import UNKNOWN_SCHEMA
from rowtide.operators.decode import (
    validate_frame_headers,
    decode_frames,
    filter_valid_frames,
    unreadable,
)
from rowtide.operators.envelopes import flatten
from rowtide.operators.relational import union_all
from rowtide.operators.topics import find_first_unreadable, with_blocked_flag
from rowtide.session import cached
from rowtide.sinks.parquet import ParquetWarehouse
from rowtide.sources.registry import SchemaRegistry
from rowtide.sources.topics import PARTITION_COLUMNS, POSITION_COLUMNS, RECORD_COLUMNS
from rowtide.streaming.flow import BatchHandler

QUARANTINE = "quarantine"
ACCEPTED = "accepted"
RETRIES = "quarantine_retries"
STRICT_STOPS = "strict_stops"


@dataclass
class FrameValidator:
    """Decodes batches of records and writes unreadable ones to the quarantine table in ``files``.

    In ``strict`` mode the batch fails instead, before anything is written. A live schema registry
    is refreshed only when a batch contains an unknown schema id.
    """

    registry: SchemaRegistry
    files: ParquetWarehouse
    strict: bool = False

    @contextmanager
    def decode(
        self,
        records: DataFrame,
        schema: StructType,
        load_id: str,
        keep_bytes: bool = False,
    ) -> Iterator[DataFrame]:
        """Yield all records, decoded and cached, with ``reason`` set on quarantined ones."""

        def decode_and_cache() -> DataFrame:
            keep_payload = F.lit(keep_bytes) | F.col("reason").isNotNull()
            payloads = {
                name: F.when(keep_payload, F.col(name))
                for name in ("msg_key", "msg_value")
            }
            decoded = self._decoded(records, schema, load_id).withColumns(payloads)
            return stack.enter_context(cached(decoded))

        with ExitStack() as stack:
            decoded = decode_and_cache()
            if self.learn_schemas(decoded):
                stack.close()
                decoded = decode_and_cache()
            self._set_aside(unreadable(decoded), load_id)
            yield decoded

    def learn_schemas(self, validated: DataFrame) -> bool:
        """Refresh the registry if frames have unknown schema ids; return whether any resolved."""
        unknown = validated.filter(F.col("reason") == UNKNOWN_SCHEMA).select(
            "msg_value"
        )
        if not self.registry.url or unknown.isEmpty():
            return False
        self.registry = self.registry.refreshed()
        return not filter_valid_frames(
            validate_frame_headers(unknown, self.registry)
        ).isEmpty()

    def sort(self, records: DataFrame, load_id: str) -> None:
        """Route each record to the accepted or quarantine table, preserving its raw bytes."""
        with self.decode(
            records, envelope_schema(), load_id, keep_bytes=True
        ) as decoded:
            self.files.append(
                ACCEPTED, filter_valid_frames(decoded).select(*RECORD_COLUMNS), load_id
            )

    def _decoded(
        self, records: DataFrame, schema: StructType, load_id: str
    ) -> DataFrame:
        if not self.files.has(QUARANTINE, load_id):
            return decode_frames(records, self.registry, schema)
        # This batch is a replay. Its quarantined records stay quarantined even if their schema has
        # since been registered; otherwise a later retry would write them a second time.
        quarantined = self.files.read(QUARANTINE, load=load_id)
        remaining = records.join(quarantined, POSITION_COLUMNS, "left_anti")
        return union_all([decode_frames(remaining, self.registry, schema), quarantined])

    def _set_aside(self, invalid_records: DataFrame, load_id: str) -> None:
        if self.strict:
            _raise_on_unreadable_frame(find_first_unreadable(invalid_records))
        elif not self.files.has(QUARANTINE) or not invalid_records.isEmpty():
            self.files.append(QUARANTINE, invalid_records, load_id)


def _raise_on_unreadable_frame(stop_offsets: DataFrame) -> None:
    if (
        failure := stop_offsets.orderBy(*PARTITION_COLUMNS)
        .select("reason", *PARTITION_COLUMNS, "stop_offset")
        .first()
    ):
        raise UnreadableFrameError(*failure)


def load_strictly(
    records: DataFrame,
    registry: SchemaRegistry,
    warehouse: ParquetWarehouse,
    load_id: str,
) -> None:
    """Load each partition up to its first unreadable frame, then raise if any was found.

    Each blocked partition's stop offset and reason are written to the ``STRICT_STOPS`` table.
    """
    decoded = decode_frames(records, registry, envelope_schema())
    warehouse.append(STRICT_STOPS, find_first_unreadable(decoded), load_id)
    stop_offsets = warehouse.read(STRICT_STOPS, load=load_id)
    accepted = with_blocked_flag(records, stop_offsets).filter(~F.col("is_blocked"))
    warehouse.append(ACCEPTED, accepted.select(*RECORD_COLUMNS), load_id)
    _raise_on_unreadable_frame(stop_offsets)


def retry_quarantine(validator: FrameValidator, handler: BatchHandler) -> DataFrame:
    """Pass quarantined records that can now be decoded to ``handler``, exactly once.

    Retry results are persisted first. That single atomic write determines both what is delivered
    and what is removed from quarantine, so an interrupted retry is safe to rerun. The job that
    writes to the quarantine must not be running or have an unfinished batch.

    Returns each retried record with its ``first_reason``, its ``outcome`` (recovered, or why it is
    still unreadable) and, if recovered, its ``op``, ``id`` and ``ts``.
    """
    warehouse = validator.files
    load_id = f"retry-{warehouse.location(QUARANTINE).token()}"
    quarantine = warehouse.read(QUARANTINE)
    pending = quarantine.withColumnRenamed("reason", "first_reason")
    warehouse.append(
        RETRIES,
        decode_frames(pending, validator.registry, envelope_schema(["id"])),
        load_id,
    )
    retry_results = warehouse.read(RETRIES, load=load_id)
    handler(filter_valid_frames(retry_results).select(*RECORD_COLUMNS), load_id)
    newly_quarantined = quarantine.join(retry_results, POSITION_COLUMNS, "left_anti")
    warehouse.replace(
        QUARANTINE, unreadable(retry_results).unionByName(newly_quarantined)
    )
    outcomes = retry_results.withColumn(
        "outcome", F.coalesce("reason", F.lit("recovered"))
    )
    return flatten(
        outcomes, ["id"], keep=[*POSITION_COLUMNS, "first_reason", "outcome"]
    )


def load_then_retry(
    records: DataFrame,
    old_registry: SchemaRegistry,
    new_registry: SchemaRegistry,
    warehouse: ParquetWarehouse,
) -> DataFrame:
    """Load records with one registry snapshot, then retry quarantined records with a newer one."""
    FrameValidator(old_registry, warehouse).sort(records, "first-load")
    validator = FrameValidator(new_registry, warehouse)
    return retry_quarantine(validator, validator.sort)
