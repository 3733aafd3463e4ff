"""Build a job's sources and sinks from its options."""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide import catalog
from rowtide.errors import ConfigurationError
from rowtide.functions.times import MINUTE, millis_to_timestamp
from rowtide.jobs.options import JobOptions
from rowtide.operators.decode import decode_frames
from rowtide.operators.topics import start_offsets
from rowtide.session import create_local_dataframe
from rowtide.sinks.console import CONSOLE_ROWS, ConsolePreview
from rowtide.sinks.database import DatabaseWarehouse
from rowtide.sinks.parquet import ParquetWarehouse
from rowtide.sinks.warehouse import Warehouse
from rowtide.sources.clocks import stream_wall_clock
from rowtide.sources.registry import SchemaRegistry
from rowtide.sources.tables import SCHEMAS, get_batch_bytes
from rowtide.sources.topics import (
    POSITION_COLUMNS,
    ArchivedTopics,
    KafkaTopics,
    TopicSource,
)
from rowtide.storage import Folder, load_or_compute, stored
from rowtide.streaming.capture import backfill, loaded_by
from rowtide.streaming.click_join import extract_ad_events
from rowtide.streaming.flow import ZERO_TRIGGER_INTERVAL, BatchHandler, Flow
from rowtide.streaming.lanes import DEFAULT_SALT_BUCKETS, Lanes
from rowtide.streaming.quarantine import QUARANTINE, FrameValidator, retry_quarantine
from rowtide.streaming.spool import Spool


class TwoSteps(NamedTuple):
    """An ``intake`` flow that decodes records into a spool, and the ``flow`` that consumes it."""

    intake: Flow
    spool: Spool
    flow: Flow


class Job(NamedTuple):
    """A job definition: a flow factory, and an output reader that does not access the sources.

    ``flow`` is None for read-only reporting jobs.
    """

    flow: Callable[[], Flow | TwoSteps] | None
    output: Callable[[], DataFrame]


class Wiring:
    """Lazily initialised sources and sinks, configured by a job's options."""

    def __init__(self, spark: SparkSession, options: JobOptions):
        self.spark = spark
        self.options = options
        self.topic_prefix = options.get("topic_prefix", catalog.TOPIC_PREFIX)
        self._declarations = {**catalog.DECLARED_FIELDS, **options.get("fields", {})}

    def table(self, option: str) -> catalog.CapturedTable:
        """Return the declared table named by a required option."""
        return self.declared(self.options.require(option))

    def all_tables(self) -> list[catalog.CapturedTable]:
        return [
            self.declared(name)
            for name in self.options.get("tables", self._declarations)
        ]

    def declared(self, name: str) -> catalog.CapturedTable:
        return catalog.get_declared_table(name, self._declarations, self.topic_prefix)

    @cached_property
    def state(self) -> Folder:
        return Folder(self.spark, self.options.require("state_dir"))

    @property
    def progress(self) -> Folder:
        return self.state / "progress"

    @cached_property
    def source(self) -> TopicSource:
        return self._kafka() if self.options.get("archive") is None else self._archive()

    def _kafka(self) -> KafkaTopics:
        start = self.options.get("starting_offsets", "latest")
        return KafkaTopics(
            self.spark,
            self.options.require("bootstrap_servers", "archive"),
            start if isinstance(start, str) else json.dumps(start),
            self.topic_prefix,
            self.options.get("kafka", {}),
        )

    def _archive(self) -> ArchivedTopics:
        batch_bytes = self.options.get("batch_bytes", get_batch_bytes(self.spark))
        archive = ArchivedTopics(
            self.spark, self.options.get("archive"), batch_bytes=batch_bytes
        )
        start = self.options.get("starting_offsets", "earliest")
        if start == "earliest":
            return archive
        if start != "latest":
            raise ConfigurationError(
                "starting_offsets of an archive must be earliest or latest"
            )
        # Persist the offsets on the first run, so a restart does not skip records added since.
        latest_offsets = stored(
            start_offsets(archive.read()), self.state / "start_offsets"
        )
        return replace(archive, start=latest_offsets)

    @cached_property
    def files(self) -> ParquetWarehouse:
        return ParquetWarehouse(self.state / "tables")

    @cached_property
    def gate(self) -> FrameValidator:
        if path := self.options.get("registry_path"):
            registry = SchemaRegistry.from_path(self.spark, path)
        else:
            url = self.options.require("registry_url", "registry_path")
            registry = SchemaRegistry.from_url(self.spark, url)
        return FrameValidator(registry, self.files, self.options.flag("strict"))

    @cached_property
    def target(self) -> Warehouse:
        database = self.options.database()
        target = DatabaseWarehouse(self.spark, database) if database else self.files
        return (
            ConsolePreview(target, self.console_rows) if self.console_rows else target
        )

    @property
    def console_rows(self) -> int:
        """Number of rows to print per batch, or 0 if console output is disabled."""
        return self.options.flag("to_console") * self.options.get(
            "console_rows", CONSOLE_ROWS
        )

    def read(self, table: str) -> DataFrame:
        return self.target.read(table)

    def appending(
        self, table: str, build_flow: Callable[[BatchHandler], Flow | TwoSteps]
    ) -> Job:
        """Create a job whose batch handler appends to the output table ``table``."""
        table = self.options.get("target_table", table)
        return Job(
            lambda: build_flow(partial(self.target.append, table)),
            partial(self.read, table),
        )

    @cached_property
    def trigger_interval(self) -> str | None:
        """The trigger interval, or None for ``available_now``.

        By default, Kafka is consumed indefinitely and an archive until it is exhausted.
        """
        # Each batch adds a directory to a Parquet table, so Parquet sinks use a longer interval.
        kafka_interval = (
            ZERO_TRIGGER_INTERVAL if self.options.database() else "1 minute"
        )
        default = (
            kafka_interval if isinstance(self.source, KafkaTopics) else "available_now"
        )
        trigger = self.options.get("trigger", default)
        return None if trigger == "available_now" else trigger

    def on_envelopes(
        self,
        tables: Sequence[catalog.CapturedTable],
        build_flow: Callable[..., Flow],
        before: Sequence[str] = (),
    ) -> TwoSteps:
        """Apply ``build_flow(*streams, clock=...)`` to one stream of CDC envelopes per table.

        The flow may be stateful. Each stream has the record's position columns, ``op``, ``after``,
        the requested ``before`` fields and the event time ``ts``. Undecodable frames are
        quarantined, and envelopes without an event time are dropped. With the ``available_now``
        trigger, input is replayed in ``ts`` order.
        """
        self.options.refuse("retry_quarantine")
        is_complete = self.options.flag("input_is_complete")
        idle_minutes = self.options.get("idle_minutes")
        if is_complete and self.trigger_interval:
            raise ConfigurationError(
                "input_is_complete needs the trigger available_now"
            )
        if idle_minutes is not None and not self.trigger_interval:
            raise ConfigurationError(
                "idle_minutes needs a trigger other than available_now"
            )
        fields = sorted({field for table in tables for field in table.fields})
        schema = catalog.envelope_schema(fields, before)

        def ingest_batch(records: DataFrame, load_id: str) -> None:
            with self.gate.decode(records, schema, load_id) as decoded:
                spool.add(
                    _with_event_time(decoded, schema.names),
                    load_id,
                    hold=not self.trigger_interval,
                )

        empty_df = create_local_dataframe(self.spark, [], SCHEMAS["topic_records"])
        template_df = _with_event_time(
            decode_frames(empty_df, self.gate.registry, schema), schema.names
        )
        spool = Spool(self.state / "spool", template_df.schema)
        if self.trigger_interval and spool.has_backlog():
            raise ConfigurationError(
                "first finish the interrupted run with trigger available_now"
            )
        clock = (
            spool.clock
            if idle_minutes is None
            else stream_wall_clock(self.spark, idle_minutes * MINUTE)
        )
        streams = [
            spool.events.filter(F.col("topic") == table.topic) for table in tables
        ]
        flow = build_flow(*streams, clock=clock)
        return TwoSteps(
            self.follow([table.topic for table in tables], ingest_batch), spool, flow
        )

    def lanes(self) -> Lanes:
        """Return the click join's salting configuration, which is fixed on the first run.

        It is taken from the options or estimated from the archive.
        """

        def decode_impressions(records: DataFrame) -> DataFrame:
            schema = catalog.envelope_schema(self.table("impression_table").fields)
            decoded = decode_frames(records, self.gate.registry, schema)
            return extract_ad_events(
                _with_event_time(decoded, schema.names), "impression_id"
            )

        def resolve_salt_config() -> dict:
            salt_config = self.options.get("lanes", {})
            if salt_config or isinstance(self.source, KafkaTopics):
                return asdict(Lanes(**salt_config))
            history = self.source.read([self.table("impression_table").topic])
            default_buckets = (
                1 if self.options.flag("input_is_complete") else DEFAULT_SALT_BUCKETS
            )
            return asdict(Lanes.fitted(history, default_buckets, decode_impressions))

        return Lanes(**load_or_compute(self.state / "lanes", resolve_salt_config))

    def follow(self, topics: Sequence[str] | None, handler: BatchHandler) -> Flow:
        """Create a flow that streams the topics' raw records to ``handler``.

        Any backfill or quarantine retry requested in the options runs immediately.
        """
        source = self.source
        if path := self.options.get("backfill_archive"):
            history = ArchivedTopics(self.spark, path).read(topics)
            handover_at = self.options.moment("handover_at")
            handover_offsets = backfill(
                history, handover_at, handler, self.state / "backfill"
            )
            source = replace(source, start=handover_offsets)
        flow = Flow(source.stream(topics), loaded_by("stream", handler))
        if self.options.flag("retry_quarantine") and self.files.has(QUARANTINE):
            # Catch up first to complete any batch left partially written by a crash.
            flow.run(self.progress)
            retry_quarantine(self.gate, loaded_by("retry", handler))
        return flow


def _with_event_time(decoded: DataFrame, columns: Sequence[str]) -> DataFrame:
    envelopes = decoded.select(
        *POSITION_COLUMNS, *columns, millis_to_timestamp("ts_ms").alias("ts")
    )
    return envelopes.drop("ts_ms").dropna(subset="ts")
