"""Staging for decoded events between the raw ingestion flow and a stateful flow.

A stateful plan reads its input once per branch. Staging the events means each frame is decoded
only once, and a backlog can be replayed in event-time order regardless of ingestion order.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rowtide.operators.relational import demultiplex
from rowtide.sources.replay import (
    CLOCK,
    StagedBatches,
    compute_batch_boundaries,
    assign_batch,
    with_clock_ticks,
)
from rowtide.storage import Folder

_EVENT = "event"


class Spool:
    """A file-backed event buffer. ``schema`` must include the event-time column ``ts``."""

    def __init__(self, folder: Folder, schema: StructType):
        self._folder = folder
        self._held = folder / "held"
        self._inbox = folder / "inbox"
        self._schema = StructType.fromDDL(f"{CLOCK} struct<ts: timestamp>").add(
            _EVENT, schema
        )
        reader = folder.spark.readStream.schema(self._schema)
        stream = reader.parquet(StagedBatches.pattern(self._inbox.create()))
        self.events = demultiplex(stream, _EVENT)
        self.clock = demultiplex(stream, CLOCK)

    def add(self, events: DataFrame, load: str, hold: bool) -> None:
        """Publish a load to the stream idempotently. With ``hold``, defer it until ``release``."""
        held_dir, inbox_dir = (
            parent / f"delivery-{load}" for parent in (self._held, self._inbox)
        )
        if not (held_dir.exists() or inbox_dir.exists()):
            (held_dir if hold else inbox_dir).publish(
                events.select(F.struct("*").alias(_EVENT))
            )

    def has_backlog(self) -> bool:
        """Return whether any held events have yet to be released."""
        return self._held.exists() or bool(self._unfinished())

    def release(self, query: StreamingQuery, close_clock: bool) -> None:
        """Replay held events through a running query in bounded batches, in event-time order.

        Held events must not be added concurrently. An interrupted release resumes on the next call.
        """
        query.processAllAvailable()
        for staged_batches in self._backlogs(close_clock):
            staged_batches.feed(query)

    def _unfinished(self) -> list[Folder]:
        backlogs = (
            self._folder / name for name in sorted(self._folder.names("backlog-"))
        )
        return [backlog for backlog in backlogs if not (backlog / "done").exists()]

    def _backlogs(self, close_clock: bool) -> Iterator[StagedBatches]:
        if close_clock or self._held.exists():
            backlog_id = len(list(self._folder.names("backlog-")))
            self._held.create().move_to(self._folder / f"backlog-{backlog_id:06d}")
        for backlog in (backlogs := self._unfinished()):
            load_paths = [(backlog / name).path for name in backlog.names("delivery-")]
            rows = backlog.spark.read.schema(self._schema).parquet(*load_paths)
            boundaries = compute_batch_boundaries([rows], f"{_EVENT}.ts")
            rows = rows.select("*", assign_batch(f"{_EVENT}.ts", boundaries))
            if close_clock and backlog is backlogs[-1]:
                rows = with_clock_ticks(rows, boundaries)
            yield StagedBatches(rows, backlog / "staged", self._inbox)
            (backlog / "done").create()
