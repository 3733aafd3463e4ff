"""Recovery scenarios: interrupt a job, restart it from its checkpoint, and return its output."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from rowtide.catalog import CUSTOMERS
from rowtide.functions.times import utc
from rowtide.plans.running import Workspace, read_click_join_inputs, open_topic_archive
from rowtide.sources.registry import read_registry
from rowtide.sources.replay import (
    to_batch_boundaries,
    compute_batch_boundaries,
    replayed,
)
from rowtide.streaming.capture import AuditWriter
from rowtide.streaming.click_join import CLICK_PER_IMPRESSION, join_clicks
from rowtide.streaming.flow import Flow, handler_raised
from rowtide.streaming.lanes import Lanes
from rowtide.streaming.quarantine import FrameValidator


class PlannedStop(Exception):
    """Raised to fail a query after a batch is written but before its checkpoint commit."""


def cdc_restart_after_stop(
    spark: SparkSession, data_dir: str, stop_at: datetime = utc(2024, 1, 15)
) -> DataFrame:
    """Capture the customers topic across a crash without losing or duplicating records.

    The first run writes the records before ``stop_at`` and crashes before the checkpoint commit.
    The second reprocesses that batch, then processes the rest. The third finds no new input.
    """
    workspace = Workspace(spark, "capture_restart")
    validator = FrameValidator(read_registry(spark, data_dir), workspace.tables)
    writer = AuditWriter(
        [CUSTOMERS], validator, workspace.tables, keep=["partition_no", "offset_no"]
    )

    def write_then_crash(batch: DataFrame, load_id: str) -> None:
        writer(batch, load_id)
        raise PlannedStop(load_id)

    inputs = {"records": open_topic_archive(spark, data_dir).read(writer.topics)}
    with replayed(inputs, "broker_ts", to_batch_boundaries(stop_at)) as replay:
        records = replay.stream("records")
        replay.deliver(through=0)
        with _suppress_simulated_crash():
            workspace.run(Flow(records, write_then_crash))
        replay.deliver(through=1)
        workspace.run(Flow(records, writer))
        workspace.run(Flow(records, writer))
    return workspace.tables.read(CUSTOMERS.audit_table)


def click_join_restart_after_stop(
    spark: SparkSession, data_dir: str, stop_at: datetime = utc(2024, 1, 15, 12)
) -> DataFrame:
    """Join impressions to clicks across a restart, preserving impressions buffered in state."""
    workspace = Workspace(spark, "join_restart")
    events = read_click_join_inputs(spark, data_dir)
    lanes = Lanes.fitted(events["impressions"], default=1)
    (stop_boundary,) = to_batch_boundaries(stop_at)
    boundaries = sorted(
        {stop_boundary, *compute_batch_boundaries(list(events.values()), "ts")}
    )
    with replayed(events, "ts", boundaries, with_clock=True) as replay:
        joined = join_clicks(*map(replay.stream, events), lanes, replay.clock())
        flow = Flow(joined, partial(workspace.tables.append, CLICK_PER_IMPRESSION))
        workspace.follow(replay, flow, through=boundaries.index(stop_boundary))
        workspace.follow(replay, flow)
    return workspace.tables.read(CLICK_PER_IMPRESSION)


def click_join_crash_mid_batch(
    spark: SparkSession, data_dir: str, crash_in_batch: int | None = None
) -> DataFrame:
    """Join impressions to clicks across a crash between a batch write and its checkpoint commit.

    The first run fails in ``crash_in_batch`` (zero-based, defaulting to the middle batch). The
    second recomputes that batch so its state is checkpointed, even though its rows are already
    written.
    """
    workspace = Workspace(spark, "join_crash")
    events = read_click_join_inputs(spark, data_dir)
    lanes = Lanes.fitted(events["impressions"], default=1)
    boundaries = compute_batch_boundaries(list(events.values()), "ts")
    crash_batch_id = len(boundaries) // 2 if crash_in_batch is None else crash_in_batch
    write_batch = partial(workspace.tables.append, CLICK_PER_IMPRESSION)

    def write_then_crash(batch: DataFrame, load_id: str) -> None:
        write_batch(batch, load_id)
        if load_id.endswith(f"-{crash_batch_id}"):
            raise PlannedStop(load_id)

    with replayed(events, "ts", boundaries, with_clock=True) as replay:
        joined = join_clicks(*map(replay.stream, events), lanes, replay.clock())
        with _suppress_simulated_crash():
            workspace.follow(replay, Flow(joined, write_then_crash))
        workspace.follow(replay, Flow(joined, write_batch))
    return workspace.tables.read(CLICK_PER_IMPRESSION)


@contextmanager
def _suppress_simulated_crash() -> Iterator[None]:
    try:
        yield
    except StreamingQueryException as exc:
        if not handler_raised(exc, PlannedStop):
            raise
