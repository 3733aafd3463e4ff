"""Buffer ad events until their hourly window is finalized, then process them as a batch.

A stream-stream join emits impressions times clicks rows for a hot ad, even when only a count is
needed, and cannot deduplicate events. Instead, events are buffered in state, evenly partitioned by
event ID, until the watermark rules out further matches for their hour. The whole hour is then
emitted, deduplicated, together with every event it can match.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import to_interval_string, period_number
from rowtide.operators.attribution import ATTRIBUTION_WINDOW
from rowtide.operators.relational import union_all
from rowtide.streaming.event_time import (
    CLICK_LATENESS,
    IMPRESSION_LATENESS,
    restore_event_time,
    with_watermark,
)
from rowtide.streaming.flow import BatchHandler, Flow

IMPRESSION, CLICK = "impression", "click"


def build_finalized_events_flow(
    impressions: DataFrame,
    clicks: DataFrame,
    transform: Callable[[DataFrame, DataFrame], DataFrame],
    write_batch: BatchHandler,
    clock: DataFrame | None = None,
    subject: str = IMPRESSION,
) -> Flow:
    """Build a flow that transforms and writes each batch of finalized impressions and clicks.

    Each event on the ``subject`` side is emitted once. Events on the other side are emitted with
    every hour they may match, so they can be duplicated within and across batches.
    """

    def handle_batch(batch: DataFrame, load: str) -> None:
        batch_impressions, batch_clicks = (
            batch.filter(F.col(side).isNotNull()).select(
                f"{side}.*", restore_event_time("ts")
            )
            for side in (IMPRESSION, CLICK)
        )
        write_batch(transform(batch_impressions, batch_clicks), load)

    return Flow(
        _emit_finalized_windows(impressions, clicks, subject, clock),
        handle_batch,
        cache_batches=True,
    )


def _emit_finalized_windows(
    impressions: DataFrame, clicks: DataFrame, subject: str, clock: DataFrame | None
) -> DataFrame:
    """Emit the events of two-hour windows, sliding hourly, once the watermark passes their end.

    A ``subject`` event is buffered in the one window that covers all its possible matches; an event
    on the other side is buffered in both windows that contain it. Rows that differ only in ``ts``
    are reduced to each hour's first and last, which cover all matches of the rows in between. This
    removes duplicates, and a side passed without IDs needs almost no state.
    """

    def prepare_side(events: DataFrame, name: str, lateness: timedelta) -> DataFrame:
        payload_columns = [column for column in events.columns if column != "ts"]
        return with_watermark(events, lateness, clock).select(
            "ts", F.struct(*payload_columns).alias(name)
        )

    events = union_all(
        [
            prepare_side(impressions, IMPRESSION, IMPRESSION_LATENESS),
            prepare_side(clicks, CLICK, CLICK_LATENESS),
        ]
    )
    window = F.window(
        "ts",
        to_interval_string(2 * ATTRIBUTION_WINDOW),
        to_interval_string(ATTRIBUTION_WINDOW),
    )
    period = period_number("ts", ATTRIBUTION_WINDOW)
    in_first_half = period == period_number("span.start", ATTRIBUTION_WINDOW)
    return (
        events.withColumn("span", window)
        .filter(F.col(subject).isNull() | (in_first_half == (subject == IMPRESSION)))
        .groupBy("span", period.alias("period"), IMPRESSION, CLICK)
        .agg(F.array_distinct(F.array(F.min("ts"), F.max("ts"))).alias("times"))
        .select(IMPRESSION, CLICK, F.explode("times").alias("ts"))
    )
