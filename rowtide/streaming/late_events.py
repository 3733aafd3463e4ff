"""Join clicks to impressions in arrival order, with handling for late events."""

import logging
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import MILLISECOND, period_number, period_start
from rowtide.operators.attribution import matching_pairs
from rowtide.operators.relational import union_all
from rowtide.sinks.warehouse import Warehouse
from rowtide.streaming.click_join import CLICK_PER_IMPRESSION, join_clicks
from rowtide.streaming.event_time import (
    CLICK_LATENESS,
    IMPRESSION_LATENESS,
    emit_after_watermark,
    restore_event_time,
    with_watermark,
)
from rowtide.streaming.flow import Flow, combine_flows
from rowtide.streaming.lanes import Lanes
from rowtide.streaming.settling import build_finalized_events_flow

log = logging.getLogger(__name__)

LATE_EVENTS = "late_events"

# The global watermark is the minimum across inputs. Adding one on arrival time prevents a
# future-dated event from advancing it past on-time rows that have not arrived yet.
_MIN_WATERMARK_SETTINGS = {"spark.sql.streaming.multipleWatermarkPolicy": "min"}
_ARRIVAL_GUARD = max(IMPRESSION_LATENESS, CLICK_LATENESS) + MILLISECOND


def join_keeping_late_rows(
    impressions: DataFrame,
    clicks: DataFrame,
    target: Warehouse,
    clock: DataFrame | None = None,
) -> Flow:
    """Join events within their allowed lateness and write the rest in full to ``LATE_EVENTS``.

    Lateness is evaluated per row by comparing ``arrived_at`` with ``ts``, so it is independent of
    batch boundaries as long as batches are in arrival order. Rows are deduplicated.
    """

    def with_late_flag(events: DataFrame, lateness: timedelta) -> DataFrame:
        return events.withColumn(
            "late", F.col("arrived_at") > F.col("ts") + F.lit(lateness)
        )

    flagged_impressions = with_late_flag(impressions, IMPRESSION_LATENESS)
    flagged_clicks = with_late_flag(clicks, CLICK_LATENESS)
    join_flow = build_finalized_events_flow(
        flagged_impressions.filter(~F.col("late")).select(
            "impression_id", "ads_id", "ts"
        ),
        flagged_clicks.filter(~F.col("late")).select("click_id", "ads_id", "ts"),
        matching_pairs,
        partial(target.append, CLICK_PER_IMPRESSION),
        clock,
    )
    arrivals = with_watermark(
        union_all([flagged_impressions, flagged_clicks]),
        _ARRIVAL_GUARD,
        clock,
        "arrived_at",
    )
    late_events = emit_after_watermark(arrivals.filter("late").drop("late"))
    late_events = late_events.withColumn("arrived_at", restore_event_time("arrived_at"))
    return combine_flows(
        join_flow,
        Flow(
            late_events,
            partial(target.append, LATE_EVENTS),
            settings=_MIN_WATERMARK_SETTINGS,
        ),
    )


def join_dropping_late_rows(
    impressions: DataFrame,
    clicks: DataFrame,
    target: Warehouse,
    salting: Lanes,
    arrival_interval: timedelta,
    clock: DataFrame | None = None,
) -> Flow:
    """Join events that arrive ahead of their watermark and log how many late events were dropped.

    Watermarks advance once per ``arrival_interval`` and lag arrival time by two hours for
    impressions and three for clicks. An event is dropped if its ``ts`` is before the watermark of
    its arrival interval. An idle stream therefore does not block progress, and a catch-up batch
    spanning many intervals drops the same rows as one batch per interval.
    """
    interval_start = period_start(
        period_number("arrived_at", arrival_interval), arrival_interval
    )
    flagged_impressions, flagged_clicks = (
        events.withColumn("late", F.col("ts") < interval_start - F.lit(lateness))
        for events, lateness in (
            (impressions, IMPRESSION_LATENESS),
            (clicks, CLICK_LATENESS),
        )
    )
    joined = join_clicks(
        flagged_impressions.filter("NOT late"),
        flagged_clicks.filter("NOT late"),
        salting,
        clock,
    )
    watermark_delay = _ARRIVAL_GUARD + arrival_interval
    arrivals = with_watermark(
        union_all([flagged_impressions, flagged_clicks]),
        watermark_delay,
        clock,
        "arrived_at",
    )

    def log_dropped_count(dropped: DataFrame, load_id: str) -> None:
        log.info(
            "load %s dropped %d events behind their watermark", load_id, dropped.count()
        )

    return combine_flows(
        Flow(joined, partial(target.append, CLICK_PER_IMPRESSION)),
        Flow(
            arrivals.filter("late").select("late"),
            log_dropped_count,
            settings=_MIN_WATERMARK_SETTINGS,
        ),
    )
