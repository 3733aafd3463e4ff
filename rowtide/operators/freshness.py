"""Data freshness checks: staleness, backlog, event gaps and late-arriving events."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.times import HOUR, MINUTE, elapsed, to_micros, period_number
from rowtide.operators.skew import SkewAwareWindow, max_before
from rowtide.sources.topics import POSITION_COLUMNS


def compute_freshness(
    df: DataFrame,
    sink_tables: Sequence[str],
    as_of: datetime,
    allowed_lag: timedelta = HOUR,
) -> DataFrame:
    """Compute the row count, latest change time, lag and staleness of each sink table.

    ``df`` must have ``sink_table`` and ``ts``. Every listed table gets a row, so that empty tables
    are reported as stale.
    """
    expected_tables = df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(sink_tables))).alias("sink_table")
    )
    table_stats = df.groupBy("sink_table").agg(
        F.count("*").alias("row_count"), F.max("ts").alias("latest_ts")
    )
    is_fresh = F.col("latest_ts") >= F.lit(as_of - allowed_lag)
    return (
        expected_tables.join(table_stats, "sink_table", "left")
        .fillna({"row_count": 0})
        .withColumn("lag_ms", elapsed("latest_ts", F.lit(as_of)))
        .withColumn("is_stale", ~F.coalesce(is_fresh, F.lit(False)))
    )


def backlog(
    records: DataFrame, consumed_offsets: DataFrame, as_of: datetime
) -> DataFrame:
    """Count each topic's records from before ``as_of`` that are not in ``consumed_offsets``."""
    pending = records.filter(F.col("broker_ts") < F.lit(as_of)).join(
        consumed_offsets, POSITION_COLUMNS, "left_anti"
    )
    return pending.groupBy("topic").agg(F.count("*").alias("backlog"))


def find_event_gaps(events: DataFrame, gap_threshold: timedelta = HOUR) -> DataFrame:
    """Find gaps between consecutive ``ts`` values of each ``feed`` that exceed ``gap_threshold``.

    Such a gap cannot fit inside one period of that length, so only each period's first and last
    event matter. The window function processes one row per period, regardless of event volume.
    """
    period_bounds = (
        events.dropna(subset="ts")
        .groupBy("feed", period_number("ts", gap_threshold).alias("period"))
        .agg(F.min("ts").alias("gap_end"), F.max("ts").alias("last_ts"))
    )
    feed_window = Window.partitionBy("feed").orderBy("period")
    return (
        period_bounds.withColumn("gap_start", F.lag("last_ts").over(feed_window))
        .filter(
            F.unix_micros("gap_end") - F.unix_micros("gap_start")
            > to_micros(gap_threshold)
        )
        .select(
            "feed",
            "gap_start",
            "gap_end",
            elapsed("gap_start", "gap_end").alias("gap_ms"),
        )
    )


def _with_max_event_time(events: DataFrame) -> DataFrame:
    """Deduplicate events and add ``newest``, the feed's maximum event time among earlier arrivals.

    Events with the same arrival time are ordered by ``ts``, so none of them can make another late.
    """
    arrivals = events.filter(F.col("ts").isNotNull()).select(
        "feed",
        "event_id",
        F.unix_micros("arrived_at").alias("arrived"),
        F.unix_micros("ts").alias("happened"),
    )
    window = SkewAwareWindow(arrivals, ["feed"], ["arrived", "happened", "event_id"])
    return window.scan(arrivals, distinct=True, newest=max_before(F.col("happened")))


def _is_late(allowed_lateness: timedelta) -> Column:
    return F.col("newest") - F.col("happened") > to_micros(allowed_lateness)


def find_late_events(
    events: DataFrame, allowed_lateness: Mapping[str, timedelta]
) -> DataFrame:
    """Find events that were older than their feed's watermark on arrival.

    The watermark is the maximum event time among earlier arrivals minus the feed's
    ``allowed_lateness``. ``events`` must have ``feed``, ``event_id``, ``ts`` and ``arrived_at``.
    """
    late_conditions = [
        F.when(F.col("feed") == feed, _is_late(threshold))
        for feed, threshold in allowed_lateness.items()
    ]
    return (
        _with_max_event_time(events)
        .filter(F.coalesce(*late_conditions))
        .select(
            "feed",
            "event_id",
            F.timestamp_micros("happened").alias("ts"),
            F.timestamp_micros("arrived").alias("arrived_at"),
            F.timestamp_micros("newest").alias("newest_ts"),
        )
        .withColumn("behind_ms", elapsed("ts", "newest_ts"))
    )


def count_late_events_by_threshold(
    events: DataFrame, threshold_minutes: Sequence[int]
) -> DataFrame:
    """Compute the count and share of late events per feed and candidate lateness threshold.

    Lateness is defined as in ``find_late_events``.
    """
    threshold_aggs = [
        F.struct(
            F.lit(threshold).alias("lateness_minutes"),
            F.count("*").alias("events"),
            F.count_if(_is_late(threshold * MINUTE)).alias("late_events"),
        )
        for threshold in threshold_minutes
    ]
    return (
        _with_max_event_time(events)
        .groupBy("feed")
        .agg(F.array(*threshold_aggs).alias("bounds"))
        .select("feed", F.inline("bounds"))
        .withColumn("late_share", F.col("late_events") / F.col("events"))
    )
