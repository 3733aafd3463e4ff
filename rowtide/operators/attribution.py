"""Attribute clicks to impressions.

A click matches every impression with the same non-null ``ads_id`` in its lookback window, the
closed interval ``[click time - window, click time]``. Events with a null ``ts`` are ignored.

For a high-traffic ad, matching pairs per hour grow as impressions times clicks, so only
``matching_pairs`` materializes them. Other operators use per-period min/max aggregates or an
ordered scan.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import HOUR, elapsed, to_micros, period_number
from rowtide.operators.relational import union_all
from rowtide.operators.skew import (
    SkewAwareWindow,
    as_of_join,
    first_after,
    last_before,
    salted_join,
    sum_before,
)
from rowtide.storage import checkpoint

ATTRIBUTION_WINDOW = HOUR

# Tie-break order for an ad's points with equal timestamps. Makes both lookback bounds inclusive.
_REACH_START, _IMPRESSION, _REACH_END = -1, 0, 1
_TIMELINE_ORDER = ["at", "point", "id"]


def _is_within_window(
    click_ts: Column | str, impression_ts: Column | str, window: timedelta
) -> Column:
    return (F.unix_micros(click_ts) - F.unix_micros(impression_ts)).between(
        0, to_micros(window)
    )


def _select_timed_events(events: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and ``at`` (epoch microseconds) from events with a non-null ``ts``."""
    return events.filter(F.col("ts").isNotNull()).select(
        *columns, F.unix_micros("ts").alias("at")
    )


def matching_pairs(
    impressions: DataFrame, clicks: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Left join impressions to their matching clicks, ignoring duplicate rows.

    The join key includes the time period, as a click can only match in its own or the previous one.
    """
    period = period_number("ts", window)
    bucketed_impressions = impressions.filter(F.col("ts").isNotNull()).select(
        "ads_id",
        "impression_id",
        F.col("ts").alias("impression_ts"),
        period.alias("period"),
    )
    candidate_period = F.explode(F.array(period, period - 1)).alias("period")
    bucketed_clicks = (
        clicks.filter(F.col("ts").isNotNull())
        .select("ads_id", "click_id", "ts")
        .distinct()
        .select("ads_id", "click_id", F.col("ts").alias("click_ts"), candidate_period)
    )
    return salted_join(
        bucketed_impressions,
        bucketed_clicks,
        ["ads_id", "period"],
        "left",
        spread_by="impression_id",
        condition=_is_within_window("click_ts", "impression_ts", window),
        distinct=True,
    ).drop("period")


def with_clicked(
    impressions: DataFrame,
    clicks: DataFrame,
    window: timedelta = ATTRIBUTION_WINDOW,
    keys: Sequence[str] = ("ads_id",),
    distinct: bool = True,
) -> DataFrame:
    """Add a ``clicked`` flag that is true if the impression has a matching click on ``keys``.

    Rows are deduplicated, so pass only the required columns. Set ``distinct=False`` if the input
    has no duplicates.
    """
    flagged = _with_match(
        impressions, "impression_id", clicks, keys, window, distinct, ahead=True
    )
    return flagged.withColumnRenamed("matched", "clicked")


def with_matched(
    clicks: DataFrame, impressions: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Add a ``matched`` flag that is true if the click matches any impression."""
    return _with_match(
        clicks, "click_id", impressions, ["ads_id"], window, False, ahead=False
    )


def _with_match(
    events: DataFrame,
    id_column: str,
    candidates: DataFrame,
    keys: Sequence[str],
    window: timedelta,
    distinct: bool,
    ahead: bool,
) -> DataFrame:
    """Flag events as ``matched`` if a candidate is within ``window`` after (``ahead``) or before.

    Time is bucketed into periods of length ``window``, so only two candidates per period need
    checking: in the search direction, the farthest in that period and the nearest in the next.
    """
    farthest_agg, nearest_agg = (F.max, F.min) if ahead else (F.min, F.max)
    period = period_number("ts", window)
    is_same_period = F.col("shift") == 0
    period_bounds = (
        candidates.filter(F.col("ts").isNotNull())
        .withColumn("shift", F.explode(F.lit([0, -1 if ahead else 1])))
        .groupBy(*keys, (period + F.col("shift")).alias("_period"))
        .agg(
            farthest_agg(F.when(is_same_period, F.col("ts"))).alias("_within"),
            nearest_agg(F.when(~is_same_period, F.col("ts"))).alias("_beyond"),
        )
    )
    bucketed_events = events.filter(F.col("ts").isNotNull()).withColumn(
        "_period", period
    )
    joined = salted_join(
        bucketed_events,
        period_bounds,
        [*keys, "_period"],
        "left",
        spread_by=id_column,
        distinct=distinct,
    )

    def is_match(candidate_ts: str) -> Column:
        return (
            _is_within_window(candidate_ts, "ts", window)
            if ahead
            else _is_within_window("ts", candidate_ts, window)
        )

    has_match = F.coalesce(is_match("_within") | is_match("_beyond"), F.lit(False))
    return joined.select(*events.columns, has_match.alias("matched"))


def with_next_click(
    impressions: DataFrame, clicks: DataFrame, *columns: str
) -> DataFrame:
    """Return distinct impressions with ``next_click_ts``, the ad's first click at or after each."""
    joined = as_of_join(
        _select_timed_events(impressions, "impression_id", "ads_id", *columns),
        _select_timed_events(clicks, "ads_id"),
        "ads_id",
        ["at"],
        probe_id="impression_id",
        fact_id="at",
        forward=True,
    )
    timestamp_columns = {
        "ts": F.timestamp_micros("at"),
        "next_click_ts": F.timestamp_micros("match.at"),
    }
    return joined.withColumns(timestamp_columns).drop("at", "match")


def clicked_within(window: timedelta) -> Column:
    """Check whether the next click is within ``window``. Use on ``with_next_click`` output."""
    return _is_within_window("next_click_ts", "ts", window)


def last_touch(
    impressions: DataFrame, clicks: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Attribute each distinct click to its latest matching impression, breaking ties by max id."""
    joined = as_of_join(
        _select_timed_events(clicks, "click_id", "ads_id"),
        _select_timed_events(impressions, "impression_id", "ads_id", "placement"),
        "ads_id",
        ["at"],
        probe_id="click_id",
        fact_id="impression_id",
    )
    last_impression = F.when(
        F.col("at") - F.col("match.at") <= to_micros(window), F.col("match")
    )
    return joined.select(
        "click_id",
        "ads_id",
        F.timestamp_micros("at").alias("click_ts"),
        last_impression["impression_id"].alias("impression_id"),
        F.timestamp_micros(last_impression["at"]).alias("impression_ts"),
        last_impression["placement"].alias("placement"),
    ).withColumn("delay_ms", elapsed("impression_ts", "click_ts"))


def _build_impression_points(impressions: DataFrame) -> DataFrame:
    points = _select_timed_events(impressions, "ads_id", "impression_id").withColumn(
        "point", F.lit(_IMPRESSION)
    )
    return points.withColumnRenamed("impression_id", "id")


def _build_lookback_endpoints(clicks: DataFrame, window: timedelta) -> DataFrame:
    """Explode each click into the start and end points of its lookback window."""
    window_start = F.col("at") - to_micros(window)
    return (
        clicks.filter(F.col("ads_id").isNotNull())
        .withColumn("point", F.explode(F.lit([_REACH_START, _REACH_END])))
        .withColumn(
            "at",
            F.when(F.col("point") == _REACH_START, window_start).otherwise(F.col("at")),
        )
        .withColumnRenamed("click_id", "id")
    )


def click_outcomes(
    impressions: DataFrame, clicks: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Return each impression with its matching click count and first and last click timestamps.

    Uses a sweep line over each ad's timeline: an impression matches the clicks whose lookback
    windows are open at that point. Duplicate rows are ignored.
    """
    endpoints = _build_lookback_endpoints(
        _select_timed_events(clicks, "ads_id", "click_id"), window
    )
    timeline = union_all([_build_impression_points(impressions), endpoints])
    point_type = F.col("point")
    ts_micros = F.col("at")
    scanned = SkewAwareWindow(timeline, ["ads_id"], _TIMELINE_ORDER).scan(
        timeline,
        distinct=True,
        matched_clicks=sum_before(-point_type),
        first_click=first_after(F.when(point_type == _REACH_END, ts_micros)),
        last_click=last_before(
            F.when(point_type == _REACH_START, ts_micros + to_micros(window))
        ),
    )
    has_match = F.col("matched_clicks") > 0
    return scanned.filter(point_type == _IMPRESSION).select(
        F.col("id").alias("impression_id"),
        "ads_id",
        F.timestamp_micros(ts_micros).alias("impression_ts"),
        "matched_clicks",
        F.when(has_match, F.timestamp_micros("first_click")).alias("first_click_ts"),
        F.when(has_match, F.timestamp_micros("last_click")).alias("last_click_ts"),
    )


def compute_linear_attribution(
    impressions: DataFrame, clicks: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Split each click equally among its matches, and sum the ``credit`` per matched impression.

    The first scan of each ad's timeline counts the impressions in each click's lookback window.
    The second adds the click's share at the window start and subtracts it at the window end.
    Shares are decimals so that they cancel exactly. Duplicate rows are ignored.
    """
    impression_points = _build_impression_points(impressions).filter(
        F.col("ads_id").isNotNull()
    )
    timeline = union_all(
        [
            impression_points,
            _build_lookback_endpoints(
                _select_timed_events(clicks, "ads_id", "click_id"), window
            ),
        ]
    )
    timeline_window = SkewAwareWindow(timeline, ["ads_id"], _TIMELINE_ORDER)
    point_type = F.col("point")
    running_counts = timeline_window.scan(
        timeline,
        distinct=True,
        shown_so_far=sum_before((point_type == _IMPRESSION).cast("int")),
    )
    click_shares = checkpoint(
        running_counts.filter(point_type != _IMPRESSION)
        .groupBy("ads_id", F.col("id").alias("click_id"))
        .agg(
            F.max("at").alias("at"),
            F.sum(point_type * F.col("shown_so_far")).alias("reached"),
        )
        .filter(F.col("reached") > 0)
        .withColumn("share", (1 / F.col("reached")).cast("decimal(26, 24)"))
        .drop("reached")
    )
    running_credits = timeline_window.scan(
        union_all([impression_points, _build_lookback_endpoints(click_shares, window)]),
        distinct=True,
        matched_clicks=sum_before(-point_type),
        credit=sum_before(
            F.when(point_type == _REACH_START, F.col("share")).otherwise(
                -F.col("share")
            )
        ),
    )
    return running_credits.filter(
        (point_type == _IMPRESSION) & (F.col("matched_clicks") > 0)
    ).select(
        F.col("id").alias("impression_id"),
        "ads_id",
        "matched_clicks",
        F.col("credit").cast("double"),
    )
