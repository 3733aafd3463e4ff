"""Streams of final results per impression, click or hour, computed without a pairwise join."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import HOUR, MINUTE, to_interval_string, utc_hour
from rowtide.operators import attribution, click_rates
from rowtide.sinks.merge_table import MergeTable
from rowtide.sinks.warehouse import Warehouse
from rowtide.storage import Folder
from rowtide.streaming.event_time import (
    CLICK_LATENESS,
    emit_after_watermark,
    restore_event_time,
    with_watermark,
)
from rowtide.streaming.flow import BatchHandler, Flow
from rowtide.streaming.settling import CLICK, build_finalized_events_flow

CLICK_THROUGH_RATE = "click_through_rate"
IMPRESSION_OUTCOMES = "impression_outcomes"
UNMATCHED_CLICKS = "unmatched_clicks"
CLICK_BURSTS = "click_bursts"


def hourly_rates(
    impressions: DataFrame,
    clicks: DataFrame,
    store: BatchHandler,
    clock: DataFrame | None = None,
) -> Flow:
    """Write each ad's final click-through rate per UTC hour.

    Events with a null id are ignored, and impression ids are deduplicated per ad and hour.
    """

    def compute_rates(
        batch_impressions: DataFrame, batch_clicks: DataFrame
    ) -> DataFrame:
        per_impression = (
            attribution.with_clicked(batch_impressions, batch_clicks, distinct=False)
            .groupBy("ads_id", utc_hour("ts").alias("hour_start"), "impression_id")
            .agg(F.bool_or("clicked").alias("clicked"))
        )
        return click_rates.rates(per_impression, "ads_id", "hour_start")

    return build_finalized_events_flow(
        impressions.dropna(subset="impression_id").select(
            "impression_id", "ads_id", "ts"
        ),
        clicks.dropna(subset="click_id").select("ads_id", "ts"),
        compute_rates,
        store,
        clock,
    )


def impression_outcomes(
    impressions: DataFrame,
    clicks: DataFrame,
    target: Warehouse,
    clock: DataFrame | None = None,
) -> Flow:
    """Append one final row per impression with its click count and its first and last click."""
    return build_finalized_events_flow(
        impressions.select("impression_id", "ads_id", "ts"),
        clicks.select("click_id", "ads_id", "ts"),
        attribution.click_outcomes,
        partial(target.append, IMPRESSION_OUTCOMES),
        clock,
    )


def unmatched_clicks(
    impressions: DataFrame,
    clicks: DataFrame,
    target: Warehouse,
    clock: DataFrame | None = None,
) -> Flow:
    """Append clicks with no impression in the preceding hour, which the click join drops."""

    def find_unmatched(
        batch_impressions: DataFrame, batch_clicks: DataFrame
    ) -> DataFrame:
        unmatched = attribution.with_matched(batch_clicks, batch_impressions).filter(
            ~F.col("matched")
        )
        return unmatched.drop("matched").withColumnRenamed("ts", "click_ts")

    return build_finalized_events_flow(
        impressions.select("ads_id", "ts"),
        clicks.select("click_id", "ads_id", "viewer_id", "ts"),
        find_unmatched,
        partial(target.append, UNMATCHED_CLICKS),
        clock,
        subject=CLICK,
    )


class SlidingClickRates:
    """Sliding-window CTR per placement. A window is complete once its hours are finalized."""

    def __init__(
        self, folder: Folder, length: timedelta = HOUR, slide: timedelta = 15 * MINUTE
    ):
        keys = ["placement", "window_start"]
        self._length, self._step = length, slide
        self._table = MergeTable(
            folder,
            "placement string, window_start timestamp, impressions bigint, clicked bigint",
            keys,
            lambda df: df.groupBy(*keys).agg(*click_rates.summed_counts()),
        )

    def flow(
        self, impressions: DataFrame, clicks: DataFrame, clock: DataFrame | None = None
    ) -> Flow:
        impression_events = impressions.select(
            "impression_id", "ads_id", "placement", "ts"
        )
        click_events = clicks.select("ads_id", "ts")
        return build_finalized_events_flow(
            impression_events, click_events, self._count, self._table.merge, clock
        )

    def _count(self, impressions: DataFrame, clicks: DataFrame) -> DataFrame:
        flagged = attribution.with_clicked(impressions, clicks, distinct=False)
        return click_rates.sliding_window_counts(
            flagged, "placement", self._length, self._step
        )

    def read(self) -> DataFrame:
        return click_rates.with_ctr(self._table.read())


def click_bursts(
    clicks: DataFrame,
    target: Warehouse,
    clock: DataFrame | None = None,
    max_gap: timedelta = MINUTE,
    min_clicks: int = 5,
) -> Flow:
    """Sessionize clicks per viewer and ad, and append sessions with at least ``min_clicks``.

    Consecutive clicks in a session are at most ``max_gap`` apart.
    """
    valid_clicks = clicks.select("click_id", "viewer_id", "ads_id", "ts").dropna()
    bursts = (
        emit_after_watermark(with_watermark(valid_clicks, CLICK_LATENESS, clock))
        .groupBy(
            "viewer_id", "ads_id", F.session_window("ts", to_interval_string(max_gap))
        )
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("click_count"),
        )
        .filter(F.col("click_count") >= min_clicks)
        .select(
            "viewer_id",
            "ads_id",
            restore_event_time("first_ts"),
            restore_event_time("last_ts"),
            "click_count",
        )
    )
    # Merge sessions within each partition before the shuffle to reduce skew from bot traffic.
    settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    return Flow(bursts, partial(target.append, CLICK_BURSTS), settings=settings)
