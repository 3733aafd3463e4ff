"""Streaming attribution of clicks to impressions.

Allowed lateness is two hours for impressions and three for clicks. The input tables are bounded,
so these plans advance the watermark past the last row to flush any remaining state.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.catalog import CLICKS, IMPRESSIONS
from rowtide.functions.times import MINUTE
from rowtide.plans.running import Workspace, read_click_join_inputs, run_job_on_archive
from rowtide.sources.replay import replayed
from rowtide.sources.tables import read_ad_events, read_table
from rowtide.streaming import click_results
from rowtide.streaming.click_join import CLICK_PER_IMPRESSION
from rowtide.streaming.click_results import (
    CLICK_BURSTS,
    IMPRESSION_OUTCOMES,
    UNMATCHED_CLICKS,
)
from rowtide.streaming.lanes import Lanes
from rowtide.streaming.late_events import (
    LATE_EVENTS,
    join_dropping_late_rows,
    join_keeping_late_rows,
)
from rowtide.streaming.monitors import AdReach

_WHOLE_AD_TOPICS = {
    "impression_table": IMPRESSIONS.name,
    "click_table": CLICKS.name,
    "input_is_complete": True,
}


def click_per_impression_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the raw impression and click topics within a one-hour attribution window."""
    return run_job_on_archive(
        spark, data_dir, "click_per_impression", **_WHOLE_AD_TOPICS
    )


def click_through_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each ad's hourly click-through rate (CTR) from the raw topics into a table."""
    return run_job_on_archive(spark, data_dir, "click_through_rate", **_WHOLE_AD_TOPICS)


def impression_outcome_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each impression's final click count and times once its attribution window closes."""
    workspace = Workspace(spark, IMPRESSION_OUTCOMES)
    build_flow = partial(click_results.impression_outcomes, target=workspace.tables)
    workspace.run_without_lateness(
        _events(spark, data_dir, ["impression_id"], ["click_id"]), build_flow
    )
    return workspace.tables.read(IMPRESSION_OUTCOMES)


def unmatched_clicks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture clicks that the join drops because no impression matches within the window."""
    workspace = Workspace(spark, UNMATCHED_CLICKS)
    build_flow = partial(click_results.unmatched_clicks, target=workspace.tables)
    workspace.run_without_lateness(
        _events(spark, data_dir, [], ["click_id", "viewer_id"]), build_flow
    )
    return workspace.tables.read(UNMATCHED_CLICKS)


def ctr_sliding_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CTR per placement over a one-hour window that slides every 15 minutes."""
    workspace = Workspace(spark, "sliding_rates")
    rates = click_results.SlidingClickRates(workspace.folder / "rates")
    events = _events(spark, data_dir, ["impression_id", "placement"], [])
    workspace.run_without_lateness(events, rates.flow)
    return rates.read()


def click_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of clicks by one viewer on one ad, which inflate CTR."""
    workspace = Workspace(spark, CLICK_BURSTS)
    build_flow = partial(click_results.click_bursts, target=workspace.tables)
    clicks = read_table(spark, data_dir, "ad_clicks").drop("arrived_at")
    workspace.run_without_lateness({"clicks": clicks}, build_flow)
    return workspace.tables.read(CLICK_BURSTS)


def click_join_late_rows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join events in arrival order, routing late events to a separate table.

    The result unions both output tables, labelled by ``outcome``: matched, unclicked,
    late_impression or late_click.
    """
    impressions, clicks = read_ad_events(spark, data_dir)
    workspace = Workspace(spark, LATE_EVENTS)
    events = {"impressions": impressions, "clicks": clicks}
    with replayed(events, "arrived_at", with_clock=True) as replay:
        streams = map(replay.stream, events)
        workspace.follow(
            replay, join_keeping_late_rows(*streams, workspace.tables, replay.clock())
        )

    def read_outcomes(
        table_name: str, click_label: str, no_click_label: str
    ) -> DataFrame:
        outcome = F.when(F.col("click_id").isNotNull(), click_label).otherwise(
            no_click_label
        )
        columns = [outcome.alias("outcome"), "impression_id", "click_id", "ads_id"]
        return workspace.tables.read(table_name).select(*columns)

    return read_outcomes(CLICK_PER_IMPRESSION, "matched", "unclicked").unionByName(
        read_outcomes(LATE_EVENTS, "late_click", "late_impression")
    )


def click_join_watermark_drops(
    spark: SparkSession, data_dir: str, arrival_minutes: int = 15
) -> DataFrame:
    """Join events in arrival order like a live job, dropping events older than the watermarks.

    Watermarks advance with arrival time every ``arrival_minutes``, so impressions are emitted even
    when the click stream is idle. An impression is dropped if it is more than two hours older than
    the start of its arrival interval, and a click if more than three. The drop count is logged.
    """
    workspace = Workspace(spark, "live_join")
    events = read_click_join_inputs(spark, data_dir, "arrived_at")
    lanes = Lanes.fitted(events["impressions"], default=1)
    watermark_step = arrival_minutes * MINUTE
    with replayed(events, "arrived_at", with_clock=True) as replay:
        streams = map(replay.stream, events)
        flow = join_dropping_late_rows(
            *streams, workspace.tables, lanes, watermark_step, replay.clock()
        )
        workspace.follow(replay, flow)
    return workspace.tables.read(CLICK_PER_IMPRESSION)


def ad_reach_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain approximate distinct counts of impressions and viewers per ad in bounded state."""
    workspace = Workspace(spark, "ad_reach")
    reach = AdReach(workspace.folder / "reach")
    impressions = read_table(spark, data_dir, "ad_impressions").select(
        "ads_id", "impression_id", "viewer_id", "arrived_at"
    )
    with replayed({"impressions": impressions}, "arrived_at") as replay:
        workspace.follow(replay, reach.flow(replay.stream("impressions")))
    return reach.read()


def _events(
    spark: SparkSession, data_dir: str, of_impressions: list[str], of_clicks: list[str]
) -> dict[str, DataFrame]:
    """Read impressions and clicks, selecting ``ads_id``, ``ts`` and the given extra columns."""
    impressions, clicks = read_ad_events(spark, data_dir)
    return {
        "impressions": impressions.select("ads_id", "ts", *of_impressions),
        "clicks": clicks.select("ads_id", "ts", *of_clicks),
    }
