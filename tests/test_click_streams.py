"""Test click stream watermarks, state and restarts by feeding synthetic events incrementally."""

from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rowtide.functions.times import DAY, HOUR, MINUTE, utc
from rowtide.plans import click_streams, recovery, recovery_sql
from rowtide.plans.running import Workspace
from rowtide.session import fits_broadcast, create_local_dataframe, session_settings
from rowtide.sinks.parquet import ParquetWarehouse
from rowtide.sources.clocks import stream_wall_clock
from rowtide.sources.replay import (
    BATCH_ROWS_SETTING,
    to_batch_boundaries,
    compute_batch_boundaries,
)
from rowtide.streaming import click_join, click_results
from rowtide.streaming.flow import ZERO_TRIGGER_INTERVAL, Flow
from rowtide.streaming.lanes import Lanes
from rowtide.streaming.late_events import LATE_EVENTS, join_keeping_late_rows
from tests.compare import assert_rows_equal, connect_duckdb
from tests.feeds import NOON, Inbox
from tests.odd_tables import MICROSECOND, write_empty_tables, write_table
from tests.test_plans_match_sql import PLANS, REFERENCE_QUERIES


@pytest.fixture
def impressions(spark, tmp_path):
    return Inbox(
        tmp_path / "impressions", "impression_id bigint, ads_id bigint, ts timestamp"
    )


@pytest.fixture
def clicks(spark, tmp_path):
    return Inbox(tmp_path / "clicks", "click_id bigint, ads_id bigint, ts timestamp")


@pytest.fixture
def tables(folder):
    return ParquetWarehouse(folder / "tables")


@pytest.fixture
def join(spark, impressions, clicks, tables):
    def build_flow(clock=None):
        streams = impressions.stream(spark), clicks.stream(spark)
        joined_df = click_join.join_clicks(*streams, Lanes(), clock)
        return Flow(
            joined_df.select("impression_id", "click_id"),
            partial(tables.append, "pairs"),
        )

    return build_flow


def run_to_completion(flow, folder):
    query = flow.start(folder / "progress")
    query.awaitTermination()
    return query


def test_join_buffers_evicts_and_drops_rows_by_watermark(
    impressions, clicks, join, tables, folder
):
    impressions.add((1, 1, NOON), (2, 2, NOON), (3, None, NOON), (4, 1, None))
    just_outside_window = (22, 2, NOON - MICROSECOND), (
        23,
        2,
        NOON + HOUR + MICROSECOND,
    )
    clicks.add(
        (11, 1, NOON), (12, 1, NOON + HOUR), (31, None, NOON), *just_outside_window
    )
    run_to_completion(join(), folder)
    assert_rows_equal(tables.read("pairs"), [(1, 11), (1, 12)])

    impressions.add((5, 5, NOON + DAY))
    clicks.add((61, 6, NOON + DAY))
    query = run_to_completion(join(), folder)
    assert_rows_equal(tables.read("pairs"), [(1, 11), (1, 12), (2, None), (3, None)])
    assert query.lastProgress.stateOperators[0].numRowsRemoved > 0

    impressions.add((7, 7, NOON), (8, 8, NOON + DAY - 2 * HOUR))
    clicks.add((71, 7, NOON), (81, 8, NOON + DAY - 2 * HOUR))
    query = run_to_completion(join(), folder)
    assert_rows_equal(
        tables.read("pairs").filter(F.col("impression_id") > 4), [(8, 81)]
    )
    assert click_join.count_dropped_rows(query) > 0


def test_clock_stream_flushes_impressions_when_clicks_are_idle(
    spark, impressions, join, folder
):
    impressions.add((1, 1, NOON))
    emitted = []
    flow = join(stream_wall_clock(spark, MINUTE))
    spy_flow = replace(
        flow, handle=lambda batch, _: emitted.extend(map(tuple, batch.collect()))
    )
    query = spy_flow.start(folder / "progress", ZERO_TRIGGER_INTERVAL)
    try:
        for _ in range(300):
            if emitted or query.awaitTermination(1):
                break
    finally:
        query.stop()
    assert emitted == [(1, None)]


def test_state_recovers_after_crash_between_sink_write_and_checkpoint(
    impressions, clicks, join, tables, folder
):
    def write_then_crash(batch, load_id):
        tables.append("pairs", batch, load_id)
        raise OSError("simulated crash")

    impressions.add((1, 1, NOON), (2, 2, NOON))
    clicks.add((11, 1, NOON))
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        run_to_completion(replace(join(), handle=write_then_crash), folder)
    clicks.add((21, 2, NOON + MINUTE))
    run_to_completion(join(), folder)
    assert_rows_equal(tables.read("pairs"), [(1, 11), (2, 21)])


def test_outcome_is_appended_once_when_final(
    spark, impressions, clicks, tables, folder
):
    streams = impressions.stream(spark), clicks.stream(spark)
    flow = click_results.impression_outcomes(*streams, tables)
    impression_ts = NOON + 59 * MINUTE
    last_click_ts = NOON + 119 * MINUTE
    impressions.add((1, 1, impression_ts), (2, 2, NOON + 4 * HOUR))
    clicks.add((11, 1, impression_ts), (21, 2, NOON + 4 * HOUR))
    run_to_completion(flow, folder)
    assert_rows_equal(tables.read(click_results.IMPRESSION_OUTCOMES), [])

    impressions.add((1, 1, impression_ts), (3, 3, NOON + 6 * HOUR))
    clicks.add((12, 1, last_click_ts), (11, 1, impression_ts), (31, 3, NOON + 6 * HOUR))
    run_to_completion(flow, folder)
    expected = [(1, 1, impression_ts, 2, impression_ts, last_click_ts)]
    assert_rows_equal(tables.read(click_results.IMPRESSION_OUTCOMES), expected)


def test_future_dated_events_do_not_drop_on_time_matches(
    spark, tmp_path, tables, folder
):
    columns = "ads_id bigint, ts timestamp, arrived_at timestamp"
    impressions = Inbox(
        tmp_path / "shown", f"impression_id bigint, {columns}, placement string"
    )
    clicks = Inbox(tmp_path / "clicked", f"click_id bigint, {columns}")
    flow = join_keeping_late_rows(
        impressions.stream(spark), clicks.stream(spark), tables
    )
    impressions.add((1, 1, NOON, NOON, "top"), (2, 2, NOON + 9 * DAY, NOON, "top"))
    clicks.add((21, 2, NOON + 9 * DAY, NOON))
    run_to_completion(flow, folder)

    late_impression = 3, 1, NOON, NOON + 2 * HOUR + MICROSECOND, "side"
    impressions.add(
        late_impression, late_impression, (4, 4, NOON + DAY, NOON + DAY, "top")
    )
    clicks.add((11, 1, NOON, NOON + 3 * HOUR), (41, 4, NOON + DAY, NOON + DAY))
    run_to_completion(flow, folder)
    joined_df = tables.read(click_join.CLICK_PER_IMPRESSION)
    assert_rows_equal(joined_df.select("impression_id", "click_id"), [(1, 11)])
    assert_rows_equal(tables.read(LATE_EVENTS), [(*late_impression, None)])


def test_large_state_flush_is_not_considered_broadcastable(spark, tables):
    ads = spark.range(20_000).select(
        "id", F.col("id").alias("ads_id"), F.lit(NOON).alias("ts")
    )
    events = {
        "impressions": ads.withColumnRenamed("id", "impression_id"),
        "clicks": ads.withColumnRenamed("id", "click_id").limit(0),
    }
    batch_stats = []

    def record_stats(batch, load_id):
        batch_stats.append((fits_broadcast(batch.select("*")), batch.count()))

    def build_flow(*streams, clock):
        return replace(
            click_results.impression_outcomes(*streams, tables, clock),
            handle=record_stats,
        )

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        Workspace(spark, "test").run_without_lateness(events, build_flow)
    assert batch_stats[-1] == (False, 20_000)


def test_replay_evicts_state_before_last_batch(spark, tables):
    rows = [(5 * day + n, 1, 1, NOON + day * DAY) for day in range(9) for n in range(5)]
    clicks = create_local_dataframe(
        spark, rows, "click_id long, ads_id long, viewer_id long, ts timestamp"
    )
    build_flow = partial(click_results.click_bursts, target=tables)
    query = Workspace(spark, "test").run_without_lateness(
        {"clicks": clicks}, build_flow
    )
    evicted_by_batch = {
        progress.batchId: sum(
            operator.numRowsRemoved for operator in progress.stateOperators
        )
        for progress in query.recentProgress
        if progress.numInputRows
    }
    assert evicted_by_batch == {0: 0, 1: 18, 2: 18, 3: 18}


def write_ad_events(data_dir, impression_times, click_times):
    """Write event tables for a single ad and viewer from (event time, arrival time) pairs."""
    write_empty_tables(data_dir)
    attributes = None, "top", None
    write_table(
        data_dir,
        "ad_impressions",
        [(n, 1, 1, *attributes, *times) for n, times in enumerate(impression_times)],
    )
    write_table(
        data_dir,
        "ad_clicks",
        [(n, 1, 1, *times) for n, times in enumerate(click_times)],
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "impression_outcome_stream",
        "unmatched_clicks_stream",
        "ctr_sliding_stream",
        "click_bursts_stream",
        "click_join_restart_after_stop",
        "click_join_late_rows_stream",
    ],
)
def test_events_at_or_before_unix_epoch_are_retained(spark, tmp_path, name):
    timestamps = [
        utc(1900, 1, 1),
        utc(1969, 12, 31, 23),
        utc(1970, 1, 1),
        utc(9999, 12, 31, 12),
    ]
    time_pairs = [(ts, ts) for ts in timestamps]
    data_dir = write_ad_events(tmp_path, time_pairs[1:], time_pairs * 5)
    expected = connect_duckdb(data_dir).execute(REFERENCE_QUERIES[name]).fetchall()
    assert len(expected) >= 3
    assert_rows_equal(PLANS[name](spark, data_dir), expected)


def test_watermarks_advance_per_arrival_interval(spark, tmp_path):
    arrival = NOON + 14 * MINUTE
    impression_times = [
        (NOON - 2 * HOUR, arrival),
        (NOON - 2 * HOUR - MICROSECOND, arrival),
    ]
    impression_times += [
        (NOON - 2 * HOUR, arrival + MINUTE),
        (NOON - 4 * HOUR, NOON - 4 * HOUR),
    ]
    click_times = [(NOON - 3 * HOUR, arrival), (NOON - 3 * HOUR - MICROSECOND, arrival)]
    future_times = [(NOON + 9 * DAY, NOON - DAY)] * 2
    data_dir = write_ad_events(
        tmp_path, impression_times + future_times, click_times + future_times
    )
    joined_df = click_streams.click_join_watermark_drops(spark, data_dir)
    assert_rows_equal(
        joined_df.filter("impression_id < 4")["impression_id", "click_id"],
        [(0, None), (3, 0)],
    )


def test_state_size_stays_bounded_when_history_doubles(spark, tmp_path, peak_state):
    def measure_peak_state(days):
        timestamps = [
            utc(2024, 1, 15, 12) + n * HOUR for n in range(-12 * days, 12 * days)
        ]
        data_dir = write_ad_events(tmp_path, list(zip(timestamps, timestamps)), [])
        return peak_state(
            lambda: recovery.click_join_restart_after_stop(spark, data_dir)
        )

    with session_settings(spark, {BATCH_ROWS_SETTING: "240"}):
        assert measure_peak_state(80) <= 1.1 * measure_peak_state(40) < 0.7 * 40 * 24


@pytest.mark.parametrize("batch", [0, 3])
def test_retry_of_crashed_first_or_last_batch_is_idempotent(
    spark, odd_dir, monkeypatch, batch
):
    load_ids, append = [], ParquetWarehouse.append
    monkeypatch.setattr(
        ParquetWarehouse,
        "append",
        lambda *args: append(*args) or load_ids.append(args[-1]),
    )
    joined_df = recovery.click_join_crash_mid_batch(
        spark, odd_dir, crash_in_batch=batch
    )
    assert [int(load_id[-1]) for load_id in load_ids] == sorted([0, 1, 2, 3, batch])
    expected = connect_duckdb(odd_dir).execute(recovery_sql.CLICK_JOIN_CRASH_MID_BATCH)
    assert_rows_equal(joined_df, expected.fetchall())


def test_watermarks_drop_only_late_rows(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    conn = connect_duckdb(data_dir)
    streamed_df = click_streams.click_join_watermark_drops(spark, data_dir)
    conn.register("streamed", streamed_df.toArrow())
    conn.execute(
        f"CREATE VIEW complete AS {recovery_sql.CLICK_JOIN_RESTART_AFTER_STOP}"
    )
    unexpected_pairs, missing_pairs, missing_impressions = conn.execute("""
        WITH timely_impressions AS (FROM ad_impressions WHERE arrived_at < ts + INTERVAL 2 HOUR),
            timely_clicks AS (FROM ad_clicks WHERE arrived_at < ts + INTERVAL 3 HOUR)
        SELECT
            (SELECT count(click_id) FROM streamed
                ANTI JOIN complete USING (impression_id, click_id)),
            (SELECT count(*) FROM complete ANTI JOIN streamed USING (impression_id, click_id)
                SEMI JOIN timely_impressions USING (impression_id)
                SEMI JOIN timely_clicks USING (click_id)),
            (SELECT count(*) FROM timely_impressions ANTI JOIN streamed USING (impression_id))
    """).fetchone()
    assert (unexpected_pairs, missing_pairs, missing_impressions) == (0, 0, 0)


def test_salt_buckets_are_sized_by_peak_hourly_volume_per_ad(spark):
    rows = (
        [(1, NOON)] * 30
        + [(2, NOON + n * HOUR) for n in range(30)]
        + [(None, NOON)] * 30
    )
    base_df = create_local_dataframe(
        spark, [*rows, (3, None)], "ads_id bigint, ts timestamp"
    )
    history_df = base_df.select("*", F.explode(F.sequence(F.lit(1), F.lit(1000))))
    assert Lanes.fitted(history_df, default=2) == Lanes(2, {"1": 8})


def test_longer_history_is_replayed_in_more_batches(spark):
    history_df = create_local_dataframe(
        spark, [(NOON + n * MINUTE,) for n in range(600)], "at timestamp"
    )
    assert len(compute_batch_boundaries([history_df], "at")) == 2
    with session_settings(spark, {BATCH_ROWS_SETTING: "100"}):
        boundaries = compute_batch_boundaries([history_df], "at")
    minutes = [
        (boundary - to_batch_boundaries(NOON)[0]) * MICROSECOND / MINUTE
        for boundary in boundaries
    ]
    assert minutes == pytest.approx([100, 200, 300, 400, 500], abs=2)
