"""Test that approximate aggregates match exact results within their stated error bounds."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rowtide.functions.times import DAY, MILLISECOND
from rowtide.operators import estimates
from rowtide.plans import click_streams, monitoring
from tests.compare import connect_duckdb, collect_rows
from tests.decoded_records import load_readable_records, records_of


def assert_counts_close(result_df, exact, keys):
    """Assert that counts match exactly and estimates are within 5% or 2, whichever is larger.

    Each row holds ``keys`` grouping columns, then one exact count, then the estimates.
    """
    actual_by_key = {row[:keys]: row[keys:] for row in collect_rows(result_df)}
    assert len(actual_by_key) == len(exact)
    for row in exact:
        count, *approx_counts = actual_by_key[row[:keys]]
        assert count == row[keys]
        assert approx_counts == pytest.approx(row[keys + 1 :], rel=0.05, abs=2)


def test_reach_per_ad(spark, data_dir):
    exact = connect_duckdb(data_dir).execute("""
        SELECT ads_id, count(*), count(DISTINCT impression_id), count(DISTINCT viewer_id)
        FROM ad_impressions GROUP BY ads_id""")
    assert_counts_close(
        click_streams.ad_reach_estimate(spark, data_dir), exact.fetchall(), keys=1
    )


def test_changed_keys_per_day_and_week(spark, data_dir):
    exact = connect_duckdb(data_dir).execute("""
        WITH logs AS (
            SELECT 'customers' AS name, row_key, op, ts_ms FROM customer_changes
            UNION ALL SELECT 'addresses', row_key, op, ts_ms FROM address_changes
        ), changes AS (
            SELECT *, epoch_ms(ts_ms)::DATE AS day FROM logs
            WHERE op IN ('c', 'r', 'u', 'd') AND ts_ms IS NOT NULL
        )
        SELECT name, day, count(*), count(DISTINCT row_key), (
            SELECT count(DISTINCT row_key) FROM changes w
            WHERE w.name = c.name AND w.day BETWEEN c.day - 6 AND c.day
        )
        FROM changes c GROUP BY name, day""")
    assert_counts_close(
        monitoring.changed_keys_estimate(spark, data_dir), exact.fetchall(), keys=2
    )


def test_changed_keys_when_cardinality_exceeds_sketch_size(spark):
    day = F.floor(F.col("id") / 100_000)
    changes_df = spark.range(300_000).select(
        (F.col("id") - 50_000 * day).cast("string").alias("row_key"),
        F.lit("u").alias("op"),
        (day * (DAY // MILLISECOND)).alias("ts_ms"),
    )
    result_df = estimates.changed_keys(changes_df).withColumn(
        "change_date", F.day("change_date")
    )
    exact = [
        (day_num, 100_000, 100_000, 50_000 * (day_num + 1)) for day_num in (1, 2, 3)
    ]
    assert_counts_close(result_df, exact, keys=1)


def test_lag_percentiles(spark, data_dir):
    lags = defaultdict(list)
    for record in load_readable_records(data_dir):
        commit_ts_ms = record.get("source", "ts_ms")
        if (
            record.get("op") in ("c", "u", "d")
            and record.ts
            and commit_ts_ms is not None
        ):
            lags[record.topic, record.ts.date()].append(
                record.get("ts_ms") - commit_ts_ms
            )
    result = collect_rows(monitoring.capture_lag_percentiles(spark, data_dir))
    assert len(result) == len(lags)
    for topic, day, count, *percentiles, max_lag in result:
        exact = sorted(lags[topic, day])
        assert (count, max_lag) == (len(exact), exact[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            ranks = [rank for rank, lag in enumerate(exact, start=1) if lag == estimate]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.002 * count + 1
            )


def assert_hot_keys(result_df, topic_keys):
    counts = Counter(topic_keys)
    totals = Counter(topic for topic, _ in topic_keys)
    reported = {
        (topic, key): metrics for topic, key, *metrics in collect_rows(result_df)
    }
    assert {
        key for key, count in counts.items() if count >= 0.01 * totals[key[0]]
    } <= set(reported)
    for key, (estimate, total) in reported.items():
        assert total == totals[key[0]]
        assert counts[key] >= 0.005 * total >= abs(estimate - counts[key])


def test_hot_keys(spark, data_dir):
    keyed_records = [
        record for record in records_of(data_dir) if record.msg_key is not None
    ]
    topic_keys = [
        (record.topic, record.msg_key.hex().upper()) for record in keyed_records
    ]
    assert_hot_keys(monitoring.hot_keys_estimate(spark, data_dir), topic_keys)


def test_hot_keys_when_cardinality_exceeds_sketch_size(spark):
    row_id = F.col("id")
    key = F.when(row_id % 100 == 0, -1).when(row_id % 202 == 1, -2).otherwise(row_id)
    records = spark.range(200_000).select(
        F.lit("t").alias("topic"), key.cast("string").cast("binary").alias("msg_key")
    )
    assert_hot_keys(
        estimates.find_hot_keys(records),
        collect_rows(records.select("topic", F.hex("msg_key"))),
    )
