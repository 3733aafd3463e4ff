"""CDC monitoring: freshness, data quality, volume and load."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide.catalog import ADDRESSES, ALL_TABLES, CUSTOMERS, envelope_schema
from rowtide.functions.times import millis_to_timestamp, utc
from rowtide.operators import estimates, freshness, quality, transactions, volume
from rowtide.operators.decode import decode_frames, filter_valid_frames
from rowtide.operators.relational import transform_and_union, union_with_label
from rowtide.plans.running import (
    Workspace,
    growing_archive,
    start_job_on_archive,
    open_topic_archive,
)
from rowtide.sources.registry import read_registry
from rowtide.sources.replay import to_batch_boundaries, replayed
from rowtide.sources.tables import read_ad_events, read_change_logs, read_table
from rowtide.storage import checkpoint, stored, new_work_folder
from rowtide.streaming.capture import audit_table_for_topic
from rowtide.streaming.event_time import CLICK_LATENESS, IMPRESSION_LATENESS
from rowtide.streaming.monitors import ChangeVolume

log = logging.getLogger(__name__)


def sink_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = utc(2024, 1, 29)
) -> DataFrame:
    """Report each audit table's latest change and whether it is more than an hour old."""
    records = open_topic_archive(spark, data_dir).read(
        [table.topic for table in ALL_TABLES]
    )
    decoded = decode_frames(records, read_registry(spark, data_dir), envelope_schema())
    change_times = filter_valid_frames(decoded).select(
        audit_table_for_topic(ALL_TABLES).alias("sink_table"),
        millis_to_timestamp("ts_ms").alias("ts"),
    )
    return freshness.compute_freshness(
        change_times, [table.audit_table for table in ALL_TABLES], as_of
    )


def stalled_capture_check(
    spark: SparkSession,
    data_dir: str,
    moments: Sequence[datetime] = (
        utc(2024, 1, 15),
        utc(2024, 1, 22),
        utc(2024, 1, 29),
    ),
) -> DataFrame:
    """Check the freshness of the stored audit tables while capture runs, stalls and catches up.

    Capture advances to each timestamp in ``moments``, then ``freshness_check`` runs. The customers
    job is down from the first check until after the second, which shows as a stale table with a
    backlog. A stale table with no backlog indicates an idle source.
    """
    workspace = Workspace(spark, "stalled_capture")
    other_tables = [table.name for table in ALL_TABLES if table != CUSTOMERS]
    stalled_dir = (workspace.folder / "customers").path
    healthy_dir = (workspace.folder / "others").path
    state_dirs = {CUSTOMERS.name: stalled_dir} | dict.fromkeys(
        other_tables, healthy_dir
    )
    records = open_topic_archive(spark, data_dir).read(
        [table.topic for table in ALL_TABLES]
    )
    with growing_archive(records, to_batch_boundaries(*moments)) as (
        archive,
        deliveries,
    ):
        start = partial(start_job_on_archive, spark, data_dir, archive=archive)
        capture = partial(start, keep=["partition_no", "offset_no"])
        for batch_index, check_time in enumerate(sorted(moments)):
            deliveries.deliver(through=batch_index)
            capture(
                "database_capture", tables=other_tables, state_dir=healthy_dir
            ).wait()
            if batch_index != 1:
                capture(
                    "table_capture", table_name=CUSTOMERS.name, state_dir=stalled_dir
                ).wait()
            check_job = start(
                "freshness_check",
                captures=state_dirs,
                checked_at=check_time.isoformat(),
            )
            workspace.tables.append("tests", check_job.output(), str(batch_index))
    return workspace.tables.read("tests")


def transaction_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List source transactions with missing or extra changes, or a missing boundary record."""
    boundaries = {
        transactions.BOUNDARY_TABLE: read_table(
            spark, data_dir, transactions.BOUNDARY_TABLE
        )
    }
    transaction_parts = transactions.union_transaction_parts(
        read_change_logs(spark, data_dir) | boundaries
    )
    return transactions.find_invalid_transactions(transaction_parts)


def freshness_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all historical gaps in which a feed had no events for more than an hour."""
    change_feeds = {
        name: read_table(spark, data_dir, name).select(
            millis_to_timestamp("ts_ms").alias("ts")
        )
        for name in ("customer_changes", "address_changes")
    }
    ad_feeds = {
        name: read_table(spark, data_dir, name).select("ts")
        for name in ("ad_impressions", "ad_clicks")
    }
    return freshness.find_event_gaps(union_with_label(change_feeds | ad_feeds, "feed"))


def late_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List impressions and clicks that exceeded their stream's allowed lateness for the join."""
    allowed_lateness = {"impressions": IMPRESSION_LATENESS, "clicks": CLICK_LATENESS}
    return freshness.find_late_events(_read_ad_feeds(spark, data_dir), allowed_lateness)


def lateness_bound_losses(
    spark: SparkSession,
    data_dir: str,
    minutes: Sequence[int] = (1, 10, 60, 120, 180, 720, 4320),
) -> DataFrame:
    """Report the share of impressions and clicks each candidate lateness threshold would drop."""
    return freshness.count_late_events_by_threshold(
        _read_ad_feeds(spark, data_dir), minutes
    )


def dump_reconciliation(
    spark: SparkSession, data_dir: str, dumped_at: datetime = utc(2024, 1, 15)
) -> DataFrame:
    """Reconcile the replayed change log against a source dump and list mismatched customers."""
    dump = read_table(spark, data_dir, "customer_dump")
    changes = read_table(spark, data_dir, "customer_changes")
    return quality.reconcile(dump, changes, CUSTOMERS.value_fields, dumped_at)


def dump_repair_changes(
    spark: SparkSession, data_dir: str, dumped_at: datetime = utc(2024, 1, 15)
) -> DataFrame:
    """Generate changes that repair the rebuilt customers table where it differs from a dump."""
    dump = read_table(spark, data_dir, "customer_dump")
    changes = read_table(spark, data_dir, "customer_changes")
    return quality.generate_repairs(dump, changes, CUSTOMERS.value_fields, dumped_at)


def source_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers replicated incorrectly because capture times conflict with source order."""
    position_schema = StructType().add("file", "string").add("pos", "long")
    schema = envelope_schema(CUSTOMERS.fields, before=[CUSTOMERS.key]).add(
        "source", position_schema
    )
    records = open_topic_archive(spark, data_dir).read([CUSTOMERS.topic])
    envelopes = decode_frames(records, read_registry(spark, data_dir), schema)
    return quality.find_order_conflicts(envelopes, CUSTOMERS)


def change_sequence_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing or out-of-order changes by checking each against the previous change."""
    return transform_and_union(
        read_change_logs(spark, data_dir), "table_name", quality.sequence_faults
    )


def live_row_constraint_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the rebuilt tables for missing and duplicate emails and for orphaned addresses."""
    change_logs = read_change_logs(spark, data_dir)
    return quality.find_constraint_violations(
        change_logs[CUSTOMERS.name], change_logs[ADDRESSES.name]
    )


def change_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each captured column by day to detect drift toward null, blank or overlong values."""
    return transform_and_union(
        read_change_logs(spark, data_dir), "table_name", quality.column_profile
    )


def change_volume_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly change counts by source table and operation, with the max delivery delay."""
    workspace = Workspace(spark, "change_volume")
    metrics = ChangeVolume(workspace.folder / "figures")
    change_logs = {
        name: change_log.select("change_id", "op", "ts_ms", "arrived_at")
        for name, change_log in read_change_logs(spark, data_dir).items()
    }
    with replayed(change_logs, "arrived_at") as replay:
        workspace.follow(
            replay, metrics.flow({name: replay.stream(name) for name in change_logs})
        )
    return metrics.read()


def change_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the hours in which a topic's message volume was abnormally high or low."""
    return volume.detect_anomalies(
        checkpoint(
            volume.count_hourly_records(open_topic_archive(spark, data_dir).read())
        )
    )


def change_volume_forecast(
    spark: SparkSession, data_dir: str, start: datetime = utc(2024, 1, 22)
) -> DataFrame:
    """Return each topic's forecast and actual hourly volume for the week from ``start``.

    Training uses only records before ``start``. Forecast and baseline errors are stored and logged.
    """
    hourly_counts = checkpoint(
        volume.count_hourly_records(open_topic_archive(spark, data_dir).read())
    )
    history = checkpoint(volume.build_training_history(hourly_counts, start))
    folder = new_work_folder(spark, "volume_forecast")
    forecast = stored(
        volume.with_actuals(volume.forecast(history, start), hourly_counts),
        folder / "forecast",
    )
    errors = stored(volume.compute_forecast_errors(forecast), folder / "errors")
    log.info("volume forecast in %s: %s", folder.path, errors.first().asDict())
    return forecast.select("topic", "hour_start", "actual", "forecast")


def capture_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate commit-to-capture lag percentiles per topic and day."""
    schema = envelope_schema().add("source", StructType().add("ts_ms", "long"))
    records = open_topic_archive(spark, data_dir).read()
    return estimates.lag_percentiles(
        decode_frames(records, read_registry(spark, data_dir), schema)
    )


def changed_keys_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct keys changed per day and trailing week, to size merges."""
    return transform_and_union(
        read_change_logs(spark, data_dir), "table_name", estimates.changed_keys
    )


def hot_keys_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for at least one percent of a topic's messages."""
    return estimates.find_hot_keys(open_topic_archive(spark, data_dir).read())


def _read_ad_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    impressions, clicks = read_ad_events(spark, data_dir)
    feeds = {
        "impressions": impressions.withColumnRenamed("impression_id", "event_id"),
        "clicks": clicks.withColumnRenamed("click_id", "event_id"),
    }
    return union_with_label(feeds, "feed")
