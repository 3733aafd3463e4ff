"""Analyse and maintain raw broker records."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from rowtide.catalog import envelope_schema
from rowtide.operators.decode import decode_frames
from rowtide.operators.skew import SkewAwareWindow, last_before, salted_join
from rowtide.sources.registry import SchemaRegistry
from rowtide.sources.topics import PARTITION_COLUMNS, POSITION_COLUMNS, RECORD_COLUMNS


def compact(records: DataFrame) -> DataFrame:
    """Keep the latest record per key and partition, unless it is a tombstone.

    Records with a null key are always kept. ``superseded`` counts the records each one replaces.
    """
    has_key = F.col("msg_key").isNotNull()
    latest = (
        records.filter(has_key)
        .groupBy(*PARTITION_COLUMNS, "msg_key")
        .agg(
            F.max_by(
                F.struct("offset_no", "broker_ts", "msg_value"), "offset_no"
            ).alias("latest"),
            (F.count("*") - 1).alias("superseded"),
        )
        .select(*PARTITION_COLUMNS, "msg_key", "latest.*", "superseded")
        .filter(F.col("msg_value").isNotNull())
    )
    unkeyed = records.filter(~has_key).select(
        *RECORD_COLUMNS, F.lit(0).alias("superseded")
    )
    return unkeyed.unionByName(latest)


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find missing offset ranges per partition, with the broker timestamps around each gap."""
    positions = records.select(*POSITION_COLUMNS, "broker_ts")
    with_previous = SkewAwareWindow(positions, PARTITION_COLUMNS, ["offset_no"]).scan(
        positions,
        lower=last_before(F.col("offset_no")),
        last_seen_at=last_before(F.col("broker_ts")),
    )
    gap_size = F.col("offset_no") - F.col("lower") - 1
    return with_previous.filter(gap_size > 0).select(
        *PARTITION_COLUMNS,
        (F.col("lower") + 1).alias("first_missing"),
        (F.col("offset_no") - 1).alias("last_missing"),
        gap_size.alias("missing"),
        "last_seen_at",
        F.col("broker_ts").alias("resumed_at"),
    )


def start_offsets(records: DataFrame, start_time: datetime | None = None) -> DataFrame:
    """Return each partition's first offset at or after ``start_time``, else its last offset + 1."""
    start_offset = F.max("offset_no") + 1
    if start_time is not None:
        candidate_offset = F.when(
            F.col("broker_ts") >= F.lit(start_time), F.col("offset_no")
        )
        start_offset = F.coalesce(F.min(candidate_offset), start_offset)
    return records.groupBy(*PARTITION_COLUMNS).agg(start_offset.alias("start_offset"))


def get_records_before(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return the records that a consumer starting at ``offsets`` would skip."""
    before_start = F.col("offset_no") < F.col("start_offset")
    return salted_join(
        records,
        offsets,
        PARTITION_COLUMNS,
        "left_semi",
        spread_by="offset_no",
        condition=before_start,
    )


def classify_tombstones(records: DataFrame, registry: SchemaRegistry) -> DataFrame:
    """Return each tombstone with its key's ``id`` and the kind of that key's previous record.

    A ``previous_kind`` other than delete (none, tombstone, unreadable, other) suggests a lost or
    corrupt delete event. Values are classified before the shuffle, so no payload is shuffled.
    """
    is_tombstone = F.col("msg_value").isNull()
    kind = (
        F.when(is_tombstone, "tombstone")
        .when(F.col("reason").isNotNull(), "unreadable")
        .when(F.col("op") == "d", "delete")
        .otherwise("other")
    )
    rows = records.filter(is_tombstone | F.col("msg_key").isNotNull())
    classified = decode_frames(rows, registry, envelope_schema())
    classified = classified.select(*POSITION_COLUMNS, "msg_key", kind.alias("kind"))
    kind_if_keyed = F.when(F.col("msg_key").isNotNull(), F.col("kind"))
    tombstones = (
        SkewAwareWindow(records, [*PARTITION_COLUMNS, "msg_key"], ["offset_no"])
        .scan(classified, previous_kind=last_before(kind_if_keyed))
        .filter(F.col("kind") == "tombstone")
        .fillna({"previous_kind": "none"})
    )
    decoded_keys = decode_frames(
        tombstones, registry, StructType().add("id", StringType()), "msg_key"
    )
    return decoded_keys.select(*POSITION_COLUMNS, "id", "previous_kind")


def find_first_unreadable(decoded: DataFrame) -> DataFrame:
    """Return ``stop_offset`` and ``reason`` for each partition's first unreadable record, if any."""
    return (
        decoded.dropna(subset="reason")
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.min("offset_no").alias("stop_offset"),
            F.min_by("reason", "offset_no").alias("reason"),
        )
    )


def with_blocked_flag(records: DataFrame, stop_offsets: DataFrame) -> DataFrame:
    """Join ``find_first_unreadable`` results and set ``is_blocked`` from the stop offset onward."""
    joined = salted_join(
        records, stop_offsets, PARTITION_COLUMNS, "left", spread_by="offset_no"
    )
    is_blocked = F.coalesce(F.col("offset_no") >= F.col("stop_offset"), F.lit(False))
    return joined.withColumn("is_blocked", is_blocked)


def summarise_strict_progress(records: DataFrame, stop_offsets: DataFrame) -> DataFrame:
    """Count the accepted and blocked records per partition for a strict consumer."""
    is_blocked = F.col("is_blocked")
    return (
        with_blocked_flag(records.select(*POSITION_COLUMNS), stop_offsets)
        .groupBy(*PARTITION_COLUMNS, "stop_offset", "reason")
        .agg(
            F.count_if(~is_blocked).alias("accepted"),
            F.count_if(is_blocked).alias("blocked"),
        )
        .select(*PARTITION_COLUMNS, "accepted", "stop_offset", "reason", "blocked")
    )


def find_cross_partition_keys(records: DataFrame) -> DataFrame:
    """Find keys that span multiple partitions of a topic and so have no ordering guarantee.

    ``is_interleaved`` distinguishes a key written to two partitions in overlapping time ranges
    from one that only moved, as happens when partitions are added to a topic.
    """
    key_stats = (
        records.filter(F.col("msg_key").isNotNull())
        .groupBy(*PARTITION_COLUMNS, "msg_key")
        .agg(
            F.count("*").alias("records"),
            F.min("broker_ts").alias("first_seen"),
            F.max("broker_ts").alias("last_seen"),
        )
    )
    # A plain window is safe here: even a hot key now has at most one row per topic partition.
    key_window = Window.partitionBy("topic", "msg_key").orderBy(
        "first_seen", "partition_no"
    )
    return (
        key_stats.withColumn(
            "overlaps", F.lag("last_seen").over(key_window) >= F.col("first_seen")
        )
        .groupBy("topic", "msg_key")
        .agg(
            F.hex("msg_key").alias("key_hex"),
            F.count("*").alias("partitions"),
            F.sum("records").alias("records"),
            F.bool_or("overlaps").alias("is_interleaved"),
        )
        .filter(F.col("partitions") > 1)
        .drop("msg_key")
    )
