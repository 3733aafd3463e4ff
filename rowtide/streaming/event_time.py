"""Watermarking and stream deduplication.

Deduplication uses aggregation instead of ``dropDuplicates``: partial aggregation merges duplicates
before the shuffle, so a retry storm of one message does not overload a single task.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import DAY, HOUR, to_interval_string, to_micros
from rowtide.sources.clocks import TIME_HORIZON

# Allowed lateness, measured from a row's event time.
IMPRESSION_LATENESS = 2 * HOUR
CLICK_LATENESS = 3 * HOUR


def with_watermark(
    events: DataFrame,
    lateness: timedelta,
    clock: DataFrame | None = None,
    column: str = "ts",
) -> DataFrame:
    """Drop rows with a null timestamp and set a watermark, which ``clock`` ticks also advance.

    Spark's watermark starts at 1970 and would drop any earlier event, so ``column`` is shifted
    forward by whole days. Callers must undo the shift with ``restore_event_time`` before output.
    """
    ts_micros = F.unix_micros(column)
    range_error = F.raise_error(
        F.concat(F.lit("event time out of range: "), F.col(column))
    )
    is_event = F.when(
        F.abs(ts_micros) > to_micros(TIME_HORIZON - 366 * DAY), range_error
    ).otherwise(True)
    tagged = events.filter(F.col(column).isNotNull()).withColumn("_is_event", is_event)
    if clock is not None:
        ticks = clock.select(F.col("ts").alias(column), F.lit(False).alias("_is_event"))
        tagged = tagged.unionByName(ticks, allowMissingColumns=True)
    # The right-hand side is always true but nondeterministic. This prevents predicate pushdown
    # of this or any later filter below the watermark, which must see every row and tick.
    event_filter = F.col("_is_event") == (F.spark_partition_id() >= 0)
    shifted = tagged.withColumn(
        column, F.timestamp_micros(ts_micros + to_micros(TIME_HORIZON))
    )
    return (
        shifted.withWatermark(column, to_interval_string(lateness))
        .filter(event_filter)
        .drop("_is_event")
    )


def restore_event_time(column: str) -> Column:
    """Undo the timestamp shift applied by ``with_watermark``."""
    return F.timestamp_micros(F.unix_micros(column) - to_micros(TIME_HORIZON)).alias(
        column
    )


def emit_after_watermark(events: DataFrame) -> DataFrame:
    """Deduplicate a watermarked stream, emitting each row after the watermark passes it."""
    return events.groupBy(*events.columns).count().drop("count")


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row in the batch where it first appears. Requires update output mode.

    Rows stay in state until the watermark passes them, or indefinitely if there is no watermark.
    """
    # In a streaming query, current_timestamp() is the batch timestamp and is stable on replay.
    stamped = df.withColumn("_batch", F.current_timestamp())
    is_new = F.min("_batch") == F.max("_batch")
    return (
        stamped.groupBy(*df.columns)
        .agg(is_new.alias("_new"))
        .filter("_new")
        .drop("_new")
    )
