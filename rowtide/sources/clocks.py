"""Clocks: heartbeat streams of ``ts``-only ticks that advance watermarks when no events arrive.

Spark emits a window or an unmatched row only after every input has seen a later event. A clock
advances event time for an input that is idle or has ended. Ticks never appear in the output.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.times import DAY

# Maximum supported event-time offset from the Unix epoch, about 140,000 years. A tick at this time
# marks the end of the stream: all pending state is flushed and any subsequent event is late.
TIME_HORIZON = 51_000_000 * DAY


def stream_wall_clock(spark: SparkSession, max_lag: timedelta) -> DataFrame:
    """Emit ticks ``max_lag`` behind wall-clock time, for live jobs whose inputs may go idle.

    Consumer lag must never exceed ``max_lag``, or the backlog is treated as late data.
    """
    ticks_df = (
        spark.readStream.format("rate").options(rowsPerSecond=1, numPartitions=1).load()
    )
    return ticks_df.select((F.col("timestamp") - F.lit(max_lag)).alias("ts"))
