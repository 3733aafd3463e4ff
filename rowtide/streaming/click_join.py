"""Stream-stream join of impressions to subsequent clicks.

Impressions have ``impression_id``, ``ads_id`` and ``ts``; clicks have ``click_id`` instead.
If impressions also have ``offset_no``, the join salts on it to distribute duplicate impressions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.times import period_number
from rowtide.operators.attribution import ATTRIBUTION_WINDOW
from rowtide.streaming.event_time import (
    CLICK_LATENESS,
    IMPRESSION_LATENESS,
    restore_event_time,
    with_watermark,
)
from rowtide.streaming.lanes import Lanes

CLICK_PER_IMPRESSION = "click_per_impression"


def extract_ad_events(envelopes: DataFrame, id_column: str) -> DataFrame:
    """Extract events from the timestamped envelopes of an impression or click topic."""
    inserts = envelopes.filter(F.col("after").isNotNull())
    return inserts.select(
        F.col("after.id").alias(id_column), "after.ads_id", "ts", "offset_no"
    )


def join_clicks(
    impressions: DataFrame,
    clicks: DataFrame,
    salting: Lanes,
    clock: DataFrame | None = None,
) -> DataFrame:
    """Left join each impression to clicks on its ad in the following hour, as they arrive.

    An unmatched impression is emitted once, with nulls, after the watermark passes its window.
    Rows behind the watermark are dropped, and state that can no longer match is evicted.
    The join key includes the hour, so each row is compared only with rows close in time.
    """
    impressions = with_watermark(impressions, IMPRESSION_LATENESS, clock)
    clicks = with_watermark(clicks, CLICK_LATENESS, clock)
    period = period_number("ts", ATTRIBUTION_WINDOW)
    salt_column = "offset_no" if "offset_no" in impressions.columns else "impression_id"
    salted_impressions = impressions.select(
        "ads_id",
        "impression_id",
        F.col("ts").alias("impression_ts"),
        period.alias("period"),
        salting.of_impression(salt_column).alias("lane"),
    )
    salted_clicks = clicks.filter(F.col("ads_id").isNotNull()).select(
        F.col("ads_id").alias("click_ads_id"),
        "click_id",
        F.col("ts").alias("click_ts"),
        F.explode(F.array(period, period - 1)).alias("click_period"),
        F.explode(salting.of_click()).alias("click_lane"),
    )
    key_conditions = [
        F.col(key) == F.col(f"click_{key}") for key in ("ads_id", "period", "lane")
    ]
    start = F.col("impression_ts")
    in_window = F.col("click_ts").between(start, start + F.lit(ATTRIBUTION_WINDOW))
    return salted_impressions.join(
        salted_clicks, [*key_conditions, in_window], "left_outer"
    ).select(
        "ads_id",
        "impression_id",
        restore_event_time("impression_ts"),
        "click_id",
        restore_event_time("click_ts"),
    )


def count_dropped_rows(query: StreamingQuery) -> int:
    """Count state operator input rows dropped by the watermark in the query's recent batches."""
    operators = (
        operator for batch in query.recentProgress for operator in batch.stateOperators
    )
    return sum(operator.numRowsDroppedByWatermark for operator in operators)
