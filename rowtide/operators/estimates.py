"""Single-pass estimates from fixed-size, mergeable sketches. Only the sketches are shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import millis_to_timestamp, utc_date
from rowtide.operators.envelopes import filter_change_events

# The relative rank error of a percentile is at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 2_000
# Theta sketches keep 2**14 hashes: exact up to that many keys, about 0.8% error beyond.
_KEY_SKETCH_BITS = 14
_MERGE_BUCKETS = 512


def _merge_bucket() -> Column:
    """Return a bucket for two-stage aggregation, so no task merges every partition's sketch."""
    return F.pmod(F.spark_partition_id(), F.lit(_MERGE_BUCKETS)).alias("lane")


def lag_percentiles(envelopes: DataFrame) -> DataFrame:
    """Estimate percentiles of commit-to-capture lag per topic and UTC day.

    Snapshot reads are excluded because they have no associated commit.
    """
    lags = envelopes.filter(F.col("op").isin("c", "u", "d")).select(
        "topic",
        utc_date(millis_to_timestamp("ts_ms")).alias("capture_date"),
        (F.col("ts_ms") - F.col("source.ts_ms")).alias("lag"),
    )
    levels = (50, 95, 99)
    percentiles = F.percentile_approx(
        "lag", [p / 100 for p in levels], _PERCENTILE_ACCURACY
    )
    return (
        lags.dropna(subset="lag")
        .groupBy("topic", "capture_date")
        .agg(
            F.count("*").alias("records"),
            *[
                percentiles[index].alias(f"p{level}_ms")
                for index, level in enumerate(levels)
            ],
            F.max("lag").alias("max_ms"),
        )
    )


def changed_keys(log: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Count ``deliveries`` per UTC day and estimate daily and trailing-window distinct keys.

    The trailing window is the union of its daily sketches. A theta sketch depends only on the set
    of keys, so neither duplicate rows nor row order affect the estimates.
    """
    daily_sketches = (
        filter_change_events(log)
        .groupBy(utc_date(millis_to_timestamp("ts_ms")).alias("day"), _merge_bucket())
        .agg(
            F.count("*").alias("deliveries"),
            F.theta_sketch_agg(F.xxhash64("row_key"), _KEY_SKETCH_BITS).alias("keys"),
        )
    )
    is_same_day = F.col("days_ago") == 0

    def estimate_distinct_keys(sketches: Column) -> Column:
        return F.theta_sketch_estimate(F.theta_union_agg(sketches, _KEY_SKETCH_BITS))

    return (
        daily_sketches.withColumn(
            "days_ago", F.explode(F.lit(list(range(trailing_days))))
        )
        .groupBy(F.date_add("day", "days_ago").alias("change_date"))
        .agg(
            F.sum(F.when(is_same_day, F.col("deliveries"))).alias("deliveries"),
            estimate_distinct_keys(F.when(is_same_day, F.col("keys"))).alias(
                "day_keys"
            ),
            estimate_distinct_keys(F.col("keys")).alias("week_keys"),
        )
        .dropna(subset="deliveries")
    )


def find_hot_keys(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find message keys that account for at least ``min_share`` of their topic's keyed records.

    The frequent-items sketch is accurate to within 10% of ``min_share``. The threshold is 75% of
    it, so there are no false negatives and no key below half of ``min_share`` is reported.
    """
    top_k = int(2 / min_share) + 1
    max_items_tracked = int(50 / min_share)
    sketch = F.expr(f"approx_top_k_accumulate(hex(msg_key), {max_items_tracked})")
    top_keys = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    )
    topic_stats = (
        records.dropna(subset="msg_key")
        .groupBy("topic", _merge_bucket())
        .agg(F.count("*").alias("keyed_records"), sketch.alias("sketch"))
        .groupBy("topic")
        .agg(F.sum("keyed_records").alias("keyed_records"), top_keys.alias("top"))
    )
    return topic_stats.select(
        "topic", F.inline("top").alias("key_hex", "estimated_records"), "keyed_records"
    ).filter(F.col("estimated_records") >= 0.75 * min_share * F.col("keyed_records"))
