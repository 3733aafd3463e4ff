"""Analyse impression frequency and repeat clicks per viewer and ad."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import MINUTE, to_micros, utc_date
from rowtide.operators.attribution import ATTRIBUTION_WINDOW, with_matched
from rowtide.operators.click_rates import rates
from rowtide.operators.skew import SkewAwareWindow, first_after, last_before, sum_before

_AD_VIEWER_KEY = ["ads_id", "viewer_id"]


def _select_viewer_events(events: DataFrame, id_column: str) -> DataFrame:
    timestamped = events.filter(F.col("ts").isNotNull())
    return timestamped.select(
        id_column, *_AD_VIEWER_KEY, "ts", F.unix_micros("ts").alias("at")
    )


def compute_ctr_by_exposure(
    impressions: DataFrame,
    clicks: DataFrame,
    attribution_window: timedelta = ATTRIBUTION_WINDOW,
) -> DataFrame:
    """Compute click-through rate by exposure bucket (1st, 2nd-3rd, 4th-7th, ... view of an ad).

    Only the viewer's own clicks are attributed, so impressions with no viewer or ad are excluded.
    """

    def to_timeline(events: DataFrame, id_column: str, is_click: int) -> DataFrame:
        keyed_events = (
            _select_viewer_events(events, id_column)
            .dropna(subset=_AD_VIEWER_KEY)
            .drop("ts")
        )
        return keyed_events.withColumnRenamed(id_column, "id").withColumn(
            "is_click", F.lit(is_click)
        )

    timeline = to_timeline(impressions, "impression_id", 0).unionByName(
        to_timeline(clicks, "click_id", 1)
    )
    is_impression = F.col("is_click") == 0
    scanned = SkewAwareWindow(timeline, _AD_VIEWER_KEY, ["at", "is_click", "id"]).scan(
        timeline,
        distinct=True,
        shown_before=sum_before(is_impression.cast("int")),
        next_click=first_after(F.when(~is_impression, F.col("at"))),
    )
    is_clicked = F.col("next_click") - F.col("at") <= to_micros(attribution_window)
    flagged = scanned.filter(is_impression).withColumn("clicked", is_clicked)
    bucket_start = F.pow(2, F.length(F.bin(F.col("shown_before") + 1)) - 1).cast(
        "bigint"
    )
    return rates(
        flagged,
        bucket_start.alias("first_exposure"),
        (2 * bucket_start - 1).alias("last_exposure"),
    )


def count_billable_clicks(
    impressions: DataFrame, clicks: DataFrame, repeat_window: timedelta = MINUTE
) -> DataFrame:
    """Count distinct clicks per UTC day and ad, classified as unmatched, repeated or billable.

    A click is unmatched if no impression of its ad precedes it within the attribution window. A
    matched click is repeated if its viewer last clicked the ad at most ``repeat_window`` earlier.
    """
    click_events = _select_viewer_events(clicks, "click_id")
    viewer_window = SkewAwareWindow(click_events, _AD_VIEWER_KEY, ["at", "click_id"])
    scanned = viewer_window.scan(
        with_matched(click_events, impressions),
        distinct=True,
        previous=last_before(F.col("at")),
    )
    in_repeat_window = F.col("at") - F.col("previous") <= to_micros(repeat_window)
    category = (
        F.when(~F.col("matched"), "unmatched")
        .when(F.col("viewer_id").isNotNull() & in_repeat_window, "repeated")
        .otherwise("billable")
    )
    categories = ("unmatched", "repeated", "billable")
    return scanned.groupBy(utc_date("ts").alias("click_date"), "ads_id").agg(
        F.count("*").alias("clicks"),
        *[F.count_if(category == name).alias(name) for name in categories],
    )
