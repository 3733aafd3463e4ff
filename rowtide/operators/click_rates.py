"""Click-through rates (CTR): the fraction of distinct impressions with at least one matching click.

``attributed_df`` is always the output of ``attribution.with_clicked``: one row per impression.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.text import email_domain
from rowtide.functions.times import (
    MILLISECOND,
    MINUTE,
    elapsed,
    period_number,
    period_start,
    utc_date,
)
from rowtide.operators.attribution import (
    ATTRIBUTION_WINDOW,
    clicked_within,
    with_next_click,
)
from rowtide.operators.envelopes import is_delete
from rowtide.operators.skew import as_of_join
from rowtide.operators.state import CHANGE_ORDER, extract_change_rows
from rowtide.storage import checkpoint


def impression_date() -> Column:
    return utc_date("ts").alias("impression_date")


def with_ctr(counts: DataFrame) -> DataFrame:
    return counts.withColumn("ctr", F.col("clicked") / F.col("impressions"))


def summed_counts() -> list[Column]:
    """Return aggregate expressions that sum ``impressions`` and ``clicked`` over disjoint groups."""
    return [F.sum(name).alias(name) for name in ("impressions", "clicked")]


def click_counts(attributed_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count total ``impressions`` and ``clicked`` impressions per group."""
    return attributed_df.groupBy(*group_cols).agg(
        F.count("*").alias("impressions"), F.count_if("clicked").alias("clicked")
    )


def rates(attributed_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return ``click_counts`` with the click-through rate added as ``ctr``."""
    return with_ctr(click_counts(attributed_df, *group_cols))


def sliding_window_counts(
    attributed_df: DataFrame, group_col: str, window_size: timedelta, slide: timedelta
) -> DataFrame:
    """Count total and clicked impressions per group and sliding window.

    Counts are pre-aggregated per slide interval, then exploded to every window that contains it.
    """
    slide_counts = click_counts(
        attributed_df, group_col, period_number("ts", slide).alias("step")
    )
    window_starts = F.sequence(
        F.col("step") - (window_size // slide - 1), F.col("step")
    )
    return (
        slide_counts.withColumn("step", F.explode(window_starts))
        .groupBy(group_col, period_start(F.col("step"), slide).alias("window_start"))
        .agg(*summed_counts())
    )


def top_ads_per_day(attributed_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's most clicked ads, breaking ties by fewer impressions, then lower id.

    Spark applies the limit within each task before the shuffle, so no task sorts a whole day.
    """
    daily_rates = rates(
        attributed_df.filter(F.col("ads_id").isNotNull()), impression_date(), "ads_id"
    )
    rank_window = Window.partitionBy("impression_date").orderBy(
        F.desc("clicked"), "impressions", "ads_id"
    )
    return (
        daily_rates.withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
        .select("impression_date", "rank_no", "ads_id", "impressions", "clicked", "ctr")
    )


def rollup(attributed_df: DataFrame) -> DataFrame:
    """Compute CTR by day, placement and device, with subtotals.

    ``grain`` distinguishes subtotal rows from rows with null dimension values.
    """
    dimensions = ["impression_date", "placement", "device"]
    grain = F.lit(["device", "placement", "day", "total"])[F.bit_count(F.grouping_id())]
    totals = (
        click_counts(attributed_df, impression_date(), "placement", "device")
        .rollup(*dimensions)
        .agg(grain.alias("grain"), *summed_counts())
    )
    return with_ctr(totals.select("grain", *dimensions, "impressions", "clicked"))


def smoothed_rates(attributed_df: DataFrame) -> DataFrame:
    """Shrink each ad's CTR towards a beta prior fitted to all ads by the method of moments.

    ``prior_strength`` is the prior's weight in impressions. It is 0 in the degenerate cases where
    all rates are equal, or all are 0 or 1.
    """
    ad_rates = checkpoint(
        rates(attributed_df.filter(F.col("ads_id").isNotNull()), "ads_id")
    )
    ctr = F.col("ctr")
    # mean(1 - mean) / variance - 1, rearranged so that rounding cannot make it negative.
    strength = F.when(F.min(ctr) < F.max(ctr), F.avg(ctr * (1 - ctr)) / F.var_pop(ctr))
    prior = ad_rates.agg(
        F.struct(
            F.avg(ctr).alias("prior_mean"),
            strength.otherwise(0.0).alias("prior_strength"),
        )
    )
    mean = F.col("prior_mean")
    weight = F.col("prior_strength")
    return (
        ad_rates.withColumn("prior", prior.scalar())
        .select(*ad_rates.columns, "prior.*")
        .withColumn(
            "smoothed_ctr",
            (F.col("clicked") + weight * mean) / (F.col("impressions") + weight),
        )
    )


def rates_by_window(
    impressions: DataFrame, clicks: DataFrame, window_minutes: Sequence[int]
) -> DataFrame:
    """Compute each ad's CTR for several attribution windows, using the time to the next click."""
    window_aggs = [
        F.struct(
            F.lit(minutes).alias("window_minutes"),
            F.count("*").alias("impressions"),
            F.count_if(clicked_within(minutes * MINUTE)).alias("clicked"),
        )
        for minutes in window_minutes
    ]
    grouped_by_ad = with_next_click(impressions, clicks).groupBy("ads_id")
    counts = grouped_by_ad.agg(F.array(*window_aggs).alias("windows"))
    return with_ctr(counts.select("ads_id", F.inline("windows")))


def delay_histogram(
    impressions: DataFrame, clicks: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Count clicked impressions per placement, bucketed by whole minutes to the first click."""
    delay = elapsed("ts", "next_click_ts", MINUTE).cast("int")
    counts = (
        with_next_click(impressions, clicks, "placement")
        .filter(clicked_within(window))
        .groupBy("placement", delay.alias("delay_minute"))
        .agg(F.count("*").alias("impressions"))
    )
    placement_window = Window.partitionBy("placement")
    running_total = F.sum("impressions").over(placement_window.orderBy("delay_minute"))
    return counts.withColumn(
        "cumulative_share", running_total / F.sum("impressions").over(placement_window)
    )


def rates_by_email_domain(
    attributed_df: DataFrame, customer_log: DataFrame
) -> DataFrame:
    """Compute CTR by the signed-in customer's email domain as of the impression time.

    Anonymous impressions, the large majority, are aggregated into one row before the as-of join.
    """
    is_signed_in = F.col("customer_id").isNotNull()
    impression_ms = (
        F.when(is_signed_in, period_number("ts", MILLISECOND))
        .otherwise(0)
        .alias("ts_ms")
    )
    counts = checkpoint(click_counts(attributed_df, "customer_id", impression_ms))
    domains = extract_change_rows(customer_log, ["email"]).select(
        F.col("row_key").alias("customer_id"),
        *CHANGE_ORDER,
        F.when(~is_delete(), email_domain(F.col("email"))).alias("email_domain"),
    )
    joined = as_of_join(
        counts, domains, "customer_id", ["ts_ms"], probe_id="ts_ms", fact_id="change_id"
    )
    return with_ctr(joined.groupBy("match.email_domain").agg(*summed_counts()))
