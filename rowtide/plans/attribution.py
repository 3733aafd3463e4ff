"""Batch attribution of clicks to impressions over historical data.

A click matches every impression of the same ad in the preceding hour. Rows are deduplicated, and
rows with a null timestamp are ignored.
"""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.times import utc
from rowtide.operators import attribution, click_model, click_rates, viewers
from rowtide.sources.replay import stretches
from rowtide.sources.tables import read_ad_events, read_table
from rowtide.storage import checkpoint, stored, new_work_folder
from rowtide.streaming.daily_rates import DailyClickRates

log = logging.getLogger(__name__)

WEEKLY_LOADS = (utc(2024, 1, 8), utc(2024, 1, 15), utc(2024, 1, 22))


def click_per_impression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild click_per_impression in one batch by joining impressions to their matching clicks."""
    pairs = attribution.matching_pairs(*read_ad_events(spark, data_dir))
    return stored(pairs, new_work_folder(spark, "tables") / "click_per_impression")


def click_through_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ad's click-through rate (CTR) over its full history."""
    return click_rates.rates(_read_labelled_impressions(spark, data_dir), "ads_id")


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each click to its latest matching impression to avoid double counting."""
    return attribution.last_touch(*read_ad_events(spark, data_dir))


def shared_click_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each click's credit equally across its matching impressions (linear attribution)."""
    return attribution.compute_linear_attribution(*read_ad_events(spark, data_dir))


def ctr_by_attribution_window(
    spark: SparkSession,
    data_dir: str,
    window_minutes: Sequence[int] = (1, 10, 60, 1440),
) -> DataFrame:
    """Compute each ad's CTR for each attribution window length."""
    return click_rates.rates_by_window(*read_ad_events(spark, data_dir), window_minutes)


def click_delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of minutes from impression to first click for each placement."""
    return click_rates.delay_histogram(*read_ad_events(spark, data_dir))


def top_ads_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten ads per day by clicked impressions."""
    return click_rates.top_ads_per_day(_read_labelled_impressions(spark, data_dir))


def ctr_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up CTR by day, placement and device, with subtotals and a grand total."""
    return click_rates.rollup(
        _read_labelled_impressions(spark, data_dir, "placement", "device")
    )


def ctr_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth CTR with a prior fitted on all ads to stabilise estimates for low-volume ads."""
    return click_rates.smoothed_rates(_read_labelled_impressions(spark, data_dir))


def ctr_by_customer_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CTR by the customer's email domain as of the impression time."""
    customers = read_table(spark, data_dir, "customer_changes")
    return click_rates.rates_by_email_domain(
        _read_labelled_impressions(spark, data_dir, "customer_id"), customers
    )


def ctr_by_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CTR by a viewer's number of exposures to an ad, to inform frequency capping."""
    return viewers.compute_ctr_by_exposure(*read_ad_events(spark, data_dir))


def billable_clicks_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count billable clicks per ad and day, excluding unmatched and repeat clicks."""
    return viewers.count_billable_clicks(*read_ad_events(spark, data_dir))


def daily_ctr_late_merge(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = WEEKLY_LOADS
) -> DataFrame:
    """Load the daily CTR table incrementally, restating days affected by late-arriving events."""
    impressions, clicks = read_ad_events(spark, data_dir)
    table = DailyClickRates(new_work_folder(spark, "daily_click_rates"))
    for load_number, arrival_filter in enumerate(
        stretches("arrived_at", cuts), start=1
    ):
        table.load(
            impressions.filter(arrival_filter),
            clicks.filter(arrival_filter),
            load_number,
        )
    return table.read()


def click_probability_model(
    spark: SparkSession, data_dir: str, trained_until: datetime = utc(2024, 1, 22)
) -> DataFrame:
    """Train a click probability model and score impressions at or after ``trained_until``.

    Persists the model, the scores, and the model and baseline log losses. Also logs the losses.
    """
    labelled = checkpoint(
        click_model.label_impressions(*read_ad_events(spark, data_dir))
    )
    training = click_model.filter_mature_labels(labelled, trained_until)
    folder = new_work_folder(spark, "click_model")
    model = click_model.ClickModel.fit(training, folder / "factors")
    predictions = model.predict(labelled.filter(F.col("ts") >= F.lit(trained_until)))
    scores = stored(
        predictions.select("impression_id", "clicked", "probability"), folder / "scores"
    )
    losses = stored(
        click_model.compute_log_losses(scores, training), folder / "log_loss"
    )
    log.info("click model in %s: %s", folder.path, losses.first().asDict())
    return scores


def _read_labelled_impressions(
    spark: SparkSession, data_dir: str, *labels: str
) -> DataFrame:
    impressions, clicks = read_ad_events(spark, data_dir)
    projected_impressions = impressions.select("impression_id", "ads_id", "ts", *labels)
    return attribution.with_clicked(projected_impressions, clicks)
