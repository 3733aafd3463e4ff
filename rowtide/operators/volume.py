"""Hourly message volume per topic: baselines, anomaly detection and forecasting.

Raw records are aggregated once. All downstream steps operate on one row per topic and hour.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.times import HOUR, floor_div, period_number, period_start

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7

# Prior weight in records. Above this, a topic's own seasonality outweighs the pooled estimate.
_SEASONALITY_PRIOR_RECORDS = 500


def count_hourly_records(records: DataFrame) -> DataFrame:
    """Count records per topic and ``hour`` since the epoch. Hours with no records are omitted."""
    hour = period_number("broker_ts", HOUR).alias("hour")
    return records.groupBy("topic", hour).agg(F.count("*").alias("records"))


def _with_calendar_columns(df: DataFrame) -> DataFrame:
    day = floor_div(F.col("hour"), HOURS_PER_DAY)
    return df.withColumns(
        {
            "day": day,
            "weekday": F.pmod(day, F.lit(DAYS_PER_WEEK)),
            "hour_of_day": F.pmod("hour", F.lit(HOURS_PER_DAY)),
            "hour_start": period_start(F.col("hour"), HOUR),
        }
    )


def _explode_hours(first_hour: Column, num_hours: int) -> Column:
    return F.explode(F.sequence(first_hour, first_hour + (num_hours - 1))).alias("hour")


def _with_hourly_median(counts: DataFrame) -> DataFrame:
    """Zero-fill missing hours on days with traffic and add the median per topic and hour of day."""
    days = _with_calendar_columns(counts).agg(F.collect_set("day")).scalar()
    grid = (
        counts.select("topic")
        .distinct()
        .withColumn("days", days)
        .select("topic", F.explode_outer("days").alias("day"))
        .select("topic", _explode_hours(F.col("day") * HOURS_PER_DAY, HOURS_PER_DAY))
    )
    filled = _with_calendar_columns(
        grid.join(counts, ["topic", "hour"], "left").fillna({"records": 0})
    )
    return filled.withColumn("usual", _median_for_hour_of_day(F.col("records")))


def _median_for_hour_of_day(value: Column) -> Column:
    return F.median(value).over(Window.partitionBy("topic", "hour_of_day"))


def detect_anomalies(counts: DataFrame, tolerance: float = 3.0) -> DataFrame:
    """Classify each hour as high, low or normal by its deviation from the hour-of-day median.

    The threshold scales with ``spread``, the median absolute deviation, which is robust to outliers.
    """
    deviation = F.col("records") - F.col("usual")
    threshold = tolerance * F.greatest("spread", F.lit(1.0))
    label = (
        F.when(deviation > threshold, "high")
        .when(deviation < -threshold, "low")
        .otherwise("normal")
    )
    return (
        _with_hourly_median(counts)
        .withColumn("spread", _median_for_hour_of_day(F.abs(deviation)))
        .select(
            "topic", "hour_start", "records", "usual", "spread", label.alias("verdict")
        )
    )


def _estimate_seasonality(history: DataFrame, season_col: str) -> DataFrame:
    """Estimate a seasonal factor per topic and ``season_col``, shrunk towards the pooled factor."""
    totals = history.groupBy("topic", season_col).agg(
        F.sum("volume").alias("observed"), F.sum("average").alias("expected")
    )
    pooled = totals.groupBy(season_col).agg(
        ((F.sum("observed") + 1) / (F.sum("expected") + 1)).alias("pooled")
    )
    factor = (F.col("observed") + _SEASONALITY_PRIOR_RECORDS * F.col("pooled")) / (
        F.col("expected") + _SEASONALITY_PRIOR_RECORDS
    )
    return totals.join(pooled, season_col).select(
        "topic", season_col, factor.alias(f"{season_col}_factor")
    )


def build_training_history(counts: DataFrame, start: datetime) -> DataFrame:
    """Return hourly counts before ``start``, with outliers replaced by the median in ``volume``.

    Snapshots, bulk writes, outages and backlog catch-up are not representative of normal traffic.
    """
    is_before_start = F.col("hour") < period_number(F.lit(start), HOUR)
    median = F.col("usual")
    stddev = F.sqrt(F.col("usual") + 1)
    is_inlier = F.col("records").between(
        median / 2 - 2 * stddev, 2 * median + 4 * stddev
    )
    return (
        _with_hourly_median(counts.filter(is_before_start))
        .filter(is_before_start)
        .withColumn("volume", F.when(is_inlier, F.col("records")).otherwise(median))
        .withColumn("average", F.avg("volume").over(Window.partitionBy("topic")))
    )


def _fit_trends(history: DataFrame, weekday_factors: DataFrame) -> DataFrame:
    """Fit a linear trend to each topic's deseasonalised daily level, damping the slope by R-squared."""
    daily_levels = (
        history.join(weekday_factors, ["topic", "weekday"])
        .groupBy("topic", "day")
        .agg(F.avg(F.col("volume") / F.col("weekday_factor")).alias("level"))
    )
    damped_slope = F.regr_slope("level", "day") * F.regr_r2("level", "day")
    return daily_levels.groupBy("topic").agg(
        F.avg("day").alias("middle_day"),
        F.avg("level").alias("middle_level"),
        F.coalesce(damped_slope, F.lit(0.0)).alias("growth"),
    )


def forecast(
    history: DataFrame,
    start: datetime,
    horizon_hours: int = HOURS_PER_DAY * DAYS_PER_WEEK,
) -> DataFrame:
    """Forecast each topic's hourly volume for ``horizon_hours`` hours, beginning at ``start``.

    The expected volume is the product of a trend, a weekday factor and an hour-of-day factor.
    ``forecast`` is the median of a Poisson count with that mean, which minimises absolute error.
    ``baseline`` is the unadjusted mean for the hour of day.
    """
    weekday_factors = _estimate_seasonality(history, "weekday")
    hour_factors = _estimate_seasonality(history, "hour_of_day")
    baselines = history.groupBy("topic", "hour_of_day").agg(
        F.avg("records").alias("baseline")
    )
    first_hour = period_number(F.lit(start), HOUR)
    future_hours = _with_calendar_columns(
        _fit_trends(history, weekday_factors).select(
            "*", _explode_hours(first_hour, horizon_hours)
        )
    )
    level = F.col("middle_level") + F.col("growth") * (
        F.col("day") - F.col("middle_day")
    )
    mean = (
        F.greatest(level, F.lit(0.0))
        * F.col("weekday_factor")
        * F.col("hour_of_day_factor")
    )
    return (
        future_hours.join(weekday_factors, ["topic", "weekday"], "left")
        .join(hour_factors, ["topic", "hour_of_day"], "left")
        .join(baselines, ["topic", "hour_of_day"], "left")
        .fillna({"weekday_factor": 1.0, "hour_of_day_factor": 1.0, "baseline": 0.0})
        .withColumn("forecast", F.floor(F.round(mean + 1 / 3, 6)).cast("double"))
        .select("topic", "hour", "hour_start", "forecast", "baseline")
    )


def with_actuals(forecasts: DataFrame, counts: DataFrame) -> DataFrame:
    actuals = counts.withColumnRenamed("records", "actual")
    return forecasts.join(actuals, ["topic", "hour"], "left").fillna({"actual": 0})


def compute_forecast_errors(forecasts_with_actuals: DataFrame) -> DataFrame:
    """Return one row with the mean absolute errors of the forecast and the baseline."""
    return forecasts_with_actuals.agg(
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mean_absolute_error"),
        F.avg(F.abs(F.col("baseline") - F.col("actual"))).alias(
            "baseline_mean_absolute_error"
        ),
    )
