"""Predict whether the viewer of an impression will click it.

The probability is a base rate multiplied by one factor per feature value. Each factor is the ratio
of observed to expected clicks, shrunk towards 1 when data is sparse. Fitting uses only aggregations
and stores factors as tables, so the number of ads is not limited by a single machine's memory.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.text import normalize_ascii
from rowtide.functions.times import HOUR, period_number
from rowtide.operators.attribution import ATTRIBUTION_WINDOW, with_clicked
from rowtide.operators.skew import salted_join
from rowtide.storage import Folder, checkpoint, stored

# Prior strength per feature, in fitting order: the expected click count at which a factor is
# halfway between 1 and the observed ratio. Click rates vary most by ad and least by time of day.
PRIOR_CLICKS = {"ad": 4.0, "slot": 4.0, "screen": 10.0, "time_of_day": 100.0}

# Cap on each ad's effective impression count in the base rate, which is used for unseen ads.
_BASE_RATE_WEIGHT_LIMIT = 200
_PROBABILITY_RANGE = (1e-6, 0.99)
# Decimal sums do not depend on the order of addition, which makes fitting reproducible.
_DECIMAL_TYPE = "decimal(28, 10)"


def label_impressions(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Deduplicate impressions and add a ``clicked`` label, true if the viewer clicked the ad."""
    columns = ["impression_id", "ads_id", "viewer_id", "placement", "device", "ts"]
    return with_clicked(
        impressions.select(*columns), clicks, keys=["ads_id", "viewer_id"]
    )


def filter_mature_labels(labelled: DataFrame, cutoff: datetime) -> DataFrame:
    """Keep impressions whose label cannot depend on clicks at or after ``cutoff``."""
    return labelled.filter(F.col("ts") < F.lit(cutoff - ATTRIBUTION_WINDOW))


def _with_features(impressions: DataFrame) -> DataFrame:
    return impressions.withColumns(
        {
            "ad": F.col("ads_id"),
            "slot": F.coalesce(normalize_ascii("placement"), F.lit("")),
            "screen": F.coalesce(normalize_ascii("device"), F.lit("")),
            "time_of_day": F.pmod(period_number("ts", 3 * HOUR), F.lit(8)),
        }
    )


def _is_clickable() -> Column:
    return F.col("ads_id").isNotNull() & F.col("viewer_id").isNotNull()


def _clip_probability(probability: Column) -> Column:
    lower_bound, upper_bound = _PROBABILITY_RANGE
    return F.least(F.greatest(probability, F.lit(lower_bound)), F.lit(upper_bound))


def _apply_factor(
    df: DataFrame,
    feature: str,
    factors: DataFrame,
    salt_column: str,
    skew_reference: DataFrame,
) -> DataFrame:
    joined = salted_join(
        df, factors, [feature], "left", spread_by=salt_column, like=skew_reference
    )
    adjusted_probability = F.col("probability") * F.coalesce("factor", F.lit(1.0))
    return joined.withColumn("probability", adjusted_probability).drop("factor")


@dataclass(frozen=True)
class ClickModel:
    base_rate: float
    factors: dict[str, DataFrame]

    @classmethod
    def fit(cls, labelled: DataFrame, folder: Folder) -> "ClickModel":
        """Train on labelled impressions and write one factor table per feature to ``folder``."""
        segment_counts = checkpoint(
            _with_features(labelled.filter(_is_clickable()))
            .groupBy(*PRIOR_CLICKS)
            .agg(F.count("*").alias("shown"), F.count_if("clicked").alias("clicks"))
            .withColumn("cell", F.hash(*PRIOR_CLICKS))
        )
        count_columns = ("clicks", "shown")
        ad_counts = segment_counts.groupBy("ad").agg(
            *[F.sum(column).alias(column) for column in count_columns]
        )
        weight = _BASE_RATE_WEIGHT_LIMIT / (F.col("shown") + _BASE_RATE_WEIGHT_LIMIT)
        weighted_clicks, weighted_impressions = ad_counts.agg(
            *[
                F.sum((weight * F.col(column)).cast(_DECIMAL_TYPE))
                for column in count_columns
            ]
        ).first()
        base_rate = (float(weighted_clicks or 0) + 0.5) / (
            float(weighted_impressions or 0) + 1
        )

        factors = {}
        fitted = segment_counts.withColumn("probability", F.lit(base_rate))
        expected_clicks = F.sum(
            (F.col("shown") * F.col("probability")).cast(_DECIMAL_TYPE)
        ).cast("double")
        for feature, prior in PRIOR_CLICKS.items():
            factor = ((F.sum("clicks") + prior) / (expected_clicks + prior)).alias(
                "factor"
            )
            factors[feature] = stored(
                fitted.groupBy(feature).agg(factor), folder / feature
            )
            fitted = _apply_factor(
                fitted, feature, factors[feature], "cell", segment_counts
            )
        return cls(base_rate, factors)

    def predict(self, impressions: DataFrame) -> DataFrame:
        """Add a click ``probability``. Feature values unseen in training get a factor of 1."""
        features = _with_features(impressions)
        scored = features.withColumn(
            "probability", F.when(_is_clickable(), self.base_rate)
        )
        for feature, factors in self.factors.items():
            scored = _apply_factor(scored, feature, factors, "impression_id", features)
        probability = _clip_probability(F.coalesce("probability", F.lit(0.0)))
        return scored.select(*impressions.columns, probability.alias("probability"))


def compute_log_losses(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row with the mean log loss of the model and of a constant baseline.

    The baseline always predicts the training click-through rate.
    """

    def mean_log_loss(probability: Column) -> Column:
        return F.avg(
            -F.log(F.when(F.col("clicked"), probability).otherwise(1 - probability))
        )

    training_ctr = training.agg(F.avg(F.col("clicked").cast("int"))).scalar()
    return scored.withColumn("baseline", _clip_probability(training_ctr)).agg(
        mean_log_loss(F.col("probability")).alias("log_loss"),
        mean_log_loss(F.col("baseline")).alias("baseline_log_loss"),
    )
