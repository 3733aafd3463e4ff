"""Salting for the streaming click join, whose checkpointed state cannot be repartitioned."""

from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import period_number
from rowtide.operators.attribution import ATTRIBUTION_WINDOW
from rowtide.operators.skew import PIECES_PER_TASK
from rowtide.session import estimate_task_count

DEFAULT_SALT_BUCKETS = 4
# Target number of impressions per salt bucket in a hot ad's peak hour.
IMPRESSIONS_PER_SALT_BUCKET = 5_000
# Ads beyond this limit have too small a share to cause skew and use the default bucket count.
MAX_HOT_ADS = 2_000
_SAMPLE_FRACTION = 0.01


@dataclass(frozen=True)
class Lanes:
    """Salt bucket counts per ad. Each impression goes to one bucket; clicks are replicated to all.

    A live batch spans minutes, so without salting a hot ad would land in a single task. Bucket
    counts do not affect the result, but must stay fixed for the lifetime of the join's state.
    """

    default: int = DEFAULT_SALT_BUCKETS
    busy_ads: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def fitted(
        cls,
        history: DataFrame,
        default: int = DEFAULT_SALT_BUCKETS,
        to_impressions: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> "Lanes":
        """Estimate bucket counts from a sample of past impressions, or records containing them."""
        estimate = F.max("count") / (_SAMPLE_FRACTION * IMPRESSIONS_PER_SALT_BUCKET)
        capped = F.least(
            estimate, F.lit(PIECES_PER_TASK * estimate_task_count(history.sparkSession))
        )
        hot_ads = (
            to_impressions(history.sample(fraction=_SAMPLE_FRACTION, seed=0))
            .dropna(subset=["ads_id", "ts"])
            .groupBy("ads_id", period_number("ts", ATTRIBUTION_WINDOW))
            .count()
            .groupBy("ads_id")
            .agg(F.pow(2, F.ceil(F.log2(capped))).cast("int").alias("lanes"))
            .filter(F.col("lanes") > default)
            .orderBy(F.desc("lanes"), "ads_id")
            .take(MAX_HOT_ADS)
        )
        return cls(
            default, {str(ads_id): num_buckets for ads_id, num_buckets in hot_ads}
        )

    def of_impression(self, salt_column: str) -> Column:
        """Return an impression's salt bucket. A null ``ads_id`` never matches, so any will do."""
        salt = F.hash(salt_column)
        return F.when(F.col("ads_id").isNull(), salt).otherwise(
            F.pmod(salt, self._count())
        )

    def of_click(self) -> Column:
        """Return an array of all salt buckets for a click's ad."""
        return F.sequence(F.lit(0), self._count() - 1)

    def _count(self) -> Column:
        ads_by_count = defaultdict(list)
        for ads_id, num_buckets in self.busy_ads.items():
            ads_by_count[num_buckets].append(str(ads_id))
        ad_key = F.col("ads_id").cast("string")
        overrides = [
            F.when(ad_key.isin(ads), num_buckets)
            for num_buckets, ads in ads_by_count.items()
        ]
        return F.coalesce(*overrides, F.lit(self.default))
