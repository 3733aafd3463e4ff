"""Incrementally loaded daily click-through rates, with past days recomputed for late events."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import DAY, utc_date
from rowtide.operators import click_rates
from rowtide.operators.attribution import ATTRIBUTION_WINDOW, with_clicked
from rowtide.operators.relational import union_all
from rowtide.sinks.parquet import ParquetWarehouse, overwrite_partitions
from rowtide.storage import Folder

_EVENTS_TABLE = "events"
# Rows with a null impression_id are clicks.
_EVENT_SCHEMA = "impression_id bigint, ads_id bigint, ts timestamp, event_date date"
_RATE_SCHEMA = (
    "ads_id bigint, impressions bigint, clicked bigint, ctr double, last_load int, "
    "impression_date date"
)


class DailyClickRates:
    """Rates per UTC day and ad. ``last_load`` is the last load that changed a row's counts.

    Events and rates are both partitioned by day. A load recomputes only the days covered by its
    impressions or its clicks' attribution lookback. Loads are idempotent.
    """

    def __init__(self, folder: Folder):
        self._events = ParquetWarehouse(folder)
        self.rates = (folder / "rates").create()

    def load(self, impressions: DataFrame, clicks: DataFrame, load_id: int) -> None:
        events = union_all(
            [
                impressions.select("impression_id", "ads_id", "ts"),
                clicks.select("ads_id", "ts"),
            ]
        )
        events = events.filter(F.col("ts").isNotNull()).withColumn(
            "event_date", utc_date("ts")
        )
        self._events.append(_EVENTS_TABLE, events, str(load_id), ["event_date"])
        days = self._days_affected_by(load_id)
        if days:
            overwrite_partitions(
                self._restated(days, load_id), self.rates, "impression_date"
            )

    def _days_affected_by(self, load_id: int) -> list[date]:
        events = self._events.read(
            _EVENTS_TABLE, load=str(load_id), schema=_EVENT_SCHEMA
        )
        lookback_ts = F.when(
            F.col("impression_id").isNull(), F.col("ts") - F.lit(ATTRIBUTION_WINDOW)
        )
        days = (
            events.select(F.explode(F.array("event_date", utc_date(lookback_ts))))
            .dropna()
            .distinct()
        )
        return [day for (day,) in days.collect()]

    def _restated(self, days: list[date], load_id: int) -> DataFrame:
        events = self._events.read(_EVENTS_TABLE, schema=_EVENT_SCHEMA)
        is_click = F.col("impression_id").isNull()
        event_date = F.col("event_date")
        flagged = with_clicked(
            events.filter(~is_click & event_date.isin(days)).drop("event_date"),
            events.filter(
                is_click & event_date.isin(days + [day + DAY for day in days])
            ),
        )
        recomputed = click_rates.rates(flagged, click_rates.impression_date(), "ads_id")
        join_key = F.struct(
            "impression_date", "ads_id", "impressions", "clicked"
        ).alias("figures")
        existing = (
            self.read()
            .filter(F.col("impression_date").isin(days))
            .select(join_key, "last_load")
        )
        merged = recomputed.select("*", join_key).join(existing, "figures", "left")
        return merged.fillna({"last_load": load_id}).drop("figures")

    def read(self) -> DataFrame:
        rates = self.rates.spark.read.schema(_RATE_SCHEMA).parquet(self.rates.path)
        return rates.select("impression_date", *rates.columns[:-1])
