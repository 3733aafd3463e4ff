"""Cumulative metrics for monitoring streams."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import elapsed, millis_to_timestamp, utc_hour
from rowtide.operators.envelopes import filter_change_events
from rowtide.operators.relational import transform_and_union
from rowtide.sinks.merge_table import MergeTable
from rowtide.storage import Folder
from rowtide.streaming.flow import Flow


class ChangeVolume:
    """Distinct change counts per table and UTC hour by operation, with the maximum delivery delay.

    Hours are never finalized, and deduplication uses a table instead of watermarked state. Each
    change is therefore counted once, even if its duplicates arrive late or out of order.
    """

    KEYS = ("table_name", "hour_start")
    COUNTED_OPS = {
        "creates": "c",
        "snapshot_reads": "r",
        "updates": "u",
        "deletes": "d",
    }

    def __init__(self, folder: Folder):
        counts_ddl = ", ".join(f"{name} bigint" for name in self.COUNTED_OPS)
        schema = f"table_name string, hour_start timestamp, {counts_ddl}, max_delay_ms bigint"
        self._table = MergeTable(folder / "hours", schema, self.KEYS, self._combine)
        self._seen = MergeTable(
            folder / "seen",
            "table_name string, change_id bigint, op string, ts_ms bigint, arrived_at timestamp",
            ["table_name", "change_id"],
            lambda changes: changes.distinct(),
            indexed_by="change_id",
        )

    def _combine(self, metrics: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in self.COUNTED_OPS]
        return metrics.groupBy(*self.KEYS).agg(
            *sums, F.max("max_delay_ms").alias("max_delay_ms")
        )

    def flow(self, change_logs: Mapping[str, DataFrame]) -> Flow:
        def extract_changes(change_log: DataFrame) -> DataFrame:
            return filter_change_events(change_log).select(
                "change_id", "op", "ts_ms", "arrived_at"
            )

        return Flow(
            transform_and_union(change_logs, "table_name", extract_changes), self._apply
        )

    def _apply(self, changes: DataFrame, load_id: str) -> None:
        self._seen.merge(changes, load_id)
        incoming = self._seen.merged_by(load_id)
        existing = self._seen.look_up(incoming, before=load_id)
        metrics = incoming.join(existing, self._seen.keys, "left_anti").select(
            "table_name",
            utc_hour(millis_to_timestamp("ts_ms")).alias("hour_start"),
            *[
                (F.col("op") == op).cast("int").alias(name)
                for name, op in self.COUNTED_OPS.items()
            ],
            elapsed(millis_to_timestamp("ts_ms"), "arrived_at").alias("max_delay_ms"),
        )
        self._table.merge(metrics, load_id)

    def read(self) -> DataFrame:
        return self._table.read()


class AdReach:
    """Exact delivery counts and approximate distinct impression and viewer counts per ad.

    The state per ad is two HyperLogLog sketches of at most 2**14 registers (about 0.8% error).
    """

    SKETCH_BITS = 14

    def __init__(self, folder: Folder):
        schema = "ads_id bigint, deliveries bigint, impressions bigint, viewers bigint"
        self._table = MergeTable(folder, schema, ["ads_id"])

    def flow(self, impressions: DataFrame) -> Flow:
        estimates = [
            F.hll_sketch_estimate(F.hll_sketch_agg(column, self.SKETCH_BITS)).alias(
                name
            )
            for name, column in (
                ("impressions", "impression_id"),
                ("viewers", "viewer_id"),
            )
        ]
        reach = impressions.groupBy("ads_id").agg(
            F.count("*").alias("deliveries"), *estimates
        )
        return Flow(reach, self._table.merge, "update")

    def read(self) -> DataFrame:
        return self._table.read()
