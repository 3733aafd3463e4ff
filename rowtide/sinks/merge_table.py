"""A merge-on-read Parquet table that upserts a batch by writing only that batch."""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.operators.relational import latest_per_key
from rowtide.operators.skew import salted_join
from rowtide.session import create_local_dataframe, session_settings
from rowtide.storage import Folder

log = logging.getLogger(__name__)

_NUM_BUCKETS = 2**16
# Keep pages and row groups small so that lookups can skip more data.
_INDEXED_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": "2000",
    "parquet.block.size": str(16 * 2**20),
}


class _Layer(NamedTuple):
    """The result of merges ``first`` through ``last``, reduced to one row per key."""

    first: int
    last: int
    load: str

    @property
    def name(self) -> str:
        return f"layer-{self.first:010d}-{self.last:010d}-{self.load}"


class MergeTable:
    """A merge-on-read table with one row per key.

    Keys are evenly distributed across files, so copy-on-write would rewrite every file for each
    batch. Instead, each merge adds a layer containing only its own keys. Size-tiered compaction
    keeps the number of layers near ``max_layers``.

    ``combine`` aggregates rows to one per key and must be associative and commutative. Without it,
    each merge is an upsert and must contain at most one row per key.

    ``indexed_by`` enables lookups on a column, whose value must not change for a given key. Layers
    are then repartitioned and sorted by a hash bucket of that column, so a lookup reads only the
    Parquet pages for the requested buckets.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
        max_layers: int = 8,
        indexed_by: str | None = None,
    ):
        self.folder = folder
        self.keys = list(keys)
        self._schema = schema if combine else f"{schema}, _merge bigint"
        self._combine = combine
        self._indexed_by = indexed_by
        self._max_layers = max_layers
        self._written: dict[_Layer, Folder] = {}
        self._superseded: list[Folder] = []

    def merge(self, df: DataFrame, load: str) -> None:
        """Merge a batch into the table. Redelivering the latest load is a no-op."""
        layers = self._layers()
        if any(layer.load == load for layer in layers):
            return
        if len(layers) >= self._max_layers:
            self._fold(self._similar_in_size(layers))
        merge_id = layers[-1].last + 1 if layers else 0
        if self._combine:
            df = self._combine(df)
        else:
            df = df.withColumn("_merge", F.lit(merge_id).cast("bigint"))
        self._publish(_Layer(merge_id, merge_id, load), df)

    def latest_load(self) -> str | None:
        return next((layer.load for layer in reversed(self._layers())), None)

    def read(self, before: str | None = None) -> DataFrame:
        """Read the table. Pass the latest load ID as ``before`` to exclude that load."""
        layers = [layer for layer in self._layers() if layer.load != before]
        return self._current(self._scan(layers), layers)

    def merged_by(self, load: str) -> DataFrame:
        """Return the rows merged by ``load``, one per key. It must be the latest load."""
        return self._scan(
            [layer for layer in self._layers() if layer.load == load]
        ).drop("_merge")

    def look_up(self, lookup_df: DataFrame, before: str | None = None) -> DataFrame:
        """Return the rows whose indexed column matches a value in ``lookup_df``.

        Pass the latest load ID as ``before`` to exclude that load.
        ``lookup_df`` is evaluated more than once, so it should be materialized or cached.
        """
        layers = [layer for layer in self._layers() if layer.load != before]
        if not layers:
            return self._current(self._scan(layers), layers)
        buckets = (
            lookup_df.select(self._bucket()).distinct().toArrow()["_bucket"].to_pylist()
        )
        df = self._scan(layers, buckets) if buckets else self._scan([])
        keys_df = lookup_df.select(self._indexed_by).distinct()
        matched_df = salted_join(
            df, keys_df, keys_df.columns, "left_semi", spread_by=self.keys[-1]
        )
        return self._current(matched_df, layers)

    def compact(self) -> Folder:
        """Compact all layers into a single plain Parquet table and return its folder."""
        layers = self._layers()
        if len(layers) > 1:
            self._fold(layers)
        return self.folder / self._layers()[0].name

    def _layers(self) -> list[_Layer]:
        """List the active layers, oldest first, excluding those superseded by compaction."""
        name_parts = (name.split("-", 3)[1:] for name in self.folder.names("layer-"))
        all_layers = [
            _Layer(int(first), int(last), load) for first, last, load in name_parts
        ]
        active_layers: list[_Layer] = []
        for layer in sorted(all_layers, key=lambda layer: (layer.first, -layer.last)):
            if not active_layers or layer.last > active_layers[-1].last:
                active_layers.append(layer)
        return active_layers

    def _scan(self, layers: Sequence[_Layer], buckets: Sequence[int] = ()) -> DataFrame:
        spark = self.folder.spark
        paths = [(self.folder / layer.name).path for layer in layers]
        if not paths:
            return create_local_dataframe(spark, [], self._schema)
        df = spark.read.schema(f"{self._schema}, _bucket int").parquet(*paths)
        if buckets:
            df = df.filter(f"_bucket IN ({', '.join(map(str, buckets))})")
        return df.drop("_bucket")

    def _bucket(self) -> Column:
        return (
            F.pmod(F.xxhash64(self._indexed_by), F.lit(_NUM_BUCKETS))
            .cast("int")
            .alias("_bucket")
        )

    def _current(self, df: DataFrame, layers: Sequence[_Layer]) -> DataFrame:
        return (self._reduce(df) if len(layers) > 1 else df).drop("_merge")

    def _reduce(self, df: DataFrame) -> DataFrame:
        return (
            self._combine(df)
            if self._combine
            else latest_per_key(df, self.keys, ["_merge"])
        )

    def _similar_in_size(self, layers: Sequence[_Layer]) -> Sequence[_Layer]:
        """Select the newest layers to compact, stopping before one over twice their total size."""
        sizes = [(self.folder / layer.name).size() for layer in layers]
        start = len(layers) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return layers[start:]

    def _fold(self, layers: Sequence[_Layer]) -> None:
        compacted_layer = _Layer(layers[0].first, layers[-1].last, layers[-1].load)
        self._publish(compacted_layer, self._reduce(self._scan(layers)))
        # Superseded layers are retained until the next compaction so in-flight reads can finish.
        for folder in self._superseded:
            folder.discard()
        if preexisting := [
            layer.name for layer in layers if layer not in self._written
        ]:
            log.warning(
                "superseded in %s, and safe to delete: %s",
                self.folder.path,
                preexisting,
            )
        self._superseded = [
            self._written.pop(layer) for layer in layers if layer in self._written
        ]

    def _publish(self, layer: _Layer, df: DataFrame) -> None:
        self._written[layer] = self.folder / layer.name
        if self._indexed_by:
            df = df.select("*", self._bucket()).hint("rebalance", "_bucket")
            df = df.sortWithinPartitions("_bucket", self._indexed_by)
        with session_settings(
            df.sparkSession, _INDEXED_WRITE_OPTIONS if self._indexed_by else {}
        ):
            self._written[layer].publish(df)
