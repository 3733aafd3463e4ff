"""Skew-aware joins and window functions that stay parallel when one key has many of the rows.

Both estimate the key distribution from a bounded sample, as a range partitioner does, and split hot
keys across tasks. The sample only affects partitioning: every row is processed, and the result does
not depend on the sample. Without hot keys the plan is a plain join or window.

``like`` is counted and sampled, and only needs to be representative of the rows processed later.
Pass the raw input rather than a DataFrame that requires a shuffle to compute.

Both can also deduplicate rows, reusing the shuffle that the join or window already needs.
Duplicates of one row must share a partition, so if the sample shows a heavily duplicated row, hot
keys are first deduplicated in a separate pass that uses partial aggregation before its shuffle.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rowtide.operators.relational import join_on, take_sample, union_all
from rowtide.session import (
    estimate_size_bytes,
    fits_broadcast,
    create_local_dataframe,
    estimate_task_count,
)

# Hot keys are split into pieces of one eighth of the average rows per task. The session setting
# controls the minimum number of rows per piece.
PIECES_PER_TASK = 8
PIECE_ROWS_SETTING = "spark.rowtide.skew.pieceRows"
DEFAULT_PIECE_ROWS = 5_000

# These limit the sample size and everything this module broadcasts (a few integers per piece).
MAX_PIECES = 20_000
SAMPLES_PER_PIECE = 10

# Cache split points so that an input used in several joins or scans is sampled only once.
_REMEMBERED_SAMPLES = 32
_split_points_cache: dict[tuple, dict[int, list[tuple]]] = {}


def _get_hot_key_split_points(
    like: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> dict[int, list[tuple]]:
    """Map the hash of each key that fills at least two pieces to its ``order`` split points."""
    spark = like.sparkSession
    positions = like.select(F.xxhash64(*keys), *order)
    min_piece_rows = int(spark.conf.get(PIECE_ROWS_SETTING, str(DEFAULT_PIECE_ROWS)))
    max_pieces = min(PIECES_PER_TASK * estimate_task_count(spark), MAX_PIECES)
    cache_key = (
        positions.semanticHash(),
        estimate_size_bytes(positions),
        min_piece_rows,
        max_pieces,
    )
    if (split_points := _split_points_cache.get(cache_key)) is None:
        if len(_split_points_cache) >= _REMEMBERED_SAMPLES:
            _split_points_cache.clear()
        split_points = _split_points_cache[cache_key] = _sample_split_points(
            positions, min_piece_rows, max_pieces
        )
    return split_points


def _sample_split_points(
    positions: DataFrame, min_piece_rows: int, max_pieces: int
) -> dict[int, list[tuple]]:
    total_rows = positions.count()
    step = SAMPLES_PER_PIECE
    if (num_pieces := min(total_rows // min_piece_rows, max_pieces)) < 2:
        return {}
    sample = take_sample(positions, num_pieces * step, total_rows)
    samples_by_key = defaultdict(list)
    for key_hash, *position in sample:
        samples_by_key[key_hash].append(tuple(position))
    return {
        key: sorted(points)[step::step]
        for key, points in samples_by_key.items()
        if len(points) >= 2 * step
    }


def _has_hot_position(split_points: Mapping[int, list[tuple]]) -> bool:
    """Return whether a split point repeats, meaning rows at one position fill a whole piece."""
    return any(len(set(points)) < len(points) for points in split_points.values())


def _join_skewed_keys(
    rows: DataFrame, hot_keys: DataFrame, key_hash: Column, how: str
) -> DataFrame:
    return (
        rows.withColumn("_hash", key_hash)
        .join(F.broadcast(hot_keys), "_hash", how)
        .drop("_hash")
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: str,
    condition: Column | None = None,
    like: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on ``keys``, salting the left side's hot keys.

    Salting is skipped if the right side is small enough to broadcast. Otherwise a hot key's left
    rows are hashed into salt buckets by ``spread_by``, and only that key's right rows are
    replicated to each bucket. ``condition`` is an extra join condition. With ``distinct``, the left
    rows are deduplicated.
    """
    if fits_broadcast(right):
        return join_on(
            left.distinct() if distinct else left, right, keys, how, condition
        )
    if split_points := _get_hot_key_split_points(
        left if like is None else like, keys, [F.xxhash64(spread_by)]
    ):
        bucket_counts = [
            (key_hash, len(points) + 1) for key_hash, points in split_points.items()
        ]
        hot_keys = create_local_dataframe(
            left.sparkSession, bucket_counts, "_hash bigint, _lanes int"
        )
        key_hash = F.xxhash64(
            *[F.col(key).cast(left.schema[key].dataType) for key in keys]
        )
        num_buckets = F.coalesce("_lanes", F.lit(1))

        def with_salt_bucket(rows: DataFrame, bucket: Column) -> DataFrame:
            tagged = _join_skewed_keys(rows, hot_keys, key_hash, "left")
            return tagged.withColumn("_lane", bucket).drop("_lanes")

        if distinct and _has_hot_position(split_points):
            deduplicated = _join_skewed_keys(
                left, hot_keys, key_hash, "left_semi"
            ).distinct()
            left = _join_skewed_keys(left, hot_keys, key_hash, "left_anti").unionByName(
                deduplicated
            )
        # When duplicates are kept, spread them by input partition id, which is stable on retry.
        salt = (
            F.hash(spread_by) if distinct else F.hash(spread_by, F.spark_partition_id())
        )
        left = with_salt_bucket(left, F.pmod(salt, num_buckets))
        right = with_salt_bucket(
            right, F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        keys = [*keys, "_lane"]
    if distinct:
        left = left.repartition(*keys).distinct()
    return join_on(left, right, keys, how, condition).drop("_lane")


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a key's preceding or following rows, excluding the current row.

    ``accumulate`` is the window aggregate. ``summarise`` computes the partial aggregate of a whole
    piece from its values and their positions.
    """

    value: Column
    accumulate: Callable[[Column], Column]
    summarise: Callable[[Column, Column], Column]
    backwards: bool = False
    is_sum: bool = False


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def last_before(value: Column) -> RunningAggregate:
    """Build an aggregate for the last non-null value in the preceding rows."""
    return RunningAggregate(
        value, _last_non_null, lambda v, pos: F.max_by(v, F.when(v.isNotNull(), pos))
    )


def first_after(value: Column) -> RunningAggregate:
    """Build an aggregate for the first non-null value in the following rows."""
    return RunningAggregate(
        value,
        _last_non_null,
        lambda v, pos: F.min_by(v, F.when(v.isNotNull(), pos)),
        backwards=True,
    )


def sum_before(value: Column) -> RunningAggregate:
    """Build an aggregate for the sum of the preceding rows, or 0 if there are none."""
    return RunningAggregate(value, F.sum, lambda v, _: F.sum(v), is_sum=True)


def max_before(value: Column) -> RunningAggregate:
    """Build an aggregate for the maximum value in the preceding rows."""
    return RunningAggregate(value, F.max, lambda v, _: F.max(v))


class SkewAwareWindow:
    """A window partitioned by ``keys`` and sorted by ``order`` that handles skewed keys.

    A hot key is range-partitioned into pieces, each its own window partition. Each piece gets one
    seed row that carries the aggregate state it needs from the other pieces. The ``order`` columns
    must be non-null integers.
    """

    def __init__(self, like: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.keys, self.order = list(keys), list(order)
        split_points = _get_hot_key_split_points(like, keys, order)
        self._most_cuts = max(map(len, split_points.values()), default=0)
        self._has_flood = _has_hot_position(split_points)
        position_type = ", ".join(f"{name}: bigint" for name in order)
        schema = f"_hash bigint, _cuts array<struct<{position_type}>>"
        self._hot = (
            create_local_dataframe(
                like.sparkSession, list(split_points.items()), schema
            )
            if split_points
            else None
        )

    def scan(
        self, rows: DataFrame, *, distinct: bool = False, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add or replace one column per named running aggregate.

        The order of tied rows is undefined. With ``distinct``, ties are treated as duplicates and
        only one is kept.
        """
        values = {name: agg.value for name, agg in aggregates.items()}
        if self._hot is None:
            return _apply_running_aggregates(
                rows.withColumns(values), aggregates, self.keys, self.order, distinct
            )
        hot_rows = self._with_piece(rows, "inner")
        # Duplicates would also inflate a piece's sum, but do not affect its first, last or max.
        if distinct and (
            self._has_flood or any(agg.is_sum for agg in aggregates.values())
        ):
            hot_rows = hot_rows.distinct()
            # An anti join would be pushed into a union's inputs, where the key may be a constant.
            tagged = _join_skewed_keys(rows, self._hot, F.xxhash64(*self.keys), "left")
            all_rows = union_all(
                [hot_rows, tagged.filter(F.col("_cuts").isNull()).drop("_cuts")]
            )
        else:
            all_rows = self._with_piece(rows, "left")
        piece_keys = [*self.keys, "_piece"]
        # A numeric column, unlike a struct, lets Spark use hash aggregation instead of sorting.
        position = F.col(self.order[0]) if len(self.order) == 1 else self._position()
        partial_aggs = [
            agg.summarise(agg.value, position).alias(name)
            for name, agg in aggregates.items()
        ]
        seeds = _apply_running_aggregates(
            hot_rows.groupBy(piece_keys).agg(*partial_aggs),
            aggregates,
            self.keys,
            ["_piece"],
        )
        seeded = union_all([all_rows.withColumns(values), seeds])
        scanned = _apply_running_aggregates(
            seeded, aggregates, piece_keys, self.order, distinct
        )
        return scanned.filter(F.col(self.order[0]).isNotNull()).drop("_piece")

    def _position(self) -> Column:
        return F.struct(
            *[F.col(name).cast("bigint").alias(name) for name in self.order]
        )

    def _with_piece(self, rows: DataFrame, how: str) -> DataFrame:
        """Add each row's piece index by binary search of its key's split points, or 0 if none."""
        rows = _join_skewed_keys(rows, self._hot, F.xxhash64(*self.keys), how)
        rows = rows.withColumn("_piece", F.lit(0))
        position = self._position()
        for bit in reversed(range(self._most_cuts.bit_length())):
            candidate = F.col("_piece") + (1 << bit)
            split_reached = F.try_element_at("_cuts", candidate) <= position
            rows = rows.withColumn(
                "_piece", F.when(split_reached, candidate).otherwise(F.col("_piece"))
            )
        return rows.drop("_cuts")


def _apply_running_aggregates(
    rows: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    partition_keys: Sequence[str],
    order: Sequence[str],
    distinct: bool = False,
) -> DataFrame:
    """Evaluate the aggregates over a window. Seed rows have null positions and always sort first."""

    def build_window(descending: bool) -> WindowSpec:
        direction = F.desc_nulls_first if descending else F.asc_nulls_first
        return Window.partitionBy(*partition_keys).orderBy(*map(direction, order))

    if distinct:
        window = build_window(all(agg.backwards for agg in aggregates.values()))
        is_first_occurrence = F.rank().over(window) == F.row_number().over(window)
        rows = (
            rows.withColumn("_is_first", is_first_occurrence)
            .filter("_is_first")
            .drop("_is_first")
        )
    columns = {}
    for name, agg in aggregates.items():
        window_frame = build_window(agg.backwards).rowsBetween(
            Window.unboundedPreceding, -1
        )
        columns[name] = agg.accumulate(F.col(name)).over(window_frame)
        if agg.is_sum:
            columns[name] = F.coalesce(columns[name], F.lit(0))
    return rows.withColumns(columns)


def as_of_join(
    probes: DataFrame,
    facts: DataFrame,
    key: str,
    time_columns: Sequence[str],
    *,
    probe_id: str,
    fact_id: str,
    forward: bool = False,
) -> DataFrame:
    """Join each probe to its key's latest fact at or before its time, as the struct ``match``.

    With ``forward``, match the earliest fact at or after its time. ``fact_id`` breaks ties between
    facts. Null keys never match, and rows are deduplicated. Both sides are unioned into one
    timeline per key, which avoids generating probe-fact pairs.
    """
    fact_rows = facts.filter(F.col(key).isNotNull()).select(
        key,
        *time_columns,
        F.lit(1 if forward else -1).alias("_side"),
        F.col(fact_id).alias("_id"),
        F.struct(*[column for column in facts.columns if column != key]).alias("match"),
    )
    probe_rows = probes.withColumns({"_side": F.lit(0), "_id": F.col(probe_id)})
    timeline = union_all([probe_rows, fact_rows])
    nearest = first_after if forward else last_before
    window = SkewAwareWindow(timeline, [key], [*time_columns, "_side", "_id"])
    matched = window.scan(timeline, distinct=True, match=nearest(F.col("match")))
    return matched.filter(F.col("_side") == 0).drop("_side", "_id")
