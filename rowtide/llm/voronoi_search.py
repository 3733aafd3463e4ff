"""Exact top-k search by inner product, as a Voronoi kNN join (Lu, Shen, Chen and Ooi, VLDB 2012).

Data vectors are projected onto a sphere by adding one dimension, and queries are scaled onto the
same sphere, which reduces maximum inner product search to nearest neighbour search. Both sides are
partitioned by nearest pivot. Per-cell statistics bound the distance from a cell's queries to their
results, and a data row is replicated only to the query groups for which it is within that bound.
Each pair of query and data blocks is then searched in one task, with exact integer scores.

Pruning efficiency depends on the data distribution. Clustered vectors mostly go to a single group;
uniformly distributed high-dimensional vectors are replicated to every group.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.runtime import sample_by_hash, map_batches, write_work_table
from rowtide.session import create_local_dataframe

MAX_CELLS = 512
QUERY_BLOCK, DATA_BLOCK = 4_096, 8_192
_SAMPLES_PER_CELL = 8
_LLOYD_STEPS = 5
_QUERY_TILE = 256
_NO_SCORE = np.iinfo(np.int64).min
# Widen bounds by this fraction of the sphere's radius to allow for floating-point rounding error.
_SLACK = 1e-5


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null, infinite or NaN values become null."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    query_block: int = QUERY_BLOCK,
    data_block: int = DATA_BLOCK,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. Ranks start at 1, matches on a query's
    own id are excluded, and ties go to the smaller id. Shorter vectors are zero-padded, and each
    input is deduplicated by id, keeping the greatest vector. Rows are dropped if the id, the vector
    or a component is null, or if the squared norm is at least 2**62, where a score could overflow.
    """
    vectors_df = write_work_table(
        _prepare_vectors(queries, True).union(_prepare_vectors(data, False)), "vectors"
    )
    data_squared_norm = F.when(~F.col("is_query"), F.col("squared_length"))
    agg_exprs = [
        F.count(data_squared_norm),
        F.count_if("is_query"),
        F.max(data_squared_norm),
        F.max(F.size("vector")),
    ]
    n_data, n_queries, squared_radius, dimensions = vectors_df.agg(*agg_exprs).first()
    if not n_data or not n_queries:
        schema = "query_id bigint, rank int, vec_id bigint, score bigint"
        return create_local_dataframe(data.sparkSession, [], schema)

    sphere = _SphereProjection(max(dimensions, 1), math.sqrt(squared_radius))
    pivots = _choose_pivots(vectors_df.filter(~F.col("is_query")), n_data, sphere)
    schema = "is_query boolean, vec_id bigint, vector array<bigint>, cell bigint, radius double"
    assigned_df = map_batches(
        vectors_df.drop("squared_length"),
        _assign_cells,
        schema,
        sphere=sphere,
        pivots=pivots,
    )
    assigned_df = write_work_table(assigned_df, "voronoi-cells")
    summary = _Summary.of(assigned_df, len(pivots), k)
    pivot_distances = _pairwise_distances(pivots, pivots)
    least_radius = summary.least_needed_radius(
        pivot_distances, k, _SLACK * sphere.radius
    )
    blocks_df = _route(
        assigned_df, summary, pivot_distances, least_radius, query_block, data_block
    )

    def search_block(block: pa.Table) -> pa.Table:
        return _search_block(block, sphere, least_radius, k)

    candidates_df = blocks_df.groupBy(
        "group", "query_block", "data_block"
    ).applyInArrow(search_block, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = candidates_df.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(F.col("rank") <= k)


def _prepare_vectors(rows: DataFrame, is_query: bool) -> DataFrame:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    rows = rows.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return (
        rows.filter(F.col("vec_id").isNotNull() & (squared_norm < 2.0**62))
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .select(
            F.lit(is_query).alias("is_query"), "*", squared_norm.alias("squared_length")
        )
    )


@dataclass(frozen=True)
class _SphereProjection:
    dimensions: int
    radius: float

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        has_value = (
            np.arange(self.dimensions) < vectors.value_lengths().to_numpy()[:, None]
        )
        matrix = np.zeros(has_value.shape, np.int64)
        matrix[has_value] = vectors.flatten().to_numpy()
        return matrix

    def lift(self, vectors: pa.Array, is_query: np.ndarray | bool) -> np.ndarray:
        points = self.matrix(vectors).astype(float)
        norms = np.linalg.norm(points, axis=1)
        scales = np.where(is_query, self.radius / np.maximum(norms, 1), 1)
        extra_coords = np.where(
            is_query, 0, np.sqrt(np.maximum(self.radius**2 - norms**2, 0))
        )
        return np.column_stack([points * scales[:, None], extra_coords])


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ pivots.T
        + (pivots**2).sum(axis=1)
    )
    return np.sqrt(np.maximum(squared, 0, out=squared), out=squared)


def _choose_pivots(
    data: DataFrame, total: int, sphere: _SphereProjection
) -> np.ndarray:
    """Choose pivots by k-means on a bounded sample. They affect replication, never the results."""
    n_cells = min(MAX_CELLS, math.isqrt(total))
    sample = sample_by_hash(
        data, "vec_id", n_cells * _SAMPLES_PER_CELL, total
    ).toArrow()
    points = sphere.lift(sample["vector"].combine_chunks(), False)
    pivots = np.zeros((n_cells, points.shape[1]))
    min_distances = np.full(len(points), np.inf)
    for pivot in pivots:
        pivot[:] = points[min_distances.argmax()]
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - pivot, axis=1)
        )
    for _ in range(_LLOYD_STEPS):
        nearest = _pairwise_distances(points, pivots).argmin(axis=1)
        for cell in np.unique(nearest):
            pivots[cell] = points[nearest == cell].mean(axis=0)
    return pivots


def _assign_cells(
    batches: Iterator[pa.RecordBatch], sphere: _SphereProjection, pivots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), QUERY_BLOCK):
            chunk = batch.slice(start, QUERY_BLOCK)
            is_query = chunk["is_query"].to_numpy(zero_copy_only=False)
            distances = _pairwise_distances(
                sphere.lift(chunk["vector"], is_query), pivots
            )
            chunk = chunk.append_column("cell", pa.array(distances.argmin(axis=1)))
            yield chunk.append_column("radius", pa.array(distances.min(axis=1)))


@dataclass(frozen=True)
class _Summary:
    """Row counts (``sizes``) and maximum radii (``reach``) by side (data, then queries) and cell.

    ``innermost`` lists the cell and the distance of the ``k + 1`` data rows nearest to each pivot.
    """

    sizes: np.ndarray
    reach: np.ndarray
    innermost: pa.Table

    @classmethod
    def of(cls, placed: DataFrame, n_cells: int, k: int) -> "_Summary":
        sizes = np.zeros((2, n_cells), np.int64)
        max_radii = np.zeros((2, n_cells))
        by_cell = placed.groupBy(F.col("is_query").cast("int"), "cell")
        for side, cell, size, radius in by_cell.agg(
            F.count("*"), F.max("radius")
        ).collect():
            sizes[side, cell], max_radii[side, cell] = size, radius
        rank = (
            F.row_number()
            .over(Window.partitionBy("cell").orderBy("radius"))
            .alias("place")
        )
        ranked_df = placed.filter(~F.col("is_query")).select("cell", "radius", rank)
        return cls(
            sizes, max_radii, ranked_df.filter(F.col("place") <= k + 1).toArrow()
        )

    def least_needed_radius(
        self, gaps: np.ndarray, k: int, tolerance: float
    ) -> np.ndarray:
        """Return, at ``i, j``, the minimum distance from pivot ``j`` of a candidate for cell ``i``.

        By the triangle inequality, every query in a cell has ``k + 1`` data rows, and so ``k``
        other than itself, within the cell's bound. A cell is pruned entirely if its boundary,
        halfway between the two pivots, is beyond that bound.
        """
        cells, radii = (self.innermost[name].to_numpy() for name in ("cell", "radius"))
        upper_bounds = gaps[:, cells] + radii
        kth_bound = (
            np.partition(upper_bounds, k, axis=1)[:, k]
            if len(self.innermost) > k
            else np.inf
        )
        search_radius = (2 * self.reach[1] + kth_bound + tolerance)[:, None]
        return np.where(gaps / 2 <= search_radius, gaps - search_radius, np.inf)


def _group_cells(
    sizes: np.ndarray, gaps: np.ndarray, query_block: int
) -> Iterator[list[int]]:
    """Group cells with their nearest neighbours, up to one block of queries."""
    remaining = np.flatnonzero(sizes)
    while len(remaining):
        remaining = remaining[np.argsort(gaps[remaining[-1], remaining], kind="stable")]
        group_size = max(
            1, np.searchsorted(np.cumsum(sizes[remaining]), query_block, side="right")
        )
        yield remaining[:group_size].tolist()
        remaining = remaining[group_size:]


def _route(
    placed: DataFrame,
    summary: _Summary,
    gaps: np.ndarray,
    least_radius: np.ndarray,
    query_block: int,
    data_block: int,
) -> DataFrame:
    """Replicate rows to the block pairs that need them. Skewed cells are split into more blocks."""
    routes = []
    for group, query_cells in enumerate(
        _group_cells(summary.sizes[1], gaps, query_block)
    ):
        min_radii = least_radius[query_cells].min(axis=0)
        data_cells = np.flatnonzero(
            (summary.sizes[0] > 0) & (summary.reach[0] >= min_radii)
        ).tolist()
        n_query_blocks = math.ceil(summary.sizes[1, query_cells].sum() / query_block)
        n_data_blocks = math.ceil(summary.sizes[0, data_cells].sum() / data_block)
        routes += [
            (True, cell, 0.0, group, n_query_blocks, n_data_blocks)
            for cell in query_cells
        ]
        routes += [
            (False, cell, min_radii[cell], group, n_data_blocks, n_query_blocks)
            for cell in data_cells
        ]
    schema = "is_query boolean, cell long, least double, group int, own_blocks int, others int"
    # Small enough to broadcast: at most one route per cell pair, plus one per query cell.
    routes = F.broadcast(create_local_dataframe(placed.sparkSession, routes, schema))
    own_block = F.pmod(F.hash("vec_id"), F.col("own_blocks"))
    other_block = F.col("other")
    return (
        placed.join(routes, ["is_query", "cell"])
        .filter(F.col("radius") >= F.col("least"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
        .select(
            *placed.columns,
            "group",
            F.when(F.col("is_query"), own_block)
            .otherwise(other_block)
            .alias("query_block"),
            F.when(F.col("is_query"), other_block)
            .otherwise(own_block)
            .alias("data_block"),
        )
    )


def _search_block(
    block: pa.Table, sphere: _SphereProjection, least_radius: np.ndarray, k: int
) -> pa.Table:
    """Return the top ``k`` data rows for each query within a block."""
    is_query = block["is_query"].to_numpy()
    queries = block.filter(is_query).sort_by("cell")
    data = block.filter(~is_query).sort_by("vec_id")
    query_matrix, data_matrix = (
        sphere.matrix(side["vector"].combine_chunks()) for side in (queries, data)
    )
    if np.linalg.norm(query_matrix, axis=1).max(initial=0) * sphere.radius < 2**52:
        query_matrix = query_matrix.astype(float)
        data_matrix = data_matrix.astype(float)
    cells, radii, data_ids = (
        data[name].to_numpy() for name in ("cell", "radius", "vec_id")
    )
    matches = [np.zeros((3, 0), np.int64)]
    for start in range(0, len(queries), _QUERY_TILE):
        tile = slice(start, start + _QUERY_TILE)
        query_ids = queries["vec_id"][tile].to_numpy()
        min_radii = least_radius[np.unique(queries["cell"][tile])].min(axis=0)
        candidates = np.flatnonzero(radii >= min_radii[cells])
        scores = (query_matrix[tile] @ data_matrix[candidates].T).astype(np.int64)
        scores[query_ids[:, None] == data_ids[candidates]] = _NO_SCORE
        for _ in range(min(k, len(candidates))):
            best_idx = np.arange(len(scores)), scores.argmax(axis=1)
            matches.append(
                np.stack(
                    [query_ids, data_ids[candidates[best_idx[1]]], scores[best_idx]]
                )
            )
            scores[best_idx] = _NO_SCORE
    columns = np.hstack(matches)
    return pa.table(list(columns), ["query_id", "vec_id", "score"]).filter(
        columns[2] != _NO_SCORE
    )
