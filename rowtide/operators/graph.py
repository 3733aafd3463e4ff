"""Graph algorithms that converge in a logarithmic number of iterations, even on long paths."""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.skew import salted_join
from rowtide.storage import checkpoint, passes

# Pickle the mapInArrow function by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_chains(links: DataFrame) -> DataFrame:
    """Follow each ``node``'s ``successor`` to the end of its chain. Chains must be acyclic.

    Replaces ``final`` with the ``final`` of the chain's last node and adds ``hops``, the number of
    nodes on the path. Uses pointer jumping, so each iteration doubles the distance covered.
    """
    with passes(links.sparkSession, "chains") as materialize:
        return checkpoint(_run_pointer_jumping(links, materialize))


def _run_pointer_jumping(
    links: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    links = materialize(links.withColumn("hops", F.lit(1).cast("bigint")))
    has_successor = F.col("successor").isNotNull()
    while not links.filter(has_successor).isEmpty():
        successors = links.select(
            F.col("node").alias("successor"),
            F.struct("successor", "final", "hops").alias("ahead"),
        )
        unresolved = links.filter(has_successor)
        joined = salted_join(
            unresolved, successors, ["successor"], "inner", spread_by="node"
        )
        updated = joined.withColumns(
            {
                "successor": F.col("ahead.successor"),
                "final": F.col("ahead.final"),
                "hops": F.col("hops") + F.col("ahead.hops"),
            }
        )
        links = materialize(
            links.filter(~has_successor).unionByName(updated.drop("ahead"))
        )
    return links.drop("successor")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given undirected edges of string ids ``a``-``b``.

    Randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020): every node merges into the locally reachable node with the lowest random rank, which
    shrinks the graph by a constant factor per iteration. Once no edges remain, labels are
    propagated back through the merges in reverse order.
    """
    with passes(edges.sparkSession, "components") as materialize:
        return checkpoint(_contract_and_unwind(edges, materialize))


def _contract_and_unwind(
    edges: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    merges: list[DataFrame] = []
    edges = materialize(edges.select("a", "b"))
    while not merges or not edges.isEmpty():
        rank_cols = {
            f"rank_{endpoint}": F.xxhash64(F.lit(len(merges)), endpoint)
            for endpoint in ("a", "b")
        }
        ranked = edges.withColumns(rank_cols)
        local_roots = ranked.mapInArrow(
            _find_local_roots, "node string, root string, rank bigint"
        )
        root = F.min(F.struct("rank", "root"))["root"].alias("component")
        merges.append(materialize(local_roots.groupBy("node").agg(root)))
        contracted = _relabel(
            _relabel(edges, "a", merges[-1], edges), "b", merges[-1], edges
        )
        edges = materialize(
            contracted.filter(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )
    labels = merges.pop()
    for merge in reversed(merges):
        labels = materialize(_relabel(merge, "component", labels, merge))
    return labels


def _relabel(
    pairs: DataFrame, column: str, labels: DataFrame, like: DataFrame
) -> DataFrame:
    """Replace the nodes in ``column`` of a two-column DataFrame with their labels, if any."""
    (other_column,) = set(pairs.columns) - {column}
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    joined = salted_join(
        pairs, lookup, [column], "left", spread_by=other_column, like=like
    )
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node reachable within its edge batch, using union-find."""
    for edges in batches:
        encoded = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
        codes = encoded.indices.to_numpy()
        ranks = np.empty(len(encoded.dictionary), np.int64)
        ranks[codes] = np.concatenate([edges["rank_a"], edges["rank_b"]])
        rank_order = np.argsort(ranks)
        nodes = encoded.dictionary.take(rank_order)
        ranks = ranks[rank_order]
        endpoints = np.argsort(rank_order)[codes].reshape(2, -1)
        roots = np.arange(len(nodes))
        while (roots[endpoints[0]] != roots[endpoints[1]]).any():
            np.minimum.at(
                roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
        yield pa.record_batch(
            {"node": nodes, "root": nodes.take(roots), "rank": ranks[roots]}
        )
