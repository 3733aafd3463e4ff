"""Read-only lookup table from 64-bit hashes to integer rows, in sorted, memory-mapped shards."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles

from rowtide.llm.kernels.array_files import read_arrays, write_arrays
from rowtide.llm.kernels.arrays import (
    iter_cache_blocks,
    hash_rows,
    downcast_integers,
    argsort_by_shard,
    iter_runs,
)

# Cap the number of open shards, since the OS limits memory mappings per process.
_MAPPED_SHARDS = 8192
_FENCE_BITS = 6


@dataclass(frozen=True)
class HashArrays:
    """Sharded hash-to-row lookup table with dictionary-encoded rows in each shard.

    Every 64th hash is also stored in a sparse index of fence pointers, so a search touches only
    one or two pages. If ``in_place`` is set, lookups read the shards directly from ``uri``.
    Otherwise they use the executor's local copy of the directory, which must have been distributed
    with ``SparkContext.addFile``.
    """

    uri: str
    columns: int
    in_place: bool

    def write(self, shard: int, hashes: np.ndarray, rows: np.ndarray) -> None:
        """Write a shard from hashes in ascending order and their rows in columnar layout."""
        encoded = pa.array(hash_rows(rows, len(hashes))).dictionary_encode()
        codes = encoded.indices.to_numpy()
        distinct_indices = np.zeros(len(encoded.dictionary), np.int64)
        distinct_indices[codes] = np.arange(len(codes))
        arrays = {
            "hashes": hashes,
            "fences": hashes[:: 1 << _FENCE_BITS][1:],
            "codes": downcast_integers(codes),
            "rows": downcast_integers(rows.T[distinct_indices]),
        }
        write_arrays(f"{self.uri}/{shard}.arrow", arrays)

    def nearest(
        self, shards: np.ndarray, hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Match each hash to the stored hash in its shard with the longest common bit prefix.

        Yields batches of a few thousand results: the input indices, the XOR of each hash with its
        match, and the matched rows in columnar layout. Lookups in an empty shard produce zeros.
        """
        # Sort the queries so that each shard is read once, sequentially.
        order = argsort_by_shard(shards, hashes)
        for block in iter_cache_blocks(len(order)):
            indices = order[block]
            queries = hashes.take(indices)
            xor_distances = np.zeros_like(queries)
            rows = np.zeros((self.columns, len(queries)), np.uint64)
            for shard, run in iter_runs(shards.take(indices)):
                if len((arrays := self._open(shard))["hashes"]):
                    positions, xor_distances[run] = _search(arrays, queries[run])
                    codes = arrays["codes"].take(positions, mode="clip")
                    rows[:, run] = (
                        arrays["rows"].reshape(-1, self.columns).take(codes, axis=0).T
                    )
            yield indices, xor_distances, rows

    def get(self, shards: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return the row for each hash in columnar layout, with zeros for missing hashes."""
        rows = np.empty((self.columns, len(hashes)), np.uint64)
        for indices, xor_distances, nearest_rows in self.nearest(shards, hashes):
            for column, values in zip(rows, nearest_rows * (xor_distances == 0)):
                column[indices] = values
        return rows

    @cached_property
    def _open(self):
        shard_dir = (
            self.uri if self.in_place else SparkFiles.get(self.uri.rpartition("/")[2])
        )
        return lru_cache(_MAPPED_SHARDS)(
            lambda shard: read_arrays(f"{shard_dir}/{shard}.arrow")
        )


def _search(
    arrays: Mapping[str, np.ndarray], queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and XOR distance of the nearest stored hash for each query.

    The caller must clip the positions to the shard bounds. The binary search between fence
    pointers is vectorized across all queries so that their memory reads overlap.
    """
    stored = arrays["hashes"]
    lower = arrays["fences"].searchsorted(queries, side="right") << _FENCE_BITS
    for bit in reversed(range(_FENCE_BITS)):
        lower += (stored.take(lower + (1 << bit), mode="clip") <= queries) * (1 << bit)
    lower_xor, upper_xor = (
        stored.take(pos, mode="clip") ^ queries for pos in (lower, lower + 1)
    )
    return lower + (upper_xor < lower_xor), np.minimum(lower_xor, upper_xor)
