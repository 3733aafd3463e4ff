"""Index arithmetic on flat arrays."""

from collections.abc import Iterator, Sequence

import numpy as np

# Number of 64-bit values per block, small enough to stay in the CPU cache between passes.
_CACHE_BLOCK_SIZE = 2**14


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of concatenated items, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum non-negative integer ``values`` between each pair of consecutive offsets."""
    return np.diff(lengths_to_offsets(values).take(offsets)).view(np.uint64)


def iter_groups(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(label, indices)`` for each distinct label."""
    order = np.argsort(labels)
    return ((label, order[run]) for label, run in iter_runs(labels[order]))


def iter_runs(labels: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield ``(label, slice)`` for each run of equal labels."""
    offsets = run_offsets(labels).tolist()
    return zip(labels[offsets[:-1]].tolist(), map(slice, offsets, offsets[1:]))


def iter_cache_blocks(size: int) -> Iterator[slice]:
    """Yield array slices small enough to stay in the CPU cache across multiple passes."""
    return (
        slice(start, start + _CACHE_BLOCK_SIZE)
        for start in range(0, size, _CACHE_BLOCK_SIZE)
    )


def hash_rows(columns: Sequence[np.ndarray], num_rows: int) -> np.ndarray:
    """Compute a 64-bit hash for each row of unsigned integers, using the SplitMix64 constants."""
    hashes = np.zeros(num_rows, np.uint64)
    for block in iter_cache_blocks(num_rows):
        state = hashes[block]
        for column in columns:
            state += column[block]
            state += 0x9E3779B97F4A7C15
            state *= 0xBF58476D1CE4E5B9
            state ^= state >> 27
        state *= 0x94D049BB133111EB
        state ^= state >> 31
    return hashes


def approximate_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort 64-bit keys by their high bits only.

    The low bits of each key are replaced with its index. Sorting these packed keys is several
    times faster than ``argsort``.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys & ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    return packed.view(np.int64)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of 64-bit keys. Fast if high bits mostly determine the order."""
    order = approximate_argsort(keys)
    keys = keys.take(order)
    is_sorted = (keys[:-1] <= keys[1:]).all()
    return order if is_sorted else order.take(np.argsort(keys, kind="stable"))


def argsort_by_shard(shard_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices that sort by shard, then by the high bits of the hash."""
    shard_bits = max(1, int(shard_ids.max(initial=0)).bit_length())
    return approximate_argsort(shard_ids << (64 - shard_bits) | hashes >> shard_bits)


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Map the low 32 bits of each hash to a shard, using multiply-shift to avoid a division."""
    return (hashes & 0xFFFFFFFF) * num_shards >> 32


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that can hold them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)
