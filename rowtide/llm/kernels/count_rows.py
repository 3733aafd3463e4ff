"""Serialise and aggregate rows of unsigned integers (keys, then counts) across a shuffle.

Rows use a columnar layout and are shuffled as one compressed block per task, chunk and shard.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard

from rowtide.llm.kernels.arrays import (
    stable_argsort,
    hash_rows,
    downcast_integers,
    argsort_by_shard,
    run_offsets,
    run_sums,
    iter_runs,
)
from rowtide.llm.kernels.texts import iter_rows

BLOCKS = "shard int, block binary"
_UNMERGED_ROWS = 1_000_000


def to_blocks(rows: np.ndarray, key_columns: int, shards: np.ndarray) -> pa.RecordBatch:
    """Encode one compressed block per shard, pre-aggregating counts for nearly all duplicate keys.

    Values are split into byte planes before compression, so small numbers compress well.
    """
    order = argsort_by_shard(shards, hash_rows(rows[:key_columns], len(shards)))
    rows, first_indices = _sum_adjacent_rows(rows, key_columns, order)
    rows = downcast_integers(rows)
    compressor = zstandard.ZstdCompressor(level=1)
    shard_ids, blocks = [], []
    for shard, run in iter_runs(shards.take(first_indices)):
        shard_rows = rows[:, run]
        stream = compressor.compressobj(shard_rows.nbytes)
        block = [bytes([rows.itemsize])]
        for shift in range(0, 8 * rows.itemsize, 8):
            block.append(
                stream.compress((shard_rows >> shift).astype(np.uint8).tobytes())
            )
            block.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        shard_ids.append(shard)
        blocks.append(b"".join([*block, stream.flush()]))
    return pa.record_batch(
        {"shard": pa.array(shard_ids, "int32"), "block": pa.array(blocks, "binary")}
    )


def read_blocks(
    batches: Iterable[pa.RecordBatch], columns: int
) -> Iterator[np.ndarray]:
    """Decode blocks and yield their rows in chunks of bounded size."""
    decompressor = zstandard.ZstdDecompressor()
    parts = []
    num_buffered = 0
    for _, block in iter_rows(batches):
        planes = np.frombuffer(decompressor.decompress(block[1:]), np.uint8).reshape(
            block[0], -1
        )
        values = planes[-1].astype(f"u{block[0]}")
        for plane in planes[-2::-1]:
            values <<= 8
            values |= plane
        parts.append(values.reshape(columns, -1))
        if (num_buffered := num_buffered + parts[-1].shape[1]) > _UNMERGED_ROWS:
            yield np.hstack(parts)
            parts, num_buffered = [], 0
    if parts:
        yield np.hstack(parts)


def merge_blocks(
    batches: Iterable[pa.RecordBatch], columns: int, key_columns: int
) -> np.ndarray:
    """Aggregate a shard's blocks into one row per key. Memory use scales with key cardinality."""
    merged = np.zeros((columns, 0), np.uint8)
    for chunk in read_blocks(batches, columns):
        rows = np.hstack([merged, chunk])
        order = stable_argsort(hash_rows(rows[:key_columns], rows.shape[1]))
        merged, _ = _sum_adjacent_rows(rows, key_columns, order)
    return merged


def _sum_adjacent_rows(
    rows: np.ndarray, key_columns: int, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts over each run of equal keys in ``order``.

    Returns one row per run and the original index of each run's first row. The result's dtype is
    widened as needed to prevent overflow.
    """
    max_sum = rows[key_columns:].sum(axis=1, dtype=np.uint64).max()
    rows = rows.take(order, axis=1)
    offsets = run_offsets(*rows[:key_columns])
    merged = rows.take(offsets[:-1], axis=1)
    merged = merged.astype(
        np.promote_types(rows.dtype, np.min_scalar_type(max_sum)), copy=False
    )
    for column in range(key_columns, len(rows)):
        merged[column] = run_sums(rows[column], offsets)
    return merged, order.take(offsets[:-1])
