"""Utilities for chunking Arrow text batches and converting them to byte buffers and words."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowtide.llm.kernels.arrays import run_offsets

CHUNK_BYTES = 2**21


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``values`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Group whole texts into slices of about ``chunk_bytes`` to limit intermediate array sizes."""
    bounds = run_offsets(flatten_bytes(texts)[1][:-1] // chunk_bytes).tolist()
    return [slice(start, end) for start, end in zip(bounds, bounds[1:])]


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"], chunk_bytes):
            yield batch[row_slice]


def plain_values(column: pa.Array) -> list:
    """Convert a column to a list, much faster than ``to_pylist`` for flat columns without nulls."""
    if column.null_count or pa.types.is_nested(column.type):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()


def iter_rows(
    batches: Iterable[pa.RecordBatch], chunk_rows: int = 256
) -> Iterator[tuple]:
    """Yield rows as Python tuples, converting ``chunk_rows`` rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), chunk_rows):
            yield from zip(*map(plain_values, batch.slice(start, chunk_rows).columns))


class Words(NamedTuple):
    """Dictionary-encoded words; text ``i`` has ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split non-null strings on ASCII whitespace. ``distinct`` may hold an unused empty string."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy()
    empty = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    return Words(
        encoded.dictionary,
        np.delete(codes, empty),
        offsets - empty.searchsorted(offsets),
    )
