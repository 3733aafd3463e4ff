"""Split text into overlapping segments so that identical windows get the same key in any text."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from rowtide.llm.kernels.arrays import run_offsets
from rowtide.llm.kernels.deep_shallow import sliding_word_view

_WINDOW_BATCH_SIZE = 2**18
_POSITION_MASK = np.uint64(2**24 - 1)


class Segment(NamedTuple):
    """A run of consecutive windows that share an anchor at byte offset ``lead`` in ``content``.

    Consecutive identical segments, which occur in periodic text, are merged. ``tail`` is the byte
    offset of the last repetition relative to ``start``.
    """

    key: int
    lead: int
    start: int
    tail: int
    content: bytes


@dataclass(frozen=True)
class Segmenter:
    """Text segmenter based on winnowing (Schleimer, Wilkerson and Aiken, 2003).

    A window's anchor is the position with the minimum hash among its first ``reach`` positions.
    The key hashes the ``window - reach + 1`` bytes starting at the anchor, which fit inside the
    window for any anchor position.
    """

    window: int

    @property
    def reach(self) -> int:
        return max(1, min(self.window // 2, self.window - 7))

    def segments(self, text: bytes) -> Iterator[Segment]:
        key_length = self.window - self.reach + 1
        pending = None
        for start, end, anchor in self._runs(text):
            content = text[start : end + self.window - 1]
            if pending and pending.content == content:
                pending = pending._replace(tail=start - pending.start)
                continue
            if pending:
                yield pending
            key = xxh3_64_intdigest(text[anchor : anchor + key_length]) >> 1
            pending = Segment(key, anchor - start, start, 0, content)
        if pending:
            yield pending

    def _runs(self, text: bytes) -> Iterator[list[int]]:
        """Yield the start, exclusive end and anchor of each run of windows sharing an anchor."""
        n_windows = len(text) - self.window + 1
        words = sliding_word_view(text + bytes(7), "<")
        for start in range(0, n_windows, _WINDOW_BATCH_SIZE):
            hashes = words[
                start : min(start + _WINDOW_BATCH_SIZE, n_windows) + self.reach - 1
            ]
            hashes = hashes * 0x9E3779B97F4A7C15 & ~_POSITION_MASK
            hashes |= np.arange(len(hashes), dtype=np.uint64)
            span = 1
            while step := min(span, self.reach - span):
                hashes = np.minimum(hashes[:-step], hashes[step:])
                span = span + step
            bounds = run_offsets(hashes)
            anchors = (hashes[bounds[:-1]] & _POSITION_MASK).astype(np.int64)
            yield from (
                np.stack([bounds[:-1], bounds[1:], anchors], axis=1) + start
            ).tolist()
