"""The wavelet matrix of Claude, Navarro and Ordóñez (Information Systems, 2015)."""

from functools import cached_property

import numpy as np

from rowtide.llm.kernels.arrays import lengths_to_offsets

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)


class BitPlane:
    """Bit vector that supports rank and select using one cumulative popcount per 512-bit block."""

    def __init__(self, words: np.ndarray, length: int):
        self.words, self.length = words, length
        self.zeros = length - int(np.bitwise_count(words).sum())

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        words = np.zeros((len(bits) // _BLOCK_BITS + 1) * _BLOCK_WORDS, "<u8")
        packed = np.packbits(bits, bitorder="little")
        words.view(np.uint8)[: len(packed)] = packed
        return cls(words, len(bits))

    @cached_property
    def _ones_before_block(self) -> np.ndarray:
        return lengths_to_offsets(
            np.bitwise_count(self.words).reshape(-1, _BLOCK_WORDS).sum(axis=1)
        )

    def bits(self) -> np.ndarray:
        packed = self.words.view(np.uint8)
        return np.unpackbits(packed, count=self.length, bitorder="little").view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (self.words.view(np.uint8)[positions >> 3] >> (positions & 7)) & 1

    def rank(self, bit: int | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        block, bit_offset = np.divmod(positions, _BLOCK_BITS)
        masks = _LOW_BIT_MASKS[
            np.clip(bit_offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64)
        ]
        counts = np.bitwise_count(self.words.reshape(-1, _BLOCK_WORDS)[block] & masks)
        ones = self._ones_before_block[block] + counts.sum(axis=1, dtype=np.int64)
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` at each zero-based rank."""
        ones = self._ones_before_block
        block_ranks = ones if bit else np.arange(len(ones)) * _BLOCK_BITS - ones
        positions = (
            np.searchsorted(block_ranks, ranks, side="right") - 1
        ) * _BLOCK_BITS
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    def descend(self, bit: int | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions to the next plane, among the symbols that have ``bit`` in this plane."""
        return self.rank(bit, positions) + bit * self.zeros


class WaveletMatrix:
    """Integer sequence stored as one plane per bit, most significant bit first.

    Each plane stably partitions the symbols by their bit in the previous plane, zeros first. This
    groups equal symbols together, so the planes compress well.
    """

    def __init__(self, planes: list[BitPlane]):
        self.planes = planes
        self.length = planes[0].length

    @classmethod
    def of(cls, symbols: np.ndarray) -> "WaveletMatrix":
        planes = []
        for shift in reversed(range(int(symbols.max(initial=1)).bit_length())):
            symbols = symbols.astype(np.min_scalar_type(1 << shift), copy=False)
            bits = (symbols & (1 << shift)) != 0
            planes.append(BitPlane.of(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        return cls(planes)

    @classmethod
    def from_words(cls, words: np.ndarray, length: int) -> "WaveletMatrix":
        rows = words.reshape(-1, (length // _BLOCK_BITS + 1) * _BLOCK_WORDS)
        return cls([BitPlane(row, length) for row in rows])

    def words(self) -> np.ndarray:
        return np.concatenate([plane.words for plane in self.planes])

    def symbols(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's partitioning, last plane first."""
        symbols = np.zeros(self.length, np.uint8)
        for shift, plane in enumerate(reversed(self.planes)):
            partitioned = symbols.astype(np.min_scalar_type(1 << shift), copy=False)
            symbols = np.empty_like(partitioned)
            bits = plane.bits()
            symbols[np.flatnonzero(~bits)] = partitioned[: plane.zeros]
            symbols[np.flatnonzero(bits)] = partitioned[plane.zeros :] | (1 << shift)
        return symbols.astype("<u4")

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbols at the given positions."""
        symbols = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            symbols = symbols << 1 | bits
            positions = plane.descend(bits, positions)
        return symbols

    def count(self, symbol: int) -> int:
        return len(self._last_places(symbol))

    def occurrences(self, symbol: int) -> np.ndarray:
        """Return the positions of ``symbol`` in ascending order."""
        positions = np.array(self._last_places(symbol), np.int64)
        for shift, plane in enumerate(reversed(self.planes)):
            bit = symbol >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _last_places(self, symbol: int) -> range:
        """Return the index range that ``symbol`` occupies after partitioning by the last plane."""
        if symbol >> len(self.planes):
            return range(0)
        bounds = np.array([0, self.length])
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            bounds = plane.descend(symbol >> shift & 1, bounds)
        return range(*bounds)
