"""The cuckoo filter of Fan, Andersen, Kaminsky and Mitzenmacher (CoNEXT 2014)."""

import random

import numpy as np

_BUCKET_SLOTS = 4
_MOST_KICKS = 500
_INITIAL_LOAD = 0.85


class CuckooFilter:
    """An approximate set of 64-bit hashes, stored as 16-bit tags, that supports deletion.

    It has no false negatives and a false positive rate of about 1 in 10,000.
    """

    def __init__(self, slots: np.ndarray):
        self.slots = slots.reshape(-1, _BUCKET_SLOTS)

    @classmethod
    def of(cls, hashes: np.ndarray) -> "CuckooFilter":
        num_buckets = 1 << int(len(hashes) / _BUCKET_SLOTS / _INITIAL_LOAD).bit_length()
        while not (
            cuckoo_filter := cls(np.zeros(num_buckets * _BUCKET_SLOTS, np.uint16))
        ).insert(hashes):
            num_buckets *= 2
        return cuckoo_filter

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        tags, primary, alternate = self._places(hashes)
        candidates = np.hstack([self.slots[primary], self.slots[alternate]])
        return (candidates == tags[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert new hashes. Return False if the filter overflowed and must be rebuilt."""
        rng = random.Random(0)
        for tag, primary, alternate in np.transpose(self._places(hashes)).tolist():
            bucket = alternate if self.slots[primary].all() else primary
            for _ in range(_MOST_KICKS):
                slots = self.slots[bucket]
                slot = rng.randrange(_BUCKET_SLOTS) if slots.all() else slots.argmin()
                tag, slots[slot] = int(slots[slot]), tag
                if not tag:
                    break
                bucket = self._other_bucket(bucket, tag)
            else:
                return False
        return True

    def delete(self, hashes: np.ndarray) -> None:
        """Delete hashes, which must already be in the filter."""
        for tag, primary, alternate in np.transpose(self._places(hashes)).tolist():
            slots = self.slots[primary if tag in self.slots[primary] else alternate]
            slots[slots.tolist().index(tag)] = 0

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each hash's tag and two candidate buckets. Tag 0 is reserved for empty slots."""
        tags = np.maximum(hashes >> 48, 1).astype(np.int64)
        primary = (hashes & (len(self.slots) - 1)).astype(np.int64)
        return tags, primary, self._other_bucket(primary, tags)

    def _other_bucket(self, bucket, tag):
        return (bucket ^ (tag * 0x5BD1E995 >> 8)) & (len(self.slots) - 1)
