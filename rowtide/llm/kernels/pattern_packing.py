"""Build a sequence packing plan from a histogram of item lengths.

Implements non-negative least squares (NNLS) histogram packing (Krell et al., "Efficient sequence
packing without cross-contamination", 2021). The cost depends only on the sequence capacity, not on
the item counts.
"""

import math
from collections import Counter

import numpy as np

# Maps each packing pattern (item lengths in descending order) to its number of sequences.
Plan = Counter[tuple[int, ...]]

# Stop fitting once no pattern's residual exceeds this many items, since rounding error dominates.
_TOLERANCE = 0.25
# Rounding further down leaves more items unassigned, but their mix may pack more tightly.
_ROUNDING_SHIFTS = (0.5, 0, -1, -2, -4)


def plan_packing(histogram: np.ndarray) -> Plan:
    """Return a plan that packs exactly ``histogram[n]`` items of each length ``n >= 1``.

    The last index of the histogram is the sequence capacity.
    """
    patterns = full_patterns(histogram)
    selected, repeats = fit_pattern_counts(patterns, histogram)
    order = np.argsort(-repeats, kind="stable")
    fitted = [
        tuple(filter(None, lengths)) for lengths in patterns.T[selected[order]].tolist()
    ]

    def build_rounded_plan(shift: float) -> Plan:
        plan, remaining = Plan(), histogram.tolist()
        for lengths, count in zip(fitted, repeats[order].tolist()):
            available = min(
                remaining[length] // lengths.count(length) for length in lengths
            )
            plan[lengths] = max(0, min(math.floor(count + shift), available))
            for length in lengths:
                remaining[length] -= plan[lengths]
        return plan + best_fit_decreasing(remaining)

    return min(map(build_rounded_plan, _ROUNDING_SHIFTS), key=Counter.total)


def full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Enumerate the patterns of up to three observed lengths that exactly fill a sequence.

    Returns one zero-padded column per pattern.
    """
    capacity = len(histogram) - 1
    is_present = histogram > 0
    is_present[0] = True
    patterns = []
    for shortest in np.flatnonzero(is_present[: capacity // 3 + 1]):
        middle = np.arange(shortest, (capacity - shortest) // 2 + 1)
        middle = middle[is_present[middle] & is_present[capacity - shortest - middle]]
        patterns.append(
            [capacity - shortest - middle, middle, np.full_like(middle, shortest)]
        )
    return np.concatenate(patterns, axis=1)


class _GramInverse:
    """Symmetric matrix whose rank-one updates are buffered and applied in batches."""

    def __init__(self, size: int, batch_size: int = 64):
        self._folded = np.zeros((size, size))
        self._pending = 0
        self._vectors = np.zeros((batch_size, size))
        self._scales = np.zeros(batch_size)

    def times(self, vector: np.ndarray) -> np.ndarray:
        nonzero = np.flatnonzero(vector)
        vectors = self._vectors[: self._pending]
        scales = self._scales[: self._pending]
        return (
            vector[nonzero] @ self._folded[nonzero]
            + (vectors @ vector * scales) @ vectors
        )

    def add_outer(self, vector: np.ndarray, scale: float) -> None:
        self._vectors[self._pending], self._scales[self._pending] = vector, scale
        self._pending = (self._pending + 1) % len(self._scales)
        if not self._pending:
            self._folded += (self._vectors.T * self._scales) @ self._vectors


def fit_pattern_counts(
    patterns: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pattern indices and positive repeat counts that best fit the histogram.

    Uses the Lawson-Hanson active set method. It selects no more patterns than there are lengths,
    so rounding the counts leaves few items unassigned.
    """
    size = len(histogram)
    selected = np.zeros(size, int)
    repeats = np.zeros(size)
    is_active = np.zeros(size, bool)
    inverse = _GramInverse(size)
    for _ in range(20 * size if patterns.size else 0):
        active_patterns = patterns[:, selected] * is_active
        residual = histogram - np.bincount(
            active_patterns.ravel(), np.tile(repeats, 3), size
        )
        residual[0] = 0
        gains = residual.take(patterns).sum(axis=0)
        best = gains.argmax()
        column = np.bincount(patterns[:, best], minlength=size).astype(float)
        column[0] = 0
        gram_column = column.take(active_patterns).sum(axis=0)
        direction = inverse.times(gram_column) * is_active
        schur_complement = column @ column - gram_column @ direction
        if gains[best] <= _TOLERANCE or schur_complement < 1e-9:
            break
        slot = is_active.argmin()
        selected[slot], is_active[slot], direction[slot] = best, True, -1
        inverse.add_outer(direction, 1 / schur_complement)
        optimum = repeats - direction * gains[best] / schur_complement
        while (negative := np.flatnonzero(optimum < 0)).size:
            step_sizes = repeats[negative] / (repeats[negative] - optimum[negative])
            slot = negative[step_sizes.argmin()]
            repeats += step_sizes.min() * (optimum - repeats)
            pivot_column = (
                inverse.times((np.arange(size) == slot).astype(float)) * is_active
            )
            inverse.add_outer(pivot_column, -1 / pivot_column[slot])
            optimum -= pivot_column * optimum[slot] / pivot_column[slot]
            repeats[slot], optimum[slot], is_active[slot] = 0, 0, False
        repeats = optimum
    return selected[is_active], repeats[is_active]


def best_fit_decreasing(histogram: list[int]) -> Plan:
    """Run best-fit decreasing bin packing, processing sequences with the same pattern in bulk."""
    capacity = len(histogram) - 1
    by_free_space: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in histogram]
    for length in range(capacity, 0, -1):
        n_items = histogram[length]
        while n_items:
            free = next(
                (free for free in range(length, capacity) if by_free_space[free]),
                capacity,
            )
            pattern, n_sequences = (
                by_free_space[free].pop() if free < capacity else ((), n_items)
            )
            per_sequence = min(free // length, n_items)
            n_filled = min(n_sequences, n_items // per_sequence)
            if pattern and n_filled < n_sequences:
                by_free_space[free].append((pattern, n_sequences - n_filled))
            by_free_space[free - per_sequence * length].append(
                (pattern + (length,) * per_sequence, n_filled)
            )
            n_items -= per_sequence * n_filled
    plan = Plan()
    for groups in by_free_space:
        for pattern, n_sequences in groups:
            plan[pattern] += n_sequences
    return plan
