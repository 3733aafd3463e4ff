"""Deep-shallow suffix sorting, based on Manzini and Ferragina (Algorithmica, 2004)."""

import numpy as np

from rowtide.llm.kernels.arrays import expand_ranges, lengths_to_offsets, run_offsets

SHALLOW_DEPTH = 32
_WORD_BYTES = 8


def sliding_word_view(data: bytes, byte_order: str = ">") -> np.ndarray:
    """Return a view whose element ``i`` is the unsigned 64-bit integer at byte offset ``i``."""
    return np.ndarray(
        max(0, len(data) - _WORD_BYTES + 1), f"{byte_order}u8", data, strides=(1,)
    )


def sort_suffixes(
    data: bytes, starts: np.ndarray, ends: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings ``data[start:end]`` by bucket, then bytewise. ``starts`` must be ascending.

    Returns the sort order and the longest common prefix (LCP) length of each sorted string with
    its predecessor. The LCP is reported as 0 across buckets and when below the shallow depth.
    """
    depth = int((ends - starts).min(initial=SHALLOW_DEPTH)) // _WORD_BYTES * _WORD_BYTES
    order = np.argsort(buckets, kind="stable")
    offsets = run_offsets(buckets[order])
    group_starts, sizes = _multikey_quicksort(
        data, starts, order, offsets[:-1], np.diff(offsets), depth
    )

    positions = expand_ranges(group_starts, sizes)
    members = order[positions]
    group_offsets = lengths_to_offsets(sizes)
    is_induced = _find_induced_groups(members, group_offsets, starts, ends) & (
        depth > 0
    )
    rank, suffix_lcp = np.zeros((2, len(starts)), np.int64)
    trie_members = members[np.repeat(~is_induced, sizes)]
    spans = zip(starts[trie_members].tolist(), ends[trie_members].tolist())
    trie_ranks, trie_lcps = [], []
    for size in sizes[~is_induced].tolist():
        sorted_group = blind_trie_sort([data[slice(*next(spans))] for _ in range(size)])
        trie_ranks += sorted_group[0]
        trie_lcps += sorted_group[1]
    rank[trie_members], suffix_lcp[trie_members] = trie_ranks, trie_lcps

    anchors = np.zeros(len(starts), np.int64)
    anchors[trie_members] = trie_members
    anchors = np.maximum.accumulate(anchors)[members]
    positions = np.repeat(group_starts, sizes) + rank[anchors]
    lcps = np.zeros(len(starts), np.int64)
    order[positions], lcps[positions] = members, np.maximum(
        suffix_lcp[anchors] - (members - anchors), 0
    )
    return order, lcps


def _multikey_quicksort(
    data: bytes,
    starts: np.ndarray,
    order: np.ndarray,
    range_starts: np.ndarray,
    sizes: np.ndarray,
    max_depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort ranges of ``order`` in place by the first ``max_depth`` bytes, and return tied ranges.

    Each pass does a three-way partition of every unsorted range around a pivot word. Only the
    partition equal to the pivot advances to the next word.
    """
    words = sliding_word_view(data)
    rng = np.random.default_rng(0)
    ranges = np.stack([range_starts, sizes, np.zeros_like(sizes)])
    tied_ranges = []
    while True:
        ranges = ranges[:, ranges[1] > 1]
        tied_ranges.append(ranges[:2, ranges[2] == max_depth])
        range_starts, sizes, depths = ranges[:, ranges[2] < max_depth]
        if not len(sizes):
            return tuple(np.hstack(tied_ranges))
        positions = expand_ranges(range_starts, sizes)
        range_ids = np.repeat(np.arange(len(sizes)), sizes)
        members = order[positions]
        keys = words[starts[members] + depths[range_ids]].astype(np.uint64)
        pivots = keys[lengths_to_offsets(sizes)[:-1] + rng.integers(sizes)][range_ids]
        partition_ids = 3 * range_ids + (keys >= pivots) + (keys > pivots)
        order[positions] = members[np.argsort(partition_ids, kind="stable")]
        sizes = np.bincount(partition_ids, minlength=3 * len(sizes))
        range_starts = positions.take(lengths_to_offsets(sizes)[:-1], mode="clip")
        ranges = np.stack(
            [range_starts, sizes, (depths[:, None] + [0, _WORD_BYTES, 0]).ravel()]
        )


def _find_induced_groups(
    members: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of the tied groups whose order can be induced from another group.

    Such a group consists of exactly the other group's suffixes with the first byte removed.
    """
    sizes = np.diff(offsets)
    group_ids = np.full(len(starts), -1)
    group_ids[members] = np.repeat(np.arange(len(sizes)), sizes)
    is_successor = (starts[members - 1] == starts[members] - 1) & (
        ends[members - 1] == ends[members]
    )
    prev_group_ids = np.where(is_successor, group_ids[members - 1], -1)
    min_id, max_id = (
        ufunc.reduceat(prev_group_ids, offsets[:-1])
        for ufunc in (np.minimum, np.maximum)
    )
    return (min_id == max_id) & (min_id >= 0) & (sizes[min_id] == sizes)


def blind_trie_sort(strings: list[bytes]) -> tuple[list[int], list[int]]:
    """Return each string's rank and its LCP length with its predecessor in sorted order.

    An internal node stores the offset at which its strings first differ, with children keyed by
    the byte at that offset; a leaf lists equal strings. An insertion descends using only those
    bytes and compares against a single leaf, so long common prefixes are read once per string.
    """
    root = {b"": [0]}
    for index in range(1, len(strings)):
        string, node = strings[index], root[b""]
        while type(node) is tuple:
            offset, children = node
            node = children.get(string[offset : offset + 1]) or next(
                iter(children.values())
            )
        if string == (leaf_string := strings[node[0]]):
            node.append(index)
            continue
        split_offset, siblings, label = (
            _common_prefix_length(string, leaf_string),
            root,
            b"",
        )
        while type(node := siblings[label]) is tuple and node[0] < split_offset:
            siblings, label = node[1], string[node[0] : node[0] + 1]
        if type(node) is list or node[0] > split_offset:
            node = siblings[label] = (
                split_offset,
                {leaf_string[split_offset : split_offset + 1]: node},
            )
        node[1][string[split_offset : split_offset + 1]] = [index]

    ranks = [0] * len(strings)
    lcps = [0] * len(strings)
    stack, rank = [(root[b""], 0)], 0
    while stack:
        node, lcp = stack.pop()
        if type(node) is tuple:
            *other_labels, first_label = sorted(node[1], reverse=True)
            stack += [(node[1][label], node[0]) for label in other_labels]
            stack.append((node[1][first_label], lcp))
            continue
        for index in node:
            ranks[index], lcps[index] = rank, lcp
            rank, lcp = rank + 1, len(strings[index])
    return ranks, lcps


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    difference = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (difference.bit_length() + 7) // 8
