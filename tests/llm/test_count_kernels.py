"""Test the language model's array kernels against dictionary and built-in sort references."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm.kernels import count_rows
from rowtide.llm.kernels.arrays import (
    stable_argsort,
    hash_rows,
    argsort_by_shard,
    assign_shards,
)
from rowtide.llm.kernels.count_rows import merge_blocks, to_blocks
from rowtide.llm.kernels.hash_arrays import HashArrays

# Keys near zero or the uint64 maximum differ only in the low bits an approximate sort ignores.
KEYS = st.integers(0, 2**64 - 1) | st.integers(0, 9) | st.integers(2**64 - 9, 2**64 - 1)


@given(st.lists(KEYS))
def test_stable_argsort_matches_builtin_sort(keys):
    expected = sorted(range(len(keys)), key=keys.__getitem__)
    assert stable_argsort(np.array(keys, np.uint64)).tolist() == expected


@given(st.lists(st.tuples(st.integers(0, 2**31 - 1), KEYS)))
def test_argsort_by_shard_keeps_shards_contiguous(rows):
    shards, hashes = np.array(rows, np.uint64).reshape(-1, 2).T
    order = argsort_by_shard(shards, hashes)
    assert sorted(order.tolist()) == list(range(len(rows)))
    assert shards[order].tolist() == sorted(shards.tolist())


def test_small_integer_rows_get_distinct_hashes_and_balanced_shards():
    rows = np.indices((100, 100, 100), np.uint32).reshape(3, -1)
    hashes = hash_rows(rows, rows.shape[1])
    assert np.diff(np.sort(hashes)).all()
    assert np.bincount(assign_shards(hashes, 50).astype(int)) == pytest.approx(
        20_000, rel=0.05
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.tuples(KEYS, st.integers(0, 2), st.integers(1, 2**40))), max_size=4
    )
)
def test_merge_blocks_sums_counts_by_key(chunks):
    expected, batches = Counter(), []
    for chunk in chunks:
        for *key, count in chunk:
            expected[*key] += count
        rows = np.array(chunk, np.uint64).reshape(-1, 3).T
        batches.append(to_blocks(rows, 2, rows[0] % 3))
    merged = merge_blocks(batches, columns=3, key_columns=2)
    assert sorted(merged.T.tolist()) == sorted(
        [*key, count] for key, count in expected.items()
    )


@pytest.mark.parametrize("kind", [np.uint8, np.uint16, np.uint32])
def test_merge_blocks_widens_dtype_to_avoid_overflow(kind, monkeypatch):
    monkeypatch.setattr(count_rows, "_UNMERGED_ROWS", 2)
    max_count = int(np.iinfo(kind).max)
    one_row, two_rows = (
        np.array([[7] * size, [max_count] * size], kind) for size in (1, 2)
    )
    blocks = [
        to_blocks(rows, 1, np.zeros(rows.shape[1], np.uint64))
        for rows in [one_row] * 5 + [two_rows]
    ]
    assert merge_blocks(blocks, columns=2, key_columns=1).tolist() == [
        [7],
        [7 * max_count],
    ]


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 128, 20_000])
def test_lookup_returns_stored_rows_and_zeros_for_missing_hashes(tmp_path, size):
    random_hashes = np.random.default_rng(size).integers(0, 2**64, size, np.uint64)
    arrays, expected = HashArrays(tmp_path.as_uri(), columns=2, in_place=True), {}
    for shard, hashes in enumerate(
        [np.sort(random_hashes), np.array([0, 2**64 - 1], np.uint64)]
    ):
        rows = np.stack([hashes % 5 + 1, hashes])
        arrays.write(shard, hashes, rows)
        expected |= {
            (shard, key): row for key, row in zip(hashes.tolist(), rows.T.tolist())
        }
    probe_hashes = [
        (key + delta) % 2**64 for _, key in expected for delta in (-1, 0, 1)
    ]
    probes = [(shard, key) for key in probe_hashes for shard in (0, 1)]
    actual = arrays.get(*np.array(probes, np.uint64).T)
    assert actual.T.tolist() == [expected.get(probe, [0, 0]) for probe in probes]
