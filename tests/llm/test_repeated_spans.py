import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm import queries
from rowtide.llm.kernels.deep_shallow import blind_trie_sort, sort_suffixes
from rowtide.llm.repeated_spans import remove_repeated_spans
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, generate_text

repetitive_chunks = st.lists(
    st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"ab" * 20, b"xyz" * 15])
)


def brute_force(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [text[i : i + length] for i in range(len(text) - length + 1)] for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        mask = bytearray(len(text))
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                mask[start : start + length] = b"x" * length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_masked in zip(text, mask) if not is_masked
        )


@given(st.lists(repetitive_chunks.map(b"".join), min_size=1, max_size=12))
def test_blind_trie_sort_returns_ranks_and_common_prefix_lengths(strings):
    ranks, lcp_lengths = blind_trie_sort(strings)
    sorted_strings = [b"", *sorted(strings)]
    assert sorted(ranks) == list(range(len(strings)))
    for string, rank, lcp in zip(strings, ranks, lcp_lengths):
        assert string == sorted_strings[rank + 1]
        assert lcp == len(os.path.commonprefix([string, sorted_strings[rank]]))


@settings(deadline=None)
@given(repetitive_chunks.map(b"".join), st.sampled_from([1, 9, 40]), st.integers(1, 3))
def test_deep_shallow_sort_builds_suffix_array(data, min_length, n_buckets):
    starts = np.arange(max(0, len(data) - min_length + 1))
    suffix_array, lcp_lengths = sort_suffixes(
        data, starts, np.full_like(starts, len(data)), starts % n_buckets
    )
    assert suffix_array.tolist() == sorted(
        starts.tolist(), key=lambda i: (i % n_buckets, data[i:])
    )
    for prev_start, start, lcp in zip(suffix_array, suffix_array[1:], lcp_lengths[1:]):
        true_lcp = len(os.path.commonprefix([data[prev_start:], data[start:]]))
        is_deep = (
            true_lcp >= min(min_length, 32) // 8 * 8
            and (start - prev_start) % n_buckets == 0
        )
        assert lcp == true_lcp * is_deep


def test_remove_repeated_spans_matches_brute_force(spark, rows):
    assert_rows_equal(
        remove_repeated_spans(documents(spark, rows)), brute_force(rows, 400)
    )


def test_matches_respect_min_length_and_document_boundaries(spark):
    long, short, split = (
        generate_text(seed, 200).encode("ascii", "ignore").decode() for seed in range(3)
    )
    rows = [
        (1, f"<{long[:400]}>"),
        (2, long[:400]),
        (3, f"<{short[:399]}>"),
        (4, short[:399]),
    ]
    rows += [
        (5, split[:600]),
        (6, split[:300]),
        (7, split[300:600]),
        (8, "q" * 400),
        (9, "r" * 401),
    ]
    removed_spans = dict(
        remove_repeated_spans(documents(spark, rows))["doc_id", "removed"].collect()
    )
    expected = {1: [(1, 401)], 2: [(0, 400)], 9: [(0, 401)]}
    assert {
        doc_id: spans for doc_id, spans in removed_spans.items() if spans
    } == expected


@pytest.mark.parametrize("length", [5, 41])
def test_skewed_keys_are_split_without_losing_matches(spark, tiny_pieces, length):
    rng = random.Random(length)

    def generate_noise() -> str:
        return "".join(
            rng.choices("abcdefgh" if length < 9 else "ab", k=rng.randint(0, 30))
        )

    shared_spans = [
        "a passage shared by many texts, ",
        "abc" * 11,
        "abc" * 40,
        "a" * 33,
    ]
    rows = [
        (doc_id, generate_noise() + rng.choice(shared_spans) + generate_noise())
        for doc_id in range(300)
    ]
    result_df = remove_repeated_spans(documents(spark, rows), length, bucket_segments=3)
    assert_rows_equal(result_df, brute_force(rows, length))


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = queries.read(spark, data_dir)["doc_id", "text"].collect()
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force(rows, 400)
    ]
    assert_rows_equal(queries.suffix_array_dedup(spark, data_dir), expected)
