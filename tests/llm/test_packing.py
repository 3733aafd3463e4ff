import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm import queries
from rowtide.llm.kernels import pattern_packing
from rowtide.llm.packing import (
    assemble_sequences,
    pack_documents,
    assign_pieces_to_sequences,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, encode_token_ids

histograms = st.lists(
    st.sampled_from([0, 0, 1, 2, 7, 1000, 10**12]), min_size=1, max_size=24
).map(lambda counts: np.array([0, *counts]))


def split_into_chunks(rows, capacity):
    for doc_id, text in rows:
        ids = np.array(encode_token_ids(text, queries.training_encoding()), "<u4")
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(0, end - capacity)
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def sequence_lengths(packed_df, capacity) -> list[int]:
    """Return each sequence's length, asserting that it is contiguous and within capacity."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        packed_df["sequence_id", "offset", "length"].collect()
    ):
        assert offset == lengths[sequence_id] and offset + length <= capacity
        lengths[sequence_id] += length
    return list(lengths.values())


@settings(deadline=None)
@given(histograms)
def test_packing_plan_covers_histogram_exactly(histogram):
    packed_counts = Counter()
    for pattern, repeats in pattern_packing.plan_packing(histogram).items():
        assert repeats > 0 and 0 < sum(pattern) < len(histogram)
        for length in pattern:
            packed_counts[length] += repeats
    assert packed_counts == Counter(dict(enumerate(histogram.tolist())))


@pytest.mark.parametrize("seed", range(5))
def test_pattern_counts_satisfy_least_squares_optimality_conditions(seed):
    histogram = np.append(0, np.random.default_rng(seed).integers(0, 10**6, 96))
    patterns = pattern_packing.full_patterns(histogram)
    selected, repeats = pattern_packing.fit_pattern_counts(patterns, histogram)
    matrix = np.array(
        [np.bincount(pattern, minlength=97)[1:] for pattern in patterns.T]
    )
    gradient = matrix @ (histogram[1:] - repeats @ matrix[selected])
    assert (
        repeats.min() >= 0
        and gradient.max() <= 0.25
        and abs(gradient[selected]).max() < 1e-3
    )


def test_pattern_packing_uses_fewer_sequences_than_best_fit_decreasing():
    histogram = np.bincount([51, 27, 26, 23, 23] * 600, minlength=101)
    assert pattern_packing.best_fit_decreasing(histogram.tolist()).total() == 1100
    assert pattern_packing.plan_packing(histogram).total() < 1000


def test_documents_are_chunked_packed_and_assembled(spark, rows):
    packed_df = pack_documents(
        documents(spark, rows), queries.training_encoding(), capacity=64
    )
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), split_into_chunks(rows, 64)
    )
    sequence_lengths(packed_df, 64)
    expected = defaultdict(bytes)
    for sequence_id, _, ids in sorted(
        packed_df["sequence_id", "offset", "ids"].collect()
    ):
        expected[sequence_id] += ids
    assert_rows_equal(
        assemble_sequences(packed_df)["sequence_id", "ids"], expected.items()
    )


def test_packing_handles_skewed_chunk_lengths(spark, tiny_pieces):
    chunks_df = spark.range(3000).selectExpr(
        "id AS rank", "if(id < 2000, 3, 4) AS length"
    )
    assert (
        sequence_lengths(assign_pieces_to_sequences(chunks_df, 10), 10) == [10] * 1000
    )
    with pytest.raises(ValueError, match="1000 pieces"):
        assign_pieces_to_sequences(chunks_df, 3)


def test_query_packs_within_one_percent_of_lower_bound(spark, sample_dir, sample_rows):
    packed_df = queries.pattern_packing(spark, sample_dir)
    expected = [
        (*chunk, zlib.crc32(ids))
        for *chunk, ids in split_into_chunks(sample_rows, 1024)
    ]
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    assert np.mean(sequence_lengths(packed_df, 1024)) > 0.99 * 1024
