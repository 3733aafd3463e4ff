import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.errors import ConfigurationError
from rowtide.llm import queries
from rowtide.llm.kernels.wavelet_matrix import WaveletMatrix
from rowtide.llm.token_store import TokenStore
from rowtide.llm.tokens import Encoding
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, id_sort_key, encode_token_ids


def word_encoding() -> Encoding:
    return Encoding.named("word_bpe_49k.json", end_id=1)


def build_expected_layout(rows) -> list[tuple]:
    layout, start = [], 0
    for doc_id, text in sorted(
        rows, key=lambda row: (id_sort_key(row[0]), (row[1] or "").encode())
    ):
        layout.append(
            (doc_id, start, np.array(encode_token_ids(text, word_encoding()), "<u4"))
        )
        start += len(layout[-1][2])
    return layout


@settings(deadline=None)
@given(
    st.sampled_from([0, 1, 63, 64, 511, 512, 513, 3000]),
    st.sampled_from([1, 2, 300, 2**17, 2**32]),
)
def test_wavelet_matrix_queries_match_source_array(length, alphabet_size):
    rng = np.random.default_rng(length)
    symbols = rng.choice(rng.integers(alphabet_size, size=20, dtype=np.uint32), length)
    matrix = WaveletMatrix.from_words(WaveletMatrix.of(symbols).words(), length)
    assert (
        matrix.symbols().tolist()
        == matrix.access(np.arange(length)).tolist()
        == symbols.tolist()
    )
    for symbol in {*symbols[:3].tolist(), 0, -1, alphabet_size}:
        expected = [
            position
            for position, value in enumerate(symbols.tolist())
            if value == symbol
        ]
        assert matrix.occurrences(symbol).tolist() == expected
        assert matrix.count(symbol) == len(expected)


def test_store_round_trips_and_supports_in_place_queries(spark, folder, rows):
    TokenStore.write(documents(spark, rows), word_encoding(), folder, shard_tokens=700)
    store = TokenStore(folder)
    expected = build_expected_layout(rows)
    assert_rows_equal(
        store.documents(),
        [(doc_id, start, ids.tobytes()) for doc_id, start, ids in expected],
    )

    token_stream = [token for _, _, ids in expected for token in ids.tolist()]
    comma_id = encode_token_ids(",", word_encoding())[0]
    query_tokens = [1, comma_id, 49_000, 10**6]
    assert_rows_equal(
        store.counts(query_tokens),
        [(token, token_stream.count(token)) for token in query_tokens if rows],
    )
    expected_occurrences = [
        (start + offset, doc_id, offset)
        for doc_id, start, ids in expected
        for offset in np.flatnonzero(ids == comma_id).tolist()
    ]
    assert_rows_equal(store.occurrences(comma_id), expected_occurrences)
    positions_df = spark.range(-97, len(token_stream) + 500, 97).toDF("position")
    assert_rows_equal(
        store.tokens_at(positions_df), list(enumerate(token_stream))[::97]
    )
    with pytest.raises(ConfigurationError, match="already holds"):
        TokenStore.write(documents(spark, rows), word_encoding(), folder)


def test_query_reports_each_document(spark, sample_dir, sample_rows):
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for doc_id, start, ids in build_expected_layout(sample_rows)
    ]
    assert_rows_equal(queries.wavelet_token_store(spark, sample_dir), expected)
