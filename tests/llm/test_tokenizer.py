import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.errors import ConfigurationError
from rowtide.llm.tokens import Encoding
from tests.llm.corpus import encode_token_ids, make_edge_case_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'!|aZs09éßİΣ日😀́\u0085  ᠎   　\x00\x1f\x7f",
    *["  ", " the", "'ll", "<|endoftext|>", "<|startoftext|>", "x" * 30],
]


def encode_texts(encoding: Encoding, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoding.encode(pa.array(texts))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_cached_fragment_encoding_matches_full_text_encoding(name, texts):
    encoding = Encoding.named(name, end_id=7)
    expected = [encode_token_ids(text, encoding) for text in texts]
    assert encode_texts(encoding, texts) == expected
    assert encode_texts(encoding, texts) == expected


def test_texts_are_not_split_when_normalizer_crosses_word_boundaries(tmp_path):
    config = json.loads(Path(Encoding.named("byte_bpe_50k.json", 0).path).read_text())
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a k"},
        "content": "Q",
    }
    (path := tmp_path / "tokenizer.json").write_text(json.dumps(config))
    encoding = Encoding(str(path), 0)
    texts = [text or "" for _, text in make_edge_case_rows()]
    assert encode_texts(encoding, texts) == [
        encode_token_ids(text, encoding) for text in texts
    ]


def test_unset_tokenizer_dir_raises_configuration_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ConfigurationError, match="TOKENIZER_DIR"):
        Encoding.named("byte_bpe_50k.json", 0)
