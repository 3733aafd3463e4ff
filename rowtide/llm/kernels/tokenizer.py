"""Wrapper around the ``tokenizers`` library that caches the token IDs of recently seen words."""

import json
from functools import lru_cache
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer

from rowtide.llm.kernels.arrays import (
    expand_ranges,
    hash_rows,
    lengths_to_offsets,
    run_offsets,
)
from rowtide.llm.kernels.texts import to_binary_array, flatten_bytes, plain_values

# Common pre-tokenization regex for word-level BPE vocabularies. Matches never contain whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Second-to-last UTF-8 bytes of the non-ASCII characters that may count as whitespace.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]

_CACHE_SLOTS = 2**21
_KEY_BYTES = 24
_SLOT_IDS = 10
_KEY_MASKS = np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 0xFF
_FRAGMENTS_AT_ONCE = 500_000
_BYTES_PER_CALL = 2_000


def _supports_fragment_encoding(config: dict) -> bool:
    """Return whether the tokenizer is known to encode fragments from ``_cuts`` independently."""

    def get_steps(stage: str, steps_key: str) -> list[dict]:
        return config[stage].get(steps_key, [config[stage]]) if config[stage] else []

    def is_splitter(step: dict) -> bool:
        return step.get("use_regex") or step.get("pattern") == {"Regex": _WORD_PATTERN}

    def is_safe_step(step: dict) -> bool:
        if step["type"] == "Replace":
            return (step["pattern"], step["content"]) == ({"Regex": r"\s+"}, " ")
        if step["type"] == "Split":
            return is_splitter(step) and (step["behavior"], step["invert"]) == (
                "Removed",
                True,
            )
        if step["type"] == "ByteLevel":
            return not step["add_prefix_space"]
        return step["type"] in ("NFC", "Lowercase")

    def is_single_fragment(token: dict) -> bool:
        return not (
            token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n.,")
        )

    pipeline = get_steps("normalizer", "normalizers") + get_steps(
        "pre_tokenizer", "pretokenizers"
    )
    return (
        any(map(is_splitter, pipeline))
        and all(map(is_safe_step, pipeline))
        and all(map(is_single_fragment, config["added_tokens"]))
        and not config["model"].get("dropout")
    )


def _cuts(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of fragment boundaries.

    A fragment starts at a space or newline that follows a visible character, or at a period or
    comma that follows an ASCII letter.
    """
    spaces = np.flatnonzero((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) + 1
    prev = data[spaces - 1]
    is_visible_multibyte = (prev >= 0x80) & ~np.isin(
        data[spaces - 2], _WIDE_SPACE_BYTES
    )
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    is_letter = (data[punctuation - 1] | 0x20) - np.uint8(ord("a")) < 26
    return np.concatenate(
        [
            spaces[is_visible_multibyte | (prev > 0x20) & (prev < 0x7F)],
            punctuation[is_letter],
        ]
    )


class CachingTokenizer:
    """Tokenizer that produces the same IDs as whole-text encoding, several times faster.

    Texts are split into fragments at boundaries where the tokenizer would split them anyway, and
    the token IDs of short fragments are stored in a fixed-size, direct-mapped cache. Falls back to
    whole texts if the tokenizer is not known to support fragment encoding.
    """

    def __init__(self, path: str):
        config_json = Path(path).read_text(encoding="utf-8")
        self._may_cut = _supports_fragment_encoding(json.loads(config_json))
        self._library = Tokenizer.from_str(config_json)
        self._library.no_truncation()
        self._library.no_padding()
        id_dtype = np.min_scalar_type(max(self._library.get_vocab().values()))
        self._keys = np.zeros((_CACHE_SLOTS, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros((_CACHE_SLOTS, _SLOT_IDS), id_dtype)
        self._counts = np.zeros(_CACHE_SLOTS, np.uint8)

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token IDs and offsets for non-null texts, appending ``eos_id`` to each."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._may_cut:
            is_boundary[_cuts(data)] = True
        bounds = np.flatnonzero(is_boundary)
        fragments = to_binary_array(data, bounds)
        ids = [np.zeros(0, "<u4")]
        counts = [np.zeros(0, np.int64)]
        for batch_start in range(0, len(fragments), _FRAGMENTS_AT_ONCE):
            encoded = fragments.slice(
                batch_start, _FRAGMENTS_AT_ONCE
            ).dictionary_encode()
            codes = encoded.indices.to_numpy()
            id_buffer, starts, lengths = self._look_up(encoded.dictionary)
            counts.append(lengths.take(codes))
            ids.append(id_buffer.take(expand_ranges(starts.take(codes), counts[-1])))
        offsets = lengths_to_offsets(np.concatenate(counts))[
            np.searchsorted(bounds, text_offsets)
        ]
        ids_with_eos = np.insert(np.concatenate(ids), offsets[1:], eos_id)
        return ids_with_eos, offsets + np.arange(len(offsets))

    def _look_up(
        self, fragments: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a token ID buffer with each fragment's start offset and token count.

        Cache misses are tokenized, then cached if they fit in a slot.
        """
        data, offsets = flatten_bytes(fragments)
        sizes = np.minimum(np.diff(offsets), _KEY_BYTES)
        padded = sliding_window_view(np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES)
        key_bytes = padded[offsets[:-1]] & _KEY_MASKS.take(sizes, axis=0)
        key_bytes[:, -1] = sizes
        keys = key_bytes.view(np.uint64)
        slots = (hash_rows(keys.T, len(keys)) % _CACHE_SLOTS).astype(np.int64)
        cached = self._ids.take(slots, axis=0)
        counts = self._counts.take(slots).astype(np.int64)
        misses = np.flatnonzero((self._keys.take(slots, axis=0) != keys).any(axis=1))

        new_ids, counts[misses] = self._ask_library(fragments.take(misses))
        id_buffer = np.concatenate([cached.ravel(), new_ids])
        starts = np.arange(len(keys)) * _SLOT_IDS
        starts[misses] = cached.size + lengths_to_offsets(counts[misses])[:-1]

        cacheable = misses[(sizes[misses] < _KEY_BYTES) & (counts[misses] <= _SLOT_IDS)]
        target_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        inserts = cacheable[first_indices]
        self._keys[target_slots], self._counts[target_slots] = (
            keys[inserts],
            counts[inserts],
        )
        self._ids[target_slots] = id_buffer.take(
            starts[inserts, None] + np.arange(_SLOT_IDS), mode="clip"
        )
        return id_buffer, starts, counts

    def _ask_library(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize fragments without the cache, returning flat IDs and per-fragment token counts.

        To reduce call overhead, fragments are concatenated wherever the tokenizer would split
        them apart again.
        """
        data, offsets = flatten_bytes(fragments)
        group_ids = np.cumsum(~np.isin(offsets[:-1], _cuts(data)))
        bounds = run_offsets(group_ids, offsets[:-1] // _BYTES_PER_CALL).tolist()
        texts = [
            fragment.decode(errors="replace") for fragment in plain_values(fragments)
        ]
        char_offsets = lengths_to_offsets(np.fromiter(map(len, texts), np.int64))
        ids, id_offsets = [], np.zeros_like(offsets)
        for start, end in zip(bounds, bounds[1:]):
            encoding = self._library.encode(
                "".join(texts[start:end]), add_special_tokens=False
            )
            ids += encoding.ids
            token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
            splits = token_starts.searchsorted(
                char_offsets[start + 1 : end] - char_offsets[start]
            )
            id_offsets[start + 1 : end], id_offsets[end] = id_offsets[
                start
            ] + splits, len(ids)
        return np.array(ids, self._ids.dtype), np.diff(id_offsets)


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> CachingTokenizer:
    """Load the tokenizer once per worker so that its cache stays warm across tasks."""
    return CachingTokenizer(path)
