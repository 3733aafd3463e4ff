"""Dense document-level features for toxicity classification."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowtide.llm.kernels.texts import Words, split_words

# Common insults, profanity and second-person pronouns in English, German, French and Spanish.
ABUSIVE_WORDS = """
    asshole bastard bitch dumb fuck fucking idiot imbecile jerk loser moron scum shit stupid
    arschloch dummkopf scheiße trottel
    abruti connard crétin merde salaud
    cabrón estúpido gilipollas idiota imbécil mierda
""".split()
SECOND_PERSON = """
    you your yours yourself you're
    du dich dir dein deine euch
    tu toi vous votre
    tú usted ustedes vosotros
""".split()
# Characters substituted for letters in obfuscated words.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "!": "i",
    "$": "s",
    "@": "a",
}

STEM_LENGTHS = (4, 5)
MENTIONS_PER_TEXT, NEAR_WORDS = 3, 5
_PUNCTUATION = "\"'()*,-.:;?![]{}«»“”‘’¡¿…"
_OBFUSCATION_PATTERN = r"\pL[0-9@$*#!]+\pL|^(\pL[._-]){3}"
_WORD_FEATURES = (
    "abusive",
    "unmasked",
    "sure_word",
    "likely_word",
    "sure_stem",
    "likely_stem",
)
_STYLE_FEATURES = (
    "second_person",
    "capitals",
    "exclamations",
    "punctuation",
    "disguised",
)
FEATURES = (
    *(
        f"{name}_rate"
        for name in (*_WORD_FEATURES, *_STYLE_FEATURES, "aimed", "evidence")
    ),
    "flagged_words",
    "strongest_evidence",
    "closeness_to_second_person",
    "words",
)
# Monotonic constraint: toxicity is non-decreasing in every feature except the word count.
MONOTONE_INCREASING = np.array([name != "words" for name in FEATURES])


class Lexicon(NamedTuple):
    """Terms associated with toxic labels. ``evidence >= 1`` indicates statistical significance."""

    terms: pa.Array
    evidence: np.ndarray

    def evidence_for(self, terms: pa.Array) -> np.ndarray:
        indices = pc.index_in(terms, self.terms).fill_null(len(self.terms))
        return np.append(self.evidence, 0)[indices.to_numpy()]


def extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return the lowercased, punctuation-trimmed words, followed by their space-suffixed stems."""
    normalized = pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION)
    stems = (pc.utf8_slice_codeunits(normalized, 0, length) for length in STEM_LENGTHS)
    return [normalized, *(pc.binary_join_element_wise(stem, "", " ") for stem in stems)]


def find_term_occurrences(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms, plus the term index and text index of each occurrence.

    Occurrences of a term are capped at ``MENTIONS_PER_TEXT`` per text, so that a single text cannot
    get a term added to the lexicon.
    """
    words = split_words(texts)
    encoded = pa.concat_arrays(extract_terms(words.distinct)).dictionary_encode()
    codes = (
        encoded.indices.to_numpy().astype(np.int64).reshape(1 + len(STEM_LENGTHS), -1)
    )
    pairs = np.sort(
        codes[:, words.codes] * len(texts) + _get_word_text_indices(words), axis=None
    )
    lagged_pairs = np.append([-1] * MENTIONS_PER_TEXT, pairs)[: len(pairs)]
    return encoded.dictionary, *np.divmod(pairs[pairs != lagged_pairs], len(texts))


def extract_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Texts without words get all zeros."""
    words = split_words(texts)
    text_indices = _get_word_text_indices(words)
    n_words = np.diff(words.offsets)

    def agg_by_text(
        values: np.ndarray, positions: np.ndarray, agg_func: np.ufunc = np.add
    ) -> np.ndarray:
        result = np.zeros(len(texts))
        agg_func.at(result, text_indices[positions], values)
        return result

    def find_positions(mask: np.ndarray) -> np.ndarray:
        return np.flatnonzero(mask[words.codes])

    flags, evidence = _compute_word_features(words.distinct, lexicon)
    hits = find_positions(evidence > 0)
    pronoun_positions = find_positions(flags["second_person"])
    weights = evidence[words.codes[hits]]
    distances = np.full(len(hits), np.inf)
    for offset in (-1, 0) if len(pronoun_positions) else ():
        nearest = pronoun_positions.take(
            pronoun_positions.searchsorted(hits) + offset, mode="clip"
        )
        same_text = text_indices[nearest] == text_indices[hits]
        distances = np.where(
            same_text, np.minimum(distances, abs(nearest - hits)), distances
        )
    counts = [
        agg_by_text(1.0, find_positions(flags[name]))
        for name in (*_WORD_FEATURES, *_STYLE_FEATURES)
    ]
    counts += [
        agg_by_text(1.0, hits[distances <= NEAR_WORDS]),
        agg_by_text(weights, hits),
    ]
    return np.column_stack(
        [
            *(np.array(counts) / np.maximum(n_words, 1)),
            agg_by_text(1.0, hits[weights >= 1]),
            agg_by_text(weights, hits, np.maximum),
            agg_by_text(1 / np.maximum(distances, 1), hits, np.maximum),
            n_words,
        ]
    )


def _get_word_text_indices(words: Words) -> np.ndarray:
    return np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))


def _compute_word_features(
    words: pa.Array, lexicon: Lexicon
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the boolean features and the maximum toxicity evidence for each distinct word."""
    normalized, *stems = extract_terms(words)
    word_evidence = lexicon.evidence_for(normalized)
    stem_evidence = np.max([lexicon.evidence_for(stem) for stem in stems], axis=0)
    abusive_words = pa.array(ABUSIVE_WORDS)
    flags = {
        "abusive": pc.is_in(normalized, abusive_words),
        "sure_word": word_evidence >= 1,
        "likely_word": word_evidence > 0,
        "sure_stem": stem_evidence >= 1,
        "likely_stem": stem_evidence > 0,
        "second_person": pc.is_in(normalized, pa.array(SECOND_PERSON)),
        "capitals": pc.and_(
            pc.utf8_is_upper(words), pc.greater(pc.utf8_length(normalized), 1)
        ),
        "exclamations": pc.match_substring_regex(words, "[!?]"),
        "punctuation": pc.less(pc.binary_length(normalized), pc.binary_length(words)),
        "disguised": pc.match_substring_regex(words, _OBFUSCATION_PATTERN),
    }
    flags = {name: np.asarray(values) for name, values in flags.items()}
    deobfuscated = normalized.filter(flags["disguised"])
    for symbol, letter in LEETSPEAK_MAP.items():
        deobfuscated = pc.replace_substring(deobfuscated, symbol, letter)
    flags["unmasked"] = flags["disguised"].copy()
    flags["unmasked"][flags["disguised"]] = np.asarray(
        pc.is_in(pc.replace_substring_regex(deobfuscated, "[._-]", ""), abusive_words)
    )
    return flags, np.max(
        [word_evidence, stem_evidence, flags["abusive"], flags["unmasked"]], axis=0
    )
