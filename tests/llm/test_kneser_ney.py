import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rowtide.errors import ConfigurationError
from rowtide.llm import kneser_ney, queries
from rowtide.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    KneserNeyModel,
    estimate_discounts,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, split_words

START, END = " start", " end"
MAPPED_BYTES_LIMITS = (kneser_ney.MAX_MAPPED_BYTES, 0)


class ReferenceModel:
    """Reference Kneser-Ney implementation using dictionaries keyed by word tuples."""

    def __init__(self, texts, order):
        self.order = order
        self.words = Counter()
        raw_counts = Counter()
        for text in texts:
            self.words.update([*split_words(text), END])
            raw_counts.update(
                ngram[start:]
                for ngram in self.grams(text)
                for start in range(len(ngram))
            )
        adjusted_counts = Counter(ngram[1:] for ngram in raw_counts if len(ngram) > 1)
        adjusted_counts.update(
            {g: c for g, c in raw_counts.items() if len(g) == order or g[0] == START}
        )
        self.followers = defaultdict(dict)
        count_of_counts = Counter()
        for ngram, count in adjusted_counts.items():
            self.followers[ngram[:-1]][ngram[-1]] = count
            count_of_counts[len(ngram), count] += 1
        discounts = [
            estimate_discounts(*(count_of_counts[n + 1, k] for k in (1, 2, 3, 4)))
            for n in range(order)
        ]
        self.kept, self.spare = {}, {}
        for context, next_word_counts in self.followers.items():
            total, order_discounts = (
                sum(next_word_counts.values()),
                discounts[len(context)],
            )
            self.kept[context] = {
                word: (count - order_discounts[min(count, 3) - 1]) / total
                for word, count in next_word_counts.items()
            }
            self.spare[context] = 1 - sum(self.kept[context].values())

    def grams(self, text):
        tokens = (START, *split_words(text), END)
        return [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        discounted_prob = self.kept.get(ngram[:-1], {}).get(ngram[-1], 0)
        return discounted_prob + self.spare.get(ngram[:-1], 1) * self.probability(
            ngram[1:]
        )

    def scores(self, text):
        counts = [self.words[ngram[-1]] for ngram in self.grams(text)]
        smoothed_total = self.words.total() + len(self.words) + 1
        base_score = sum(math.log10((count + 1) / smoothed_total) for count in counts)
        score = sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))
        return len(counts), sum(count > 0 for count in counts), base_score, score


def test_estimate_discounts():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx([0.5, 1.4, 2.0])
    assert estimate_discounts(100, 50, 0, 10) == FALLBACK_DISCOUNTS
    assert estimate_discounts(9, 1, 90, 1) == FALLBACK_DISCOUNTS


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceModel([generate_text(seed, 300) for seed in range(9)], 3)
    for context in [
        (START,),
        (START, "ka"),
        ("ka", "lo"),
        ("never", "ka"),
        ("never", "seen"),
    ]:
        vocabulary = [*model.words, "unknown"]
        assert sum(
            model.probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    "order, training", [(1, "odd"), (3, "odd"), (4, "odd"), (2, "empty")]
)
def test_scores_match_reference_model(spark, folder, order, training):
    # The last text turns its words into hot keys, so their contexts are spread across all shards.
    skewed_text = " ".join(
        f"ka lo ka {word}" for word in split_words(generate_text(60, 4000))
    )
    train_rows = (
        [*make_edge_case_rows(), (70, skewed_text)] if training == "odd" else []
    )
    KneserNeyModel.train(
        documents(spark, train_rows), folder, order, shard_tokens=20_000
    )
    model = KneserNeyModel.open(folder)
    reference = ReferenceModel([text for _, text in train_rows], order)
    eval_rows = [
        *make_edge_case_rows(),
        (70, skewed_text),
        (71, generate_text(61, 500)),
        (72, "unseen ka lo words ka lo"),
    ]
    expected = [(doc_id, *reference.scores(text)) for doc_id, text in eval_rows]
    for max_mapped_bytes in MAPPED_BYTES_LIMITS:
        assert_rows_equal(
            model.score(documents(spark, eval_rows), max_mapped_bytes).drop(
                "perplexity"
            ),
            expected,
        )
        assert_rows_equal(model.score(documents(spark, []), max_mapped_bytes), [])


def test_executors_fetch_remote_model_only_within_size_limit(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(folder, "is_local", lambda: False)
    rows = make_edge_case_rows()[:9]
    model = KneserNeyModel.train(documents(spark, rows), folder, order=2)
    reference = ReferenceModel([text for _, text in rows], 2)
    expected = [(doc_id, *reference.scores(text)) for doc_id, text in rows]
    for max_mapped_bytes in reversed(MAPPED_BYTES_LIMITS):
        assert_rows_equal(
            model.score(documents(spark, rows), max_mapped_bytes).drop("perplexity"),
            expected,
        )
        is_in_spark_files = f"grams-2-{model.name}" in " ".join(
            spark.sparkContext.listFiles
        )
        assert is_in_spark_files == (max_mapped_bytes > 0)
    monkeypatch.setattr(kneser_ney, "MAX_FETCHED_BYTES", 1000)
    with pytest.raises(ConfigurationError, match="too large to fetch"):
        model.score(documents(spark, rows))


def test_query_matches_reference_model_and_beats_unigram_baseline(
    spark, sample_dir, sample_rows
):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in sample_rows
    }
    reference = ReferenceModel(
        [text for doc_id, text in sample_rows if not held_out[doc_id]], 3
    )
    expected = []
    train_tokens = reference.words.total()
    for doc_id, text in sample_rows:
        n_tokens, n_known, *scores = reference.scores(text)
        expected.append(
            (doc_id, held_out[doc_id], n_tokens, n_known, train_tokens, *scores)
        )
    result_df = queries.kneser_ney_scores(spark, sample_dir)
    assert_rows_equal(result_df.drop("perplexity"), expected)
    assert (
        result_df.filter("held_out")
        .agg(F.sum("score") > F.sum("base_score"))
        .first()[0]
    )
