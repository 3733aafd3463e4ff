"""Score documents for toxicity with gradient-boosted trees and isotonic calibration.

The model uses dense document-level features: term densities for a built-in and a learned lexicon,
the proximity of those terms to second-person pronouns, and the rates of capitals, punctuation and
obfuscated spellings. The learned lexicon contains words and stems associated with toxic labels.

Training rows are assigned to folds by a hash of their text. To avoid target leakage, each row's
features use a lexicon learned only from the other folds. Likewise, calibration is fitted on
out-of-fold predictions.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.llm.kernels.arrays import iter_groups
from rowtide.llm.kernels.boosting import CalibratedTrees
from rowtide.llm.kernels.texts import chunk_slices, iter_text_chunks
from rowtide.llm.kernels.toxicity_features import (
    FEATURES,
    MONOTONE_INCREASING,
    MENTIONS_PER_TEXT,
    Lexicon,
    extract_features,
    find_term_occurrences,
)
from rowtide.llm.runtime import (
    document_id,
    sample_by_hash,
    map_batches,
    ship_package,
    spread,
    text_or_empty,
    write_table,
)
from rowtide.storage import Folder, scratch_folder

MAX_TRAINING_ROWS = 30_000
LEXICON_TERMS = 20_000
THRESHOLD = 0.5
_FOLDS = 5

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier. Predicts ``base_rate`` for every text when ``trees`` is None."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: CalibratedTrees | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> "ToxicityModel":
        """Train on the documents whose ``doc_id`` has a ``toxic`` label (0 or 1) in ``labels``.

        Samples at most ``max_training_rows`` documents by id hash and ignores null labels.
        Identical texts are deduplicated and labelled toxic if any copy is. With only one class,
        the model always predicts that label; with no labels, it always predicts 0.
        """
        max_label = F.max("label").alias("label")
        doc_ids = docs.select(document_id())
        doc_labels = labels.select(
            document_id(), (F.col("toxic") > 0).cast("int").alias("label")
        )
        doc_labels = (
            doc_labels.dropna()
            .groupBy("doc_id")
            .agg(max_label)
            .join(doc_ids, "doc_id", "left_semi")
        )
        with scratch_folder(docs.sparkSession, "toxicity") as scratch:
            doc_labels = write_table(doc_labels, scratch / "labels")
            sampled_labels = F.broadcast(
                sample_by_hash(
                    doc_labels, "doc_id", max_training_rows, doc_labels.count()
                )
            )
            texts = docs.select(document_id(), text_or_empty()).join(
                sampled_labels, "doc_id"
            )
            fold = F.pmod(F.xxhash64("text"), F.lit(_FOLDS)).alias("fold")
            examples = texts.groupBy(_valid_text()).agg(max_label).select("*", fold)
            examples = write_table(examples, scratch / "examples")
            base_rate = examples.agg(F.avg("label")).first()[0] or 0.0
            if base_rate in (0, 1):
                return cls(base_rate)
            lexicons = _learn_lexicons(spread(examples), scratch)
            schema = ", ".join(
                f"{name} double" for name in ("label", "fold", *FEATURES)
            )
            feature_table = map_batches(
                spread(examples), _extract_fold_features, schema, lexicons=lexicons
            ).toArrow()
        columns = np.array(feature_table.columns)
        targets, folds, *features = columns[:, np.lexsort(columns)]
        trees = CalibratedTrees.fit(
            np.column_stack(features), targets, folds, MONOTONE_INCREASING
        )
        return cls(base_rate, lexicons[_FOLDS], trees)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and a ``score`` in [0, 1] that depends only on its text.

        Null text is scored as an empty string.
        """
        return spread(docs["doc_id", "text"]).select(
            document_id(), self._score(docs.sparkSession)
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
        return spread(docs).filter(self._score(docs.sparkSession) < threshold)

    def _score(self, spark: SparkSession) -> Column:
        if self.trees is None:
            return F.lit(self.base_rate).alias("score")
        ship_package(spark)

        @F.arrow_udf("double")
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            feature_chunks = (
                extract_features(texts[row_slice], self.lexicon)
                for row_slice in chunk_slices(texts)
            )
            return pa.array(
                np.concatenate([*map(self.trees.probabilities, feature_chunks)])
            )

        # Marked nondeterministic only to stop the optimizer from duplicating the UDF in filters.
        return predict_toxicity.asNondeterministic()(_valid_text()).alias("score")


def _valid_text() -> Column:
    return F.make_valid_utf8(text_or_empty()).alias("text")


def _learn_lexicons(examples: DataFrame, scratch: Folder) -> list[Lexicon]:
    """Return one lexicon per held-out fold, followed by one learned from all folds.

    A term is included if it occurs in multiple toxic texts and the toxic fraction of its
    occurrences is closer to 1 than to the toxic fraction across all terms. Its evidence is the
    log-likelihood ratio of that fraction divided by the log of the total toxic occurrence count.
    The divisor corrects for multiple comparisons, as each occurrence could produce a candidate.
    """
    count_sums = F.array(
        *(F.sum(F.col("counts")[index]) for index in range(2 * _FOLDS))
    ).alias("counts")
    term_counts = map_batches(
        examples, _count_term_occurrences, "term string, counts array<bigint>"
    )
    term_counts = write_table(
        term_counts.groupBy("term").agg(count_sums), scratch / "terms"
    )
    totals = [total or 0 for total in term_counts.agg(count_sums).first()[0]]
    toxic_total = sum(totals[1::2]) + 2
    base_rate = toxic_total / (sum(totals) + 4)

    def count_excluding_fold(held_out_fold: int, label: int) -> Column:
        return sum(
            F.col("counts")[2 * fold + label]
            for fold in range(_FOLDS)
            if fold != held_out_fold
        )

    class_counts = [
        F.array(count_excluding_fold(fold, 0), count_excluding_fold(fold, 1))
        for fold in range(_FOLDS + 1)
    ]
    clean_count = F.col("tally")[0]
    toxic_count = F.col("tally")[1]
    toxic_rate = F.try_divide(toxic_count, clean_count + toxic_count)
    log_likelihood_ratio = toxic_count * F.log(toxic_rate / base_rate)
    log_likelihood_ratio += F.when(
        clean_count > 0, clean_count * F.log((1 - toxic_rate) / (1 - base_rate))
    ).otherwise(0)
    rank_window = Window.partitionBy("lexicon").orderBy(F.desc("evidence"), "term")
    top_terms = (
        term_counts.select(
            "term", F.posexplode(F.array(class_counts)).alias("lexicon", "tally")
        )
        .filter((toxic_count > MENTIONS_PER_TEXT) & (toxic_rate > (1 + base_rate) / 2))
        .select(
            "lexicon",
            "term",
            (log_likelihood_ratio / math.log(toxic_total)).alias("evidence"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= LEXICON_TERMS)
        .toArrow()
    )
    lexicon_tables = [
        top_terms.filter(top_terms["lexicon"].to_numpy() == index)
        for index in range(_FOLDS + 1)
    ]
    return [
        Lexicon(table["term"].combine_chunks(), table["evidence"].to_numpy())
        for table in lexicon_tables
    ]


def _count_term_occurrences(batches: Batches) -> Batches:
    """Count the occurrences of each term by fold and label, one chunk at a time."""
    bins_per_term = 2 * _FOLDS
    for chunk in iter_text_chunks(batches):
        terms, term_indices, text_indices = find_term_occurrences(chunk["text"])
        bin_indices = 2 * chunk["fold"].to_numpy() + chunk["label"].to_numpy()
        counts = np.bincount(
            term_indices * bins_per_term + bin_indices[text_indices],
            minlength=len(terms) * bins_per_term,
        )
        counts = pa.ListArray.from_arrays(
            np.arange(len(terms) + 1) * bins_per_term, counts
        )
        yield pa.record_batch({"term": terms, "counts": counts})


def _extract_fold_features(batches: Batches, lexicons: list[Lexicon]) -> Batches:
    for chunk in iter_text_chunks(batches):
        for fold, row_indices in iter_groups(chunk["fold"].to_numpy()):
            fold_rows = chunk.take(row_indices)
            features = extract_features(fold_rows["text"], lexicons[fold])
            columns = np.vstack([fold_rows["label"], fold_rows["fold"], features.T])
            yield pa.record_batch(list(columns), ["label", "fold", *FEATURES])
