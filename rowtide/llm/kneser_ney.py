"""An unpruned, interpolated modified Kneser-Ney word n-gram model (Chen and Goodman, 1998).

Tokenization splits on ASCII whitespace, lowercases A-Z and appends one end token.

Spark counts the words, then the highest-order n-grams, and derives each lower order from the
distinct n-grams of the order above. Every step is one shuffle of map-side aggregated counts, and
its reducers write the shards of a sorted hash array. Scoring memory-maps those files, so lookups
need no shuffle. If a model is too large for one machine, the n-grams are instead shuffled to the
tasks that map their shards, one order at a time. Both strategies give the same scores.

An n-gram's hash is its context hash with the id of its last word in the low bits. One binary search
therefore finds either the n-gram or a neighbour with the same context, and each entry stores the
totals of its context. A context made only of *frequent* words could be too large for one task. The
n-grams of such a *skewed* context are salted across all shards, and its totals are aggregated into
a separate array.
"""

import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from rowtide.errors import ConfigurationError
from rowtide.llm.kernels.arrays import (
    iter_cache_blocks,
    stable_argsort,
    hash_rows,
    downcast_integers,
    run_offsets,
    run_sums,
    assign_shards,
)
from rowtide.llm.kernels.count_rows import BLOCKS, merge_blocks, read_blocks, to_blocks
from rowtide.llm.kernels.hash_arrays import HashArrays
from rowtide.llm.kernels.texts import plain_values, split_words, iter_text_chunks
from rowtide.llm.runtime import (
    document_id,
    null_safe_id,
    map_batches,
    without_broadcast,
    spread,
    text_hash,
    text_or_empty,
    write_table,
)
from rowtide.session import estimate_task_count
from rowtide.storage import Folder, load_or_compute, scratch_folder

ORDER = 3
SHARD_TOKENS = 600_000
# Every task memory-maps the whole model up to this size, which should fit a machine's page cache.
MAX_MAPPED_BYTES = 16 * 2**30
# Executor download limit for unmounted file systems, whose files cannot be mapped in place.
MAX_FETCHED_BYTES = 64 * 2**30
# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]

# The lowest bit of a word id flags a frequent word. The start token is treated as frequent.
_UNKNOWN, _START = 0, 1
_END = b"\n"
_CHUNK_BYTES, _GRAMS_AT_ONCE = 3 * 2**20, 600_000
_TEXT_BYTES_PER_VOCABULARY_SHARD = 2**24
_SCORES = "n_tokens bigint, n_known bigint, base_score double, score double"
_DOCUMENT = ["id", "text_hash"]
_LEVEL_OUTPUT = f"{BLOCKS}, kind string, counts_of_counts array<bigint>"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class KneserNeyModel:
    """A handle to a stored model. ``discounts`` has three values per order, starting at order 1."""

    uri: str
    is_mounted: bool
    name: str
    order: int
    vocabulary_shards: int
    train_tokens: int = 0
    vocabulary_size: int = 0
    id_bits: int = 0
    shards: int = 0
    discounts: tuple = ()

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        folder: Folder,
        order: int = ORDER,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "KneserNeyModel":
        """Train on the ``text`` of every row, including duplicates, and save to ``folder``.

        A model trained on empty input contains only the unknown word, with probability 1.
        """
        if folder.exists() and any(folder.names()):
            raise ConfigurationError(f"{folder.path} is not empty")
        texts = docs.select(text_or_empty())
        num_tasks = estimate_task_count(folder.spark)
        text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        min_shards = min(num_tasks, folder.spark.sparkContext.defaultParallelism)
        vocabulary_shards = min_shards + text_bytes // _TEXT_BYTES_PER_VOCABULARY_SHARD
        model = cls(
            folder.uri(), folder.is_local(), uuid.uuid4().hex, order, vocabulary_shards
        )
        with scratch_folder(folder.spark, "ngram-counts") as scratch:
            model = model._count_words(spread(texts), folder, scratch)
            model = replace(
                model, shards=min_shards + model.train_tokens // shard_tokens
            )
            model._make_mappable(folder.spark, [model._words])
            ngrams = map_batches(spread(texts), model._list_grams, BLOCKS)
            for n in range(order, 0, -1):
                ngrams, discounts = model._count_grams(ngrams, n, folder, scratch)
                model = replace(model, discounts=(discounts, *model.discounts))
        return cls(**load_or_compute(folder / "model", lambda: asdict(model)))

    @classmethod
    def open(cls, folder: Folder) -> "KneserNeyModel":
        if not (folder / "model").exists():
            raise ConfigurationError(f"{folder.path} holds no finished model")
        location = {"uri": folder.uri(), "is_mounted": folder.is_local()}
        return cls(**load_or_compute(folder / "model", dict) | location)

    def score(
        self, docs: DataFrame, max_mapped_bytes: int = MAX_MAPPED_BYTES
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, two scores and ``perplexity`` per row.

        ``score`` is the log10 probability of the whole text, and ``base_score`` is a unigram
        baseline with add-one smoothing. A null or empty text contains only the end token.
        ``max_mapped_bytes`` selects the lookup strategy and does not affect the scores.
        """
        texts = spread(docs.select(document_id(), text_or_empty()))
        use_mmap = (
            self.order == 1
            or Folder(docs.sparkSession, self.uri).size() <= max_mapped_bytes
        )
        scores = self._score_mapped(texts) if use_mmap else self._score_routed(texts)
        return scores.withColumn(
            "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        )

    def _score_mapped(self, texts: DataFrame) -> DataFrame:
        arrays = [self._words, *self._grams.values(), *self._contexts.values()]
        self._make_mappable(texts.sparkSession, arrays)
        return map_batches(
            texts, self._score, f"{texts.drop('text').schema.toDDL()}, {_SCORES}"
        )

    def _score_routed(self, texts: DataFrame) -> DataFrame:
        """Score by shuffling a *probe* per token to the shards of its n-grams, lowest order first.

        A probe contains the document key, the n-gram, the running probability and a count. Only
        the vocabulary and the totals of skewed contexts are memory-mapped by all tasks.
        """

        def partition_by_shard(probes: DataFrame) -> DataFrame:
            # Rebalancing splits a shard skewed by a very common n-gram across multiple tasks.
            return probes.hint("rebalance", "shard").sortWithinPartitions("shard")

        texts = texts.select(null_safe_id(), text_hash(), "*")
        unigram_scores = replace(self, order=1)._score_mapped(texts)
        self._make_mappable(texts.sparkSession, list(self._contexts.values())[1:])
        probes = map_batches(texts, self._list_probes, BLOCKS)
        for n in range(2, self.order):
            probes = map_batches(
                partition_by_shard(probes), self._forward_probes, BLOCKS, n=n
            )
        schema = "id bigint, text_hash bigint, score double, tokens bigint"
        grouped = map_batches(
            partition_by_shard(probes), self._finish_probes, schema
        ).groupBy(_DOCUMENT)
        # Duplicate rows share a key, so use the mean, which they do not affect.
        mean_scores = grouped.agg((F.sum("score") / F.sum("tokens")).alias("mean"))
        scores = unigram_scores.join(without_broadcast(mean_scores), _DOCUMENT)
        return scores.withColumn("score", F.expr("mean * n_tokens")).drop(
            *_DOCUMENT, "mean"
        )

    def _make_mappable(self, spark: SparkSession, arrays: list[HashArrays]) -> None:
        if self.is_mounted:
            return
        if sum(Folder(spark, array.uri).size() for array in arrays) > MAX_FETCHED_BYTES:
            raise ConfigurationError(
                f"{self.uri} is too large to fetch; mount its file system"
            )
        for array in arrays:
            spark.sparkContext.addFile(array.uri, recursive=True)

    def _count_words(
        self, texts: DataFrame, folder: Folder, scratch: Folder
    ) -> "KneserNeyModel":
        (folder / f"words-{self.name}").create()
        blocks = map_batches(texts, self._list_words, BLOCKS)
        partitioned = blocks.repartitionById(self.vocabulary_shards, "shard")
        stats = map_batches(
            partitioned, self._store_words, "tokens bigint, words bigint"
        )
        stats = write_table(stats, scratch / "words")
        num_tokens, num_words, max_shard_words = stats.agg(
            F.sum("tokens"), F.sum("words"), F.max("words")
        ).first()
        id_bits = (
            2 * ((max_shard_words or 0) + 1) * self.vocabulary_shards
        ).bit_length()
        return replace(
            self,
            train_tokens=num_tokens or 0,
            vocabulary_size=num_words or 0,
            id_bits=id_bits,
        )

    def _count_grams(
        self, ngrams: DataFrame, n: int, folder: Folder, scratch: Folder
    ) -> tuple[DataFrame, list[float]]:
        """Write order ``n``. Return the counts for order ``n - 1`` and the discounts for ``n``."""
        (folder / f"grams-{n}-{self.name}").create()
        (folder / f"contexts-{n}-{self.name}").create()
        partitioned = ngrams.repartitionById(self.shards, "shard")
        output = map_batches(partitioned, self._store_grams, _LEVEL_OUTPUT, n=n)
        output = write_table(output, scratch / f"order-{n}")

        def select_blocks(kind: str) -> DataFrame:
            return output.filter(F.col("kind") == kind).select("shard", "block")

        totals = select_blocks("totals").repartitionById(
            self.vocabulary_shards, "shard"
        )
        map_batches(totals, self._store_contexts, "shard int", n=n).count()
        counts = output.agg(
            *(F.sum(F.col("counts_of_counts")[k]) for k in range(4))
        ).first()
        return select_blocks("lower"), estimate_discounts(
            *(count or 0 for count in counts)
        )

    @cached_property
    def _words(self) -> HashArrays:
        """Lookup from word hash to the word's frequency rank within its shard and its count."""
        return self._arrays("words", 2)

    @cached_property
    def _grams(self) -> dict[int, HashArrays]:
        """Per-order lookup from n-gram hash to the n-gram's count and context totals."""
        return {n: self._arrays(f"grams-{n}", 5) for n in range(1, self.order + 1)}

    @cached_property
    def _contexts(self) -> dict[int, HashArrays]:
        """Per-order lookup from context hash to its count and N1, N2 and N3+ successor counts."""
        return {n: self._arrays(f"contexts-{n}", 4) for n in range(1, self.order + 1)}

    def _arrays(self, part: str, columns: int) -> HashArrays:
        return HashArrays(f"{self.uri}/{part}-{self.name}", columns, self.is_mounted)

    def _identify(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up word ids and counts. Common words get small ids, which compress well."""
        shards = assign_shards(hashes, self.vocabulary_shards)
        ranks, counts = self._words.get(shards, hashes)
        is_frequent = counts > self.train_tokens // self.shards // 4
        ids = 2 * (ranks * self.vocabulary_shards + shards + 1) + is_frequent
        return downcast_integers(np.where(counts > 0, ids, _UNKNOWN)), counts

    def _locate(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each n-gram's shard and hash, and whether its context is salted across shards.

        Contexts that end in the same rare word are co-located, so their lower-order counts are
        fully aggregated before the next shuffle.
        """
        shards, hashes = np.empty((2, ngrams.shape[1]), np.uint64)
        is_skewed = (ngrams[:-1] & 1).all(axis=0)
        for block in iter_cache_blocks(len(hashes)):
            *context_ids, word_ids = ngrams[:, block]
            context_hashes = hash_rows(context_ids, len(word_ids))
            shard_keys = context_hashes + word_ids * is_skewed[block]
            if context_ids:
                shard_keys = shard_keys * (context_ids[-1] & 1) + context_ids[-1]
            shards[block] = assign_shards(
                hash_rows([shard_keys], len(shard_keys)), self.shards
            )
            hashes[block] = context_hashes << self.id_bits | word_ids
        return shards, hashes, is_skewed

    def _dealt_totals(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the totals of the few distinct skewed contexts and each input's index in them."""
        encoded = pa.array(hash_rows(contexts, contexts.shape[1])).dictionary_encode()
        hashes = encoded.dictionary.to_numpy()
        shards = assign_shards(hashes, self.vocabulary_shards)
        return (
            self._contexts[len(contexts) + 1].get(shards, hashes),
            encoded.indices.to_numpy(),
        )

    def _list_words(self, batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            hashes, codes, _ = _tokenize(chunk["text"])
            counts = np.bincount(codes, minlength=len(hashes)).astype(np.uint64)
            rows = np.stack([hashes, counts]).compress(counts > 0, axis=1)
            yield to_blocks(rows, 1, assign_shards(rows[0], self.vocabulary_shards))

    def _store_words(self, batches: Batches) -> Batches:
        rows = merge_blocks(batches, columns=2, key_columns=1).astype(np.uint64)
        hashes, counts = rows[:, np.argsort(rows[0])]
        ranks = np.argsort(np.argsort(~counts, kind="stable")).astype(np.uint64)
        self._words.write(
            TaskContext.get().partitionId(), hashes, np.stack([ranks, counts])
        )
        yield pa.record_batch({"tokens": [int(counts.sum())], "words": [len(counts)]})

    def _list_grams(self, batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            hashes, codes, offsets = _tokenize(chunk["text"])
            ids = self._identify(hashes)[0].take(codes)
            for _, ngrams in _iter_ngram_batches(ids, offsets, self.order):
                rows = np.vstack([ngrams, np.ones_like(ngrams[0])])
                yield to_blocks(rows, self.order, self._locate(ngrams)[0])

    def _store_grams(self, batches: Batches, n: int) -> Batches:
        def tag_blocks(kind: str, blocks: pa.RecordBatch) -> pa.RecordBatch:
            tagged = blocks.append_column("kind", pa.repeat(kind, len(blocks)))
            return tagged.append_column(
                "counts", pa.nulls(len(blocks), pa.list_(pa.int64()))
            )

        rows = merge_blocks(batches, columns=n + 1, key_columns=n)
        if n > 1:
            # Lower orders use continuation counts: the number of distinct preceding words. An
            # n-gram at the start of a text has none, so it keeps the raw count of its padded form.
            is_padded = rows[1] == _START
            lower_order = np.vstack([rows[1:n], np.where(is_padded, rows[n], 1)])
            yield tag_blocks(
                "lower",
                to_blocks(lower_order, n - 1, self._locate(lower_order[:-1])[0]),
            )
            rows = rows.compress(~is_padded, axis=1)

        _, hashes, is_skewed = self._locate(rows[:n])
        skewed = rows.compress(is_skewed, axis=1)
        subtotals = np.vstack(
            [
                hash_rows(skewed[: n - 1], skewed.shape[1]),
                *_compute_context_contributions(skewed[n]),
            ]
        )
        yield tag_blocks(
            "totals",
            to_blocks(
                subtotals, 1, assign_shards(subtotals[0], self.vocabulary_shards)
            ),
        )

        order = stable_argsort(hashes)
        hashes = hashes.take(order)
        counts = rows[n].take(order)
        offsets = run_offsets(hashes >> self.id_bits)
        totals = [
            run_sums(values, offsets)
            for values in _compute_context_contributions(
                counts * ~is_skewed.take(order)
            )
        ]
        entries = np.vstack(
            [
                counts,
                downcast_integers(np.stack(totals)).repeat(np.diff(offsets), axis=1),
            ]
        )
        self._grams[n].write(TaskContext.get().partitionId(), hashes, entries)
        counts_of_counts = pa.array(
            [[int(np.count_nonzero(counts == k)) for k in (1, 2, 3, 4)]]
        )
        null_block = pa.record_batch(
            {"shard": pa.nulls(1, "int32"), "block": pa.nulls(1, "binary")}
        )
        yield tag_blocks("tally", null_block).set_column(3, "counts", counts_of_counts)

    def _store_contexts(self, batches: Batches, n: int) -> Batches:
        rows = merge_blocks(batches, columns=5, key_columns=1).astype(np.uint64)
        rows = rows[:, np.argsort(rows[0])]
        shard = TaskContext.get().partitionId()
        self._contexts[n].write(shard, rows[0], rows[1:])
        yield pa.record_batch({"shard": pa.array([shard], "int32")})

    def _score(self, batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            hashes, codes, offsets = _tokenize(chunk["text"])
            ids, counts = self._identify(hashes)
            base_scores = np.log10(
                (counts + 1) / (self.train_tokens + self.vocabulary_size + 1)
            )
            probabilities = self._unigram_probabilities(ids).take(codes)
            for token_slice, ngrams in _iter_ngram_batches(
                ids.take(codes), offsets, self.order
            ):
                for n in range(2, self.order + 1):
                    self._interpolate(
                        self._grams[n], ngrams[-n:], probabilities[token_slice]
                    )
            yield pa.record_batch(
                {
                    **{
                        name: chunk[name]
                        for name in chunk.schema.names
                        if name != "text"
                    },
                    "n_tokens": np.diff(offsets),
                    "n_known": np.add.reduceat(
                        (counts > 0).take(codes), offsets[:-1], dtype=int
                    ),
                    "base_score": np.add.reduceat(
                        base_scores.take(codes), offsets[:-1]
                    ),
                    "score": np.add.reduceat(np.log10(probabilities), offsets[:-1]),
                }
            )

    def _list_probes(self, batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            hashes, codes, offsets = _tokenize(chunk["text"])
            ids, _ = self._identify(hashes)
            unigram_probs = self._unigram_probabilities(ids).view(np.uint64)
            keys = np.stack([chunk[name].to_numpy() for name in _DOCUMENT]).view(
                np.uint64
            )
            keys = keys.repeat(np.diff(offsets), axis=1)
            for token_slice, ngrams in _iter_ngram_batches(
                ids.take(codes), offsets, self.order
            ):
                token_probs = unigram_probs.take(codes[token_slice])
                probes = np.vstack(
                    [
                        keys[:, token_slice],
                        ngrams,
                        token_probs,
                        np.ones_like(token_probs),
                    ]
                )
                yield self._send_probes(probes, 2)

    def _forward_probes(self, batches: Batches, n: int) -> Batches:
        for probes in self._answer_probes(batches, n):
            yield self._send_probes(probes, n + 1)

    def _finish_probes(self, batches: Batches) -> Batches:
        for probes in self._answer_probes(batches, self.order):
            keys = probes[: len(_DOCUMENT)].view(np.int64)
            counts = probes[-1].view(np.int64)
            scores = counts * np.log10(probes[-2].view(np.float64))
            yield pa.record_batch(
                [*keys, scores, counts], [*_DOCUMENT, "score", "tokens"]
            )

    def _send_probes(self, probes: np.ndarray, n: int) -> pa.RecordBatch:
        return to_blocks(probes, len(probes) - 1, self._locate(probes[-2 - n : -2])[0])

    def _answer_probes(self, batches: Batches, n: int) -> Iterator[np.ndarray]:
        ngram_table = replace(self._grams[n], in_place=True)
        for rows in read_blocks(batches, columns=len(_DOCUMENT) + self.order + 2):
            probes = rows.astype(np.uint64, copy=False)
            self._interpolate(
                ngram_table, probes[-2 - n : -2], probes[-2].view(np.float64)
            )
            yield probes

    def _unigram_probabilities(self, ids: np.ndarray) -> np.ndarray:
        probabilities = np.full(len(ids), 1 / (self.vocabulary_size + 1))
        self._interpolate(self._grams[1], ids[None], probabilities)
        return probabilities

    def _interpolate(
        self, ngram_table: HashArrays, ngrams: np.ndarray, probabilities: np.ndarray
    ) -> None:
        """Interpolate this order's estimates with the lower-order ``probabilities``, in place."""
        shards, hashes, is_skewed = self._locate(ngrams)
        skewed = np.flatnonzero(is_skewed)
        context_indexes = np.zeros(len(hashes), np.int32)
        skewed_totals, context_indexes[skewed] = self._dealt_totals(
            ngrams[:-1].take(skewed, axis=1)
        )
        discounts = np.array([0, *self.discounts[len(ngrams) - 1]])

        def compute_weights(totals: np.ndarray) -> np.ndarray:
            """Return each context's count and the backoff mass reserved for the lower order."""
            count, *successor_counts = totals.view(np.int64)
            return np.stack(
                [count, sum(map(np.multiply, discounts[1:], successor_counts))]
            )

        skewed_weights = compute_weights(skewed_totals)
        for indexes, hash_diffs, entries in ngram_table.nearest(shards, hashes):
            weights = compute_weights(entries[1:]) * (hash_diffs >> self.id_bits == 0)
            skewed = np.flatnonzero(is_skewed.take(indexes))
            weights[:, skewed] = skewed_weights.take(
                context_indexes.take(indexes.take(skewed)), axis=1
            )
            counts, (totals, backoff_mass) = (
                entries[0].view(np.int64) * (hash_diffs == 0),
                weights,
            )
            backoff_probs = probabilities.take(indexes)
            mass = (
                counts
                - discounts.take(np.minimum(counts, 3))
                + backoff_mass * backoff_probs
            )
            probabilities[indexes] = np.divide(
                mass, totals, out=backoff_probs, where=totals > 0
            )


def estimate_discounts(*counts_of_counts: int) -> list[float]:
    """Estimate an order's three discounts from the number of n-grams with counts 1 to 4."""
    histogram = dict(enumerate(counts_of_counts, 1))
    if all(counts_of_counts):
        ratio = histogram[1] / (histogram[1] + 2 * histogram[2])
        discounts = [
            k - (k + 1) * ratio * histogram[k + 1] / histogram[k] for k in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return discounts
    return FALLBACK_DISCOUNTS


def _compute_context_contributions(counts: np.ndarray) -> list[np.ndarray]:
    """Return each n-gram's contribution to its context totals: count, N1, N2 and N3+."""
    return [counts, counts == 1, counts == 2, counts > 2]


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and each text's offset."""
    words = split_words(pc.ascii_lower(texts))
    tokens = [*plain_values(words.distinct.cast("binary")), _END]
    hashes = np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    codes = np.insert(words.codes, words.offsets[1:], len(words.distinct))
    return hashes, codes, words.offsets + np.arange(len(words.offsets))


def _iter_ngram_batches(
    ids: np.ndarray, offsets: np.ndarray, n: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield token slices of bounded size, along with the n-gram ending at each token."""
    rows = [ids]
    while len(rows) < n:
        rows.insert(0, np.roll(rows[0], 1))
        rows[0][offsets[:-1]] = _START
    for start in range(0, len(ids), _GRAMS_AT_ONCE):
        token_slice = slice(start, start + _GRAMS_AT_ONCE)
        yield token_slice, np.stack([row[token_slice] for row in rows])
