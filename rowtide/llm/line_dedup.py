"""Deduplicate lines shared by many documents, using an index that supports upserts and deletes.

Text is split on ``\\n``; a null or empty text is one empty line. A line's key is the line with
ASCII whitespace trimmed and A-Z lowercased, and is identified by a 128-bit digest. A key that meets
the minimum length and document frequency is *common*: its lines are removed from every document
except its *owner*, the largest ``doc_id`` that contains it. Rows that share an id are treated as
one document, and a null id sorts first.

Keys are hash-partitioned into shards. A shard is a file with the exact reference count and owner
of each key, and a cuckoo filter of the common keys. The small filter rules out most lines, and only
its hits are looked up in the memory-mapped table. The postings (document-key pairs) are stored in
Parquet, so deleting a document does not require its text and exactly reverses its insertion.
"""

import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.errors import ConfigurationError
from rowtide.llm.kernels.array_files import read_arrays, write_arrays
from rowtide.llm.kernels.arrays import run_offsets
from rowtide.llm.kernels.cuckoo import CuckooFilter
from rowtide.llm.kernels.texts import chunk_slices, flatten_bytes, iter_text_chunks
from rowtide.llm.runtime import (
    NULL_ID,
    document_id,
    null_safe_id,
    map_batches,
    without_broadcast,
    spread,
    row_struct,
    text_or_empty,
    write_work_table,
    write_table,
)
from rowtide.operators.relational import union_all
from rowtide.session import create_local_dataframe, estimate_task_count
from rowtide.storage import Folder, load_or_compute, scratch_folder, new_work_folder

MIN_CHARS, MIN_DOCS = 40, 5
KEYS_PER_SHARD = 500_000

_POSTINGS_SCHEMA = "id bigint, digest binary"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class _CommitState:
    """Commit metadata. ``shard_updates`` has the index of each shard's last update, or -1."""

    min_chars: int
    min_docs: int
    updates: list[str]
    shard_updates: list[int]

    def shard_file(self, uri: str, shard: int) -> str | None:
        update = self.shard_updates[shard]
        return (
            f"{uri}/{self.updates[update]}/shards/{shard}.arrow"
            if update >= 0
            else None
        )


class LineIndex:
    """A snapshot of the index in ``folder``, at the latest version by default.

    Updates only write new files and commit last, so a failed update has no effect and all earlier
    versions remain readable. Only the latest version can be updated.
    """

    def __init__(self, folder: Folder, version: int | None = None):
        commits = [
            int(name.removeprefix("commit-")) for name in folder.names("commit-")
        ]
        self.folder = folder
        self.version = max(commits, default=0) if version is None else version
        if self.version not in commits:
            raise ConfigurationError(
                f"{folder.path} holds no line index of version {self.version}"
            )
        self._state = _CommitState(
            **load_or_compute(folder / f"commit-{self.version}", dict)
        )

    @classmethod
    def create(
        cls,
        folder: Folder,
        num_shards: int,
        min_chars: int = MIN_CHARS,
        min_docs: int = MIN_DOCS,
    ) -> "LineIndex":
        """Create an empty index. Use one shard per ``KEYS_PER_SHARD`` expected keys."""
        return cls._commit(
            folder, _CommitState(min_chars, min_docs, [], [-1] * num_shards)
        )

    @classmethod
    def of(
        cls, docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
    ) -> "LineIndex":
        """Build an index of ``docs`` in a work folder, deriving the shard count from the data."""
        spark = docs.sparkSession
        with scratch_folder(spark, "line-keys") as scratch:
            postings = write_table(
                _build_postings(docs, min_chars), scratch / "postings"
            )
            num_shards = max(
                estimate_task_count(spark), postings.count() // KEYS_PER_SHARD
            )
            empty_index = cls.create(
                new_work_folder(spark, "lines"), num_shards, min_chars, min_docs
            )
            return empty_index._update(
                postings, removed_ids=empty_index._no_postings().select("id")
            )

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Upsert ``docs`` by document id and return the new version."""
        return self._update(
            _build_postings(docs, self._state.min_chars), docs.select(null_safe_id())
        )

    def delete(self, doc_ids: DataFrame) -> "LineIndex":
        """Delete documents by ``doc_id`` and return the new version. Unknown ids are ignored."""
        return self._update(self._no_postings(), doc_ids.select(null_safe_id()))

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the remaining ``text`` for each row."""
        return self._apply(docs, document_id()).select("doc_id", "result.*")

    def clean(self, docs: DataFrame) -> DataFrame:
        """Remove common lines from ``docs``. No rows are dropped, and null text stays null."""
        passthrough_col = (
            row_struct()
            .withField("text", F.when(F.col("text").isNotNull(), ""))
            .alias("row")
        )
        text = F.when(F.col("row.text").isNotNull(), F.col("result.text"))
        df = self._apply(docs, passthrough_col).select(
            F.col("row").withField("text", text).alias("row")
        )
        return df.select("row.*")

    def _apply(self, docs: DataFrame, passthrough_col) -> DataFrame:
        # Rebalancing splits a shard skewed by a very common line across multiple tasks.
        probes = self._by_shard(_build_postings(docs, self._state.min_chars)).hint(
            "rebalance", "shard"
        )
        kwargs = {"uri": self.folder.uri(), "state": self._state}
        hits = map_batches(
            probes.sortWithinPartitions("shard"),
            _probe_common_lines,
            _POSTINGS_SCHEMA,
            **kwargs,
        )
        digests_to_drop = hits.groupBy("id").agg(
            F.collect_set("digest").alias("unwanted")
        )
        df = docs.select(null_safe_id(), text_or_empty(), passthrough_col)
        df = df.join(
            without_broadcast(write_work_table(digests_to_drop, "common-lines")),
            "id",
            "left",
        )
        drop_lines_udf = F.arrow_udf(
            _drop_lines, "n_lines bigint, n_dropped bigint, text string"
        )
        return df.withColumn("result", drop_lines_udf("text", "unwanted"))

    def _update(self, new_postings: DataFrame, removed_ids: DataFrame) -> "LineIndex":
        update_name = f"update-{uuid.uuid4().hex}"
        update_folder = self.folder / update_name
        new_postings = write_table(new_postings.distinct(), update_folder / "added")
        removed_ids = write_table(removed_ids.distinct(), update_folder / "removed")
        changes = self._by_shard(self._changes(new_postings, removed_ids))
        rewritten_shards = map_batches(
            changes.repartitionById(len(self._state.shard_updates), "shard"),
            _rewrite_shard,
            "shard int",
            uri=self.folder.uri(),
            state=self._state,
            new_uri=(update_folder / "shards").create().uri(),
        )
        shard_updates = list(self._state.shard_updates)
        for (shard,) in rewritten_shards.collect():
            shard_updates[shard] = self.version
        updates = [*self._state.updates, update_name]
        state = replace(self._state, updates=updates, shard_updates=shard_updates)
        return self._commit(self.folder, state)

    def _changes(self, new_postings: DataFrame, removed_ids: DataFrame) -> DataFrame:
        """Compute each key's reference count deltas (``gained``, ``lost``) and candidate owner.

        The candidate is the largest new id, also considering retained ids if references were lost.
        """
        deltas = [new_postings.withColumns({"gained": F.lit(1), "lost": F.lit(0)})]
        if self.version:
            active_postings = self._held_postings()
            removed_postings = active_postings.join(removed_ids, "id", "left_semi")
            removed_counts = removed_postings.groupBy("digest").agg(
                F.count("*").alias("lost")
            )
            retained_postings = active_postings.join(removed_ids, "id", "left_anti")
            candidate_owners = retained_postings.groupBy("digest").agg(
                F.max("id").alias("id")
            )
            deltas.append(
                removed_counts.join(candidate_owners, "digest", "left").withColumn(
                    "gained", F.lit(0)
                )
            )
        owner = F.coalesce(F.max("id"), F.lit(NULL_ID)).alias("owner")
        agg_exprs = [F.sum(name).alias(name) for name in ("gained", "lost")]
        return union_all(deltas).groupBy("digest").agg(*agg_exprs, owner)

    def _held_postings(self) -> DataFrame:
        """Return the postings from all updates, excluding documents removed by a later update."""

        def read_history(table: str, schema: str) -> DataFrame:
            read_parquet = self.folder.spark.read.schema(schema).parquet
            return union_all(
                read_parquet((self.folder / name / table).path).withColumn(
                    table, F.lit(update_index)
                )
                for update_index, name in enumerate(self._state.updates)
            )

        postings = read_history("added", _POSTINGS_SCHEMA)
        tombstones = read_history("removed", "id bigint").withColumnRenamed(
            "id", "removed_id"
        )
        is_deleted = (F.col("id") == F.col("removed_id")) & (
            F.col("added") < F.col("removed")
        )
        return postings.join(tombstones, is_deleted, "left_anti").drop("added")

    def _no_postings(self) -> DataFrame:
        return create_local_dataframe(self.folder.spark, [], _POSTINGS_SCHEMA)

    def _by_shard(self, df: DataFrame) -> DataFrame:
        num_shards = F.lit(len(self._state.shard_updates))
        return df.withColumn(
            "shard", F.pmod(F.xxhash64("digest"), num_shards).cast("int")
        )

    @classmethod
    def _commit(cls, folder: Folder, state: _CommitState) -> "LineIndex":
        version = len(state.updates)
        if load_or_compute(
            folder / f"commit-{version}", lambda: asdict(state)
        ) != asdict(state):
            raise ConfigurationError(
                f"{folder.path} already holds another version {version}"
            )
        return cls(folder, version)


def _build_postings(docs: DataFrame, min_chars: int) -> DataFrame:
    texts = spread(docs.select(null_safe_id(), text_or_empty()))
    return map_batches(texts, _emit_postings, _POSTINGS_SCHEMA, min_chars=min_chars)


def _normalize_line(line: bytes) -> bytes:
    return line.strip().lower()


def _hash_key(key: bytes) -> bytes:
    return blake2b(key, digest_size=16).digest()


def _get_digests(batch: pa.RecordBatch) -> np.ndarray:
    return flatten_bytes(batch["digest"])[0].view("S16")


def _to_filter_hashes(digests: np.ndarray) -> np.ndarray:
    return digests.view("<u8")[::2]


def _emit_postings(batches: Batches, min_chars: int) -> Batches:
    for chunk in iter_text_chunks(batches):
        ids, digests = [], []
        for doc_id, text in zip(
            chunk["id"].to_pylist(), chunk["text"].cast("binary").to_pylist()
        ):
            for key in dict.fromkeys(map(_normalize_line, text.split(b"\n"))):
                if len(key.translate(None, _CONTINUATION_BYTES)) >= min_chars:
                    ids.append(doc_id)
                    digests.append(_hash_key(key))
        yield pa.record_batch(
            {"id": pa.array(ids, "int64"), "digest": pa.array(digests, "binary")}
        )


def _rewrite_shard(
    batches: Batches, uri: str, state: _CommitState, new_uri: str
) -> Batches:
    """Apply a partition's changes, which all belong to one shard, to its table and filter."""
    if not (change_batches := list(batches)):
        return
    changes = pa.concat_batches(change_batches)
    shard = changes["shard"][0].as_py()
    changed_digests = _get_digests(changes)
    old_shard = _Shard(state.shard_file(uri, shard))
    digests, indexes = np.unique(
        np.concatenate([old_shard.digests, changed_digests]), return_inverse=True
    )
    counts = np.zeros(len(digests), np.int64)
    owners = np.full(len(digests), NULL_ID)
    old_indexes, indexes = np.split(indexes, [len(old_shard.digests)])
    counts[old_indexes], owners[old_indexes] = old_shard.counts, old_shard.owners

    gained, lost, owner = (
        changes[name].to_numpy() for name in ("gained", "lost", "owner")
    )
    was_common = counts >= state.min_docs
    counts[indexes] += gained - lost
    owners[indexes] = np.where(lost > 0, owner, np.maximum(owners[indexes], owner))
    is_common = counts >= state.min_docs

    common_filter = CuckooFilter(old_shard.common.slots.copy())
    common_filter.delete(_to_filter_hashes(digests[was_common & ~is_common]))
    if not common_filter.insert(_to_filter_hashes(digests[is_common & ~was_common])):
        common_filter = CuckooFilter.of(_to_filter_hashes(digests[is_common]))
    is_active = counts > 0
    table = {
        "digests": digests[is_active].view("u1"),
        "counts": counts[is_active],
        "owners": owners[is_active],
    }
    write_arrays(f"{new_uri}/{shard}.arrow", {"filter": common_filter.slots} | table)
    yield changes.select(["shard"])[:1]


class _Shard:
    """An index shard loaded from ``file``, or an empty shard if ``file`` is None."""

    def __init__(self, file: str | None):
        arrays = read_arrays(file) if file else {}
        empty = np.zeros(0, np.int64)
        self.common = CuckooFilter(arrays["filter"]) if file else CuckooFilter.of(empty)
        self.digests = arrays.get("digests", empty).view("S16")
        self.counts = arrays.get("counts", empty)
        self.owners = arrays.get("owners", empty)


def _probe_common_lines(batches: Batches, uri: str, state: _CommitState) -> Batches:
    """Yield the postings whose key is common and owned by another document."""

    def split_by_shard() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            offsets = run_offsets(batch["shard"].to_numpy()).tolist()
            for start, end in zip(offsets, offsets[1:]):
                yield batch["shard"][start].as_py(), batch[start:end]

    for shard_id, group in groupby(split_by_shard(), key=itemgetter(0)):
        shard = _Shard(state.shard_file(uri, shard_id))
        for _, probes in group:
            hits = probes.filter(
                shard.common.contains(_to_filter_hashes(_get_digests(probes)))
            )
            if len(hits):
                digests = _get_digests(hits)
                indexes = np.searchsorted(shard.digests, digests).clip(
                    max=len(shard.digests) - 1
                )
                ref_counts = np.where(
                    shard.digests[indexes] == digests, shard.counts[indexes], 0
                )
                is_owner = shard.owners[indexes] == hits["id"].to_numpy()
                yield hits.filter(
                    (ref_counts >= state.min_docs) & ~is_owner
                ).drop_columns("shard")


def _drop_lines(texts: pa.Array, unwanted: pa.Array) -> pa.Array:
    def filter_lines(text: bytes, digests: set[bytes]) -> tuple[int, int, bytes]:
        lines = text.split(b"\n")
        retained = [
            line
            for line in lines
            if not digests or _hash_key(_normalize_line(line)) not in digests
        ]
        return len(lines), len(lines) - len(retained), b"\n".join(retained)

    result_type = pa.struct(
        {"n_lines": pa.int64(), "n_dropped": pa.int64(), "text": pa.binary()}
    )
    chunks = []
    for row_slice in chunk_slices(texts):
        pairs = zip(
            texts[row_slice].cast("binary").to_pylist(), unwanted[row_slice].to_pylist()
        )
        chunks.append(
            pa.array(
                [filter_lines(text, set(keys or ())) for text, keys in pairs],
                result_type,
            )
        )
    return pa.concat_arrays(chunks).view(
        pa.struct([*list(result_type)[:2], ("text", pa.string())])
    )
