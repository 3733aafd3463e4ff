"""Store a tokenized corpus in files that can be searched without decoding.

The token ids of all documents form one stream, in ascending ``doc_id`` order. The stream is sharded
at document boundaries, and each shard is one zstd-compressed file with three arrays: ``planes`` (the
wavelet matrix of its token ids) and the ``doc_ids`` and ``offsets`` of its documents. The Parquet
table ``manifest`` lists the files and is written last, so files from failed tasks are never read.
"""

import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.errors import ConfigurationError
from rowtide.llm.kernels.array_files import read_arrays, write_arrays
from rowtide.llm.kernels.arrays import iter_groups, lengths_to_offsets
from rowtide.llm.kernels.texts import to_binary_array, iter_rows, iter_text_chunks
from rowtide.llm.kernels.wavelet_matrix import WaveletMatrix
from rowtide.llm.runtime import (
    NULL_ID,
    null_safe_id,
    map_batches,
    text_or_empty,
    with_exclusive_prefix_sum,
    write_table,
)
from rowtide.llm.tokens import Encoding
from rowtide.session import estimate_task_count
from rowtide.storage import Folder, scratch_folder

SHARD_TOKENS = 2**20
_MANIFEST_SCHEMA = "file string, start bigint, n_tokens bigint"
_POSITION_BLOCK_BITS = 20

Batches = Iterator[pa.RecordBatch]


class TokenStore:
    """A token store backed by ``folder``. Positions are token offsets into the global stream."""

    def __init__(self, folder: Folder):
        self._shards_uri = (folder / "shards").uri()
        self.manifest = folder.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            (folder / "manifest").path
        )

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        encoding: Encoding,
        folder: Folder,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "TokenStore":
        """Tokenize every row of ``docs`` and write the result to a new store.

        Null or empty text is stored as just the end token id. Documents are never split, so a long
        one can make its shard exceed ``shard_tokens``. Null ids sort first, and rows that share an
        id are all stored, ordered by text. Empty input produces an empty store.
        """
        if (folder / "manifest").exists():
            raise ConfigurationError(f"{folder.path} already holds a token store")
        sorted_docs = (
            docs.select(null_safe_id(), text_or_empty())
            .repartitionByRange(estimate_task_count(folder.spark), "id")
            .sortWithinPartitions("id", "text")
        )
        shard_metadata = map_batches(
            sorted_docs,
            _write_shards,
            "part bigint, shard bigint, file string, n_tokens bigint",
            encoding=encoding,
            uri=(folder / "shards").create().uri(),
            shard_tokens=shard_tokens,
        )
        with scratch_folder(folder.spark, "token-shards") as scratch:
            shards = write_table(shard_metadata, scratch / "shards")
            manifest = with_exclusive_prefix_sum(
                shards,
                "start",
                F.col("n_tokens"),
                keys=[],
                block=F.col("part"),
                order=["shard"],
            )
            write_table(
                manifest.select("file", "start", "n_tokens"), folder / "manifest"
            )
        return cls(folder)

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` position and token ``ids``."""
        return self._scan(_read_documents, "doc_id bigint, start bigint, ids binary")

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token_id``. An empty store returns no rows."""
        schema = "token_id bigint, occurrences bigint"
        shard_counts = self._scan(_count, schema, token_ids=sorted(set(token_ids)))
        return shard_counts.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return each ``position`` of a token, with its ``doc_id`` and in-document ``offset``."""
        schema = "position bigint, doc_id bigint, offset bigint"
        return self._scan(_locate, schema, token_id=token_id)

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct ``position``, skipping any out of range."""
        position = F.col("position")
        start = F.col("start")
        last = start + F.col("n_tokens") - 1
        first_block, last_block, block = (
            F.shiftright(column, _POSITION_BLOCK_BITS)
            for column in (start, last, position)
        )
        shards = self.manifest.withColumn(
            "block", F.explode(F.sequence(first_block, last_block))
        )
        positions_by_file = (
            positions.select(position.cast("bigint"))
            .distinct()
            .join(shards, (block == F.col("block")) & position.between(start, last))
            .select("file", "start", "position")
            .repartition("file")
            .sortWithinPartitions("position")
        )
        schema = "position bigint, token_id bigint"
        return map_batches(
            positions_by_file, _lookup_tokens, schema, uri=self._shards_uri
        )

    def _scan(self, func, schema: str, **kwargs) -> DataFrame:
        num_tasks = estimate_task_count(self.manifest.sparkSession)
        files = self.manifest.select("file", "start").repartition(num_tasks)
        return map_batches(files, func, schema, uri=self._shards_uri, **kwargs)


class _Shard:
    def __init__(self, uri: str, file: str):
        arrays = read_arrays(f"{uri}/{file}")
        self.offsets = arrays["offsets"]
        self.doc_ids = pa.array(arrays["doc_ids"], mask=arrays["doc_ids"] == NULL_ID)
        self.matrix = WaveletMatrix.from_words(arrays["planes"], int(self.offsets[-1]))


def _write_shards(
    batches: Batches, encoding: Encoding, uri: str, shard_tokens: int
) -> Batches:
    def iter_encoded_documents() -> Iterator[tuple[int, int, np.ndarray]]:
        base_offset = 0
        for chunk in iter_text_chunks(batches):
            ids, offsets = encoding.encode(chunk["text"])
            shard_ids = ((base_offset + offsets) // shard_tokens).tolist()
            yield from zip(
                shard_ids, chunk["id"].to_pylist(), np.split(ids, offsets[1:-1])
            )
            base_offset += len(ids)

    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:12]
    for shard_id, shard_docs in groupby(
        iter_encoded_documents(), key=lambda document: document[0]
    ):
        _, doc_ids, ids = zip(*shard_docs)
        arrays = {
            "planes": WaveletMatrix.of(np.concatenate(ids)).words(),
            "doc_ids": np.array(doc_ids, np.int64),
            "offsets": lengths_to_offsets(
                np.array([len(doc_tokens) for doc_tokens in ids])
            ),
        }
        file = f"{partition_id:06}-{shard_id:05}-{attempt_id}.wavelet"
        write_arrays(f"{uri}/{file}", arrays, compress=True)
        n_tokens = arrays["offsets"][-1:]
        yield pa.record_batch(
            {"part": [partition_id], "shard": [shard_id], "file": [file], "n": n_tokens}
        )


def _read_documents(batches: Batches, uri: str) -> Batches:
    for file, start in iter_rows(batches):
        shard = _Shard(uri, file)
        ids = to_binary_array(shard.matrix.symbols(), shard.offsets)
        starts = start + shard.offsets[:-1]
        yield pa.record_batch({"doc_id": shard.doc_ids, "start": starts, "ids": ids})


def _count(batches: Batches, uri: str, token_ids: list[int]) -> Batches:
    totals = np.zeros(len(token_ids), np.int64)
    files = [file for file, _ in iter_rows(batches)]
    for file in files:
        totals += np.fromiter(map(_Shard(uri, file).matrix.count, token_ids), np.int64)
    if files:
        yield pa.record_batch(
            {"token_id": np.array(token_ids, np.int64), "occurrences": totals}
        )


def _locate(batches: Batches, uri: str, token_id: int) -> Batches:
    for file, start in iter_rows(batches):
        shard = _Shard(uri, file)
        local_positions = shard.matrix.occurrences(token_id)
        doc_indices = np.searchsorted(shard.offsets, local_positions, side="right") - 1
        doc_ids = shard.doc_ids.take(doc_indices)
        offsets = local_positions - shard.offsets[doc_indices]
        yield pa.record_batch(
            {"position": start + local_positions, "doc_id": doc_ids, "offset": offsets}
        )


def _lookup_tokens(batches: Batches, uri: str) -> Batches:
    for batch in batches:
        for start, indices in iter_groups(batch["start"].to_numpy()):
            positions = batch["position"].to_numpy()[indices]
            token_ids = _Shard(uri, batch["file"][indices[0]].as_py()).matrix.access(
                positions - start
            )
            yield pa.record_batch({"position": positions, "token_id": token_ids})
