"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Only distinct fingerprints are compared. Two that differ in at most ``radius`` bits match on at least
one of ``radius + 1`` bit bands, so each is assigned to one bucket per band. Oversized buckets are
split recursively by banding the remaining bits. Each bucket is indexed with a BK-tree.

Each shard's trees are built once and distributed as a file on shared storage, bypassing the driver.
Search dominates the cost, so probes are partitioned evenly across all tasks, and each task
memory-maps the shards that its probes need.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rowtide.llm.kernels.array_files import read_arrays, write_arrays
from rowtide.llm.kernels.arrays import iter_groups
from rowtide.llm.kernels.bk_tree import BKForest, build_spanning_forest
from rowtide.llm.runtime import (
    NULL_ID,
    null_safe_id,
    map_batches,
    without_broadcast,
    ship_package,
    spread,
    text_hash,
    row_struct,
    text_or_empty,
    write_work_table,
    write_table,
)
from rowtide.operators.graph import connected_components
from rowtide.operators.relational import union_all
from rowtide.operators.skew import salted_join
from rowtide.session import estimate_task_count
from rowtide.storage import Folder, scratch_folder

SHINGLE_WORDS, RADIUS, HASH_SEED = 3, 2, 42
TREE_SIZE = 8_192
SHARD_SIZE = 500_000
_SHINGLE_BATCH_SIZE = 2**16 - 1

Batches = Iterator[pa.RecordBatch]


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's signed fingerprint: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Text with fewer than
    ``shingle_words`` words forms a single shingle, and text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), ">u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return each row's ``doc_id``, signed ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``radius`` are linked, and each connected component is
    labeled with its smallest id. Texts without words have fingerprint 0 and are linked as usual.
    Rows that share an id are evaluated independently, and null ids sort first.
    """
    return _with_representative(docs, shingle_words, radius).select(
        F.nullif("id", F.lit(NULL_ID)).alias("doc_id"),
        "fingerprint",
        F.nullif("keeper.id", F.lit(NULL_ID)).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one unmodified row per connected component, choosing the smallest id."""
    representatives = (
        _with_representative(docs, shingle_words, radius).select("keeper.*").distinct()
    )
    rows = docs.select(null_safe_id(), text_hash(), row_struct())
    matched_rows = rows.join(
        without_broadcast(representatives), representatives.columns
    )
    return matched_rows.dropDuplicates(representatives.columns).select("row.*")


def link_fingerprints(
    fingerprints: DataFrame, radius: int = RADIUS, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting distinct ``fingerprint`` values within ``radius`` bits.

    The edges form the same connected components as the full set of pairs, without listing them all.
    """
    num_tasks = estimate_task_count(fingerprints.sparkSession)
    with scratch_folder(fingerprints.sparkSession, "bk-trees") as scratch:
        bucketed = _assign_lsh_buckets(
            fingerprints, radius, max(tree_size, 2**radius), scratch
        )
        parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
        num_shards = max(parallelism, bucketed.count() // SHARD_SIZE)
        uri = scratch.uri()
        bucketed = bucketed.withColumn(
            "shard", F.pmod("bucket", F.lit(num_shards)).cast("int")
        )
        by_shard = bucketed.repartitionById(num_shards, "shard")
        map_batches(by_shard, _build_trees, "shard int", uri=uri).count()
        probes = bucketed.repartitionByRange(
            num_tasks, "shard", "bucket"
        ).sortWithinPartitions("shard")
        edges = map_batches(
            probes, _search_trees, "a bigint, b bigint", uri=uri, radius=radius
        )
        return write_work_table(edges.distinct(), "simhash-links")


def _with_representative(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's ``id`` and ``fingerprint`` with its component's smallest (id, text hash)."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        values = [simhash(text.as_py(), shingle_words) for text in texts.cast("binary")]
        return pa.array(values, "int64")

    texts = spread(docs.select(null_safe_id(), text_or_empty()))
    rows = texts.select("id", text_hash(), simhash_udf("text").alias("fingerprint"))
    rows = write_work_table(rows, "fingerprints")
    min_doc_key = F.min(F.struct("id", "text_hash")).alias("first")
    fingerprints = write_work_table(
        rows.groupBy("fingerprint").agg(min_doc_key), "distinct-fingerprints"
    )

    edges = link_fingerprints(fingerprints.select("fingerprint"), radius)
    components = connected_components(
        edges.select([F.col(endpoint).cast("string") for endpoint in "ab"])
    )
    components = components.select(
        F.col("node").cast("bigint").alias("fingerprint"), "component"
    )
    members = write_work_table(
        fingerprints.join(components, "fingerprint"), "linked-fingerprints"
    )
    component_min_keys = members.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    resolved_members = salted_join(
        members, component_min_keys, ["component"], "inner", spread_by="fingerprint"
    )
    representatives = fingerprints.join(
        resolved_members.drop("first"), "fingerprint", "left"
    ).select("fingerprint", F.coalesce("leader", "first").alias("keeper"))
    return salted_join(rows, representatives, ["fingerprint"], "inner", spread_by="id")


def _assign_lsh_buckets(
    fingerprints: DataFrame, radius: int, tree_size: int, scratch: Folder
) -> DataFrame:
    """Return (``bucket``, ``fingerprint``) rows so that any pair within ``radius`` shares a bucket.

    A bucket holds the fingerprints that match on the bits of its mask. Each pass extends the masks
    of buckets larger than ``tree_size``. In the worst case, the loop terminates when too few
    unmasked bits remain for a bucket to exceed that size.
    """
    bucket_size, finalized = F.col("count"), []
    pending, masks = fingerprints.withColumn("mask", F.lit(0).cast("bigint")), [0]
    while masks:
        mask_mapping = [
            F.lit(value).cast(data_type)
            for mask in masks
            for value, data_type in (
                (mask, "bigint"),
                (_extend_mask(mask, radius + 1), "array<bigint>"),
            )
        ]
        entries = pending.withColumn(
            "mask", F.explode(F.create_map(mask_mapping)[F.col("mask")])
        )
        entries = entries.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        bucket_counts = entries.groupBy("mask", "bits").count().filter(bucket_size > 1)
        bucket_counts = write_table(bucket_counts, scratch / f"sizes-{len(finalized)}")
        candidates = salted_join(
            entries, bucket_counts, ["mask", "bits"], "inner", spread_by="fingerprint"
        )
        candidates = write_table(candidates, scratch / f"buckets-{len(finalized)}")
        bucket = F.xxhash64("mask", "bits").alias("bucket")
        finalized.append(
            candidates.filter(bucket_size <= tree_size).select(bucket, "fingerprint")
        )
        pending = candidates.filter(bucket_size > tree_size).select(
            "fingerprint", "mask"
        )
        masks = [mask for (mask,) in pending.select("mask").distinct().collect()]
    return union_all(finalized)


def _extend_mask(mask: int, num_bands: int) -> list[int]:
    """Split the unset bits into disjoint bands and return the signed mask extended by each band."""
    unset_bits = [
        (1 << bit) * (-1 if bit == 63 else 1)
        for bit in range(64)
        if not mask >> bit & 1
    ]
    return [mask + sum(unset_bits[band::num_bands]) for band in range(num_bands)]


def _get_buckets_and_fingerprints(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    return batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy().view(np.uint64)


def _build_trees(batches: Batches, uri: str) -> Batches:
    if shard_batches := list(batches):
        shard = pa.concat_batches(shard_batches)
        write_arrays(
            f"{uri}/trees-{shard['shard'][0]}",
            BKForest.of(*_get_buckets_and_fingerprints(shard))._asdict(),
        )
        yield shard.select(["shard"])[:1]


def _search_trees(batches: Batches, uri: str, radius: int) -> Batches:
    for batch in batches:
        buckets, fingerprints = _get_buckets_and_fingerprints(batch)
        for shard, indices in iter_groups(batch["shard"].to_numpy()):
            forest = BKForest(**read_arrays(f"{uri}/trees-{shard}"))
            edges = np.zeros((2, 0), np.uint64)
            for probes, matches in forest.within(
                buckets[indices], fingerprints[indices], radius
            ):
                if (is_canonical := probes < matches).any():
                    edges = build_spanning_forest(
                        np.hstack(
                            [edges, [probes[is_canonical], matches[is_canonical]]]
                        )
                    )
            yield pa.record_batch(dict(zip("ab", edges.astype(np.int64))))
