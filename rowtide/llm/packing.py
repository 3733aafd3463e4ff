"""Pack tokenized documents into training sequences with little padding and no unnecessary splits.

Only the histogram of piece lengths is collected to the driver. The packing plan built from it
numbers the slots for each length, and each piece is assigned the slot that matches its rank among
pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.kernels.arrays import expand_ranges, lengths_to_offsets
from rowtide.llm.kernels.pattern_packing import Plan, plan_packing
from rowtide.llm.kernels.texts import to_binary_array, iter_text_chunks
from rowtide.llm.runtime import (
    document_id,
    map_batches,
    spread,
    text_or_empty,
    with_exclusive_prefix_sum,
    write_work_table,
)
from rowtide.llm.tokens import Encoding
from rowtide.session import create_local_dataframe, estimate_task_count

CAPACITY = 1024


def pack_documents(
    docs: DataFrame, encoding: Encoding, capacity: int = CAPACITY
) -> DataFrame:
    """Split documents into tokenized pieces and assign each piece to a training sequence."""
    return assign_pieces_to_sequences(
        split_documents(docs, encoding, capacity), capacity
    )


def split_documents(
    docs: DataFrame, encoding: Encoding, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Only documents longer than ``capacity`` tokens are split; every piece after the first is full.
    Null or empty text yields one piece containing the end token id. Rows are processed
    independently, so null ids stay null and duplicate rows produce duplicate pieces.
    """
    texts = spread(docs.select(document_id(), text_or_empty()))
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(
        texts, _encode_and_split, schema, encoding=encoding, capacity=capacity
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = CAPACITY
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, based on ``length``.

    Lengths must be between 1 and ``capacity``. Other columns are passed through. The pieces of a
    sequence are contiguous from offset 0. Sequence ids are not consecutive, and pieces of equal
    length may swap positions between runs.
    """
    spark = pieces.sparkSession
    length = F.col("length")
    row_id = F.monotonically_increasing_id().alias("serial")
    rows = write_work_table(
        pieces.select(row_id, length, F.struct("*").alias("row")), "pieces"
    )
    plan = plan_packing(_histogram_of_short_pieces(rows, capacity))
    # Safe to broadcast: at most one row per (pattern, length), and capacity bounds the pattern count.
    slots = F.broadcast(
        create_local_dataframe(spark, list(_places(plan)), _PLACEMENT_PLAN_SCHEMA)
    )

    salt = F.pmod(F.xxhash64("serial"), F.lit(estimate_task_count(spark)))
    short_pieces = rows.filter(length < capacity)
    ranked = with_exclusive_prefix_sum(
        short_pieces, "rank", F.lit(1), keys=["length"], block=salt, order=["serial"]
    )
    slot_index = F.col("rank") - F.col("first_rank")
    packed_pieces = (
        ranked.join(slots, "length")
        .filter((slot_index >= 0) & (slot_index < F.col("pieces")))
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) div per_sequence"),
        )
        .withColumn(
            "offset",
            F.col("first_offset") + slot_index % F.col("per_sequence") * length,
        )
    )
    # A full piece is its own sequence, so most tokens of long documents are never shuffled.
    full_pieces = rows.filter(length == capacity).withColumns(
        {
            "sequence_id": F.col("serial") + plan.total(),
            "offset": F.lit(0).cast("bigint"),
        }
    )
    columns = [
        F.col("row")[name].alias(name)
        for name in pieces.columns
        if name not in _PLACEMENT_COLUMNS
    ]
    return packed_pieces.select(*columns, *_PLACEMENT_COLUMNS).union(
        full_pieces.select(*columns, *_PLACEMENT_COLUMNS)
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``doc_ids`` and ``offsets``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _encode_and_split(
    batches: Iterator[pa.RecordBatch], encoding: Encoding, capacity: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        ids, offsets = encoding.encode(chunk["text"])
        num_full_pieces, remainder = np.divmod(np.diff(offsets) - 1, capacity)
        row_index = np.repeat(np.arange(len(chunk)), num_full_pieces + 1)
        piece_index = expand_ranges(np.zeros_like(num_full_pieces), num_full_pieces + 1)
        end = remainder[row_index] + 1 + piece_index * capacity
        length = np.minimum(end, capacity)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_index),
                "piece": piece_index.astype(np.int32),
                "start": end - length,
                "length": length,
                "ids": to_binary_array(ids, lengths_to_offsets(length)),
            }
        )


def _histogram_of_short_pieces(pieces: DataFrame, capacity: int) -> np.ndarray:
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )
    return np.array([counts.get(length, 0) for length in range(capacity)] + [0])


_PLACEMENT_COLUMNS = ("sequence_id", "offset")
_PLACEMENT_PLAN_SCHEMA = (
    "length bigint, first_rank bigint, pieces bigint, "
    "first_sequence bigint, per_sequence bigint, first_offset bigint"
)


def _places(plan: Plan) -> Iterator[tuple[int, ...]]:
    """Yield one row per (pattern, length), mapping a range of piece ranks to sequence slots."""
    next_rank, first_sequence = Counter(), 0
    for pattern, num_sequences in plan.items():
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            yield length, next_rank[
                length
            ], num_sequences * per_sequence, first_sequence, per_sequence, offset
            next_rank[length] += num_sequences * per_sequence
            offset += length * per_sequence
        first_sequence += num_sequences
