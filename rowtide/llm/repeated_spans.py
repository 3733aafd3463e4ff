"""Remove every byte covered by a long substring that occurs more than once in the corpus.

A substring of ``min_bytes`` bytes, a *window*, is repeated if and only if its suffix shares a prefix
of at least that length with an adjacent suffix array entry. The array is too large for one machine,
so it is built in buckets that co-locate the suffixes of identical windows:

1. Split texts into segments, keyed by content common to all their windows. A segment with a unique
   key has nothing to match in its bucket, so its bytes are never shuffled.
2. Split hot keys, which have too many distinct segments, on progressively longer shared content.
3. Sort the suffixes of each key's distinct segments with deep-shallow sorting.
4. Join each segment's repeated span back to every occurrence of that segment.

Hashes only assign suffixes to buckets; matches are determined by comparing bytes.
"""

from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.kernels.arrays import expand_ranges, lengths_to_offsets
from rowtide.llm.kernels.deep_shallow import sort_suffixes
from rowtide.llm.kernels.segments import Segment, Segmenter
from rowtide.llm.kernels.texts import chunk_slices, iter_rows
from rowtide.llm.runtime import (
    NULL_ID,
    null_safe_id,
    map_batches,
    without_broadcast,
    spread,
    text_hash,
    text_or_empty,
    write_work_table,
    write_table,
)
from rowtide.operators.relational import union_all
from rowtide.operators.skew import salted_join
from rowtide.session import estimate_task_count
from rowtide.storage import Folder, scratch_folder

MIN_BYTES = 400
BUCKET_SEGMENTS = 2_000
_SUFFIXES_AT_ONCE, _ROWS_AT_ONCE = 200_000, 10_000
_DOCUMENT_KEY = ["id", "text_hash"]

Batches = Iterator[pa.RecordBatch]


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_segments: int = BUCKET_SEGMENTS
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``removed`` byte spans and ``kept`` bytes.

    Every occurrence of a repeated window is removed, including overlapping occurrences and those
    within one document. Text is processed as UTF-8 bytes, so ``kept`` is binary and may contain
    partial characters. Spans are maximal and sorted, each with a ``start`` and an exclusive ``end``.
    Null text is treated as empty. Each row is a separate document, so all windows of a duplicate
    row count as repeated.
    """
    segmenter = Segmenter(min_bytes)
    num_tasks = estimate_task_count(docs.sparkSession)
    texts = docs.select(null_safe_id(), text_hash(), text_or_empty())
    with scratch_folder(docs.sparkSession, "suffixes") as scratch:
        segments = write_table(
            _find_candidate_segments(texts, segmenter), scratch / "segments"
        )
        segments = _split_hot_keys(segments, segmenter, bucket_segments, scratch)

        copies = F.sum(F.when(F.col("tail") > 0, 2).otherwise(1)).alias("copies")
        distinct_segments = segments.groupBy("key", "lead", "content").agg(copies)
        segment_spans = map_batches(
            distinct_segments.repartition(num_tasks, "key").sortWithinPartitions("key"),
            _find_repeats,
            "content binary, first bigint, end bigint",
            segmenter=segmenter,
        )
        segment_spans = write_table(
            segment_spans.select(_content_digest(), "first", "end"),
            scratch / "stretches",
        )

        occurrences = segments.select("digest", *_DOCUMENT_KEY, "start", "tail")
        matches = salted_join(
            occurrences, segment_spans, ["digest"], "inner", spread_by="id"
        )
        span = F.array(F.expr("start + first"), F.expr("start + end + tail"))
        spans = matches.groupBy(_DOCUMENT_KEY).agg(F.collect_set(span).alias("spans"))
        spans = write_work_table(spans, "repeated-spans")
    strip_spans_udf = F.arrow_udf(
        _strip_spans, "removed array<struct<start: bigint, end: bigint>>, kept binary"
    )
    return (
        texts.join(without_broadcast(spans), _DOCUMENT_KEY, "left")
        .select(
            F.nullif("id", F.lit(NULL_ID)).alias("doc_id"),
            F.octet_length("text").cast("bigint").alias("n_bytes"),
            strip_spans_udf("text", "spans").alias("cut"),
        )
        .select("doc_id", "n_bytes", "cut.*")
    )


def _content_digest() -> Column:
    return F.unhex(F.sha2("content", 224)).alias("digest")


def _find_candidate_segments(texts: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Return the segments whose key occurs more than once.

    One aggregation finds the singleton keys and their locations, avoiding a join on the segment key.
    """
    texts = texts.withColumn("text", F.col("text").cast("binary"))
    doc_key_schema = "id bigint, text_hash bigint"
    schema = f"{doc_key_schema}, key bigint, start bigint, copies bigint"
    keys = map_batches(spread(texts), _emit_segment_keys, schema, segmenter=segmenter)
    location_aggs = [F.max(name).alias(name) for name in (*_DOCUMENT_KEY, "start")]
    singletons = (
        keys.groupBy("key")
        .agg(F.sum("copies").alias("copies"), *location_aggs)
        .filter("copies = 1")
    )
    singletons = singletons.groupBy(_DOCUMENT_KEY).agg(
        F.collect_list(F.col("start").cast("int")).alias("alone")
    )
    repartitioned = texts.repartition(
        estimate_task_count(texts.sparkSession), *_DOCUMENT_KEY
    )
    schema = f"{doc_key_schema}, key bigint, lead bigint, start bigint, tail bigint, content binary"
    joined = repartitioned.join(singletons, _DOCUMENT_KEY, "left")
    return map_batches(joined, _emit_segments, schema, segmenter=segmenter).select(
        "*", _content_digest()
    )


def _split_hot_keys(
    segments: DataFrame, segmenter: Segmenter, bucket_segments: int, scratch: Folder
) -> DataFrame:
    """Rekey segments until no key has more than ``bucket_segments`` distinct segments.

    Windows at a similar distance from their anchor share more bytes than the key covers, so each
    segment is split into distance bands keyed by those bytes. Bands narrow on every pass, down to
    single windows, where the key covers the entire window.
    """
    finalized, band_width = [], segmenter.reach
    while band_width > 1:
        sizes = segments.groupBy("key").agg(F.count_distinct("digest").alias("size"))
        hot_keys = sizes.filter(F.col("size") > bucket_segments).select("key")
        hot_keys = write_table(hot_keys, scratch / f"crowded-{band_width}")
        if hot_keys.isEmpty():
            break
        band_width = -(-band_width // 4)
        finalized.append(
            salted_join(segments, hot_keys, ["key"], "left_anti", spread_by="id")
        )
        hot_segments = salted_join(
            segments, hot_keys, ["key"], "left_semi", spread_by="id"
        )
        bands = _split_into_bands(hot_segments, segmenter.window, band_width)
        segments = write_table(bands, scratch / f"segments-{band_width}")
    return union_all([*finalized, segments])


def _split_into_bands(
    segments: DataFrame, window_size: int, band_width: int
) -> DataFrame:
    lead = F.col("lead")
    band_start = F.col("band") * band_width
    last_lead = lead - (F.length("content") - window_size)
    bands = F.sequence(F.floor(last_lead / band_width), F.floor(lead / band_width))
    new_lead = F.least(lead, band_start + band_width - 1)
    length = new_lead - F.greatest(last_lead, band_start) + window_size

    def slice_content(start: Column, size: Column) -> Column:
        return F.col("content").substr((start + 1).cast("int"), size.cast("int"))

    shared_content = slice_content(
        lead - band_start, F.lit(window_size - band_width + 1)
    )
    return (
        segments.withColumn("band", F.explode(bands))
        .select(
            *_DOCUMENT_KEY,
            F.xxhash64("key", "band", shared_content).alias("key"),
            new_lead.alias("lead"),
            (F.col("start") + lead - new_lead).alias("start"),
            "tail",
            slice_content(lead - new_lead, length).alias("content"),
        )
        .select("*", _content_digest())
    )


def _to_record_batches(rows: Iterator[tuple], column_names: list[str]) -> Batches:
    for chunk in batched(rows, _ROWS_AT_ONCE):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*chunk)], column_names
        )


def _emit_segment_keys(batches: Batches, segmenter: Segmenter) -> Batches:
    rows = (
        (doc_id, text_hash, segment.key, segment.start, 2 if segment.tail else 1)
        for doc_id, text_hash, text in iter_rows(batches)
        for segment in segmenter.segments(text)
    )
    return _to_record_batches(rows, [*_DOCUMENT_KEY, "key", "start", "copies"])


def _emit_segments(batches: Batches, segmenter: Segmenter) -> Batches:
    def iter_candidate_rows() -> Iterator[tuple]:
        for doc_id, text_hash, text, singletons in iter_rows(batches):
            singleton_starts = set(singletons or ())
            for segment in segmenter.segments(text):
                if segment.start not in singleton_starts:
                    yield doc_id, text_hash, *segment

    return _to_record_batches(iter_candidate_rows(), [*_DOCUMENT_KEY, *Segment._fields])


def _find_repeats(batches: Batches, segmenter: Segmenter) -> Batches:
    """Find repeated spans, sorting suffixes in batches of complete key groups to bound memory."""
    buffer, num_suffixes = [], 0
    for _, rows in groupby(iter_rows(batches), key=itemgetter(0)):
        for row in rows:
            buffer.append(row)
            num_suffixes += len(row[2]) - segmenter.window + 1
        if num_suffixes >= _SUFFIXES_AT_ONCE:
            yield _compute_repeated_spans(buffer, segmenter)
            buffer, num_suffixes = [], 0
    if buffer:
        yield _compute_repeated_spans(buffer, segmenter)


def _compute_repeated_spans(
    segments: list[tuple], segmenter: Segmenter
) -> pa.RecordBatch:
    """Return each segment's repeated span. Its windows all overlap, so it has at most one."""
    keys, leads, contents, copies = zip(*segments)
    offsets = lengths_to_offsets(np.fromiter(map(len, contents), np.int64))
    window_counts = np.diff(offsets) - segmenter.window + 1
    window_starts = expand_ranges(np.zeros_like(window_counts), window_counts)
    first_bucket = np.unique(keys, return_inverse=True)[1] * segmenter.reach + leads
    order, lcp_lengths = sort_suffixes(
        b"".join(contents),
        starts=np.repeat(offsets[:-1], window_counts) + window_starts,
        ends=np.repeat(offsets[1:], window_counts),
        buckets=np.repeat(first_bucket, window_counts) - window_starts,
    )
    is_repeated = np.repeat(np.array(copies) > 1, window_counts)
    matches = np.flatnonzero(lcp_lengths >= segmenter.window)
    is_repeated[order[matches]] = is_repeated[order[matches - 1]] = True

    segment_starts = lengths_to_offsets(window_counts)[:-1]
    first = np.minimum.reduceat(
        np.where(is_repeated, window_starts, segmenter.reach), segment_starts
    )
    end = np.maximum.reduceat(
        np.where(is_repeated, window_starts + segmenter.window, 0), segment_starts
    )
    return pa.record_batch(
        {"content": list(contents), "first": first, "end": end}
    ).filter(end > 0)


def _strip_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def merge_and_strip(
        text: bytes, raw_spans: list[list[int]] | None
    ) -> tuple[list[tuple], bytes]:
        boundaries = [0]
        for start, end in sorted(raw_spans or ()):
            if len(boundaries) > 1 and start <= boundaries[-1]:
                boundaries[-1] = max(boundaries[-1], end)
            else:
                boundaries += [start, end]
        stripped_text = b"".join(
            text[start:end] for start, end in batched([*boundaries, len(text)], 2)
        )
        return list(batched(boundaries[1:], 2)), stripped_text

    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    result_type = pa.struct({"removed": pa.list_(span_type), "kept": pa.binary()})
    chunks = []
    for row_slice in chunk_slices(texts):
        results = map(
            merge_and_strip,
            texts[row_slice].cast("binary").to_pylist(),
            spans[row_slice].to_pylist(),
        )
        chunks.append(pa.array(list(results), result_type))
    return pa.concat_arrays(chunks)
