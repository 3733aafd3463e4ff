"""Sort-based exact text deduplication using only Spark's built-in functions.

Spark's range partitioner samples the partition boundaries, and its external sort makes duplicates
adjacent. Duplicates are always confirmed by a full byte comparison with the adjacent row.

The sort key is the text's prefix, then its hash, then the full text. Partition boundaries use only
the first two, so the sample stays small for any text length and a common prefix causes no skew.
Heavily duplicated texts are salted into buckets (the ``lane`` column) that are sorted separately;
the rows kept from each bucket are then sorted and compared in a second pass.
"""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.runtime import document_id, row_struct, text_or_empty, write_work_table
from rowtide.session import estimate_task_count

Normaliser = Callable[[Column], Column]
Keep = Literal["smallest", "largest"]

_LEADING_BYTES = 16
_SORT_KEY = ["leading", "hash"]
_SALTED_KEY = [*_SORT_KEY, "lane"]
_LANES_PER_TASK, _FEWEST_LANE_ROWS = 4, 50


def unchanged(text: Column) -> Column:
    return text


def fold_case_and_space(text: Column) -> Column:
    """Lowercase the text, collapse consecutive whitespace to one space and trim the ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def find_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = unchanged, keep: Keep = "smallest"
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Among rows whose texts are equal after ``normalise``, exactly one is marked ``kept``: the one
    with the smallest or largest id, with nulls last in both cases. Null and empty texts are equal.
    Identical rows each count towards the group size, and at most one of them is kept.
    """
    return _mark_duplicates(docs, normalise, keep, [])


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = unchanged, keep: Keep = "smallest"
) -> DataFrame:
    """Deduplicate ``docs``, returning the original rows that ``find_exact_duplicates`` keeps."""
    return (
        _mark_duplicates(docs, normalise, keep, [row_struct()])
        .filter("kept")
        .select("row.*")
    )


def _mark_duplicates(
    docs: DataFrame,
    normalise: Normaliser,
    keep: Keep,
    passthrough_columns: Sequence[Column],
) -> DataFrame:
    id_order = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}[keep]
    num_tasks = estimate_task_count(docs.sparkSession)
    content = F.col("content")
    df = docs.select(
        document_id(),
        normalise(text_or_empty()).cast("binary").alias("content"),
        *passthrough_columns,
    )
    passthrough_names = df.columns[2:]
    df = df.withColumns(
        {
            "leading": F.substring(content, 1, _LEADING_BYTES),
            "hash": F.xxhash64(content),
        }
    )
    # A retried task reads the same partition, so each row's salt is stable across retries.
    salt = F.pmod(
        F.hash("doc_id", F.spark_partition_id()), F.coalesce("lanes", F.lit(1))
    )
    salted_df = (
        df.join(F.broadcast(_find_hot_hashes(df, num_tasks)), "hash", "left")
        .withColumn("lane", salt)
        .repartitionByRange(num_tasks, *_SALTED_KEY)
        .withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1)})
    )
    is_salted_candidate = F.col("kept") & F.col("lanes").isNotNull()
    marked_df = _mark_adjacent_duplicates(salted_df, _SALTED_KEY, id_order).withColumns(
        {
            "text_sha256": F.sha2(content, 256),
            "content": F.when(is_salted_candidate, content),
        }
    )
    runs_df = write_work_table(_merge_runs(marked_df, _SALTED_KEY), "sorted-runs")

    # There is one candidate per salt bucket, and _find_hot_hashes bounds the number of buckets.
    candidates_df = runs_df.filter(is_salted_candidate).withColumnRenamed(
        "run", "lane_run"
    )
    merged_df = _merge_runs(
        _mark_adjacent_duplicates(candidates_df, _SORT_KEY, id_order), _SORT_KEY
    )
    global_result = F.struct("keep_id", "group_size", "kept").alias("whole")
    merged_df = merged_df.select(
        *_SALTED_KEY, F.col("lane_run").alias("run"), global_result
    )
    return runs_df.join(F.broadcast(merged_df), [*_SALTED_KEY, "run"], "left").select(
        "doc_id",
        F.coalesce("whole.keep_id", "keep_id").alias("keep_id"),
        F.coalesce("whole.group_size", "group_size").alias("group_size"),
        (F.col("kept") & F.coalesce("whole.kept", F.lit(True))).alias("kept"),
        "text_sha256",
        *passthrough_names,
    )


def _find_hot_hashes(df: DataFrame, num_tasks: int) -> DataFrame:
    """Return the hashes that need multiple salt buckets: at most ``_LANES_PER_TASK`` per task."""
    rows_per_bucket = max(
        _FEWEST_LANE_ROWS, -(-df.count() // (_LANES_PER_TASK * num_tasks))
    )
    num_buckets = F.ceil(F.count("*") / rows_per_bucket).cast("int").alias("lanes")
    return write_work_table(
        df.groupBy("hash").agg(num_buckets).filter(F.col("lanes") > 1), "busy-texts"
    )


def _mark_adjacent_duplicates(
    df: DataFrame, keys: Sequence[str], id_order: Callable
) -> DataFrame:
    """Sort by content, number each ``run`` of duplicates and mark its first row as ``kept``."""
    window = Window.partitionBy(*keys).orderBy("content", id_order("keep_id"), "lane")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_run_start = ~F.col("content").eqNullSafe(F.lag("content").over(window))
    return df.withColumn("kept", is_run_start).withColumn(
        "run", F.count_if("kept").over(cumulative_window)
    )


def _merge_runs(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    run_window = Window.partitionBy(*keys, "run")
    return df.withColumns(
        {
            "keep_id": F.max(F.when(F.col("kept"), F.col("keep_id"))).over(run_window),
            "group_size": F.sum("group_size").over(run_window),
        }
    )
