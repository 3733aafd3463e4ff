"""Spark helpers shared by the operators: input columns, work tables and prefix sums."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from importlib.resources import files
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.session import estimate_size_bytes, session_settings
from rowtide.storage import Folder, stored, new_work_folder

# Upstream shuffle files are no longer needed once a table is written.
_WORK_TABLE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_MIN_SPLIT_BYTES = 4 * 2**20
NULL_ID = -(2**63)

_contexts_with_package = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, like ``--py-files``."""

    def add_sources(archive: zipfile.ZipFile, folder, prefix: str) -> None:
        for entry in folder.iterdir():
            if entry.is_dir():
                add_sources(archive, entry, f"{prefix}/{entry.name}")
            elif entry.name.endswith(".py"):
                archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())

    if spark.sparkContext not in _contexts_with_package:
        with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
            add_sources(archive, files("rowtide"), "rowtide")
        uri = new_work_folder(spark, "code").write_file(
            "rowtide-tasks.zip", buffer.getvalue()
        )
        spark.sparkContext.addPyFile(uri)
        _contexts_with_package.add(spark.sparkContext)


def map_batches(
    rows: DataFrame,
    func: Callable[..., Iterator[pa.RecordBatch]],
    schema: str,
    **kwargs,
) -> DataFrame:
    """Run ``func(batches, **kwargs)`` on the Arrow batches of each partition."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(partial(func, **kwargs), schema)


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def document_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def null_safe_id() -> Column:
    """Return ``doc_id`` with nulls replaced by the ``NULL_ID`` sentinel so they match in joins."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID)).alias("id")


def text_hash() -> Column:
    """Hash the text to distinguish rows that share an id."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def row_struct() -> Column:
    """Wrap all input columns in a struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def spread(rows: DataFrame) -> DataFrame:
    """Repartition the input if it is too small for its scan to use every core."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(rows) < parallelism * _MIN_SPLIT_BYTES
    return rows.repartition(parallelism) if is_small else rows


def write_table(rows: DataFrame, folder: Folder) -> DataFrame:
    """Materialize ``rows`` as a table that survives executor loss, and return that table."""
    with session_settings(rows.sparkSession, _WORK_TABLE_SETTINGS):
        return stored(rows, folder)


def write_work_table(rows: DataFrame, label: str) -> DataFrame:
    """``write_table`` into a new folder under ``spark.checkpoint.dir``."""
    return write_table(rows, new_work_folder(rows.sparkSession, label))


def without_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that an input that grows with the corpus is never broadcast.

    Spark estimates its size from the Parquet files, which can be a tenth of its in-memory size.
    """
    return df.hint("merge")


def sample_by_hash(
    rows: DataFrame, key: str, sample_size: int, total_rows: int
) -> DataFrame:
    """Sample at most ``sample_size`` of ``total_rows`` by ``key`` hash, regardless of partitioning."""
    hash_bucket = F.pmod(F.xxhash64(key), F.lit(max(total_rows, 1)))
    return (
        rows.filter(hash_bucket < 2 * sample_size)
        .orderBy(hash_bucket, key)
        .limit(sample_size)
    )


def with_exclusive_prefix_sum(
    rows: DataFrame,
    output_col: str,
    value: Column,
    *,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str],
) -> DataFrame:
    """Add the sum of ``value`` over each key's preceding rows, ordered by ``block`` then ``order``.

    Each block is a separate window partition, offset by the totals of the preceding blocks, so a
    key of any size is distributed over as many tasks as it has blocks. ``rows`` is read twice.
    """

    def sum_preceding(
        column: Column, partition_by: Sequence, order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        total = F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
        return F.coalesce(total, F.lit(0))

    rows = rows.withColumn("_block", block)
    block_keys = [*keys, "_block"]
    block_totals = rows.groupBy(block_keys).agg(F.sum(value).alias("_base"))
    block_offsets = block_totals.withColumn(
        "_base", sum_preceding(F.col("_base"), keys, ["_block"])
    )
    prefix_sum = F.col("_base") + sum_preceding(value, block_keys, order)
    return (
        rows.join(block_offsets, block_keys)
        .withColumn(output_col, prefix_sum)
        .drop("_block", "_base")
    )
