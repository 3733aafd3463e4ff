"""Helpers for unions, joins, deduplication and sampling."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.session import session_settings, estimate_task_count


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union named DataFrames, prepending a ``label_column`` that holds each input's name."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def transform_and_union(
    dfs: Mapping[str, DataFrame],
    label_column: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to each named input and combine the results with ``union_with_label``."""
    return union_with_label(
        {name: transform(df) for name, df in dfs.items()}, label_column
    )


def multiplex(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with different schemas, nesting each in a struct column named after it."""
    return union_all(df.select(F.struct("*").alias(name)) for name, df in dfs.items())


def demultiplex(multiplexed: DataFrame, name: str) -> DataFrame:
    """Extract the named input from a ``multiplex`` result, restoring its original columns."""
    return multiplexed.filter(F.col(name).isNotNull()).select(f"{name}.*")


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None = None,
) -> DataFrame:
    """Equi-join on ``keys`` with an optional extra condition, keeping the left key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key) == F.col(right_key) for key, right_key in right_keys.items()
    ]
    if condition is not None:
        conditions.append(condition)
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order``.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    value_columns = [column for column in rows.columns if column not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order)).alias("_latest")
    return rows.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def take_sample(rows: DataFrame, size: int, total_rows: int) -> list[tuple]:
    """Collect about ``size`` of ``total_rows`` rows for job planning, capped at ``2 * size``."""
    spark = rows.sparkSession
    with session_settings(
        spark, {"spark.sql.limit.initialNumPartitions": str(estimate_task_count(spark))}
    ):
        return rows.sample(fraction=min(1.0, size / total_rows), seed=0).take(2 * size)
