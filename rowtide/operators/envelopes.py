"""Flatten CDC envelopes: rows with ``op``, ``ts_ms`` and the ``before`` and ``after`` images.

``op`` is c (create), r (snapshot read), u (update) or d (delete). All functions also support
streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import millis_to_timestamp

CHANGE_OPS = ("c", "r", "u", "d")


def is_delete() -> Column:
    return F.col("op") == "d"


def image_columns(image: Column | str, fields: Sequence[str]) -> list[Column]:
    image = F.col(image) if isinstance(image, str) else image
    return [image[field].alias(field) for field in fields]


def keyed_field(field: str) -> Column:
    """Read a field from the image identifying the row: ``before`` for deletes, else ``after``."""
    return (
        F.when(is_delete(), F.col("before")[field])
        .otherwise(F.col("after")[field])
        .alias(field)
    )


def filter_change_events(envelopes: DataFrame) -> DataFrame:
    """Drop envelopes that cannot be replayed: tombstones, unknown ops and null timestamps."""
    return envelopes.filter(F.col("op").isin(*CHANGE_OPS) & F.col("ts_ms").isNotNull())


def flatten(
    envelopes: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Build audit rows with the ``keep`` columns, ``op``, ``fields`` from ``after``, and ``ts``.

    No rows are filtered out. A delete has no ``after`` values, and a tombstone yields all nulls.
    """
    after_cols = image_columns("after", fields)
    return envelopes.select(
        *keep, "op", *after_cols, millis_to_timestamp("ts_ms").alias("ts")
    )


def flatten_keyed(
    envelopes: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Like ``flatten``, but deletes take their key and values from the ``before`` image."""
    return envelopes.select(
        *keep, "op", *map(keyed_field, fields), millis_to_timestamp("ts_ms").alias("ts")
    )
