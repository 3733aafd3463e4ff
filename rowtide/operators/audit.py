"""Audit, prune and redact CDC changelogs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import epoch_ms, millis_to_timestamp
from rowtide.operators.envelopes import is_delete, filter_change_events
from rowtide.operators.relational import transform_and_union, latest_per_key
from rowtide.operators.skew import salted_join
from rowtide.operators.state import CHANGE_ORDER, get_latest_changes

# PII fields in the before and after row images.
CUSTOMER_PII_FIELDS = ("first_name", "last_name", "email")
ADDRESS_PII_FIELDS = ("street", "city", "zip")

_IMAGES = ("before", "after")


def logged_fields(log: DataFrame) -> list[str]:
    return log.schema["after"].dataType.fieldNames()


def changed_columns(log: DataFrame) -> DataFrame:
    """Return one row per changed field in each update, with the old and new values."""
    updates = log.filter(
        (F.col("op") == "u") & F.col("before").isNotNull() & F.col("after").isNotNull()
    )
    comparisons = [
        F.struct(
            F.lit(field).alias("field_name"),
            F.col("before")[field].alias("old_value"),
            F.col("after")[field].alias("new_value"),
        )
        for field in logged_fields(log)
    ]
    ts = millis_to_timestamp("ts_ms").alias("ts")
    return (
        updates.select("change_id", "row_key", ts, F.inline(F.array(*comparisons)))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select("change_id", "field_name", "row_key", "old_value", "new_value", "ts")
        .distinct()
    )


def transactions(customer_log: DataFrame, address_log: DataFrame) -> DataFrame:
    """Summarize source transactions: affected rows per table, operation counts and time range."""

    def aggregate_row_changes(log: DataFrame) -> DataFrame:
        changes = filter_change_events(log).dropna(subset="tx_id")
        return (
            changes.select("tx_id", "row_key", *CHANGE_ORDER, "op")
            .distinct()
            .groupBy("tx_id", "row_key")
            .agg(
                F.count_if(F.col("op").isin("c", "r")).alias("creates"),
                F.count_if(F.col("op") == "u").alias("updates"),
                F.count_if(is_delete()).alias("deletes"),
                F.min("ts_ms").alias("first_ms"),
                F.max("ts_ms").alias("last_ms"),
            )
        )

    logs = {"customer_rows": customer_log, "address_rows": address_log}
    return (
        transform_and_union(logs, "counted_in", aggregate_row_changes)
        .groupBy("tx_id")
        .agg(
            *[F.count_if(F.col("counted_in") == name).alias(name) for name in logs],
            *[
                F.sum(column).alias(column)
                for column in ("creates", "updates", "deletes")
            ],
            millis_to_timestamp(F.min("first_ms")).alias("first_ts"),
            millis_to_timestamp(F.max("last_ms")).alias("last_ts"),
        )
    )


def prune_before(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Compact a changelog to the minimum needed to rebuild any state from ``cutoff`` onwards.

    Keeps all changes at or after the cutoff, plus one baseline change per key that was live then.
    """
    changes = filter_change_events(log)
    is_before_cutoff = F.col("ts_ms") < epoch_ms(cutoff)
    baselines = latest_per_key(
        changes.filter(is_before_cutoff), ["row_key"], CHANGE_ORDER
    ).filter(~is_delete())
    return changes.filter(~is_before_cutoff).distinct().unionByName(baselines)


def deleted_keys(log: DataFrame) -> DataFrame:
    """Return the ``row_key`` of every row whose latest change is a delete."""
    return get_latest_changes(log).filter(is_delete()).select("row_key")


def mark_erased_customers(customer_log: DataFrame, erased: DataFrame) -> DataFrame:
    """Add ``before_erased`` and ``after_erased`` flags, true if the row's key is in ``erased``."""
    flagged = _flag_erased_owner(
        customer_log, F.col("row_key"), erased, "before_erased", customer_log
    )
    return flagged.withColumn("after_erased", F.col("before_erased"))


def mark_erased_addresses(address_log: DataFrame, erased: DataFrame) -> DataFrame:
    """Add ``before_erased`` and ``after_erased`` flags based on each image's ``customer_id``."""
    flagged = address_log
    for image in _IMAGES:
        owner_key = F.col(image)["customer_id"]
        flagged = _flag_erased_owner(
            flagged, owner_key, erased, f"{image}_erased", address_log
        )
    return flagged


def redact(flagged: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Set ``fields`` to null in flagged images and drop the flags, leaving other data unchanged."""
    for image in _IMAGES:
        redacted_image = F.col(image)
        for field in fields:
            redacted_image = redacted_image.withField(field, F.lit(None).cast("string"))
        flag_column = f"{image}_erased"
        flagged = flagged.withColumn(
            image, F.when(F.col(flag_column), redacted_image).otherwise(F.col(image))
        )
        flagged = flagged.drop(flag_column)
    return flagged


def _flag_erased_owner(
    df: DataFrame,
    owner_key: Column,
    erased: DataFrame,
    flag_column: str,
    skew_reference: DataFrame,
) -> DataFrame:
    flagged = salted_join(
        df.withColumn("_owner", owner_key),
        erased.select(F.col("row_key").alias("_owner"), F.lit(True).alias(flag_column)),
        ["_owner"],
        "left",
        spread_by="change_id",
        like=skew_reference.withColumn("_owner", owner_key),
    )
    return flagged.fillna({flag_column: False}).drop("_owner")
