"""Rebuild source tables from their change logs.

A log has ``row_key``, ``change_id`` and the envelope columns. Changes are applied by ``ts_ms``,
then ``change_id``, regardless of arrival order, and duplicate deliveries have no effect. A key is
live if its latest change is not a delete, and takes its values from that change's ``after`` image.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.times import epoch_ms, millis_to_timestamp, utc_date
from rowtide.operators.envelopes import image_columns, is_delete, filter_change_events
from rowtide.operators.relational import latest_per_key

# Tie-breakers for equal timestamps, in a parsed log and in a log read directly from its topic.
LOG_POSITION = ("change_id",)
TOPIC_POSITION = ("partition_no", "offset_no")
CHANGE_ORDER = ["ts_ms", *LOG_POSITION]


def extract_change_rows(
    log: DataFrame,
    fields: Sequence[str] = (),
    position_columns: Sequence[str] = LOG_POSITION,
) -> DataFrame:
    """Select ``row_key``, the ordering columns, ``op`` and the new values of replayable changes."""
    values = image_columns("after", fields)
    return filter_change_events(log).select(
        "row_key", "ts_ms", *position_columns, "op", *values
    )


def get_latest_changes(log: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Return the latest change for each key, including deletes."""
    return latest_per_key(extract_change_rows(log, fields), ["row_key"], CHANGE_ORDER)


def get_current_state(log: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the live rows, with the time of their latest change as ``changed_at``."""
    live_rows = get_latest_changes(log, fields).filter(~is_delete())
    return live_rows.select(
        "row_key", *fields, millis_to_timestamp("ts_ms").alias("changed_at")
    )


def get_states_as_of(
    log: DataFrame, fields: Sequence[str], timestamps: Sequence[datetime]
) -> DataFrame:
    """Return the live rows at each timestamp (``as_of``, inclusive) in one pass over the log."""
    change = F.struct("ts_ms", "op", *fields)

    def get_state_at(as_of: datetime) -> Column:
        order = F.when(F.col("ts_ms") <= epoch_ms(as_of), F.struct(*CHANGE_ORDER))
        return F.struct(
            F.lit(as_of).alias("as_of"), F.max_by(change, order).alias("change")
        )

    return (
        extract_change_rows(log, fields)
        .filter(F.col("ts_ms") <= epoch_ms(max(timestamps)))
        .groupBy("row_key")
        .agg(F.array(*map(get_state_at, timestamps)).alias("states"))
        .select("row_key", F.inline("states"))
        .select("as_of", "row_key", "change.*")
        .filter(~is_delete())
        .select(
            "as_of",
            "row_key",
            *fields,
            millis_to_timestamp("ts_ms").alias("changed_at")
        )
    )


def compute_daily_net_changes(log: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Collapse changes into one net insert, update or delete per key and UTC day.

    Keys with no net change that day are omitted. Deletes carry the values they removed.
    """
    changes = extract_change_rows(log, fields).withColumn(
        "change_date", utc_date(millis_to_timestamp("ts_ms"))
    )
    daily_latest = latest_per_key(changes, ["row_key", "change_date"], CHANGE_ORDER)
    # A plain window is safe here: even a hot key now has at most one row per calendar day.
    key_window = Window.partitionBy("row_key").orderBy("change_date")
    end_states = daily_latest.withColumn("end", F.when(~is_delete(), F.struct(*fields)))
    transitions = end_states.withColumn("start", F.lag("end").over(key_window))
    return net_changes(transitions, ["change_date", "row_key"], fields)


def compute_rollback_changes(
    log: DataFrame, fields: Sequence[str], as_of: datetime
) -> DataFrame:
    """Compute the insert, update or delete that restores each key to its state at ``as_of``.

    Keys with no net change since then are omitted. Deletes carry the values they would remove.
    """
    values = F.when(~is_delete(), F.struct(*fields))
    order = F.struct(*CHANGE_ORDER)
    as_of_order = F.when(F.col("ts_ms") <= epoch_ms(as_of), order)
    transitions = (
        extract_change_rows(log, fields)
        .groupBy("row_key")
        .agg(
            F.max_by(values, order).alias("start"),
            F.max_by(values, as_of_order).alias("end"),
        )
    )
    return net_changes(transitions, ["row_key"], fields)


def net_changes(
    transitions: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Derive the operation that turns ``start`` into ``end``, where null means no row exists."""
    start, end = F.col("start"), F.col("end")
    net_op = (
        F.when(start.isNull(), "insert")
        .when(end.isNull(), "delete")
        .otherwise("update")
    )
    values = image_columns(F.coalesce(end, start), fields)
    return transitions.filter(~start.eqNullSafe(end)).select(
        *keys, net_op.alias("net_op"), *values
    )


def customers_with_latest_address(
    customer_log: DataFrame, address_log: DataFrame
) -> DataFrame:
    """Return live customers with their live address count and most recently changed address."""
    address_fields = ["street", "city", "state"]
    address = F.struct(F.col("row_key").alias("address_id"), *address_fields)
    address_summary = (
        get_latest_changes(address_log, ["customer_id", *address_fields])
        .filter(~is_delete())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("address_count"),
            F.max_by(address, F.struct(*CHANGE_ORDER)).alias("latest"),
        )
    )
    customer_fields = ["first_name", "last_name", "email"]
    return (
        get_current_state(customer_log, customer_fields)
        .withColumnRenamed("row_key", "customer_id")
        .join(address_summary, "customer_id", "left")
        .fillna({"address_count": 0})
        .select("customer_id", *customer_fields, "address_count", "latest.*")
    )
