"""Temporal models over change logs: SCD Type 2 history, validity periods and temporal joins."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.times import floor_div, millis_to_timestamp, utc_date
from rowtide.operators.envelopes import (
    image_columns,
    is_delete,
    keyed_field,
    filter_change_events,
)
from rowtide.operators.relational import transform_and_union, union_all
from rowtide.operators.skew import (
    SkewAwareWindow,
    as_of_join,
    first_after,
    last_before,
    salted_join,
    sum_before,
)
from rowtide.operators.state import CHANGE_ORDER, extract_change_rows
from rowtide.storage import checkpoint

_OPEN_END_MS = 2**63 - 1
_VERSIONS_PER_BLOCK = 32


def change_order(log: DataFrame) -> SkewAwareWindow:
    """Return a skew-aware window partitioned by ``row_key`` and ordered by ``CHANGE_ORDER``."""
    return SkewAwareWindow(filter_change_events(log), ["row_key"], CHANGE_ORDER)


def build_scd2_history(log: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 dimension: one version per period in which a key was live and unchanged.

    ``valid_to`` is exclusive and null for the current version. Updates that change none of
    ``fields`` do not create a version, and version numbers continue after a delete.
    """
    window = change_order(log)
    values = F.when(~is_delete(), F.struct(*fields)).alias("values")
    states = extract_change_rows(log, fields).select("row_key", *CHANGE_ORDER, values)
    transitions = window.scan(
        states, distinct=True, previous=last_before(F.struct("values"))
    ).filter(~F.col("values").eqNullSafe(F.col("previous.values")))
    is_new_version = F.col("values").isNotNull()
    versions = window.scan(
        transitions.drop("previous"),
        earlier=sum_before(is_new_version.cast("bigint")),
        until_ms=first_after(F.col("ts_ms")),
    )
    return versions.filter(is_new_version).select(
        "row_key",
        (F.col("earlier") + 1).alias("version_no"),
        *image_columns("values", fields),
        millis_to_timestamp("ts_ms").alias("valid_from"),
        millis_to_timestamp("until_ms").alias("valid_to"),
        F.col("until_ms").isNull().alias("is_current"),
    )


def live_rows_per_day(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Count ``added``, ``removed`` and end-of-day live keys per table and UTC day with changes."""

    def count_daily_deltas(log: DataFrame) -> DataFrame:
        is_live = ~is_delete()
        changes = change_order(log).scan(
            extract_change_rows(log), distinct=True, was_live=last_before(is_live)
        )
        was_live = F.coalesce("was_live", F.lit(False))
        return changes.groupBy(
            utc_date(millis_to_timestamp("ts_ms")).alias("change_date")
        ).agg(
            F.count_if(is_live & ~was_live).alias("added"),
            F.count_if(was_live & ~is_live).alias("removed"),
        )

    window = Window.partitionBy("table_name").orderBy("change_date")
    net_change = F.col("added") - F.col("removed")
    return transform_and_union(logs, "table_name", count_daily_deltas).withColumn(
        "live_rows", F.sum(net_change).over(window)
    )


def join_owners_as_of_change(
    address_log: DataFrame, customer_log: DataFrame
) -> DataFrame:
    """Join each address change to its customer's state as of the change time.

    ``owner_status`` is live, deleted, or unknown if the customer had no change events yet.
    """
    customer_fields = ["last_name", "email"]
    address_changes = filter_change_events(address_log).select(
        *CHANGE_ORDER,
        F.col("row_key").alias("address_id"),
        "op",
        keyed_field("customer_id"),
    )
    owners = extract_change_rows(customer_log, customer_fields).withColumnRenamed(
        "row_key", "customer_id"
    )
    joined = as_of_join(
        address_changes,
        owners,
        "customer_id",
        ["ts_ms"],
        probe_id="change_id",
        fact_id="change_id",
    )
    is_live = F.col("match.op") != "d"
    return joined.select(
        "change_id",
        "address_id",
        "op",
        millis_to_timestamp("ts_ms").alias("ts"),
        "customer_id",
        F.when(is_live, "live")
        .when(~is_live, "deleted")
        .otherwise("unknown")
        .alias("owner_status"),
        *image_columns(F.when(is_live, F.col("match")), customer_fields),
    )


def build_validity_periods(log: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add each change's validity period ``[ts_ms, until_ms)``; drop deletes and empty periods."""
    return (
        change_order(log)
        .scan(
            extract_change_rows(log, fields),
            distinct=True,
            until_ms=first_after(F.col("ts_ms")),
        )
        .withColumn("until_ms", F.coalesce("until_ms", F.lit(_OPEN_END_MS)))
        .filter(~is_delete() & (F.col("until_ms") > F.col("ts_ms")))
        .drop("op")
    )


def overlap_join(children: DataFrame, parents: DataFrame, join_key: str) -> DataFrame:
    """Join overlapping periods on ``join_key``, returning ``child`` and ``parent`` structs.

    Both sides must have ``change_id``, ``ts_ms`` and ``until_ms``. A key's parent periods must not
    overlap each other, so a child matches a contiguous range of them. Parents are numbered and
    grouped into blocks, and each child is joined only to the blocks between its endpoints. The cost
    therefore scales with the output size rather than with each key's cross product.
    """

    def explode_endpoints(
        df: DataFrame, struct_name: str, *endpoints: tuple[str, int]
    ) -> DataFrame:
        endpoint_structs = [
            F.struct(F.col(time_col).alias("at"), F.lit(tiebreaker).alias("tie"))
            for time_col, tiebreaker in endpoints
        ]
        return df.select(
            join_key,
            "change_id",
            F.struct("*").alias(struct_name),
            F.inline(F.array(*endpoint_structs)),
        )

    # On equal timestamps, a parent's start sorts before a child's start and after a child's end.
    child_endpoints = explode_endpoints(
        children.dropna(subset=join_key), "child", ("ts_ms", 1), ("until_ms", -1)
    )
    timeline = checkpoint(
        union_all([child_endpoints, explode_endpoints(parents, "parent", ("ts_ms", 0))])
    )
    is_parent = F.col("tie") == 0
    window = SkewAwareWindow(timeline, [join_key], ["at", "tie", "change_id"])
    with_counts = window.scan(timeline, earlier=sum_before(is_parent.cast("bigint")))
    parent_number = F.col("earlier") + is_parent.cast("bigint")
    with_blocks = checkpoint(
        with_counts.withColumn("block", floor_div(parent_number, _VERSIONS_PER_BLOCK))
    )

    endpoint_blocks = with_blocks.filter(~is_parent)
    child_blocks = (
        endpoint_blocks.groupBy(join_key, "child")
        .agg(F.sequence(F.min("block"), F.max("block")).alias("blocks"))
        .select(join_key, "child", F.explode("blocks").alias("block"))
    )
    overlap_condition = (F.col("child.ts_ms") < F.col("parent.until_ms")) & (
        F.col("parent.ts_ms") < F.col("child.until_ms")
    )
    return salted_join(
        child_blocks,
        with_blocks.filter(is_parent).select(join_key, "block", "parent"),
        [join_key, "block"],
        "inner",
        spread_by="child.change_id",
        condition=overlap_condition,
        like=endpoint_blocks,
    ).select(join_key, "child", "parent")


def join_address_customer_periods(
    address_log: DataFrame, customer_log: DataFrame
) -> DataFrame:
    """Intersect the validity periods of each address version and its customer's versions."""
    addresses = build_validity_periods(address_log, ["customer_id", "city"])
    customers = build_validity_periods(customer_log, ["email"]).withColumnRenamed(
        "row_key", "customer_id"
    )
    valid_to_ms = F.nullif(
        F.least("child.until_ms", "parent.until_ms"), F.lit(_OPEN_END_MS)
    )
    return overlap_join(addresses, customers, "customer_id").select(
        F.col("child.change_id").alias("address_change_id"),
        F.col("parent.change_id").alias("customer_change_id"),
        F.col("child.row_key").alias("address_id"),
        "customer_id",
        "parent.email",
        "child.city",
        millis_to_timestamp(F.greatest("child.ts_ms", "parent.ts_ms")).alias(
            "valid_from"
        ),
        millis_to_timestamp(valid_to_ms).alias("valid_to"),
    )
