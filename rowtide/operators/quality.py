"""Data quality checks for the completeness, consistency and sink compatibility of CDC data."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.catalog import CapturedTable
from rowtide.functions.text import normalize_email
from rowtide.functions.times import epoch_ms, millis_to_timestamp, utc_date
from rowtide.operators.audit import logged_fields
from rowtide.operators.envelopes import (
    image_columns,
    is_delete,
    keyed_field,
    filter_change_events,
)
from rowtide.operators.history import change_order
from rowtide.operators.relational import union_all
from rowtide.operators.skew import last_before, salted_join
from rowtide.operators.state import (
    CHANGE_ORDER,
    TOPIC_POSITION,
    extract_change_rows,
    get_current_state,
    get_latest_changes,
    net_changes,
)
from rowtide.storage import checkpoint


def reconcile(
    dump: DataFrame, log: DataFrame, fields: Sequence[str], dumped_at: datetime
) -> DataFrame:
    """Return the ids that differ between a table dump and its log replayed up to the dump time."""
    replayed = get_current_state(
        log.filter(F.col("ts_ms") < epoch_ms(dumped_at)), fields
    )
    dump_row = F.col("dumped")
    log_row = F.col("logged")
    joined = dump.select("id", F.struct(*fields).alias("dumped")).join(
        replayed.select(
            F.col("row_key").alias("id"), F.struct(*fields).alias("logged")
        ),
        "id",
        "full",
    )
    finding = (
        F.when(log_row.isNull(), "only_in_dump")
        .when(dump_row.isNull(), "only_in_log")
        .otherwise("different")
    )
    diff_fields = [
        F.when(~dump_row[field].eqNullSafe(log_row[field]), field) for field in fields
    ]
    return joined.filter(~dump_row.eqNullSafe(log_row)).select(
        "id",
        finding.alias("finding"),
        F.when(finding == "different", F.concat_ws(",", *diff_fields)).alias(
            "differing_fields"
        ),
    )


def generate_repairs(
    dump: DataFrame, log: DataFrame, fields: Sequence[str], dumped_at: datetime
) -> DataFrame:
    """Generate the inserts, updates and deletes that sync a table rebuilt from its log to a dump.

    Keys changed since the dump are skipped, because the later change replaced the whole row.
    """
    values = F.struct(*fields)
    log_rows = get_latest_changes(log, fields).select(
        "row_key", "ts_ms", F.when(~is_delete(), values).alias("start")
    )
    dump_rows = dump.select(F.col("id").alias("row_key"), values.alias("end"))
    unchanged = F.coalesce(F.col("ts_ms") < epoch_ms(dumped_at), F.lit(True))
    return net_changes(
        log_rows.join(dump_rows, "row_key", "full").filter(unchanged),
        ["row_key"],
        fields,
    )


def find_order_conflicts(envelopes: DataFrame, table: CapturedTable) -> DataFrame:
    """Find keys whose final state differs between capture time order and source log order.

    Replicas apply changes by capture time, so a clock moving backwards or reordered changes with
    equal timestamps leave these rows incorrect. Requires ``source.file`` and ``source.pos``.
    """
    change = F.struct("op", "ts_ms", F.when(~is_delete(), F.col("after")).alias("row"))
    capture_order = ["ts_ms", *TOPIC_POSITION]
    # Sort by name length first, because a log file's sequence number can exceed its padding.
    source_order = [
        F.length("source.file"),
        "source.file",
        "source.pos",
        *capture_order,
    ]
    return (
        filter_change_events(envelopes)
        .filter(F.col("source.file").isNotNull() & F.col("source.pos").isNotNull())
        .groupBy(keyed_field(table.key))
        .agg(
            F.max_by(change, F.struct(*capture_order)).alias("applied"),
            F.max_by(change, F.struct(*source_order)).alias("last"),
        )
        .filter(
            F.col(table.key).isNotNull()
            & ~F.col("applied.row").eqNullSafe(F.col("last.row"))
        )
        .select(
            table.key,
            F.col("applied.op").alias("applied_op"),
            millis_to_timestamp("applied.ts_ms").alias("applied_ts"),
            F.col("last.op").alias("last_op"),
            millis_to_timestamp("last.ts_ms").alias("last_ts"),
            *image_columns("last.row", table.value_fields),
        )
    )


def sequence_faults(log: DataFrame) -> DataFrame:
    """Find changes inconsistent with their key's previous change, which suggests lost events."""
    after = F.struct(*image_columns("after", logged_fields(log))).alias("after")
    changes = filter_change_events(log).select(
        "row_key", *CHANGE_ORDER, "op", "before", after
    )
    with_previous = change_order(log).scan(
        changes,
        distinct=True,
        previous=last_before(F.struct("change_id", "op", "after")),
    )
    was_live = F.coalesce(F.col("previous.op") != "d", F.lit(False))
    requires_row = F.col("op").isin("u", "d")
    fault = (
        F.when((F.col("op") == "c") & was_live, "create_on_live")
        .when(requires_row & ~was_live, "missing_create")
        .when(requires_row & F.col("before").isNull(), "missing_before")
        .when(
            requires_row & (F.col("before") != F.col("previous.after")),
            "before_mismatch",
        )
    )
    previous_id = F.col("previous.change_id").alias("previous_change_id")
    faults = with_previous.select(
        "change_id", "row_key", fault.alias("fault"), previous_id
    )
    return faults.dropna(subset="fault")


def find_constraint_violations(
    customer_log: DataFrame, address_log: DataFrame
) -> DataFrame:
    """Find live customers with a missing or duplicate email, and orphaned live addresses."""
    customers = checkpoint(
        get_latest_changes(customer_log, ["email"]).drop(*CHANGE_ORDER)
    )
    live_customers = customers.filter(~is_delete()).withColumn(
        "spelling", normalize_email("email")
    )
    with_email = live_customers.dropna(subset="spelling")
    duplicate_emails = with_email.groupBy("spelling").count().filter(F.col("count") > 1)
    duplicates = salted_join(
        with_email, duplicate_emails, ["spelling"], "left_semi", spread_by="row_key"
    )

    addresses_with_customer = salted_join(
        get_current_state(address_log, ["customer_id"]),
        customers.select(F.col("row_key").alias("customer_id"), "op"),
        ["customer_id"],
        "left",
        spread_by="row_key",
        like=extract_change_rows(address_log, ["customer_id"]),
    )
    foreign_key_rule = (
        F.when(F.col("customer_id").isNull(), "missing_customer")
        .when(F.col("op").isNull(), "unknown_customer")
        .when(is_delete(), "deleted_customer")
    )

    def select_violations(df: DataFrame, rule: Column, column: str) -> DataFrame:
        checked = df.select(
            rule.alias("rule_name"), "row_key", F.col(column).alias("bad_value")
        )
        return checked.dropna(subset="rule_name")

    return union_all(
        [
            select_violations(
                live_customers,
                F.when(F.col("spelling").isNull(), "missing_email"),
                "email",
            ),
            select_violations(duplicates, F.lit("duplicate_email"), "email"),
            select_violations(addresses_with_customer, foreign_key_rule, "customer_id"),
        ]
    )


def column_profile(log: DataFrame) -> DataFrame:
    """Profile ``after`` fields per UTC day: null, blank and distinct counts, and maximum length."""
    fields = logged_fields(log)
    day = utc_date(millis_to_timestamp("ts_ms")).alias("change_date")
    images = (
        filter_change_events(log)
        .filter(F.col("after").isNotNull())
        .select("change_id", day, "after.*")
    )
    frequencies = (
        images.distinct()
        .unpivot("change_date", fields, "field_name", "value")
        .groupBy("change_date", "field_name", "value")
        .count()
    )

    def count_images_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return frequencies.groupBy("change_date", "field_name").agg(
        F.sum("count").alias("images"),
        count_images_where(F.col("value").isNull()).alias("null_values"),
        count_images_where(F.trim("value") == "").alias("blank_values"),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"),
    )
