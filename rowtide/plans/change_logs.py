"""Audit, export, prune and redact the parsed change logs."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.catalog import ADDRESSES, CUSTOMERS
from rowtide.functions.times import epoch_ms, millis_to_timestamp, utc
from rowtide.operators import audit, identity, state
from rowtide.operators.envelopes import image_columns
from rowtide.operators.relational import transform_and_union, union_with_label
from rowtide.plans.running import Workspace
from rowtide.sinks.parquet import overwrite_partitions
from rowtide.sources.tables import read_change_logs, read_table
from rowtide.storage import Folder, stored, new_work_folder


def column_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns changed by each update, with the row key and the old and new values."""
    return transform_and_union(
        read_change_logs(spark, data_dir), "table_name", audit.changed_columns
    )


def source_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the changes in each source transaction across both change logs."""
    change_logs = read_change_logs(spark, data_dir)
    return audit.transactions(change_logs[CUSTOMERS.name], change_logs[ADDRESSES.name])


def daily_net_changes(
    spark: SparkSession,
    data_dir: str,
    export_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Export each day's net insert, update or delete per address, partitioned by date.

    Re-exporting a single ``day`` to the same ``export_dir`` overwrites only that partition.
    """
    change_log = read_table(spark, data_dir, "address_changes")
    net_changes = state.compute_daily_net_changes(change_log, ADDRESSES.value_fields)
    if day is not None:
        net_changes = net_changes.filter(F.col("change_date") == F.lit(day))
    export_folder = (
        Folder(spark, export_dir)
        if export_dir
        else new_work_folder(spark, "net-changes")
    )
    overwrite_partitions(net_changes, export_folder, "change_date")
    return (
        spark.read.schema(net_changes.schema)
        .parquet(export_folder.path)
        .select(*net_changes.columns)
    )


def customers_rollback(
    spark: SparkSession, data_dir: str, moment: datetime = utc(2024, 1, 22)
) -> DataFrame:
    """List the inserts, updates and deletes that roll the customers table back to ``moment``."""
    change_log = read_table(spark, data_dir, "customer_changes")
    return state.compute_rollback_changes(change_log, CUSTOMERS.value_fields, moment)


def change_log_retention(
    spark: SparkSession, data_dir: str, cutoff: datetime = utc(2024, 1, 22)
) -> DataFrame:
    """Prune a copy of the customer log to the rows needed to rebuild state from ``cutoff`` on."""
    tables = Workspace(spark, "retention").tables
    table_name = "customer_changes"
    tables.append(table_name, read_table(spark, data_dir, table_name), "copy")
    tables.replace(table_name, audit.prune_before(tables.read(table_name), cutoff))
    return tables.read(table_name).select(
        "change_id",
        "row_key",
        "op",
        millis_to_timestamp("ts_ms").alias("ts"),
        *image_columns("after", CUSTOMERS.value_fields),
        (F.col("ts_ms") < epoch_ms(cutoff)).alias("is_baseline"),
    )


def erase_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact deleted customers' PII from persisted copies of both change logs.

    The result is read from the redacted copies. Each row shows whether it involves an erased
    customer, and the remaining value of one PII field in the before and after images.
    """
    tables = Workspace(spark, "erasure").tables
    for table_name, change_log in read_change_logs(spark, data_dir).items():
        tables.append(table_name, change_log, "copy")
    erased_keys = stored(
        audit.deleted_keys(tables.read(CUSTOMERS.name)), tables.root / "erased_keys"
    )

    reports = {}
    for table_name, mark_erased, pii_fields, report_field in (
        (
            CUSTOMERS.name,
            audit.mark_erased_customers,
            audit.CUSTOMER_PII_FIELDS,
            "email",
        ),
        (
            ADDRESSES.name,
            audit.mark_erased_addresses,
            audit.ADDRESS_PII_FIELDS,
            "street",
        ),
    ):
        tables.replace(
            table_name,
            audit.redact(mark_erased(tables.read(table_name), erased_keys), pii_fields),
        )
        reports[table_name] = mark_erased(tables.read(table_name), erased_keys).select(
            "change_id",
            (F.col("before_erased") | F.col("after_erased")).alias("affected"),
            F.col("before")[report_field].alias("before_text"),
            F.col("after")[report_field].alias("after_text"),
        )
    return union_with_label(reports, "table_name")


def key_change_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve chains of customer primary key changes to the latest key."""
    return identity.build_key_lineage(read_table(spark, data_dir, "customer_changes"))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer accounts linked directly or transitively by a shared email."""
    return identity.resolve_identities(read_table(spark, data_dir, "customer_changes"))
