"""Build current-state, point-in-time and history tables from full change logs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rowtide.catalog import ADDRESSES, CUSTOMERS
from rowtide.functions.times import utc
from rowtide.operators import history, state
from rowtide.sources.tables import read_change_logs, read_table
from rowtide.storage import stored, new_work_folder

RESTORE_POINTS = (utc(2024, 1, 8), utc(2024, 1, 15), utc(2024, 1, 22))


def customers_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the current customers table from its change log."""
    change_log = read_table(spark, data_dir, "customer_changes")
    return state.get_current_state(change_log, CUSTOMERS.value_fields)


def addresses_as_of(
    spark: SparkSession, data_dir: str, moments: Sequence[datetime] = RESTORE_POINTS
) -> DataFrame:
    """Rebuild the addresses table as of each timestamp in ``moments``."""
    change_log = read_table(spark, data_dir, "address_changes")
    return state.get_states_as_of(change_log, ADDRESSES.value_fields, moments)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 customer history: one row per version, with its validity period."""
    change_log = read_table(spark, data_dir, "customer_changes")
    versions = history.build_scd2_history(change_log, CUSTOMERS.value_fields)
    return stored(versions, new_work_folder(spark, "customer_history"))


def daily_live_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily live row counts for each source table using only its change log."""
    return history.live_rows_per_day(read_change_logs(spark, data_dir))


def customers_with_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per live customer, with the live address count and latest address."""
    change_logs = read_change_logs(spark, data_dir)
    joined = state.customers_with_latest_address(
        change_logs[CUSTOMERS.name], change_logs[ADDRESSES.name]
    )
    return stored(joined, new_work_folder(spark, "customers_with_addresses"))


def address_owner_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each address change with its customer's state as of the change timestamp."""
    change_logs = read_change_logs(spark, data_dir)
    return history.join_owners_as_of_change(
        change_logs[ADDRESSES.name], change_logs[CUSTOMERS.name]
    )


def customer_address_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the address and customer histories and return their overlapping validity periods."""
    change_logs = read_change_logs(spark, data_dir)
    return history.join_address_customer_periods(
        change_logs[ADDRESSES.name], change_logs[CUSTOMERS.name]
    )
