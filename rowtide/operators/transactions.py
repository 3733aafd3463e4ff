"""Validate source transactions against the expected change counts in their boundary records.

A transaction's *parts* are its changes in the customers and addresses logs and its boundary record.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.catalog import ADDRESSES, CUSTOMERS
from rowtide.operators.envelopes import image_columns, filter_change_events
from rowtide.operators.relational import union_with_label

BOUNDARY_TABLE = "transaction_ends"
# Column name prefix for each table in boundary records and reports.
_COLUMN_PREFIXES = {CUSTOMERS.name: "customer", ADDRESSES.name: "address"}


def union_transaction_parts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union both logs' changes, including their new values, with ``BOUNDARY_TABLE``.

    The ``table_name`` column identifies each row's source.
    """
    common_columns = ["tx_id", "change_id", "row_key", "ts_ms", "op", "arrived_at"]
    changes = {
        table.name: filter_change_events(tables[table.name]).select(
            *common_columns, *image_columns("after", table.value_fields)
        )
        for table in (CUSTOMERS, ADDRESSES)
    }
    return union_with_label(
        changes | {BOUNDARY_TABLE: tables[BOUNDARY_TABLE]}, "table_name"
    )


def tally(parts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compare expected and received change counts per ``tx_id``. ``parts`` must be deduplicated.

    ``fault`` is the first match among no_end, missing_changes and surplus_changes, or null.
    """
    counts = []
    has_missing = F.lit(False)
    has_surplus = F.lit(False)
    for table, prefix in _COLUMN_PREFIXES.items():
        expected = f"{prefix}_count"
        received = f"{prefix}_received"
        counts.append(F.max(expected).alias(expected))
        counts.append(F.count_if(F.col("table_name") == table).alias(received))
        has_missing |= F.col(received) < F.col(expected)
        has_surplus |= F.col(received) > F.col(expected)
    totals = parts.dropna(subset="tx_id").groupBy("tx_id").agg(*counts, *extra_aggs)
    fault = (
        F.when(has_missing.isNull(), "no_end")
        .when(has_missing, "missing_changes")
        .when(has_surplus, "surplus_changes")
    )
    return totals.select("tx_id", fault.alias("fault"), *totals.columns[1:])


def find_complete_transactions(parts: DataFrame) -> DataFrame:
    """Return the ``tx_id`` of each transaction with a boundary record and all expected changes."""
    return (
        tally(parts)
        .filter("fault IS NULL OR fault = 'surplus_changes'")
        .select("tx_id")
    )


def find_invalid_transactions(parts: DataFrame) -> DataFrame:
    """Return the ``tally`` of each invalid transaction, with its first and last arrival times."""
    count_columns = [f"{prefix}_count" for prefix in _COLUMN_PREFIXES.values()]
    deduplicated = parts.select(
        "tx_id", "table_name", "change_id", "arrived_at", *count_columns
    ).distinct()
    first_arrival = F.min("arrived_at")
    last_arrival = F.max("arrived_at")
    arrival_aggs = first_arrival.alias("first_arrived_at"), last_arrival.alias(
        "last_arrived_at"
    )
    return tally(deduplicated, *arrival_aggs).dropna(subset="fault")
