"""Multi-table replicas that expose only complete source transactions."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.catalog import ADDRESSES, CUSTOMERS
from rowtide.operators.envelopes import is_delete
from rowtide.operators.relational import latest_per_key
from rowtide.operators.skew import salted_join
from rowtide.operators.state import CHANGE_ORDER
from rowtide.operators.transactions import BOUNDARY_TABLE, find_complete_transactions
from rowtide.session import cached
from rowtide.sinks.merge_table import MergeTable
from rowtide.storage import Folder
from rowtide.streaming.replicas import change_rows_schema

_FIELDS = CUSTOMERS.value_fields + ADDRESSES.value_fields
_EXPECTED_COUNT_COLUMNS = ("customer_count", "address_count")


class TransactionalReplicas:
    """Customer and address replicas that reflect only fully received transactions.

    Transaction parts are persisted on arrival, so an incomplete transaction can stay pending
    indefinitely without blocking others. Both replicas share one table and each batch adds a single
    layer to it, so a transaction becomes visible in both atomically.
    """

    def __init__(self, folder: Folder):
        change_schema = (
            f"table_name string, tx_id bigint, {change_rows_schema(_FIELDS)}"
        )
        part_schema = ", ".join(
            [change_schema, *(f"{name} bigint" for name in _EXPECTED_COUNT_COLUMNS)]
        )
        self._parts = MergeTable(
            folder / "parts",
            part_schema,
            ["tx_id", "table_name", "change_id"],
            lambda parts: parts.distinct(),
            indexed_by="tx_id",
        )
        keys = ["table_name", "row_key"]
        keep_latest = partial(latest_per_key, keys=keys, order=CHANGE_ORDER)
        self._rows = MergeTable(folder / "rows", change_schema, keys, keep_latest)

    def apply(self, parts: DataFrame, load: str) -> None:
        """Merge a ``union_transaction_parts`` batch. Non-transactional changes apply immediately."""
        parts = parts.drop("arrived_at")
        has_transaction = F.col("tx_id").isNotNull()
        self._parts.merge(parts.filter(has_transaction), load)
        with cached(self._parts.look_up(self._parts.merged_by(load))) as affected_parts:
            changes = affected_parts.filter(F.col("table_name") != BOUNDARY_TABLE)
            complete_transactions = find_complete_transactions(affected_parts)
            ready_changes = salted_join(
                changes,
                complete_transactions,
                ["tx_id"],
                "left_semi",
                spread_by="change_id",
            )
            ready_changes = ready_changes.unionByName(parts.filter(~has_transaction))
            self._rows.merge(ready_changes.drop(*_EXPECTED_COUNT_COLUMNS), load)

    def read(self) -> DataFrame:
        """Return the live rows of both replicas as of the same batch.

        ``table_name`` identifies each row's source table; the other table's fields are null.
        """
        live_rows = self._rows.read().filter(~is_delete())
        return live_rows.select("table_name", "row_key", "change_id", "tx_id", *_FIELDS)
