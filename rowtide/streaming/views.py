"""Materialized views maintained incrementally from change logs.

Each batch looks up the stored rows for the affected keys and writes only its changes. Lookups
depend only on the current and earlier batches, so retrying an interrupted batch or reprocessing
a duplicate is idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import millis_to_timestamp
from rowtide.operators.envelopes import is_delete
from rowtide.operators.relational import (
    multiplex,
    latest_per_key,
    demultiplex,
    union_all,
)
from rowtide.operators.skew import SkewAwareWindow, first_after, salted_join
from rowtide.operators.state import CHANGE_ORDER, LOG_POSITION, extract_change_rows
from rowtide.session import cached
from rowtide.sinks.merge_table import MergeTable
from rowtide.storage import Folder
from rowtide.streaming.replicas import (
    change_rows_schema,
    open_latest_change_table,
    with_text_columns,
)


class PeriodHistory:
    """SCD Type 2 history with one validity period per change, closed by the key's next change.

    A late change splits the period it falls in. Open periods are stored separately from closed
    ones, which are read only for keys with a late change. Deletes are also stored as periods, since
    a late change's period may end at one. Zero-length periods are always stored, but returned only
    if ``show_instants`` is set.
    """

    def __init__(
        self,
        folder: Folder,
        fields: Sequence[str],
        position: Sequence[str] = LOG_POSITION,
        show_instants: bool = True,
    ):
        self._fields = list(fields)
        self._position = list(position)
        self._show_instants = show_instants
        schema = f"{change_rows_schema(fields, position)}, until_ms bigint"
        self._open = open_latest_change_table(folder / "open", fields, position)
        self._closed = MergeTable(
            folder / "closed", schema, position, indexed_by="row_key"
        )

    def apply(self, change_log: DataFrame, load: str) -> None:
        incoming = extract_change_rows(change_log, self._fields, self._position)
        until_ms = F.col("until_ms")
        self._open.merge(incoming, load)
        earliest_per_key = incoming.groupBy("row_key").agg(
            F.min("ts_ms").alias("earliest_ms")
        )
        previously_open = self._open.look_up(self._open.merged_by(load), before=load)
        with cached(previously_open.join(earliest_per_key, "row_key")) as affected_open:
            late_keys = affected_open.filter("earliest_ms <= ts_ms").select(
                "row_key", "earliest_ms"
            )
            closed = self._closed.look_up(late_keys, before=load)
            closed = salted_join(
                closed, late_keys, ["row_key"], "inner", spread_by=self._position[-1]
            )
            # A period that ended before its key's earliest new change cannot be affected.
            affected_closed = closed.filter(until_ms >= F.col("earliest_ms"))
            changes = union_all([affected_closed, affected_open, incoming]).groupBy(
                *incoming.columns
            )
            with cached(changes.agg(F.max(until_ms).alias("stored"))) as candidates:
                window = SkewAwareWindow(
                    candidates, ["row_key"], ["ts_ms", *self._position]
                )
                periods = window.scan(candidates, until_ms=first_after(F.col("ts_ms")))
                self._closed.merge(
                    periods.filter("NOT until_ms <=> stored").drop("stored"), load
                )

    def read(self) -> DataFrame:
        """Return the validity periods as of the last fully committed batch."""
        committed_load = self._closed.latest_load()
        closed = self._closed.read()
        started_load = self._open.latest_load()
        still_open = self._open.read(
            before=None if started_load == committed_load else started_load
        )
        versions = union_all([closed, still_open]).filter(~is_delete())
        if not self._show_instants:
            versions = versions.filter(~F.col("until_ms").eqNullSafe(F.col("ts_ms")))
        return versions.select(
            *self._position,
            "row_key",
            *self._fields,
            millis_to_timestamp("ts_ms").alias("valid_from"),
            millis_to_timestamp("until_ms").alias("valid_to"),
        )


class LiveCounts:
    """The number of live rows per group.

    Updates and deletes retract the key's last stored change rather than their ``before`` image,
    so counts stay correct when changes are lost or images are missing.
    """

    def __init__(self, folder: Folder, group_columns: Sequence[str]):
        self._groups = list(group_columns)
        self._rows = open_latest_change_table(folder / "rows", group_columns)
        schema = with_text_columns("live_rows bigint", group_columns)
        self._counts = MergeTable(
            folder / "counts", schema, group_columns, self._add_up
        )

    def _add_up(self, counts: DataFrame) -> DataFrame:
        totals = counts.groupBy(*self._groups).agg(
            F.sum("live_rows").alias("live_rows")
        )
        return totals.filter(F.col("live_rows") != 0)

    def apply(self, change_log: DataFrame, load: str) -> None:
        def to_count_deltas(rows: DataFrame, sign: int) -> DataFrame:
            return rows.filter(~is_delete()).select(
                *self._groups, F.lit(sign).alias("live_rows")
            )

        self._rows.merge(extract_change_rows(change_log, self._groups), load)
        incoming = self._rows.merged_by(load)
        with cached(self._rows.look_up(incoming, before=load)) as previous:
            current = latest_per_key(
                previous.unionByName(incoming), ["row_key"], CHANGE_ORDER
            )
            self._counts.merge(
                to_count_deltas(current, 1).unionByName(to_count_deltas(previous, -1)),
                load,
            )

    def read(self) -> DataFrame:
        return self._counts.read().select(*self._groups, "live_rows")


class AddressOwnerView:
    """A left join of live addresses to customers, maintained from both tables' change logs.

    ``address_fields`` must include ``customer_id``. An index of all addresses each customer has
    ever had maps a changed customer to the rows that may need updating.
    """

    def __init__(
        self,
        folder: Folder,
        address_fields: Sequence[str] = ("customer_id", "street", "city", "state"),
        customer_fields: Sequence[str] = ("last_name", "email"),
        position: Sequence[str] = LOG_POSITION,
    ):
        self._address_fields = list(address_fields)
        self._customer_fields = list(customer_fields)
        self._position = list(position)
        self._customers = open_latest_change_table(
            folder / "customers", customer_fields, position
        )
        self._addresses = open_latest_change_table(
            folder / "addresses", address_fields, position
        )
        self._ever_owned = MergeTable(
            folder / "ever_owned",
            "customer_id string, row_key string",
            ["customer_id", "row_key"],
            lambda pairs: pairs.distinct(),
            indexed_by="customer_id",
        )
        schema = with_text_columns(
            "row_key string, op string, has_customer boolean",
            [*address_fields, *customer_fields],
        )
        self._joined = MergeTable(folder / "joined", schema, ["row_key"])

    @staticmethod
    def inputs(customer_log: DataFrame, address_log: DataFrame) -> DataFrame:
        """Multiplex both logs into one stream for ``apply``, so the view has a single writer."""
        return multiplex({"customers": customer_log, "addresses": address_log})

    def apply(self, inputs: DataFrame, load: str) -> None:
        def merge_changes(
            table: MergeTable, name: str, fields: Sequence[str]
        ) -> DataFrame:
            table.merge(
                extract_change_rows(demultiplex(inputs, name), fields, self._position),
                load,
            )
            return table.merged_by(load)

        customers = merge_changes(self._customers, "customers", self._customer_fields)
        addresses = merge_changes(self._addresses, "addresses", self._address_fields)
        self._ever_owned.merge(addresses.select(self._ever_owned.keys).dropna(), load)
        changed_customer_ids = customers.select(F.col("row_key").alias("customer_id"))
        linked_addresses = self._ever_owned.look_up(changed_customer_ids, before=load)
        with (
            cached(
                union_all([addresses, linked_addresses]).select("row_key")
            ) as affected_keys,
            cached(self._addresses.look_up(affected_keys)) as affected_addresses,
        ):
            self._joined.merge(self._with_owner(affected_addresses), load)

    def _with_owner(self, addresses: DataFrame) -> DataFrame:
        customers = (
            self._customers.look_up(
                addresses.select(F.col("customer_id").alias("row_key"))
            )
            .filter(~is_delete())
            .select(
                F.col("row_key").alias("customer_id"),
                F.lit(True).alias("has_customer"),
                *self._customer_fields,
            )
        )
        joined = salted_join(
            addresses, customers, ["customer_id"], "left", spread_by="row_key"
        )
        return joined.fillna({"has_customer": False}).drop("ts_ms", *self._position)

    def read(self, load: str | None = None) -> DataFrame:
        """Return the joined table or, given the latest ``load``, only the rows it wrote."""
        rows = self._joined.read() if load is None else self._joined.merged_by(load)
        address_id = F.col("row_key").alias("address_id")
        columns = [
            address_id,
            *self._address_fields,
            "has_customer",
            *self._customer_fields,
        ]
        return rows.filter(~is_delete()).select(columns)
