"""Tests that maintained tables converge regardless of input batching, ordering or duplicates."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rowtide.catalog import ADDRESSES, CUSTOMERS
from rowtide.functions.times import DAY, HOUR, MINUTE, utc
from rowtide.operators import audit, state, topics
from rowtide.operators.transactions import BOUNDARY_TABLE, union_transaction_parts
from rowtide.plans import change_logs, monitoring_sql, replicas_sql
from rowtide.session import create_local_dataframe
from rowtide.sinks.merge_table import MergeTable
from rowtide.sinks.parquet import ParquetWarehouse
from rowtide.sources.registry import SchemaRegistry, read_registry
from rowtide.sources.tables import SCHEMAS, read_table
from rowtide.sources.topics import POSITION_COLUMNS
from rowtide.storage import Folder, stored
from rowtide.streaming.capture import UNIQUE_CHANGES, EvolvingAuditTable, unique_changes
from rowtide.streaming.daily_rates import DailyClickRates
from rowtide.streaming.monitors import AdReach, ChangeVolume
from rowtide.streaming.quarantine import (
    ACCEPTED,
    QUARANTINE,
    FrameValidator,
    retry_quarantine,
)
from rowtide.streaming.replicas import DumpReplica, SoftDeleteTable
from rowtide.streaming.transactions import TransactionalReplicas
from rowtide.streaming.views import AddressOwnerView, LiveCounts, PeriodHistory
from tests.compare import assert_rows_equal, connect_duckdb
from tests.decoded_records import records_of
from tests.feeds import NOON, Inbox, change

# Batches overlap in event time. The second is delivered twice; the third replays earlier rows.
DELIVERIES = [("a", 0), ("b", 1), ("b", 1), ("c", 0)]


def part(changes_df, bucket):
    return changes_df.filter(F.pmod(F.hash("change_id"), F.lit(2)) == bucket)


def list_files_by_partition(folder):
    return {path.name: sorted(path.iterdir()) for path in Path(folder.path).glob("*=*")}


@pytest.fixture
def customers(spark, odd_dir):
    return read_table(spark, odd_dir, "customer_changes")


@pytest.fixture
def addresses(spark, odd_dir):
    return read_table(spark, odd_dir, "address_changes")


@pytest.mark.parametrize(
    "kind, fields, sql",
    [
        (
            SoftDeleteTable,
            ADDRESSES.value_fields,
            replicas_sql.ADDRESSES_SOFT_DELETE_STREAM,
        ),
        (PeriodHistory, ADDRESSES.value_fields, replicas_sql.ADDRESS_HISTORY_STREAM),
        (LiveCounts, ["state", "type"], replicas_sql.ADDRESS_COUNTS_STREAM),
    ],
    ids=["soft_delete", "history", "counts"],
)
def test_handles_overlapping_and_replayed_batches(
    folder, odd_dir, addresses, kind, fields, sql
):
    for load_id, bucket in DELIVERIES:
        kind(folder, fields).apply(part(addresses, bucket), load_id)
    assert_rows_equal(
        kind(folder, fields).read(), connect_duckdb(odd_dir).execute(sql).fetchall()
    )


def test_history_does_not_expose_partially_committed_batch(
    folder, addresses, monkeypatch
):
    history = PeriodHistory(folder, ["city"])
    history.apply(part(addresses, 0), "a")
    before_df = history.read()
    monkeypatch.setattr(history._closed, "merge", lambda df, load_id: None)
    history.apply(part(addresses, 1), "b")
    assert_rows_equal(history.read(), before_df)


def test_joined_view_handles_overlapping_and_replayed_batches(
    folder, odd_dir, customers, addresses
):
    for load_id, bucket in DELIVERIES:
        view = AddressOwnerView(folder)
        view.apply(
            view.inputs(part(customers, bucket), part(addresses, 1 - bucket)), load_id
        )
    expected = connect_duckdb(odd_dir).execute(
        replicas_sql.CUSTOMER_ADDRESS_VIEW_STREAM
    )
    assert_rows_equal(view.read(), expected.fetchall())


def test_change_volume_deduplicates_in_any_arrival_order(
    folder, odd_dir, customers, addresses
):
    for load_id, bucket in DELIVERIES:
        changes = {
            CUSTOMERS.name: part(customers, bucket),
            ADDRESSES.name: part(addresses, bucket),
        }
        flow = ChangeVolume(folder).flow(changes)
        flow.handle(flow.rows, load_id)
    expected = connect_duckdb(odd_dir).execute(monitoring_sql.CHANGE_VOLUME_STREAM)
    assert_rows_equal(ChangeVolume(folder).read(), expected.fetchall())


@pytest.mark.parametrize("kind", [PeriodHistory, LiveCounts, AddressOwnerView])
def test_single_key_batch_scans_small_fraction_of_large_table(
    spark, folder, monkeypatch, kind
):
    def count_scanned_rows(scan_df) -> int:
        execution = scan_df._jdf.queryExecution()
        execution.toRdd().count()
        return (
            execution.executedPlan()
            .collectLeaves()
            .head()
            .longMetric("numOutputRows")
            .value()
        )

    def apply_batch(ids_df, load_id):
        values = [
            F.md5(F.col("id").cast("string")).alias(name)
            for name in ("street", "email")
        ]
        key = (F.col("id") % 150_000).cast("string")
        log_df = ids_df.selectExpr(
            "id", "id AS change_id", "id AS ts_ms", "'u' AS op"
        ).withColumns(
            {"row_key": key, "after": F.struct(key.alias("customer_id"), *values)}
        )
        table.apply(
            table.inputs(log_df, log_df) if kind is AddressOwnerView else log_df,
            load_id,
        )

    fields = ["customer_id", "street"]
    table = (
        kind(folder, fields, ["email"])
        if kind is AddressOwnerView
        else kind(folder, fields)
    )
    apply_batch(spark.range(300_000), "all")
    scans, scan = [], MergeTable._scan
    monkeypatch.setattr(
        MergeTable, "_scan", lambda *args: scans.append(scan(*args)) or scans[-1]
    )
    apply_batch(spark.range(7, 8), "one")
    assert 0 < sum(map(count_scanned_rows, scans)) < 150_000 / 10


def test_transaction_is_buffered_until_complete_and_survives_crash(
    spark, folder, monkeypatch
):
    def apply_batch(load_id, customers=(), addresses=(), boundaries=()):
        tables = {
            CUSTOMERS.name: create_local_dataframe(
                spark, customers, SCHEMAS["customer_changes"]
            ),
            ADDRESSES.name: create_local_dataframe(
                spark, addresses, SCHEMAS["address_changes"]
            ),
            BOUNDARY_TABLE: create_local_dataframe(
                spark, boundaries, SCHEMAS[BOUNDARY_TABLE]
            ),
        }
        TransactionalReplicas(folder).apply(union_transaction_parts(tables), load_id)

    def read_committed():
        return TransactionalReplicas(folder).read().select("table_name", "row_key")

    def crash_on_replica_commit(staging_dir, destination, original_move=Folder.move_to):
        if "/rows/" in destination.path:
            raise OSError("simulated crash")
        original_move(staging_dir, destination)

    def make_insert(change_id, key, tx_id):
        return change_id, key, "c", 1, None, None, tx_id, NOON

    apply_batch(
        "a",
        [make_insert(1, "in", 9), make_insert(2, "outside", None)],
        boundaries=[(9, 1, 1, NOON)],
    )
    apply_batch("b", [make_insert(1, "in", 9)])
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="simulated crash"
    ):
        patch.setattr(Folder, "move_to", crash_on_replica_commit)
        apply_batch("c", addresses=[make_insert(1, "in", 9)])
    assert_rows_equal(read_committed(), [("customers", "outside")])
    apply_batch("c", addresses=[make_insert(1, "in", 9)])
    assert_rows_equal(
        read_committed(),
        [("customers", "outside"), ("customers", "in"), ("addresses", "in")],
    )


def test_ad_reach_is_updated_after_each_batch(spark, tmp_path, folder):
    impressions = Inbox(
        tmp_path / "shown", "ads_id bigint, impression_id bigint, viewer_id bigint"
    )
    reach = AdReach(folder / "reach")
    for rows, expected in [
        ([(1, 1, 5), (1, 2, None), (2, 3, 5)], [(1, 2, 2, 1), (2, 1, 1, 1)]),
        ([(1, 2, None), (1, 4, 6)], [(1, 4, 3, 2), (2, 1, 1, 1)]),
    ]:
        impressions.add(*rows)
        reach.flow(impressions.stream(spark)).run(folder / "progress")
        assert_rows_equal(reach.read(), expected)


def test_merging_changes_into_dump_is_idempotent(spark, folder, odd_dir, customers):
    replica = DumpReplica(folder, CUSTOMERS.value_fields, utc(2024, 1, 15))
    replica.load_dump(read_table(spark, odd_dir, "customer_dump"))
    for load_id in ("first", "again"):
        replica.apply(customers, load_id)
    expected = connect_duckdb(odd_dir).execute(replicas_sql.DUMP_MERGE_CHANGES)
    assert_rows_equal(replica.read(), expected.fetchall())


def test_log_pruning_preserves_recent_states_and_is_idempotent(customers):
    cutoff = utc(2024, 1, 15)
    timestamps = [cutoff, cutoff + HOUR, utc(2025, 1, 1)]
    pruned_df = audit.prune_before(customers, cutoff)
    assert_rows_equal(audit.prune_before(pruned_df, cutoff), pruned_df)
    assert_rows_equal(
        *(
            state.get_states_as_of(df, ["email"], timestamps)
            for df in (pruned_df, customers)
        )
    )


def test_erasure_redacts_all_pii_for_deleted_customers_only(folder, customers):
    def erase_pii(changes_df):
        marked_df = audit.mark_erased_customers(
            changes_df, audit.deleted_keys(changes_df)
        )
        return audit.redact(marked_df, audit.CUSTOMER_PII_FIELDS)

    is_deleted = F.col("row_key").isin(
        [key for (key,) in audit.deleted_keys(customers).collect()]
    )
    erased_df = stored(erase_pii(customers), folder / "erased")
    pii_columns = [
        f"{i}.{f}" for i in ("before", "after") for f in audit.CUSTOMER_PII_FIELDS
    ]
    assert_rows_equal(
        erased_df.filter(is_deleted).select(F.coalesce(*pii_columns)).distinct(),
        [(None,)],
    )
    assert_rows_equal(erased_df.filter(~is_deleted), customers.filter(~is_deleted))
    assert_rows_equal(erase_pii(erased_df), erased_df)


def test_compaction_preserves_bytes_and_is_idempotent(spark, odd_dir):
    records_df = read_table(spark, odd_dir, "topic_records")
    compacted_df = topics.compact(records_df).drop("superseded")
    assert compacted_df.exceptAll(records_df).isEmpty()
    assert_rows_equal(topics.compact(compacted_df).drop("superseded"), compacted_df)


def test_every_record_is_either_accepted_or_quarantined(spark, folder, odd_dir):
    records_df = read_table(spark, odd_dir, "topic_records")
    warehouse = ParquetWarehouse(folder)
    FrameValidator(read_registry(spark, odd_dir), warehouse).sort(records_df, "all")
    assert_rows_equal(
        warehouse.read(ACCEPTED).union(warehouse.read(QUARANTINE).drop("reason")),
        records_df,
    )


def test_interrupted_retry_preserves_newly_quarantined_records(spark, folder, odd_dir):
    records_df = read_table(spark, odd_dir, "topic_records")
    warehouse = ParquetWarehouse(folder)
    validator = FrameValidator(read_registry(spark, odd_dir), warehouse)
    stale_validator = FrameValidator(
        SchemaRegistry(validator.registry.listing.filter("schema_id < 5")), warehouse
    )

    def write_then_crash(recovered_df, load_id):
        validator.sort(recovered_df, load_id)
        raise OSError("simulated crash")

    stale_validator.sort(records_df.filter("partition_no = 0"), "before")
    with pytest.raises(OSError, match="simulated crash"):
        retry_quarantine(validator, write_then_crash)
    stale_validator.sort(records_df.filter("partition_no > 0"), "since")
    for _ in ("finishing the first retry", "retrying the rest"):
        retry_quarantine(validator, validator.sort)
        assert_rows_equal(
            warehouse.read(ACCEPTED).union(warehouse.read(QUARANTINE).drop("reason")),
            records_df,
        )
    decode_results = [
        (*record.position, record.reason) for record in records_of(odd_dir)
    ]
    quarantined_df = warehouse.read(QUARANTINE).select(*POSITION_COLUMNS, "reason")
    assert_rows_equal(quarantined_df, [row for row in decode_results if row[-1]])


def test_audit_table_adds_columns_on_schema_evolution(spark, folder, odd_dir):
    validator = FrameValidator(read_registry(spark, odd_dir), ParquetWarehouse(folder))
    table = EvolvingAuditTable(CUSTOMERS, validator)
    column_counts = []
    for version in (0, 1):
        value = change("customers", version=version, id=version, points=5)
        record = CUSTOMERS.topic, 0, version, NOON, None, value
        table.apply(
            create_local_dataframe(spark, [record], SCHEMAS["topic_records"]),
            f"load-{version}",
        )
        column_counts.append(len(table.read().columns))
    assert column_counts == [8, 10]
    assert_rows_equal(table.read().select("id", "points"), [("0", None), ("1", "5")])


def test_resent_records_are_deduplicated_after_restart(spark, broker, folder, odd_dir):
    warehouse = ParquetWarehouse(folder / "tables")
    flow = unique_changes(
        broker.archive.stream(spark), read_registry(spark, odd_dir), warehouse
    )
    for email in ("a@x.test", "b@x.test"):
        broker.send("customers", *[change("customers", id=1)] * 2)
        broker.send("customers", change("customers", id=2, email=email))
        flow.run(folder / "progress")
    assert_rows_equal(
        warehouse.read(UNIQUE_CHANGES).select("id"), [("1",), ("2",), ("2",)]
    )


def test_reexporting_date_overwrites_only_its_partition(spark, folder, odd_dir):
    row_count = change_logs.daily_net_changes(spark, odd_dir, folder.path).count()
    files_before = list_files_by_partition(folder)
    rerun_df = change_logs.daily_net_changes(
        spark, odd_dir, folder.path, date(2024, 1, 15)
    )
    rewritten = [
        day
        for day, files in list_files_by_partition(folder).items()
        if files != files_before[day]
    ]
    assert (rewritten, rerun_df.count()) == (["change_date=2024-01-15"], row_count)


def test_late_click_recomputes_only_affected_partition(spark, folder):
    midnight = utc(2024, 1, 5)
    table = DailyClickRates(folder)
    rows = [
        (1, 7, midnight - MINUTE),
        (2, 8, midnight - MINUTE),
        (3, 7, midnight - 3 * DAY),
    ]
    impressions_df = create_local_dataframe(
        spark, rows, "impression_id bigint, ads_id bigint, ts timestamp"
    )
    clicks_df = create_local_dataframe(
        spark, [(7, midnight + MINUTE)], "ads_id bigint, ts timestamp"
    )
    table.load(impressions_df, clicks_df.limit(0), 1)
    unaffected_files = list_files_by_partition(table.rates)[
        "impression_date=2024-01-02"
    ]
    for _ in range(2):
        table.load(impressions_df.limit(0), clicks_df, 2)
        metrics_df = table.read().select(
            F.day("impression_date"), "ads_id", "clicked", "last_load"
        )
        assert_rows_equal(metrics_df, [(4, 7, 1, 2), (4, 8, 0, 1), (2, 7, 0, 1)])
    assert (
        list_files_by_partition(table.rates)["impression_date=2024-01-02"]
        == unaffected_files
    )
