"""Incrementally maintain replicas and materialized views from micro-batches of changes."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.catalog import ADDRESSES, CUSTOMERS
from rowtide.functions.times import utc
from rowtide.operators.state import TOPIC_POSITION
from rowtide.operators.transactions import BOUNDARY_TABLE, union_transaction_parts
from rowtide.plans.running import (
    Workspace,
    growing_archive,
    run_job_on_archive,
    start_job_on_archive,
    open_topic_archive,
)
from rowtide.sources.registry import read_registry
from rowtide.sources.replay import (
    to_batch_boundaries,
    compute_batch_boundaries,
    replayed,
)
from rowtide.sources.tables import read_change_logs, read_table
from rowtide.storage import new_work_folder
from rowtide.streaming.flow import ZERO_TRIGGER_INTERVAL, BatchHandler, Flow, stopping
from rowtide.streaming.quarantine import FrameValidator
from rowtide.streaming.replicas import (
    DumpReplica,
    Mirror,
    SoftDeleteTable,
    make_topic_handler,
)
from rowtide.streaming.transactions import TransactionalReplicas
from rowtide.streaming.views import AddressOwnerView, LiveCounts, PeriodHistory

_UNUSED = ("before", "tx_id")


def customers_mirror_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the customers table from its raw topic, applying inserts, updates and deletes."""
    workspace = Workspace(spark, "mirror")
    mirror = Mirror(
        workspace.folder / "customers", CUSTOMERS.value_fields, TOPIC_POSITION
    )
    validator = FrameValidator(read_registry(spark, data_dir), workspace.tables)
    handler = make_topic_handler(validator, CUSTOMERS, mirror.apply)
    records = open_topic_archive(spark, data_dir).read([CUSTOMERS.topic])
    with replayed({"records": records}, "broker_ts") as replay:
        workspace.follow(replay, Flow(replay.stream("records"), handler))
    return mirror.read().withColumnRenamed("row_key", CUSTOMERS.key)


def customers_periods_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the validity period of each customer version from the raw topic."""
    return run_job_on_archive(
        spark, data_dir, "table_history", table_name=CUSTOMERS.name
    )


def addresses_soft_delete_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert address changes into a table that flags deleted rows instead of removing them."""
    workspace = Workspace(spark, "soft_delete")
    table = SoftDeleteTable(workspace.folder / "addresses", ADDRESSES.value_fields)
    _stream_address_changes(workspace, data_dir, table.apply)
    return table.read()


def address_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the address history, correcting validity periods for out-of-order changes."""
    workspace = Workspace(spark, "address_history")
    table = PeriodHistory(workspace.folder / "periods", ADDRESSES.value_fields)
    _stream_address_changes(workspace, data_dir, table.apply)
    return table.read()


def address_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain live address counts by state and type."""
    workspace = Workspace(spark, "address_counts")
    table = LiveCounts(workspace.folder, ["state", "type"])
    _stream_address_changes(workspace, data_dir, table.apply)
    return table.read().withColumnRenamed("live_rows", "addresses")


def customer_address_view_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the join of addresses to customers, applying changes from both sides."""
    workspace = Workspace(spark, "address_owners")
    view = AddressOwnerView(workspace.folder)
    change_logs = {
        name: df.drop(*_UNUSED)
        for name, df in read_change_logs(spark, data_dir).items()
    }
    with replayed(change_logs, "arrived_at") as replay:
        inputs = view.inputs(
            replay.stream(CUSTOMERS.name), replay.stream(ADDRESSES.name)
        )
        workspace.follow(replay, Flow(inputs, view.apply))
    return view.read()


def joined_topics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job that joins addresses to customers directly from the two raw topics."""
    records = open_topic_archive(spark, data_dir).read(
        [CUSTOMERS.topic, ADDRESSES.topic]
    )
    tables = {"customer_table": CUSTOMERS.name, "address_table": ADDRESSES.name}
    with growing_archive(records, compute_batch_boundaries([records], "broker_ts")) as (
        archive,
        batches,
    ):
        job = start_job_on_archive(
            spark,
            data_dir,
            "joined_tables",
            archive=archive,
            trigger=ZERO_TRIGGER_INTERVAL,
            **tables
        )
        with stopping(job.queries[0]) as query:
            batches.feed(query)
    return job.output()


def transaction_consistent_replica(
    spark: SparkSession,
    data_dir: str,
    moments: Sequence[datetime] = (utc(2024, 1, 8), utc(2024, 1, 15), utc(2024, 1, 22)),
) -> DataFrame:
    """Maintain customer and address replicas that apply each source transaction atomically.

    The job stops at each arrival time in ``moments`` and at the end of the input. The result
    contains a snapshot of both replicas at each stop, numbered by ``stage`` from 1.
    """
    workspace = Workspace(spark, "transactions")
    replicas = TransactionalReplicas(workspace.folder / "replicas")
    stop_boundaries = to_batch_boundaries(*moments)
    tx_boundaries = {BOUNDARY_TABLE: read_table(spark, data_dir, BOUNDARY_TABLE)}
    parts = union_transaction_parts(read_change_logs(spark, data_dir) | tx_boundaries)
    boundaries = sorted(
        {
            *stop_boundaries,
            *compute_batch_boundaries([parts], "arrived_at", fewest_batches=1),
        }
    )
    with replayed({"parts": parts}, "arrived_at", boundaries) as replay:
        for stage, batch_index in enumerate(
            [*map(boundaries.index, stop_boundaries), len(boundaries)], start=1
        ):
            workspace.follow(
                replay,
                Flow(replay.stream("parts"), replicas.apply),
                through=batch_index,
            )
            snapshot = replicas.read().select(F.lit(stage).alias("stage"), "*")
            workspace.tables.append("stages", snapshot, str(stage))
    return workspace.tables.read("stages")


def dump_merge_changes(
    spark: SparkSession, data_dir: str, dumped_at: datetime = utc(2024, 1, 15)
) -> DataFrame:
    """Bootstrap a customers replica from a full dump and merge subsequent changes."""
    replica = DumpReplica(
        new_work_folder(spark, "customers"), CUSTOMERS.value_fields, dumped_at
    )
    replica.load_dump(read_table(spark, data_dir, "customer_dump"))
    replica.apply(read_table(spark, data_dir, "customer_changes"), "changes")
    return replica.read()


def _stream_address_changes(
    workspace: Workspace, data_dir: str, handler: BatchHandler
) -> None:
    change_log = read_table(workspace.folder.spark, data_dir, "address_changes").drop(
        *_UNUSED
    )
    with replayed({"log": change_log}, "arrived_at") as replay:
        workspace.follow(replay, Flow(replay.stream("log"), handler))
