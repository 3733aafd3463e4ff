"""Read-only jobs that run data quality checks on the output of other jobs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.catalog import CapturedTable
from rowtide.errors import ConfigurationError
from rowtide.functions.times import MINUTE
from rowtide.jobs.wiring import Job, Wiring
from rowtide.operators.freshness import backlog, compute_freshness
from rowtide.operators.relational import union_all
from rowtide.session import create_local_dataframe
from rowtide.sinks.parquet import ParquetWarehouse
from rowtide.sources.topics import POSITION_COLUMNS
from rowtide.storage import Folder
from rowtide.streaming.capture import audit_table_for_topic
from rowtide.streaming.quarantine import QUARANTINE

_CONSUMED_RECORDS_SCHEMA = (
    "topic string, partition_no int, offset_no bigint, sink_table string, ts timestamp"
)


def freshness_check(wiring: Wiring) -> Job:
    """Check the freshness and backlog of the audit tables configured in ``captures``.

    If ``archive`` or ``bootstrap_servers`` is set, the report includes each table's backlog: the
    number of records neither stored nor quarantined. This distinguishes a stalled capture job from
    an idle source, and requires the capture jobs to ``keep`` partition_no and offset_no.
    """
    options = wiring.options
    captures = {
        wiring.declared(name): path
        for name, path in options.require("captures").items()
    }
    has_source = bool(options.get("archive") or options.get("bootstrap_servers"))
    max_lag = options.get("allowed_lag_minutes", 60) * MINUTE

    def read_consumed_records(table: CapturedTable) -> DataFrame:
        warehouse = ParquetWarehouse(Folder(wiring.spark, captures[table]) / "tables")
        target = wiring.target if options.database() else warehouse
        dfs = [create_local_dataframe(wiring.spark, [], _CONSUMED_RECORDS_SCHEMA)]
        if warehouse.has(QUARANTINE):
            dfs.append(warehouse.read(QUARANTINE).filter(F.col("topic") == table.topic))
        if target.has(table.audit_table):
            metadata_cols = {
                "topic": F.lit(table.topic),
                "sink_table": F.lit(table.audit_table),
            }
            dfs.append(target.read(table.audit_table).withColumns(metadata_cols))
            if has_source and not set(POSITION_COLUMNS) <= set(dfs[-1].columns):
                raise ConfigurationError(
                    f"{table.audit_table} has no positions for a backlog"
                )
        return union_all(dfs).select(dfs[0].columns)

    def build_report() -> DataFrame:
        now = options.moment("checked_at") or datetime.now(UTC)
        tables = list(captures)
        consumed = union_all(map(read_consumed_records, tables))
        report = compute_freshness(
            consumed, [table.audit_table for table in tables], now, max_lag
        )
        if has_source:
            backlogs = backlog(
                wiring.source.read([table.topic for table in tables]), consumed, now
            )
            backlogs = backlogs.select(
                audit_table_for_topic(tables).alias("sink_table"), "backlog"
            )
            report = report.join(backlogs, "sink_table", "left").fillna({"backlog": 0})
        return report.select(F.lit(now).alias("checked_at"), "*")

    return Job(None, build_report)
