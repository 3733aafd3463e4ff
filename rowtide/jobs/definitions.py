"""Built-in job definitions: the sources, transformations and sinks of each job."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from rowtide.catalog import envelope_schema
from rowtide.errors import ConfigurationError
from rowtide.jobs.checks import freshness_check
from rowtide.jobs.wiring import Job, TwoSteps, Wiring
from rowtide.operators.json_messages import schema_from_description, parse_and_flatten
from rowtide.operators.state import TOPIC_POSITION
from rowtide.sinks.console import show_load
from rowtide.streaming.capture import AuditWriter, open_capture_metrics
from rowtide.streaming.click_join import (
    CLICK_PER_IMPRESSION,
    extract_ad_events,
    join_clicks,
)
from rowtide.streaming.click_results import CLICK_THROUGH_RATE, hourly_rates
from rowtide.streaming.flow import BatchHandler, Flow
from rowtide.streaming.replicas import (
    Mirror,
    SoftDeleteTable,
    make_topic_handler,
    to_change_log,
)
from rowtide.streaming.views import AddressOwnerView, PeriodHistory

# These options do not apply to jobs that upsert rows, which store their output in state_dir.
_APPEND_OPTIONS = ("jdbc_url", "target_table")


def table_capture(wiring: Wiring) -> Job:
    """Append every change event for ``table_name`` to ``<table_name>_cdc``."""
    table = replace(
        wiring.table("table_name"), target_table=wiring.options.get("target_table")
    )

    def build_flow() -> Flow:
        writer = AuditWriter(
            [table], wiring.gate, wiring.target, wiring.options.get("keep", ())
        )
        return wiring.follow(writer.topics, writer)

    return Job(build_flow, partial(wiring.read, table.audit_table))


def database_capture(wiring: Wiring) -> Job:
    """Capture all declared tables in one stream and output metrics covering every record."""
    wiring.options.refuse("target_table")
    tables = wiring.all_tables()
    metrics = open_capture_metrics(wiring.state / "ledger")

    def build_flow() -> Flow:
        keep = wiring.options.get("keep", ())
        return wiring.follow(
            None, AuditWriter(tables, wiring.gate, wiring.target, keep, metrics)
        )

    return Job(build_flow, metrics.read)


def table_mirror(wiring: Wiring) -> Job:
    """Maintain a replica of the current rows of ``table_name``."""
    return _build_replication_job(wiring, Mirror)


def table_soft_delete(wiring: Wiring) -> Job:
    """Maintain a replica of ``table_name`` that flags deleted rows instead of removing them."""
    return _build_replication_job(wiring, SoftDeleteTable)


def table_history(wiring: Wiring) -> Job:
    """Maintain an SCD Type 2 history of ``table_name`` with a validity period per row version."""
    # A redelivered record gives the original a zero-length validity period; exclude those periods.
    return _build_replication_job(wiring, partial(PeriodHistory, show_instants=False))


def _build_replication_job(wiring: Wiring, replica_factory: Callable) -> Job:
    wiring.options.refuse("to_console", *_APPEND_OPTIONS)
    table = wiring.table("table_name")
    replica = replica_factory(
        wiring.state / "replica", table.value_fields, TOPIC_POSITION
    )
    return Job(
        lambda: wiring.follow(
            [table.topic], make_topic_handler(wiring.gate, table, replica.apply)
        ),
        lambda: replica.read().withColumnRenamed("row_key", table.key),
    )


def joined_tables(wiring: Wiring) -> Job:
    """Maintain a materialized join of the current ``address_table`` and ``customer_table`` rows."""
    wiring.options.refuse(*_APPEND_OPTIONS)
    tables = customers, addresses = wiring.table("customer_table"), wiring.table(
        "address_table"
    )
    if "customer_id" not in addresses.fields or {*customers.value_fields} & {
        *addresses.fields
    }:
        raise ConfigurationError(
            "addresses need a customer_id, and no value named like a customer's"
        )
    fields = {*customers.fields, *addresses.fields}
    keys = {customers.key, addresses.key}
    schema = envelope_schema(sorted(fields), before=sorted(keys))
    view = AddressOwnerView(
        wiring.state / "replica",
        addresses.value_fields,
        customers.value_fields,
        TOPIC_POSITION,
    )

    def build_flow() -> Flow:
        decoder = wiring.gate
        console_rows = wiring.console_rows

        def merge_batch(records: DataFrame, load_id: str) -> None:
            with decoder.decode(records, schema, load_id) as decoded:
                view.apply(
                    view.inputs(*(to_change_log(decoded, tbl) for tbl in tables)),
                    load_id,
                )
            if console_rows:
                show_load("joined_tables", view.read(load_id), load_id, console_rows)

        return wiring.follow([table.topic for table in tables], merge_batch)

    return Job(build_flow, view.read)


def typed_topic(wiring: Wiring) -> Job:
    """Parse the JSON topic for ``table_name`` with ``schema`` into ``<table_name>_typed``."""
    wiring.options.refuse("backfill_archive", "retry_quarantine")
    table_name = wiring.options.require("table_name")
    schema = schema_from_description(wiring.options.require("schema"))

    def build_flow(sink: BatchHandler) -> Flow:
        records = wiring.source.stream([f"{wiring.topic_prefix}.{table_name}"])
        parsed = parse_and_flatten(
            records, schema, "msg_value", wiring.options.get("keep", ())
        )
        return Flow(parsed, sink)

    return wiring.appending(f"{table_name}_typed", build_flow)


def click_per_impression(wiring: Wiring) -> Job:
    """Join the topics of ``impression_table`` and ``click_table`` into click_per_impression."""

    def join(
        impressions: DataFrame, clicks: DataFrame, sink: BatchHandler, clock: DataFrame
    ) -> Flow:
        return Flow(join_clicks(impressions, clicks, wiring.lanes(), clock), sink)

    return _build_ad_topics_job(wiring, join, CLICK_PER_IMPRESSION)


def click_through_rate(wiring: Wiring) -> Job:
    """Append each ad's hourly CTR, from the impression and click topics, to click_through_rate."""
    return _build_ad_topics_job(wiring, hourly_rates, CLICK_THROUGH_RATE)


def _build_ad_topics_job(
    wiring: Wiring, flow_factory: Callable[..., Flow], sink_table: str
) -> Job:
    tables = [wiring.table(option) for option in ("impression_table", "click_table")]

    def build_steps(sink: BatchHandler) -> TwoSteps:
        def build_flow(
            impressions: DataFrame, clicks: DataFrame, clock: DataFrame
        ) -> Flow:
            events = extract_ad_events(impressions, "impression_id"), extract_ad_events(
                clicks, "click_id"
            )
            return flow_factory(*events, sink, clock)

        return wiring.on_envelopes(tables, build_flow)

    return wiring.appending(sink_table, build_steps)


JOBS: dict[str, Callable[[Wiring], Job]] = {
    "table_capture": table_capture,
    "database_capture": database_capture,
    "table_mirror": table_mirror,
    "table_soft_delete": table_soft_delete,
    "table_history": table_history,
    "joined_tables": joined_tables,
    "typed_topic": typed_topic,
    "click_per_impression": click_per_impression,
    "click_through_rate": click_through_rate,
    "freshness_check": freshness_check,
}
