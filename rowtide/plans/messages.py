"""Inspect, decode and maintain raw messages, both framed Avro and JSON text."""

import logging
from collections.abc import Mapping
from functools import partial
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.catalog import ADDRESSES, CUSTOMERS, envelope_schema
from rowtide.errors import UnreadableFrameError
from rowtide.operators import schema_versions, topics
from rowtide.operators.decode import (
    validate_frame_headers,
    decode_frames,
    frames_to_json,
    filter_valid_frames,
)
from rowtide.operators.envelopes import flatten, flatten_keyed
from rowtide.operators.json_messages import (
    detect_schema_drift,
    find_invalid_messages,
    parse_json,
    schema_from_description,
    parse_and_flatten,
)
from rowtide.plans.running import Workspace, open_topic_archive
from rowtide.sources.registry import read_registry
from rowtide.sources.tables import read_table, stream_table, get_batch_bytes
from rowtide.sources.topics import POSITION_COLUMNS
from rowtide.storage import stored, new_work_folder
from rowtide.streaming.flow import Flow
from rowtide.streaming.quarantine import STRICT_STOPS, load_strictly

log = logging.getLogger(__name__)

ADDRESS_MESSAGE_SCHEMA = files(__package__).joinpath("address_message.json").read_text()


def frame_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each record's header against the schema registry without decoding the payload."""
    validated = validate_frame_headers(
        open_topic_archive(spark, data_dir).read(), read_registry(spark, data_dir)
    )
    valid_status = F.when(F.col("msg_value").isNull(), "tombstone").otherwise("ok")
    return validated.select(
        *POSITION_COLUMNS,
        F.coalesce("reason", valid_status).alias("status"),
        "schema_id",
        F.length("msg_value").alias("value_bytes"),
    )


def strict_decode_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a strict consumer's progress in each partition up to the first unreadable frame.

    The strict load fails as soon as any partition is blocked. The error is logged, and the report
    is built from the stop positions that the load recorded.
    """
    records = open_topic_archive(spark, data_dir).read()
    tables = Workspace(spark, "strict").tables
    try:
        load_strictly(records, read_registry(spark, data_dir), tables, "archive")
    except UnreadableFrameError as error:
        log.info("the strict load failed: %s", error)
    return topics.summarise_strict_progress(records, tables.read(STRICT_STOPS))


def avro_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid Avro record of any registered schema to a JSON string."""
    decoded = frames_to_json(
        open_topic_archive(spark, data_dir).read(), read_registry(spark, data_dir)
    )
    return filter_valid_frames(decoded).select(
        *POSITION_COLUMNS, "schema_id", "json_text"
    )


def schema_version_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the writer schemas used in each topic, with their time ranges and columns."""
    records = open_topic_archive(spark, data_dir).read()
    return schema_versions.schema_usage(records, read_registry(spark, data_dir))


def schema_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List added columns, dropped columns and type changes for each topic's new writer schemas."""
    records = open_topic_archive(spark, data_dir).read()
    return schema_versions.schema_changes(records, read_registry(spark, data_dir))


def addresses_keyed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the addresses topic, preserving the key and before-image values for deletes."""
    records = open_topic_archive(spark, data_dir).read([ADDRESSES.topic])
    messages = records.filter(F.col("msg_value").isNotNull())
    schema = envelope_schema(ADDRESSES.fields, before=ADDRESSES.fields)
    decoded = filter_valid_frames(
        decode_frames(messages, read_registry(spark, data_dir), schema)
    )
    return flatten_keyed(decoded, ADDRESSES.fields, keep=["partition_no", "offset_no"])


def tombstone_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract deleted row IDs from tombstones and flag those with no matching delete event."""
    records = open_topic_archive(spark, data_dir).read()
    return topics.classify_tombstones(records, read_registry(spark, data_dir))


def topic_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the latest message per key, partitioned by topic, and list the archived records."""
    compacted = topics.compact(open_topic_archive(spark, data_dir).read())
    archive = stored(
        compacted, new_work_folder(spark, "compacted"), partition_by=["topic"]
    )
    return archive.select(
        *POSITION_COLUMNS, "broker_ts", F.hex("msg_key").alias("key_hex"), "superseded"
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offset ranges, which a consumer that tolerates data loss silently skips."""
    return topics.find_offset_gaps(open_topic_archive(spark, data_dir).read())


def keys_across_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that span multiple partitions, whose changes cannot be ordered by offset."""
    return topics.find_cross_partition_keys(open_topic_archive(spark, data_dir).read())


def json_envelope_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten customer JSON envelopes to string columns; malformed envelopes produce nulls."""
    messages = read_table(spark, data_dir, "json_messages")
    parsed = parse_json(
        messages.filter(F.col("table_name") == CUSTOMERS.name),
        envelope_schema(CUSTOMERS.fields),
    )
    return flatten(
        parsed.select("message_id", "parsed.*"), CUSTOMERS.fields, keep=["message_id"]
    )


def declared_schema_stream(
    spark: SparkSession,
    data_dir: str,
    description: str | Mapping = ADDRESS_MESSAGE_SCHEMA,
) -> DataFrame:
    """Stream and parse address messages using a typed schema in Spark's JSON schema format."""
    workspace = Workspace(spark, "typed_messages")
    schema = schema_from_description(description)
    messages = stream_table(spark, data_dir, "json_messages", get_batch_bytes(spark))
    addresses = messages.filter(F.col("table_name") == ADDRESSES.name)
    parsed = parse_and_flatten(addresses, schema, keep=["message_id"])
    workspace.run(Flow(parsed, partial(workspace.tables.append, ADDRESSES.name)))
    return workspace.tables.read(ADDRESSES.name)


def json_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: fields the declared schemas would drop or coerce to strings."""
    return detect_schema_drift(
        read_table(spark, data_dir, "json_messages"), [CUSTOMERS, ADDRESSES]
    )


def json_message_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid JSON messages that permissive parsing would hide, with the reason for each."""
    return find_invalid_messages(read_table(spark, data_dir, "json_messages"))
