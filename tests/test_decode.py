"""Test frame header validation, schema registry lookups and the Kafka source."""

import json
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from rowtide.catalog import CUSTOMERS, envelope_schema
from rowtide.errors import RegistryError
from rowtide.operators import decode, graph
from rowtide.operators.decode import validate_frame_headers, decode_frames
from rowtide.session import create_local_dataframe
from rowtide.sources.registry import SchemaRegistry
from rowtide.sources.tables import SCHEMAS, read_table
from rowtide.sources.topics import RECORD_COLUMNS, KafkaTopics, from_kafka_columns
from tests.compare import assert_rows_equal
from tests.feeds import NOON
from tests.odd_tables import registry_rows


def test_header_checks_apply_in_order(spark):
    # Synthetic frames, most of them intentionally malformed.
    expected = [
        (None, None, None),
        (b"", None, "too_small"),
        (b"\x01\x00\x00\x00\x02", None, "too_small"),
        (b"\x01\x00\x00\x00\x63x", None, "bad_magic"),
        (b"\x00\x80\x00\x00\x00x", 2**31, "unknown_schema"),
        (b"\x00\xff\xff\xff\xffx", 2**32 - 1, None),
    ]
    frames = create_local_dataframe(
        spark, [row[:1] for row in expected], "msg_value binary"
    )
    registry = SchemaRegistry(
        create_local_dataframe(spark, registry_rows(), SCHEMAS["registry_schemas"])
    )
    assert_rows_equal(validate_frame_headers(frames, registry), expected)


def test_registry_over_inline_limit_falls_back_to_join_with_same_result(spark, odd_dir):
    schemas_df = read_table(spark, odd_dir, "registry_schemas")
    records = read_table(spark, odd_dir, "topic_records")
    schema = envelope_schema(CUSTOMERS.fields)
    inline, joined = (
        SchemaRegistry(schemas_df, max_inline_bytes=limit) for limit in (10_000, 1_000)
    )
    assert inline.inline == SchemaRegistry(schemas_df).inline and not joined.inline
    assert_rows_equal(
        decode_frames(records, joined, schema), decode_frames(records, inline, schema)
    )


def test_registry_fetch_retries_with_backoff_until_schemas_exist(
    spark, broker, monkeypatch
):
    retry_delays = []

    def fake_sleep(seconds):
        retry_delays.append(seconds)
        broker.register([2] if len(retry_delays) == 2 else [])

    monkeypatch.setattr("rowtide.sources.registry.sleep", fake_sleep)
    (broker.root / "schemas").write_text("starting up")
    assert list(SchemaRegistry.from_url(spark, broker.root.as_uri()).inline) == [2]
    assert retry_delays == [5, 10]


def test_unreachable_registry_raises_after_retries(spark, tmp_path):
    with pytest.raises(RegistryError, match="cannot use"):
        SchemaRegistry.from_url(spark, tmp_path.as_uri(), first_pause=0)


def test_kafka_defaults_to_latest_offsets_and_tolerates_data_loss(spark):
    options = KafkaTopics(spark, "broker.test:9092").reader_options([CUSTOMERS.topic])
    assert options["subscribe"] == "dbserver1.inventory.customers"
    assert (options["startingOffsets"], options["failOnDataLoss"]) == (
        "latest",
        "false",
    )


def test_kafka_starts_at_handover_offsets_and_earliest_for_other_partitions(
    spark, monkeypatch
):
    archived = CUSTOMERS.topic
    unarchived = "dbserver1.inventory.vouchers"
    partition_counts = {archived: 3, unarchived: 1, "elsewhere": 1}
    monkeypatch.setattr(KafkaTopics, "partition_counts", lambda self: partition_counts)
    schema = "topic string, partition_no int, start_offset bigint"
    offsets_df = create_local_dataframe(
        spark, [(archived, 0, 5), (archived, 1, 2**40), ("gone", 0, 1)], schema
    )
    options = KafkaTopics(spark, "broker.test:9092", offsets_df).reader_options()
    expected = {archived: {"0": 5, "1": 2**40, "2": -2}, unarchived: {"0": -2}}
    assert json.loads(options["startingOffsets"]) == expected
    assert options["subscribePattern"] == r"dbserver1\.inventory\..+"


def test_kafka_columns_map_to_record_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    records = from_kafka_columns(
        create_local_dataframe(spark, [(b"k", b"v", "t", 1, 2, NOON)], schema)
    )
    assert records.columns == RECORD_COLUMNS
    assert_rows_equal(records, [("t", 1, 2, NOON, b"k", b"v")])


def test_executor_functions_unpickle_without_package_installed():
    pickled = cloudpickle.dumps(
        [decode._decode_batch, decode._image_fields, graph._find_local_roots]
    )
    script = "import pickle, sys; sys.modules['rowtide'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, check=True, timeout=120
    )
