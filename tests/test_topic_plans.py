"""Check Avro decoding plans against record-by-record reference implementations in plain Python."""

import json
from collections import defaultdict
from itertools import pairwise

import pytest

from examples.account_alerts import user_pipeline_stream
from rowtide.catalog import ADDRESSES, ALL_TABLES, CUSTOMERS
from rowtide.functions.times import DAY, HOUR, MILLISECOND, utc
from rowtide.plans import click_streams, messages, monitoring, recovery, replicas
from tests.avro_codec import read_frame
from tests.compare import assert_rows_equal
from tests.decoded_records import (
    as_text,
    iter_partitions,
    load_readable_records,
    records_of,
    load_registry,
)


def read_ad_events(data_dir, table):
    records = load_readable_records(data_dir, table)
    return [
        (*r.values(["id", "ads_id"]), r.ts) for r in records if r.get("after") and r.ts
    ]


def get_clicks_in_attribution_window(ad_id, ts, clicks):
    return [
        c
        for c in clicks
        if ad_id is not None and c[1] == ad_id and ts <= c[2] <= ts + HOUR
    ]


def test_cdc_restart_captures_each_record_exactly_once(spark, data_dir):
    records = load_readable_records(data_dir, "customers")
    expected = [
        (*record.position[1:], *record.flat(CUSTOMERS.fields)) for record in records
    ]
    assert_rows_equal(recovery.cdc_restart_after_stop(spark, data_dir), expected)


def test_strict_decoding_stops_at_first_invalid_frame(spark, data_dir):
    expected = []
    for partition, records in iter_partitions(data_dir):
        stop_index = next(
            (i for i, record in enumerate(records) if record.reason), len(records)
        )
        blocked = records[stop_index:]
        first_error = (
            (blocked[0].offset_no, blocked[0].reason) if blocked else (None, None)
        )
        expected.append((*partition, stop_index, *first_error, len(blocked)))
    assert_rows_equal(messages.strict_decode_stop(spark, data_dir), expected)


def test_avro_to_json_matches_json_dumps(spark, data_dir):
    expected = [
        (
            *record.position,
            record.schema_id,
            record.msg_value and json.dumps(record.datum),
        )
        for record in load_readable_records(data_dir)
    ]
    assert_rows_equal(messages.avro_to_json(spark, data_dir), expected)


def test_delete_events_preserve_key(spark, data_dir):
    expected = [
        (*record.position[1:], *record.flat(ADDRESSES.fields, keyed=True))
        for record in load_readable_records(data_dir, "addresses")
        if record.msg_value
    ]
    assert_rows_equal(messages.addresses_keyed_changes(spark, data_dir), expected)


def test_tombstones_report_key_and_previous_record_kind(spark, data_dir):
    registry, expected = load_registry(data_dir), []
    for _, records in iter_partitions(data_dir):
        last_kind_by_key = {}
        for record in records:
            kind = (
                "unreadable"
                if record.reason
                else {"d": "delete"}.get(record.get("op"), "other")
            )
            if record.msg_value is None:
                kind = "tombstone"
                key = read_frame(record.msg_key, registry)[1] or {}
                previous_kind = last_kind_by_key.get(record.msg_key, "none")
                expected.append(
                    (*record.position, as_text(key.get("id")), previous_kind)
                )
            if record.msg_key is not None:
                last_kind_by_key[record.msg_key] = kind
    assert_rows_equal(messages.tombstone_keys(spark, data_dir), expected)


def test_mirror_contains_latest_active_rows(spark, data_dir):
    records = load_readable_records(data_dir, "customers")
    changes = [r for r in records if r.get("op") in ("c", "r", "u", "d") and r.ts]
    sorted_changes = sorted(changes, key=lambda record: (record.ts, record.position))
    latest_by_key = {
        record.values(["id"], keyed=True)[0]: record for record in sorted_changes
    }
    active = [
        r for key, r in latest_by_key.items() if key is not None and r.get("op") != "d"
    ]
    expected = [record.flat(CUSTOMERS.fields)[1:] for record in active]
    assert_rows_equal(replicas.customers_mirror_stream(spark, data_dir), expected)


def test_sink_freshness(spark, data_dir):
    expected = []
    for table in ALL_TABLES:
        records = load_readable_records(data_dir, table.name)
        latest_ts = max((record.ts for record in records if record.ts), default=None)
        lag_ms = latest_ts and (utc(2024, 1, 29) - latest_ts) // MILLISECOND
        is_stale = latest_ts is None or lag_ms > 3_600_000
        expected.append((table.audit_table, len(records), latest_ts, lag_ms, is_stale))
    assert_rows_equal(monitoring.sink_freshness(spark, data_dir), expected)


def test_click_join_on_raw_topics(spark, data_dir):
    clicks = read_ad_events(data_dir, "clicks")
    expected = [
        (ad_id, impression_id, ts, click_id, click_ts)
        for impression_id, ad_id, ts in read_ad_events(data_dir, "impressions")
        for click_id, _, click_ts in get_clicks_in_attribution_window(ad_id, ts, clicks)
        or [(None, None, None)]
    ]
    assert_rows_equal(
        click_streams.click_per_impression_stream(spark, data_dir), expected
    )


def test_hourly_ctr_on_raw_topics(spark, data_dir):
    clicks = [
        click for click in read_ad_events(data_dir, "clicks") if click[0] is not None
    ]
    impression_ids = defaultdict(set)
    clicked_ids = defaultdict(set)
    for impression_id, ad_id, ts in read_ad_events(data_dir, "impressions"):
        group_key = ad_id, ts.replace(minute=0, second=0, microsecond=0)
        if impression_id is not None:
            impression_ids[group_key].add(impression_id)
            if get_clicks_in_attribution_window(ad_id, ts, clicks):
                clicked_ids[group_key].add(impression_id)
    expected = [
        (
            *group_key,
            len(ids),
            len(clicked_ids[group_key]),
            len(clicked_ids[group_key]) / len(ids),
        )
        for group_key, ids in impression_ids.items()
    ]
    assert_rows_equal(
        click_streams.click_through_rate_stream(spark, data_dir), expected
    )


def test_validity_periods_from_raw_topic(spark, data_dir):
    changes_by_key = defaultdict(list)
    for record in load_readable_records(data_dir, "customers"):
        if record.get("op") in ("c", "r", "u", "d") and record.ts:
            changes_by_key[record.values(["id"], keyed=True)[0]].append(record)
    changes_by_key.pop(None, None)
    expected = []
    for records in changes_by_key.values():
        records.sort(key=lambda record: (record.ts, record.position))
        for record, end_ts in zip(records, [*(r.ts for r in records[1:]), None]):
            if record.get("op") != "d" and record.ts != end_ts:
                expected.append(
                    (*record.position[1:], *record.flat(CUSTOMERS.fields)[1:], end_ts)
                )
    assert_rows_equal(replicas.customers_periods_stream(spark, data_dir), expected)


def test_schema_changes_between_successive_versions(spark, data_dir):
    def unwrap_nullable(dtype):
        return (
            next(branch for branch in dtype if branch != "null")
            if type(dtype) is list
            else dtype
        )

    def get_field_types(schema_id):
        row_schema = unwrap_nullable(
            json.loads(registry[schema_id])["fields"][0]["type"]
        )
        return {
            field["name"]: unwrap_nullable(field["type"])
            for field in row_schema["fields"]
        }

    registry = load_registry(data_dir)
    broker_times = defaultdict(list)
    expected = []
    for record in records_of(data_dir):
        if record.msg_value and record.reason in (None, "bad_body"):
            broker_times[record.topic, record.schema_id].append(record.broker_ts)
    versions = sorted(
        (topic, min(ts), id_, len(ts)) for (topic, id_), ts in broker_times.items()
    )
    for (old_topic, _, old_id, _), (topic, first_seen, new_id, count) in pairwise(
        versions
    ):
        old = get_field_types(old_id)
        new = get_field_types(new_id)
        for name in old | new:
            if topic == old_topic and old.get(name) != new.get(name):
                change = (
                    "added"
                    if name not in old
                    else "retyped" if name in new else "dropped"
                )
                transition = topic, new_id, old_id, first_seen, count
                expected.append(
                    (*transition, name, change, old.get(name), new.get(name))
                )
    assert {row[6] for row in expected} == {"added", "dropped", "retyped"}
    assert_rows_equal(messages.schema_change_report(spark, data_dir), expected)


def test_conflicts_between_capture_time_and_source_order(spark, data_dir):
    def capture_order_key(record):
        return record.ts, record.position

    def source_order_key(record):
        source = record.get("source")
        return (
            int(source["file"].rpartition(".")[2]),
            source["pos"],
            capture_order_key(record),
        )

    def get_after_image(record):
        return record.values(CUSTOMERS.fields) if record.get("op") != "d" else None

    changes_by_key, expected = defaultdict(list), []
    for record in load_readable_records(data_dir, "customers"):
        is_orderable = None not in (
            record.ts,
            record.get("source", "file"),
            record.get("source", "pos"),
        )
        if is_orderable and record.get("op") in ("c", "r", "u", "d"):
            changes_by_key[record.values(["id"], keyed=True)[0]].append(record)
    changes_by_key.pop(None, None)
    for key, records in changes_by_key.items():
        applied = max(records, key=capture_order_key)
        latest = max(records, key=source_order_key)
        if get_after_image(applied) != get_after_image(latest):
            values = (get_after_image(latest) or [None] * 4)[1:]
            expected.append((key, *applied.flat([]), *latest.flat([]), *values))
    assert_rows_equal(monitoring.source_order_conflicts(spark, data_dir), expected)


def test_joined_topics_left_joins_addresses_to_customers(spark, data_dir):
    def get_active_rows(table):
        changes = [
            r
            for r in load_readable_records(data_dir, table.name)
            if r.ts and r.get("op") in "crud"
        ]
        latest = {
            r.values(["id"], keyed=True)[0]: r
            for r in sorted(changes, key=lambda r: r.ts)
        }
        active = {
            key: r
            for key, r in latest.items()
            if key is not None and r.get("op") != "d"
        }
        return {
            key: record.values(table.value_fields) for key, record in active.items()
        }

    customers = get_active_rows(CUSTOMERS)
    expected = [
        (key, *values, values[0] in customers, *customers.get(values[0], [None] * 3))
        for key, values in get_active_rows(ADDRESSES).items()
    ]
    assert_rows_equal(replicas.joined_topics_stream(spark, data_dir), expected)


def test_stalled_capture_reports_lag_and_backlog(spark, data_dir):
    check_times = [utc(2024, 1, day) for day in (15, 22, 29)]
    expected = []
    for table in ALL_TABLES:
        records = [
            record for record in records_of(data_dir) if record.topic == table.topic
        ]
        for now in check_times:
            cutoff_ts = (
                check_times[0] if (table, now) == (CUSTOMERS, check_times[1]) else now
            )
            stored = [
                r for r in records if r.broker_ts < cutoff_ts and r.reason is None
            ]
            latest_ts = max((record.ts for record in stored if record.ts), default=None)
            lag_ms = latest_ts and (now - latest_ts) // MILLISECOND
            backlog = sum(cutoff_ts <= record.broker_ts < now for record in records)
            is_stale = lag_ms is None or lag_ms > 3_600_000
            expected.append(
                (
                    now,
                    table.audit_table,
                    len(stored),
                    latest_ts,
                    lag_ms,
                    is_stale,
                    backlog,
                )
            )
    assert_rows_equal(monitoring.stalled_capture_check(spark, data_dir), expected)


def test_account_alerts(spark, data_dir):
    address_upserts = defaultdict(list)
    for record in load_readable_records(data_dir, "addresses"):
        customer_id = record.get("after", "customer_id")
        if record.ts and record.get("op") in "cu" and customer_id is not None:
            address_upserts[customer_id].append(record)
    expected = [
        (*change.values(["id"]), *upsert.values(["id"]), *emails, change.ts, upsert.ts)
        for change in load_readable_records(data_dir, "customers")
        if change.ts and change.get("op") == "u" and change.get("before")
        if len(
            set(emails := [change.get(image, "email") for image in ("before", "after")])
        )
        == 2
        for upsert in address_upserts[change.get("after", "id")]
        if change.ts <= upsert.ts <= change.ts + DAY
    ]
    assert expected
    assert_rows_equal(user_pipeline_stream(spark, data_dir), expected)
