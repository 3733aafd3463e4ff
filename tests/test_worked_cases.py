"""Test plans on small synthetic datasets against hand-calculated results."""

import pytest
from pyspark.sql import functions as F

from rowtide.functions.times import DAY, HOUR, MINUTE, epoch_ms, utc
from rowtide.plans.index import discover_plans
from tests.compare import assert_rows_equal, collect_rows
from tests.feeds import NOON
from tests.odd_tables import MICROSECOND, write_empty_tables, write_table


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes input tables and runs a plan. Tables persist between calls."""
    write_empty_tables(tmp_path)

    def run_plan(name, options=None, **tables):
        for table, rows in tables.items():
            write_table(tmp_path, table, rows)
        return discover_plans()[name](spark, str(tmp_path), **options or {})

    return run_plan


def build_customer_changelog(*changes):
    """Build changelog rows from (key, op, day, email) tuples, with days in January 2024."""
    return [
        (seq, key, op, epoch_ms(utc(2024, 1, day)), None, {"email": email}, None, NOON)
        for seq, (key, op, day, email) in enumerate(changes)
    ]


def impression(impression_id, ads_id, viewer_id, ts, arrived_at=NOON):
    return impression_id, ads_id, viewer_id, None, None, None, ts, arrived_at


def apply_net_changes(changes_df, target_df):
    """Apply net changes and return emails by key, asserting each op is valid for the target."""
    emails = dict(collect_rows(target_df["row_key", "email"]))
    for key, net_op, email in collect_rows(changes_df["row_key", "net_op", "email"]):
        assert (key in emails) == (net_op != "insert")
        emails[key] = email
        if net_op == "delete":
            del emails[key]
    return emails


def test_rollback_restores_point_in_time_state(run):
    changelog = build_customer_changelog(
        *[
            (key, "c", 1, "old")
            for key in ("kept", "overwritten", "deleted", "restored")
        ],
        ("at the moment", "c", 22, "old"),
        ("overwritten", "u", 23, "new"),
        ("deleted", "d", 23, None),
        ("created", "c", 23, "new"),
        ("restored", "u", 23, "new"),
        ("restored", "u", 24, "old"),
    )
    rollback_df = run("customers_rollback", customer_changes=changelog)
    expected = dict.fromkeys(
        ["kept", "overwritten", "deleted", "restored", "at the moment"], "old"
    )
    assert apply_net_changes(rollback_df, run("customers_current_state")) == expected
    assert rollback_df.count() == 3


def test_repairs_reconcile_with_dump_and_preserve_later_changes(run):
    changelog = build_customer_changelog(
        *[(key, "c", 1, "logged") for key in ("right", "wrong", "extra", "healed")],
        ("healed", "u", 15, "later"),
        ("removed", "d", 16, None),
    )
    dump_emails = dict.fromkeys(["wrong", "missing", "healed", "removed"], "dumped") | {
        "right": "logged"
    }
    dump_rows = [(key, None, None, email) for key, email in dump_emails.items()]
    repairs_df = run(
        "dump_repair_changes", customer_changes=changelog, customer_dump=dump_rows
    )
    expected = {
        "right": "logged",
        "wrong": "dumped",
        "missing": "dumped",
        "healed": "later",
    }
    assert apply_net_changes(repairs_df, run("customers_current_state")) == expected


def test_history_preserves_timestamp_given_in_microseconds(run):
    now_ms = epoch_ms(NOON)
    rows = [
        (n, "1", "u", now_ms * 1000**n, None, {"email": str(n)}, None, NOON)
        for n in range(2)
    ]
    df = run("customer_history", customer_changes=rows)
    periods_df = df.select(
        F.unix_millis("valid_from"), F.unix_millis("valid_to"), "is_current"
    )
    assert_rows_equal(
        periods_df, [(now_ms, now_ms * 1000, False), (now_ms * 1000, None, True)]
    )


def test_keys_across_partitions(run):
    partitions_by_key = {
        b"\x01": [0, 0],
        b"\x02": [0, 0, 1],
        b"\x03": [0, 1, 0],
        None: [0, 1],
    }
    events = [
        (key, *pair)
        for key, ids in partitions_by_key.items()
        for pair in enumerate(ids)
    ]
    records = [
        ("t", partition, offset, NOON + seq * MINUTE, key, None)
        for offset, (key, seq, partition) in enumerate(events)
    ]
    result_df = run("keys_across_partitions", topic_records=records)
    assert_rows_equal(result_df, [("t", "02", 2, 3, False), ("t", "03", 2, 3, True)])


def test_lateness_bound_losses(run):
    rows = [
        impression(i, 1, 1, NOON - minutes_late * MINUTE, NOON + i * MINUTE)
        for i, minutes_late in enumerate([0, 10, 11, 90])
    ]
    losses_df = run(
        "lateness_bound_losses", {"minutes": [10, 60, 90]}, ad_impressions=rows + rows
    )
    expected = [(10, 4, 2, 0.5), (60, 4, 1, 0.25), (90, 4, 0, 0.0)]
    assert_rows_equal(losses_df, [("impressions", *row) for row in expected])


def test_ctr_by_exposure(run):
    impressions = [impression(day, 1, 5, NOON + day * DAY) for day in range(4)]
    impressions += [impression(8, 1, 6, NOON), impression(9, 1, None, NOON)]
    clicks = [(1, 1, 5, NOON + 2 * DAY + HOUR, NOON), (2, 1, 6, NOON, NOON)]
    ctr_df = run("ctr_by_exposure", ad_impressions=impressions, ad_clicks=clicks)
    assert_rows_equal(ctr_df, [(1, 1, 2, 1, 0.5), (2, 3, 2, 1, 0.5), (4, 7, 1, 0, 0.0)])


def test_billable_clicks_daily(run):
    first = NOON + MINUTE
    repeat = NOON + 2 * MINUTE
    after_gap = NOON + 3 * MINUTE + MICROSECOND
    click_times = [
        (5, NOON - HOUR),
        (5, first),
        (5, repeat),
        (5, after_gap),
        (6, repeat),
    ]
    clicks = [
        (i, 1, viewer_id, ts, NOON) for i, (viewer_id, ts) in enumerate(click_times)
    ]
    daily_df = run(
        "billable_clicks_daily",
        ad_impressions=[impression(1, 1, 9, NOON)],
        ad_clicks=clicks,
    )
    assert_rows_equal(daily_df, [(NOON.date(), 1, 5, 1, 1, 3)])


def test_json_message_faults(run):
    fault_by_body = {
        '{"op": "d", "ts_ms": 1, "before": {"id": 7}}': None,
        None: None,
        '{"op": "c", "ts_ms": 1': "malformed",
        '{"op":"c"},{"rowtide_end":true}]}': "malformed",
        '{"op": "t", "ts_ms": 1}': "unknown_op",
        '{"op": "c", "ts_ms": "1", "after": {"id": 7}}': "missing_time",
        '{"op": "d", "ts_ms": 1, "after": {"id": 7}}': "missing_key",
    }
    messages = [(i, "customers", body, NOON) for i, body in enumerate(fault_by_body)]
    faults_df = run("json_message_faults", json_messages=messages)["body", "fault"]
    assert_rows_equal(faults_df, [case for case in fault_by_body.items() if case[1]])
