"""Regression tests for scans and shuffle counts in the physical plans."""

import re

import pytest

from rowtide.plans.index import discover_plans
from rowtide.session import session_settings


@pytest.fixture
def explain(spark, data_root, capsys):
    """Return a function that gets a physical plan by name, with auto-broadcast joins disabled."""

    def get_physical_plan(name: str) -> str:
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            discover_plans()[name](spark, str(data_root / "sf0.001")).explain(
                "formatted"
            )
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("frame_status", 0),
        ("avro_to_json", 0),
        ("addresses_keyed_changes", 0),
        ("json_envelope_flatten", 0),
        ("customers_current_state", 1),
        ("addresses_as_of", 1),
        ("address_owner_as_of", 1),
        ("last_touch_attribution", 1),
        ("tombstone_keys", 1),
        ("hot_keys_estimate", 2),
        ("change_sequence_faults", 2),
        ("click_through_rate", 3),
    ],
)
def test_shuffle_count(explain, name, shuffles):
    plan = explain(name)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


def test_payloads_are_decoded_once_with_topic_filter_pushdown(explain):
    plan = explain("addresses_keyed_changes")
    assert len(re.findall(r"^\(\d+\) ArrowEvalPython", plan, re.MULTILINE)) == 1
    assert "EqualTo(topic,dbserver1.inventory.addresses)" in plan
    assert "msg_key" not in plan


@pytest.mark.parametrize(
    "name", ["json_envelope_flatten", "json_field_drift", "json_message_faults"]
)
def test_optimizer_does_not_duplicate_json_parsing(explain, name):
    initial_parses, validation_parses = 1, 1
    assert (
        explain(name).count('concat({"items":[') == initial_parses + validation_parses
    )


def test_unused_row_images_and_fields_are_pruned(explain):
    (read_schema,) = re.findall("ReadSchema: .*", explain("customers_current_state"))
    assert "before" not in read_schema
    assert (
        "after:struct<first_name:string,last_name:string,email:string>" in read_schema
    )


def test_tombstone_keys_does_not_shuffle_or_sort_payloads(explain):
    nodes = re.findall(
        r"^\(\d+\) (?:Exchange|Sort)\n.*", explain("tombstone_keys"), re.MULTILINE
    )
    assert nodes and not any("msg_value" in node for node in nodes)
