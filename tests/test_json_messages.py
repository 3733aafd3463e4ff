"""Tests for JSON parsing. The messages are synthetic, and many are intentionally malformed."""

from pyspark.sql.types import StructType

from rowtide.catalog import CUSTOMERS
from rowtide.operators.json_messages import (
    detect_schema_drift,
    schema_from_description,
    parse_and_flatten,
)
from rowtide.session import create_local_dataframe
from rowtide.sources.tables import SCHEMAS
from tests.compare import assert_rows_equal
from tests.feeds import NOON


def assert_parsed(spark, schema_ddl, expected):
    schema = schema_from_description(StructType.fromDDL(schema_ddl).json())
    messages_df = create_local_dataframe(
        spark, [row[:1] for row in expected], "body string"
    )
    assert_rows_equal(parse_and_flatten(messages_df, schema, keep=["body"]), expected)


def test_string_fields_accept_any_value_and_preserve_literals(spark):
    literals = ["1001", "-0", "1.50", "1e3", "123456789012345678901234567890", "true"]
    expected = [(f'{{"a": {literal}}}', literal) for literal in literals] + [
        (r'{"a": "\u00e9 \"q\": 1.50"}', '\xe9 "q": 1.50'),
        ('{"a": { "b" : [1.0, null, "x y"] }}', '{"b":[1.0,null,"x y"]}'),
        ('{"a": null}', None),
        ('{"A": "other case"}', None),
        ('{"a": "first", "a": "last"}', "last"),
    ]
    assert_parsed(spark, "a string", expected)


def test_type_mismatch_nulls_only_affected_field(spark):
    invalid_values = ['"7"', "7.0", "true", "[7]", '{"n": 7}', str(2**63)]
    expected = [
        (
            f'{{"n": {value}, "after": {{"id": {value}, "zip": 5}}, "op": "c"}}',
            None,
            None,
            "5",
            "c",
        )
        for value in invalid_values
    ]
    for padding in ("", "\n "):
        expected.append(
            (padding + '{"n": -7, "after": [1], "op": "c"}', -7, None, None, "c")
        )
    assert_parsed(
        spark, "n bigint, after struct<id: bigint, zip: string>, op string", expected
    )


def test_duplicate_keys_use_last_value_even_on_type_mismatch(spark):
    expected = [
        ('{"n": 7, "n": "7", "after": {"id": "1", "id": 2}}', None, 2),
        ('{"n": "7", "n": 8, "after": {"id": 1, "id": 1.5}}', 8, None),
        ('{"n": 9, "after": {"id": 1}, "after": "{}"}', 9, None),
    ]
    assert_parsed(spark, "n bigint, after struct<id: bigint>", expected)


def test_malformed_or_non_object_json_returns_nulls(spark):
    valid = '{"a": "x"}'
    invalid = [
        None,
        "",
        "null",
        '"a"',
        f"[{valid}]",
        valid[:-1],
        valid + "}",
        valid + valid,
    ]
    invalid += [f"{valid},{valid}", "{'a': 'x'}", '{"a": "x",}', '{"a": "x", "b": NaN}']
    expected = [(body, None) for body in invalid] + [(f" \n{valid}\t", "x")]
    assert_parsed(spark, "a string", expected)


def test_schema_drift_distinguishes_types_and_deduplicates_messages(spark):
    body = '{"after": {"id": "7", "id": 7, "email": "true", "ID": [], "o": {"x": 1}, "n": null}}'
    messages_df = create_local_dataframe(
        spark, [(1, "customers", body, NOON)] * 2, SCHEMAS["json_messages"]
    )
    assert_rows_equal(
        detect_schema_drift(messages_df, [CUSTOMERS]).drop(
            "table_name", "first_seen", "last_seen"
        ),
        [
            ("id", "number", True, 1),
            ("email", "string", True, 1),
            ("ID", "array", False, 1),
            ("o", "object", False, 1),
            ("n", "null", False, 1),
        ],
    )
