"""Test the vectorized Avro decoder against a reference codec. These tests do not use Spark."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.functions import avro
from tests.avro_codec import decode, encode
from tests.odd_tables import REGISTRY, record_schema

ENVELOPE_SCHEMA = REGISTRY[2**32 - 1]
POINT_SCHEMA = record_schema("Point", x="int", label=["string", "null"])
ALL_TYPES_SCHEMA = record_schema(
    "Everything",
    flag="boolean",
    big="long",
    ratio="double",
    suit={"type": "enum", "name": "Suit", "symbols": ["RED", "BLACK"]},
    mixed=["null", "long", "string", POINT_SCHEMA],
    points={"type": "array", "items": "Point"},
    tags={"type": "map", "values": {"type": "array", "items": "long"}},
)

LONGS = st.integers(-(2**63), 2**63 - 1)
POINT_RECORDS = st.builds(
    dict, x=st.integers(-(2**31), 2**31 - 1), label=st.none() | st.text()
)
ALL_TYPES_RECORDS = st.builds(
    dict,
    flag=st.booleans(),
    big=LONGS,
    ratio=st.floats(allow_nan=False),
    suit=st.sampled_from(["RED", "BLACK"]),
    mixed=st.none() | LONGS | st.text() | POINT_RECORDS,
    points=st.lists(POINT_RECORDS, max_size=4),
    tags=st.dictionaries(st.text(), st.lists(LONGS, max_size=3), max_size=3),
)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def read(schema, bodies, wanted=None):
    parsed_schema = avro.parse_schema(json.dumps(schema))
    return avro.decode_datums(parsed_schema, pa.array(bodies, pa.binary()), wanted)


def decode_valid_bodies_to_json(schema, bodies):
    """Decode bodies to JSON (None if invalid); assert an empty projection agrees on validity."""
    values, valid = read(schema, bodies)
    assert read(schema, bodies, wanted=pa.struct([]))[1].tolist() == valid.tolist()
    return [
        text if ok else None
        for text, ok in zip(avro.to_json(values).to_pylist(), valid)
    ]


@deterministic_settings
@given(st.lists(ALL_TYPES_RECORDS, min_size=1, max_size=6))
def test_all_types_round_trip(values):
    bodies = [encode(ALL_TYPES_SCHEMA, value) for value in values]
    assert decode_valid_bodies_to_json(ALL_TYPES_SCHEMA, bodies) == [
        json.dumps(value) for value in values
    ]


@deterministic_settings
@given(ALL_TYPES_RECORDS)
def test_rejects_truncated_body_and_accepts_trailing_bytes(value):
    body = encode(ALL_TYPES_SCHEMA, value)
    truncated = [body[:size] for size in range(1, len(body))]
    _, valid = read(ALL_TYPES_SCHEMA, [*truncated, body + b"\xff"])
    assert valid.tolist() == [False] * len(truncated) + [True]


@deterministic_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 999), st.integers(0, 255)), min_size=1, max_size=40
    )
)
def test_matches_reference_decoder_on_corrupt_bodies(corruptions):
    # Corrupt a single byte in each copy of a synthetic message.
    image = {"email": "\xe9@x.test", "points": 2**30, "opted_in": True, "id": -(2**63)}
    body = encode(
        ENVELOPE_SCHEMA,
        {"before": image, "after": image, "source": {}, "op": "u", "ts_ms": 5},
    )
    bodies, expected = [], []
    for position, byte in corruptions:
        offset = position % len(body)
        bodies.append(body[:offset] + bytes([byte]) + body[offset + 1 :])
        try:
            expected.append(json.dumps(decode(ENVELOPE_SCHEMA, bodies[-1])))
        except ValueError:
            expected.append(None)
    assert decode_valid_bodies_to_json(ENVELOPE_SCHEMA, bodies) == expected


@deterministic_settings
@given(
    st.lists(
        st.tuples(ALL_TYPES_RECORDS, st.integers(0, 999), st.binary(max_size=12)),
        min_size=2,
    )
)
def test_corrupt_body_does_not_affect_other_rows_in_batch(cases):
    bodies = []
    for value, position, garbage in cases:
        body = encode(ALL_TYPES_SCHEMA, value)
        bodies.append(
            body[: position % len(body)] + garbage + body[position % len(body) :]
        )
    assert decode_valid_bodies_to_json(ALL_TYPES_SCHEMA, bodies) == [
        decode_valid_bodies_to_json(ALL_TYPES_SCHEMA, [body])[0] for body in bodies
    ]


def test_decodes_recursive_schema():
    schema = record_schema("Link", n="long", rest=["null", "Link"])
    values = [
        {"n": 1, "rest": {"n": 2, "rest": {"n": 3, "rest": None}}},
        {"n": 4, "rest": None},
    ]
    assert decode_valid_bodies_to_json(schema, [encode(schema, v) for v in values]) == [
        json.dumps(v) for v in values
    ]


def test_decodes_only_requested_fields():
    image = {"email": "a@x.test", "id": 7}
    body = encode(
        ENVELOPE_SCHEMA,
        {"before": image, "after": image, "source": {}, "op": "u", "ts_ms": 5},
    )
    projection = pa.struct({"op": pa.string(), "after": pa.struct({"id": pa.string()})})
    assert read(ENVELOPE_SCHEMA, [body], projection)[0].to_pylist() == [
        {"after": {"id": 7}, "op": "u"}
    ]


def test_projection_matches_fields_by_name_and_casts_to_string():
    schema = record_schema(
        "Row", b="boolean", n=["null", "long"], point=POINT_SCHEMA, dropped="string"
    )
    row = {"b": True, "n": -7, "point": {"x": 1}, "dropped": "x"}
    str_type = pa.string()
    target_type = pa.struct(
        {"point": str_type, "absent": str_type, "n": str_type, "b": str_type}
    )
    projected = avro.project(read(schema, [encode(schema, row)])[0], target_type)
    point_json = '{"x": 1, "label": null}'
    assert projected.to_pylist() == [
        {"point": point_json, "absent": None, "n": "-7", "b": "true"}
    ]


@pytest.mark.parametrize(
    "schema, value, text",
    [
        (
            {"type": "bytes", "logicalType": "decimal", "scale": 2},
            b"\xcf\xc7",
            '"-123.45"',
        ),
        ({"type": "fixed", "name": "Pair", "size": 2}, b"\x00\xff", '"AP8="'),
        ({"type": "int", "logicalType": "date"}, 19723, "19723"),
        ("float", 0.25, "0.25"),
    ],
)
def test_binary_and_logical_types(schema, value, text):
    assert decode_valid_bodies_to_json(schema, [encode(schema, value)]) == [text]
