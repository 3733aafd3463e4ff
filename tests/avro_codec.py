"""A pure-Python, value-at-a-time Avro codec used as a reference for the columnar decoder."""

import io
import json
import struct


def encode_long(number: int) -> bytes:
    zigzag = (number << 1) ^ (number >> 63)
    encoded = bytearray()
    while zigzag > 0x7F:
        encoded.append(zigzag & 0x7F | 0x80)
        zigzag >>= 7
    return bytes([*encoded, zigzag])


def _collect_named_types(schema, named_types: dict) -> dict:
    if isinstance(schema, list):
        for branch in schema:
            _collect_named_types(branch, named_types)
    elif isinstance(schema, dict):
        if schema["type"] in ("record", "enum", "fixed"):
            named_types[schema["name"].rpartition(".")[2]] = schema
        field_types = [field["type"] for field in schema.get("fields", ())]
        _collect_named_types(
            [*field_types, schema.get("items"), schema.get("values")], named_types
        )
    return named_types


def _resolve_type(schema, named_types: dict) -> tuple[str, dict]:
    if isinstance(schema, str):
        schema = named_types.get(schema.rpartition(".")[2], {"type": schema})
    return schema["type"], schema


_PYTHON_TYPES = {
    type(None): ("null",),
    bool: ("boolean",),
    int: ("int", "long"),
    float: ("float", "double"),
    str: ("string", "enum"),
    bytes: ("bytes", "fixed"),
    list: ("array",),
    dict: ("record", "map"),
}


def encode(schema, value, named_types: dict | None = None) -> bytes:
    named_types = named_types or _collect_named_types(schema, {})
    if isinstance(schema, list):
        matches = [
            _resolve_type(branch, named_types)[0] in _PYTHON_TYPES[type(value)]
            for branch in schema
        ]
        return encode_long(matches.index(True)) + encode(
            schema[matches.index(True)], value, named_types
        )
    avro_type, schema = _resolve_type(schema, named_types)
    match avro_type:
        case "null":
            return b""
        case "boolean":
            return bytes([value])
        case "int" | "long":
            return encode_long(value)
        case "float" | "double":
            return struct.pack(f"<{avro_type[0]}", value)
        case "string":
            return encode("bytes", value.encode())
        case "bytes":
            return encode_long(len(value)) + value
        case "fixed":
            return value
        case "enum":
            return encode_long(schema["symbols"].index(value))
        case "record":
            fields = schema["fields"]
            return b"".join(
                encode(f["type"], value.get(f["name"]), named_types) for f in fields
            )
        case "array":
            items = [encode(schema["items"], item, named_types) for item in value]
        case _:
            value_schema = schema["values"]
            items = [
                encode("string", k) + encode(value_schema, v, named_types)
                for k, v in value.items()
            ]
    # Exercise both block encodings: with a byte size for the first item, without for the rest.
    sized_block = b"".join(
        encode_long(-1) + encode("bytes", item) for item in items[:1]
    )
    unsized_block = (
        encode_long(len(items) - 1) + b"".join(items[1:]) if items[1:] else b""
    )
    return sized_block + unsized_block + b"\x00"


def encode_frame(schema_id: int, schema, value) -> bytes:
    return b"\x00" + schema_id.to_bytes(4) + encode(schema, value)


def _read_bytes(buffer: io.BytesIO, size: int) -> bytes:
    chunk = buffer.read(max(size, 0))
    if len(chunk) != size:
        raise ValueError("cut off")
    return chunk


def _read_long(buffer: io.BytesIO) -> int:
    zigzag = 0
    for shift in range(0, 70, 7):
        (byte,) = _read_bytes(buffer, 1)
        zigzag |= (byte & 0x7F) << shift
        if byte < 0x80 and zigzag < 2**64:
            return (zigzag >> 1) ^ -(zigzag & 1)
        if byte < 0x80:
            break
    raise ValueError("number too long")


def _within(number: int, valid_range: range) -> int:
    if number not in valid_range:
        raise ValueError("out of range")
    return number


def _read_datum(schema, buffer: io.BytesIO, named_types: dict):
    if isinstance(schema, list):
        return _read_datum(
            schema[_within(_read_long(buffer), range(len(schema)))], buffer, named_types
        )
    avro_type, schema = _resolve_type(schema, named_types)
    match avro_type:
        case "null":
            return None
        case "boolean":
            return bool(_within(_read_bytes(buffer, 1)[0], range(2)))
        case "int":
            return _within(_read_long(buffer), range(-(2**31), 2**31))
        case "long":
            return _read_long(buffer)
        case "string":
            return _read_bytes(buffer, _read_long(buffer)).decode()
    return {
        field["name"]: _read_datum(field["type"], buffer, named_types)
        for field in schema["fields"]
    }


def decode(schema, body: bytes):
    """Decode records, unions, strings, integers and booleans; raise ValueError if malformed."""
    return _read_datum(schema, io.BytesIO(body), _collect_named_types(schema, {}))


def read_frame(
    frame: bytes | None, registry: dict[int, str]
) -> tuple[str | None, object]:
    """Decode a frame, returning ``(None, datum)`` on success or ``(reason, None)`` on failure."""
    if frame is None:
        return None, None
    if len(frame) <= 5:
        return "too_small", None
    if frame[0] != 0:
        return "bad_magic", None
    schema_json = registry.get(int.from_bytes(frame[1:5]))
    if schema_json is None:
        return "unknown_schema", None
    try:
        return None, decode(json.loads(schema_json), frame[5:])
    except ValueError:
        return "bad_body", None
