"""Vectorized decoding of Avro payloads in an Arrow batch.

Spark's ``from_avro`` needs an extra jar and takes one writer schema per call, whereas a topic mixes
schema versions. This module decodes all payloads that share a schema one field at a time, so the
Python overhead is per field and batch rather than per message.
"""

import base64
import json
from decimal import Decimal
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PRIMITIVES = {"null", "boolean", "int", "long", "float", "double", "bytes", "string"}
_TEXT = pa.large_string()

# A union with several branches in use is decoded as a struct whose field names have this prefix,
# which is not valid in an Avro name.
_BRANCH = "|"


def parse_schema(schema_json: str) -> dict:
    """Parse an Avro schema into nested dicts, each with a ``type`` key, resolving named types."""
    named_types: dict[str, dict] = {}

    def resolve(node, namespace: str) -> dict:
        if isinstance(node, list):
            return {
                "type": "union",
                "branches": [resolve(branch, namespace) for branch in node],
            }
        if isinstance(node, str):
            if node in _PRIMITIVES:
                return {"type": node}
            return named_types.get(f"{namespace}.{node}") or named_types[node]
        avro_type = node["type"]
        if avro_type in ("record", "enum", "fixed"):
            qualifier, _, name = node["name"].rpartition(".")
            namespace = qualifier or node.get("namespace", namespace)
            named_types[f"{namespace}.{name}" if namespace else name] = node
            for field in node.get("fields", ()):
                field["type"] = resolve(field["type"], namespace)
        elif avro_type in ("array", "map"):
            node["items"] = resolve(
                node["items" if avro_type == "array" else "values"], namespace
            )
        elif not (isinstance(avro_type, str) and avro_type in _PRIMITIVES):
            return resolve(avro_type, namespace)
        return node

    return resolve(json.loads(schema_json), "")


class _BatchDecoder:
    """Avro decoder with one cursor per message. ``rows`` selects the messages to read from.

    A message is invalid once its cursor is past its end offset. The decoder may keep reading into
    the next message, which is cheaper than a bounds check at every step, but the cursor never
    moves back in bounds.
    """

    def __init__(self, buffer: pa.Buffer, starts: np.ndarray, ends: np.ndarray):
        self.buffer = buffer
        self.data = np.frombuffer(buffer, np.uint8)
        self.position = starts.copy()
        self.end = ends

    def read(
        self, node: dict, rows: np.ndarray, wanted: pa.DataType | None = None
    ) -> pa.Array:
        """Decode the next value per row. If ``wanted`` is a struct, prune records to its fields."""
        avro_type = node["type"]
        if avro_type == "null" or not rows.size:
            return pa.nulls(rows.size)
        if avro_type == "record":
            return self._record(node["fields"], rows, wanted)
        if avro_type == "union":
            return self._union(node["branches"], rows, wanted)
        if avro_type == "string":
            return self._as_text(
                rows, self._copy(*self._advance(rows, self._longs(rows)))
            )
        if avro_type in ("int", "long"):
            values = self._longs(rows)
            if avro_type == "int":
                self._fail(rows[values != values.astype(np.int32)])
            return pa.array(values)
        if avro_type == "boolean":
            values = self._next_byte(rows)
            self._fail(rows[values > 1])
            return pa.array(values == 1)
        if avro_type == "enum":
            index = self._choice(len(node["symbols"]), rows)
            return pa.array(node["symbols"], _TEXT).take(
                pa.array(index, mask=index < 0)
            )
        if avro_type in ("float", "double"):
            width = 4 if avro_type == "float" else 8
            raw = np.stack([self._next_byte(rows) for _ in range(width)], axis=1)
            return pa.array(raw.view(f"<f{width}").ravel())
        if avro_type in ("bytes", "fixed"):
            sizes = (
                self._longs(rows)
                if avro_type == "bytes"
                else np.full(rows.size, node["size"])
            )
            chunks = self._copy(*self._advance(rows, sizes)).to_pylist()
            return pa.array([_binary_to_text(node, chunk) for chunk in chunks], _TEXT)
        return self._collection(node, rows)

    def skip(self, node: dict, rows: np.ndarray) -> None:
        """Skip the next value per row, applying the same validation as ``read``."""
        avro_type = node["type"]
        if avro_type == "null" or not rows.size:
            return
        if avro_type == "record":
            for field in node["fields"]:
                self.skip(field["type"], rows)
        elif avro_type == "union":
            index = self._choice(len(node["branches"]), rows)
            for i, branch in enumerate(node["branches"]):
                self.skip(branch, rows[index == i])
        elif avro_type == "string":
            starts, stops = self._advance(rows, self._longs(rows))
            # Only non-ASCII strings need UTF-8 validation.
            non_ascii = self._high_bytes_before[stops] > self._high_bytes_before[starts]
            if non_ascii.any():
                self._as_text(
                    rows[non_ascii], self._copy(starts[non_ascii], stops[non_ascii])
                )
        else:
            self.read(node, rows)

    @cached_property
    def _high_bytes_before(self) -> np.ndarray:
        counts = np.zeros(len(self.data) + 1, np.min_scalar_type(len(self.data)))
        counts[1:] = self.data >> 7
        return np.cumsum(counts, out=counts)

    def _record(
        self, fields: list[dict], rows: np.ndarray, wanted: pa.DataType | None
    ) -> pa.Array:
        values = {}
        for field in fields:
            name, node = field["name"], field["type"]
            if not isinstance(wanted, pa.StructType):
                values[name] = self.read(node, rows)
            elif name in wanted.names:
                values[name] = self.read(node, rows, wanted[name].type)
            else:
                self.skip(node, rows)
        return _build_struct_array(values, rows.size)

    def _fail(self, rows: np.ndarray) -> None:
        if rows.size:
            self.position[rows] = self.end[rows] + 1

    def _remaining(self, rows: np.ndarray) -> np.ndarray:
        return self.end[rows] - self.position[rows]

    def _next_byte(self, rows: np.ndarray) -> np.ndarray:
        position = self.position[rows]
        self.position[rows] = position + 1
        return self.data.take(position, mode="clip")

    def _longs(self, rows: np.ndarray) -> np.ndarray:
        """Decode zigzag-encoded varints."""
        bits = self._unsigned(rows, bits_left=64)
        return (bits >> 1).view(np.int64) ^ -(bits & 1).view(np.int64)

    def _unsigned(self, rows: np.ndarray, bits_left: int) -> np.ndarray:
        """Decode unsigned little-endian varints: a continuation bit and 7 data bits per byte."""
        byte = self._next_byte(rows)
        bits = (byte & 0x7F).astype(np.uint64)
        if bits_left < 7:
            self._fail(rows[byte >> bits_left > 0])
        elif (continued := np.flatnonzero(byte > 0x7F)).size:
            bits[continued] |= self._unsigned(rows[continued], bits_left - 7) << 7
        return bits

    def _choice(self, options: int, rows: np.ndarray) -> np.ndarray:
        """Read an enum or union index in ``[0, options)``, returning -1 for invalid messages."""
        index = self._longs(rows)
        invalid = np.flatnonzero(
            (index.view(np.uint64) >= options) | (self._remaining(rows) < 0)
        )
        self._fail(rows[invalid])
        index[invalid] = -1
        return index

    def _advance(
        self, rows: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance the cursors by ``sizes`` bytes and return the start and stop offsets."""
        starts, ends = self.position[rows], self.end[rows]
        stops = self.position[rows] = starts + sizes
        invalid = np.flatnonzero((sizes < 0) | (sizes > ends - starts))
        self._fail(rows[invalid])
        starts[invalid] = stops[invalid] = ends[invalid]
        return starts, stops

    def _copy(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        # View the buffer as alternating slices and gaps, then copy every other element.
        offsets = pa.py_buffer(np.column_stack([starts, stops]).ravel())
        count = 2 * starts.size - 1
        view = pa.Array.from_buffers(
            pa.large_binary(), count, [None, offsets, self.buffer]
        )
        return view.take(np.arange(0, count, 2))

    def _as_text(self, rows: np.ndarray, raw: pa.Array) -> pa.Array:
        try:
            return raw.cast(_TEXT)
        except pa.ArrowInvalid:
            invalid = ~pc.string_is_ascii(raw.view(_TEXT)).to_numpy(
                zero_copy_only=False
            )
            non_ascii = raw.filter(invalid).to_pylist()
            invalid[invalid] = [
                text.decode(errors="ignore").encode() != text for text in non_ascii
            ]
            self._fail(rows[invalid])
            return pc.if_else(invalid, b"", raw).cast(_TEXT)

    def _union(
        self, branches: list, rows: np.ndarray, wanted: pa.DataType | None
    ) -> pa.Array:
        index = self._choice(len(branches), rows)
        decoded = {}
        for i, branch in enumerate(branches):
            selected = index == i
            if branch["type"] != "null" and selected.any():
                positions = pa.array(np.cumsum(selected) - 1, mask=~selected)
                decoded[f"{_BRANCH}{i}"] = self.read(
                    branch, rows[selected], wanted
                ).take(positions)
        if len(decoded) > 1:
            return _build_struct_array(decoded, rows.size)
        return next(iter(decoded.values()), pa.nulls(rows.size))

    def _collection(self, node: dict, rows: np.ndarray) -> pa.Array:
        """Decode arrays or maps in two passes: find item offsets, then read items as one column."""
        parts = (
            [{"type": "string"}, node["items"]]
            if node["type"] == "map"
            else [node["items"]]
        )
        parent_chunks, starts = [], []
        active = rows
        items_left = np.zeros(rows.size, np.int64)
        while active.size:
            items_left[items_left == 0] = self._longs(active[items_left == 0])
            self._longs(
                active[items_left < 0]
            )  # A negative count is followed by a size in bytes.
            items_left = np.abs(items_left)
            self._fail(
                active[(items_left < 0) | (items_left > self._remaining(active))]
            )
            has_more = (items_left > 0) & (self._remaining(active) >= 0)
            active = active[has_more]
            items_left = items_left[has_more] - 1
            parent_chunks.append(active)
            starts.append(self.position[active])
            for part in parts:
                self.skip(part, active)
        parents = np.sort(np.concatenate(parent_chunks))
        decoder = _BatchDecoder(
            self.buffer, np.sort(np.concatenate(starts)), self.end[parents]
        )
        columns = [decoder.read(part, np.arange(parents.size)) for part in parts]
        offsets = pa.array(
            np.append(np.searchsorted(parents, rows), parents.size), pa.int32()
        )
        if node["type"] == "map":
            return pa.MapArray.from_arrays(offsets, columns[0].cast(_TEXT), columns[1])
        return pa.ListArray.from_arrays(offsets, columns[0])


def _build_struct_array(fields: dict[str, pa.Array], size: int) -> pa.Array:
    if not fields:
        return pa.array([{}] * size, pa.struct([]))
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _binary_to_text(node: dict, chunk: bytes) -> str:
    if node.get("logicalType") == "decimal":
        sign, digits, _ = Decimal(int.from_bytes(chunk, signed=True)).as_tuple()
        return format(Decimal((sign, digits, -node.get("scale", 0))), "f")
    return base64.b64encode(chunk).decode()


def _get_struct_fields(values: pa.Array) -> dict[str, pa.Array]:
    if not pa.types.is_struct(values.type):
        return {}
    return dict(zip(values.type.names, values.flatten()))


def _is_union(fields: dict[str, pa.Array]) -> bool:
    return any(name.startswith(_BRANCH) for name in fields)


def _concat(*parts: pa.Array | str) -> pa.Array:
    strings = [
        pa.scalar(part, _TEXT) if isinstance(part, str) else part
        for part in (*parts, "")
    ]
    return pc.binary_join_element_wise(*strings)


def decode_datums(
    schema: dict, payloads: pa.Array, wanted: pa.DataType | None = None
) -> tuple[pa.Array, np.ndarray]:
    """Decode non-empty payloads that share a schema, returning the values and a validity mask."""
    payloads = payloads.cast(pa.large_binary())
    _, offset_buffer, data = payloads.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[payloads.offset :][
        : len(payloads) + 1
    ]
    decoder = _BatchDecoder(data, offsets[:-1], offsets[1:])
    return (
        decoder.read(schema, np.arange(len(payloads)), wanted),
        decoder.position <= decoder.end,
    )


def project(values: pa.Array, target: pa.DataType) -> pa.Array:
    """Project decoded values onto a type of structs, strings and longs, matching fields by name.

    Any value can be converted to a string. Missing fields and other type mismatches become null.
    """
    fields = _get_struct_fields(values)
    if _is_union(fields):
        return pc.coalesce(*[project(branch, target) for branch in fields.values()])
    if pa.types.is_struct(target) and pa.types.is_struct(values.type):
        nulls = pa.nulls(len(values))
        columns = [
            project(fields.get(field.name, nulls), field.type) for field in target
        ]
        return pa.StructArray.from_arrays(
            columns, fields=list(target), mask=values.is_null()
        )
    if pa.types.is_string(target):
        needs_json = pa.types.is_nested(values.type) or pa.types.is_floating(
            values.type
        )
        return (to_json(values) if needs_json else values).cast(target)
    if pa.types.is_int64(target) and pa.types.is_int64(values.type):
        return values
    return pa.nulls(len(values), target)


def to_json(values: pa.Array) -> pa.Array:
    """Serialize decoded values to JSON, exactly matching the default ``json.dumps`` output."""
    fields = _get_struct_fields(values)
    if _is_union(fields):
        branch_masks = pc.make_struct(
            *[branch.is_valid() for branch in fields.values()]
        )
        text = pc.case_when(
            branch_masks, *[to_json(branch) for branch in fields.values()]
        )
    elif pa.types.is_struct(values.type):
        parts = []
        for name, column in fields.items():
            parts += [f"{', ' if parts else ''}{json.dumps(name)}: ", to_json(column)]
        text = pc.if_else(values.is_valid(), _concat("{", *parts, "}"), None)
    elif pa.types.is_nested(values.type):
        if pa.types.is_map(values.type):
            brackets = "{}"
            items = _concat(to_json(values.keys), ": ", to_json(values.items))
        else:
            brackets, items = "[]", to_json(values.values)
        lists = pa.ListArray.from_arrays(values.offsets, items, mask=values.is_null())
        text = _concat(
            brackets[0], pc.binary_join(lists, pa.scalar(", ", _TEXT)), brackets[1]
        )
    elif values.type == _TEXT:
        to_escape = pc.match_substring_regex(values, r'[^ -~]|["\\]').fill_null(False)
        escaped = [json.dumps(value) for value in values.filter(to_escape).to_pylist()]
        text = pc.replace_with_mask(
            _concat('"', values, '"'), to_escape, pa.array(escaped, _TEXT)
        )
    elif pa.types.is_floating(values.type):
        text = pa.array([json.dumps(value) for value in values.to_pylist()], _TEXT)
    else:
        text = values.cast(_TEXT)
    return text.fill_null("null")
