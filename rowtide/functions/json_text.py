"""JSON column expressions for cases where ``from_json`` alone is too lenient or lossy."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# Spark accepts single quotes and NaN by default; standard JSON does not.
STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
# Numeric literals that the parser reformats when reading them as strings: 1.50, 1e3, -0.
_LOSSY_NUMBER_PATTERN = r"-0(?![\d.eE])|-?\d++[.eE][\d.eE+-]*+"
# A Unicode noncharacter, reserved for a program's internal use.
_NUMBER_MARKER = "\ufdd0"
# Randomized so it cannot collide with a field name in a message.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` with ``schema``, returning null unless it is exactly one valid JSON object.

    For duplicate keys, the last value is used. A type mismatch nulls only the affected field. Only
    malformed input or input with a type mismatch is parsed more than once.
    """
    is_valid = _parse_strict(
        text, StructType().add("anything", StringType())
    ).isNotNull()
    lenient_result = _evaluate_once(
        F.from_json(text, schema, STANDARD_JSON),
        lambda parsed: _null_if_last_mistyped(parsed, _tag_strings(text), schema),
    )
    return F.coalesce(_parse_strict(text, schema), F.when(is_valid, lenient_result))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _tag_strings(text: Column) -> Column:
    """Prefix every string and key with "s" so values read as strings still show their JSON type."""
    return F.regexp_replace(text, f'"({_STRING_BODY}"?)', '"s$1')


def _null_if_last_mistyped(
    parsed: Column, last_value: Column, data_type: DataType
) -> Column:
    """Null out a field if the last value for its key has the wrong type.

    With duplicate keys, ``from_json`` would otherwise keep an earlier value.
    """
    is_object = last_value.rlike(r"^\s*\{")
    if isinstance(data_type, IntegralType):
        return F.when(last_value.try_cast(data_type).isNotNull(), parsed)
    if isinstance(data_type, MapType):
        return F.when(is_object, parsed)
    if not isinstance(data_type, StructType):
        return parsed

    def validate_fields(tagged: Column) -> Column:
        fields = [
            _null_if_last_mistyped(
                parsed[name], tagged[f"s{name}"], field.dataType
            ).alias(name)
            for name, field in zip(data_type.names, data_type)
        ]
        return F.struct(*fields)

    text_schema = StructType(
        [StructField(f"s{name}", StringType()) for name in data_type.names]
    )
    return F.when(
        is_object, _evaluate_once(F.from_json(last_value, text_schema), validate_fields)
    )


def _parse_strict(text: Column, schema: StructType) -> Column:
    """Parse like ``parse_object``, but return null for the whole object on any type mismatch.

    ``from_json`` stops reading at the object's closing brace, so a sentinel is appended to detect
    trailing content, which either breaks the parse or displaces the sentinel.
    """
    wrapped = F.concat(
        F.lit('{"items":['), text, F.lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )
    item_schema = StructType(list(schema)).add(_END_SENTINEL, "boolean")
    outer = StructType().add("items", ArrayType(item_schema)).add("error", StringType())
    result = F.from_json(
        wrapped, outer, {**STANDARD_JSON, "columnNameOfCorruptRecord": "error"}
    )

    def unwrap(parsed: Column) -> Column:
        items = parsed["items"]
        is_valid = (
            parsed["error"].isNull()
            & (F.size(items) == 2)
            & F.get(items, 1)[_END_SENTINEL]
        )
        return F.when(is_valid, F.get(items, 0).dropFields(_END_SENTINEL))

    return _evaluate_once(result, unwrap)


def quote_lossy_numbers(text: Column) -> Column:
    """Quote decimals, exponents and -0 in valid JSON as marked strings; return null if none."""
    skipped = rf'(?:"{_STRING_BODY}"|(?!{_LOSSY_NUMBER_PATTERN})(?:-?\d++|[^"]))*+'
    quoted = F.regexp_replace(
        text,
        rf"\G({skipped})({_LOSSY_NUMBER_PATTERN})",
        f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"',
    )
    return F.when(text.rlike(rf"[:,\[]\s*+(?:{_LOSSY_NUMBER_PATTERN})"), quoted)


def unquote_numbers(value: Column) -> Column:
    """Undo ``quote_lossy_numbers`` in a parsed string field."""
    return F.regexp_replace(
        value, rf'"?{_NUMBER_MARKER}([\d.eE+-]+){_NUMBER_MARKER}"?', "$1"
    )


def extract_type_signature(text: Column, parent: str) -> Column:
    """Return the entries of the ``parent`` object, each value truncated to its first character.

    These signatures have low cardinality across messages. Decode with ``parse_type_signature``.
    """
    schema = StructType().add(f"s{parent}", MapType(StringType(), StringType()))
    fields = parse_object(_tag_strings(text), schema)[f"s{parent}"]
    return F.map_entries(
        F.transform_values(fields, lambda _, value: F.substring(value, 1, 1))
    )


def parse_type_signature(signature: Column) -> Column:
    """Convert a type signature to an array of ``field_name`` and ``json_kind`` structs.

    For duplicate keys, the last entry is used.
    """

    def parse_entry(entry: Column) -> Column:
        first_char = entry["value"]
        kind = F.when(first_char.isNull(), "null").when(
            first_char.isin("t", "f"), "boolean"
        )
        for prefix, type_name in (("s", "string"), ("[", "array"), ("{", "object")):
            kind = kind.when(first_char == prefix, type_name)
        field_name = F.substr(entry["key"], F.lit(2))
        return F.struct(
            field_name.alias("field_name"), kind.otherwise("number").alias("json_kind")
        )

    reversed_sig = F.reverse(signature)
    deduplicated = F.filter(
        reversed_sig,
        lambda entry, i: F.array_position(reversed_sig["key"], entry["key"]) == i + 1,
    )
    return F.transform(deduplicated, parse_entry)
