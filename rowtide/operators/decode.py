"""Validate and decode framed Avro messages. Supports both batch and streaming DataFrames.

Headers are validated with Spark expressions. Only bodies with a valid header and a registered
schema reach the Arrow decoder, which validates every field but materializes only those requested.
"""

import sys
from collections.abc import Callable, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BooleanType, DataType, StringType, StructType

from rowtide.functions import avro, frames
from rowtide.sources.registry import SchemaRegistry
from rowtide.sources.topics import RECORD_COLUMNS

# Pickle the decoder by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(avro)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def validate_frame_headers(
    records: DataFrame, registry: SchemaRegistry, column: str = "msg_value"
) -> DataFrame:
    """Add ``schema_id`` and ``reason`` (the header error, if any) without decoding bodies."""
    return _with_header_validation(records, registry, F.col(column)).drop("schema_json")


def decode_frames(
    records: DataFrame,
    registry: SchemaRegistry,
    schema: StructType,
    column: str = "msg_value",
) -> DataFrame:
    """Decode frames, adding ``schema_id``, ``reason`` and the top-level fields of ``schema``.

    Each body is decoded with its writer schema and projected onto ``schema`` by field name, so
    schema versions may add, drop, reorder and retype fields. ``reason`` is null unless the frame is
    invalid; a null frame (a tombstone) is valid and has only null fields.
    """
    convert = partial(avro.project, target=to_arrow_type(schema))
    decoded = _decoded(records, registry, F.col(column), convert, schema)
    return decoded.select("*", "datum.*").drop("datum")


def frames_to_json(
    records: DataFrame, registry: SchemaRegistry, column: str = "msg_value"
) -> DataFrame:
    """Add ``schema_id``, ``reason`` and ``json_text`` (the full datum as JSON, for any schema)."""
    decoded = _decoded(records, registry, F.col(column), avro.to_json, StringType())
    return decoded.withColumnRenamed("datum", "json_text")


def filter_valid_frames(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull())


def unreadable(decoded: DataFrame) -> DataFrame:
    """Return the records to quarantine, with their position, raw bytes and error reason."""
    return decoded.where(F.col("reason").isNotNull()).select(*RECORD_COLUMNS, "reason")


def image_fields(schema_json: Column | str, image: str) -> Column:
    """List the ``name`` and ``type`` of each field in an envelope schema's ``before`` or ``after``.

    The null branch is omitted from the union type of an optional field.
    """

    @F.arrow_udf("array<struct<name: string, type: string>>")
    def describe_fields(schemas: pa.Array) -> pa.Array:
        fields = [
            _image_fields(schema_text, image) for schema_text in schemas.to_pylist()
        ]
        return pa.array(
            fields, pa.list_(pa.struct({"name": pa.string(), "type": pa.string()}))
        )

    return describe_fields(schema_json)


def _image_fields(schema_json: str | None, image: str) -> list[tuple[str, str]] | None:
    def get_non_null_branches(field: dict) -> list[dict]:
        branches = field["type"].get("branches", [field["type"]])
        return [branch for branch in branches if branch["type"] != "null"]

    for field in (_try_parse_avro_schema(schema_json) or {}).get("fields", ()):
        for field_schema in get_non_null_branches(field):
            if field["name"] == image and field_schema["type"] == "record":
                return [
                    (
                        subfield["name"],
                        "|".join(
                            branch["type"] for branch in get_non_null_branches(subfield)
                        ),
                    )
                    for subfield in field_schema["fields"]
                ]
    return None


def _try_parse_avro_schema(schema_json: str | None) -> dict | None:
    """Parse an Avro schema, returning None on failure since a registry may hold other formats."""
    try:
        return avro.parse_schema(schema_json)
    except (ValueError, KeyError, TypeError):
        return None


def _with_header_validation(
    records: DataFrame, registry: SchemaRegistry, frame: Column
) -> DataFrame:
    df = records.withColumn("schema_id", frames.schema_id(frame))
    is_unknown_schema = F.col("schema_id").isNotNull() & ~F.col("registered")
    reason = frames.get_header_error(frame).when(
        is_unknown_schema, frames.UNKNOWN_SCHEMA
    )
    df = registry.look_up(df, spread_by=F.struct(*records.columns))
    return df.withColumn("reason", reason).drop("registered")


def _decoded(
    records: DataFrame,
    registry: SchemaRegistry,
    frame: Column,
    convert: Callable[[pa.Array], pa.Array],
    datum_type: DataType,
) -> DataFrame:
    decode_batch = partial(
        _decode_batch, registry.inline, convert, to_arrow_type(datum_type)
    )

    @F.arrow_udf(StructType().add("valid", BooleanType()).add("datum", datum_type))
    def decode_avro(
        schema_ids: pa.Array, schemas: pa.Array, bodies: pa.Array
    ) -> pa.Array:
        return decode_batch(schema_ids, schemas, bodies)

    valid_schema_id = F.when(F.col("reason").isNull(), F.col("schema_id"))
    # Marked nondeterministic only to stop the optimizer from duplicating the UDF call in filters.
    result = decode_avro.asNondeterministic()(
        valid_schema_id, "schema_json", frames.body(frame)
    )
    body_error = F.when(frame.isNotNull() & ~F.col("_result.valid"), frames.BAD_BODY)
    return (
        _with_header_validation(records, registry, frame)
        .withColumn("_result", result)
        .withColumns(
            {
                "reason": F.coalesce("reason", body_error),
                "datum": F.col("_result.datum"),
            }
        )
        .drop("schema_json", "_result")
    )


def _decode_batch(
    inline: Mapping[int, str],
    convert: Callable[[pa.Array], pa.Array],
    datum_type: pa.DataType,
    schema_ids: pa.Array,
    schemas: pa.Array,
    bodies: pa.Array,
) -> pa.Array:
    """Decode a batch one writer schema at a time, then restore the original row order."""
    ids = schema_ids.fill_null(-1).to_numpy()
    chunks = [pa.nulls(0, datum_type)]
    take_indices = np.full(len(ids), -1)
    offset = 0
    for schema_id in np.unique(ids[ids >= 0]):
        row_indices = np.flatnonzero(ids == schema_id)
        schema = _try_parse_avro_schema(
            inline.get(schema_id) or schemas[row_indices[0]].as_py()
        )
        if schema is not None:
            values, valid_mask = avro.decode_datums(
                schema, bodies.take(row_indices), datum_type
            )
            chunks.append(convert(values).cast(datum_type))
            take_indices[row_indices[valid_mask]] = offset + np.flatnonzero(valid_mask)
            offset += row_indices.size
    datums = pa.concat_arrays(chunks).take(
        pa.array(take_indices, mask=take_indices < 0)
    )
    return pa.StructArray.from_arrays(
        [pa.array(take_indices >= 0), datums], ["valid", "datum"]
    )
