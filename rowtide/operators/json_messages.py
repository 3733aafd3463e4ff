"""Parse JSON messages. Malformed input produces nulls instead of raising an error."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from rowtide.catalog import CapturedTable, envelope_schema
from rowtide.functions import json_text
from rowtide.operators.envelopes import CHANGE_OPS, keyed_field


def schema_from_description(schema_json: str | Mapping) -> StructType:
    """Build a schema from its Spark JSON representation, given as a string or a parsed mapping."""
    schema_dict = (
        json.loads(schema_json) if isinstance(schema_json, str) else schema_json
    )
    return StructType.fromJson(schema_dict)


def parse_json(
    messages: DataFrame, schema: StructType, column: str = "body"
) -> DataFrame:
    """Parse a string or UTF-8 binary column with ``schema`` and add the struct as ``parsed``.

    There is no schema inference. Field names are case-sensitive, undeclared fields are dropped, and
    a type mismatch nulls only the affected field. String fields accept any value as text, with
    number literals preserved exactly. Anything other than one complete JSON object parses to null.
    """
    text = F.col(column).cast("string")
    plain = F.col("_plain")
    quoted = F.col("_quoted")
    quoted_text = F.when(plain.isNotNull(), json_text.quote_lossy_numbers(text))
    return (
        messages.withColumn("_plain", json_text.parse_object(text, schema))
        .withColumn(
            "_quoted", F.from_json(quoted_text, schema, json_text.STANDARD_JSON)
        )
        .withColumn(
            "parsed",
            F.when(quoted.isNull(), plain).otherwise(
                _restore_number_literals(plain, quoted, schema)
            ),
        )
        .drop("_plain", "_quoted")
    )


def _restore_number_literals(
    plain: Column, quoted: Column, data_type: DataType
) -> Column:
    """Take string fields from ``quoted`` to keep number literals, and the rest from ``plain``."""
    if isinstance(data_type, StringType):
        return json_text.unquote_numbers(quoted)
    if not isinstance(data_type, StructType):
        return plain
    fields = [
        _restore_number_literals(
            plain[field.name], quoted[field.name], field.dataType
        ).alias(field.name)
        for field in data_type
    ]
    return F.when(plain.isNotNull(), F.struct(*fields))


def parse_and_flatten(
    messages: DataFrame,
    schema: StructType,
    column: str = "body",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse messages and return the ``keep`` columns plus the flattened fields.

    Fields of ``after`` keep their own names; fields of any other struct are named
    ``<struct>_<field>``.
    """
    return parse_json(messages, schema, column).select(
        *keep, *_get_leaf_columns(F.col("parsed"), schema)
    )


def _get_leaf_columns(
    parent: Column, schema: StructType, prefix: str = ""
) -> list[Column]:
    columns = []
    for field in schema:
        name = prefix + field.name
        if isinstance(field.dataType, StructType):
            nested_prefix = "" if name == "after" else f"{name}_"
            columns += _get_leaf_columns(
                parent[field.name], field.dataType, nested_prefix
            )
        else:
            columns.append(parent[field.name].alias(name))
    return columns


def find_invalid_messages(messages: DataFrame, key_field: str = "id") -> DataFrame:
    """Return distinct messages that cannot be replayed, with the first failed check as ``fault``.

    Flattening turns these into nulls, making them look like tombstones, which are valid.
    """
    body = F.col("body")
    envelope = json_text.parse_object(
        body, envelope_schema([key_field], before=[key_field])
    )
    error_reason = (
        F.when(F.col("envelope").isNull(), "malformed")
        .when(F.col("op").isNull() | ~F.col("op").isin(*CHANGE_OPS), "unknown_op")
        .when(F.col("ts_ms").isNull(), "missing_time")
        .when(keyed_field(key_field).isNull(), "missing_key")
    )
    return (
        messages.filter(body.isNotNull())
        # The generator blocks predicate pushdown, which would reparse the JSON for each reference.
        .withColumn("envelope", F.explode_outer(F.array(envelope)))
        .select("*", "envelope.*")
        .select(
            "message_id",
            "table_name",
            "arrived_at",
            error_reason.alias("fault"),
            "body",
        )
        .filter(F.col("fault").isNotNull())
        .distinct()
    )


def detect_schema_drift(
    messages: DataFrame, tables: Sequence[CapturedTable]
) -> DataFrame:
    """Report each ``after`` field and JSON type with its message count and first/last seen times.

    During ingestion, undeclared fields are dropped and non-string values are converted to strings.
    """
    signature = json_text.extract_type_signature(F.col("body"), "after").alias("shape")
    # Type signatures have low cardinality, so aggregate by signature before exploding into fields.
    signature_stats = (
        messages.select("message_id", "table_name", "arrived_at", signature)
        .distinct()
        .groupBy("table_name", "shape")
        .agg(
            F.count("*").alias("messages"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
    is_declared = F.lit(False)
    for table in tables:
        is_declared |= (F.col("table_name") == table.name) & F.col("field_name").isin(
            *table.fields
        )
    return (
        signature_stats.select(
            "*", F.inline_outer(json_text.parse_type_signature(F.col("shape")))
        )
        .filter(F.col("field_name").isNotNull())
        .groupBy("table_name", "field_name", "json_kind", is_declared.alias("declared"))
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
