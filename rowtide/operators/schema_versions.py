"""Track writer schema evolution per topic, using only frame headers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions import frames
from rowtide.operators.decode import image_fields
from rowtide.sources.registry import SchemaRegistry


def _get_schema_versions(records: DataFrame, registry: SchemaRegistry) -> DataFrame:
    """Return one row per topic and schema id in use, with its ``schema_json`` if registered."""
    usage = (
        records.groupBy(
            "topic", frames.schema_id(F.col("msg_value")).alias("schema_id")
        )
        .agg(
            F.count("*").alias("records"),
            F.min("broker_ts").alias("first_seen"),
            F.max("broker_ts").alias("last_seen"),
        )
        .dropna(subset="schema_id")
    )
    return usage.join(registry.listing, "schema_id", "left").select(
        *usage.columns, "schema_json"
    )


def schema_usage(records: DataFrame, registry: SchemaRegistry) -> DataFrame:
    """Report the record count, time range and row image fields per topic and writer schema."""
    metadata_columns = {
        "registered": F.col("schema_json").isNotNull(),
        "image_fields": F.array_join(
            image_fields("schema_json", "before")["name"], ","
        ),
    }
    return (
        _get_schema_versions(records, registry)
        .withColumns(metadata_columns)
        .drop("schema_json")
    )


def schema_changes(records: DataFrame, registry: SchemaRegistry) -> DataFrame:
    """Return the columns that each writer schema added, dropped or retyped.

    Each schema is compared with the previous one in its topic, in order of first appearance.
    Unregistered ids and schemas that are not change envelopes are skipped.
    """
    topic_window = Window.partitionBy("topic").orderBy("first_seen", "schema_id")
    field_versions = (
        _get_schema_versions(records, registry)
        .withColumn("new", F.map_from_entries(image_fields("schema_json", "after")))
        .filter(F.col("new").isNotNull())
        .withColumn("previous_schema_id", F.lag("schema_id").over(topic_window))
        .withColumn("old", F.lag("new").over(topic_window))
        .withColumn(
            "field_name", F.explode(F.array_union(F.map_keys("old"), F.map_keys("new")))
        )
    )
    old_type, new_type = (
        F.try_element_at(type_map, F.col("field_name")) for type_map in ("old", "new")
    )
    change = (
        F.when(old_type.isNull(), "added")
        .when(new_type.isNull(), "dropped")
        .otherwise("retyped")
    )
    return field_versions.filter(~old_type.eqNullSafe(new_type)).select(
        "topic",
        "schema_id",
        "previous_schema_id",
        "first_seen",
        "records",
        "field_name",
        change.alias("change"),
        old_type.alias("old_type"),
        new_type.alias("new_type"),
    )
