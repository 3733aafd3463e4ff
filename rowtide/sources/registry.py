"""Schema registry access for resolving schema IDs to Avro schemas."""

import json
import logging
import urllib.request
from time import sleep

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.errors import RegistryError
from rowtide.session import create_local_dataframe
from rowtide.sources.tables import SCHEMAS, table_path

log = logging.getLogger(__name__)

MAX_INLINE_BYTES = 64 * 2**20
MAX_DOWNLOAD_BYTES = 256 * 2**20
_TYPICAL_SCHEMA_COUNT = 2_048
_JOIN_SALT_BUCKETS = 256


class SchemaRegistry:
    """A registry snapshot built from a listing with ``schema_id`` and ``schema_json`` columns.

    A listing of up to ``max_inline_bytes`` is shipped to tasks as the ``inline`` dict, so lookups
    avoid a shuffle. A larger one is joined to the records instead.
    """

    def __init__(
        self,
        listing: DataFrame,
        url: str | None = None,
        max_inline_bytes: int = MAX_INLINE_BYTES,
    ):
        self.url = url
        self.listing = listing.select("schema_id", "schema_json").distinct()
        # A single bounded take() handles the common case of a few small schemas.
        size = F.octet_length("schema_json")
        small_schema = F.when(
            size <= max_inline_bytes // _TYPICAL_SCHEMA_COUNT, F.col("schema_json")
        )
        entries = listing.select("schema_id", small_schema).take(_TYPICAL_SCHEMA_COUNT)
        if not entries:
            raise RegistryError("the schema registry lists no schemas")
        if len(entries) == _TYPICAL_SCHEMA_COUNT or any(
            schema is None for _, schema in entries
        ):
            fits_inline = self.listing.agg(F.sum(size)).first()[0] <= max_inline_bytes
            entries = self.listing.collect() if fits_inline else []
        self.inline: dict[int, str] = dict(map(tuple, entries))

    @classmethod
    def from_path(cls, spark: SparkSession, path: str) -> "SchemaRegistry":
        """Load a registry snapshot from Parquet."""
        return cls(spark.read.schema(SCHEMAS["registry_schemas"]).parquet(path))

    @classmethod
    def from_url(
        cls,
        spark: SparkSession,
        url: str,
        max_attempts: int = 5,
        first_pause: float = 5.0,
    ) -> "SchemaRegistry":
        """Fetch schemas, retrying with exponential backoff while the registry is down or empty."""
        last_error = "it lists no schemas"
        for attempt in range(max_attempts):
            if attempt:
                log.warning("schema registry not ready (%s), trying again", last_error)
                sleep(first_pause * 2 ** (attempt - 1))
            try:
                with urllib.request.urlopen(
                    f"{url.rstrip('/')}/schemas", timeout=60
                ) as response:
                    body = response.read(MAX_DOWNLOAD_BYTES)
                    if response.read(1):
                        raise RegistryError(
                            "the listing is too large to fetch; use registry_path"
                        )
                entries = [(entry["id"], entry["schema"]) for entry in json.loads(body)]
            except (OSError, ValueError, KeyError, TypeError) as error:
                last_error = repr(error)
                continue
            if entries:
                return cls(
                    create_local_dataframe(spark, entries, SCHEMAS["registry_schemas"]),
                    url,
                )
            last_error = "it lists no schemas"
        raise RegistryError(f"cannot use the schema registry: {last_error}")

    def refreshed(self) -> "SchemaRegistry":
        """Return a new snapshot from the registry URL, or this snapshot if there is no URL."""
        return self.from_url(self.listing.sparkSession, self.url) if self.url else self

    def look_up(self, df: DataFrame, spread_by: Column) -> DataFrame:
        """Add a ``registered`` flag and ``schema_json`` (null if inlined) for each ``schema_id``.

        Records are heavily skewed toward a few schema IDs, so the join is salted by ``spread_by``.
        """
        if self.inline:
            is_registered = F.expr(f"schema_id IN ({', '.join(map(str, self.inline))})")
            null_schema = F.lit(None).cast("string")
            return df.withColumns(
                {"registered": is_registered, "schema_json": null_schema}
            )
        all_salts = F.explode(F.sequence(F.lit(0), F.lit(_JOIN_SALT_BUCKETS - 1)))
        salted_schemas_df = self.listing.withColumn("_lane", all_salts).hint("merge")
        return (
            df.withColumn("_lane", F.pmod(F.hash(spread_by), F.lit(_JOIN_SALT_BUCKETS)))
            .join(salted_schemas_df, ["schema_id", "_lane"], "left")
            .withColumn("registered", F.col("schema_json").isNotNull())
            .select(*df.columns, "registered", "schema_json")
        )


def read_registry(spark: SparkSession, data_dir: str) -> SchemaRegistry:
    return SchemaRegistry.from_path(spark, table_path(data_dir, "registry_schemas"))
