"""Input tables, each stored as a Parquet file or folder named ``<name>.parquet``."""

import re

from pyspark.sql import DataFrame, SparkSession

from rowtide.catalog import ADDRESSES, CUSTOMERS, CapturedTable
from rowtide.storage import Folder

BATCH_BYTES_SETTING = "spark.rowtide.stream.batchBytes"


def _change_log_schema(table: CapturedTable) -> str:
    row_image_type = (
        f"struct<{', '.join(f'{field}: string' for field in table.fields)}>"
    )
    return (
        "change_id bigint, row_key string, op string, ts_ms bigint, "
        f"before {row_image_type}, after {row_image_type}, tx_id bigint, arrived_at timestamp"
    )


SCHEMAS = {
    "topic_records": (
        "topic string, partition_no int, offset_no bigint, broker_ts timestamp, "
        "msg_key binary, msg_value binary"
    ),
    "registry_schemas": "schema_id bigint, schema_json string",
    "json_messages": "message_id bigint, table_name string, body string, arrived_at timestamp",
    "customer_changes": _change_log_schema(CUSTOMERS),
    "address_changes": _change_log_schema(ADDRESSES),
    "transaction_ends": (
        "tx_id bigint, customer_count bigint, address_count bigint, arrived_at timestamp"
    ),
    "customer_dump": "id string, first_name string, last_name string, email string",
    "ad_impressions": (
        "impression_id bigint, ads_id bigint, viewer_id bigint, customer_id string, "
        "placement string, device string, ts timestamp, arrived_at timestamp"
    ),
    "ad_clicks": (
        "click_id bigint, ads_id bigint, viewer_id bigint, ts timestamp, arrived_at timestamp"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the byte limit per micro-batch, sized so a failure loses at most minutes of work."""
    one_gib_per_core = 2**30 * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(one_gib_per_core)))


def stream_parquet(
    spark: SparkSession, path: str, schema: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream a single Parquet file, or a Parquet folder as new files arrive.

    Each micro-batch reads all new files, or the oldest ones up to roughly ``batch_bytes`` if set.
    """
    if Folder(spark, path).is_file():
        # The file source treats a plain path as a directory, so match the file with a glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    options = {} if batch_bytes is None else {"maxBytesPerTrigger": batch_bytes}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name], batch_bytes)


def read_change_logs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the parsed change logs, keyed by source table name."""
    return {
        CUSTOMERS.name: read_table(spark, data_dir, "customer_changes"),
        ADDRESSES.name: read_table(spark, data_dir, "address_changes"),
    }


def read_ad_events(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the ad impressions and clicks tables."""
    return read_table(spark, data_dir, "ad_impressions"), read_table(
        spark, data_dir, "ad_clicks"
    )
