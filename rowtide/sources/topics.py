"""Sources for raw Kafka records, read from live topics or a Parquet archive.

Both sources return ``topic``, ``partition_no``, ``offset_no``, ``broker_ts``, ``msg_key`` and
``msg_value``. Starting offsets are a DataFrame of ``topic``, ``partition_no`` and ``start_offset``.
"""

import json
import re
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.catalog import TOPIC_PREFIX
from rowtide.operators.skew import salted_join
from rowtide.sources.tables import SCHEMAS, stream_parquet

PARTITION_COLUMNS = ["topic", "partition_no"]
POSITION_COLUMNS = [*PARTITION_COLUMNS, "offset_no"]
RECORD_COLUMNS = [*POSITION_COLUMNS, "broker_ts", "msg_key", "msg_value"]
_EARLIEST_OFFSET = -2


def from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    """Select the Kafka source columns and rename them to ``RECORD_COLUMNS``."""
    kafka_columns = ["topic", "partition", "offset", "timestamp", "key", "value"]
    return kafka_df.select(*kafka_columns).toDF(*RECORD_COLUMNS)


@dataclass(frozen=True)
class KafkaTopics:
    """Live Kafka topics. Requires the ``spark-sql-kafka`` package on the classpath.

    Records that the broker no longer retains are skipped instead of failing the job.
    A partition without a starting offset, such as a new one, is read from the earliest offset.
    ``options`` are passed to Spark's Kafka source; ``minPartitions`` splits a hot partition across
    tasks.
    """

    spark: SparkSession
    bootstrap_servers: str
    start: str | DataFrame = "latest"
    topic_prefix: str = TOPIC_PREFIX
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, topics: Sequence[str] | None = None) -> dict[str, str]:
        if topics is None:
            subscription = {
                "subscribePattern": re.escape(f"{self.topic_prefix}.") + ".+"
            }
        else:
            subscription = {"subscribe": ",".join(topics)}
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "startingOffsets": self._starting_offsets(topics),
            "failOnDataLoss": "false",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **subscription,
            **self.options,
        }

    def _starting_offsets(self, topics: Sequence[str] | None) -> str:
        if isinstance(self.start, str):
            return self.start
        # Safe to collect: one offset per Kafka partition, the same as the Kafka source tracks.
        offset_rows = self.start.select(*PARTITION_COLUMNS, "start_offset").collect()
        known_offsets = {
            (topic, partition): offset for topic, partition, offset in offset_rows
        }
        offsets = {
            topic: {
                partition: known_offsets.get((topic, partition), _EARLIEST_OFFSET)
                for partition in range(count)
            }
            for topic, count in self.partition_counts().items()
            if (
                topic.startswith(f"{self.topic_prefix}.")
                if topics is None
                else topic in topics
            )
        }
        return json.dumps(offsets, sort_keys=True)

    def partition_counts(self) -> dict[str, int]:
        """Fetch each topic's partition count using the Kafka source's JVM client library."""
        jvm = self.spark._jvm
        kafka = jvm.org.apache.kafka
        props = jvm.java.util.Properties()
        props.setProperty("bootstrap.servers", self.bootstrap_servers)
        for name, value in self.options.items():
            if name.startswith("kafka."):
                props.setProperty(name.removeprefix("kafka."), str(value))
        deserializer = kafka.common.serialization.ByteArrayDeserializer()
        with closing(
            kafka.clients.consumer.KafkaConsumer(props, deserializer, deserializer)
        ) as consumer:
            return {
                topic: len(partitions)
                for topic, partitions in consumer.listTopics().items()
            }

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Batch-read all retained records from the topics."""
        options = replace(self, start="earliest").reader_options(topics)
        return from_kafka_columns(
            self.spark.read.format("kafka").options(**options).load()
        )

    def stream(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Stream the given topics, or all CDC topics of the source database by default."""
        reader = self.spark.readStream.format("kafka").options(
            **self.reader_options(topics)
        )
        return from_kafka_columns(reader.load())


@dataclass(frozen=True)
class ArchivedTopics:
    """Topics archived as Parquet. Partitions without a starting offset are read from the beginning.

    ``batch_bytes`` splits a backlog into micro-batches of roughly that size.
    """

    spark: SparkSession
    path: str
    start: DataFrame | None = None
    batch_bytes: int | None = None

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        return self._select(self._all_records(), topics)

    def stream(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Stream the given topics, or all topics by default, as new files arrive."""
        df = stream_parquet(
            self.spark, self.path, SCHEMAS["topic_records"], self.batch_bytes
        )
        return self._select(df, topics)

    def _all_records(self) -> DataFrame:
        return self.spark.read.schema(SCHEMAS["topic_records"]).parquet(self.path)

    def _select(self, df: DataFrame, topics: Sequence[str] | None) -> DataFrame:
        if topics is not None:
            df = df.filter(F.col("topic").isin(list(topics)))
        if self.start is None:
            return df
        return salted_join(
            df,
            self.start,
            PARTITION_COLUMNS,
            "left_anti",
            spread_by="offset_no",
            condition=F.col("offset_no") < F.col("start_offset"),
            like=self._all_records(),
        )


TopicSource = KafkaTopics | ArchivedTopics
