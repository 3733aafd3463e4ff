"""Helpers that plans use to run streaming jobs end to end over stored tables."""

import json
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.jobs import RunningJob, start_job
from rowtide.sinks.parquet import ParquetWarehouse
from rowtide.sources.replay import StagedBatches, Replay, replayed, assign_batch
from rowtide.sources.tables import read_ad_events, table_path, get_batch_bytes
from rowtide.sources.topics import ArchivedTopics
from rowtide.storage import scratch_folder, new_work_folder
from rowtide.streaming.flow import ZERO_TRIGGER_INTERVAL, Flow, stopping


class Workspace:
    """A new working directory for a single plan run's tables and streaming checkpoint."""

    def __init__(self, spark: SparkSession, label: str):
        self.folder = new_work_folder(spark, label)
        self.tables = ParquetWarehouse(self.folder / "tables")
        self.progress = self.folder / "progress"

    def run(self, flow: Flow) -> None:
        """Run a flow until all available input is processed."""
        flow.run(self.progress)

    def follow(
        self, replay: Replay, flow: Flow, through: float = math.inf
    ) -> StreamingQuery:
        """Start or resume a flow, replay batches up to and including ``through``, then stop it."""
        with stopping(
            flow.only_on_input().start(self.progress, ZERO_TRIGGER_INTERVAL)
        ) as query:
            replay.feed(query, through)
        return query

    def run_without_lateness(
        self, events: Mapping[str, DataFrame], build_flow: Callable[..., Flow]
    ) -> StreamingQuery:
        """Run a watermarked flow over event tables replayed in ``ts`` order.

        This ordering ensures no event is late and lets state be evicted as the watermark advances.
        ``build_flow`` receives one stream per table and a ``clock`` keyword argument.
        """
        with replayed(events, "ts", with_clock=True) as replay:
            return self.follow(
                replay, build_flow(*map(replay.stream, events), clock=replay.clock())
            )


def open_topic_archive(spark: SparkSession, data_dir: str) -> ArchivedTopics:
    path = table_path(data_dir, "topic_records")
    return ArchivedTopics(spark, path, batch_bytes=get_batch_bytes(spark))


def read_click_join_inputs(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> dict[str, DataFrame]:
    """Read the ad event columns needed to replay the click join, plus ``extra_columns``."""
    impressions, clicks = read_ad_events(spark, data_dir)
    offset = F.monotonically_increasing_id().alias("offset_no")
    return {
        "impressions": impressions.select(
            "impression_id", "ads_id", "ts", offset, *extra_columns
        ),
        "clicks": clicks.select("click_id", "ads_id", "ts", *extra_columns),
    }


@contextmanager
def growing_archive(
    records: DataFrame, cuts: Sequence[int]
) -> Iterator[tuple[str, StagedBatches]]:
    """Yield an empty archive's path and staged batches, split by ``broker_ts``, to populate it."""
    with scratch_folder(records.sparkSession, "archive") as folder:
        batched_records = records.select("*", assign_batch("broker_ts", cuts))
        input_dir = folder / "inbox"
        (input_dir / "delivery-none").create()
        yield StagedBatches.pattern(input_dir), StagedBatches(
            batched_records, folder / "staged", input_dir
        )


def start_job_on_archive(
    spark: SparkSession, data_dir: str, job: str, **options: Any
) -> RunningJob:
    """Start a named job on the archived topics, writing Parquet even if JDBC is configured."""
    default_options = {
        "archive": table_path(data_dir, "topic_records"),
        "registry_path": table_path(data_dir, "registry_schemas"),
        "state_dir": new_work_folder(spark, job).path,
        "jdbc_url": None,
    }
    return start_job(spark, job, json.dumps(default_options | options))


def run_job_on_archive(
    spark: SparkSession, data_dir: str, job: str, **options: Any
) -> DataFrame:
    """Run a named job over the archived topics and return its output."""
    return start_job_on_archive(spark, data_dir, job, **options).wait().output()
