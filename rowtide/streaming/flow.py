"""Flows: streaming DataFrames paired with batch handlers and run with checkpointing."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from threading import Lock

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rowtide.operators.relational import multiplex, demultiplex
from rowtide.session import cached, is_local_mode, session_settings, estimate_task_count
from rowtide.storage import Folder

# Receives a micro-batch and its load id. After a crash it may receive the same pair again.
BatchHandler = Callable[[DataFrame, str], None]

ZERO_TRIGGER_INTERVAL = "0 seconds"

_QUERY_START_LOCK = Lock()
_NO_DATA_BATCHES_SETTING = "spark.sql.streaming.noDataMicroBatches.enabled"
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Use RocksDB so state is not limited by the heap, and checkpoint only each batch's changes.
# Join state format 3 uses one store per partition instead of four.
_ROCKSDB_SETTINGS = {
    _STATE_STORE_SETTING: _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# Hadoop's local file system already writes checksums, and with the default file manager it
# spawns several child processes for every file rename.
_LOCAL_FILE_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class Flow:
    """A streaming DataFrame and the handler that writes each of its micro-batches.

    Set ``cache_batches`` if the handler reads its batch more than once or joins the output of a
    stateful stream. Spark estimates batch size from the input, which is empty just when state is
    flushed. Caching gives it the actual size, so it does not broadcast a large batch.
    """

    rows: DataFrame
    handle: BatchHandler
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)
    cache_batches: bool = False

    def start(
        self, checkpoint: Folder, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the flow, or resume it if ``checkpoint`` holds an earlier run.

        With a ``trigger_interval`` it runs until stopped. Otherwise it processes all available
        data and terminates.
        """
        spark = self.rows.sparkSession
        aqe_settings = {
            "spark.sql.adaptive.enabled": spark.conf.get("spark.sql.adaptive.enabled")
        }
        prior_batch_ids = set((checkpoint / "offsets").names())

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # The query id is stored in the checkpoint. Including it in the load id prevents batch 0
            # of a job with a new checkpoint from being mistaken for an already committed load.
            load_id = f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
            with ExitStack() as stack:
                # Sinks skip committed loads, but a batch must be materialized to commit its state.
                if self.cache_batches or str(batch_id) in prior_batch_ids:
                    stack.enter_context(cached(batch)).write.save(
                        format="noop", mode="append"
                    )
                # Stateful queries disable AQE; restore the session's setting for the handler.
                stack.enter_context(session_settings(batch.sparkSession, aqe_settings))
                self.handle(batch, load_id)

        writer = (
            self.rows.writeStream.foreachBatch(process_batch)
            .outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint.path)
        )
        # A query copies the session's settings at startup, so flows must start one at a time.
        with _QUERY_START_LOCK, session_settings(
            spark, {**_get_streaming_settings(checkpoint), **self.settings}
        ):
            if trigger_interval:
                return writer.trigger(processingTime=trigger_interval).start()
            return writer.trigger(availableNow=True).start()

    def run(self, checkpoint: Folder) -> None:
        """Process all available data, blocking until done. Raise if the query fails."""
        self.start(checkpoint).awaitTermination()

    def only_on_input(self) -> "Flow":
        """Return a copy without no-data micro-batches, for a source ending with an extra tick."""
        return replace(
            self, settings={**self.settings, _NO_DATA_BATCHES_SETTING: "false"}
        )


@contextmanager
def stopping(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Yield a running query and stop it on exit."""
    try:
        yield query
    finally:
        query.stop()


def combine_flows(*flows: Flow) -> Flow:
    """Combine append-mode flows into one with shared micro-batches. Handlers run in order."""
    parts = {f"part_{index}": flow for index, flow in enumerate(flows)}

    def dispatch_batch(batch: DataFrame, load_id: str) -> None:
        for name, flow in parts.items():
            flow.handle(demultiplex(batch, name), load_id)

    multiplexed = multiplex({name: flow.rows for name, flow in parts.items()})
    settings = {name: value for flow in flows for name, value in flow.settings.items()}
    return Flow(multiplexed, dispatch_batch, settings=settings, cache_batches=True)


def handler_raised(error: StreamingQueryException, error_type: type[Exception]) -> bool:
    """Return whether the query failed because a handler raised ``error_type``.

    Matches on the message, since Spark propagates the original exception only as text.
    """
    return f"{error_type.__module__}.{error_type.__name__}: " in str(error)


def _get_streaming_settings(checkpoint: Folder) -> dict[str, str]:
    """Return the required streaming settings, plus defaults for those unset in the session."""
    spark = checkpoint.spark
    # The state partition count is fixed on the first run, and AQE cannot coalesce idle partitions.
    cores = spark.sparkContext.defaultParallelism
    num_partitions = cores if is_local_mode(spark) else estimate_task_count(spark)
    defaults = {"spark.sql.shuffle.partitions": str(num_partitions)}
    if spark.conf.get(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER) == _ROCKSDB_PROVIDER:
        defaults |= _ROCKSDB_SETTINGS
    if checkpoint.is_local():
        defaults |= _LOCAL_FILE_SETTINGS
    unset = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    # Rows buffered in state are emitted by a no-data batch after the last batch with input.
    return unset | {_NO_DATA_BATCHES_SETTING: "true"}
