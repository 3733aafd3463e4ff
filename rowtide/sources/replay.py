"""Replay historical data through a streaming job in time order, one time range per micro-batch."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.times import to_micros, utc
from rowtide.operators.relational import take_sample, demultiplex, union_all
from rowtide.sources.clocks import TIME_HORIZON
from rowtide.storage import Folder, scratch_folder

BATCH_ROWS_SETTING = "spark.rowtide.stream.batchRows"
BATCH_ROWS_PER_CORE = 2_000_000
CLOCK = "clock"

_SAMPLES_PER_BATCH = 500
_BATCH_COLUMN = "stretch"


def to_batch_boundaries(*timestamps: datetime) -> list[int]:
    """Convert timestamps to sorted batch boundaries in epoch microseconds."""
    return sorted(to_micros(ts - utc(1970, 1, 1)) for ts in timestamps)


def compute_batch_boundaries(
    tables: Sequence[DataFrame], by: str, fewest_batches: int = 3
) -> list[int]:
    """Compute boundaries that split the rows into batches of roughly equal, bounded size.

    A longer history produces more batches, not larger ones, which keeps state size stable.
    """
    times_df = union_all(
        table.select(F.unix_micros(by).alias("at")) for table in tables
    ).dropna()
    if not (row_count := times_df.count()):
        return []
    default_batch_rows = (
        BATCH_ROWS_PER_CORE * times_df.sparkSession.sparkContext.defaultParallelism
    )
    batch_rows = int(
        times_df.sparkSession.conf.get(BATCH_ROWS_SETTING, str(default_batch_rows))
    )
    num_batches = max(fewest_batches, math.ceil(row_count / batch_rows))
    sample = sorted(
        ts
        for (ts,) in take_sample(times_df, num_batches * _SAMPLES_PER_BATCH, row_count)
    )
    return sorted(
        {sample[batch * len(sample) // num_batches] for batch in range(1, num_batches)}
    )


def stretches(by: str, cuts: Sequence[datetime]) -> Iterator[Column]:
    """Yield a filter for each time range defined by ``cuts`` (start inclusive, end exclusive)."""
    for start, end in pairwise([None, *cuts, None]):
        start_filter = F.col(by) >= F.lit(start) if start else F.lit(True)
        yield start_filter & (F.col(by) < F.lit(end)) if end else start_filter


def assign_batch(by: str, cuts: Sequence[int]) -> Column:
    """Return a column with each row's batch index.

    Rows on a boundary go to the later batch, and rows with a null timestamp go to the last batch.
    """

    def bisect(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        mid = (low + high) // 2
        is_earlier = F.unix_micros(by) < cuts[mid]
        return F.when(is_earlier, bisect(low, mid)).otherwise(bisect(mid + 1, high))

    return bisect(0, len(cuts)).alias(_BATCH_COLUMN)


def with_clock_ticks(rows: DataFrame, cuts: Sequence[int]) -> DataFrame:
    """Add a clock tick at the end of each batch. The final tick marks the end of the stream.

    Each micro-batch uses the previous batch's watermark, so an extra tick-only batch is appended.
    """
    end_times = F.lit([*cuts, to_micros(TIME_HORIZON), to_micros(TIME_HORIZON)])
    ticks_df = rows.sparkSession.range(0, 1, 1, 1).select(
        F.posexplode(end_times).alias(_BATCH_COLUMN, "at")
    )
    tick = F.struct(F.timestamp_micros("at").alias("ts")).alias(CLOCK)
    return union_all([rows, ticks_df.select(tick, _BATCH_COLUMN)])


class StagedBatches:
    """Writes rows to ``staged`` once, then moves them into ``inbox`` one batch at a time.

    A new instance with the same folders resumes from the first undelivered batch.
    """

    def __init__(self, rows: DataFrame, staged: Folder, inbox: Folder):
        staged.publish(rows, partition_by=[_BATCH_COLUMN])
        self._staged = staged
        self._inbox = inbox.create()
        self._name = staged.token()
        self.waiting = sorted(
            int(name.partition("=")[2]) for name in staged.names(_BATCH_COLUMN)
        )

    @staticmethod
    def pattern(inbox: Folder) -> str:
        """Return the glob pattern that a stream uses to read delivered batches."""
        return (inbox / "delivery-*").path

    def deliver(self, through: int) -> None:
        """Make all batches up to and including ``through`` visible to the streams."""
        while self.waiting and self.waiting[0] <= through:
            batch_index = self.waiting.pop(0)
            destination = self._inbox / f"delivery-{self._name}-{batch_index:06d}"
            (self._staged / f"{_BATCH_COLUMN}={batch_index}").move_to(destination)

    def feed(self, query: StreamingQuery, through: float = math.inf) -> None:
        """Feed a running query the batches up to and including ``through``, one per micro-batch."""
        query.processAllAvailable()
        while self.waiting and self.waiting[0] <= through:
            self.deliver(self.waiting[0])
            query.processAllAvailable()


class Replay(StagedBatches):
    """Replays several tables in sync, so a micro-batch covers the same time range in each."""

    def __init__(
        self,
        folder: Folder,
        tables: Mapping[str, DataFrame],
        by: str,
        cuts: Sequence[int],
        with_clock: bool,
    ):
        batch_col = assign_batch(by, cuts)
        inbox = folder / "inbox"
        dfs = [
            df.select(F.struct("*").alias(name), batch_col)
            for name, df in tables.items()
        ]
        # A placeholder row guarantees one batch, so the job creates its tables even with no input.
        placeholder_df = folder.spark.range(0, 1, 1, 1).select(
            F.lit(len(cuts)).alias(_BATCH_COLUMN)
        )
        combined_df = (
            with_clock_ticks(union_all(dfs), cuts)
            if with_clock
            else union_all([*dfs, placeholder_df])
        )
        super().__init__(combined_df, folder / "staged", inbox)
        reader = folder.spark.readStream.schema(combined_df.drop(_BATCH_COLUMN).schema)
        self._arrivals = reader.parquet(self.pattern(inbox))

    def stream(self, name: str) -> DataFrame:
        return demultiplex(self._arrivals, name)

    def clock(self) -> DataFrame:
        return self.stream(CLOCK)


@contextmanager
def replayed(
    tables: Mapping[str, DataFrame],
    by: str,
    cuts: Sequence[int] | None = None,
    with_clock: bool = False,
) -> Iterator[Replay]:
    """Yield a replay, with evenly sized batches by default, and delete its staged data on exit."""
    input_dfs = list(tables.values())
    with scratch_folder(input_dfs[0].sparkSession, "replay") as folder:
        cuts = compute_batch_boundaries(input_dfs, by) if cuts is None else cuts
        yield Replay(folder, tables, by, cuts, with_clock)
