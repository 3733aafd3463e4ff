"""Folder and checkpoint helpers for the cluster's shared file system."""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.errors import ConfigurationError
from rowtide.session import is_local_mode, session_settings

# Spark defaults to the deprecated INT96 type, which is slower and prevents row group pruning.
_PARQUET_TIMESTAMP_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}
_TOKEN_PREFIX = "_token-"


class Folder:
    """A folder on a Hadoop-compatible file system that supports atomic directory renames.

    An instance can delete its folder only if it created that folder itself.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._created = False

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def _locate(self):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def uri(self) -> str:
        """Return the fully qualified URI, so the path resolves the same way on every node."""
        fs, hadoop_path = self._locate()
        return fs.makeQualified(hadoop_path).toUri().toString()

    def is_local(self) -> bool:
        return self._locate()[0].getUri().getScheme() == "file"

    def exists(self) -> bool:
        fs, hadoop_path = self._locate()
        return fs.exists(hadoop_path)

    def is_file(self) -> bool:
        fs, hadoop_path = self._locate()
        return fs.isFile(hadoop_path)

    def names(self, prefix: str = "") -> Iterator[str]:
        """Lazily yield the names of entries that start with ``prefix``."""
        fs, hadoop_path = self._locate()
        if fs.exists(hadoop_path):
            entries = fs.listStatusIterator(hadoop_path)
            while entries.hasNext():
                if (name := entries.next().getPath().getName()).startswith(prefix):
                    yield name

    def size(self) -> int:
        fs, hadoop_path = self._locate()
        return fs.getContentSummary(hadoop_path).getLength()

    def create(self) -> "Folder":
        fs, hadoop_path = self._locate()
        if not fs.exists(hadoop_path):
            self._created = fs.mkdirs(hadoop_path)
        return self

    def write_file(self, name: str, content: bytes) -> str:
        """Write a new, small file to the folder and return its URI."""
        fs, hadoop_path = (self / name)._locate()
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return (self / name).uri()

    def token(self) -> str:
        """Return a random ID that is stable across runs but changes if the folder is recreated."""
        if not any(self.names(_TOKEN_PREFIX)):
            (self / f"{_TOKEN_PREFIX}{uuid.uuid4().hex}").create()
        return min(self.names(_TOKEN_PREFIX)).removeprefix(_TOKEN_PREFIX)

    def publish(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` to this folder as Parquet, unless the folder already exists.

        Files are written to a hidden staging folder that is renamed atomically, so readers never
        see partial output and retrying after a crash is safe.
        """
        if self.exists():
            return
        parent, separator, _ = self.path.rpartition("/")
        staging_folder = Folder(
            self.spark, f"{parent}{separator}_draft-{uuid.uuid4().hex}"
        )
        with session_settings(df.sparkSession, _PARQUET_TIMESTAMP_SETTINGS):
            df.write.parquet(staging_folder.path, partitionBy=list(partition_by))
        staging_folder.move_to(self)
        self._created = True

    def move_to(self, destination: "Folder") -> None:
        fs, hadoop_path = self._locate()
        if not fs.rename(hadoop_path, destination._locate()[1]):
            raise OSError(f"could not rename {self.path} to {destination.path}")

    def discard(self) -> bool:
        """Delete the folder if this instance created it, and return whether it was deleted."""
        if not self._created:
            return False
        fs, hadoop_path = self._locate()
        self._created = False
        return fs.delete(hadoop_path, True)


def _get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Local mode may use its warehouse instead."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not is_local_mode(spark):
            raise ConfigurationError(
                "set spark.checkpoint.dir to a folder all executors share"
            )
        root = f"{spark.conf.get('spark.sql.warehouse.dir')}/_work"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_work_folder(spark: SparkSession, label: str) -> Folder:
    """Return a unique folder under the session's shared checkpoint root, without creating it."""
    return (
        Folder(spark, _get_checkpoint_root(spark))
        / f"rowtide-{label}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[Folder]:
    """Yield a temporary work folder that is deleted on exit."""
    folder = new_work_folder(spark, label).create()
    try:
        yield folder
    finally:
        folder.discard()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage, using storage that survives executor loss."""
    _get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(
    df: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a Parquet table unless it already exists, then read the table back."""
    folder.publish(df, partition_by)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(folder.path)
    return stored_df.select(*df.columns) if partition_by else stored_df


@contextmanager
def passes(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes each iteration's result as a table, deleted on exit.

    A checkpoint would retain the optimizer's join size estimate, whose digit count then multiplies
    with every iteration. A table read back from storage reports its actual size.
    """
    with scratch_folder(spark, label) as folder:
        counter = count()
        yield lambda df: stored(df, folder / f"pass-{next(counter)}")


def load_or_compute(folder: Folder, compute: Callable[[], dict]) -> dict:
    """Load a result from ``folder``, or compute and persist it, so it is stable across runs."""
    if folder.exists():
        return json.loads(folder.spark.read.parquet(folder.path).first()["decision"])
    result = compute()
    single_row_df = folder.spark.range(0, 1, 1, 1)
    folder.publish(single_row_df.select(F.lit(json.dumps(result)).alias("decision")))
    return result
