import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rowtide.operators.skew import PIECE_ROWS_SETTING
from rowtide.session import build_session, session_settings
from rowtide.storage import Folder
from rowtide.streaming.flow import Flow
from tests.feeds import FileBroker
from tests.odd_tables import write_edge_case_tables

# The tests run thousands of tiny jobs, for which the optimizing JIT compiler never pays off.
TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
    "-XX:MetaspaceSize=512m -Xms1g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session with cross joins disabled and settings the library must not rely on."""
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        "spark.sql.crossJoin.enabled": "false",
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": TEST_JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("rowtide tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def tiny_pieces(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcasts and split hot keys so small inputs use large-input code paths."""
    settings = {PIECE_ROWS_SETTING: "8", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, settings):
        yield


@pytest.fixture
def peak_state(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Callable[[Callable], int]:
    """Provide a helper that runs a callable and returns its flows' peak state store row count."""
    queries, original_start = [], Flow.start
    monkeypatch.setattr(
        Flow,
        "start",
        lambda *args: queries.append(original_start(*args)) or queries[-1],
    )
    metrics_settings = {
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true",
        "spark.sql.streaming.join.stateFormatVersion": "2",
    }

    def measure_peak_state(run: Callable) -> int:
        queries.clear()
        with session_settings(spark, metrics_settings):
            run()
        batches = [batch for query in queries for batch in query.recentProgress]
        return max(
            state.numRowsTotal for batch in batches for state in batch.stateOperators
        )

    return measure_peak_state


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def broker(spark: SparkSession, tmp_path: Path) -> FileBroker:
    return FileBroker(tmp_path)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize over the unmodified sample tables and the edge-case tables with hot keys split."""
    if request.param == "sample":
        return str(request.getfixturevalue("data_root") / "sf0.01")
    request.getfixturevalue("tiny_pieces")
    return request.getfixturevalue("odd_dir")
