"""Tasks that write files must be safe to repeat, since a lost executor's tasks run again.

Only a session of its own can allow retries in local mode, so the drill runs in a new process.
"""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path
from unittest.mock import patch

from pyspark import TaskContext

from rowtide.llm import queries
from rowtide.session import build_session
from tests.compare import assert_rows_equal, collect_rows
from tests.conftest import TEST_JVM_OPTIONS

QUERIES_THAT_WRITE_FILES = [
    queries.wavelet_token_store,
    queries.kneser_ney_scores,
    queries.cuckoo_line_dedup,
    queries.simhash_components,
]


def run_with_failures(data_dir: str, scratch: Path) -> list[tuple[list, int]]:
    """Each query's rows, and how many of its tasks failed after they had done all their work."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": str(scratch / "shared"),
        "spark.sql.warehouse.dir": str(scratch / "warehouse"),
        "spark.driver.extraJavaOptions": TEST_JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("retries", "local[2,2]", settings)
    spark.sparkContext.setLogLevel("OFF")
    frame, results = type(spark.range(0)), []
    map_in_arrow = frame.mapInArrow

    def failing_once(rows, task, schema):
        def attempt(batches):
            yield from task(batches)
            context = TaskContext.get()
            if context.partitionId() == context.attemptNumber() == 0:
                (failures / str(context.taskAttemptId())).touch()
                raise OSError("a failure made up for the test")

        return map_in_arrow(rows, attempt, schema)

    with spark, patch.object(frame, "mapInArrow", failing_once):
        for query in QUERIES_THAT_WRITE_FILES:
            (failures := scratch / query.__name__).mkdir()
            results.append(
                (collect_rows(query(spark, data_dir)), len(list(failures.iterdir())))
            )
    return results


def test_repeated_tasks_change_no_result(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    with ProcessPoolExecutor(1, get_context("spawn")) as other_process:
        drill = other_process.submit(run_with_failures, data_dir, tmp_path)
        undisturbed = [query(spark, data_dir) for query in QUERIES_THAT_WRITE_FILES]
    for expected, (rows, failures) in zip(undisturbed, drill.result(), strict=True):
        assert failures > 0
        assert_rows_equal(expected, rows)
