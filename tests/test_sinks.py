"""Tests that sinks write each load atomically and exactly once, and delete only what they wrote."""

import random
from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql import functions as F
from rowtide.functions.times import MILLISECOND
from rowtide.operators.relational import latest_per_key
from rowtide.session import create_local_dataframe
from rowtide.sinks.merge_table import MergeTable
from rowtide.sinks.parquet import ParquetWarehouse
from rowtide.storage import load_or_compute, scratch_folder, new_work_folder
from tests.compare import assert_rows_equal
from tests.feeds import NOON
from tests.odd_tables import TEXTS

ROWS = [
    (text, NOON + i * MILLISECOND) for i, text in enumerate([*TEXTS, "long " * 20_000])
]
ROWS += [(None, None)] * 2


@pytest.fixture
def rows(spark):
    return create_local_dataframe(spark, ROWS, "type string, ts timestamp")


@pytest.fixture(params=["parquet", "database"])
def warehouse(request, folder, database):
    return database if request.param == "database" else ParquetWarehouse(folder)


def test_replace_deletes_only_files_written_by_current_run(folder, rows):
    ParquetWarehouse(folder).append("target", rows, "a")
    sink = ParquetWarehouse(folder)
    preexisting_dir = sink.location("target")
    sink.replace("target", sink.read("target").dropna())
    current_run_dir = sink.location("target")
    sink.replace("target", sink.read("target").filter(F.col("type") == "a"))
    assert preexisting_dir.exists() and not current_run_dir.exists()
    assert_rows_equal(ParquetWarehouse(folder).read("target").select("type"), [("a",)])


def test_compaction_merges_loads_and_preserves_all_columns(folder, rows):
    sink = ParquetWarehouse(folder)
    sink.append("target", rows.select("type"), "a")
    sink.append("target", rows, "b")
    sink.compact("target")
    assert len(sink.read("target").inputFiles()) == 1
    assert_rows_equal(sink.read("target"), ROWS + [(text, None) for text, _ in ROWS])


def test_work_folders_are_created_under_shared_checkpoint_dir(spark):
    with scratch_folder(spark, "test") as scratch:
        assert scratch.exists()
        assert scratch.path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert not scratch.exists()
    assert new_work_folder(spark, "test").path != scratch.path


def test_recreated_folder_gets_new_token(folder):
    state_dir = (folder / "state").create()
    original_token = state_dir.token()
    assert (folder / "state").token() == original_token
    state_dir.discard()
    assert state_dir.token() != original_token


def test_load_or_compute_reuses_persisted_value(folder):
    assert load_or_compute(folder / "choice", lambda: {"lanes": 2}) == {"lanes": 2}
    assert load_or_compute(folder / "choice", lambda: {"lanes": 9}) == {"lanes": 2}


@pytest.mark.parametrize("by_version", [False, True])
def test_merge_table_upserts_match_dict_across_compactions_and_restarts(
    spark, folder, by_version
):
    schema = "key int, version int"
    rng = random.Random(5)
    expected = {}
    deduplicate = (
        partial(latest_per_key, keys=["key"], order=["version"]) if by_version else None
    )
    open_table = partial(MergeTable, folder, schema, ["key"], deduplicate, max_layers=3)
    table = open_table()
    for load_id in range(8):
        batch = {rng.choice([None, *range(12)]): rng.randrange(100) for _ in range(5)}
        for target in (table, open_table()):
            target.merge(
                create_local_dataframe(spark, list(batch.items()), schema),
                f"load-{load_id}",
            )
        for key, version in batch.items():
            expected[key] = (
                max(version, expected.get(key, 0)) if by_version else version
            )
    assert_rows_equal(open_table().read(), expected.items())
    assert_rows_equal(
        spark.read.schema(schema).parquet(table.compact().path), expected.items()
    )
