"""Tests that every plan with a reference SQL query returns the same result as that query."""

from importlib import import_module

import pytest

from rowtide.plans.index import discover_plans
from rowtide.session import session_settings
from rowtide.sources.replay import BATCH_ROWS_SETTING
from tests.compare import assert_rows_equal, connect_duckdb

PLANS = discover_plans()
REFERENCE_QUERIES = {
    name: sql
    for name, plan in PLANS.items()
    if (sql := getattr(import_module(f"{plan.__module__}_sql"), name.upper(), None))
}


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_plan_matches_reference_sql(spark, data_dir, name):
    expected = connect_duckdb(data_dir).execute(REFERENCE_QUERIES[name])
    result_df = PLANS[name](spark, data_dir)
    assert result_df.columns == [column[0] for column in expected.description]
    assert_rows_equal(result_df, expected.fetchall())


@pytest.mark.parametrize(
    "name",
    [
        "impression_outcome_stream",
        "unmatched_clicks_stream",
        "ctr_sliding_stream",
        "click_bursts_stream",
        "change_volume_stream",
    ],
)
def test_smaller_batches_produce_same_result(spark, odd_dir, name):
    with session_settings(spark, {BATCH_ROWS_SETTING: "250"}):
        result_df = PLANS[name](spark, odd_dir)
    assert_rows_equal(
        result_df, connect_duckdb(odd_dir).execute(REFERENCE_QUERIES[name]).fetchall()
    )
