"""Tests that models beat their baselines on held-out data, with no leakage into training."""

import pyarrow.compute as pc
import pyarrow.parquet as pq

from rowtide.functions.times import utc
from rowtide.plans import attribution, monitoring
from rowtide.plans.common_sql import AD_EVENTS_CTES, CLICK_JOIN_CONDITION, RECORDS_CTE
from rowtide.sources.tables import SCHEMAS, table_path
from tests.compare import assert_rows_equal, connect_duckdb

LABELLED_EVENTS_CTE = f"""{AD_EVENTS_CTES},
labelled AS (
    SELECT *, ts >= '2024-01-22' AS held_out,
        EXISTS (SELECT 1 FROM clicks c WHERE {CLICK_JOIN_CONDITION} AND c.viewer_id = i.viewer_id) AS hit
    FROM impressions i
)"""


def copy_without_future_rows(data_dir, output_dir, table_name, timestamp_column):
    for name in SCHEMAS:
        arrow_table = pq.read_table(table_path(data_dir, name))
        if name == table_name:
            arrow_table = arrow_table.filter(
                pc.field(timestamp_column) < utc(2024, 1, 22)
            )
        pq.write_table(arrow_table, table_path(output_dir, name))
    return str(output_dir)


def test_click_model_beats_overall_and_per_placement_baselines(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    conn = connect_duckdb(data_dir)
    conn.register(
        "scores", attribution.click_probability_model(spark, data_dir).toArrow()
    )
    conn.execute(
        "CREATE MACRO loss(hit, p) AS avg(-ln(greatest(if(hit, p, 1 - p), 1e-6)))"
    )
    model_loss, overall_loss, placement_loss = conn.execute(f"""
        WITH {LABELLED_EVENTS_CTE},
        rated AS (
            SELECT *, avg(hit::INT) FILTER (NOT held_out) OVER () AS overall,
                avg(hit::INT) FILTER (NOT held_out) OVER (PARTITION BY placement) AS by_placement
            FROM labelled
        )
        SELECT loss(hit, probability), loss(hit, overall), loss(hit, by_placement)
        FROM rated JOIN scores USING (impression_id)""").fetchone()
    assert model_loss < min(overall_loss, placement_loss)


def test_click_model_scores_every_edge_case_row_without_leakage(
    spark, odd_dir, tmp_path
):
    scores_df = attribution.click_probability_model(spark, odd_dir)
    labels_sql = f"WITH {LABELLED_EVENTS_CTE} SELECT impression_id, hit, true FROM labelled WHERE held_out"
    range_check_df = scores_df.withColumn(
        "probability", scores_df.probability.between(0, 1)
    )
    assert_rows_equal(
        range_check_df, connect_duckdb(odd_dir).execute(labels_sql).fetchall()
    )

    truncated_dir = copy_without_future_rows(odd_dir, tmp_path, "ad_clicks", "ts")
    truncated_scores_df = attribution.click_probability_model(spark, truncated_dir)
    assert_rows_equal(scores_df.drop("clicked"), truncated_scores_df.drop("clicked"))


def test_forecast_beats_hour_of_day_mean_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    conn = connect_duckdb(data_dir)
    conn.register("week", monitoring.change_volume_forecast(spark, data_dir).toArrow())
    model_mae, baseline_mae = conn.execute(f"""
        WITH {RECORDS_CTE}
        SELECT avg(abs(actual - forecast)), avg(abs(actual - (
            SELECT count(*) / 21 FROM records r
            WHERE r.topic = week.topic AND broker_ts < '2024-01-22'
                AND hour(broker_ts) = hour(hour_start AT TIME ZONE 'UTC')
        )))
        FROM week""").fetchone()
    assert model_mae < baseline_mae


def test_forecast_covers_every_hour_without_leakage(spark, odd_dir, tmp_path):
    forecast_df = monitoring.change_volume_forecast(spark, odd_dir)
    expected = connect_duckdb(odd_dir).execute(f"""
        WITH {RECORDS_CTE},
        hours AS (
            SELECT topic, TIMESTAMP '2024-01-22' + to_hours(unnest(range(168))) AS hour
            FROM (SELECT DISTINCT topic FROM records WHERE broker_ts < '2024-01-22')
        )
        SELECT *, (
            SELECT count(*) FROM records r
            WHERE r.topic = hours.topic AND date_trunc('hour', broker_ts) = hour
        ), true
        FROM hours""")
    assert_rows_equal(
        forecast_df.withColumn("forecast", forecast_df.forecast.between(0, 1e6)),
        expected.fetchall(),
    )

    truncated_dir = copy_without_future_rows(
        odd_dir, tmp_path, "topic_records", "broker_ts"
    )
    truncated_forecast_df = monitoring.change_volume_forecast(spark, truncated_dir)
    assert_rows_equal(forecast_df.drop("actual"), truncated_forecast_df.drop("actual"))
