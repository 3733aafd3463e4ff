import math

import duckdb
import numpy as np
import pytest

from rowtide.llm import queries, queries_sql, voronoi_search
from rowtide.llm.voronoi_search import quantize, top_inner_products
from rowtide.session import create_local_dataframe
from tests.compare import assert_rows_equal

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force(query_rows, data_rows, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data_rows
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def search(spark, query_rows, data_rows, k, **block_sizes):
    input_dfs = (
        create_local_dataframe(spark, rows, SCHEMA) for rows in (query_rows, data_rows)
    )
    dfs_with_extra_columns = [
        df.selectExpr("*", "'extra' AS score", "'extra' AS cell") for df in input_dfs
    ]
    return top_inner_products(*dfs_with_extra_columns, k, **block_sizes)


def test_pruning_reduces_replication_of_clustered_data_and_stays_exact(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    centroids = 1000 * np.vstack([np.eye(6), -np.eye(6)])
    rows = list(
        enumerate(
            (np.repeat(centroids, 60, axis=0) + rng.normal(0, 3, (720, 6))).tolist()
        )
    )
    rows = [(vec_id, [round(x) for x in vector]) for vec_id, vector in rows]
    original_route = voronoi_search._route
    routed_dfs = []
    monkeypatch.setattr(
        voronoi_search,
        "_route",
        lambda *args: routed_dfs.append(original_route(*args)) or routed_dfs[0],
    )
    result_df = search(spark, rows[::6], rows, 4, query_block=10, data_block=50)
    assert_rows_equal(result_df, brute_force(rows[::6], rows, 4))
    n_groups = routed_dfs[0].select("group").distinct().count()
    assert routed_dfs[0].filter("NOT is_query").count() < n_groups * len(rows) / 4


def test_search_handles_ties_skewed_cells_and_mismatched_dimensions(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.integers(-2, 3, (200, 3)) * rng.integers(1, 50, (200, 1))).tolist()
    rows = list(
        enumerate(
            [*vectors, *[[90, 90, 1]] * 100, [0, 0, 0], [], [5], [1, 1, 1, 400]], -9
        )
    )
    query_rows = rows[::7] + rows[-4:-1]
    result_df = search(spark, query_rows, rows, 5, query_block=4, data_block=40)
    assert_rows_equal(result_df, brute_force(dict(query_rows).items(), rows, 5))


def test_search_drops_invalid_and_duplicate_rows_and_avoids_precision_loss(spark):
    valid_rows = [(1, [2**30 + 1, 1]), (2, [2**30, 1]), (3, [2**30, 2]), (4, [1, 1])]
    rows = [
        *valid_rows,
        valid_rows[0],
        (4, [0, 9]),
        (None, [1, 1]),
        (5, None),
        (6, [1, None]),
        (7, [2**40]),
    ]
    assert_rows_equal(
        search(spark, rows, rows, 5), brute_force(valid_rows, valid_rows, 5)
    )


@pytest.mark.parametrize("n_queries, n_data", [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_search_returns_no_rows_for_empty_inputs_or_self_matches(
    spark, n_queries, n_data
):
    assert_rows_equal(search(spark, [(1, [1])] * n_queries, [(1, [1])] * n_data, 3), [])


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    vectors_df = create_local_dataframe(
        spark, [([-0.001, 0.999, math.nan, math.inf, None],)], "x array<float>"
    )
    assert vectors_df.select(quantize("x", 256)).first()[0] == [
        -1,
        255,
        None,
        None,
        None,
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = connection.sql(queries_sql.TOP_INNER_PRODUCTS).fetchall()
    assert_rows_equal(queries.voronoi_top_k(spark, sample_dir), expected)
