"""Tests that splitting hot keys preserves results and distributes rows across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rowtide.operators import skew
from rowtide.operators.graph import connected_components, resolve_chains
from rowtide.operators.relational import join_on
from rowtide.operators.skew import SkewAwareWindow, salted_join
from rowtide.session import create_local_dataframe, session_settings
from tests.compare import assert_rows_equal, collect_rows

pytestmark = pytest.mark.usefixtures("tiny_pieces")


@pytest.fixture(params=[2, 600], ids=["few_copies", "flood"])
def events(spark, request):
    """Return skewed rows: about 1/3 key 1, 1/10 null keys, and one row with few or many copies."""
    rng = random.Random(3)
    keys = [1] * 1000 + [None] * 300 + [rng.randint(3, 300) for _ in range(1100)]
    rows = [
        (key, rng.randint(-50, 50), n, rng.choice([None, n]))
        for n, key in enumerate(keys)
    ]
    rows += [(2, 0, -1, 5)] * request.param + rng.sample(rows, 100)
    rng.shuffle(rows)
    return create_local_dataframe(
        spark, rows, "key bigint, at bigint, id bigint, value bigint"
    )


@pytest.fixture
def lookup(spark):
    rows = [(key, limit) for key in [None, *range(0, 200)] for limit in (-10, 10)]
    return create_local_dataframe(spark, rows, "key int, limit bigint")


@pytest.fixture
def many_tasks(spark):
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(
        spark, {**settings, "spark.sql.leafNodeDefaultParallelism": "16"}
    ):
        yield


def get_max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("distinct", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(events, lookup, how, distinct):
    is_below_limit = F.col("at") < F.col("limit")
    salted_df = salted_join(
        events,
        lookup,
        ["key"],
        how,
        spread_by="id",
        condition=is_below_limit,
        distinct=distinct,
    )
    left_df = events.distinct() if distinct else events
    assert_rows_equal(salted_df, join_on(left_df, lookup, ["key"], how, is_below_limit))


@pytest.mark.parametrize("most_pieces", [skew.MAX_PIECES, 20])
@pytest.mark.parametrize(
    "names", [["previous", "following", "peak"], ["total", "following"]]
)
def test_skew_aware_window_matches_native_window(
    events, monkeypatch, most_pieces, names
):
    monkeypatch.setattr(skew, "MAX_PIECES", most_pieces)
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("at", "id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    agg_pairs = {
        "previous": (skew.last_before(value), F.last(value, True).over(preceding)),
        "following": (skew.first_after(value), F.first(value, True).over(following)),
        "total": (
            skew.sum_before(value),
            F.coalesce(F.sum(value).over(preceding), F.lit(0)),
        ),
        "peak": (skew.max_before(value), F.max(value).over(preceding)),
    }
    skew_aggs, native_aggs = (
        {name: agg_pairs[name][i] for name in names} for i in (0, 1)
    )
    result_df = SkewAwareWindow(events, ["key"], ["at", "id"]).scan(
        events, distinct=True, **skew_aggs
    )
    assert_rows_equal(result_df, events.distinct().withColumns(native_aggs))


def test_hot_keys_and_duplicates_do_not_skew_partitions(events, lookup, many_tasks):
    assert get_max_partition_fraction(events.join(lookup, "key", "left")) > 0.3
    joined_df = salted_join(events, lookup, ["key"], "left", spread_by="id")
    assert get_max_partition_fraction(joined_df) < 0.15
    window = SkewAwareWindow(events, ["key"], ["at", "id"])
    windowed_df = window.scan(
        events, distinct=True, total=skew.sum_before(F.col("value"))
    )
    assert get_max_partition_fraction(windowed_df) < 0.15


def test_connected_components_of_long_path_star_and_cycle(spark):
    path = [f"p{number}" for number in random.Random(1).sample(range(1000), 300)]
    star = [f"s{number}" for number in range(200)]
    cycle = ["", "\xe9", "\U0001f600"]
    edges = [
        *zip(path, path[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(cycle, cycle[1:] + [""]),
    ]
    random.Random(2).shuffle(edges)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        labels = collect_rows(
            connected_components(
                create_local_dataframe(spark, edges, "a string, b string")
            )
        )
    components = {
        frozenset(node for node, other in labels if other == label)
        for _, label in labels
    }
    assert components == {frozenset(path), frozenset(star), frozenset(cycle)}


def test_chains_resolve_to_terminal_node(spark):
    chain = [(node, node + 1 if node < 40 else None, f"f{node}") for node in range(41)]
    branches = [(node, 20, "unused") for node in range(100, 200)]
    edges_df = create_local_dataframe(
        spark, chain + branches, "node bigint, successor bigint, final string"
    )
    expected = [
        (node, "f40", 41 - node if node < 100 else 22)
        for node, _, _ in chain + branches
    ]
    assert_rows_equal(resolve_chains(edges_df), expected)


def test_input_is_sampled_once_across_multiple_joins(events, lookup, monkeypatch):
    salted_join(events, lookup, ["key"], "left", spread_by="id")
    monkeypatch.setattr(skew, "take_sample", lambda *_: pytest.fail("sampled again"))
    salted_join(events.select("*"), lookup, ["key"], "inner", spread_by="id")
