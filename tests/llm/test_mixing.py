from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from rowtide.errors import ConfigurationError
from rowtide.llm import queries
from rowtide.llm.mixing import (
    MixConfig,
    count_tokens,
    leaf_budgets,
    mix_documents,
    plan_mix,
)
from rowtide.session import create_local_dataframe
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, encode_token_ids

SIZES_SCHEMA = "doc_id bigint, lang string, source string, n_tokens bigint"
RECIPE = MixConfig(
    domains={"web": ["big", "small"], "books": ["novels"]},
    domain_weights={"web": 3, "books": 1},
    max_epochs=2,
)
AVAILABLE_TOKENS = [
    ("en", "big", 1000),
    ("en", "small", 10),
    ("de", "big", 100),
    ("en", "novels", 5000),
]


@pytest.mark.parametrize(
    "changes, budgets",
    [
        pytest.param({"total_tokens": 80}, [15, 15, 30, 20], id="no shortage"),
        pytest.param(
            {"total_tokens": 400},
            [130, 20, 150, 100],
            id="a sibling source makes it up",
        ),
        pytest.param(
            {"total_tokens": 800}, [380, 20, 200, 200], id="then a sibling language"
        ),
        pytest.param(
            {"total_tokens": 4000}, [2000, 20, 200, 1780], id="then a sibling domain"
        ),
        pytest.param(
            {"total_tokens": 10**6}, [2000, 20, 200, 10_000], id="all exhausted"
        ),
        pytest.param({"total_tokens": 7}, [1, 1, 3, 2], id="largest remainders"),
        pytest.param(
            {"total_tokens": 80, "source_weights": {"big": 0}},
            [0, 20, 0, 60],
            id="weight zero",
        ),
    ],
)
def test_leaf_budgets_match_hand_computed_values(spark, changes, budgets):
    config = replace(RECIPE, **changes)
    sizes_df = create_local_dataframe(
        spark, [(0, *leaf) for leaf in AVAILABLE_TOKENS], SIZES_SCHEMA
    ).select("*", config.leaf())
    expected = [(*leaf, budget) for leaf, budget in zip(AVAILABLE_TOKENS, budgets)]
    assert_rows_equal(
        leaf_budgets(sizes_df, config)["leaf.lang", "leaf.source", "supply", "budget"],
        expected,
    )


def test_each_leaf_fills_its_budget_in_seeded_epoch_order(spark, tiny_pieces):
    sources = ["big"] * 6 + ["small", "novels", "unlisted", None]
    rows = [
        (n, ["en", "de", None][n % 3], sources[n % 10], 1 + n * 7 % 23)
        for n in range(900)
    ]
    sizes_df = create_local_dataframe(spark, rows, SIZES_SCHEMA)
    config = replace(RECIPE, max_epochs=3, seed=5)
    plan_df = plan_mix(sizes_df.repartition(5), config).cache()
    budgets = {(row.lang, row.source): row.leaf_budget for row in plan_df.collect()}
    assert sum(budgets.values()) == sum(row[3] for row in rows)

    epochs_df = sizes_df.withColumn("epoch", F.explode(F.lit([0, 1, 2])))
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(5), "epoch", "doc_id"), 1)
    cumulative_tokens, expected = defaultdict(int), []
    for doc_id, lang, source, n_tokens, epoch in epochs_df.orderBy(
        "epoch", sort_key
    ).collect():
        if cumulative_tokens[lang, source] + n_tokens / 2 <= budgets[lang, source]:
            expected.append((doc_id, epoch, cumulative_tokens[lang, source]))
        cumulative_tokens[lang, source] += n_tokens
    assert {epoch for _, epoch, _ in expected} == {0, 1, 2}
    assert_rows_equal(plan_df["doc_id", "epoch", "start"], expected)


def test_two_full_epochs_repeat_every_row_unchanged(spark, rows):
    docs_df = documents(spark, rows)
    encoding = queries.training_encoding()
    sizes_df = count_tokens(docs_df, encoding)["doc_id", "n_tokens"]
    assert_rows_equal(
        sizes_df,
        [(doc_id, len(encode_token_ids(text, encoding))) for doc_id, text in rows],
    )
    assert_rows_equal(
        mix_documents(docs_df, encoding, MixConfig(total_tokens=10**9)),
        docs_df.union(docs_df),
    )


def test_mix_config_rejects_negative_weights():
    with pytest.raises(ConfigurationError):
        MixConfig(lang_weights={"en": -1})


def test_query_token_proportions_match_domain_weights(spark, data_root):
    tokens_by_domain = Counter()
    for row in queries.hierarchical_mix(spark, str(data_root / "sf0.1")).collect():
        tokens_by_domain[row.domain] += row.n_tokens
    weights = queries.TRAINING_MIX.domain_weights
    for domain, weight in weights.items():
        assert tokens_by_domain[domain] / tokens_by_domain.total() == pytest.approx(
            weight / sum(weights.values()), 0.02
        )
