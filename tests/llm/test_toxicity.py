import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rowtide.llm import queries
from rowtide.llm.kernels.boosting import CalibratedTrees, fit_isotonic_curve
from rowtide.llm.kernels.toxicity_features import FEATURES, Lexicon, extract_features
from rowtide.llm.toxicity import ToxicityModel
from rowtide.session import create_local_dataframe
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_text(seed: int) -> str:
    # The insults are synthetic, so only a learned lexicon can detect them.
    insults = random.Random(seed).choices(
        ["blorgax", "blorgum", "snarfwit", "Snarfed!"], k=3
    )
    return (
        f"{generate_text(seed, 20)} {' '.join(insults)} {generate_text(seed + 1, 20)}"
    )


def test_extract_features_on_handcrafted_texts():
    # The abusive text is synthetic test data.
    texts = ["YOU are an 1d10t, blorgax!!", "", "a b c d e f idiot", "you"]
    lexicon = Lexicon(pa.array(["blor "]), np.array([0.5]))
    targeted, empty, untargeted, _ = (
        dict(zip(FEATURES, row)) for row in extract_features(pa.array(texts), lexicon)
    )
    for name in (
        "second_person",
        "capitals",
        "exclamations",
        "disguised",
        "unmasked",
        "likely_stem",
    ):
        assert targeted[f"{name}_rate"] == 1 / 5
    assert targeted["aimed_rate"] == targeted["punctuation_rate"] == 2 / 5
    assert (targeted["closeness_to_second_person"], targeted["sure_stem_rate"]) == (
        1 / 3,
        0,
    )
    assert (untargeted["abusive_rate"], untargeted["closeness_to_second_person"]) == (
        1 / 7,
        0,
    )
    assert not any(empty.values())


def test_isotonic_regression_pools_adjacent_violators():
    curve = fit_isotonic_curve(
        np.array([1, 2, 3, 3, 4, 5]), np.array([0, 1, 0, 1, 0, 1])
    )
    assert np.interp([0, 1, 2, 3, 4, 4.5, 9], *curve).tolist() == [
        0,
        0,
        0.5,
        0.5,
        0.5,
        0.75,
        1,
    ]


def test_trees_recover_probabilities_and_respect_monotonic_constraints():
    rng = np.random.default_rng(0)
    features = rng.random((8000, 3))
    true_probs = features[:, 0] * np.where(abs(features[:, 1] - 0.5) < 0.25, 1, 0.2)
    labels = (rng.random(8000) < true_probs).astype(float)
    is_increasing = np.array([True, False, True])
    trees = CalibratedTrees.fit(features, labels, np.arange(8000) % 5, is_increasing)
    assert abs(trees.probabilities(features) - true_probs).mean() < 0.03
    assert (
        trees.probabilities(features + 0.1 * is_increasing)
        >= trees.probabilities(features)
    ).all()


def test_model_learns_new_insults_and_scores_every_row(spark):
    train_rows = [
        (1000 + n, generate_toxic_text(n) if n % 4 == 0 else generate_text(n, 45))
        for n in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in train_rows]
    labels += [labels[0], (40, 0), (41, None), (None, 1), (999_999, 1)]
    docs_df = documents(spark, train_rows + make_edge_case_rows())
    model = ToxicityModel.fit(
        docs_df,
        create_local_dataframe(spark, labels, LABELS_SCHEMA),
        max_training_rows=300,
    )

    eval_df = documents(
        spark,
        [
            *make_edge_case_rows(),
            (90, generate_toxic_text(900)),
            (91, generate_toxic_text(901)),
        ],
    )
    scores = model.score(eval_df).collect()
    assert len(scores) == eval_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert {doc_id for doc_id, score in scores if score >= 0.5} == {90, 91}
    assert_rows_equal(
        model.drop_toxic(eval_df), documents(spark, make_edge_case_rows())
    )
    assert_rows_equal(model.score(documents(spark, [])), [])


@pytest.mark.parametrize(
    "labels, score", [([], 0.0), ([(1, 0)], 0.0), ([(1, 1), (2, 1)], 1.0)]
)
def test_empty_or_single_class_labels_give_constant_score(spark, rows, labels, score):
    docs_df = documents(spark, rows)
    model = ToxicityModel.fit(
        docs_df, create_local_dataframe(spark, labels, LABELS_SCHEMA)
    )
    assert_rows_equal(model.score(docs_df), [(doc_id, score) for doc_id, _ in rows])


def test_query_is_accurate_and_calibrated_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir)
    eval_df = scores_df.filter("held_out").join(
        queries.read(spark, data_dir, "labels"), "doc_id"
    )
    f1 = F.expr("2 * sum(predicted * toxic) / sum(predicted + toxic)")
    f1, brier = eval_df.agg(f1, F.expr("avg(pow(score - toxic, 2))")).first()
    assert f1 > 0.95 and brier < 0.01
