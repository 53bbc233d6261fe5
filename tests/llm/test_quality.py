import numpy as np
import pytest
from pyspark.sql.functions import col, struct

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import physical_plan, tuples
from wardline.functions.frames import local_frame
from wardline.llm.quality import drop_low_quality, fit_quality_model, score_quality
from wardline.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble, lasso_logistic
from wardline.llm.text_statistics import compute_text_statistics

TEXTS = {i: (junk if i % 4 == 0 else prose)(i, 40 + i) for i in range(200)}
LABELS = [(i, int(i % 4 > 0)) for i in range(120)]


def make_labels_df(spark, rows):
    return local_frame(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(documents(spark, TEXTS), make_labels_df(spark, LABELS))


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    features = rng.random((2000, 30)) < 0.4
    labels = (
        rng.random(2000) < 1 / (1 + np.exp(1 - features[:, :2] @ [2, -3]))
    ).astype(float)
    weights = lasso_logistic(features, labels, 0.02)
    residuals = 1 / (1 + np.exp(-weights[0] - features @ weights[1:])) - labels
    gradient = features.T @ residuals / 2000
    assert np.flatnonzero(weights[1:]).tolist() == [0, 1]
    assert gradient[:2] == pytest.approx([-0.02, 0.02], abs=1e-4)
    assert np.abs(gradient[2:]).max() <= 0.02 and abs(residuals.mean()) < 1e-4


def test_compiled_rules_capture_feature_interaction(spark):
    features = np.random.default_rng(2).random((3000, 4))
    labels = ((features[:, 0] > 0.4) & (features[:, 1] <= 0.7)).astype(float)
    fitted = fit_rule_ensemble(features[:2000], labels[:2000], list("abcd"))
    assert (
        any(len(rule.conditions) > 1 for rule in fitted.rules)
        and len(fitted.rules) < 30
    )

    test_df = local_frame(
        spark, features[2000:].tolist(), "a double, b double, c double, d double"
    )
    scored_df = test_df.select(fitted.probability(struct(*"abcd")))
    assert np.mean((np.ravel(scored_df.collect()) > 0.5) == labels[2000:]) > 0.98


def test_computes_text_statistics_per_document(spark):
    docs = documents(
        spark, enumerate(["Ab ab ab 12.\nAb ab ab 12.\n#é", *EDGE_CASE_TEXTS])
    )
    actual = collect_by_id(
        docs.select("doc_id", compute_text_statistics(spark, col("text")).alias("of"))
    )
    expected = {
        "n_words": 9,
        "upper_share": 2 / 29,
        "mean_word_length": 20 / 9,
        "top_word_share": 4 / 9,
        "distinct_word_share": 4 / 9,
        "repeated_pair_share": 3 / 9,
        "repeated_line_share": 1 / 3,
        "closed_line_share": 2 / 3,
    }
    assert {name: actual[0]["of"][name] for name in expected} == pytest.approx(expected)
    assert set(actual[1]["of"].values()) == set(actual[2]["of"].values()) == {0}


def test_classifies_unseen_documents(spark, model):
    scores = collect_by_id(score_quality(documents(spark, TEXTS), model))
    assert all((scores[i]["score"] >= 0.3) == (i % 4 > 0) for i in range(120, 200))
    assert RuleEnsemble.from_json(model.to_json()) == model


def test_scores_edge_case_and_very_long_texts(spark, model):
    texts = [*EDGE_CASE_TEXTS, prose(1, 200_000)]
    scores = dict(tuples(score_quality(documents(spark, enumerate(texts)), model)))
    assert all(0 <= score <= 1 for score in scores.values()) and len(scores) == len(
        texts
    )
    assert scores[0] == scores[1] and scores[len(EDGE_CASE_TEXTS)] > 0.5


def test_model_is_invariant_to_row_order_duplicates_and_invalid_labels(spark, model):
    docs = documents(spark, [*reversed(TEXTS.items()), (3, TEXTS[3]), (None, "no id")])
    ignored_labels = [(None, 1), (150, None), (151, 7), (999, 0), (0, 1), (1, 1)]
    labels_df = make_labels_df(spark, ignored_labels + LABELS)
    assert (
        fit_quality_model(
            with_conflicting_columns(docs), with_conflicting_columns(labels_df)
        )
        == model
    )


def test_training_sample_respects_max_training_rows(spark):
    labels_df = make_labels_df(spark, [(doc_id, 1) for doc_id in TEXTS])
    fitted = fit_quality_model(documents(spark, TEXTS), labels_df, max_training_rows=10)
    assert fitted == RuleEnsemble(pytest.approx(np.log(10.5 / 0.5)))


def test_score_defaults_to_one_half_without_labels(spark):
    fitted = fit_quality_model(documents(spark, []), make_labels_df(spark, []))
    assert tuples(score_quality(documents(spark, {1: "any"}), fitted)) == [(1, 0.5)]
    assert drop_low_quality(documents(spark, []), fitted).isEmpty()
    assert (
        drop_low_quality(documents(spark, {1: "tie"}), fitted, threshold=0.5).count()
        == 1
    )


def test_filter_preserves_columns_null_ids_and_duplicate_rows(spark, model):
    clean_rows = [(1, TEXTS[1]), (1, TEXTS[1]), (None, TEXTS[2])]
    filtered_df = drop_low_quality(
        with_conflicting_columns(documents(spark, [*clean_rows, (4, TEXTS[4])])), model
    )
    assert tuples(filtered_df) == tuples(
        with_conflicting_columns(documents(spark, clean_rows))
    )
    plan = physical_plan(filtered_df)
    assert "Exchange" not in plan and plan.count(") ArrowEvalPython") == 1
