"""Test queries with no SQL equivalent against brute-force references on edge-case tables."""

import math

import numpy as np
import pytest

from tallyforge.plans import social_sql, wiki_sql
from tests import brute_force
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.support import assert_same_rows, run_sql

TRAINING_LOGS = {
    "logistic_minibatch": "sgd",
    "logistic_momentum": "momentum",
    "logistic_nesterov": "nesterov",
    "logistic_adam": "adam",
    "logistic_adagrad": "adagrad",
    "logistic_rmsprop": "rmsprop",
}


@pytest.fixture(scope="module")
def dense(awkward_dir):
    return brute_force.DenseClassifier(awkward_dir)


@pytest.mark.parametrize(("name", "rule"), TRAINING_LOGS.items())
def test_training_logs(awkward_result, dense, name, rule):
    rows = sorted(awkward_result(name).collect())
    assert [row[:2] for row in rows] == [(i, dense.ids) for i in range(len(rows))]
    np.testing.assert_allclose(
        [row[2:] for row in rows], dense.train(rule)[1], rtol=1e-7
    )


def test_optimizer_comparison(awkward_result, dense):
    rows = awkward_result("optimizer_comparison").collect()
    logs = {rule: dense.train(rule)[1] for rule in TRAINING_LOGS.values()}
    expected = [(rule, len(log), float(log[-1][0])) for rule, log in logs.items()]
    assert_same_rows((row[:3] for row in rows), expected)


def test_terms_are_ranked_by_coefficient(awkward_result, dense):
    pairs = zip(dense.terms, dense.train("rmsprop")[0].tolist())
    sorted_pairs = sorted(pairs, key=lambda pair: (-pair[1], pair[0]))
    expected = [(*pair, rank) for rank, pair in enumerate(sorted_pairs, start=1)]
    assert_same_rows(awkward_result("classifier_top_terms_job").collect(), expected)


@pytest.mark.parametrize("name", ["predict_linear", "classifier_evaluation_job"])
def test_margins(awkward_result, awkward_dir, dense, name):
    expected = dense.held_out_margins(dense.train("rmsprop")[0], awkward_dir)
    rows = awkward_result(name).collect()
    assert {row.doc_id: row.margin for row in rows} == pytest.approx(expected)
    assert all(
        (row.label, row.prediction) == ("AU" in row.doc_id, row.margin > 0)
        for row in rows
    )


def test_streaming_classifier_learns_court_ruling_terms(awkward_result, dense):
    rows = awkward_result("stream_classifier_training").orderBy("term_index").collect()
    coefficients = {row.term: row.coefficient for row in rows}
    assert list(coefficients) == [*dense.terms, None]
    assert coefficients["court"] > 0 > coefficients["car"]


@pytest.mark.parametrize("name", ["text_logistic_regression", "text_linear_svm"])
def test_out_of_vocabulary_documents_get_same_score(awkward_result, awkward_dir, name):
    rows = awkward_result(name).collect()
    documents = brute_force.read_corpus_documents(awkward_dir, "test")
    assert_same_rows((row[:2] for row in rows), (doc[:2] for doc in documents))
    scores = {row.doc_id: row[3] for row in rows}
    assert all(map(math.isfinite, scores.values()))
    assert scores["7"] == scores["31"] < scores["AU1"]


@pytest.mark.parametrize(
    "name", ["wine_logistic_regression", "wine_linear_svm", "wine_gbt_classification"]
)
def test_wine_classifiers_skip_incomplete_rows_and_predict_correctly(
    awkward_result, name
):
    rows = sorted(awkward_result(name).collect())
    assert [row.sample_id for row in rows] == list(range(20, 26))
    assert all(row.prediction == row.label for row in rows)


def test_wine_metrics(awkward_result):
    confusion_counts = (
        awkward_result("wine_models_job").select("tp", "fp", "fn", "tn").collect()
    )
    assert confusion_counts == [(2, 0, 0, 4)] * 3
    by_colour = awkward_result("wine_metrics_by_colour").select(
        "red", "tp", "tn", "accuracy"
    )
    assert sorted(by_colour.collect()) == [(0, 1, 2, 1.0), (1, 1, 2, 1.0)]


@pytest.mark.parametrize(
    "name", ["linear_regression", "tree_regression", "gbt_regression"]
)
def test_price_models_skip_incomplete_rows_and_use_same_split(awkward_result, name):
    splits = dict(awkward_result("train_test_split").collect())
    assert len(splits) == len(EDGE_CASE_TABLES["plan_prices"])
    rows = awkward_result(name).collect()
    assert splits.keys() - {row.country_code for row in rows} == {
        "nulls",
        "nan",
        "blank",
    }
    assert all(row.is_train == (splits[row.country_code] == "train") for row in rows)
    labels, predictions = np.array(
        [(row.label, row.prediction) for row in rows if row.is_train]
    ).T
    assert np.mean((labels - predictions) ** 2) < np.var(labels)


def test_approx_two_hop_reach_is_exact_at_low_cardinality(awkward_result, awkward_dir):
    estimates = awkward_result("approx_two_hop_reach").select(
        "person_id", "reach_estimate"
    )
    exact = run_sql(social_sql.EXACT_TWO_HOP_REACH, awkward_dir).project(
        "person_id, n_reach"
    )
    assert_same_rows(estimates.collect(), exact.fetchall())


def test_approx_similar_posts_is_exact_on_small_input(awkward_result, awkward_dir):
    exact = run_sql(social_sql.ALL_SIMILAR_POSTS, awkward_dir).fetchall()
    assert_same_rows(awkward_result("approx_similar_posts").collect(), exact)


def test_category_statistics_are_exact_on_small_input(awkward_result, awkward_dir):
    ((_, *per_page_stats),) = run_sql(wiki_sql.GROUP_SIZE_STATS, awkward_dir).fetchall()
    ranking = run_sql(wiki_sql.TOP_CATEGORIES, awkward_dir).fetchall()
    expected = [(*entry, *per_page_stats) for entry in ranking]
    assert_same_rows(awkward_result("category_statistics_job").collect(), expected)
