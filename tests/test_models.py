"""Test MLlib models on held-out data and model comparison jobs on raw source files."""

from collections import defaultdict

import numpy as np
import pytest

from tallyforge.jobs import comparisons
from tallyforge.operators import estimators
from tallyforge.plans import classifiers, prices, wines
from tests import delivered_files as files
from tests.brute_force import read_corpus_documents, balanced_accuracy, confusion_counts
from tests.support import read_rows, collect_sorted_rows, write_tables


def balanced_accuracy_from_rows(rows):
    return balanced_accuracy(
        *confusion_counts(*zip(*((row.label, row.prediction) for row in rows)))
    )


@pytest.mark.parametrize(
    ("query", "cut"),
    [(classifiers.text_logistic_regression, 0.5), (classifiers.text_linear_svm, 0)],
)
def test_text_classifiers_score_every_test_document(spark, small_dir, query, cut):
    rows = sorted(query(spark, small_dir).collect())
    assert [row[:2] for row in rows] == sorted(
        doc[:2] for doc in read_corpus_documents(small_dir, "test")
    )
    assert all(row.prediction == (row[3] > cut) for row in rows)
    assert balanced_accuracy_from_rows(rows) > 0.7


@pytest.mark.parametrize(
    ("query", "cut"),
    [(wines.wine_logistic_regression, 0.5), (wines.wine_linear_svm, 0)],
)
def test_wine_predictions_are_independent_of_other_test_samples_and_row_order(
    spark, small_dir, tmp_path, query, cut
):
    rows = query(spark, small_dir).collect()
    assert all(row.prediction == (row[2] > cut) for row in rows)
    assert balanced_accuracy_from_rows(rows) > 0.7

    scores = {row.sample_id: row[2] for row in rows[:20]}
    samples = read_rows(small_dir, "wines")[::-1]
    train = [row for row in samples if row["split_name"] == "train"]
    relabelled = [{**row, "label": 1} for row in samples if row["sample_id"] in scores]
    rerun_rows = query(
        spark, write_tables(tmp_path, wines=train + relabelled)
    ).collect()
    assert {row.sample_id: row[2] for row in rerun_rows} == scores


@pytest.mark.parametrize("query", [prices.tree_regression, prices.gbt_regression])
def test_price_tree_models_outperform_mean_baseline(spark, small_dir, query):
    held_out = [row for row in query(spark, small_dir).collect() if not row.is_train]
    squared_errors = [(row.label - row.prediction) ** 2 for row in held_out]
    assert np.mean(squared_errors) < 0.4 * np.var([row.label for row in held_out])


def test_decision_tree_is_independent_of_partition_count(spark, configure):
    df = spark.range(90_000).selectExpr(
        "id", "sin(id) AS x", "sin(id) * cos(id % 7) AS label"
    )
    examples = estimators.with_dense_features(df, ("x",))
    trees = set()
    for n_partitions in (2, 8, 40):
        configure("spark.sql.shuffle.partitions", n_partitions)
        train = estimators.training_set(
            examples.repartition(n_partitions), "id", 90_000
        )
        trees.add(
            estimators.tree_regression().fit(train).toDebugString.partition("\n")[2]
        )
    assert len(trees) == 1


def test_each_leaf_predicts_mean_of_its_training_labels(spark, small_dir):
    leaves = defaultdict(list)
    for row in prices.tree_regression(spark, small_dir).filter("is_train").collect():
        leaves[row.prediction].append(row.label)
    assert 1 < len(leaves) <= 32
    assert all(
        np.mean(labels) == pytest.approx(value) for value, labels in leaves.items()
    )


@pytest.mark.parametrize(
    "query", [prices.linear_regression, prices.tree_regression, prices.gbt_regression]
)
def test_price_models_handle_single_row_and_empty_training_sets(
    spark, tiny_dir, tmp_path, query
):
    code_by_split = {
        split: code
        for code, split in collect_sorted_rows(prices.train_test_split(spark, tiny_dir))
    }
    train = (code_by_split["train"], "", 3, 2, 1, 5.0)
    test = (code_by_split["test"], "", 6, 4, 2, 7.0)
    single_train_result = query(
        spark, write_tables(tmp_path / "one", plan_prices=[train, test])
    )
    empty_train_result = query(
        spark, write_tables(tmp_path / "none", plan_prices=[test])
    )
    assert [row.prediction for row in single_train_result.collect()] == [5.0, 5.0]
    assert [row.prediction for row in empty_train_result.collect()] == [None]


def test_price_comparison(spark, small_dir, tmp_path, reported):
    metrics = comparisons.compare_price_models(
        spark, files.price_file(tmp_path, small_dir)
    )
    linear, glm, tree = metrics.collect()
    assert sum("intercept" in message for message in reported.messages) == 2
    held_out = (
        prices.linear_regression(spark, small_dir).filter("NOT is_train").collect()
    )
    errors = np.array([row.label - row.prediction for row in held_out])
    assert (linear.n_test, linear.n_train) == (
        len(errors),
        linear.n_markets - len(errors),
    )
    assert (linear.mae, linear.mse) == pytest.approx(
        (np.mean(abs(errors)), np.mean(errors**2))
    )
    assert (glm.mae, glm.mse) == pytest.approx((linear.mae, linear.mse), rel=1e-3)
    assert tree.mae**2 <= tree.mse


def test_wine_comparison(spark, small_dir, tmp_path, reported):
    metrics = comparisons.compare_wine_models(
        spark, *files.write_wine_files(tmp_path, small_dir)
    ).collect()
    assert [row.model for row in metrics] == ["logistic", "svm", "gbt"]
    assert len({(row.n_positive, row.n_negative) for row in metrics}) == 1
    assert all(
        balanced_accuracy(row.tp, row.fp, row.fn, row.tn) > 0.7 for row in metrics
    )
    assert "training rows" in reported.text and "class weights" in reported.text


def test_text_classifier_comparison(spark, small_dir, tmp_path, reported):
    paths = files.write_corpus_files(tmp_path, small_dir)
    metrics = comparisons.compare_text_classifiers(spark, *paths).collect()
    is_ruling = [
        doc_id.startswith("AU")
        for _, doc_id, _ in read_corpus_documents(small_dir, "test")
    ]
    assert len({(row.model, row.feature_set) for row in metrics}) == 4
    for row in metrics:
        assert (row.n_positive, row.n_negative) == (
            is_ruling.count(True),
            is_ruling.count(False),
        )
        assert balanced_accuracy(row.tp, row.fp, row.fn, row.tn) > 0.7
    assert "first vocabulary terms" in reported.text
    assert sum(" took " in message for message in reported.messages) == 9
    fits = [
        record.args for record in reported.records if "iterations, loss" in record.msg
    ]
    assert len(fits) == 4 and all(
        n_iter > 0 and 0 <= loss < 0.5 for _, n_iter, loss in fits
    )
