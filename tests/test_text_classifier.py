"""Test distributed training of the term-frequency classifier against a dense reference."""

from unittest import mock

import numpy as np
import pytest

from tallyforge.jobs import rulings, tuning
from tallyforge.operators import logistic, text_classifier
from tallyforge.operators.logistic import TrainingSchedule
from tallyforge.operators.optimizers import (
    UPDATE_RULES,
    Optimizer,
    TrainingState,
    standard_optimizer,
)
from tallyforge.operators.text_classifier import TrainingCorpus
from tallyforge.plans import classifiers
from tallyforge.sources.datasets import read_corpus
from tallyforge.sources.stored_table import StoredTable
from tallyforge.sources.tables import table_path
from tests import brute_force
from tests.delivered_files import write_corpus_files
from tests.support import make_document_line, write_tables


@pytest.fixture(scope="module")
def dense(small_dir):
    return brute_force.DenseClassifier(small_dir)


@pytest.fixture(scope="module")
def corpus(spark, small_dir):
    return TrainingCorpus(
        read_corpus(spark, table_path(small_dir, "corpus_lines"), "train")
    )


def test_initial_coefficients_are_deterministic():
    assert TrainingState.initial(2).coefficients == pytest.approx(
        [0.17640523, 0.04001572]
    )


def test_first_adam_step_size_equals_learning_rate_unless_second_moment_is_primed():
    state = TrainingState(np.zeros(1), np.zeros(1), np.zeros(1))
    gradient = np.ones(1)
    assert Optimizer("adam").step(state, gradient).coefficients == pytest.approx(
        [-0.01]
    )
    primed = Optimizer("adam").step(
        state._replace(memory=np.array([10_001.0])), gradient
    )
    assert primed.coefficients == pytest.approx([-3.2e-6], rel=0.02)


def test_primed_adam_initializes_second_moment_to_coefficient_count():
    state = TrainingState(*np.zeros((3, 10_001)))
    updated_state = Optimizer("adam", primed=True).step(state, np.ones(10_001))
    assert updated_state.coefficients[0] == pytest.approx(-3.2e-6, rel=0.02)


def test_unlagged_nesterov_applies_lookahead_on_first_step():
    state = TrainingState(np.zeros(1), np.zeros(1), np.zeros(1))
    gradient = np.ones(1)
    assert Optimizer("nesterov").step(state, gradient).coefficients == pytest.approx(
        [-0.01]
    )
    unlagged = Optimizer("nesterov", lagged=False)
    assert unlagged.step(state, gradient).coefficients == pytest.approx([-0.019])


def test_rejects_unknown_optimizer():
    with pytest.raises(ValueError, match="unknown optimizer"):
        Optimizer("newton")


def test_all_optimizers_match_dense_reference_on_logged_batches(corpus, dense):
    fits = corpus.train(
        [standard_optimizer(rule) for rule in UPDATE_RULES], TrainingSchedule()
    )
    batches = [
        row.batch
        for row in sorted(corpus.training_log(fits[:1], TrainingSchedule()).collect())
    ]
    assert len({tuple(batch) for batch in batches}) == 50
    assert all(
        390 <= len(batch) <= 640 and batch == sorted(set(batch)) for batch in batches
    )
    for fit in fits:
        theta, log = dense.train(fit.optimizer.rule, batches)
        np.testing.assert_allclose([entry[1:] for entry in fit.history], log, rtol=1e-7)
        np.testing.assert_allclose(fit.state.coefficients, theta, atol=1e-8)


def test_two_stage_aggregation_matches_dense_reference(corpus, dense, monkeypatch):
    monkeypatch.setattr(logistic, "EXAMPLES_PER_BLOCK", 16)
    monkeypatch.setattr(logistic, "MAX_COLLECTED_SUMS", 2)
    (fit,) = corpus.train(
        [Optimizer("adam")], TrainingSchedule(iterations=3, batch_size=None)
    )
    theta, _ = dense.train("adam", [dense.ids] * 3)
    np.testing.assert_allclose(fit.state.coefficients, theta, atol=1e-10)


def test_training_step_runs_one_task_per_core(
    spark, corpus, dense, request, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    request.addfinalizer(lambda: spark.conf.set(conf_key, original_value))
    spark.conf.set(conf_key, 3 * cores)
    monkeypatch.setattr(logistic, "EXAMPLES_PER_BLOCK", 1)
    sum_spy = mock.Mock(wraps=logistic._sum_over_blocks)
    monkeypatch.setattr(logistic, "_sum_over_blocks", sum_spy)
    (fit,) = corpus.train(
        [Optimizer("adam")], TrainingSchedule(iterations=2, batch_size=None)
    )
    assert [call.args[1] for call in sum_spy.call_args_list] == [cores] * 2
    theta, _ = dense.train("adam", [dense.ids] * 2)
    np.testing.assert_allclose(fit.state.coefficients, theta, atol=1e-10)


def test_training_recovers_from_cache_eviction(spark, corpus, dense):
    class CacheClearingOptimizer(Optimizer):
        def step(self, state, gradient):
            spark.catalog.clearCache()
            return super().step(state, gradient)

    (fit,) = corpus.train(
        [CacheClearingOptimizer("adam")],
        TrainingSchedule(iterations=3, batch_size=None),
    )
    theta, _ = dense.train("adam", [dense.ids] * 3)
    np.testing.assert_allclose(fit.state.coefficients, theta, atol=1e-10)


@pytest.mark.parametrize(
    "examples_per_block", [4, 1024], ids=["shared batches", "small batches"]
)
def test_only_sampled_documents_are_vectorized(
    corpus, dense, monkeypatch, examples_per_block
):
    monkeypatch.setattr(logistic, "EXAMPLES_PER_BLOCK", examples_per_block)
    pool_spy = mock.Mock(wraps=text_classifier.pool)
    monkeypatch.setattr(text_classifier, "pool", pool_spy)
    schedule = TrainingSchedule(iterations=3, batch_size=30)
    fits = corpus.train([Optimizer("adam")], schedule)
    batches = [
        row.batch for row in sorted(corpus.training_log(fits, schedule).collect())
    ]
    assert {row.doc_id for row in pool_spy.call_args.args[0].collect()} == set().union(
        *batches
    )
    theta, _ = dense.train("adam", batches)
    np.testing.assert_allclose(fits[0].state.coefficients, theta, atol=1e-9)


def test_small_batches_use_block_aggregation_at_every_step(corpus, monkeypatch):
    sum_spy = mock.Mock(wraps=logistic._sum_over_blocks)
    monkeypatch.setattr(logistic, "_sum_over_blocks", sum_spy)
    (fit,) = corpus.train(
        [Optimizer("adam")], TrainingSchedule(iterations=3, batch_size=30)
    )
    assert sum_spy.call_count == len(fit.history) == 3


def test_skips_empty_batches(corpus):
    schedule = TrainingSchedule(iterations=12, batch_size=1)
    fits = corpus.train([Optimizer()], schedule)
    logged_iterations = sorted(
        row.iteration for row in corpus.training_log(fits, schedule).collect()
    )
    assert [entry.iteration for entry in fits[0].history] == logged_iterations
    assert 0 < len(logged_iterations) < 12


def test_training_job_saves_model(spark, awkward_dir, tmp_path):
    path = table_path(awkward_dir, "corpus_lines")
    dense = brute_force.DenseClassifier(awkward_dir)
    log_df = rulings.train_classifier(
        spark, path, str(tmp_path), optimizer="nesterov", iterations=5
    )
    theta, expected = dense.train("nesterov", [dense.ids] * 5)
    rows = sorted(log_df.collect())
    assert [row.batch for row in rows] == [dense.ids] * 5
    np.testing.assert_allclose([row[2:] for row in rows], expected)
    model_rows = (
        StoredTable(spark, str(tmp_path)).read().orderBy("term_index").collect()
    )
    assert [row.term for row in model_rows] == [*dense.terms, None]
    np.testing.assert_allclose([row.coefficient for row in model_rows], theta)


def test_full_batch_margins(spark, small_dir, dense):
    expected = dense.held_out_margins(dense.train("rmsprop")[0], small_dir)
    rows = classifiers.predict_linear(spark, small_dir).collect()
    assert {row.doc_id: row.margin for row in rows} == pytest.approx(expected)
    assert all(row.label == ("AU" in row.doc_id) for row in rows)
    assert all(row.prediction == (row.margin > 0) for row in rows)


def test_threshold_curve_reports_metrics_for_each_distinct_score(
    spark, small_dir, dense, tmp_path
):
    margins = dense.held_out_margins(dense.train("rmsprop")[0], small_dir)
    labels = np.array(["AU" in doc_id for doc_id in margins])
    scores = np.round([*margins.values()], 9)
    concordant, discordant = (
        brute_force.pairwise_auc(mask, scores) for mask in (labels, ~labels)
    )
    auc = (concordant + 1 - discordant) / 2
    rows = sorted(
        tuning.trace_thresholds(
            spark, *write_corpus_files(tmp_path, small_dir)
        ).collect()
    )
    assert [row.rank for row in rows] == list(range(1, len(set(scores)) + 1))
    for row, threshold in zip(rows, sorted(set(scores), reverse=True)):
        tp, fp, fn, tn = brute_force.confusion_counts(labels, scores >= threshold)
        metrics = [
            tp / (tp + fp),
            tp / (tp + fn),
            fp / (fp + tn),
            2 * tp / (2 * tp + fp + fn),
        ]
        assert [*row[1:8], row.auc] == pytest.approx(
            [threshold, tp, fp, *metrics, auc], abs=1e-8
        )
    assert [row for row in rows if row.best] == [max(rows, key=lambda row: row.f1)]


def test_tuning_cross_validates_and_saves_best_model(spark, tiny_dir, tmp_path):
    path = table_path(tiny_dir, "corpus_lines")
    model_dir = str(tmp_path / "model")
    rows = tuning.tune_classifier(spark, path, model_dir).collect()
    lines = sorted(brute_force.read_corpus_documents(tiny_dir, "train"))
    fold_by_doc_id = {}
    for line_no, doc_id, _ in lines:
        fold_by_doc_id.setdefault(doc_id, line_no % 3)
    for row in (row for row in rows if row.learning_rate == row.penalty == 0.05):
        splits = {
            key: "test" if fold == row.fold else "train"
            for key, fold in fold_by_doc_id.items()
        }
        fold_lines = [
            (line_no, splits[key], make_document_line(key, text))
            for line_no, key, text in lines
        ]
        data_dir = write_tables(tmp_path / f"fold-{row.fold}", corpus_lines=fold_lines)
        dense = brute_force.DenseClassifier(data_dir)
        margins = dense.held_out_margins(dense.train("rmsprop")[0], data_dir)
        labels, predictions = zip(
            *(("AU" in key, margin > 0) for key, margin in margins.items())
        )
        assert list(row[3:7]) == brute_force.confusion_counts(labels, predictions)

    expected_best = min(rows, key=lambda row: (-round(row.mean_f1, 9), row))
    best_rows = [row for row in rows if row.best]
    assert len(rows) == 12 and [row[:2] for row in best_rows] == [expected_best[:2]] * 3
    assert expected_best.mean_f1 == pytest.approx(
        np.mean([r.f1 for r in best_rows if r.f1 is not None])
    )
    model_df = StoredTable(spark, model_dir).read()
    assert model_df.select("learning_rate", "penalty").distinct().collect() == [
        expected_best[:2]
    ]


def test_optimizer_comparison_matches_dense_reference(spark, small_dir, dense):
    rows = classifiers.optimizer_comparison(spark, small_dir).collect()
    assert sorted(row.optimizer for row in rows) == sorted(UPDATE_RULES)
    for row in rows:
        theta, log = dense.train(row.optimizer)
        margins = dense.held_out_margins(theta, small_dir)
        labels, predictions = zip(
            *(("AU" in doc_id, margins[doc_id] > 0) for doc_id in margins)
        )
        assert (row.iterations, row.cost) == (len(log), pytest.approx(log[-1][0]))
        assert [row.tp, row.fp, row.fn, row.tn] == brute_force.confusion_counts(
            labels, predictions
        )


def test_ranked_terms_separate_the_classes(spark, small_dir, dense, tmp_path, reported):
    train_path, _ = write_corpus_files(tmp_path, small_dir)
    ranking = sorted(
        rulings.rank_ruling_terms(spark, train_path).collect(), key=lambda row: row.rank
    )
    assert ranking == sorted(ranking, key=lambda row: (-row.coefficient, row.term))
    coefficients = {row.term: row.coefficient for row in ranking}
    theta = np.array([*(coefficients[term] for term in dense.terms), 0])
    margins = dense.held_out_margins(theta, small_dir)
    assert (
        brute_force.pairwise_auc(
            ["AU" in doc_id for doc_id in margins], [*margins.values()]
        )
        > 0.75
    )
    assert f"top terms: {[row.term for row in ranking[:5]]}" in reported.messages
    assert sum("cost" in message for message in reported.messages) == 50


def test_evaluation_from_text_files_logs_metrics(spark, small_dir, tmp_path, reported):
    rows = rulings.evaluate_classifier(
        spark, *write_corpus_files(tmp_path, small_dir)
    ).collect()
    _, labels, margins, predictions, outcomes = zip(*rows)
    assert brute_force.pairwise_auc(labels, margins) > 0.75
    tp, fp, fn, tn = counts = brute_force.confusion_counts(labels, predictions)
    assert [outcomes.count(name) for name in ("tp", "fp", "fn", "tn")] == counts
    assert f"tp {tp}, fp {fp}, fn {fn}, tn {tn}" in reported.messages
    assert (
        f"accuracy {(tp + tn) / len(rows)}, F1 {tp / (tp + (fp + fn) / 2)}"
        in reported.messages
    )


@pytest.mark.parametrize(
    "query",
    [
        classifiers.logistic_adam,
        classifiers.optimizer_comparison,
        classifiers.classifier_evaluation_job,
        classifiers.text_linear_svm,
        classifiers.compare_text_classifiers,
    ],
)
def test_single_class_training_set_returns_no_rows(spark, tmp_path, query):
    lines = [
        (1, "train", make_document_line(1, "page")),
        (2, "test", make_document_line("AU2", "page")),
    ]
    assert query(spark, write_tables(tmp_path, corpus_lines=lines)).collect() == []
