"""Queries that train and evaluate court ruling classifiers on ``corpus_lines``."""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.jobs import comparisons, rulings, tuning
from tallyforge.operators import estimators
from tallyforge.operators.text_features import TextFeatures
from tallyforge.runtime import scratch_folder
from tallyforge.sources.datasets import read_corpus
from tallyforge.sources.tables import table_path

CORPUS = "corpus_lines"


def logistic_minibatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training log for plain mini-batch gradient descent."""
    return _run_training(spark, data_dir, "sgd")


def logistic_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training log for mini-batch gradient descent with momentum."""
    return _run_training(spark, data_dir, "momentum")


def logistic_nesterov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training log for mini-batch descent with lagged, Nesterov-style momentum."""
    return _run_training(spark, data_dir, "nesterov")


def logistic_adam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training log for mini-batch Adam."""
    return _run_training(spark, data_dir, "adam")


def logistic_adagrad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training log for mini-batch Adagrad."""
    return _run_training(spark, data_dir, "adagrad")


def logistic_rmsprop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training log for mini-batch RMSprop with a cumulative average."""
    return _run_training(spark, data_dir, "rmsprop")


def optimizer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the final cost and test metrics of all six optimizers after full-batch training."""
    path = table_path(data_dir, CORPUS)
    return rulings.compare_optimizers(spark, path, path)


def classifier_top_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all dictionary terms by how strongly they predict a court ruling."""
    return rulings.rank_ruling_terms(spark, table_path(data_dir, CORPUS))


def classifier_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mini-batch classifier's prediction and its outcome for each test document."""
    path = table_path(data_dir, CORPUS)
    return rulings.evaluate_classifier(spark, path, path)


def predict_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full-batch classifier's margin and prediction for each test document."""
    path = table_path(data_dir, CORPUS)
    return rulings.classify_test_corpus(spark, rulings.fit_model(spark, path), path)


def classifier_threshold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full-batch classifier's precision, recall and false positives per threshold."""
    path = table_path(data_dir, CORPUS)
    return tuning.trace_thresholds(spark, path, path)


def classifier_tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate four hyperparameter settings, save the best model and return the scores."""
    model_dir = scratch_folder(spark, "tuned-model")
    return tuning.tune_classifier(spark, table_path(data_dir, CORPUS), model_dir)


def text_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test line's probability of being a ruling with logistic regression on TF-IDF."""
    return _classify_lines(spark, data_dir, "logistic").withColumnRenamed(
        "score", "probability"
    )


def text_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test line's margin and prediction from a linear SVM on TF-IDF features."""
    return _classify_lines(spark, data_dir, "svm").withColumnRenamed("score", "margin")


def compare_text_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic regression and linear SVM test metrics on all terms and the top 200."""
    path = table_path(data_dir, CORPUS)
    return comparisons.compare_text_classifiers(spark, path, path)


def _run_training(spark: SparkSession, data_dir: str, optimizer: str) -> DataFrame:
    path = table_path(data_dir, CORPUS)
    model_dir = scratch_folder(spark, f"{optimizer}-model")
    return rulings.train_classifier(spark, path, model_dir, optimizer=optimizer)


def _classify_lines(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    features = TextFeatures(read_corpus(spark, table_path(data_dir, CORPUS)))
    train_df = features.training_set()
    estimator = comparisons.TEXT_ESTIMATORS[kind](comparisons.TEXT_ITERATIONS)
    model = None if train_df is None else estimator.fit(train_df)
    return estimators.classify(model, features.examples("test"))
