"""Jobs that fit several models concurrently and evaluate them on held-out data."""

import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from itertools import product

from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.operators import estimators, price_models
from tallyforge.operators.metrics import classification_metrics, regression_metrics
from tallyforge.operators.text_features import VOCABULARY_SIZE, TextFeatures
from tallyforge.operators.wine_models import WineTrainer
from tallyforge.runtime import materialize, run_concurrently
from tallyforge.sources.datasets import read_corpus, read_prices, read_wines
from tallyforge.sources.local import create_local_df

log = logging.getLogger(__name__)

TEXT_ESTIMATORS = {
    "logistic": estimators.logistic_regression,
    "svm": estimators.linear_svm,
}
TEXT_ITERATIONS = 20


def compare_text_classifiers(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    *,
    vocabulary_size: int = VOCABULARY_SIZE,
    selected_terms: int = 200,
    iterations: int = TEXT_ITERATIONS,
) -> DataFrame:
    """Compare logistic regression and a linear SVM on TF-IDF, with and without feature selection.

    Returns the confusion matrix, precision, recall and F1 per ``model`` and ``feature_set``, or
    no rows if either class has no training examples.
    """
    with _timed("vectorising"):
        train_docs = read_corpus(spark, train_path, "train", first_line_no=1)
        docs = train_docs.unionByName(read_corpus(spark, test_path, "test"))
        features = TextFeatures(docs, vocabulary_size)
        train, test, selection = run_concurrently(
            spark,
            features.training_set,
            partial(materialize, features.examples("test")),
            features.select_terms(selected_terms).filter("selected").collect,
        )
    log.info("first vocabulary terms: %s", features.vocabulary.terms[:10].to_pylist())
    term_indices = sorted(row.term_index for row in selection)

    def evaluate(kind: str, feature_set: str) -> DataFrame:
        slicer = partial(
            _select_features, slots=term_indices if feature_set == "selected" else []
        )
        name = f"{kind} on {feature_set} terms"
        with _timed(f"fitting {name}"):
            model = (
                None
                if train is None
                else TEXT_ESTIMATORS[kind](iterations).fit(slicer(train))
            )
        if model is not None:
            log.info(
                "%s: %d iterations, loss %.4g",
                name,
                *estimators.training_progress(model),
            )
        with _timed(f"evaluating {name}"):
            predictions = estimators.classify(model, slicer(test))
            return _evaluate_predictions(
                predictions, model=kind, feature_set=feature_set
            )

    runs = (
        partial(evaluate, *args)
        for args in product(TEXT_ESTIMATORS, ("all", "selected"))
    )
    metrics = reduce(DataFrame.union, run_concurrently(spark, *runs))
    return metrics if features.classes.both_present else metrics.limit(0)


def compare_wine_models(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    *,
    models: Sequence[str] = ("logistic", "svm", "gbt"),
) -> DataFrame:
    """Compare class-weighted wine quality classifiers on the test set.

    Returns the confusion matrix, precision, recall and F1 per ``model``, or no rows if either
    class has no training examples.
    """
    trainer = WineTrainer(read_wines(spark, train_path, "train"))
    log.info("training rows: %d with label 0, %d with label 1", *trainer.classes)
    log.info(
        "class weights: %s for label 0, %s for label 1",
        *trainer.classes.complement_weights(),
    )
    test = materialize(read_wines(spark, test_path, "test"))

    def evaluate(kind: str) -> DataFrame:
        return _evaluate_predictions(trainer.classify(kind, test), model=kind)

    runs = (partial(evaluate, kind) for kind in models)
    metrics = reduce(DataFrame.union, run_concurrently(spark, *runs))
    return metrics if trainer.classes.both_present else metrics.limit(0)


def compare_price_models(
    spark: SparkSession,
    prices_path: str,
    *,
    models: Sequence[str] = ("linear", "glm", "tree"),
) -> DataFrame:
    """Compare regression models for the basic subscription price on held-out markets.

    Returns ``(model, n_markets, n_train, n_test, mae, mse)``.
    """
    markets = materialize(price_models.split_markets(read_prices(spark, prices_path)))
    n_markets = markets.count()

    def evaluate(kind: str) -> tuple:
        test_predictions = price_models.predict_prices(markets, kind).filter(
            ~F.col("is_train")
        )
        metrics = regression_metrics(test_predictions).first()
        return (
            kind,
            n_markets,
            n_markets - metrics.n,
            metrics.n,
            metrics.mae,
            metrics.mse,
        )

    return create_local_df(
        spark,
        run_concurrently(spark, *(partial(evaluate, kind) for kind in models)),
        "model string, n_markets long, n_train long, n_test long, mae double, mse double",
    )


def _select_features(examples: DataFrame, slots: list[int]) -> DataFrame:
    """Slice ``features`` to the indices in ``slots``. No-op if ``slots`` is empty."""
    if not slots:
        return examples
    slicer = VectorSlicer(inputCol="all_features", outputCol="features", indices=slots)
    sliced = slicer.transform(examples.withColumnRenamed("features", "all_features"))
    return sliced.drop("all_features")


def _evaluate_predictions(predictions: DataFrame, **tags: str) -> DataFrame:
    metrics = classification_metrics(predictions).drop("accuracy")
    tag_columns = (F.lit(value).alias(name) for name, value in tags.items())
    return materialize(metrics.select(*tag_columns, "*"))


@contextmanager
def _timed(step: str) -> Iterator[None]:
    start = time.perf_counter()
    yield
    log.info("%s took %.2f s", step, time.perf_counter() - start)
