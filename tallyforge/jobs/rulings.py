"""Jobs that classify documents as court rulings or encyclopedia pages using term frequencies.

The corpus consists of a training file and a test file with one tagged document per line. Labels
are derived from document ids. If either class has no training examples, no model is trained and
the result is empty.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyforge.operators.logistic import FULL_BATCH, Fit, TrainingSchedule
from tallyforge.operators.metrics import classification_metrics, with_outcome
from tallyforge.operators.optimizers import UPDATE_RULES, Optimizer, standard_optimizer
from tallyforge.operators.text_classifier import (
    DICTIONARY_SIZE,
    TextModel,
    TrainingCorpus,
    predict_linear,
)
from tallyforge.operators.vocabulary import (
    build_vocabulary,
    vocabulary_lookup,
    word_counts,
)
from tallyforge.runtime import materialize
from tallyforge.sources.datasets import read_corpus
from tallyforge.sources.local import create_local_df
from tallyforge.sources.stored_table import StoredTable

log = logging.getLogger(__name__)

# Default words for ``look_up_words``.
LOOKUP_WORDS = ("applicant", "and", "attack", "protein", "car", "in")

PREDICTION_COLUMNS = "doc_id string, label int, margin double, prediction int"


def look_up_words(
    spark: SparkSession,
    train_path: str,
    *,
    words: Sequence[str] = LOOKUP_WORDS,
    dictionary_size: int = DICTIONARY_SIZE,
) -> DataFrame:
    """Build the training vocabulary and return each word's index, or null if it is missing."""
    counts = word_counts(read_corpus(spark, train_path, "train"))
    terms = create_local_df(spark, zip(words), "term string")
    return vocabulary_lookup(
        terms, build_vocabulary(counts, dictionary_size), dictionary_size
    )


def fit_model(
    spark: SparkSession,
    train_path: str,
    optimizer: str = "rmsprop",
    schedule: TrainingSchedule = FULL_BATCH,
) -> TextModel | None:
    """Train one classifier and log the cost at each iteration."""
    corpus = TrainingCorpus(read_corpus(spark, train_path, "train"))
    fits = _train(corpus, [standard_optimizer(optimizer)], schedule)
    return corpus.model(fits[0]) if fits else None


def train_classifier(
    spark: SparkSession,
    train_path: str,
    model_folder: str,
    *,
    optimizer: str = "rmsprop",
    learning_rate: float | None = None,
    penalty: float | None = None,
    iterations: int = 50,
    batch_size: int = 512,
) -> DataFrame:
    """Train the classifier on random mini-batches and store its coefficients and intercept.

    Returns the training log: ``(iteration, batch, cost, intercept, norm)``.
    """
    corpus = TrainingCorpus(read_corpus(spark, train_path, "train"))
    schedule = TrainingSchedule(iterations, batch_size)
    optimizer_config = standard_optimizer(
        optimizer, learning_rate=learning_rate, penalty=penalty
    )
    fits = _train(corpus, [optimizer_config], schedule)
    if fits:
        StoredTable(spark, model_folder).replace(corpus.model(fits[0]).as_table(spark))
        log.info("model stored in %s", model_folder)
    return corpus.training_log(fits, schedule)


def rank_ruling_terms(
    spark: SparkSession,
    train_path: str,
    *,
    optimizer: str = "rmsprop",
    iterations: int = 50,
    batch_size: int = 512,
) -> DataFrame:
    """Train the classifier and log the five terms most predictive of a ruling.

    Returns ``(term, coefficient, rank)`` for the full vocabulary.
    """
    model = fit_model(
        spark, train_path, optimizer, TrainingSchedule(iterations, batch_size)
    )
    if model is None:
        return create_local_df(spark, [], "term string, coefficient double, rank int")
    ranking = model.top_terms(spark, model.dictionary.size)
    log.info("top terms: %s", [row.term for row in ranking.orderBy("rank").head(5)])
    return ranking


def classify_test_corpus(
    spark: SparkSession, model: TextModel | None, test_path: str
) -> DataFrame:
    """Return ``(doc_id, label, margin, prediction)`` for every test document."""
    if model is None:
        return create_local_df(spark, [], PREDICTION_COLUMNS)
    return model.classify(read_corpus(spark, test_path, "test"))


def evaluate_classifier(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    *,
    optimizer: str = "rmsprop",
    iterations: int = 50,
    batch_size: int = 512,
) -> DataFrame:
    """Train the classifier, classify the test corpus, and report outcomes, accuracy and F1.

    Returns ``(doc_id, label, margin, prediction, outcome)`` for every test document.
    """
    model = fit_model(
        spark, train_path, optimizer, TrainingSchedule(iterations, batch_size)
    )
    outcomes = materialize(with_outcome(classify_test_corpus(spark, model, test_path)))
    metrics = classification_metrics(outcomes).first()
    log.info(
        "tp %d, fp %d, fn %d, tn %d", metrics.tp, metrics.fp, metrics.fn, metrics.tn
    )
    log.info("accuracy %s, F1 %s", metrics.accuracy, metrics.f1)
    return outcomes


def compare_optimizers(
    spark: SparkSession, train_path: str, test_path: str, *, iterations: int = 50
) -> DataFrame:
    """Run full-batch training with every optimizer, and compare final costs and test metrics.

    All optimizers share each pass over the training data.
    """
    corpus = TrainingCorpus(read_corpus(spark, train_path, "train"))
    optimizers = [standard_optimizer(rule) for rule in UPDATE_RULES]
    fits = _train(corpus, optimizers, TrainingSchedule(iterations, batch_size=None))
    if fits:
        models = [fit.state.coefficients for fit in fits]
        predictions = predict_linear(
            read_corpus(spark, test_path, "test"), corpus.dictionary, models
        )
    else:
        predictions = create_local_df(spark, [], f"model int, {PREDICTION_COLUMNS}")
    runs = create_local_df(
        spark,
        [
            (i, f.optimizer.rule, len(f.history), f.history[-1].cost)
            for i, f in enumerate(fits)
        ],
        "model int, optimizer string, iterations int, cost double",
    )
    # Add a row with a null prediction per run so every run appears even if the test set is empty.
    run_predictions = predictions.join(runs, "model").unionByName(
        runs, allowMissingColumns=True
    )
    metrics = classification_metrics(run_predictions, "optimizer", "iterations", "cost")
    return metrics.drop("n_positive", "n_negative")


def _train(
    corpus: TrainingCorpus, optimizers: Sequence[Optimizer], schedule: TrainingSchedule
) -> list[Fit]:
    fits = corpus.train(optimizers, schedule)
    if not fits:
        log.warning("nothing to train on: %s", corpus.classes)
    for fit in fits:
        for entry in fit.history:
            log.info(
                "%s iteration %d: cost %s",
                fit.optimizer.rule,
                entry.iteration,
                entry.cost,
            )
    return fits
